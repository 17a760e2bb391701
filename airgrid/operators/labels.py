"""Subgenre label repair over whole tables.

Each genre's distinct labels are folded into one map, which is attached to
the fact rows through a one-row broadcast.  Rows can then look up the labels
of whatever genre they hold at each step, with no shuffle of the fact rows.
Keyword rules, which may be many more, are found through an index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airgrid.functions import labels as L
from airgrid.functions.text import strip_ws
from airgrid.operators.keywords import with_first_rule
from airgrid.operators.rules import allowed_labels, attach_one_row, keyword_rules

def label_context(label_rules: DataFrame) -> DataFrame:
    """One row with ``_allowed_map``: each genre's labels."""
    return allowed_labels(label_rules).agg(
        F.map_from_entries(F.collect_list(F.struct("genre", "labels"))).alias("_allowed_map")
    )


def with_label_context(df: DataFrame, label_rules: DataFrame) -> DataFrame:
    return attach_one_row(df, label_context(label_rules))


def allowed_for(genre: Column) -> Column:
    return F.try_element_at(F.col("_allowed_map"), genre)


def drop_context(df: DataFrame) -> DataFrame:
    return df.drop("_allowed_map")


def _with_guess(
    rows: DataFrame, label_rules: DataFrame, text: Column, name: str, texts: DataFrame | None = None
) -> DataFrame:
    """``rows`` plus ``name``: the label of the genre's first keyword rule found in ``text``, else ''."""
    rules = keyword_rules(label_rules, L.normalize_for_keywords)
    found = with_first_rule(rows, F.col("genre"), L.normalize_for_keywords(text), rules, "_first", texts)
    return found.withColumn(name, F.coalesce("_first.label", F.lit(""))).drop("_first")


def keep_allowed_labels(rows: DataFrame, label_rules: DataFrame) -> DataFrame:
    df = with_label_context(rows, label_rules)
    return drop_context(df.withColumn("kept", L.keep_allowed(F.col("subgenre"), allowed_for(F.col("genre")))))


def classify_by_keywords(rows: DataFrame, label_rules: DataFrame, hint: Column | None = None) -> DataFrame:
    text = F.concat_ws(" ", F.coalesce(hint if hint is not None else F.lit(""), F.lit("")), F.coalesce("description", F.lit("")))
    return _with_guess(rows, label_rules, text, "guess")


def fallback_label(rows: DataFrame, hint: Column | None = None) -> DataFrame:
    h = F.coalesce(hint if hint is not None else F.lit(""), F.lit(""))
    txt = F.concat_ws(" ", F.coalesce(F.col("description"), F.lit("")), h)
    return rows.withColumn("label", L.fallback_label(txt, F.col("genre")))


def drop_forbidden_labels(rows: DataFrame, label_rules: DataFrame, per_label: bool = False) -> DataFrame:
    """Check the whole subgenre text, or each of its labels when ``per_label``."""
    df = with_label_context(rows, label_rules)

    def check(subgenre: Column) -> Column:
        return L.drop_forbidden(F.col("genre"), subgenre, allowed_for(F.lit(L.VARIETY)))

    sub = L.each_label(F.col("subgenre"), check) if per_label else check(F.col("subgenre"))
    return drop_context(df.withColumn("subgenre", sub))


def drop_conflicting_labels(rows: DataFrame, label_rules: DataFrame, per_label: bool = False) -> DataFrame:
    """Check the whole subgenre text, or each of its labels when ``per_label``."""
    df = with_label_context(rows, label_rules)

    def check(subgenre: Column) -> Column:
        return L.drop_conflicting(F.col("genre"), subgenre, allowed_for(F.lit(L.DRAMA)))

    sub = L.each_label(F.col("subgenre"), check) if per_label else check(F.col("subgenre"))
    return drop_context(df.withColumn("subgenre", sub))


def repair_labels(
    rows: DataFrame, label_rules: DataFrame, hint: Column | None = None, texts: DataFrame | None = None
) -> DataFrame:
    """``rows`` plus ``repaired``.

    ``texts`` may name an earlier table with the same genres, descriptions and
    hints.  Keywords are then searched there, so ``rows`` is computed only once.
    """
    hint = F.coalesce(hint if hint is not None else F.lit(""), F.lit(""))
    genre, subgenre, allowed = F.col("genre"), F.col("subgenre"), allowed_for(F.col("genre"))
    text = F.concat_ws(" ", hint, F.coalesce("description", F.lit("")))
    # The labels of all genres are attached last, so that the search doesn't shuffle them with every row.
    df = with_label_context(_with_guess(rows, label_rules, text, "_guess", texts), label_rules)
    fixed = L.repair(genre, subgenre, F.col("description"), hint, allowed, F.col("_guess"), allowed_for(F.lit(L.DRAMA)))
    return drop_context(df.withColumn("repaired", fixed)).drop("_guess")


def reclassify_by_hint(rows: DataFrame, hint: Column) -> DataFrame:
    s = L.reclassify(hint, F.col("genre"), F.col("subgenre"))
    return rows.withColumn("_gs", s).withColumn("genre", F.col("_gs.genre")).withColumn(
        "subgenre", F.col("_gs.subgenre")
    ).drop("_gs")


def fold_genres(rows: DataFrame) -> DataFrame:
    s = L.fold(F.col("genre"), F.col("subgenre"))
    return rows.withColumn("_gs", s).withColumn("genre", F.col("_gs.genre")).withColumn(
        "subgenre", F.col("_gs.subgenre")
    ).drop("_gs")


def label_quality_report(rows: DataFrame, label_rules: DataFrame, sentinel: str = "정보 없음") -> DataFrame:
    """Per genre: rows, blank subgenres, rows wholly allowed, and rows with some unknown label."""
    df = with_label_context(rows, label_rules)
    allowed = F.coalesce(allowed_for(F.col("genre")), F.array().cast("array<string>"))
    labels = F.filter(L.split_labels(F.col("subgenre")), lambda x: x != "")
    blank = F.col("subgenre").isNull() | (F.col("subgenre") == "") | (F.col("subgenre") == sentinel)
    all_ok = (F.size(labels) > 0) & F.forall(labels, lambda x: F.array_contains(allowed, x))
    return df.groupBy("genre").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(blank, 1)).alias("blank"),
        F.count(F.when(~blank & all_ok, 1)).alias("all_allowed"),
        F.count(F.when(~blank & ~all_ok, 1)).alias("some_unknown"),
    )


def relabel_cache(rows: DataFrame, label_rules: DataFrame) -> DataFrame:
    """``rows`` plus ``relabelled``, the labels that suit the genre, and ``removed``; each label is judged on its own."""
    genre = F.col("genre")
    found = F.filter(F.transform(F.split(F.coalesce("subgenre", F.lit("")), ","), strip_ws), lambda x: x != "")

    def allowed(g: Column, label: Column) -> Column:
        return F.coalesce(F.array_contains(allowed_for(g), label), F.lit(False))

    def clashes(label: Column) -> Column:
        wrong = (
            F.when(genre == L.FILM, allowed(F.lit(L.VARIETY), label) | (label == L.CRIME_THRILLER))
            .when(genre == L.DRAMA, F.lit(True))
            .when(genre == L.VARIETY, label.isin(L.DRAMA_ONLY_LABELS))
            .otherwise(F.lit(False))
        )
        return wrong & ~allowed(genre, label) & (label != L.COMEDY)

    judged = with_label_context(rows, label_rules).withColumn("_found", found)
    kept = F.array_join(F.filter("_found", lambda x: ~clashes(x)), ", ")
    return drop_context(judged.withColumns({"relabelled": kept, "removed": F.filter("_found", clashes)})).drop("_found")
