"""Language-model requests and landed replies: field fill and cast translation.

The library never calls a model.  It renders request rows (``subject``,
``kind``, ``prompt``) for titles that still miss fields and for casts written
in Latin script, and it parses the replies that an outside fetcher lands in
``llm_replies``.  Requests and replies are keyed by title or cast, so their
size follows distinct titles, not airings.  Parsing is native Spark array
code: replies are split into lines and each field takes its last labelled
value with ``filter`` and ``try_element_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airgrid import PLACEHOLDER, SENTINEL
from airgrid.functions.text import all_ascii, is_blank, squash_ws, strip_ws
from airgrid.sources.tables import SIX_FIELDS

_FAR = 9_000_000_000_000_000

# Reply labels per field, in the order lines are tested.
FIELD_LABELS = [
    ("genre", "장르:"),
    ("description", "설명:"),
    ("subgenre", "서브장르:"),
    ("thumbnail", "썸네일:"),
    ("age_rating", "연령등급:"),
    ("cast", "출연진:"),
]

# Genres a fill reply may choose from when the genre is unknown.
FILL_GENRES = ["드라마", "예능", "영화", "애니"]
# Ratings a fill reply may choose from.
FILL_RATINGS = ["전체 이용가", "12세 이상", "15세 이상", "19세 이상"]

# Line breaks recognised in replies (those of str.splitlines).
_LINE_BREAK = "\\r\\n|[\\n\\r\\u000b\\u000c\\u001c\\u001d\\u001e\\u0085\\u2028\\u2029]"


def latest_replies(replies: DataFrame, kind: str) -> DataFrame:
    """Per subject of one kind: the reply with the greatest fetched_at; ties to the smaller reply, NULL last."""
    row = F.struct(F.coalesce(-F.unix_micros("fetched_at"), F.lit(_FAR)).alias("t"), F.col("reply").isNull().alias("n"), "reply")
    return (
        replies.where((F.col("kind") == kind) & F.col("subject").isNotNull())
        .groupBy("subject")
        .agg(F.min(row)["reply"].alias("reply"))
    )


# ---------------------------------------------------------------- fill


def select_incomplete(rows: DataFrame) -> DataFrame:
    """Add ``selected``: any of the six fields is NULL or '' (the sentinel counts as filled)."""
    blank = F.lit(False)
    for f in SIX_FIELDS:
        blank = blank | is_blank(F.col(f))
    return rows.withColumn("selected", blank)


def _shown(c: Column) -> Column:
    return F.when(is_blank(c), F.lit(PLACEHOLDER)).otherwise(c)


def fill_prompt(title: Column, fields: dict[str, Column], allowed: Column) -> Column:
    """The fill request text for one title."""
    allowed_text = F.coalesce(F.nullif(F.array_join(F.coalesce(allowed, F.array().cast("array<string>")), ", "), F.lit("")), F.lit(PLACEHOLDER))
    genre_rule = F.when(
        is_blank(fields["genre"]),
        F.lit("장르가 비어 있으므로 " + ", ".join(FILL_GENRES) + " 중 하나로 정해 주세요.\n"),
    ).otherwise(F.lit(""))
    known = [F.concat(F.lit(f"{label} "), _shown(fields[field]), F.lit("\n")) for field, label in FIELD_LABELS]
    return F.concat(
        F.lit("제목: "), title, F.lit("\n"), *known,
        F.lit(f"\n위 편성 정보에서 '{PLACEHOLDER}'로 표시된 값을 찾아 같은 여섯 줄로 돌려주세요.\n"),
        genre_rule,
        F.lit("고를 수 있는 서브장르: "), allowed_text, F.lit("\n"),
        F.lit("고를 수 있는 연령등급: " + ", ".join(FILL_RATINGS)),
    )


def build_fill_prompts(incomplete: DataFrame, allowed_map: Column) -> DataFrame:
    """One fill request per selected title; ``allowed_map`` maps genre to its labels."""
    sel = incomplete.where("selected")
    fields = {f: F.col(f) for f in SIX_FIELDS}
    allowed = F.try_element_at(allowed_map, F.col("genre"))
    return sel.select(
        F.col("title").alias("subject"),
        F.lit("fill").alias("kind"),
        fill_prompt(F.col("title"), fields, allowed).alias("prompt"),
    ).groupBy("subject", "kind").agg(F.min("prompt").alias("prompt"))


def reply_lines(reply: Column) -> Column:
    """Non-empty reply lines, each stripped of white space."""
    lines = F.transform(F.split(F.coalesce(reply, F.lit("")), _LINE_BREAK), strip_ws)
    return F.filter(lines, lambda x: x != "")


def _line_field(line: Column) -> Column:
    """Name of the field whose label starts the line, in label order, else NULL."""
    out = F.lit(None).cast("string")
    for field, label in reversed(FIELD_LABELS):
        out = F.when(F.startswith(line, F.lit(label)), F.lit(field)).otherwise(out)
    return out


def parse_fill_reply(reply: Column) -> Column:
    """struct of the six fields: each the last non-empty labelled value, NULL when none."""
    lines = reply_lines(reply)
    out = []
    for field, label in FIELD_LABELS:
        vals = F.transform(F.filter(lines, _is_field_line(field)), _label_value(label))
        vals = F.filter(vals, lambda v: v != "")
        out.append(F.try_element_at(vals, F.lit(-1)).alias(field))
    return F.struct(*out)


def _is_field_line(field: str):
    return lambda x: _line_field(x) == field


def _label_value(label: str):
    return lambda x: strip_ws(F.replace(x, F.lit(label), F.lit("")))


def apply_fill_replies(rows: DataFrame, replies: DataFrame, only_missing: bool = False) -> DataFrame:
    """Overwrite the six fields from each title's latest fill reply; blanks become the sentinel.

    With ``only_missing`` a field that already has a value keeps it.
    Adds ``answered`` (a reply row has landed, even a failed one).
    """
    latest = latest_replies(replies, "fill").withColumn("_answered", F.lit(True))
    j = rows.join(latest, rows["title"] == latest["subject"], "left").drop("subject")
    parsed = parse_fill_reply(F.col("reply"))
    j = j.withColumn("_p", parsed)
    for f in SIX_FIELDS:
        start = F.when(is_blank(F.col(f)), F.lit(SENTINEL)).otherwise(F.col(f))
        filled = F.coalesce(F.col(f"_p.{f}"), start)
        j = j.withColumn(f, F.when(~is_blank(F.col(f)), F.col(f)).otherwise(filled) if only_missing else filled)
    return j.withColumn("answered", F.coalesce("_answered", F.lit(False))).drop("_p", "reply", "_answered")


def pending_fill_requests(incomplete: DataFrame, replies: DataFrame) -> DataFrame:
    """Selected titles (title, genre) with no landed fill reply row (a NULL reply counts as answered)."""
    landed = replies.where(F.col("kind") == "fill").select(F.col("subject").alias("title")).distinct()
    sel = incomplete.where("selected").select("title", "genre")
    return sel.join(landed, "title", "left_anti").distinct()


# ---------------------------------------------------------- translation


def select_untranslated(rows: DataFrame) -> DataFrame:
    """One row per distinct cast: ``selected`` when non-empty and entirely ASCII."""
    casts = rows.select("cast").distinct()
    sel = F.col("cast").isNotNull() & (F.col("cast") != "") & all_ascii(F.col("cast"))
    return casts.withColumn("selected", F.coalesce(sel, F.lit(False)))


def cast_names(cast: Column) -> Column:
    return F.filter(F.transform(F.split(cast, ","), strip_ws), lambda x: x != "")


def translation_prompt(names: Column) -> Column:
    """The translation request text for the names of one cast."""
    return F.concat(F.lit("출연진의 한글 이름을 쉼표로 이어 한 줄로 적어 주세요: "), F.array_join(names, ", "))


def build_translation_prompts(rows: DataFrame) -> DataFrame:
    """One translate request per distinct all-ASCII cast that names someone."""
    sel = select_untranslated(rows).where("selected").withColumn("names", cast_names(F.col("cast")))
    return sel.where(F.size("names") > 0).select(
        F.col("cast").alias("subject"),
        F.lit("translate").alias("kind"),
        "names",
        translation_prompt(F.col("names")).alias("prompt"),
    )


def tidy_translation(reply: Column) -> Column:
    t = F.regexp_replace(reply, "(?U)\\s*,\\s*", ", ")
    t = squash_ws(t)
    return F.regexp_replace(t, "^[, ]+|[, ]+$", "")


def apply_translations(casts: DataFrame, replies: DataFrame) -> DataFrame:
    """Per distinct cast: the tidied landed translation, else the cast itself; ``pending`` when none landed."""
    latest = latest_replies(replies, "translate").withColumn("_landed", F.lit(True))
    distinct = casts.select("cast").where(F.col("cast").isNotNull()).distinct()
    j = distinct.join(latest, distinct["cast"] == latest["subject"], "left")
    usable = F.col("reply").isNotNull() & (strip_ws(F.col("reply")) != "")
    return j.select(
        "cast",
        F.when(usable, tidy_translation(F.col("reply"))).otherwise(F.col("cast")).alias("translated"),
        (~F.coalesce(F.col("_landed"), F.lit(False))).alias("pending"),
    )
