"""Find secrets in texts with regular expressions, narrowed by a trigram inverted index.

Each rule's pattern is turned into a Boolean query over the trigrams that any
match must contain.  Every batch of texts gets an inverted index of those
trigrams; a rule's posting lists are intersected and united as its query says,
and only the texts left are searched with the pattern.  A rule without
mandatory trigrams searches every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from re import _parser as regex_parser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.sources.tables import read_table


class Rule(NamedTuple):
    """A kind of secret: its pattern, and the fewest characters of ``group`` that count as a find."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


KEYWORDS = "password|passwd|secret|token|api_?key"
RULES = (
    Rule("assign", rf"""(?ai)({KEYWORDS})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
    Rule("pem", r"-----BEGIN (?:RSA |EC |OPENSSH )?PRIVATE KEY-----"),
    Rule("hosting", r"gh[oprsu]_[A-Za-z0-9]{36}"),
)
MOST_LITERALS = 64  # alternatives followed before a query is closed


def literal_runs(parsed) -> list[set[str]]:
    """Sets of lower-case strings; every match of ``parsed`` contains at least one string of each set."""
    runs, current = [], {""}
    for op, value in parsed:
        name = str(op)
        if name == "LITERAL":
            options = {chr(value).lower()}
        elif name == "SUBPATTERN":
            options = whole_literals(value[-1])
        elif name == "BRANCH":
            parts = [whole_literals(p) for p in value[1]]
            options = None if None in parts else set().union(*parts)
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            inner = whole_literals(value[2])
            options = None if inner is None else inner | {""}
        else:
            options = None
        if options is None or len(current) * len(options) > MOST_LITERALS:
            runs.append(current)
            current = {""}
        else:
            current = {a + b for a in current for b in options}
    return [*runs, current]


def whole_literals(parsed) -> set[str] | None:
    """All strings that ``parsed`` can match, lower-cased, or None when they can't be listed."""
    runs = literal_runs(parsed)
    return runs[0] if len(runs) == 1 else None


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """An AND of ORs of ANDs: each clause lists trigram sets, one of which every match contains in full."""
    clauses = []
    for run in literal_runs(regex_parser.parse(pattern)):
        sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in run}
        if frozenset() not in sets:
            clauses.append([s for s in sets if not any(other < s for other in sets)])
    return clauses


def candidates(query: list[list[frozenset[str]]], postings: dict[str, set[int]], n: int) -> set[int] | range:
    """The texts that the postings leave for a query; all ``n`` when it has no clause."""
    found: set[int] | range = range(n)
    for clause in query:
        united = set().union(*(set.intersection(*(postings[t] for t in trigrams)) for trigrams in clause))
        found = united.intersection(found)
    return found


def search_batch(texts: list[str], rules: tuple[Rule, ...]) -> list[list[tuple[int, int, int]]]:
    """Per text, its finds as (start, index of the rule, end), in that order."""
    queries = [trigram_query(r.pattern) for r in rules]
    wanted = {t for q in queries for clause in q for trigrams in clause for t in trigrams}
    postings: dict[str, set[int]] = {t: set() for t in wanted}
    for i, text in enumerate(texts):
        lowered = text.lower()
        for t in wanted:
            if t in lowered:
                postings[t].add(i)
    finds: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for k, rule in enumerate(rules):
        pattern = re.compile(rule.pattern)
        for i in candidates(queries[k], postings, len(texts)):
            for m in pattern.finditer(texts[i]):
                if len(m[rule.group]) >= rule.least:
                    finds[i].append((m.start(), k, m.end()))
    return [sorted(f) for f in finds]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` (with a text column) plus ``finds``: an array of (kind, start, end) in code points, by start.

    Finds of one rule don't overlap; finds of different rules may.  A NULL or
    empty text has none.  Every row is kept and all other columns pass
    through; an existing ``finds`` column is replaced.
    """

    @F.pandas_udf("array<struct<kind string, start int, end int>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = search_batch(batch.fillna("").tolist(), rules)
            yield pd.Series([[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in f] for f in found])

    return docs.withColumn("finds", search("text"))


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret replaced by ``mask``; overlapping finds become one.  Rows and columns stay.

    ``n_chars``, where present, is set to the new length of a changed text.
    """

    @F.pandas_udf("string")
    def redact(texts: pd.Series, finds: pd.Series) -> pd.Series:
        def one(text: str | None, spans: list[dict]) -> str:
            text, parts, at = text or "", [], 0
            for span in spans:
                if span["start"] >= at:
                    parts += [text[at : span["start"]], mask]
                at = max(at, span["end"])
            return "".join([*parts, text[at:]])

        return pd.Series([one(t, f) for t, f in zip(texts, finds, strict=True)], dtype=object)

    searched = find_secrets(docs.withColumn("_finds_before", F.col("finds")) if "finds" in docs.columns else docs)
    text = F.when(F.size("finds") > 0, redact("text", "finds")).otherwise(F.col("text"))
    changed = searched.withColumn("_masked", text)
    if "n_chars" in docs.columns:
        length = F.when(F.size("finds") > 0, F.length("_masked")).otherwise(F.col("n_chars"))
        changed = changed.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    names = {"text": "_masked", "finds": "_finds_before"}
    return changed.select(*(F.col(names.get(c, c)).alias(c) for c in docs.columns))


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many secrets of each base kind it holds, a digest of them, and all finds as text."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    base = [r.kind for r in RULES[:3]]

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("finds", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, base),
        F.sha2(written(F.filter("finds", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        written(F.col("finds")).alias("spans"),
    )
