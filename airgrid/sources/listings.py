"""Stored listing CSV files: parsing, layouts and derived ID / cache tables.

Each ``listing_files`` row holds one whole CSV file.  Splitting a file into
records must track quotes across newlines, which no Spark expression does, so
a small tokenizer runs per file inside ``mapInArrow`` and emits one row per
record with its header.  Everything after that is Spark: layout grouping by
header, field mapping by column name, type checks and quarantine, and the
ID and cache aggregates.  A file is the unit of work, so parsing spreads over
tasks as the number of files grows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airgrid.functions.text import utc_date
from airgrid.sources.tables import SIX_FIELDS

LISTING_FIELDS = [
    "program_id", "channel", "airtime", "title", "episode", "genre", "subgenre", "runtime",
    "description", "thumbnail", "age_rating", "cast",
]
LISTING_COLUMNS = ["file_name", "line_no", *LISTING_FIELDS]

RECORD_SCHEMA = (
    "file_name string, written_at timestamp, layout string, header array<string>, "
    "line_no int, fields array<string>, open_quote boolean"
)
RECORD_COLUMNS = ["file_name", "written_at", "layout", "header", "line_no", "fields", "open_quote"]

# An optional quoted part (its closing quote may be missing at the end), plain text, and the separator.
_FIELD = re.compile(r'(?:"((?:[^"]++|"")*+)("|\Z))?([^,\n]*)(,|\n|\Z)')

BOM = "﻿"


def split_records(content: str) -> list[tuple[list[str], bool]]:
    """CSV records of ``content`` as (fields, ended_inside_open_quote).

    Fields are separated by commas and records by LF; a field that starts with
    a double quote runs to the matching quote, with doubled quotes inside
    standing for one.  A final newline does not start an empty record.
    """
    records, fields, at = [], [], 0
    while at < len(content) or fields:
        found = _FIELD.match(content, at)
        quoted, closing, plain, separator = found.groups()
        fields.append((quoted or "").replace('""', '"') + plain)
        at = found.end()
        if separator != ",":
            records.append((fields, closing == ""))
            fields = []
    return records


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records after the header; a file without any gives one row without ``line_no``, which tells its layout.

    Each file's records are passed on before the next file is split.
    """
    for pdf in batches:
        for name, written, content in zip(pdf["file_name"], pdf["written_at"], pdf["content"]):
            if content is None:
                continue
            text = content[1:] if content.startswith(BOM) else content
            recs = split_records(text)
            if not recs:
                continue
            header, _ = recs[0]
            layout = ",".join(header)
            numbered = list(enumerate(recs[1:], start=1)) or [(None, (None, None))]
            rows = [(name, written, layout, header, no, fields, open_quote) for no, (fields, open_quote) in numbered]
            yield pd.DataFrame(rows, columns=RECORD_COLUMNS).astype({"line_no": "Int32", "open_quote": "boolean"})


def _records_by_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``_records`` of one file after the other, so that only one at a time is held as a Python text."""
    for batch in batches:
        schema = pa.schema([
            batch.schema.field("file_name"), batch.schema.field("written_at"), ("layout", pa.string()),
            ("header", pa.list_(pa.string())), ("line_no", pa.int32()), ("fields", pa.list_(pa.string())),
            ("open_quote", pa.bool_()),
        ])
        files = (batch.slice(at, 1).to_pandas() for at in range(batch.num_rows))
        for records in _records(files):
            yield pa.RecordBatch.from_pandas(records, schema, preserve_index=False)


def listing_records(files: DataFrame, with_empty: bool = False) -> DataFrame:
    """One row per CSV record after the header, with its file's header and layout.

    ``with_empty`` adds a row without ``line_no`` for each file that holds a header only.
    """
    records = files.select("file_name", "written_at", "content").mapInArrow(_records_by_file, RECORD_SCHEMA)
    return records if with_empty else records.where(F.col("line_no").isNotNull())


_INT = "^-?[0-9]+$"


def _int_field(v: Column, kind: str) -> tuple[Column, Column]:
    """(value, ok) of an optional integer field: '' and absent are NULL; other non-integers fail."""
    blank = v.isNull() | (v == "")
    ok = blank | v.rlike(_INT) & v.try_cast(kind).isNotNull()
    return F.when(~blank, v.try_cast(kind)), ok


def typed_records(records: DataFrame) -> DataFrame:
    """Records mapped by header name, typed, with ``reason`` NULL for well-formed ones."""
    by_name = F.map_from_arrays(F.col("header"), F.col("fields"))
    count_ok = F.size("fields") == F.size("header")
    cols: dict[str, Column] = {f: F.when(count_ok, F.try_element_at(by_name, F.lit(f))) for f in LISTING_FIELDS}
    pid, pid_ok = _int_field(cols["program_id"], "bigint")
    rt, rt_ok = _int_field(cols["runtime"], "int")
    reason = (
        F.when(F.col("open_quote"), F.lit("open_quote"))
        .when(~count_ok, F.lit("field_count"))
        .when(~pid_ok, F.lit("bad_program_id"))
        .when(~rt_ok, F.lit("bad_runtime"))
    )
    fields = [
        pid.alias("program_id") if f == "program_id" else rt.alias("runtime") if f == "runtime" else cols[f].alias(f)
        for f in LISTING_FIELDS
    ]
    return records.select("file_name", "written_at", "layout", "line_no", *fields, reason.alias("reason"))


def _dedupe_headers(records: DataFrame) -> DataFrame:
    """Headers with a repeated column name cannot be mapped by name; such records are malformed."""
    return records.withColumn(
        "fields", F.when(F.size(F.array_distinct("header")) == F.size("header"), F.col("fields")).otherwise(F.array().cast("array<string>"))
    )


def read_listings(files: DataFrame, with_written_at: bool = False) -> DataFrame:
    """Well-formed listing records of every layout, typed."""
    typed = typed_records(_dedupe_headers(listing_records(files))).where(F.col("reason").isNull())
    cols = [*LISTING_COLUMNS, "written_at"] if with_written_at else LISTING_COLUMNS
    return typed.select(*cols)


def listing_quarantine(files: DataFrame) -> DataFrame:
    """Malformed records with file name, record number and reason."""
    typed = typed_records(_dedupe_headers(listing_records(files)))
    return typed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "layout", "reason")


def listing_layouts(files: DataFrame) -> DataFrame:
    """Files and records per header layout."""
    recs = typed_records(_dedupe_headers(listing_records(files, with_empty=True)))
    return recs.groupBy("layout").agg(
        F.count_distinct("file_name").alias("files"),
        F.count("line_no").alias("records"),
        F.count(F.when(F.col("line_no").isNotNull() & F.col("reason").isNotNull(), 1)).alias("malformed"),
    )


def file_date(file_name: Column) -> Column:
    """The yyyy-MM-dd date that starts the last path segment, else NULL."""
    seg = F.element_at(F.split(file_name, "/"), -1)
    return F.try_to_date(F.regexp_extract(seg, "^([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd")


def daily_ids(listings: DataFrame) -> DataFrame:
    """(file_date, program_id) of well-formed daily records with an ID."""
    return listings.select(file_date(F.col("file_name")).alias("file_date"), "program_id").where(
        F.col("file_date").isNotNull() & F.col("program_id").isNotNull()
    )


def last_program_id(listings: DataFrame, run_date) -> DataFrame:
    """One row: the largest ID of daily files dated before ``run_date``, or 0."""
    ids = daily_ids(listings).where(F.col("file_date") < F.lit(run_date).cast("date"))
    return ids.agg(F.coalesce(F.max("program_id"), F.lit(0)).cast("bigint").alias("last_id"))


def program_id_audit(listings: DataFrame) -> DataFrame:
    """Per file date: rows, ID range, repeats, gaps and IDs also used on another date.

    The overlap test groups by ID (a shuffle on ID, which spreads evenly),
    so no date's IDs are ever collected in one place.
    """
    ids = daily_ids(listings)
    per_id = ids.groupBy("file_date", "program_id").agg(F.count(F.lit(1)).alias("n"))
    dates_per_id = per_id.groupBy("program_id").agg(F.count(F.lit(1)).alias("dates"))
    flagged = per_id.join(dates_per_id, "program_id")
    return flagged.groupBy("file_date").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.min("program_id").alias("min_id"),
        F.max("program_id").alias("max_id"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("repeated"),
        (F.max("program_id") - F.min("program_id") + 1 - F.count(F.lit(1))).cast("bigint").alias("gaps"),
        F.count(F.when(F.col("dates") > 1, 1)).cast("bigint").alias("overlaps"),
    )


def listing_files_to_cache(listings_with_time: DataFrame) -> DataFrame:
    """A title cache seeded from listing records: the latest written record per title wins."""
    rows = listings_with_time.where(F.col("title").isNotNull() & (F.col("title") != ""))
    best = rows.groupBy("title").agg(
        F.max_by(F.struct(*SIX_FIELDS, "written_at"), F.struct("written_at", "file_name", "line_no")).alias("b")
    )
    return best.select(
        "title", *[F.col(f"b.{f}").alias(f) for f in SIX_FIELDS], utc_date(F.col("b.written_at")).alias("updated_on")
    )
