"""Declared schemas of the input tables and readers for them.

Tables are read with their declared schema so a drifting file fails loudly
instead of changing types downstream.  Parquet scans keep predicate and
column pushdown: callers select and filter after ``read_table`` and Catalyst
pushes both into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "channel_list": _schema(("channel", S), ("channel_no", L), ("network", S), ("added_on", D)),
    "slot_feed": _schema(
        ("channel", S), ("broadcast_date", D), ("seq", L), ("airtime", S),
        ("raw_title", S), ("genre", S), ("landed_at", TS),
    ),
    "schedule_pages": _schema(
        ("page_id", L), ("channel", S), ("broadcast_date", D), ("fetched_at", TS), ("html", S),
    ),
    "title_cache": _schema(
        ("title", S), ("genre", S), ("subgenre", S), ("description", S), ("thumbnail", S),
        ("age_rating", S), ("cast", S), ("updated_on", D),
    ),
    "catalog_search": _schema(("query", S), ("content_type", S), ("fetched_at", TS), ("body", S)),
    "catalog_items": _schema(
        ("content_type", S), ("content_id", L), ("kind", S), ("fetched_at", TS), ("body", S),
    ),
    "search_pages": _schema(("query", S), ("kind", S), ("fetched_at", TS), ("html", S)),
    "llm_replies": _schema(("subject", S), ("kind", S), ("fetched_at", TS), ("reply", S)),
    "listing_files": _schema(("file_name", S), ("written_at", TS), ("content", S)),
    "label_rules": _schema(("priority", I), ("genre", S), ("label", S), ("keyword", S)),
    "title_overrides": _schema(
        ("priority", I), ("match_kind", S), ("keywords", T.ArrayType(S)), ("genre", S),
        ("subgenre", S), ("description", S), ("thumbnail", S), ("age_rating", S), ("cast", S),
    ),
}

SIX_FIELDS = ["genre", "subgenre", "description", "thumbnail", "age_rating", "cast"]
CACHE_COLUMNS = ["title", *SIX_FIELDS, "updated_on"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(path)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with a table's schema (for an absent optional input)."""
    return spark.createDataFrame([], SCHEMAS[name])


def read_optional(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet table that may not exist yet; absent gives an empty table."""
    try:
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    except Exception as err:  # only a missing path is tolerated
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return empty_table(spark, name)
        raise
