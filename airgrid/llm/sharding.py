"""Balanced, contiguous shards of a document table, cut on a global byte prefix sum.

Only narrow rows (id, size, checksum) are sorted; texts never leave the scan.
Documents are range-partitioned by id, each partition's byte total is summed,
and the running totals of the partitions before it turn every local prefix
sum into a global one.  Shard boundaries lie at equal shares of all bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airgrid.plans.store import cut_lineage
from airgrid.sources.tables import read_table


def _placed(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``bytes_before`` and ``rows_before``: global exclusive prefix sums in partition order."""
    totals = rows.groupBy("_part").agg(F.sum("size").alias("_bytes"), F.count("*").alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_bytes_offset"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_offset"),
    )
    within = Window.partitionBy("_part").orderBy(*order)
    return (
        rows.withColumn("_bytes_here", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .withColumn("_rows_here", F.row_number().over(within) - 1)
        .join(F.broadcast(offsets), "_part")  # at most one row per shuffle partition
        .withColumn("bytes_before", F.col("_bytes_offset") + F.col("_bytes_here"))
        .withColumn("rows_before", F.col("_rows_offset") + F.col("_rows_here"))
    )


def shard_by_bytes(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Assign every row of ``docs`` (doc_id, text) to one of ``shards`` contiguous shards of near-equal bytes.

    Returns doc_id, size (UTF-8 bytes plus one separator; a NULL text has
    size 1), text_crc32 (of the UTF-8 bytes; 0 for NULL), shard, and slot (the
    row's place inside its shard, from 0).  A row belongs to the shard that
    holds the middle of its byte range, so a shard differs from the equal
    share by less than one document.  Rows follow doc_id order, NULL ids
    first; repeated rows keep separate slots.  An empty table gives no rows.
    Other columns are ignored.
    """
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id",
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body).cast("long").alias("text_crc32"),
        F.monotonically_increasing_id().alias("_seq"),  # splits a hot repeated id over partitions
    )
    order = [F.col(c) for c in ("doc_id", "size", "text_crc32", "_seq")]
    rows = cut_lineage(rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    placed = _placed(rows, order)
    total = rows.agg(F.sum("size").alias("_total"))
    middle = 2 * F.col("bytes_before") + F.col("size")  # twice the middle: stays a whole number
    sharded = placed.crossJoin(F.broadcast(total)).withColumn(  # one row
        "shard", F.least(F.lit(shards - 1), F.floor(middle / (2 * F.col("_total")) * shards)).cast("int")
    )
    first = sharded.groupBy("shard").agg(F.min("rows_before").alias("_first"))
    return sharded.join(F.broadcast(first), "shard").select(  # one row per shard
        "doc_id", "size", "text_crc32", "shard", (F.col("rows_before") - F.col("_first")).cast("long").alias("slot")
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes."""
    sharded = shard_by_bytes(read_table(spark, data_dir, "documents"))
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
