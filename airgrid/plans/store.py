"""Where jobs keep their state: listing, channel-listing and cache tables.

All state lives in partitioned Parquet tables under one root folder:

* ``listings/broadcast_date=D``: the numbered daily listing;
* ``channel_listings/broadcast_date=D/channel_name=C``: per-channel files;
* ``cache/snapshot_date=D/version=V``: the titles that a run for D changed, now and then all titles;
* ``cache_versions``: which version of each snapshot is current, and which one it changes;
* ``quarantine/broadcast_date=D``: rejected channel-days with their reason.

A run replaces exactly the partitions of its own dates, also those that no
longer have rows, so a rerun after a stop or a finish leaves the same rows.
A cache snapshot counts only once its version is published.  Readers pick
snapshots and IDs dated strictly before the run date, so a run never reads
what it is writing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from airgrid.sources.tables import CACHE_COLUMNS, SCHEMAS

OUTPUT_CONF = "spark.airgrid.output.dir"


def output_root(spark: SparkSession) -> str:
    """The state folder: ``spark.airgrid.output.dir``, else a folder in the session's checkpoint dir.

    A local session without either uses its warehouse folder.  A cluster needs
    a folder that all its machines share, so there one of them must be set.
    """
    conf = spark.conf
    root = conf.get(OUTPUT_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if ckpt:
        return ckpt.rstrip("/") + "/airgrid-state"
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"Set {OUTPUT_CONF} or spark.checkpoint.dir to a folder that all machines share")
    return conf.get("spark.sql.warehouse.dir").rstrip("/") + "/airgrid-state"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext at the session's checkpoint folder when it has none yet.

    ``spark.checkpoint.dir`` is used when set.  Otherwise checkpoints go to a
    folder under the state root.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        ckpt = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(ckpt or f"{output_root(spark)}/checkpoints")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and continue from there (survives executor loss)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_partitions(
    df: DataFrame, path: str, partition_cols: list[str], owned: Column | None = None, cluster_by: list[str] | None = None
) -> None:
    """Make ``df`` the whole content of the partitions that meet ``owned``, or of the whole table without it.

    Spark's dynamic overwrite leaves partitions alone for which ``df`` has no
    row.  An earlier partition that is now empty is therefore replaced by one
    row marked ``void``, which ``read_partitioned`` leaves out.

    With ``cluster_by`` rows are first rebalanced on those columns, so each
    task writes few files and a large date is split across several tasks.
    """
    if owned is not None:
        earlier = read_partitioned(df.sparkSession, path, df.schema)
        if earlier is not None:
            now = df.select(*partition_cols).distinct()
            emptied = cut_lineage(
                earlier.where(owned).select(*partition_cols).distinct().join(now, partition_cols, "left_anti")
            )
            if not emptied.isEmpty():
                df = df.unionByName(emptied.withColumn("void", F.lit(True)), allowMissingColumns=True)
    if cluster_by:
        df = df.hint("rebalance", *[F.col(c) for c in cluster_by])
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if owned is None else "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_partitioned(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame | None:
    """The rows of a table written by ``write_partitions``; None when it doesn't exist yet."""
    if not _exists(spark, path):
        return None
    fields = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    table = spark.read.schema(StructType([*fields, StructField("void", BooleanType())])).parquet(path)
    return table.where(F.col("void").isNull()).drop("void")


CACHE_DDL = (
    "title string, genre string, subgenre string, description string, thumbnail string, "
    "age_rating string, cast string, updated_on date, snapshot_date date"
)
POINTER_DDL = "snapshot_date date, version string, after_date date, after_version string, published_at timestamp"
CHANGES_IN_A_ROW = 30  # daily changes before a day's cache is written whole again


def publish(spark: SparkSession, root: str, dates: list, version: str | None, after: tuple | None = None) -> None:
    """Make ``version`` the current snapshot of ``dates``; None withdraws their snapshots.

    The first date's rows are changes to the snapshot ``after`` (date, version)
    or, without it, a whole cache.  Each later date changes the one before it.
    The pointers are appended as one small file, which appears whole or not at all.
    """
    if dates:
        earlier = [after or (None, None), *[(d, version) for d in dates[:-1]]]
        pointers = F.array(*[
            F.struct(
                F.lit(d).cast("date").alias("snapshot_date"), F.lit(version).cast("string").alias("version"),
                F.lit(on).cast("date").alias("after_date"), F.lit(v).cast("string").alias("after_version"),
            )
            for d, (on, v) in zip(dates, earlier, strict=True)
        ])
        rows = spark.range(1, numPartitions=1).select(F.inline(pointers)).withColumn("published_at", F.current_timestamp())
        rows.coalesce(1).write.mode("append").parquet(f"{root}/cache_versions")


def _snapshot_parts(spark: SparkSession, root: str, wanted: Column) -> list[tuple]:
    """The (date, version) parts of the newest published snapshot among the ``wanted`` dates, newest first.

    Reads the pointers, one small row per published day, on the driver.
    """
    if not _exists(spark, f"{root}/cache_versions"):
        return []
    pointers = spark.read.schema(POINTER_DDL).parquet(f"{root}/cache_versions")
    last = F.max_by("version", F.struct("published_at", F.coalesce("version", F.lit("")))).alias("version")
    newest = pointers.where(wanted).groupBy("snapshot_date").agg(last).where(F.col("version").isNotNull())
    part = newest.orderBy(F.desc("snapshot_date")).first()
    earlier = {(p.snapshot_date, p.version): (p.after_date, p.after_version) for p in pointers.collect()}
    parts, at = [], tuple(part) if part else (None, None)
    while at[1] is not None:
        parts.append(at)
        at = earlier[at]
    return parts


def _read_snapshot(spark: SparkSession, root: str, parts: list[tuple]) -> DataFrame:
    """Each title as its newest part has it."""
    names = [f"{day} {version}" for day, version in parts]
    table = spark.read.schema(f"{CACHE_DDL}, removed boolean, version string").parquet(f"{root}/cache")
    rows = table.where(F.concat_ws(" ", "snapshot_date", "version").isin(names))
    if len(parts) > 1:
        rest = [c for c in [*CACHE_COLUMNS, "removed"] if c != "title"]
        newest = rows.groupBy("title").agg(F.max_by(F.struct(*rest), "snapshot_date").alias("r"))
        rows = newest.select("title", "r.*").where(F.col("removed").isNull())
    return rows.select(*CACHE_COLUMNS)


def _changes(cache: DataFrame, before: DataFrame) -> DataFrame:
    """Titles of ``cache`` that ``before`` lacks or has with other values, and those it has lost, marked ``removed``."""
    rest = F.struct(*[c for c in CACHE_COLUMNS if c != "title"])
    nothing = F.lit(None).cast(cache.select(rest.alias("r")).schema["r"].dataType)
    both = cache.select("title", rest.alias("new"), nothing.alias("old")).union(
        before.select("title", nothing.alias("new"), rest.alias("old"))
    )
    pairs = both.groupBy("title").agg(F.max("new").alias("new"), F.max("old").alias("old"))
    changed = pairs.where(~F.col("new").eqNullSafe(F.col("old")))
    return changed.select("title", "new.*", F.when(F.col("new").isNull(), True).alias("removed"))


def write_cache_range(rows: DataFrame, root: str, dates: list) -> None:
    """Write the caches of ``dates`` (ascending) as a new version, then publish it.

    ``rows`` holds the whole cache of the first date and, for each later
    ``snapshot_date``, the titles that changed on it.  Of the first date, too,
    only the changes to the snapshot before it are stored, unless there is
    none or it already consists of many parts.  A run that stops before the
    last step leaves the earlier snapshots current.  Titles are unique per date.
    """
    spark, version = rows.sparkSession, uuid.uuid4().hex
    first = F.lit(dates[0]).cast("date")
    parts = _snapshot_parts(spark, root, F.col("snapshot_date") < first)
    after = parts[0] if parts and len(parts) <= CHANGES_IN_A_ROW else None
    if after:
        changes = _changes(rows.where(F.col("snapshot_date") == first), _read_snapshot(spark, root, parts))
        later = rows.where(F.col("snapshot_date") > first)
        rows = changes.withColumn("snapshot_date", first).unionByName(later, allowMissingColumns=True)
    else:
        rows = rows.withColumn("removed", F.lit(None).cast("boolean"))
    (
        rows.select(*CACHE_COLUMNS, "removed", "snapshot_date", F.lit(version).alias("version"))
        .hint("rebalance", F.col("snapshot_date"))
        .write.mode("append").partitionBy("snapshot_date", "version").parquet(f"{root}/cache")
    )
    publish(spark, root, dates, version, after)


def write_cache_snapshot(cache: DataFrame, root: str, run_date) -> None:
    """Store the cache of one day as ``write_cache_range`` does."""
    write_cache_range(cache.withColumn("snapshot_date", F.lit(run_date).cast("date")), root, [run_date])


def _newest_snapshot(spark: SparkSession, root: str, wanted: Column) -> DataFrame | None:
    parts = _snapshot_parts(spark, root, wanted)
    return _read_snapshot(spark, root, parts) if parts else None


def cache_snapshot_before(spark: SparkSession, root: str, run_date, seed: DataFrame) -> DataFrame:
    """The latest published cache snapshot dated before ``run_date``; ``seed`` when there is none."""
    found = _newest_snapshot(spark, root, F.col("snapshot_date") < F.lit(run_date).cast("date"))
    return seed.select(*CACHE_COLUMNS) if found is None else found


def read_cache_snapshot(spark: SparkSession, root: str, run_date) -> DataFrame:
    """The published snapshot of ``run_date``, without rows when there is none."""
    found = _newest_snapshot(spark, root, F.col("snapshot_date") == F.lit(run_date).cast("date"))
    return spark.createDataFrame([], CACHE_DDL).select(*CACHE_COLUMNS) if found is None else found


LISTING_DDL = (
    "program_id bigint, channel string, airtime string, title string, episode string, genre string, "
    "subgenre string, runtime int, description string, thumbnail string, age_rating string, cast string, "
    "seq bigint, broadcast_date date"
)


def listings_before(spark: SparkSession, root: str, run_date) -> DataFrame | None:
    table = read_partitioned(spark, f"{root}/listings", LISTING_DDL)
    if table is None:
        return None
    return table.where(F.col("broadcast_date") < F.lit(run_date).cast("date"))


__all__ = [
    "OUTPUT_CONF", "output_root", "cut_lineage", "write_partitions", "cache_snapshot_before",
    "write_cache_snapshot", "write_cache_range", "publish", "read_cache_snapshot", "listings_before", "SCHEMAS",
]
