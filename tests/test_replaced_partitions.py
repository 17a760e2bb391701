"""Reruns replace everything they own, on rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from airgrid.plans import store

D1, D2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
ROWS = "n int, broadcast_date date, channel string"


def _read(spark, path):
    return sorted(tuple(r) for r in store.read_partitioned(spark, path, ROWS).select("n", "broadcast_date", "channel").collect())


def test_emptied_partitions_lose_their_rows(spark, out_dir):
    path, keys = f"{out_dir}/t", ["broadcast_date", "channel"]
    own = F.col("broadcast_date") == F.lit(D1)
    first = spark.createDataFrame([(1, D1, "가[1]"), (2, D1, "b"), (3, D2, "b")], ROWS)
    store.write_partitions(first, path, keys, own)
    store.write_partitions(spark.createDataFrame([(4, D1, "b")], ROWS), path, keys, own)
    assert _read(spark, path) == [(3, D2, "b"), (4, D1, "b")]
    store.write_partitions(first.limit(0), path, keys, own)
    assert _read(spark, path) == [(3, D2, "b")]
    store.write_partitions(first.where("n = 1"), path, keys, own)
    assert _read(spark, path) == [(1, D1, "가[1]"), (3, D2, "b")]
    store.write_partitions(first.where("n = 2"), path, keys)
    assert _read(spark, path) == [(2, D1, "b")]


def test_unpublished_snapshot_is_not_read(spark, out_dir):
    def titles(name):
        return spark.createDataFrame([(name, None, None, None, None, None, None, D1)], store.CACHE_DDL.split(", snapshot_date")[0])

    def seen():
        return [r.title for r in store.cache_snapshot_before(spark, out_dir, D2, titles("seed")).collect()]

    assert seen() == ["seed"]
    store.write_cache_snapshot(titles("a"), out_dir, D1)
    assert seen() == ["a"]
    # A run that stopped after writing rows and before publishing them.
    stopped = titles("half").withColumn("snapshot_date", F.lit(D1)).withColumn("version", F.lit("zz"))
    stopped.write.mode("append").partitionBy("snapshot_date", "version").parquet(f"{out_dir}/cache")
    assert seen() == ["a"]
    store.write_cache_snapshot(titles("b"), out_dir, D1)
    assert seen() == ["b"]
    store.publish(spark, out_dir, [D1], None)
    assert seen() == ["seed"]


def test_snapshots_store_only_changes(spark, out_dir, monkeypatch):
    monkeypatch.setattr(store, "CHANGES_IN_A_ROW", 2)
    days = [D1 + dt.timedelta(n) for n in range(5)]
    caches = [{"a": "1", "b": None}, {"a": "1", "b": None, "c": "1"}, {"a": "2", "c": "1"}, {"a": "2", "b": "3", "c": "1"}]

    def write(day, cache):
        rows = [(title, genre, None, None, None, None, None, D1) for title, genre in cache.items()]
        store.write_cache_snapshot(spark.createDataFrame(rows, store.CACHE_DDL.split(", snapshot_date")[0]), out_dir, day)

    def read(day):
        return {r.title: r.genre for r in store.read_cache_snapshot(spark, out_dir, day).collect()}

    for day, cache in zip(days, caches):
        write(day, cache)
    assert [read(day) for day in days] == [*caches, {}]
    stored = spark.read.parquet(f"{out_dir}/cache").groupBy("snapshot_date").count().orderBy("snapshot_date").collect()
    assert [r["count"] for r in stored] == [2, 1, 2, 3]  # the fourth day is written whole again
    write(days[1], {"z": "9"})  # a rerun leaves later days as they were
    assert [read(day) for day in days[:4]] == [caches[0], {"z": "9"}, *caches[2:]]
