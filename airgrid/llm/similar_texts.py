"""Join texts whose word-shingle sets have a high Jaccard similarity, and group them by their links.

Every text is a set of hashed shingles.  In an order that puts rare shingles
first, two similar sets must share one of their first few (the prefix), so
texts meet on prefix shingles only; lengths, the positions of the shared
shingle and the sets' profiles rule out more pairs, and each pair left is
verified once.

A group of n near copies has n * n / 2 links, which nobody needs to list.  So
texts are first compared with one leader per shingle, the text with the fewest
rare shingles of its own.  Afterwards only pairs between different groups are
still open, and these are compared in full, so no link between groups is lost.

Shingles are 64-bit hashes: unequal shingles count as equal with a chance of 2**-64.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm.components import connected_components
from airgrid.plans.store import cut_lineage
from airgrid.sources.tables import read_table

SHINGLE = 5
PERCENT = 75
COUNTERS = 1 << 20  # shingles are counted by so many hash values; the order needs no exact counts
COUNTER_PARTS = 16
SLOTS = 1 << 22
CHARS_AT_ONCE = 1 << 21  # text that a task splits into words at a time
MULTIPLIER = 0x9E3779B97F4A7C15


def shingle_sets(texts: list[str | None], width: int = SHINGLE) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``width`` words, A-Z in lower case.

    A shorter text is one shingle; one without words has none.
    """
    sizes = np.cumsum([len(t or "") for t in texts]) // CHARS_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1), len(texts)]
    return [s for a, b in zip(cuts, cuts[1:]) for s in _shingle_sets(texts[a:b], width)]


def _shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    found = [(t or "").encode("utf-8", "replace").lower().split() for t in texts]
    words = np.array([w for f in found for w in f], dtype=object)
    hashes = pd.util.hash_array(words) if len(words) else np.zeros(0, np.uint64)
    factors = [np.uint64(pow(MULTIPLIER, j + 1, 1 << 64)) for j in range(width)]

    def mixed(sums: np.ndarray) -> np.ndarray:
        sums = (sums ^ (sums >> np.uint64(31))) * factors[0]
        return sums ^ (sums >> np.uint64(29))

    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for j, factor in enumerate(factors):
        runs += hashes[j : j + len(runs)] * factor
    runs, sets, at = mixed(runs), [], 0
    for f in found:
        if len(f) >= width:
            sets.append(np.unique(runs[at : at + len(f) - width + 1]))
        else:
            whole = (hashes[at : at + len(f)] * np.array(factors[: len(f)], np.uint64)).sum(keepdims=True)
            sets.append(mixed(whole + np.uint64(len(f))) if f else runs[:0])
        at += len(f)
    return sets


def set_id(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def profile(shingles: np.ndarray) -> bytes | None:
    """How many shingles fall into each of many equal hash ranges, two to four on average; None if a count needs over a byte."""
    bits = max(1, len(shingles).bit_length() - 2)
    counts = np.bincount((shingles >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return counts.astype(np.uint8).tobytes() if counts.max() < 256 else None


def may_overlap(a: bytes | None, b: bytes | None, percent: int = PERCENT) -> bool:
    """Suffix filter: two sets cut at the same hashes share at most the smaller count of every range."""
    if a is None or b is None:
        return True
    fewer, more = sorted((np.frombuffer(x, np.uint8).astype(np.int64) for x in (a, b)), key=len)
    more = more.reshape(len(fewer), -1).sum(axis=1)
    return (100 + percent) * np.minimum(fewer, more).sum() >= percent * (fewer.sum() + more.sum())


def packed(counts: np.ndarray) -> bytes:
    return zlib.compress(counts.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.int64)


def _summed(partials: DataFrame) -> np.ndarray:
    """Add up counter parts (part, task, counts) in two steps, so that no group grows with the number of tasks squared."""

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(unpacked(c) for c in rows["counts"])
        return pd.DataFrame({"part": [rows["part"][0]], "task": [rows["task"][0] // 256], "counts": [packed(total)]})

    schema = "part int, task int, counts binary"
    some = partials.groupBy("part", F.floor(F.col("task") / 256)).applyInPandas(add, schema)
    rows = some.groupBy("part").applyInPandas(add, schema).collect()  # COUNTERS numbers in all
    counts = np.zeros((COUNTER_PARTS, COUNTERS // COUNTER_PARTS), np.int64)
    for row in rows:
        counts[row["part"]] = unpacked(row["counts"])
    return counts.ravel()


def describe_sets(docs: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Per row of ``docs`` (doc_id, text): doc_id, set_id, n_shingles, profile; and how often shingles occur, by hash value."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            sets = shingle_sets(batch["text"].tolist())
            if sets:
                counts += np.bincount((np.concatenate(sets) >> np.uint64(44)).astype(np.int64), minlength=COUNTERS)
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "set_id": [set_id(s) for s in sets], "n_shingles": [len(s) for s in sets],
                "profile": [profile(s) for s in sets],
                "part": pd.array([None] * len(sets), "Int32"), "task": 0, "counts": None,
            })
        yield pd.DataFrame({
            "doc_id": None, "set_id": 0, "n_shingles": 0, "profile": None,
            "part": pd.array(range(COUNTER_PARTS), "Int32"), "task": TaskContext.get().partitionId(),
            "counts": [packed(c) for c in np.split(counts, COUNTER_PARTS)],
        })

    schema = "doc_id string, set_id long, n_shingles long, profile binary, part int, task int, counts binary"
    named = docs.select(F.col("doc_id").cast("string"), "text")  # text keeps ids exact
    scanned = cut_lineage(named.mapInPandas(scan, schema).withColumn("doc_id", F.col("doc_id").cast("long")))
    counts = _summed(scanned.where("part is not null").select("part", "task", "counts"))
    return scanned.where("part is null").select("doc_id", "set_id", "n_shingles", "profile"), counts


def prefix_shingles(docs: DataFrame, counts: np.ndarray, percent: int) -> DataFrame:
    """The prefix of every set, rare shingles first: shingle, set_id, place (from 0), n (size of the set)."""
    shared = docs.sparkSession.sparkContext.broadcast(counts.astype(np.float32))  # COUNTERS numbers

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done: set[int] = set()  # copies within a task give their prefix once
        for batch in batches:
            parts = []
            for shingles in shingle_sets(batch["text"].tolist()):
                n, name = len(shingles), set_id(shingles)
                if n and name not in done:
                    done.add(name)
                    order = np.argsort(shared.value[(shingles >> np.uint64(44)).astype(np.int64)], kind="stable")
                    first = order[: n - -(-percent * n // 100) + 1]
                    parts.append((shingles[first].view(np.int64), name, n))
            if parts:
                lengths = [len(p[0]) for p in parts]
                yield pd.DataFrame({
                    "shingle": np.concatenate([p[0] for p in parts]), "set_id": np.repeat([p[1] for p in parts], lengths),
                    "place": np.concatenate([np.arange(m, dtype=np.int32) for m in lengths]),
                    "n": np.repeat(np.array([p[2] for p in parts], np.int32), lengths),
                })

    return docs.select("text").mapInPandas(scan, "shingle long, set_id long, place int, n int")


def may_link(n: Column, place: Column, other_n: Column, other_place: Column, percent: int) -> Column:
    """Length and position filter for two sets that first meet at these places of their prefixes."""
    most_shared = 1 + F.least(n - place - 1, other_n - other_place - 1)
    return (100 * F.least(n, other_n) >= percent * F.greatest(n, other_n)) & (
        (100 + percent) * most_shared >= percent * (n + other_n)
    )


def linked(a: np.ndarray, b: np.ndarray, percent: int = PERCENT) -> bool:
    """Whether two sets reach the similarity."""
    return (100 + percent) * len(np.intersect1d(a, b, assume_unique=True)) >= percent * (len(a) + len(b))


def overlapping(pairs: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose profiles allow the similarity; this spares reading most sets that aren't similar."""
    wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    profiles = described.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.first("profile").alias("profile"))

    @F.pandas_udf("boolean")
    def possible(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([may_overlap(x, y, percent) for x, y in zip(a, b)], dtype=bool)

    one, other = (profiles.select(F.col("set_id").alias(c), F.col("profile").alias(f"_{c}")) for c in ("a", "b"))
    return pairs.join(one, "a").join(other, "b").where(possible("_a", "_b")).select("a", "b")


def verified(pairs: DataFrame, docs: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that really are similar."""
    pairs = cut_lineage(overlapping(cut_lineage(pairs), described, percent))
    sets = sets_of(docs, described, pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct())

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        unsigned = (x.astype(np.int64).view(np.uint64) for pair in zip(a, b, strict=True) for x in pair)  # as sorted
        return pd.Series([linked(x, y, percent) for x, y in zip(unsigned, unsigned)], dtype=bool)

    one, other = (sets.select(F.col("set_id").alias(c), F.col("shingles").alias(f"_{c}")) for c in ("a", "b"))
    return pairs.join(one, "a").join(other, "b").where(similar("_a", "_b")).select("a", "b")


def sets_of(docs: DataFrame, described: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingles of the ``wanted`` sets (set_id), each read from a document that has it.

    Texts aren't shuffled for this.  A bit per hashed doc_id tells the scan
    which texts may be wanted; a few others that share a bit do no harm.
    """
    holder = F.min(F.coalesce("doc_id", F.lit(-1)))
    slot = F.pmod(F.xxhash64("_id"), F.lit(SLOTS)).cast("int").alias("slot")
    holders = described.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(holder.alias("_id"))
    marked = np.zeros(SLOTS, bool)
    marked[holders.select(slot).distinct().toPandas()["slot"].to_numpy(int)] = True  # SLOTS numbers at most
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(marked))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marked = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            found = [s for s in shingle_sets(batch["text"][marked[batch["slot"].to_numpy(int)]].tolist()) if len(s)]
            if found:
                yield pd.DataFrame({"set_id": [set_id(s) for s in found], "shingles": [s.view(np.int64) for s in found]})

    texts = docs.select(F.coalesce("doc_id", F.lit(-1)).alias("_id"), "text").select(slot, "text")
    return texts.mapInPandas(scan, "set_id long, shingles array<long>").dropDuplicates(["set_id"])


def group_similar(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    Two texts link when their shingle sets overlap in ``percent`` of their
    union; component_id is the smallest doc_id reachable by links.  NULL,
    empty and blank texts have no shingles and link with nothing, themselves
    excepted.  A NULL doc_id takes part but never names a group; rows that
    repeat an id are separate texts.  Other columns are ignored.
    """
    described, counts = describe_sets(docs)
    # One exchange serves both the leader of every shingle and the join back to it.
    met = prefix_shingles(docs, counts, percent).repartition("shingle")
    leaders = met.groupBy("shingle").agg(
        F.min("set_id").alias("_least"), F.max("set_id").alias("_most"), F.min(F.struct("place", "set_id", "n")).alias("leader")
    )
    shared = cut_lineage(met.join(leaders.where("_least < _most").drop("_least", "_most"), "shingle"))

    def pairs(a: Column, b: Column, possible: DataFrame) -> DataFrame:
        return possible.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a < b").distinct()

    led = shared.where(may_link(F.col("n"), F.col("place"), F.col("leader.n"), F.col("leader.place"), percent))
    links = cut_lineage(verified(pairs(F.col("set_id"), F.col("leader.set_id"), led), docs, described, percent))
    groups = connected_components(links)

    def grouped(rows: DataFrame, by: str, name: str) -> DataFrame:
        known = groups.select(F.col("node").alias("_node"), F.col("component").alias("_component"))
        joined = rows.join(known, F.col(by) == F.col("_node"), "left")
        return joined.withColumn(name, F.coalesce("_component", by)).drop("_node", "_component")

    flat = shared.select("shingle", "set_id", "place", "n", F.col("leader.set_id").alias("_leader"))
    members = cut_lineage(grouped(grouped(flat, "set_id", "group"), "_leader", "_leader_group"))
    outsiders = members.where(F.col("group") != F.col("_leader_group")).select(
        "shingle", *(F.col(c).alias(f"o_{c}") for c in ("set_id", "place", "n", "group"))
    )
    open_pairs = outsiders.join(members, "shingle").where(
        (F.col("group") != F.col("o_group")) & may_link(F.col("n"), F.col("place"), F.col("o_n"), F.col("o_place"), percent)
    )
    more = verified(pairs(F.col("set_id"), F.col("o_set_id"), open_pairs), docs, described, percent)
    groups = connected_components(links.union(more))

    named = cut_lineage(grouped(described.drop("profile"), "set_id", "group"))
    first = named.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("_first"))
    return named.join(first, (F.col("n_shingles") > 0) & (named["group"] == first["group"]), "left").select(
        "doc_id", "n_shingles", F.coalesce("_first", "doc_id").alias("component_id")
    )


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, each with the group of similar texts it belongs to."""
    return group_similar(read_table(spark, data_dir, "documents"))


def keep_one_of_each(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group of similar texts: that of the smallest doc_id.

    Rows without an id or without words stay; rows that repeat an id stay or go together.
    """
    others = group_similar(docs, percent).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)
