"""Remove long byte strings that occur more than once anywhere in a corpus.

A suffix array would bring equal strings together, but one entry per byte
doesn't fit any shuffle.  So only some suffixes are sorted: in every string of
``LENGTH`` bytes, the short gram with the smallest hash is its anchor.  Equal
strings have equal anchors at equal places, so anchors whose gram occurs once
can be left out, and the others are compared with the text around them.

The suffixes that start at anchors of one gram are put in order by
deep-shallow sorting: multikey quicksort for the first bytes, then a blind
trie for groups that still agree.  The same is done for the texts before the
anchors, read backwards.  Common prefixes of neighbours in both orders tell
which strings around an anchor occur elsewhere.

A gram may be very frequent.  Equal surroundings are told apart from others as
they stream by; a gram with too many different ones is split into halves of
its surroundings, which go through the same steps with longer grams.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.plans.store import cut_lineage
from airgrid.sources.tables import read_table

LENGTH = 400
GRAM = 128  # a power of two
REACH = LENGTH - GRAM  # an anchor lies at most so many bytes after the start of its string
SEGMENT = 1 << 22  # bytes of one text that are searched for anchors at a time
SHALLOW = 32  # bytes that quicksort looks at
MOST_TOGETHER = 2_000  # different surroundings of one gram that are sorted together
REMEMBERED = 50_000  # different surroundings that a task keeps in mind while it cuts them
BYTE_HASHES = np.random.default_rng(3).integers(0, 1 << 64, 256, np.uint64)
MULTIPLIER = 0x9E3779B97F4A7C15


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the anchors of all ``LENGTH``-byte strings of ``data`` lie, and the hashes of their grams."""
    places, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for start in range(0, len(data) - LENGTH + 1, SEGMENT):
        grams = BYTE_HASHES[np.frombuffer(data[start : start + SEGMENT + LENGTH - 1], np.uint8)]
        width = 1
        while width < GRAM:
            grams = grams[:-width] * np.uint64(pow(MULTIPLIER, width, 1 << 64)) + grams[width:]
            width *= 2
        grams = (grams ^ (grams >> np.uint64(32))) * np.uint64(MULTIPLIER)
        # The place in the low bits lets the first of equal grams win.
        low = np.uint64((1 << 23) - 1)
        smallest, width = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1
        while 2 * width <= REACH + 1:
            smallest = np.minimum(smallest[:-width], smallest[width:])
            width *= 2
        rest = REACH + 1 - width
        smallest = np.minimum(smallest[: len(smallest) - rest], smallest[rest:])
        chosen = np.unique(smallest & low).astype(np.int64)
        places.append(chosen + start)
        keys.append(grams[chosen])
    return np.concatenate(places), np.concatenate(keys)


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differing = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differing.bit_length() + 7) // 8


def blind_trie_order(strings: list[bytes], chosen: list[int]) -> list[int]:
    """``chosen`` in the order of its strings, by a trie that only knows where strings part.

    An inner node is a depth and a branch per byte there (-1 where a string
    ends).  A new string goes down blindly to some leaf, is compared with that
    leaf once, and then branches off at the depth where the two part.
    """

    def byte(i: int, depth: int) -> int:
        return strings[i][depth] if depth < len(strings[i]) else -1

    root: tuple | list = [chosen[0]]
    for i in chosen[1:]:
        node = root
        while isinstance(node, tuple):
            node = node[1].get(byte(i, node[0])) or next(iter(node[1].values()))
        leaf = node[0]
        depth = common_prefix(strings[i], strings[leaf])
        if depth == len(strings[i]) == len(strings[leaf]):
            node.append(i)
            continue
        above, node = None, root
        while isinstance(node, tuple) and node[0] < depth:
            above, node = node, node[1][byte(i, node[0])]
        if isinstance(node, tuple) and node[0] == depth:
            node[1][byte(i, depth)] = [i]
            continue
        fork = (depth, {byte(leaf, depth): node, byte(i, depth): [i]})
        if above is None:
            root = fork
        else:
            above[1][byte(i, above[0])] = fork
    ordered, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if isinstance(node, tuple):
            waiting += [node[1][b] for b in sorted(node[1], reverse=True)]
        else:
            ordered += node
    return ordered


def deep_shallow_order(strings: list[bytes]) -> list[int]:
    """The order of ``strings``: multikey quicksort to a shallow depth, blind tries beyond it."""
    ordered, waiting = [], [(list(range(len(strings))), 0)]
    while waiting:
        chosen, depth = waiting.pop()
        if len(chosen) < 2:
            ordered += chosen
        elif depth >= SHALLOW:
            ordered += blind_trie_order(strings, chosen)
        else:
            keys = [strings[i][depth : depth + 1] for i in chosen]
            pivot = keys[len(keys) // 2]
            parts: tuple[list[int], list[int], list[int]] = ([], [], [])
            for i, key in zip(chosen, keys, strict=True):
                parts[(key > pivot) - (key < pivot) + 1].append(i)
            waiting += [(parts[2], depth), (parts[1], depth + 1 if pivot else SHALLOW), (parts[0], depth)]
    return ordered


def repeated_offsets(before: list[bytes], after: list[bytes], low: int, high: int) -> list[tuple[int, int] | None]:
    """Per anchor, the smallest and largest offset in ``low`` to ``high`` whose string another anchor has too.

    The string of offset a takes a bytes before the anchor (``before`` holds
    them backwards) and the rest after it.  Two anchors share it when their
    texts agree that far on both sides, so only offsets at which neighbours in
    either order part need a look.
    """
    n, sides = len(after), []
    for strings in (before, after):
        order = deep_shallow_order(strings) if n > 2 else list(range(n))
        shared = [common_prefix(strings[a], strings[b]) for a, b in zip(order, order[1:])]
        sides.append((np.array(order), np.array(shared)))
    (before_order, before_shared), (after_order, after_shared) = sides
    offsets = np.unique(np.clip(np.r_[low, high, before_shared, LENGTH - after_shared], low, high))
    least, most = np.full(n, high + 1), np.full(n, -1)
    before_class, after_class = np.zeros(n, int), np.zeros(n, int)
    for offset in offsets:
        before_class[before_order] = np.r_[0, np.cumsum(before_shared < offset)]
        after_class[after_order] = np.r_[0, np.cumsum(after_shared < LENGTH - offset)]
        _, kind, count = np.unique(before_class * n + after_class, return_inverse=True, return_counts=True)
        repeated = count[kind] > 1
        least[repeated] = np.minimum(least[repeated], offset)
        most[repeated] = np.maximum(most[repeated], offset)
    return [(int(a), int(b)) if b >= 0 else None for a, b in zip(least, most, strict=True)]


SURROUNDINGS = "key long, low int, high int, text_key long, n_bytes int, place int, before int, piece binary, piece_key long"
COLUMNS = [c.split()[0] for c in SURROUNDINGS.split(", ")]


def surrounding(data: bytes, key: int, low: int, high: int, name: tuple[int, int], place: int, at: int) -> tuple | None:
    """What lies around the anchor at ``data[at]`` for strings of offsets ``low`` to ``high``; None if there is no such string."""
    low_here, high_here = max(low, LENGTH - (len(data) - at)), min(high, at)
    if low_here > high_here:
        return None
    start = max(0, at - high)
    piece = data[start : at + LENGTH - low]
    piece_key = xxhash.xxh3_64_intdigest(piece, at - start) - (1 << 63)
    return key, low, high, *name, place, at - start, piece, piece_key


def whole(row: tuple) -> tuple[int, int, int, int]:
    """The span (text_key, n_bytes, start, end) of all strings around a row's anchor."""
    _, low, high, text_key, n_bytes, place, before, piece, _ = row
    return text_key, n_bytes, place - min(high, before), place - max(low, LENGTH - len(piece) + before) + LENGTH


def settled(row: tuple) -> tuple:
    """A row whose strings are all known to be repeated: without a piece, its span in place and before, spread by text."""
    text_key, n_bytes, start, end = whole(row)
    return text_key, 0, 0, text_key, n_bytes, start, end, None, 0


def settle_copies(rows: Iterator[tuple]) -> Iterator[tuple]:
    """``rows`` of different places, of which only two with equal surroundings need to be compared; more are settled.

    So a passage that very many texts share sends few rows to the task that
    compares its gram.  Forgetting what was seen only sends more of them.
    """
    seen: dict[tuple[int, bytes], int] = {}
    for row in rows:
        times = seen.get(row[6:8], 0)
        if times == 2:
            yield settled(row)
            continue
        if len(seen) >= REMEMBERED:
            seen.clear()
            times = 0
        seen[row[6:8]] = times + 1
        yield row


def halves(row: tuple) -> Iterator[tuple]:
    """Split a row's offsets in two; the longer gram that all strings of a half contain becomes its key."""
    _, low, high, text_key, n_bytes, place, before, piece, _ = row
    middle = (low + high) // 2
    for a, b in ((low, middle), (middle + 1, high)):
        if a <= b and (half := surrounding(piece, 0, a, b, (text_key, n_bytes), place, before)):
            gram = piece[before - a : before + LENGTH - b]
            yield xxhash.xxh3_64_intdigest(gram, a) - (1 << 63), *half[1:]


def compare(rows: Iterator[tuple]) -> Iterator[tuple[tuple | None, tuple | None]]:
    """From rows sorted by key and piece, the repeated spans (text_key, n_bytes, start, end), and rows to compare again.

    Holds at most ``MOST_TOGETHER`` rows at a time.
    """

    def span(row: tuple, least: int, most: int) -> tuple:
        return row[3], row[4], row[5] - most, row[5] - least + LENGTH

    def settle(group: list[tuple]) -> Iterator[tuple]:
        if len(group) > 1:
            before, after = [r[7][: r[6]][::-1] for r in group], [r[7][r[6] :] for r in group]
            for row, found in zip(group, repeated_offsets(before, after, group[0][1], group[0][2]), strict=True):
                if found:
                    yield span(row, *found)

    group: list[tuple] = []
    last, split, told = None, False, False
    for row in rows:
        if row[7] is None:
            yield row[3:7], None
            continue
        if last is not None and row[0] == last[0] and row[8] == last[8] and row[6:8] == last[6:8]:
            if row[3:6] != last[3:6]:  # the same place may come twice
                if not told:
                    yield whole(last), None
                    told = True
                yield whole(row), None
            continue
        if last is None or row[0] != last[0]:
            for found in settle(group):
                yield found, None
            group, split = [], False
        last, told = row, False
        if split:
            for half in halves(row):
                yield None, half
            continue
        group.append(row)
        if len(group) > MOST_TOGETHER and row[1] < row[2]:
            for kept in group:
                for half in halves(kept):
                    yield None, half
            group, split = [], True
    for found in settle(group):
        yield found, None


def compare_all(surroundings: DataFrame) -> DataFrame:
    """Run ``compare`` on every key: spans have a start, rows to compare again have a key."""
    schema = f"{SURROUNDINGS}, start int, end int"

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        out: list[tuple] = []
        for found, again in compare(rows):
            out.append((*again, None, None) if again else (None, None, None, *found[:2], None, None, None, None, *found[2:]))
            if len(out) == 10_000:
                yield framed(out)
                out = []
        if out:
            yield framed(out)

    def framed(out: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(out, columns=[*COLUMNS, "start", "end"], dtype=object)

    # Equal pieces lie side by side, whatever text they come from.
    arranged = surroundings.repartition("key").sortWithinPartitions("key", "piece_key", "before", "text_key", "n_bytes", "place")
    return cut_lineage(arranged.mapInPandas(scan, schema))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Spans (text_key, n_bytes, start, end) of ``texts`` (text_key, n_bytes, data) that repeated strings cover; they may overlap."""

    def find_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done: set[tuple[int, int]] = set()  # copies within a task are searched once
        for batch in batches:
            found = []
            for text_key, n_bytes, data in batch.itertuples(index=False, name=None):
                if (text_key, n_bytes) not in done:
                    done.add((text_key, n_bytes))
                    places, keys = anchors(data)
                    found.append(pd.DataFrame({"key": keys.view(np.int64), "text_key": text_key, "n_bytes": n_bytes, "place": places}))
            if found:
                yield pd.concat(found)

    def cut_surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done: set[tuple[int, int]] = set()

        def cut() -> Iterator[tuple]:
            for batch in batches:
                for text_key, n_bytes, data, found in batch.itertuples(index=False, name=None):
                    if (text_key, n_bytes) not in done:
                        done.add((text_key, n_bytes))
                        for a in found:
                            yield surrounding(data, a["key"], 0, REACH, (text_key, n_bytes), a["place"], a["place"])

        rows = settle_copies(cut())
        while some := list(itertools.islice(rows, 20_000)):
            yield pd.DataFrame(some, columns=COLUMNS)

    long_enough = texts.where(F.col("n_bytes") >= LENGTH)
    met = cut_lineage(long_enough.mapInPandas(find_anchors, "key long, text_key long, n_bytes int, place int"))
    place = F.struct("text_key", "n_bytes", "place")
    twice = met.groupBy("key").agg(F.min(place).alias("_first"), F.max(place).alias("_last")).where("_first < _last").select("key")
    # Dealt anew, both sides of the join come from plain shuffles, so adaptive execution can split a frequent gram.
    twice = twice.hint("rebalance")
    wanted = met.join(twice, "key").groupBy("text_key", "n_bytes").agg(F.collect_set(F.struct("key", "place")).alias("found"))
    surroundings = long_enough.join(wanted, ["text_key", "n_bytes"]).select("text_key", "n_bytes", "data", "found")

    span = ["text_key", "n_bytes", "start", "end"]
    compared = compare_all(surroundings.mapInPandas(cut_surroundings, SURROUNDINGS))
    spans = compared.where("start is not null").select(*span)
    while not (again := compared.where("key is not null").select(*COLUMNS)).isEmpty():  # each time with half the offsets
        compared = compare_all(again)
        spans = spans.union(compared.where("start is not null").select(*span))
    copies = texts.groupBy("text_key", "n_bytes").count().where((F.col("count") > 1) & (F.col("n_bytes") >= LENGTH))
    return spans.union(copies.select("text_key", "n_bytes", F.lit(0), F.col("n_bytes")))


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (with a text column) plus ``kept`` (binary: UTF-8 bytes that no repeated string covers) and ``removed`` spans.

    A string of ``LENGTH`` bytes counts as repeated when it starts anywhere
    else, in the same text or another, overlaps included; every occurrence
    goes.  NULL texts are empty.  Repeated rows are texts of their own.  Other
    columns pass through, but for existing ones of these two names.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    others = [c for c in docs.columns if c not in ("kept", "removed")]
    keyed = docs.select(F.struct(*others).alias("_row"), F.xxhash64(data).alias("text_key"), F.octet_length(data).alias("n_bytes"))
    spans = repeated_spans(keyed.select("text_key", "n_bytes", F.coalesce("_row.text", F.lit("")).cast("binary").alias("data")))
    marks = spans.groupBy("text_key", "n_bytes").agg(F.collect_set(F.struct("start", "end")).alias("_spans"))

    @F.pandas_udf("kept binary, removed array<struct<start int, end int>>")
    def cut(texts: pd.Series, marks: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(texts, marks, strict=True):
            raw, at, parts = (text or "").encode(), 0, []
            removed = merged(spans if spans is not None else [])
            for start, end in removed:
                parts.append(raw[at:start])
                at = end
            rows.append((b"".join([*parts, raw[at:]]), [{"start": a, "end": b} for a, b in removed]))
        return pd.DataFrame(rows, columns=["kept", "removed"])

    joined = keyed.join(marks, ["text_key", "n_bytes"], "left").withColumn("_cut", cut("_row.text", "_spans"))
    return joined.select("_row.*", "_cut.kept", "_cut.removed")


def strip_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much of it repeated strings cover, and a digest of what is left."""
    cut = cut_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select(
        "doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
