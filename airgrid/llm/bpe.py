"""Byte-level BPE: turn texts into token ids by a rank file, and ids back into bytes.

A text is split into pre-tokens, each encoded on its own.  A minimal perfect
hash over the vocabulary finds pre-tokens that are tokens as they stand.  The
others start as linked single bytes; a heap yields the next pair to merge, so
even a very long pre-token takes n log n steps.

Ids travel as binary columns of little-endian unsigned 32-bit integers, the
layout in which training jobs map them into memory.
"""

from __future__ import annotations

import base64
import heapq
import os
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.sources.tables import read_table

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
REMEMBERED = 1 << 19  # pre-tokens whose ids a task keeps at hand


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids, from lines of base64 and rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PerfectHash:
    """A minimal perfect hash: every key has a slot of its own among as many slots as keys.

    Keys fall into buckets; the fullest bucket first, each gets the smallest
    shift that sends all its keys to free slots.  Buckets of one key name a
    free slot directly, as a negative number.
    """

    def __init__(self, values: dict[bytes, int]):
        self.size = len(values)
        self.keys: list[bytes | None] = [None] * self.size
        self.values = [0] * self.size
        buckets: list[list[bytes]] = [[] for _ in range(self.size // 3 + 1)]
        self.shifts = [0] * len(buckets)
        for key in values:
            buckets[xxhash.xxh3_64_intdigest(key) % len(buckets)].append(key)
        order = sorted(range(len(buckets)), key=lambda b: -len(buckets[b]))
        for b in order:
            if len(buckets[b]) < 2:
                break
            while len(slots := {self._slot(k, self.shifts[b]) for k in buckets[b]}) < len(buckets[b]) or any(
                self.keys[s] is not None for s in slots
            ):
                self.shifts[b] += 1
            for key in buckets[b]:
                self._put(self._slot(key, self.shifts[b]), key, values[key])
        free = (s for s, key in enumerate(self.keys) if key is None)
        for b in order:
            if len(buckets[b]) == 1:
                slot = next(free)
                self.shifts[b] = -1 - slot
                self._put(slot, buckets[b][0], values[buckets[b][0]])

    def _slot(self, key: bytes, shift: int) -> int:
        return xxhash.xxh3_64_intdigest(key, shift + 1) % self.size

    def _put(self, slot: int, key: bytes, value: int) -> None:
        self.keys[slot], self.values[slot] = key, value

    def get(self, key: bytes) -> int | None:
        if not self.size:
            return None
        shift = self.shifts[xxhash.xxh3_64_intdigest(key) % len(self.shifts)]
        slot = -1 - shift if shift < 0 else self._slot(key, shift)
        return self.values[slot] if self.keys[slot] == key else None


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of a pre-token that is no token: merge the pair of lowest rank, leftmost first, until none is left."""
    n, rank_of = len(piece), ranks.get
    end = list(range(1, n + 1))  # by start of a live part: where it ends and the next one starts; 0 once merged
    before = list(range(-1, n - 1))  # by start of a live part: the start of the one before, or -1
    heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := rank_of(piece[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, start, stop = heapq.heappop(heap)
        middle = end[start]
        if not 0 < middle < n or end[middle] != stop:
            continue  # one of the two parts has been merged since
        end[start], end[middle] = stop, 0
        if stop < n:
            before[stop] = start
            if (rank := rank_of(piece[start : end[stop]])) is not None:
                heapq.heappush(heap, (rank, start, end[stop]))
        if start and (rank := rank_of(piece[before[start] : stop])) is not None:
            heapq.heappush(heap, (rank, before[start], stop))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : end[at]]])
        at = end[at]
    return ids


class Encoder(dict):
    """Pre-token to packed ids; an entry is worked out when it is first asked for.

    Broadcast once, it serves every task of a Python worker.  A task forgets its entries
    when it ends, so that idle workers hold no memory.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT, vocabulary: PerfectHash | None = None):
        super().__init__()
        self.ranks, self.pattern, self.vocabulary = ranks, pattern, vocabulary or PerfectHash(ranks)
        self.split = regex.compile(pattern).findall

    def __reduce__(self):
        return Encoder, (self.ranks, self.pattern, self.vocabulary)

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        token = self.vocabulary.get(data)
        ids = merge_bytes(data, self.ranks) if token is None else [token]
        self[piece] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed

    def encode(self, text: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, self.split(text)))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT) -> DataFrame:
    """``docs`` plus ``ids``: the packed token ids of each whole text; NULL and empty texts have none (empty binary).

    Rows and other columns stay; an existing ``ids`` column is replaced.
    ``ranks`` must hold every single byte.  Special tokens aren't recognised:
    their text is ordinary text.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(ranks, pattern))  # as large as the vocabulary

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        try:
            for texts in batches:
                yield pd.Series([encoder.value.encode(t or "") for t in texts], dtype=object)
        finally:
            encoder.value.clear()

    return docs.withColumn("ids", encode("text"))


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` plus ``decoded``: the bytes that its packed ``ids`` stand for; NULL gives empty bytes."""
    tokens = encoded.sparkSession.sparkContext.broadcast({i: token for token, i in ranks.items()})

    @F.pandas_udf("binary")
    def decode(packed: pd.Series) -> pd.Series:
        token = tokens.value.__getitem__
        return pd.Series([b"".join(map(token, np.frombuffer(p or b"", "<u4").tolist())) for p in packed], dtype=object)

    return encoded.withColumn("decoded", decode("ids"))


def round_trip(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): token count and digests of its ids and of the bytes they decode to.

    ``folder`` holds the rank file; by default the environment variable TOKENIZER_DIR names it.
    """
    ranks = read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))
    both = decode_ids(encode_texts(docs.select("doc_id", "text"), ranks), ranks)
    return both.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents encoded with the multilingual vocabulary and decoded again."""
    return round_trip(read_table(spark, data_dir, "documents"))
