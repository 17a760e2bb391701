"""Archive and vector-search operators against plain-Python versions, on small invented rows."""

import base64
import gzip
import hashlib
import io
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from airgrid.llm import exact_search, neighbours, vectors, warc

PAGES = "page_id long, url string, html string, payload string"


def test_archives_read_back(spark, out_dir):
    html = ["<p>a</p>", "<p>a</p>", None, "", "é" * 90_000, "<p>b</p>\r\n\r\n", "<p>a</p>"]
    pages = spark.createDataFrame([(i, f"http://x/{i} \n" if i else None, h, "other") for i, h in enumerate(html)], PAGES)
    archives = warc.write_archives(pages, f"file://{out_dir}")
    got = {r.page_id: r for r in warc.read_archives(archives, f"file://{out_dir}").collect()}
    last = defaultdict(int)
    for i, h in enumerate(html):
        last[h or ""] = max(last[h or ""], i)
    for i, h in enumerate(html):
        payload = (h or "").encode()
        assert got[i].payload_bytes == len(payload)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if last[h or ""] == i else ("revisit", last[h or ""]))
    assert sum(r.records for r in archives.collect()) == len(html)
    with gzip.open(next(os.path.join(out_dir, f) for f in os.listdir(out_dir) if f.endswith(".gz"))) as whole:
        assert whole.read(8) == b"WARC/1.1"
    nothing = warc.write_archives(spark.createDataFrame([], PAGES), f"file://{out_dir}")
    assert warc.read_archives(nothing, f"file://{out_dir}").count() == 0


def test_large_page_ids_stay_exact_next_to_missing_ones(spark, out_dir):
    big = 2**53 + 1
    pages = spark.createDataFrame([(i, "http://x", "<p>a</p>", "") for i in (big, None, big - 2)], PAGES)
    read = warc.read_archives(warc.write_archives(pages.coalesce(1), f"file://{out_dir}"), f"file://{out_dir}").collect()
    assert {(r.page_id, r.refers_to) for r in read} == {(big, None), (None, big), (big - 2, big)}


def test_damaged_records_are_noticed():
    record = gzip.decompress(warc.record_bytes(1, None, b"payload", None))
    assert warc.read_record(io.BytesIO(record))["payload_bytes"] == 7
    with pytest.raises(ValueError, match="digest"):
        warc.read_record(io.BytesIO(record.replace(b"payload\r", b"paylode\r")))
    with pytest.raises(EOFError):
        list(next(warc.members(io.BytesIO(warc.record_bytes(1, None, b"payload", None)[:-20]))))


@pytest.fixture(scope="module")
def points(spark):
    rng = np.random.default_rng(6)
    made = [v.tolist() for v in rng.standard_normal((700, 16))]
    made += [made[50]] * 40 + [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, []]
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(made)], "vec_id long, embedding array<double>, rank int")
    return made, vectors.usable_vectors(table, "vec_id", "embedding")


def by_hand(made, every, k, zero=True):
    ids = [i for i, v in enumerate(made) if v and all(x is not None and np.isfinite(x) for x in v) and (zero or any(v))]
    matrix = np.array([made[i] for i in ids])
    out = {}
    for row, i in enumerate(ids):
        if i % every == 0:
            scores = matrix @ matrix[row]
            out[i] = [(j, s) for s, j in sorted((-s, j) for s, j in zip(scores.round(9), ids) if j != i)[:k]]
    return out


@pytest.mark.parametrize("block", [100, 16_384])
def test_exact_search_matches_all_products(points, monkeypatch, block):
    monkeypatch.setattr(vectors, "VECTORS_PER_BLOCK", block)
    made, usable = points
    found = defaultdict(list)
    for r in exact_search.top_products(usable, F.col("id") % 50 == 0, 5).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r)
    want = by_hand(made, 50, 5)
    assert set(found) == set(want)
    for query, rows in found.items():
        assert [r.rank for r in rows] == [1, 2, 3, 4, 5]
        assert [r.score for r in rows] == pytest.approx([-s for _, s in want[query]])
    assert exact_search.top_products(usable.limit(0), F.col("id") % 50 == 0).count() == 0


def test_neighbours_reach_recall(points):
    made, usable = points
    found = defaultdict(set)
    for r in neighbours.nearest_neighbours(usable, F.col("id") % 20 == 0, 20).collect():
        found[r.query_id].add(round(r.score, 6))
    want = by_hand(made, 20, 20, zero=False)
    assert set(found) == set(want)
    hits = [round(-s, 6) in found[q] for q, rows in want.items() for _, s in rows]
    assert sum(hits) >= 0.9 * len(hits)
    few = neighbours.nearest_neighbours(usable.where("id < 5"), F.col("id") == 0, 20)
    assert few.count() == 4


def test_chi_square_distribution():
    sample = (np.random.default_rng(1).standard_normal((100_000, 8)) ** 2).sum(axis=1)
    for x in (2.0, 7.3, 15.5):
        assert neighbours.chi_square_cdf(np.array([x]), 8)[0] == pytest.approx((sample <= x).mean(), abs=0.01)
