"""The corpus pipeline from start to end, over small invented tables."""

import os
import random

import numpy as np
import pytest

import corpus_pipeline


@pytest.fixture
def tables(spark, tmp_path):
    rng = random.Random(2)
    words = [f"word{i}" for i in range(300)]
    rows, labels = [], []
    for i in range(240):
        text = rng.choices(words, k=60)
        if i % 4 == 0:
            text = [w for pair in zip(text, ["grumblewort"] * 20) for w in pair]  # an invented insult
        rows.append((i, " ".join(text) + (" password=notarealone" if i % 10 == 1 else ""), "en", f"s{i % 3}", 0))
        labels.append((i, 1, int(i % 4 == 0)))
    rows += [(300 + i, rows[1][1], "en", "s1", 0) for i in range(30)]  # copies
    rows += [(400, None, None, None, None), (401, "", "en", "s0", 0)]
    folder = f"file://{tmp_path}"
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, dict((r[0], r[1]) for r in rows)


def test_pipeline_cleans_and_encodes(spark, tables):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    folder, texts = tables
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in rows}
    assert not any(i % 4 == 0 for i in kept if i < 240)  # rejected as toxic
    assert len(kept & {1, *range(300, 330)}) <= 1  # one copy at most
    assert len(kept) > 100 and all(r.intact for r in rows)
    ranks = corpus_pipeline.bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], corpus_pipeline.bpe.RANK_FILE))
    token = {i: t for t, i in ranks.items()}
    for r in rows:
        text = b"".join(token[i] for i in np.frombuffer(r.ids, "<u4")).decode()
        assert r.n_tokens == len(r.ids) // 4 and "notarealone" not in text
        assert text == (texts[r.doc_id] or "").replace("password=notarealone", "[secret]")
