"""Prefix token counts against the tokenizer library."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from airgrid.llm import token_counts as tc


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, tc.MODEL_FILE)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    letters = " \n\tabcdethein▁é한국😀\x00<s>.,0123" + " " * 6
    made = ["".join(rng.choices(letters, k=rng.randint(1, 80))) for _ in range(200)]
    return [*made, None, "", " ", " " * 3_000, "a" * 3_000, "</s><unk>", "the " * 5_000, "word" * 500 + "\n", made[0]]


def test_every_prefix_has_its_exact_count(path, texts):
    counter, library = tc.read_counter(path), sentencepiece.SentencePieceProcessor(model_file=path)
    for text in filter(None, texts):
        counts = np.cumsum(np.frombuffer(counter.steps(text), np.int8), dtype=int)
        assert len(counts) == len(text)
        for end in {*range(1, min(len(text), 40) + 1), len(text)}:
            assert counts[end - 1] == len(library.encode(text[:end])), repr(text[:end])


def test_counts_cuts_and_budgets(spark, path, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    counter = tc.read_counter(path)
    docs = spark.createDataFrame([(i or None, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, token_steps string, n_tokens int")
    rows = {r.doc_id: r for r in tc.measure(docs, counter, limit=50).collect()}
    for i, text in enumerate(texts):
        text, row = text or "", rows[i or None]
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text)))
        assert row.over_limit == (row.n_tokens > 50)
        assert len(library.encode(text[: row.fitting_chars])) <= 50
        assert row.fitting_chars == len(text) or len(library.encode(text[: row.fitting_chars + 1])) > 50
    cut = tc.count_prefixes(docs, counter).select("text", tc.tokens_in(F.col("token_steps"), F.lit(7)).alias("n"))
    assert all(r.n == len(library.encode((r.text or "")[:7])) for r in cut.collect())
    assert tc.measure(docs.limit(0), counter).count() == 0


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError, match="several words"):
        tc.PrefixCounter({"a": -1.0, "a▁b": -2.0})
