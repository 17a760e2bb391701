"""Exact token counts of every prefix of a text, for a byte-pair vocabulary stored as a sentencepiece model.

The encoding of a prefix ends in one token, and what stands before that token
is the encoding of a shorter prefix.  So one pass over a text settles all its
prefixes: of the tokens that end at a character, exactly one is left alone by
the merge rules next to the last token of the prefix before it.

A text's counts are kept as *steps*: one signed byte per character, by which
the count changes when that character joins the prefix.  Their running sum
answers how many tokens a cut text has, or how much of it fits a budget,
without encoding anything again.
"""

from __future__ import annotations

import os
import re

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4_096
SPACE = "▁"  # how the vocabulary writes a space
REMEMBERED = 1 << 19  # words, and pairs of tokens, that a task keeps at hand
LONG_WORD = 48  # longer words are worked out each time
PROBES = ("a", " Two  words\n", "naïve ﬁ\t12,5 €", "한국 \u0007😀x", "   def f(x):\n        return x")


def _spell_out(word: str, count: list[int], start: int, end: int) -> None:
    """Count characters that no piece ends at: one token per byte."""
    for at in range(start, end):
        count[at + 1] = count[at] + len(word[at].encode("utf-8", "replace"))


class PrefixCounter(dict):
    """Words to the steps of their token counts; an entry is worked out when it is first asked for.

    ``scores`` maps a vocabulary's pieces to their scores; of two possible
    merges the one with the higher score comes first, then the one further left.
    Characters outside the vocabulary count one token per byte.
    """

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.scores = scores
        self.pieces = list(scores)
        self.apart: dict[int, bool] = {}
        self.endings = ahocorasick.Automaton()
        for number, piece in enumerate(self.pieces):
            self.endings.add_word(piece, (len(piece), number))
        self.endings.make_automaton()
        # No piece goes on after a word's end, so that words can be counted one by one.
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in scores):
            raise ValueError("The vocabulary has pieces that span several words")

    def __reduce__(self):
        return PrefixCounter, (self.scores,)

    def _merge(self, text: str) -> list[str]:
        parts = list(text)
        while True:
            ranked = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not ranked:
                return parts
            i = min(ranked)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens are the encoding of their joint text."""
        if len(self.apart) >= REMEMBERED:
            self.apart.clear()
        a, b = self.pieces[left], self.pieces[right]
        self.apart[left * len(self.pieces) + right] = apart = self._merge(a + b) == [a, b]
        return apart

    def _count(self, word: str) -> bytes:
        last, count, done = [-1] * (len(word) + 1), [0] * (len(word) + 1), 0
        apart, base = self.apart, len(self.pieces)
        for end, (size, token) in self.endings.iter(word):
            if end < done:
                continue  # the last token of this prefix is known
            if end > done:
                _spell_out(word, count, done, end)
                done = end
            start = end + 1 - size
            before = last[start]
            if before >= 0:
                fits = apart.get(before * base + token)
                if not (self._stay_apart(before, token) if fits is None else fits):
                    continue
            done = end + 1
            last[done], count[done] = token, count[start] + 1
        if done < len(word):
            _spell_out(word, count, done, len(word))
        return bytes([(b - a) & 255 for a, b in zip(count, count[1:])])

    def __missing__(self, word: str) -> bytes:
        steps = self._count(word)
        if len(word) <= LONG_WORD:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = steps
        return steps

    def steps(self, text: str) -> bytes:
        """One signed byte per character of ``text``: the change of the token count."""
        if not text:
            return b""
        words = re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", SPACE + text.replace(" ", SPACE))
        steps = b"".join(map(self.__getitem__, words))
        # The encoding starts with a space of its own, which joins the first character.
        return bytes([(steps[0] + steps[1]) % 256]) + steps[2:]


def read_counter(path: str) -> PrefixCounter:
    """The counter of a model file.  Models that alter texts or don't merge by score are refused."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = (i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    counter = PrefixCounter({model.id_to_piece(i): model.get_score(i) for i in plain})
    for text in PROBES:
        if len(model.encode(text)) != np.frombuffer(counter.steps(text), np.int8).sum():
            raise ValueError(f"{path} doesn't encode by plain merges")
    return counter


def count_prefixes(docs: DataFrame, counter: PrefixCounter) -> DataFrame:
    """``docs`` plus ``token_steps``: per character of the whole ``text``, the change of the token count.

    NULL and empty texts have no steps (empty binary).  Rows and other columns
    stay; an existing ``token_steps`` column is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(counter)  # as large as the vocabulary

    @F.pandas_udf("binary")
    def steps(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.steps(t or "") for t in texts], dtype=object)

    return docs.withColumn("token_steps", steps("text"))


def tokens_in(steps: Column, characters: Column | None = None) -> Column:
    """The tokens of a text, or of its first ``characters``, from its steps."""

    @F.pandas_udf("long")
    def total(steps: pd.Series, until: pd.Series) -> pd.Series:
        return pd.Series([int(np.frombuffer(s, np.int8)[:n].sum(dtype=np.int64)) for s, n in zip(steps, until, strict=True)], dtype="int64")

    return total(steps, F.octet_length(steps) if characters is None else characters)


def characters_within(steps: Column, tokens: int) -> Column:
    """The length of the longest prefix that has at most ``tokens`` tokens, from a text's steps."""

    @F.pandas_udf("long")
    def longest(steps: pd.Series) -> pd.Series:
        found = []
        for s in steps:
            fits = np.cumsum(np.frombuffer(s, np.int8), dtype=np.int64) <= tokens
            found.append(len(fits) - int(fits[::-1].argmax()) if fits.any() else 0)
        return pd.Series(found, dtype="int64")

    return longest(steps)


def measure(docs: DataFrame, counter: PrefixCounter, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its bytes and tokens, whether these exceed ``limit``, and the characters that fit."""
    counted = count_prefixes(docs.select("doc_id", "text"), counter)
    sized = counted.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokens_in(F.col("token_steps")).alias("n_tokens"), characters_within(F.col("token_steps"), limit).alias("fitting_chars"),
    )
    return sized.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "fitting_chars")


def count_document_tokens(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Token counts of all documents.

    ``folder`` holds the model file; by default the environment variable TOKENIZER_DIR names it.
    """
    counter = read_counter(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return measure(read_table(spark, data_dir, "documents"), counter)
