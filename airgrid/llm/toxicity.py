"""Tag toxic spans with a linear-chain conditional random field, and score documents by what it tags.

Document labels say which texts are toxic, not which words.  So words are
labelled first: in a toxic text, a word is toxic when its spelling turns up
far more often in toxic than in clean texts.  The field learns these labels
from spelling and neighbouring words.  Its forward-backward marginals, summed
over a text, give the score, through a logistic curve fitted on texts that the
field hasn't seen.

Training takes a bounded sample of labelled texts on the Spark driver;
scoring reads every word of every text on the executors.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.sources.tables import read_table

SAMPLE_PER_CLASS = 2_500  # labelled texts of each class that training takes at most
SAMPLE_CHARS = 6_000_000  # characters of each class that training takes at most
SECTION_CHARS = 200_000  # of a longer text, training takes one section of this length
CHAIN = 64  # words in one row of the arrays; longer texts take several rows
BUCKETS = 1 << 18  # weights; spellings share one only by chance
TELLING = 6.0  # a spelling is toxic when it is so many times as frequent in toxic texts
CLOSE = 0.6  # ... and at least this near, in logarithms, to the most telling word of its text
DOUBT = 0.1
THRESHOLD = 0.3
WORDS = re.compile(r"\w+")


def spellings(word: str) -> list[int]:
    """Buckets of a word and of its first 3, 4 and 5 letters, in lower case."""
    word = word.lower()
    parts = {f"{word}$", *(word[:n] for n in (3, 4, 5) if len(word) >= n)}
    return [zlib.crc32(p.encode("utf-8", "replace")) % BUCKETS for p in sorted(parts)]


def chains(lengths: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lay the texts' word values out in rows of ``CHAIN``: the rows, where they hold a word, and each text's first row."""
    rows = -(-lengths // CHAIN)
    first = np.cumsum(rows) - rows
    starts = np.cumsum(lengths) - lengths
    at = np.arange(len(values)) + np.repeat(first * CHAIN - starts, lengths)
    laid, held = np.zeros(rows.sum() * CHAIN, values.dtype), np.zeros(rows.sum() * CHAIN, bool)
    laid[at], held[at] = values, True
    return laid.reshape(-1, CHAIN), held.reshape(-1, CHAIN), first


def carried_odds(
    scores: np.ndarray, held: np.ndarray, moves: np.ndarray, first: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """What the words before and after each row say about its neighbours: the odds that enter it from either side.

    Each row becomes one matrix that takes the weights of the two states
    through all its words; texts of several rows then pass from row to row.
    """
    factor, pair = np.exp(np.clip(scores, -30, 30)), np.exp(moves)
    through = np.tile(np.eye(2), (len(scores), 1, 1))
    for t in range(CHAIN):
        clean = pair[0, 0] * through[:, 0] + pair[1, 0] * through[:, 1]
        toxic = factor[:, t, None] * (pair[0, 1] * through[:, 0] + pair[1, 1] * through[:, 1])
        ahead = np.stack([clean, toxic], axis=1)
        through = np.where(held[:, t, None, None], ahead / ahead.sum(axis=(1, 2), keepdims=True), through)
    start, end = np.ones((len(scores), 2)), np.ones((len(scores), 2))
    rows = np.diff(np.r_[first, len(scores)])
    for r in range(1, rows.max(initial=0)):
        into = first[rows > r] + r
        start[into] = np.einsum("nij,nj->ni", through[into - 1], start[into - 1])
        start[into] /= start[into].sum(axis=1, keepdims=True)
        into = (first + rows)[rows > r] - r - 1
        end[into] = np.einsum("nji,nj->ni", through[into + 1], end[into + 1])
        end[into] /= end[into].sum(axis=1, keepdims=True)
    return start[:, 1] / start[:, 0], end[:, 1] / end[:, 0]


def marginals(
    scores: np.ndarray, held: np.ndarray, moves: np.ndarray, start: np.ndarray | float = 1.0, end: np.ndarray | float = 1.0,
    count_moves: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: each word's probability of being toxic and, if asked for, the expected moves between states.

    ``scores`` are log-potentials of the toxic state against the clean one,
    ``moves`` those of state pairs, ``start`` and ``end`` the odds that enter
    each row from outside.  With two states it is enough to carry the odds of
    toxic against clean in either direction.
    """
    factor = np.exp(np.clip(scores, -30, 30)).T.copy()
    pair, held = np.exp(moves), held.T.copy()
    forward, backward = np.empty_like(factor), np.ones_like(factor)
    forward[0] = factor[0] * (pair[0, 1] + pair[1, 1] * start) / (pair[0, 0] + pair[1, 0] * start)
    for t in range(1, CHAIN):
        forward[t] = factor[t] * (pair[0, 1] + pair[1, 1] * forward[t - 1]) / (pair[0, 0] + pair[1, 0] * forward[t - 1])
    backward[-1] = end  # rows that go on are full
    for t in range(CHAIN - 1, 0, -1):
        ahead = factor[t] * backward[t]
        odds = (pair[1, 0] + pair[1, 1] * ahead) / (pair[0, 0] + pair[0, 1] * ahead)
        backward[t - 1] = np.where(held[t], odds, 1.0)
    odds = forward * backward
    expected = np.zeros((2, 2))
    if count_moves:
        before, ahead = forward[:-1][held[1:]], (factor * backward)[1:][held[1:]]
        joint = np.stack([np.ones_like(before) * pair[0, 0], pair[0, 1] * ahead, pair[1, 0] * before, pair[1, 1] * before * ahead])
        expected = (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2)
    return np.where(held, odds / (1 + odds), 0.0).T, expected


class Tagger(dict):
    """A trained field.  As a dictionary it holds the scores of the words met so far."""

    REMEMBERED = 1 << 18

    def __init__(self, weights: np.ndarray, moves: np.ndarray, curve: np.ndarray):
        super().__init__()
        self.weights, self.moves, self.curve = weights, moves, curve

    def __reduce__(self):
        return Tagger, (self.weights, self.moves, self.curve)

    def __missing__(self, word: str) -> float:
        self[word] = score = float(self.weights[spellings(word)].sum() + self.weights[-1])
        return score

    def tag(self, texts: list[str]) -> list[np.ndarray]:
        """Per text, its words' probabilities of being toxic."""
        if len(self) > self.REMEMBERED:
            self.clear()
        scored = [np.fromiter(map(self.__getitem__, WORDS.findall(t)), float) for t in texts]
        lengths = np.array([len(s) for s in scored], int)
        if not lengths.sum():
            return scored
        laid, held, first = chains(lengths, np.concatenate(scored))
        start, end = carried_odds(laid, held, self.moves, first[lengths > 0])
        parts = (slice(i, i + 8_192) for i in range(0, len(laid), 8_192))
        toxic = [marginals(laid[p], held[p], self.moves, start[p], end[p])[0] for p in parts]
        return np.split(np.concatenate(toxic)[held], np.cumsum(lengths)[:-1])

    def score(self, tagged: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-evidence(tagged) @ self.curve))


def evidence(tagged: list[np.ndarray]) -> np.ndarray:
    """What the curve weighs per text: expected toxic words, their share, the surest word, and a constant.

    Only what exceeds ``DOUBT`` counts, or many harmless words would add up in a long text.
    """
    total = np.array([np.maximum(t - DOUBT, 0).sum() for t in tagged])
    share = total / np.array([max(len(t), 20) for t in tagged])
    surest = np.array([t.max() if len(t) else 0.0 for t in tagged])
    return np.c_[np.log1p(total), np.log1p(100 * share), surest, np.ones(len(tagged))]


def fit_field(texts: list[str], toxic: np.ndarray, steps: int = 80) -> tuple[np.ndarray, np.ndarray]:
    """Weights of spellings (the last one is a constant) and of moves, from texts and their labels."""
    number: dict[str, int] = {}  # of every word
    coded = [np.array([number.setdefault(w, len(number)) for w in WORDS.findall(t)], np.int32) for t in texts]
    lengths, codes, words = np.array([len(c) for c in coded], int), np.concatenate(coded), list(number)
    parts = [spellings(w) for w in words]
    size = np.array([len(p) for p in parts], int)
    owner, bucket = np.repeat(np.arange(len(words)), size), np.concatenate([np.array(p, int) for p in parts])

    text = np.repeat(np.arange(len(texts)), lengths)
    in_texts = np.zeros((2, BUCKETS))  # clean and toxic texts that hold a spelling
    starts = np.cumsum(size) - size
    for t, c in enumerate(coded):
        own = np.unique(c)
        at = np.repeat(starts[own] - np.cumsum(size[own]) + size[own], size[own]) + np.arange(size[own].sum())
        in_texts[toxic[t], np.unique(bucket[at])] += 1
    rate = (in_texts + 0.5) / (np.bincount(toxic, minlength=2)[:, None] + 1)
    telling = np.where(in_texts[1] >= 5, np.log(rate[1] / rate[0]), 0)
    word_tells = np.full(len(words), -np.inf)
    np.maximum.at(word_tells, owner, telling[bucket])
    most = np.full(len(texts), np.log(TELLING))
    np.maximum.at(most, text, CLOSE * word_tells[codes])
    target, held, _ = chains(lengths, (word_tells[codes] >= most[text]) & (toxic[text] == 1))
    coded, _, _ = chains(lengths, codes)

    # All chains with a toxic word, and three times as many others.
    marked = target.any(axis=1)
    others = np.flatnonzero(~marked)
    others = np.random.default_rng(5).permutation(others)[: 3 * marked.sum() + 100]
    chosen = np.r_[np.flatnonzero(marked), others]
    target, held, coded = target[chosen], held[chosen], coded[chosen]
    seen = np.zeros((2, 2))
    np.add.at(seen, (target[:, :-1][held[:, 1:]].astype(int), target[:, 1:][held[:, 1:]].astype(int)), 1)

    weights, moves = np.zeros(BUCKETS + 1), np.zeros((2, 2))
    state = [np.zeros_like(x) for x in (weights, weights, moves, moves)]
    for step in range(1, steps + 1):  # gradient ascent with Adam's step sizes
        per_word = np.bincount(owner, weights[bucket], len(words)) + weights[-1]
        probability, expected = marginals(per_word[coded], held, moves, count_moves=True)
        miss = np.where(held, target - probability, 0)
        word_miss = np.bincount(coded.ravel(), miss.ravel(), len(words))
        slope = np.r_[np.bincount(bucket, word_miss[owner], BUCKETS), miss.sum()] - 0.02 * weights
        for x, g, i in ((weights, slope, 0), (moves, seen - expected - 0.02 * moves, 2)):
            state[i] = 0.9 * state[i] + 0.1 * g
            state[i + 1] = 0.99 * state[i + 1] + 0.01 * g * g
            x += 0.15 * (state[i] / (1 - 0.9**step)) / (np.sqrt(state[i + 1] / (1 - 0.99**step)) + 1e-6)
    return weights, moves


def fit_curve(x: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted logistic regression by Newton's method, with a slight pull to zero."""
    curve = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (weight * (toxic - p)) - 0.1 * curve
        curve = curve + np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(curve)), slope)
    return curve


def draw_sample(docs: DataFrame, labels: DataFrame, per_class: int, chars: int) -> tuple[pd.DataFrame, dict[int, int]]:
    """Labelled texts to train on (doc_id, text, toxic), and how many texts of each class there are.

    Of each class, texts come in the order of their ids' hashes until there are
    ``per_class`` texts or ``chars`` characters.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = docs.where(F.length("text") > 0).groupBy("doc_id").agg(F.max(F.length("text")).alias("size"))
    usable = labels.join(sizes, "doc_id")
    total = dict(usable.groupBy("toxic").count().collect())
    chosen: list[tuple[int, int]] = []
    for y in total:
        left = chars
        for doc_id, size in usable.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class).select("doc_id", "size").collect():
            if left > 0:
                chosen.append((doc_id, y))
            left -= min(size, SECTION_CHARS)
    picked = docs.sparkSession.createDataFrame(chosen, "doc_id long, toxic int")
    section = F.pmod(F.xxhash64("doc_id"), F.ceil(F.length("text") / SECTION_CHARS)) * SECTION_CHARS + 1
    rows = docs.where(F.length("text") > 0).join(F.broadcast(picked), "doc_id").select(  # bounded above
        "doc_id", F.col("text").substr(section.cast("int"), F.lit(SECTION_CHARS)).alias("text"), "toxic"
    )
    return rows.toPandas().sort_values(["doc_id", "text"]).drop_duplicates("doc_id"), total


def train_tagger(
    docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS, chars: int = SAMPLE_CHARS
) -> Tagger:
    """Train on ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) cover.

    Takes at most ``per_class`` texts and ``chars`` characters of each class.
    Without texts of both classes, every text gets a score of 0.
    """
    rows, total = draw_sample(docs, labels, per_class, chars)
    if len(total) < 2:
        return Tagger(np.zeros(BUCKETS + 1), np.zeros((2, 2)), np.array([0.0, 0.0, 0.0, -30.0]))
    toxic = rows["toxic"].to_numpy(int)
    weight = np.array([total[y] / max(1, (toxic == y).sum()) for y in (0, 1)])[toxic]
    half = np.zeros(len(rows), bool)
    for y in (0, 1):
        half[np.flatnonzero(toxic == y)[::2]] = True
    texts = rows["text"].to_numpy(object)
    tagger = Tagger(*fit_field(texts[half].tolist(), toxic[half]), np.zeros(4))
    unseen = ~half if len(set(toxic[~half])) == 2 else half
    tagger.curve = fit_curve(evidence(tagger.tag(texts[unseen].tolist())), toxic[unseen], weight[unseen])
    tagger.clear()
    return tagger


def toxic_spans(text: str, tagged: np.ndarray) -> list[dict[str, int]]:
    """Runs of words that are more likely toxic than not, as start and end in code points."""
    spans: list[dict[str, int]] = []
    if len(tagged) and tagged.max() >= 0.5:
        last = False
        for word, p in zip(WORDS.finditer(text), tagged, strict=True):
            if p >= 0.5 and last:
                spans[-1]["end"] = word.end()
            elif p >= 0.5:
                spans.append({"start": word.start(), "end": word.end()})
            last = p >= 0.5
    return spans


def score_toxicity(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``docs`` plus ``toxicity``: a struct of score (0 to 1) and spans (start and end of offending words).

    Every whole text is scored; NULL and empty ones have the score of no
    evidence and no spans.  Rows and other columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)  # a fixed number of weights

    @F.pandas_udf("score double, spans array<struct<start int, end int>>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        try:
            for texts in batches:
                rows = [pd.DataFrame({"score": [], "spans": []})]
                for i in range(0, len(texts), 1_000):
                    some = texts[i : i + 1_000].fillna("").tolist()
                    tagged = shared.value.tag(some)
                    spans = [toxic_spans(t, p) for t, p in zip(some, tagged, strict=True)]
                    rows.append(pd.DataFrame({"score": shared.value.score(tagged), "spans": spans}))
                yield pd.concat(rows[1:] or rows)
        finally:
            shared.value.clear()  # idle workers hold no memory

    return docs.withColumn("toxicity", score("text"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training, to measure accuracy on: a quarter, by checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_on_labels(spark: SparkSession, data_dir: str) -> Tagger:
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    return train_tagger(docs, labels.where(~held_out(F.col("doc_id"))))


def rate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of all documents, by a field trained on the labels that aren't held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, train_on_labels(spark, data_dir))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= THRESHOLD).cast("int").alias("predicted"), F.col("toxicity.spans").alias("spans"),
    )


def drop_toxic(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``docs`` without the texts that score ``THRESHOLD`` or more; all others stay as they are."""
    named = docs.withColumnRenamed("toxicity", "_toxicity_before") if "toxicity" in docs.columns else docs
    kept = score_toxicity(named, tagger).where(F.col("toxicity.score") < THRESHOLD).drop("toxicity")
    return kept.toDF(*docs.columns)
