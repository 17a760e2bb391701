"""From raw documents to token ids: clean, deduplicate, mask, mix and encode a corpus.

Each stage takes ``(spark, docs, data_dir)`` and works on all rows the one
before it kept.  All but the last return the columns of ``documents``.

Texts can be long, so the stages have Spark hand them to Python in small
batches: they lower the session's ``spark.sql.execution.arrow.maxRecordsPerBatch``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm import bpe, mixing, secrets, similar_texts, toxicity
from airgrid.plans.store import output_root
from airgrid.sources.tables import read_table


BATCH_ROWS = 500


def small_batches(spark: SparkSession) -> None:
    """Lower the session's batch size to ``BATCH_ROWS``, unless it is smaller already."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject texts that a tagger trained on the labelled ones finds toxic."""
    small_batches(spark)
    labels = read_table(spark, data_dir, "labels").where(~toxicity.held_out(F.col("doc_id")))
    return toxicity.drop_toxic(docs, toxicity.train_tagger(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    small_batches(spark)
    return similar_texts.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, tokens and keys in the texts; no document goes."""
    small_batches(spark)
    return secrets.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source meets its share of the words."""
    small_batches(spark)
    return mixing.apply_mix(docs, read_table(spark, data_dir, "labels"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, lang, source, n_tokens, packed ids, and whether these decode to the very text."""
    small_batches(spark)
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    coded = bpe.decode_ids(bpe.encode_texts(docs, ranks), ranks)
    return coded.select(
        "doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("intact"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each stage's rows are written to the shared folder and read again."""
    folder = f"{output_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
