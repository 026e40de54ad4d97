"""Input tables and shared configuration for the corpus jobs."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftworks.errors import InputError
from siftworks.llm.tokenization import WordEncoder
from siftworks.operators.frames import broadcast_if_small
from siftworks.sources import storage
from siftworks.sources.tables import read_table

log = logging.getLogger("siftworks")

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS = "doc_id bigint, quality int, toxic int"
BENCHMARK = "item_id bigint, text string, answer string"

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.siftworks.surrogates.secret"
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus. The doc_id and text columns are required; missing optional columns are filled with nulls."""
    optional = ("lang", "source", "n_chars")
    return read_table(
        spark, data_dir, "documents", schema=DOCUMENTS, optional=optional, spread=True
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items to exclude from training. A missing answer column is filled with nulls."""
    return read_table(
        spark, data_dir, "benchmark", schema=BENCHMARK, optional=["answer"]
    )


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ids of documents labelled high-quality and not flagged as toxic, broadcast if small."""
    labels = read_table(spark, data_dir, "labels", schema=LABELS)
    trusted = labels.filter((F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1))
    return broadcast_if_small(trusted.select("doc_id").distinct())


def surrogate_key(spark: SparkSession) -> str:
    """Return the session's surrogate key, falling back to an insecure default suitable only for testing."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set. Anyone can test guesses against these surrogates.",
            SURROGATE_KEY_SETTING,
        )
    return key or "trial"


def load_encoder(
    spark: SparkSession, path: str | None, default_name: str
) -> WordEncoder:
    """Load the tokenizer from ``path``, or from ``default_name`` under ``TOKENIZER_DIR`` if no path is given."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise InputError("Name a tokenizer file, or set TOKENIZER_DIR.")
    return WordEncoder.load(
        spark, path or storage.join(os.environ["TOKENIZER_DIR"], default_name)
    )
