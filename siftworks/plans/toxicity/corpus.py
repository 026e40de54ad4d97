"""Merge toxicity corpora with different formats and label schemes into one labelled corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftworks.catalog import job
from siftworks.functions import text
from siftworks.functions.hashing import DEFAULT_SEED
from siftworks.operators.frames import with_columns_once
from siftworks.operators.sampling import with_random_order_running_sums
from siftworks.sources import files
from siftworks.sources.csv_files import read_csv_texts
from siftworks.sources.tables import read_table

# Within each class, one in every N rows goes to validation and another to test.
HOLDOUT_ONE_IN = 20
SPEAKER_PATTERN = "[A-Z][a-z]+:"

_AGGRESSION_LABELS = ("misogynous", "aggressiveness")


def clean_conversation_text(raw_text: Column | str) -> Column:
    """Strip surrounding whitespace and double quotes from a conversation."""
    return F.btrim(text.trim(raw_text), F.lit('"'))


def parse_flag_label(flag: Column | str) -> Column:
    """Return 1 if the flag starts with 's' or 'S' (any spelling of the Italian 'yes'), otherwise 0."""
    return F.lower(text.trim(text.or_empty(flag))).startswith("s").cast("int")


def max_binary_label(*labels: Column) -> Column:
    """Return the maximum of the valid (0 or 1) labels, or null if none is valid."""
    return F.greatest(
        *[
            F.when(label.cast("string").isin("0", "1"), label.cast("int"))
            for label in labels
        ]
    )


def _filter_valid_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("toxic").isNotNull() & text.has_content("text"))


def read_labelled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read texts from all origins and normalize their labels into one ``toxic`` column."""
    is_conversation = F.col("origin") == "conversation"
    aggression_label = max_binary_label(*map(F.col, _AGGRESSION_LABELS))
    normalized = with_columns_once(
        read_table(spark, data_dir, "toxic_texts", spread=True),
        text=F.when(is_conversation, clean_conversation_text("text")).otherwise(
            F.col("text")
        ),
        toxic=F.when(is_conversation, parse_flag_label("toxic_flag")).otherwise(
            aggression_label
        ),
    )
    return _filter_valid_rows(normalized).select("text_id", "origin", "text", "toxic")


def utterances(conversation: Column | str) -> Column:
    """Split a conversation before each ``Name:`` into trimmed, non-empty utterances."""
    segments = F.transform(
        F.split(conversation, f"(?={SPEAKER_PATTERN})"),
        lambda segment: text.trim(segment),
    )
    return F.array_remove(segments, "")


@job
def toxic_files_harmonize(spark: SparkSession, source: str) -> DataFrame:
    """Read conversation CSV files and comment TSV files into one table of texts with a 0/1 label.

    ``source`` is a folder containing either these files or the ``source_files`` table.
    """

    def read_records(
        suffix: str, encodings: list[str], separator: str, columns: tuple[str, ...]
    ) -> DataFrame:
        texts = read_csv_texts(spark, source, "toxicity", suffix, encodings, separator)
        return files.parse_csv_records(texts, {name: [name] for name in columns})

    conversations = read_records(
        ".csv", ["latin-1"], ";", ("conversation", "toxic")
    ).select(
        "file_id",
        "record_no",
        clean_conversation_text("conversation").alias("text"),
        parse_flag_label("toxic").alias("toxic"),
    )
    comments = read_records(
        ".tsv", [files.LENIENT_UTF8], "\t", ("text", *_AGGRESSION_LABELS)
    ).select(
        "file_id",
        "record_no",
        "text",
        max_binary_label(*map(F.col, _AGGRESSION_LABELS)).alias("toxic"),
    )
    return _filter_valid_rows(conversations.unionByName(comments))


@job
def toxic_corpus_split(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Merge and shuffle the corpora, then assign a stratified 90/5/5 train/validation/test split."""
    sums = {"shuffle_no": F.lit(1), "toxic_no": F.col("toxic")}
    shuffled = with_random_order_running_sums(
        read_labelled_texts(spark, data_dir), ["text_id"], seed, "shuffle", sums
    )
    rank_in_class = F.when(F.col("toxic") == 1, F.col("toxic_no")).otherwise(
        F.col("shuffle_no") - F.col("toxic_no")
    )
    bucket = rank_in_class % HOLDOUT_ONE_IN
    split = (
        F.when(bucket == 0, "validation")
        .when(bucket == HOLDOUT_ONE_IN // 2, "test")
        .otherwise("train")
    )
    return shuffled.select(
        "text_id", "origin", "text", "toxic", split.alias("split"), "shuffle_no"
    )


@job
def toxic_utterance_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split conversations into utterances at the speakers' names."""
    conversations = read_table(spark, data_dir, "toxic_texts").filter(
        F.col("origin") == "conversation"
    )
    exploded = F.posexplode(utterances(clean_conversation_text("text"))).alias(
        "utt_idx", "utterance"
    )
    speaker = F.rtrim(
        F.regexp_substr("utterance", F.lit(rf"\A{SPEAKER_PATTERN}")), F.lit(":")
    )
    return conversations.select("text_id", exploded).select(
        "text_id", "utt_idx", speaker.alias("speaker"), "utterance"
    )
