"""Jobs that each apply one corpus operator to the full ``documents`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftworks.llm import licenses, quality, sharding, simhash, tables
from siftworks.llm.cross_entropy import cross_entropy_difference
from siftworks.llm.decontamination import (
    SearchConfig,
    find_benchmark_items,
    flag_contaminated,
)
from siftworks.llm.entities import GIVEN_NAMES
from siftworks.llm.language_id import count_contexts, identify_languages
from siftworks.llm.surrogates import replace_entities
from siftworks.llm.tables import read_documents
from siftworks.llm.token_files import read_token_files, write_token_files
from siftworks.llm.tokenization import tokenize
from siftworks.llm.word_table import encode_documents
from siftworks.sources import storage
from siftworks.sources.output import Output


def document_entropy_scores(
    spark: SparkSession, data_dir: str, order: int = 2
) -> DataFrame:
    """Score each document by the cross-entropy difference between a trusted-text model and a full-corpus model.

    Trusted texts are those marked as good and not toxic in ``labels``. Lower scores are better.
    """
    trusted_ids = tables.read_trusted_ids(spark, data_dir).withColumn(
        "is_trusted", F.lit(True)
    )
    docs = read_documents(spark, data_dir).join(trusted_ids, "doc_id", "left")
    return cross_entropy_difference(docs, F.col("is_trusted"), order=order)


def document_languages(
    spark: SparkSession, data_dir: str, order: int = 3, sample_bytes: int = 4 << 20
) -> DataFrame:
    """Predict the language of each document from its text alone.

    A third of the documents, selected by the CRC-32 of doc_id, is held out to measure accuracy. Each
    language's model is trained on up to about ``sample_bytes`` of the remaining documents.
    """
    docs = read_documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = count_contexts(
        docs.filter(~is_held_out), order=order, sample_bytes=sample_bytes
    )
    predictions = identify_languages(docs, model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest doc_id among its near duplicates."""
    docs = read_documents(spark, data_dir)
    groups = simhash.near_duplicates(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n_shards: int = 8
) -> DataFrame:
    """Write the documents to shards balanced by byte size, and return each document's location.

    Rerunning with the same ``output_dir`` updates the stored slot map and writes shards for the new version.
    In the output, slot is the document's position within its shard and law is the balancing metric. grown_shard
    is null, because a document's assignment after adding a shard requires a new version of the slot map.
    """
    docs = read_documents(spark, data_dir)
    output = Output(spark, output_dir, "shards")
    slot_map = sharding.plan_shards(docs, output.path("slot_map"), n_shards)
    sharded_docs = sharding.write_shards(
        docs, slot_map, output.path(f"version-{slot_map.version}")
    )
    return sharded_docs.select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def document_quality(
    spark: SparkSession, data_dir: str, threshold: float = quality.THRESHOLD
) -> DataFrame:
    """Measure each document's length, repetition and similarity to trusted texts, and flag whether to keep it."""
    docs = read_documents(spark, data_dir)
    trusted_docs = docs.join(
        tables.read_trusted_ids(spark, data_dir), "doc_id", "left_semi"
    )
    return quality.evaluate_quality(
        docs, quality.fit_log_ratios(trusted_docs, docs), threshold
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Write token ids to entropy-coded files, and return each document's start offset, length and checksum.

    The index is built by decoding the written files, which verifies that they are readable.
    """
    encoder = tables.load_encoder(spark, tokenizer, tables.WORD_TOKENIZER)
    token_dir = Output(spark, output_dir, "token-files").folder
    write_token_files(
        tokenize(read_documents(spark, data_dir), encoder),
        token_dir,
        encoder.vocabulary_size,
        end_id,
    )
    decoded = read_token_files(spark, token_dir)
    return decoded.select(
        "doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), "ids_crc32"
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Flag whether each document contains a verbatim or paraphrased item from the ``benchmark`` table.

    A loose paraphrase matches only if the item's ``answer`` (by default its last five words) is also present.
    """
    docs = read_documents(spark, data_dir)
    benchmark = tables.read_benchmark(spark, data_dir)
    return flag_contaminated(
        docs, find_benchmark_items(docs, benchmark, search, "answer")
    )


def pseudonymized_documents(
    spark: SparkSession, data_dir: str, names_file: str | None = None
) -> DataFrame:
    """Return each document's text with PII and secrets replaced by surrogates, along with their positions.

    Set ``spark.siftworks.surrogates.secret`` to your own key. ``names_file`` overrides the built-in given
    names and must contain a JSON object with one list per script and gender.
    """
    names = storage.read_json(spark, names_file) if names_file else GIVEN_NAMES
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    pseudonymized = replace_entities(docs, tables.surrogate_key(spark), names=names)
    return pseudonymized.select(
        "doc_id", "text", F.size("entities").alias("n_entities"), "entities"
    )


def document_licenses(
    spark: SparkSession,
    data_dir: str,
    threshold: float = licenses.THRESHOLD,
    templates_file: str | None = None,
) -> DataFrame:
    """Detect the licenses mentioned in each document.

    The base columns cover fixed-phrase matches, and labels also includes template matches. The score is the
    highest containment: 1 for a phrase match, and 0 if nothing matches. ``templates_file`` overrides the
    built-in templates and must contain a JSON list of (label, license text) pairs.
    """
    templates = (
        storage.read_json(spark, templates_file)
        if templates_file
        else licenses.TEMPLATES
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    has_phrase = (F.size("places") > 0).cast("double")
    return licenses.scan_licenses(
        read_documents(spark, data_dir), templates, threshold
    ).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        format_labels(F.col("places.label")).alias("base_labels"),
        format_labels(F.concat("places.label", "matches.label")).alias("labels"),
        F.greatest(has_phrase, F.array_max("matches.containment")).alias("score"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document with a BPE tokenizer, and return digests of the ids and decoded text."""
    encoder = tables.load_encoder(spark, tokenizer, tables.BYTE_TOKENIZER)
    encoded = encode_documents(
        read_documents(spark, data_dir), encoder, round_trip=True
    )
    return encoded.select("doc_id", *round_trip_digests())


def round_trip_digests() -> list[Column]:
    """Return columns for n_tokens and the SHA-256 digests of the comma-joined ``ids`` and decoded ``text``."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    ]


JOBS = (
    document_entropy_scores,
    document_languages,
    near_duplicate_groups,
    document_shards,
    document_quality,
    token_file_index,
    benchmark_contamination,
    pseudonymized_documents,
    document_licenses,
    bpe_round_trip,
)
