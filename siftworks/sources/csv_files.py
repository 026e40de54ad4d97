"""Read CSV files as text chunks that each start with a header. Large files are split into many chunks.

Quoted fields may contain line breaks, so whether a line starts a record depends on all preceding content.
Large files are therefore read in line-aligned chunks. Each chunk is scanned for both initial quote states, the
state is propagated through the file, and a leading partial record is moved to the chunk where that record began.
"""

from __future__ import annotations

import codecs
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siftworks.operators.frames import broadcast_if_small, explode_rows
from siftworks.session import materialize
from siftworks.sources import files
from siftworks.sources.large_files import LargeFiles

# Encodings commonly used in exports from desktop applications.
EXPORT_ENCODINGS = ("utf-8-sig", "cp1252")

# In these patterns, @ is a placeholder for the separator.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_REST_OF_FIELD = r"[^@\r\n]*+"
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?)?+{_REST_OF_FIELD}'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:@{_FIELD})*+"
_REST_OF_RECORD = rf'\A{_QUOTED_CONTENT}"?{_REST_OF_FIELD}(?:@{_FIELD})*+'
_ENDS_IN_QUOTES = (
    rf'\A(?:(?:"{_QUOTED_CONTENT}"|(?!")){_REST_OF_FIELD}[@\r\n])*+"{_QUOTED_CONTENT}\z'
)
_CHUNK_KEYS = ["file_id", "piece"]


def read_csv_texts(
    spark: SparkSession,
    source: str,
    dataset: str,
    suffix: str = ".csv",
    encodings: Sequence[str] = EXPORT_ENCODINGS,
    separator: str | None = None,
) -> DataFrame:
    """Return ``file_id``, ``text``, ``separator`` and ``records_before`` for ``files.parse_csv_records``.

    Each file is decoded with the first of ``encodings`` that is valid for the whole file, falling back to
    Latin-1. If ``separator`` is not given, it is detected from the header.
    """
    large_files = LargeFiles.find(spark, source, dataset, suffix)
    small_files_df = files.read_source_files(
        spark, source, dataset, suffix, without=large_files.paths
    )
    texts_df = small_files_df.select(
        "file_id", files.detect_and_decode("file_bytes", encodings).text.alias("text")
    )
    texts_df = texts_df.withColumns(
        {
            "separator": _resolve_separator(F.col("text"), separator),
            "records_before": F.lit(0),
        }
    )
    return (
        texts_df.unionByName(_read_csv_chunks(large_files, encodings, separator))
        if large_files.paths
        else texts_df
    )


def _resolve_separator(text: Column, separator: str | None) -> Column:
    return F.lit(separator) if separator else files.detect_separator(text)


def _pattern_with_separator(pattern: str) -> Column:
    return F.replace(F.lit(pattern), F.lit("@"), "separator")


def _concat_ordered(order_col: str, text_col: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, text_col))).getField(text_col),
        "",
    )


def _read_csv_chunks(
    large_files: LargeFiles, encodings: Sequence[str], separator: str | None
) -> DataFrame:
    chunks_df = materialize(_decode_chunks(large_files, encodings, separator))
    quote_states_df = broadcast_if_small(_resolve_quote_states(chunks_df))
    record_tail = F.when(
        F.col("is_quoted"),
        F.regexp_substr("text", _pattern_with_separator(_REST_OF_RECORD)),
    ).otherwise("")
    parts = explode_rows(
        {"record_piece": F.col("opened_in"), "part": F.col("handed")},
        {
            "record_piece": F.col("piece"),
            "part": F.substr("text", F.length("handed") + 1),
        },
    )
    aligned_df = materialize(
        chunks_df.join(quote_states_df, _CHUNK_KEYS)
        .withColumn("handed", record_tail)
        .select(*_CHUNK_KEYS, "separator", parts)
        .filter(F.col("part") != "")
        .groupBy("file_id", "record_piece", "separator")
        .agg(_concat_ordered("piece", "part").alias("text"))
        .withColumnRenamed("record_piece", "piece")
        .withColumn(
            "n_records", F.regexp_count("text", _pattern_with_separator(_RECORD))
        )
    ).filter(F.col("n_records") > 0)

    file_window = Window.partitionBy("file_id").orderBy("piece")
    offsets_df = aligned_df.select(
        *_CHUNK_KEYS,
        (F.sum("n_records").over(file_window) - F.col("n_records")).alias("earlier"),
    )
    first_record = F.min_by(
        F.regexp_substr("text", _pattern_with_separator(_RECORD)), "piece"
    )
    headers_df = aligned_df.groupBy("file_id").agg(first_record.alias("header"))
    joined_df = aligned_df.join(broadcast_if_small(offsets_df), _CHUNK_KEYS).join(
        broadcast_if_small(headers_df), "file_id"
    )
    return joined_df.select(
        "file_id",
        F.concat_ws("\n", F.when(F.col("earlier") > 0, F.col("header")), "text").alias(
            "text"
        ),
        "separator",
        F.col("earlier").alias("records_before"),
    )


def _decode_chunks(
    large_files: LargeFiles, encodings: Sequence[str], separator: str | None
) -> DataFrame:
    """Group lines into decoded chunks, preserving line endings. Encoding and separator are resolved per file."""
    lines_df = large_files.raw_lines(line_end="\n").withColumn(
        "line", F.concat("line", F.lit("\n"))
    )
    chunk_index = F.floor((F.col("line_no") - 1) / files.LINES_PER_BLOCK).alias("piece")
    # Restore the BOM that Spark's reader strips: in encodings other than UTF-8, those bytes are regular text.
    bom = F.when(
        F.col("is_marked") & (F.col("piece") == 0), F.lit(codecs.BOM_UTF8)
    ).otherwise(F.lit(b""))
    raw_df = lines_df.groupBy("file_id", "is_marked", chunk_index).agg(
        _concat_ordered("line_no", "line").cast("binary").alias("content")
    )
    raw_df = materialize(
        raw_df.select(*_CHUNK_KEYS, F.concat(bom, "content").alias("content"))
    )

    encoding_candidates = [
        F.when(F.bool_and(files.is_decodable("content", name)), name)
        for name in encodings
    ]
    encodings_df = broadcast_if_small(
        raw_df.groupBy("file_id").agg(
            F.coalesce(*encoding_candidates, F.lit("latin-1")).alias("encoding")
        )
    )
    decode_exprs = [
        F.when(F.col("encoding") == name, files.decode_bytes("content", name))
        for name in [*encodings, "latin-1"]
    ]
    is_later_utf8_chunk = (F.col("piece") > 0) & F.col("encoding").startswith("utf-8")
    text = F.coalesce(
        F.when(is_later_utf8_chunk, files.decode_utf8_lenient(F.col("content"))),
        *decode_exprs,
    )
    texts_df = raw_df.join(encodings_df, "file_id").select(
        *_CHUNK_KEYS, text.alias("text")
    )

    non_empty_df = texts_df.filter(F.col("text").rlike(r"[^\r\n]"))
    file_separator = F.min_by(_resolve_separator(F.col("text"), separator), "piece")
    return texts_df.join(
        broadcast_if_small(
            non_empty_df.groupBy("file_id").agg(file_separator.alias("separator"))
        ),
        "file_id",
    )


def _resolve_quote_states(chunks_df: DataFrame) -> DataFrame:
    """Determine whether each chunk starts inside quotes, and in which chunk that record began (``opened_in``).

    A chunk either ends in a fixed quote state regardless of its initial state, or preserves or toggles that state.
    Each initial state therefore follows from the last fixed-state chunk and the number of toggles since.
    """
    transitions_df = chunks_df.select(
        *_CHUNK_KEYS,
        F.regexp_like("text", _pattern_with_separator(_ENDS_IN_QUOTES)).alias(
            "from_outside"
        ),
        F.regexp_like(
            F.concat(F.lit('"'), "text"), _pattern_with_separator(_ENDS_IN_QUOTES)
        ).alias("from_inside"),
        (
            F.regexp_substr("text", _pattern_with_separator(_REST_OF_RECORD))
            != F.col("text")
        ).alias("can_close"),
    )
    preceding_window = (
        Window.partitionBy("file_id")
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    base_parity = F.when(
        from_outside == from_inside, from_outside.cast("int") + F.col("reversals")
    )
    opens_record = ~F.col("is_quoted") | F.col("can_close")
    return (
        transitions_df.withColumn(
            "reversals", F.count_if(from_outside & ~from_inside).over(preceding_window)
        )
        .withColumn(
            "is_quoted",
            (
                F.zeroifnull(F.last(base_parity, True).over(preceding_window))
                + F.col("reversals")
            )
            % 2
            == 1,
        )
        .select(
            *_CHUNK_KEYS,
            "is_quoted",
            F.max(F.when(opens_record, F.col("piece")))
            .over(preceding_window)
            .alias("opened_in"),
        )
    )
