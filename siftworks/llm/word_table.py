"""Byte-pair encoding via a sharded table of distinct words, and decoding via a token lookup table.

BPE merging is the expensive step, and most words repeat. Texts are therefore split into words, each distinct
word in the corpus is encoded exactly once in its shard of the word table, and the token ids are joined back
to the word positions. See :mod:`siftworks.llm.blocks` for details of the join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import decoders

from siftworks.errors import InputError
from siftworks.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    decompress,
    pack,
    shard_runs,
    unpack,
)
from siftworks.llm.buffers import sizes_to_offsets, span_hashes
from siftworks.llm.tokenization import PretokenizedTexts, WordEncoder
from siftworks.session import share
from siftworks.sources.files import decode_utf8_lenient

# content holds word bytes in a request and token ids in a response; sizes holds the element count per word.
_MESSAGES = "block int, shard int, content binary, sizes binary"
_ROW_BATCH_SIZE = 256


def encode_documents(
    docs: DataFrame,
    encoder: WordEncoder,
    *,
    round_trip: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return (doc_id, ids) for each row of ``docs`` (doc_id, text), matching the tokenizer's own output.

    ``round_trip`` adds the text that :func:`decode_documents` would return, without a second Python worker.

    Null or empty text yields no tokens. Duplicate rows and null doc_ids are preserved, other columns are
    ignored, and empty input returns no rows.
    """
    blocks = Blocks.of(docs.select(F.col("doc_id").cast("long"), "text"), block_bytes)
    shared_encoder = share(docs.sparkSession, encoder)
    vocab = share(docs.sparkSession, piece_table(encoder)) if round_trip else None
    split_table = encoder.cuts
    id_type = encoder.id_type
    n_shards = blocks.count

    def build_requests(block: pa.Table) -> pa.Table:
        _, texts, shards, order = _split_block(block, split_table, n_shards)
        shards, shard_offsets = shard_runs(shards[order])
        routing_keys = pa.table(
            {"block": pa.repeat(block["block"][0], len(shards)), "shard": shards}
        )
        return _build_messages(
            routing_keys, *_get_binary_buffers(texts.words.take(order)), shard_offsets
        )

    def encode_shard(requests: pa.Table) -> pa.Table:
        sizes, bounds = unpack(requests["sizes"], np.int32)
        words = pack(
            unpack(requests["content"], np.uint8)[0], sizes_to_offsets(sizes)
        ).dictionary_encode()
        ids = shared_encoder.value.encode_words(words.dictionary).take(words.indices)
        return _build_messages(
            requests.select(["block", "shard"]),
            ids.values.to_numpy(),
            ids.offsets.to_numpy(),
            bounds,
        )

    def join_responses(block: pa.Table, responses: pa.Table) -> pa.Table:
        doc_ids, texts, _, order = _split_block(block, split_table, n_shards)
        responses = responses.sort_by("shard")
        offsets = sizes_to_offsets(unpack(responses["sizes"], np.int32)[0])
        ids = texts.join(
            pa.ListArray.from_arrays(offsets, unpack(responses["content"], id_type)[0]),
            np.argsort(order),
        )
        decoded = (
            {
                "text": pa.chunked_array(
                    _join_pieces(chunk, vocab.value) for chunk in ids.chunks
                )
            }
            if vocab
            else {}
        )
        return pa.table({"doc_id": doc_ids, "ids": ids, **decoded})

    requests = blocks.documents().applyInArrow(build_requests, _MESSAGES)
    responses = blocks.deal(requests, "shard").applyInArrow(encode_shard, _MESSAGES)
    schema = "doc_id bigint, ids array<int>" + (", text binary" if round_trip else "")
    encoded = (
        blocks.documents()
        .cogroup(blocks.deal(responses, "block"))
        .applyInArrow(join_responses, schema)
    )
    return (
        encoded.withColumn("text", decode_utf8_lenient(F.col("text")))
        if round_trip
        else encoded
    )


def decode_documents(tokens: DataFrame, encoder: WordEncoder) -> DataFrame:
    """Decode the ``ids`` column of ``tokens`` into a ``text`` column, replacing any existing one.

    The lookup table has one row per vocabulary id. It is broadcast and joined map-side, which preserves token
    order and avoids a shuffle. Special tokens are included in the text. Null and unknown ids are skipped, a null
    list decodes to an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    vocab = share(tokens.sparkSession, piece_table(encoder))

    def decode(id_lists: pa.Array) -> pa.Array:
        starts = range(0, len(id_lists), _ROW_BATCH_SIZE)
        chunks = (
            _join_pieces(id_lists.slice(start, _ROW_BATCH_SIZE), vocab.value)
            for start in starts
        )
        return pa.chunked_array(chunks, pa.binary()).combine_chunks()

    return tokens.withColumn(
        "text", decode_utf8_lenient(F.arrow_udf(decode, "binary")("ids"))
    )


def piece_table(encoder: WordEncoder) -> pa.Array:
    """Build the lookup table from token id to bytes, with one extra empty entry at the end."""
    if not isinstance(encoder.tokenizer.decoder, decoders.ByteLevel):
        raise InputError("Only tokenizers with a byte-level decoder can be decoded.")
    # A byte-level vocabulary maps printable bytes to themselves and the rest to consecutive code points after U+00FF.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_map = {chr(byte): byte for byte in range(256) if byte not in remapped_bytes}
    byte_map |= {chr(256 + i): byte for i, byte in enumerate(remapped_bytes)}
    tokens = (
        encoder.tokenizer.id_to_token(token_id) or ""
        for token_id in range(encoder.vocabulary_size + 1)
    )
    decoded = [
        (
            bytes(map(byte_map.get, token))
            if byte_map.keys() >= set(token)
            else token.encode()
        )
        for token in tokens
    ]
    return pa.array(decoded, pa.binary())


def _split_block(
    block: pa.Table, split_table: bytes, n_shards: int
) -> tuple[pa.ChunkedArray, PretokenizedTexts, np.ndarray, np.ndarray]:
    """Return a block's doc_ids, its pre-tokenized texts, each word's shard, and the word indices sorted by shard.

    Rows are sorted first, so the word order does not depend on the row order after a shuffle.
    """
    block = block.sort_by("text")
    texts = PretokenizedTexts.of(decompress(block["text"]), split_table)
    content, offsets = _get_binary_buffers(texts.words)
    shards = (
        span_hashes(content.tobytes(), offsets[:-1], offsets[1:]) % n_shards
    ).astype(np.int32)
    return block["doc_id"], texts, shards, np.argsort(shards, kind="stable")


def _get_binary_buffers(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of an unsliced binary array."""
    offsets = sizes_to_offsets(pc.binary_length(words).to_numpy())
    return np.frombuffer(words.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def _build_messages(
    keys: pa.Table,
    content: np.ndarray,
    word_offsets: np.ndarray,
    row_offsets: np.ndarray,
) -> pa.Table:
    """Pack one range of words into each row of ``keys``. ``word_offsets`` locates the words in ``content``."""
    packed = keys.append_column("content", pack(content, word_offsets[row_offsets]))
    return packed.append_column(
        "sizes", pack(np.diff(word_offsets).astype(np.int32), row_offsets)
    )


def _join_pieces(id_lists: pa.ListArray, vocab: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    empty_id = len(vocab) - 1
    token_bytes = vocab.take(np.where((ids >= 0) & (ids < empty_id), ids, empty_id))
    offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, token_bytes), pa.scalar(b"")
    )
