"""Tests for encoding, decoding and token files, using the tokenizers library and round-trip checks."""

import hashlib
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import pre_tokenizers

from siftworks.errors import InputError
from siftworks.llm import rans, tokenization
from siftworks.llm.jobs import bpe_round_trip, token_file_index
from siftworks.llm.tables import BYTE_TOKENIZER, WORD_TOKENIZER
from siftworks.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from siftworks.llm.tokenization import WordEncoder, tokenize
from siftworks.llm.word_table import decode_documents, encode_documents
from siftworks.operators.frames import small_frame
from siftworks.session import overridden
from tests.llm.corpora import (
    to_sorted_tuples,
    documents,
    frame,
    load_reference_tokenizer,
    make_edge_case_rows,
    generate_text,
    write_tables,
)
from tests.support import records

FRAGMENTS = [
    *" \n\t\r\v.,;:!?'<|aZ9é́Σİ漢😀\x00\x1c\x7f\x85\xa0   　«–",
    "'s",
    "'ll",
    "  ",
    "\n\n",
]
FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "word"]


def make_tokenizer_edge_cases():
    rng = random.Random(0)
    return [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=30))) for doc_id in range(300, 0, -1)
    ] + make_edge_case_rows()


def reference_token_ids(name, rows):
    encodings = load_reference_tokenizer(name).encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    return [(doc_id, encoding.ids) for (doc_id, _), encoding in zip(rows, encodings)]


@pytest.fixture(scope="module")
def encoders():
    return {
        name: WordEncoder(load_reference_tokenizer(name))
        for name in (BYTE_TOKENIZER, WORD_TOKENIZER)
    }


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
    )
)
def test_word_splitting_preserves_token_ids(encoders, texts):
    for encoder in encoders.values():
        expected = [
            encoder.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert (
            encoder.encode_texts([text.encode() for text in texts]).to_pylist()
            == expected
        )


def test_encoder_handles_full_cache_and_rejects_unsupported_tokenizers(monkeypatch):
    monkeypatch.setattr(tokenization, "MEMO_BYTES", 3000)
    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    tokenizer.enable_truncation(5)
    encoder = WordEncoder(tokenizer)
    rows = [(seed, generate_text(60, seed)) for seed in range(5)]
    assert [
        (i, encoder.encode_texts([text.encode()])[0].as_py()) for i, text in rows
    ] == reference_token_ids(BYTE_TOKENIZER, rows)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    with pytest.raises(InputError, match="independently"):
        WordEncoder(tokenizer)


def test_bpe_round_trip_matches_reference_tokenizer(spark, tmp_path):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = make_tokenizer_edge_cases()
    expected = [
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text or ""))
        for (doc_id, ids), (_, text) in zip(
            reference_token_ids(BYTE_TOKENIZER, rows), rows
        )
    ]
    assert to_sorted_tuples(
        bpe_round_trip(spark, write_tables(tmp_path, documents=documents(rows)))
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(3000), [(1, None), (2, "")], []],
    ids=["odd", "wordless", "empty"],
)
def test_block_encoding_and_tokenize_match_reference_tokenizer(spark, encoders, rows):
    docs_df = frame(spark, rows)
    encoder = encoders[WORD_TOKENIZER]
    expected = to_sorted_tuples(reference_token_ids(WORD_TOKENIZER, rows))
    assert (
        to_sorted_tuples(encode_documents(docs_df, encoder, block_bytes=2000))
        == expected
    )
    assert to_sorted_tuples(tokenize(docs_df, encoder)) == expected


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, encoders):
    rng = random.Random(0)
    encoder = encoders[BYTE_TOKENIZER]
    sequences = [
        [rng.randrange(limit) for _ in range(12)]
        for limit in (256, 50_300)
        for _ in range(1500)
    ]
    sequences += [[], list(range(50_257))]
    tokens_df = small_frame(
        spark,
        [*enumerate(sequences), (-1, None), (-2, [None, -5, 64])],
        "n int, ids array<int>",
    )
    expected = [
        (n, encoder.tokenizer.decode(ids, skip_special_tokens=False))
        for n, ids in enumerate(sequences)
    ]
    assert to_sorted_tuples(
        decode_documents(tokens_df, encoder).drop("ids")
    ) == to_sorted_tuples([*expected, (-1, ""), (-2, "a")])


def with_token_offsets(rows, eos_id):
    """Yield each document's ID, token offset and EOS-terminated token IDs, in file order."""
    offset = 0
    for doc_id, ids in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        yield doc_id, offset, [*(ids or []), eos_id]
        offset += len(ids or []) + 1


def test_token_file_index_matches_reference_tokenizer(spark, tmp_path):
    rows = make_tokenizer_edge_cases()
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, offset, ids in with_token_offsets(
            reference_token_ids(WORD_TOKENIZER, rows), 1
        )
    ]
    assert to_sorted_tuples(
        token_file_index(spark, write_tables(tmp_path, documents=documents(rows)))
    ) == to_sorted_tuples(expected)


def test_token_files_round_trip_across_blocks_and_parts_and_can_be_overwritten(
    spark, tmp_path
):
    rng = random.Random(0)
    schema = "doc_id long, ids array<int>, part string"
    output_dir = str(tmp_path)
    rows = [
        (7 * n % 500, [rng.randrange(70_000) for _ in range(n % 90)])
        for n in range(500)
    ] + [(None, None)]
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(
            small_frame(spark, rows, schema), output_dir, 70_000, 0, block_ids=300
        )
    assert to_sorted_tuples(
        read_token_files(spark, output_dir).drop("ids_crc32")
    ) == to_sorted_tuples(list(with_token_offsets(rows, 0)))
    sequence = [token for _, _, ids in with_token_offsets(rows, 0) for token in ids]
    for start, stop in [
        (0, 1),
        (7001, 15_002),
        (len(sequence) - 5, len(sequence) + 5),
        (450, 450),
    ]:
        chunks = sorted(read_token_range(spark, output_dir, start, stop).collect())
        actual = [
            pair for chunk in chunks for pair in enumerate(chunk.ids, chunk.start)
        ]
        assert actual == list(enumerate(sequence))[start:stop]
    write_token_files(small_frame(spark, [], schema), output_dir, 10, 0)
    assert (
        records(read_token_files(spark, output_dir))
        == records(read_token_range(spark, output_dir, 0, 10))
        == []
    )
    with pytest.raises(Exception, match="between 0 and 9"):
        write_token_files(small_frame(spark, [(1, [10])], schema), output_dir, 10, 0)


@pytest.mark.parametrize("n_ids", [1, 2, 1023, 5000, 1_200_000])
def test_rans_decodes_full_blocks_and_subranges(n_ids):
    ids = np.minimum(np.random.default_rng(n_ids).zipf(1.3, n_ids), 49_000)
    counts = np.bincount(ids)
    table = rans.FrequencyTable.fit(counts)
    block = rans.encode(ids, table)
    assert np.array_equal(rans.decode(block, table), ids)
    assert np.array_equal(
        rans.decode(block, table, n_ids * 2 // 3, n_ids - 1),
        ids[n_ids * 2 // 3 : n_ids - 1],
    )
    assert len(block) < 1.08 * -np.log2(counts[ids] / n_ids).sum() / 8 + 80


def test_rans_rejects_corrupted_blocks_and_mismatched_frequency_table():
    ids = np.arange(5000) % 50
    table = rans.FrequencyTable.fit(np.bincount(ids))
    block = rans.encode(ids, table)
    # Deliberately corrupt the block: truncate it, flip a bit, or empty it.
    for corrupted_block in (
        block[:-9],
        block[:900] + bytes([block[900] ^ 1]) + block[901:],
        b"",
    ):
        with pytest.raises(InputError, match="damaged"):
            rans.decode(corrupted_block, table)
    with pytest.raises(InputError, match="another frequency table"):
        rans.decode(block, rans.FrequencyTable.fit(np.arange(50)))
