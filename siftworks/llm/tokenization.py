"""Word-level byte-pair encoding (BPE) that deduplicates words to avoid encoding them repeatedly.

Texts are split only where the tokenizer always splits, regardless of context: before a space or line feed followed
by a visible character, after such a line feed, and between a letter and a punctuation mark. Each segment, called a
word here, is encoded by the tokenizer itself, so the token ids exactly match those from encoding the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from siftworks.errors import InputError
from siftworks.llm.blocks import pack
from siftworks.llm.buffers import (
    Texts,
    sizes_to_offsets,
    batch_by_size,
    pieces,
    utf8,
    values_of,
)
from siftworks.session import share
from siftworks.sources import storage

MEMO_BYTES = 48 << 20

_GAP = 1
_LINE_FEED = 2
_VISIBLE = 4
_LETTER = 8
_PUNCTUATION = 16
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MAYBE_SPACE = b"\xc2\xe1\xe2\xe3"
_PROBE = "It's 12,345.6 o'clock:  Zoë  said\n\n\"hi!\" \t– ok?\r\nYes; «да» 你好.\n "
_PLAIN_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
_WORD_BATCH_SIZE = 256
_POSITION_BATCH_SIZE = 1 << 17
_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class PretokenizedTexts:
    """Dictionary-encoded texts: distinct words, the word index at each position, and per-text position offsets."""

    words: pa.Array
    positions: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Iterable[bytes], split_table: bytes) -> PretokenizedTexts:
        """Split texts into words using the split table (``cuts``) of a :class:`WordEncoder`."""
        chunks, word_counts = [], []
        for batch in pieces(texts):
            boundaries = _find_word_boundaries(batch, split_table)
            chunks.append(pack(np.frombuffer(batch.raw, np.uint8), boundaries))
            word_counts.append(np.diff(np.searchsorted(boundaries, batch.bounds)))
        encoded = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            sizes_to_offsets(np.concatenate(word_counts)),
        )

    def join(self, ids: pa.ListArray, rows: np.ndarray) -> pa.ChunkedArray:
        """Assemble each text's token ids in small chunks, where ``ids[rows[i]]`` holds the ids of word ``i``."""
        chunk_starts = np.unique(
            self.bounds[:-1] // _POSITION_BATCH_SIZE, return_index=True
        )[1]
        chunks = []
        for start, end in pairwise([*chunk_starts, len(self.bounds) - 1]):
            bounds = self.bounds[start : end + 1]
            word_tokens = ids.take(rows[self.positions[bounds[0] : bounds[-1]]])
            offsets = word_tokens.offsets.to_numpy()[bounds - bounds[0]]
            chunks.append(
                pa.ListArray.from_arrays(offsets, word_tokens.values.cast(pa.int32()))
            )
        return pa.chunked_array(chunks)


class WordEncoder:
    """Wrapper for a ``tokenizers`` tokenizer that encodes without truncating, padding or adding special tokens."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self.vocabulary_size = max(tokenizer.get_vocab().values()) + 1
        self.id_type = np.dtype(
            np.uint16 if self.vocabulary_size <= 1 << 16 else np.int32
        )
        added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self.cuts = _build_split_table({token.encode()[0] for token in added})
        self._spellings = (
            {}
            if any(set(token) <= {" ", *_PLAIN_LETTERS} for token in added)
            else _spellings(tokenizer)
        )
        self._memo = (
            pa.array([], pa.binary()),
            self.encode_words(pa.array([], pa.binary())),
        )
        probe = _PROBE + "".join(f"a{token}b \n\n{token} c" for token in added)
        if (
            self.encode_texts([probe.encode()])[0].as_py()
            != tokenizer.encode(probe, add_special_tokens=False).ids
        ):
            raise InputError(
                "This tokenizer does not encode words independently of each other."
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WordEncoder:
        """Load a tokenizer JSON file from a local path or a URI on a file system that Spark supports."""
        definition = (
            storage.read_text(spark, path)
            if ":/" in path
            else Path(path).read_text("utf-8")
        )
        return cls(Tokenizer.from_str(definition))

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word.

        Normalization and pre-tokenization take over half of the tokenizer's time. For words of plain letters,
        both reduce to a character translation, so those words are translated and passed directly to the BPE model.
        """
        words = words.cast(pa.string())
        is_plain = pc.match_substring_regex(words, f"^ ?[{_PLAIN_LETTERS}]+$").to_numpy(
            False
        ) & bool(self._spellings)
        plain_ids = self._encode(
            Tokenizer(self.tokenizer.model), words.filter(is_plain), self._spellings
        )
        other_ids = self._encode(self.tokenizer, words.filter(~is_plain), None)
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_ids, other_ids]).take(indices)

    def encode_texts(self, texts: list[bytes]) -> pa.ChunkedArray:
        """Return the token ids of each text. Encoded words are cached across calls, up to ``MEMO_BYTES``."""
        pretokenized, (cached_words, ids) = (
            PretokenizedTexts.of(texts, self.cuts),
            self._memo,
        )
        word_indices = (
            pc.index_in(cached_words, pretokenized.words).fill_null(-1).to_numpy()
        )
        rows = np.full(len(pretokenized.words), -1)
        rows[word_indices[word_indices >= 0]] = np.flatnonzero(word_indices >= 0)
        new_words = pretokenized.words.filter(rows < 0)
        rows[rows < 0] = len(cached_words) + np.arange(len(new_words))
        ids = pa.concat_arrays([ids, self.encode_words(new_words)])
        if cached_words.nbytes + new_words.nbytes + ids.nbytes <= MEMO_BYTES:
            self._memo = (pa.concat_arrays([cached_words, new_words]), ids)
        return pretokenized.join(ids, rows)

    def _encode(
        self, tokenizer: Tokenizer, words: pa.Array, char_map: dict[int, str] | None
    ) -> pa.ListArray:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        list_type = pa.list_(pa.from_numpy_dtype(self.id_type))
        chunks = []
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words.slice(start, _WORD_BATCH_SIZE).to_numpy(False).tolist()
            batch = [word.translate(char_map) for word in batch] if char_map else batch
            encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            chunks.append(pa.array([encoding.ids for encoding in encodings], list_type))
        return pa.chunked_array(chunks, list_type).combine_chunks()


def tokenize(docs: DataFrame, encoder: WordEncoder) -> DataFrame:
    """Tokenize each row of ``docs`` (doc_id, text) and return (doc_id, ids), without a shuffle.

    Null or empty text yields no tokens. Duplicate rows and null doc_ids are preserved, other columns are
    ignored, and empty input returns no rows.
    """
    shared_encoder = share(docs.sparkSession, encoder)

    def encode(texts: pa.Array) -> pa.Array:
        batches = map(
            shared_encoder.value.encode_texts,
            batch_by_size(values_of(texts), _BATCH_BYTES),
        )
        return pa.chunked_array(
            [chunk for ids in batches for chunk in ids.chunks], pa.list_(pa.int32())
        ).combine_chunks()

    return docs.select(
        "doc_id", F.arrow_udf(encode, "array<int>")(utf8("text")).alias("ids")
    )


def _spellings(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a leading space and each plain letter to its BPE input; empty if preprocessing is not per character."""

    def preprocess(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        pre_tokenizer = tokenizer.pre_tokenizer
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )

    char_map = {ord(letter): "".join(preprocess(letter)) for letter in _PLAIN_LETTERS}
    char_map[ord(" ")] = "".join(preprocess(" a")).removesuffix(char_map[ord("a")])
    test_words = (" " + _PLAIN_LETTERS, _PLAIN_LETTERS[::-1])
    return (
        char_map
        if all(preprocess(word) == [word.translate(char_map)] for word in test_words)
        else {}
    )


def _build_split_table(added_first_bytes: set[int]) -> bytes:
    """Build per-byte class flags. Added tokens end the preceding text, so their first bytes are not ``_VISIBLE``."""
    return bytes(
        _GAP * (byte in b" \n")
        | _LINE_FEED * (byte in b"\n")
        | _VISIBLE
        * (byte > 0x20 and byte not in _MAYBE_SPACE and byte not in added_first_bytes)
        | _LETTER * bytes([byte]).isalpha()
        | _PUNCTUATION * (byte in b".,;:!?")
        for byte in range(256)
    )


def _find_word_boundaries(texts: Texts, split_table: bytes) -> np.ndarray:
    """Return the start offset of each word, followed by the end offset of the last word."""
    flags = texts.classes(split_table)
    next_flags = np.append(flags, np.uint8(0))
    next_flags[texts.bounds] = 0
    next_flags = next_flags[1:]
    next_visible = next_flags & _VISIBLE > 0
    is_split = np.zeros(len(flags) + 1, bool)
    is_split[:-1] = (flags & _GAP > 0) & next_visible
    is_split[1:] |= (flags & _LINE_FEED > 0) & next_visible | (flags & _LETTER > 0) & (
        next_flags & _PUNCTUATION > 0
    )
    is_split[texts.bounds] = True
    return np.flatnonzero(is_split)
