"""Licence detection by an exact set-similarity join of text blocks and templates, using only DataFrame operations.

A block matches a template if it contains at least a given fraction of the template's distinct words. Blocks are
twice as long as the longest template and overlap by half, so a notice fits entirely in one block regardless of
line wrapping. The join follows PPJoin (Xiao et al., 2008), with words sorted by ascending corpus frequency.
None of its filters produces false negatives:

- prefix: a block that needs ``t`` of ``n`` words must contain one of the template's ``n - t + 1`` rarest;
- length: the block must contain at least ``t`` words from the template vocabulary;
- position: both sides must have ``t`` words remaining, starting at their first shared word.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftworks.errors import InputError
from siftworks.llm.columns import literal, literal_frame
from siftworks.operators.frames import broadcast_if_small
from siftworks.session import materialize

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
THRESHOLD = 0.9

# Phrases matched as consecutive words anywhere in the text, mapped to their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# (label, text) pairs of common notices and distinctive sentences from the licences themselves.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache-2.0", "Apache License, Version 2.0"),
    ("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    ("bsd", "under the BSD License"),
    ("cc-by", "Creative Commons Attribution License"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nc", "under CC BY-NC"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc-by-sa", "under CC BY-SA"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("gpl", "GNU General Public License"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("mit", "Released under the MIT License"),
    ("mpl-2.0", "Mozilla Public License 2.0"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

_OCCURRENCES = "array<struct<word: bigint, label: string>>"
_MATCHES = "array<struct<word: bigint, label: string, containment: double>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = THRESHOLD,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Find licence notices in the full text of each row of ``docs`` (doc_id, text), ignoring case.

    Returns doc_id, n_words, places (start word and label of each phrase occurrence) and matches (first word of
    the block, label and containment for each block and template pair at or above ``threshold``). Word positions
    are zero-based. A null or empty text yields zero words and empty arrays. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    template_words = [(label, _split_words(text)) for label, text in templates]
    if (
        not 0 < threshold <= 1
        or not template_words
        or not all(words for _, words in template_words)
    ):
        raise InputError(
            "A licence scan needs templates with words, and a threshold above 0 and up to 1."
        )
    vocabulary = _sort_by_frequency(
        docs, {word for _, words in template_words for word in words}
    )
    index = _prefix_index(template_words, vocabulary, threshold)
    prefix_words = sorted({vocabulary[entry["rank"]] for entry in index})
    stride = max(len(words) for _, words in template_words)

    # The generated row id distinguishes duplicate rows, and checkpointing keeps it stable.
    indexed_docs = materialize(
        docs.select("doc_id", _words_column().alias("words")).select(
            F.monotonically_increasing_id().alias("number"),
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            _find_phrases(phrases).alias("places"),
            _blocks(vocabulary, prefix_words, stride).alias("blocks"),
        )
    )
    matches = _join_templates(indexed_docs.select("number", F.inline("blocks")), index)
    matches_by_row = matches.groupBy("number").agg(
        F.sort_array(F.collect_set("match")).alias("matches")
    )
    return indexed_docs.join(
        broadcast_if_small(matches_by_row), "number", "left"
    ).select(
        "doc_id",
        "n_words",
        "places",
        F.coalesce("matches", F.array().cast(_MATCHES)).alias("matches"),
    )


def _split_words(text: str) -> list[str]:
    return re.findall(WORD, text.lower())


def _words_column() -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD), 0)


def _sort_by_frequency(docs: DataFrame, words: set[str]) -> list[str]:
    """Sort ``words`` by ascending corpus frequency. Other words cannot add to an overlap, so are not counted."""
    occurrences = docs.select(F.explode(_words_column()).alias("word")).filter(
        F.col("word").isin(sorted(words))
    )
    counts = dict(occurrences.groupBy("word").count().collect())
    return sorted(words, key=lambda word: (counts.get(word, 0), word))


def _prefix_index(
    template_words: list[tuple[str, list[str]]], vocabulary: list[str], threshold: float
) -> list[dict]:
    """Build an index entry for each word in each template's prefix, encoding words as ranks in ``vocabulary``."""
    rank_by_word = {word: rank for rank, word in enumerate(vocabulary)}
    index = []
    for label, words in template_words:
        ranks = sorted({rank_by_word[word] for word in words})
        min_overlap = max(math.ceil(round(threshold * len(ranks), 9)), 1)
        prefix = ranks[: len(ranks) - min_overlap + 1]
        index += [
            {"rank": rank, "label": label, "template": ranks, "needed": min_overlap}
            for rank in prefix
        ]
    return index


def _find_phrases(phrases: Mapping[str, str]) -> Column:
    def find_occurrences(phrase: list[str], label: str) -> Column:
        def starts_at(position: Column) -> Column:
            return reduce(
                and_,
                (
                    F.get("words", position + offset) == word
                    for offset, word in enumerate(phrase)
                ),
            )

        starts = F.filter(F.sequence(F.lit(0), F.size("words") - 1), starts_at)
        occurrences = F.transform(
            starts,
            lambda start: F.struct(start.alias("word"), F.lit(label).alias("label")),
        )
        has_words = reduce(and_, (F.array_contains("words", word) for word in phrase))
        return F.when(has_words, occurrences.cast(_OCCURRENCES)).otherwise(
            F.array().cast(_OCCURRENCES)
        )

    occurrence_arrays = [
        find_occurrences(_split_words(phrase), label)
        for phrase, label in phrases.items()
    ]
    return F.sort_array(F.concat(F.array().cast(_OCCURRENCES), *occurrence_arrays))


def _blocks(vocabulary: list[str], prefix_words: list[str], stride: int) -> Column:
    """Return the start position and sorted word ranks of each block that contains a prefix word."""
    words = literal(vocabulary, "array<string>")
    prefixes = literal(prefix_words, "array<string>")

    def slice_block(start: Column) -> Column:
        return F.slice("words", start + 1, 2 * stride)

    def encode_block(start: Column) -> Column:
        known_words = F.array_intersect(words, slice_block(start))
        ranks = F.transform(
            known_words, lambda word: F.array_position(words, word).cast("int") - 1
        )
        return F.struct(
            start.cast("long").alias("word"), F.sort_array(ranks).alias("ranks")
        )

    starts = F.sequence(
        F.lit(0), F.greatest(F.size("words") - stride - 1, F.lit(0)), F.lit(stride)
    )
    candidate_starts = F.filter(
        starts, lambda start: F.arrays_overlap(slice_block(start), prefixes)
    )
    return F.when(
        F.arrays_overlap("words", prefixes), F.transform(candidate_starts, encode_block)
    )


def _join_templates(blocks: DataFrame, index: list[dict]) -> DataFrame:
    """Return the block and template pairs that meet the threshold, with one row per shared prefix word."""
    # The index is safe to broadcast: its size depends on the templates, not the corpus.
    prefixes = literal_frame(
        blocks.sparkSession,
        index,
        "rank int, label string, template array<int>, needed int",
    )
    candidates = blocks.select(
        "*", F.posexplode("ranks").alias("position", "rank")
    ).join(F.broadcast(prefixes), "rank")
    passes_length_filter = F.size("ranks") >= F.col("needed")
    passes_position_filter = F.size("ranks") - F.col("position") >= F.col("needed")
    overlap = F.size(F.array_intersect("ranks", "template"))
    match = F.struct(
        "word", "label", (overlap / F.size("template")).alias("containment")
    )
    verified = candidates.filter(passes_length_filter & passes_position_filter).filter(
        overlap >= F.col("needed")
    )
    return verified.select("number", match.alias("match"))
