"""Test benchmark decontamination against a brute-force comparison of all passages and items."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from siftworks.llm import latent
from siftworks.llm.buffers import Texts
from siftworks.llm.decontamination import (
    SearchConfig,
    common_subsequence_lengths,
    drop_contaminated,
    find_benchmark_items,
    flag_contaminated,
)
from siftworks.llm.jobs import benchmark_contamination
from siftworks.operators.frames import small_frame
from tests.llm.corpora import (
    to_sorted_tuples,
    documents,
    frame,
    make_edge_case_rows,
    generate_text,
    write_tables,
)
from tests.support import index_by_key, records, sample_dir, read_sample_rows

BENCHMARK_SCHEMA = "item_id long, text string, answer string"


def plain_common_length(a, b):
    lengths = [0] * (len(b) + 1)
    for x in a:
        previous_row = lengths[:]
        for j, y in enumerate(b, 1):
            lengths[j] = (
                previous_row[j - 1] + 1
                if x == y
                else max(previous_row[j], lengths[j - 1])
            )
    return lengths[-1]


def perturb_text(text, fraction, rng):
    """Apply a random substitution, deletion or insertion to ``fraction`` of the words in ``text``."""
    words = text.split()
    for i in rng.sample(range(len(words)), int(fraction * len(words))):
        words[i] = rng.choice(["other", "", f"{words[i]} indeed"])
    return " ".join(words)


def pairs_by_brute_force(rows, items):
    vocabulary = {}

    def build_windows(text, margin, pad_id):
        word_ids = [
            vocabulary.setdefault(word, len(vocabulary))
            for word in re.findall(r"[^\W_]+", text.lower())
        ]
        padded = [pad_id] * margin + word_ids + [pad_id] * (32 + margin)
        return [
            padded[start : start + 32 + 2 * margin]
            for start in range(0, max(len(word_ids) - 16, 1), 16)
        ]

    doc_ids, regions = zip(
        *[
            (doc_id, region)
            for doc_id, text in rows
            for region in build_windows(text, 16, -1)
        ]
    )
    doc_ids, regions, pairs = np.array(doc_ids), np.array(regions), set()
    for item in items:
        for passage in np.array(build_windows(item["text"], 0, -2)):
            lcs_lengths = common_subsequence_lengths(
                np.tile(passage, (len(regions), 1)), regions
            )
            pairs |= {
                (doc_id, item["item_id"])
                for doc_id in doc_ids[
                    lcs_lengths / (passage >= 0).sum() >= 0.7
                ].tolist()
            }
    return pairs


def test_bit_parallel_lcs_matches_reference():
    rng = np.random.default_rng(0)
    patterns = rng.integers(0, 9, (100, 32))
    texts = rng.integers(0, 9, (100, 64))
    texts[0, 10:42] = patterns[0]
    assert common_subsequence_lengths(patterns, texts).tolist() == list(
        map(plain_common_length, patterns, texts)
    )


def test_randomized_svd_approximates_exact_svd(spark):
    texts = [
        generate_text(100, seed % 12) + " " + generate_text(10, seed)
        for seed in range(60)
    ]
    docs = frame(spark, list(enumerate(texts)))
    terms = latent.Passages.of(Texts.of([text.encode() for text in texts])).terms(512)
    counts = np.array([np.bincount(row, minlength=513) for row in terms])
    frequencies = latent.passage_frequencies(docs, 512)
    assert frequencies.tolist() == [*(counts[:, :-1] > 0).sum(axis=0), len(counts)]

    idf = latent.inverse_frequencies(frequencies)
    norms = np.linalg.norm(counts * idf, axis=1)
    assert latent.tfidf_norms(terms, idf) == pytest.approx(norms, rel=1e-5)
    matrix = counts * idf / norms[:, None]
    vectors = latent.right_singular_vectors(
        latent.passage_rows(docs, 512).withColumn("length", F.lit(1.0)), idf, 10, 3
    )
    assert vectors.T @ vectors == pytest.approx(np.eye(10), abs=1e-4)
    assert np.linalg.norm(matrix @ vectors, axis=0) == pytest.approx(
        np.linalg.svdvals(matrix)[:10], rel=0.08
    )


@pytest.mark.parametrize(
    "search",
    [SearchConfig(), SearchConfig(rank=16, block_bytes=30_000)],
    ids=["default", "two blocks"],
)
def test_recall_against_brute_force(spark, search):
    rng = random.Random(0)
    items = read_sample_rows("benchmark", "sf0.1")
    perturbed_texts = [
        perturb_text(item["text"], i % 4 / 10, rng) for i, item in enumerate(items)
    ]
    rows = [
        (n, f"{generate_text(n % 40, n)} {text} {generate_text(20, -n)}")
        for n, text in enumerate(perturbed_texts)
    ]
    rows += [(i, generate_text(100, i)) for i in range(1000, 1050)]
    matches = find_benchmark_items(
        frame(spark, rows), small_frame(spark, items, BENCHMARK_SCHEMA), search
    )
    actual = set(to_sorted_tuples(matches.select("doc_id", "item_id")))
    expected = pairs_by_brute_force(rows, items)
    assert len(expected) > 190 and len(actual & expected) >= 0.98 * len(expected)
    assert all(items[doc_id]["item_id"] == item_id for doc_id, item_id in actual)
    assert {doc_id for doc_id, _ in actual} >= set(range(0, len(items), 4))


def test_loose_paraphrase_matches_only_when_answer_is_present(spark):
    # Synthetic question written for this test.
    question = "Which narrow river flows past the old mill of Velden before it joins the great northern lake in spring?"
    paraphrase = "Which narrow stream flows by the old mill of Velden until it meets the big northern lake each April?"
    items = [
        (1, question, "the Orna"),
        (2, None, None),
        (3, "", ""),
        (4, "one", None),
        (None, generate_text(30, 77), None),
    ]
    rows = [
        (1, paraphrase),
        (2, f"{paraphrase} {generate_text(100, 9)} It is THE ORNA."),
        (3, f"“{question.upper()}”"),
    ]
    rows += [
        (4, f"{generate_text(200_000, 4)} {question}"),
        (5, generate_text(30, 77)),
        (5, generate_text(30, 77)),
        *make_edge_case_rows(50),
    ]
    docs = frame(spark, rows)
    matches = find_benchmark_items(
        docs, small_frame(spark, items, BENCHMARK_SCHEMA), answer_column="answer"
    )
    expected = [
        (2, 1, True),
        (3, 1, False),
        (4, 1, False),
        (5, None, True),
        (5, None, True),
    ]
    assert to_sorted_tuples(
        matches.select("doc_id", "item_id", "answer_found")
    ) == to_sorted_tuples(expected)

    flags = flag_contaminated(docs, matches).select("doc_id", "contaminated", "n_items")
    assert to_sorted_tuples(flags) == to_sorted_tuples(
        [(i, i in (2, 3, 4, 5), int(i in (2, 3, 4, 5))) for i, _ in rows]
    )
    clean_docs = drop_contaminated(docs, matches)
    assert clean_docs.columns == docs.columns and to_sorted_tuples(
        clean_docs.select("doc_id", "text")
    ) == to_sorted_tuples([rows[0], *make_edge_case_rows(50)])


def test_flags_exactly_the_documents_quoting_benchmark_items(spark):
    items = [item["text"] for item in read_sample_rows("benchmark")]
    results = index_by_key(benchmark_contamination(spark, sample_dir()), "doc_id")

    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    quotes = [normalize(item) for item in items]
    for doc in read_sample_rows("documents"):
        text = normalize(doc["text"])
        assert results[doc["doc_id"]]["contaminated"] == any(
            quote in text for quote in quotes
        )


def test_empty_tables_return_no_matches(spark):
    docs = frame(spark, make_edge_case_rows(50))
    items = small_frame(spark, [(1, generate_text(30, 1))], BENCHMARK_SCHEMA)
    assert records(find_benchmark_items(frame(spark, []), items)) == []
    assert (
        records(
            find_benchmark_items(
                docs, small_frame(spark, [(1, "?!")], BENCHMARK_SCHEMA)
            )
        )
        == []
    )
    assert drop_contaminated(
        docs, find_benchmark_items(docs, items.limit(0))
    ).count() == len(make_edge_case_rows(50))


def test_job_reads_answers_from_benchmark_table(spark, tmp_path):
    question = [f"word{i}" for i in range(30)]
    paraphrase = " ".join(
        word if i % 5 < 3 else f"other{i}" for i, word in enumerate(question)
    )
    rows = [
        (1, paraphrase),
        (2, f"{paraphrase} {generate_text(80, 1)} It is Forty-Two."),
        (3, "It is forty two"),
    ]
    rows += [(i, generate_text(100, i)) for i in range(10, 40)]
    benchmark = [{"item_id": 1, "text": " ".join(question), "answer": "forty two"}]
    flagged = benchmark_contamination(
        spark, write_tables(tmp_path, documents=documents(rows), benchmark=benchmark)
    )
    assert to_sorted_tuples(flagged.filter("contaminated").select("doc_id")) == [(2,)]


def test_latent_space_is_fitted_on_all_passages_of_large_corpus(spark):
    texts = [generate_text(6000, seed) for seed in range(80)] + [
        perturb_text(generate_text(32, 500), 0.1, random.Random(0))
    ]
    assert (
        len(latent.Passages.of(Texts.of([text.encode() for text in texts])).owners)
        > 25_000
    )
    items = small_frame(spark, [(1, generate_text(32, 500))], BENCHMARK_SCHEMA)

    def compute_cosine(first_id):
        matches = find_benchmark_items(
            frame(spark, list(enumerate(texts, first_id))), items
        )
        return index_by_key(matches, "doc_id")[first_id + 80]["cosine"]

    first = compute_cosine(0)
    second = compute_cosine(1000)
    assert first < 1 and first == pytest.approx(second, abs=1e-5)
