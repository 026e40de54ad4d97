"""Test language identification against a reference implementation of prediction by partial matching (PPM)."""

import math
import zlib
from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql import functions as F

from siftworks.errors import InputError
from siftworks.llm import language_id
from siftworks.llm.jobs import document_languages
from siftworks.llm.language_id import count_contexts, identify_languages
from tests.llm.corpora import frame, make_edge_case_rows, generate_text, write_tables
from tests.support import (
    assert_same_rows,
    index_by_key,
    records,
    sample_dir,
    read_sample_rows,
)

TRAINING = {
    "en": [generate_text(300, 1), generate_text(200, 2), "a"],
    "ru": ["съешь же ещё этих мягких булок", "да выпей чаю"],
}


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, byte in self.steps(text):
                for start in range(order + 1):
                    self.followers[context[start:]][byte] += 1

    def steps(self, text):
        padded = b"\xff" * self.order + text.encode()
        return [
            (padded[start : start + self.order], byte)
            for start, byte in enumerate(text.encode())
        ]

    def probability(self, context, byte):
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            counts = {
                symbol: n
                for symbol, n in self.followers[context[start:]].items()
                if symbol not in excluded
            }
            if byte in counts:
                return escape_prob * counts[byte] / (sum(counts.values()) + len(counts))
            if counts:
                escape_prob *= len(counts) / (sum(counts.values()) + len(counts))
            excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    def bits(self, text):
        return -sum(math.log2(self.probability(*step)) for step in self.steps(text))


def labelled(spark, texts_by_lang):
    rows = [
        (doc_id, text, lang)
        for lang, texts in texts_by_lang.items()
        for doc_id, text in enumerate(texts)
    ]
    rows += [(7, None, "xx"), (8, "no label", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceModel(TRAINING["en"], 3)
    for context in (b"the", b"zze", b"zzz"):
        assert sum(
            model.probability(context, byte) for byte in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 3, 6])
def test_code_lengths_match_reference_model(spark, order, monkeypatch):
    monkeypatch.setattr(language_id, "_WINDOWS_AT_ONCE", 1000)
    rows = [(1, "ещё чаю"), (2, "the")] + make_edge_case_rows(2000)
    expected = []
    models = {lang: ReferenceModel(texts, order) for lang, texts in TRAINING.items()}
    for doc_id, text in rows:
        row = {
            "doc_id": doc_id,
            "lang_pred": "und",
            "score": 0.0,
            "bits_per_byte": None,
        }
        if any(map(str.isalpha, text or "")):
            bits = {lang: model.bits(text) for lang, model in models.items()}
            best_lang = min(bits, key=bits.get)
            score = 1 / sum(
                2 ** (bits[best_lang] - lang_bits) for lang_bits in bits.values()
            )
            row |= {
                "lang_pred": best_lang,
                "score": score,
                "bits_per_byte": bits[best_lang] / len(text.encode()),
            }
        expected.append(row)
    model = count_contexts(labelled(spark, TRAINING), order=order)
    assert_same_rows(identify_languages(frame(spark, rows), model), expected)


def test_long_text_is_not_truncated_and_ties_resolve_to_first_language(spark):
    model = count_contexts(labelled(spark, {**TRAINING, "uk": TRAINING["ru"]}))
    docs = frame(
        spark, [(1, generate_text(2000, 5) * 20 + "ещё этих булок " * 200_000)]
    )
    [row] = records(identify_languages(docs, model))
    assert (row["lang_pred"], row["score"]) == ("ru", 0.5)
    with pytest.raises(InputError, match="more than 10 rows"):
        identify_languages(docs, model, max_model_rows=10)


def test_sample_size_is_capped_per_language(spark):
    texts_by_lang = {"big": [f"text {i:05d}" for i in range(3000)], "small": ["tiny"]}
    unigrams = count_contexts(labelled(spark, texts_by_lang), sample_bytes=1000).filter(
        F.col("gram") < 512
    )
    assert dict(unigrams.groupBy("lang").sum("count").collect()) == {
        "big": 1000,
        "small": 4,
    }


def test_accuracy_on_held_out_documents(spark):
    predictions = index_by_key(document_languages(spark, sample_dir()), "doc_id")
    docs = read_sample_rows("documents")
    assert all(
        predictions[doc["doc_id"]]["held_out"]
        == (zlib.crc32(b"%d" % doc["doc_id"]) % 3 == 1)
        for doc in docs
    )
    held_out = [doc for doc in docs if predictions[doc["doc_id"]]["held_out"]]
    assert (
        mean(predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out)
        > 0.98
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_ids = [
        doc_id for doc_id in range(30) if zlib.crc32(b"%d" % doc_id) % 3 == 1
    ]
    rows = [
        {"doc_id": doc_id, "text": generate_text(20, doc_id), "lang": "en"}
        for doc_id in held_out_ids
    ]
    predictions = records(
        document_languages(spark, write_tables(tmp_path, documents=rows))
    )
    assert [row["lang_pred"] for row in predictions] == ["und"] * len(rows)
    assert records(document_languages(spark, write_tables(tmp_path))) == []
