"""Tests for the sentence classifiers and the analysis of submitted texts."""

import json
from datetime import datetime
from statistics import mean

import pytest
import regex
from pyspark.sql import functions as F

from siftworks.plans.rewriting import analysis, classifier, pairs
from tests.support import (
    assert_same_rows,
    index_by_key,
    deliver,
    latest_run_dir,
    assign_ids,
    read_json_lines,
    records,
    sample_dir,
    read_sample_rows,
    strict_json,
    read_table_rows,
    trim,
    get_typed_field,
    words,
)
from tests.test_rewriting_drafts import get_display_text

# Synthetic request bodies; some are intentionally malformed.
EDGE_CASE_BODIES = [
    None,
    "",
    " ",
    "[]",
    '{"text": "cut',
    '{"text": "a",}',
    '{"text": 5, "language": "de"}',
    '{"text": "\\u3000 😀 One.\\n\\nTwo?! three", "language": "IT"}',
    '{"text": "a", "language": " en"}',
    '{"text": "a", "language": 7}',
    json.dumps({"text": "é" * 50_000 + " ", "language": ""}),
    json.dumps({"text": "é" * 50_001, "language": "de"}),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    now = datetime(2025, 3, 10)
    bodies = [{"body": body} for body in EDGE_CASE_BODIES]
    edge_cases = assign_ids(
        "request_id",
        bodies,
        ts=now,
        logged_at=now,
        http_method="POST",
        url_path="/analyze",
    )
    requests = read_sample_rows("api_requests") + edge_cases + edge_cases
    return deliver(
        tmp_path_factory.mktemp("requests"),
        api_requests=requests,
        lexicon=read_sample_rows("lexicon"),
    )


@pytest.fixture(scope="module")
def requests(data_dir):
    def validate(request):
        body = strict_json(request["body"] or "{}")
        if not isinstance(body, dict):
            return {"error_code": 102, "lang": None, "n_chars": None, "text": None}
        text = trim(get_typed_field(body, "text", str) or "")
        lang = (get_typed_field(body, "language", str) or "en").lower()
        failures = {
            100: not text,
            103: len(text) > 50_000,
            101: lang not in ("en", "it"),
            0: True,
        }
        return {
            "error_code": next(filter(failures.get, failures)),
            "lang": lang,
            "n_chars": len(text),
            "text": text,
        }

    rows = read_table_rows(data_dir, "api_requests")
    return {
        r["request_id"]: validate(r)
        for r in rows
        if (r["http_method"], r["url_path"]) == ("POST", "/analyze")
    }


@pytest.fixture(scope="module")
def training(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("sentence-training")
    return output_dir, records(
        classifier.inclusive_classifier(spark, sample_dir("sf0.1"), str(output_dir))
    )


def test_validation_returns_error_code_of_first_failed_rule(
    spark, data_dir, requests, tmp_path
):
    actual_df = analysis.analysis_request_validation(spark, data_dir, str(tmp_path))
    expected = [
        {"request_id": key, **{name: row[name] for name in actual_df.columns[1:]}}
        for key, row in requests.items()
    ]
    assert_same_rows(actual_df, expected)
    rejected_df = spark.read.parquet(
        str(latest_run_dir(tmp_path) / "requests" / "verdict=rejected")
    )
    assert rejected_df.count() == sum(row["error_code"] != 0 for row in expected)


def test_classifiers_are_accurate_on_held_out_pairs(training):
    output_dir, rows = training
    report = index_by_key(
        read_json_lines(latest_run_dir(output_dir) / "class_report"),
        "lang",
        "model",
        "label",
    )
    assert all(
        0.5 <= row["score"] <= 1 and 0.5 <= row["score_multi"] <= 1 for row in rows
    )
    for lang in ("en", "it"):
        test_rows = [
            row for row in rows if (row["lang"], row["split"]) == (lang, "test")
        ]
        for model, column in (
            ("own_language", "predicted"),
            ("multilingual", "predicted_multi"),
        ):
            accuracy = mean(row[column] == row["label"] for row in test_rows)
            assert accuracy >= 0.8
            assert report[lang, model, "micro"]["f1"] == pytest.approx(accuracy)


def test_reloaded_classifiers_reproduce_scores(spark, training):
    output_dir, rows = training
    models = classifier.SentenceClassifiers.load(spark, str(output_dir / "models"))
    sentences_df = pairs.explode_to_sentences(
        pairs.read_distinct_pairs(spark, sample_dir("sf0.1"))
    )
    risk_df = models.with_risk(sentences_df, F.col("text"), "risk")
    scored_df = risk_df.withColumn("score", classifier.confidence(F.col("risk")))
    columns = ("pair_id", "label", "score")
    assert_same_rows(
        scored_df.select(*columns),
        [{name: row[name] for name in columns} for row in rows],
    )


def test_language_without_training_rows_gets_neutral_scores(spark, tmp_path):
    pair_rows = [
        {"pair_id": 1, "lang": "de", "non_inclusiva": "eins", "inclusiva": "zwei"}
    ]
    actual_df = classifier.inclusive_classifier(
        spark, deliver(tmp_path, rewrite_pairs=pair_rows)
    )
    assert [(row.score, row.score_multi) for row in actual_df.collect()] == [
        (0.5, 0.5)
    ] * 2


def test_analysis_rewrites_flagged_sentences(spark, data_dir, requests, training):
    analysis_df = analysis.inclusive_analysis(
        spark, data_dir, models_dir=str(training[0] / "models")
    )
    actual = index_by_key(analysis_df, "request_id", "sent_idx")
    assert {key: (row["lang"], row["sentence"]) for key, row in actual.items()} == {
        (request_id, sent_idx): (request["lang"], sentence)
        for request_id, request in requests.items()
        if request["error_code"] == 0
        for sent_idx, sentence in enumerate(
            regex.split(r"(?<=[.!?])\p{White_Space}+", request["text"])
        )
    }
    replacements = {
        row["term"]: row["replacement"]
        for row in read_sample_rows("lexicon")
        if row["kind"] == "biased"
    }
    for row in actual.values():
        assert (row["label"] == "not_pertinent") == (row["score"] < 0.6)
        draft = regex.sub(
            r"[\p{L}\p{N}_]+",
            lambda m: replacements.get(m[0].lower()) or m[0],
            row["sentence"],
        )
        assert row["rewrite"] == (
            get_display_text({**row, "drafts": [draft]})
            if row["label"] == "not_inclusive"
            else ""
        )
    labels = [
        row["label"]
        for row in actual.values()
        if replacements.keys() & words(row["sentence"].lower())
    ]
    assert labels.count("not_inclusive") >= 0.7 * len(labels)


def test_analysis_accepts_custom_rewriter(spark, data_dir, training):
    def rewriter(sentences_df):
        return sentences_df.withColumn("draft", F.lit("Suggestion:  better"))

    actual_df = analysis.inclusive_analysis(
        spark, data_dir, models_dir=str(training[0] / "models"), rewriter=rewriter
    )
    outcomes = {(row.label, row.rewrite) for row in actual_df.collect()}
    assert outcomes == {
        ("not_inclusive", "better"),
        ("inclusive", ""),
        ("not_pertinent", ""),
    }
