"""Tests for the request log jobs. Streams receive two batches, with duplicates and a restart in between."""

import json
import math
import re
from collections import defaultdict
from datetime import datetime
from statistics import mean

import pytest

from siftworks.errors import InputError
from siftworks.plans.monitoring import dashboards
from siftworks.plans.monitoring.latency import request_latency_percentiles
from siftworks.plans.toxicity.ensemble import Ensemble
from siftworks.sources.commits import CommitStore
from siftworks.streaming import feedback
from siftworks.streaming.runner import read_log
from tests.support import (
    INFINITY,
    NAN,
    assert_same_rows,
    index_by_key,
    deliver,
    assign_ids,
    read_json_lines,
    read_sample_rows,
    strict_json,
    read_table_rows,
    trim,
    get_typed_field,
)

SERVED_MODELS = {
    "tfidf": "balanced",
    "fewshot": "few_shot",
    "gru": "baseline",
    "lstm": "baseline",
}
FEEDBACK = {
    "input_text": " a text ",
    "language": " IT",
    "target_sentence": "a text",
    "system_rewrite": "another",
    "rewrite_correct": "YES",
    "proposed_rewrite": "ignored",
    "classification_correct": "no",
}
# Synthetic requests; some bodies are intentionally malformed.
EDGE_CASE_REQUESTS = assign_ids(
    "request_id",
    [
        {
            "body": '{"texts": [{"text": ""}, {"text": " crash "}]}',
            "duration_s": 0.075,
            "inference_s": 10.0,
        },
        {
            "body": '{"texts": [{"text": "a"}, {"text": 1}]}',
            "duration_s": NAN,
            "inference_s": INFINITY,
        },
        {
            "body": '{"texts": []}',
            "ts": datetime(2025, 3, 1, 0, 0, 4, 999999),
            "inference_s": 0.1,
        },
        {
            "body": '{"texts": "[1]"}',
            "ts": datetime(2025, 3, 1, 0, 0, 5),
            "inference_s": 0.1,
        },
        {
            "body": '{"texts": [{"text": "a"}]} x',
            "status_code": None,
            "duration_s": 99.0,
        },
        {
            "url_path": "/label",
            "body": '{"model": "gru", "text": " a\\n", "save": true}',
        },
        {"url_path": "/label", "body": '{"model": "gru", "text": "a", "save": "true"}'},
        {"url_path": "/label", "body": '{"model": "GRU", "text": "a", "save": true}'},
        {"url_path": "/toxicity", "body": '{"text": 5}'},
        {"url_path": "/toxicity", "body": '"text"'},
        *[
            {
                "url_path": "/feedback",
                "body": json.dumps({**FEEDBACK, "target_score": s}),
            }
            for s in ("-.5", "nan", 1)
        ],
        {"url_path": "/feedback", "body": None},
    ],
    ts=datetime(2025, 3, 10),
    logged_at=datetime(2025, 3, 12),
    http_method="POST",
    url_path="/predict/fewshot",
    status_code=200,
)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return deliver(
        tmp_path_factory.mktemp("requests"),
        api_requests=read_sample_rows("api_requests") + EDGE_CASE_REQUESTS,
    )


@pytest.fixture(scope="module")
def requests(data_dir):
    return list(
        {
            row["request_id"]: row for row in read_table_rows(data_dir, "api_requests")
        }.values()
    )


@pytest.fixture
def streamed(spark, data_dir, tmp_path):
    def run_stream(job, **options):
        rows = read_table_rows(data_dir, "api_requests")
        for batch in (rows[len(rows) // 2 :], rows[: len(rows) // 2] + rows[::7]):
            result = job(
                spark,
                deliver(tmp_path / "feed", api_requests=batch),
                str(tmp_path / "out"),
                **options,
            )
        return result

    return run_stream


def parse_post_requests(requests, path):
    return [
        (r, strict_json(r["body"]))
        for r in requests
        if (r["http_method"], r["url_path"]) == ("POST", path)
    ]


def test_log_compaction_preserves_records_and_reduces_path_count(spark, tmp_path):
    store = CommitStore(spark, str(tmp_path))
    for i in range(5):
        store.commit(lambda output: output.text("log/part-0.json", f'{{"n": {i}}}\n'))
        if i in (1, 3):
            assert store.compact("log") == 2 and store.compact("log") == 0
    assert len(store.paths("log")) == 3
    assert sorted(row.n for row in read_log(store, "log", "n int").collect()) == list(
        range(5)
    )


def test_latency_estimates_are_within_error_bounds(spark, data_dir, requests):
    requests_by_route = defaultdict(list)
    for request in requests:
        if request["duration_s"] is not None and math.isfinite(request["duration_s"]):
            requests_by_route[request["http_method"], request["url_path"]].append(
                request
            )
    actual = index_by_key(
        request_latency_percentiles(spark, data_dir), "http_method", "url_path"
    )
    assert actual.keys() == requests_by_route.keys()
    for route, group in requests_by_route.items():
        row = actual[route]
        n = len(group)
        durations = sorted(request["duration_s"] for request in group)
        assert (row["n_requests"], row["max_seconds"]) == (n, durations[-1])
        assert row["n_clients"] == pytest.approx(
            len({r["client_id"] for r in group} - {None}), rel=0.05, abs=2
        )
        for name, quantile in {"p50": 0.5, "p95": 0.95, "p99": 0.99}.items():
            low = max(math.floor((quantile - 0.005) * n), 1)
            high = min(math.ceil((quantile + 0.005) * n) + 1, n)
            assert durations[low - 1] <= row[name] <= durations[high - 1]


def reference_validate_feedback(body):
    if not isinstance(body, dict):
        return {"outcome": "bad_json"}
    fields = defaultdict(
        str, {name: trim(get_typed_field(body, name, str) or "") for name in body}
    )
    rewrite_choice = fields["rewrite_correct"].lower()
    class_choice = fields["classification_correct"].lower()
    failures = {
        "no_text": not fields["input_text"],
        "too_long": len(fields["input_text"]) > 50_000,
        "bad_rewrite_choice": rewrite_choice not in ("yes", "no"),
        "bad_class_choice": class_choice not in ("yes", "no"),
        "no_target": not fields["system_rewrite"] or not fields["target_sentence"],
        "no_proposal": rewrite_choice == "no" and not fields["proposed_rewrite"],
        "bad_score": not re.fullmatch(
            r"([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?", fields["target_score"]
        ),
    }
    if any(failures.values()):
        return {"outcome": next(filter(failures.get, failures))}
    return {
        **{
            name: fields[name]
            for name in (
                "input_text",
                "target_label",
                "target_sentence",
                "system_rewrite",
            )
        },
        "outcome": "accepted",
        "lang": "it" if fields["language"].lower() == "it" else "en",
        "target_score": (
            float(fields["target_score"]) if fields["target_score"] else None
        ),
        "rewrite_correct": rewrite_choice == "yes",
        "proposed_rewrite": (
            "" if rewrite_choice == "yes" else fields["proposed_rewrite"]
        ),
        "classification_correct": class_choice == "yes",
    }


def test_feedback_is_validated_and_stored_exactly_once(
    spark, streamed, requests, tmp_path
):
    actual_df = streamed(feedback.feedback_ingest_stream)
    expected = [
        dict.fromkeys(actual_df.columns)
        | {name: request[name] for name in ("request_id", "ts")}
        | reference_validate_feedback(body)
        for request, body in parse_post_requests(requests, "/feedback")
    ]
    assert_same_rows(actual_df, expected)
    n_accepted = sum(row["outcome"] == "accepted" for row in expected)
    store_dir = tmp_path / "out" / "store"
    assert CommitStore(spark, str(store_dir)).facts()["stored_entries"] == n_accepted
    assert (
        sum("sentence" in row.get("target", {}) for row in read_json_lines(store_dir))
        == n_accepted
    )


def test_feedback_agreement_bins_accepted_entries_by_confidence(
    spark, data_dir, requests
):
    bins = defaultdict(list)
    for entry in [
        reference_validate_feedback(body)
        for _, body in parse_post_requests(requests, "/feedback")
    ]:
        if entry["outcome"] == "accepted":
            score = entry["target_score"]
            is_valid = score is not None and 0 <= score <= 1
            bins[
                entry["lang"],
                sum(score > edge / 10 for edge in range(1, 10)) if is_valid else None,
            ].append(entry)
    expected = [
        {
            "lang": lang,
            "bin_no": bin_no,
            "n_entries": len(entries),
            "mean_score": (
                None
                if bin_no is None
                else mean(entry["target_score"] for entry in entries)
            ),
            "confirmed_share": sum(entry["classification_correct"] for entry in entries)
            / len(entries),
            "accepted_share": sum(entry["rewrite_correct"] for entry in entries)
            / len(entries),
        }
        for (lang, bin_no), entries in bins.items()
    ]
    assert_same_rows(dashboards.feedback_agreement(spark, data_dir), expected)


def test_dashboard_raises_when_stream_output_is_missing(spark, tmp_path):
    with pytest.raises(InputError, match="No stream has written"):
        dashboards.feedback_agreement(spark, "", feedback_dir=str(tmp_path))
