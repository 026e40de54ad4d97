"""Tests for bug report conversion, train/test splitting, data quality checks and feature encoding."""

import math
import unicodedata
from collections import Counter

import pytest

from siftworks.errors import InputError
from siftworks.plans.bugs import corpus, duckdb_sql, features, quality
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    index_by_key,
    deliver,
    job_name,
    latest_run_dir,
    assign_ids,
    read_json,
    read_json_lines,
    records,
    read_sample_rows,
    run_duckdb_query,
    read_table_rows,
    words,
)

EDGE_CASE_REPORTS = assign_ids(
    "line_id",
    [
        {
            "summary": "\u3000padded\xa0",
            "product": " Core\t",
            "component": "\u2003JavaScript Engine ",
        },
        {
            "summary": "",
            "description": "",
            "text": " ",
            "short_desc": "hidden by the blank text",
        },
        {
            "comments": [
                None,
                {"text": None},
                {"text": "\n"},
                {"text": " " + "😀" * 1200},
            ]
        },
        {"summary": "catch-all", "component": "General"},
        {"summary": "wrong case", "product": "core"},
        {"summary": "the only one", "component": "Lonely"},
        {"summary": " ", "component": "Lonely"},
        {"description": "no title", "component": "Untitled"},
        {"comments": [{"text": "no title either"}], "component": "Untitled"},
        {
            "summary": "shortened",
            "product": "External Software Affecting Firefox",
            "component": "Other",
        },
        {"summary": "?!? ---", "bug_id": -5},
        {"summary": "ÉTÉ ﬁnal e\u0301te\u0301 don't snake_case a\xa0b"},
        {"summary": "long", "description": " ".join(f"w{i}" for i in range(5000))},
    ],
    product="Core",
    component="Layout",
)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    reports = read_sample_rows("bug_reports") + EDGE_CASE_REPORTS
    return deliver(
        tmp_path_factory.mktemp("bugs"),
        bug_reports=reports,
        lexicon=read_sample_rows("lexicon"),
    )


@pytest.fixture(scope="module")
def reports(data_dir):
    return run_duckdb_query(duckdb_sql.SPLIT_REPORTS, data_dir).to_pylist()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (corpus.bug_convert, duckdb_sql.CONVERTED_REPORTS),
        (corpus.bug_convert_funnel, duckdb_sql.CONVERSION_FUNNEL),
        (quality.bug_split_profile, duckdb_sql.SPLIT_PROFILE),
        (quality.bug_label_distribution, duckdb_sql.LABEL_DISTRIBUTION),
        (quality.bug_head_sample, duckdb_sql.HEAD_SAMPLE),
        (quality.bug_integrity_checks, duckdb_sql.INTEGRITY_FINDINGS),
        (quality.bug_train_test_checks, duckdb_sql.SPLIT_COMPARISON),
        (quality.bug_text_drift, duckdb_sql.TEXT_DRIFT),
        (features.bug_class_weights, duckdb_sql.CLASS_WEIGHTS),
        (features.bug_word_vocabulary, duckdb_sql.WORD_VOCABULARY),
        (features.bug_sequence_dataset, duckdb_sql.WORD_SEQUENCES),
    ],
    ids=job_name,
)
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_split_writes_train_and_test_partitions_with_row_counts(
    spark, data_dir, reports, tmp_path
):
    assert_matches_sql(
        corpus.bug_split(spark, data_dir, str(tmp_path)),
        duckdb_sql.SPLIT_REPORTS,
        data_dir,
    )
    for split, count in Counter(row["split"] for row in reports).items():
        assert (
            len(
                read_json_lines(latest_run_dir(tmp_path) / "reports" / f"split={split}")
            )
            == count
        )
        assert read_json(latest_run_dir(tmp_path) / "counts.json")[split] == count
    assert_same_rows(corpus.read_stored_corpus(spark, str(tmp_path)), reports)
    distribution_df = quality.bug_label_distribution(
        spark, "", corpus_dir=str(tmp_path)
    )
    assert_matches_sql(distribution_df, duckdb_sql.LABEL_DISTRIBUTION, data_dir)


def test_expectation_suite_writes_one_summary_line_per_rule(spark, data_dir, tmp_path):
    results_df = quality.bug_expectation_suite(spark, data_dir, str(tmp_path))
    assert_matches_sql(results_df, duckdb_sql.EXPECTATION_RESULTS, data_dir)
    summary = (latest_run_dir(tmp_path) / "summary.md").read_text()
    assert (
        summary.count("\n- ")
        == len(read_json(latest_run_dir(tmp_path) / "results.json")["rules"])
        == 12
    )
    assert "FAIL: `not_null` on `bug_id`" in summary


def test_tfidf_weights_match_reference_implementation(spark, data_dir, reports):
    def count_terms(report):
        decomposed = unicodedata.normalize(
            "NFKD", f"{report['summary']} {report['text']}".lower()
        )
        unaccented = "".join(
            char
            for char in decomposed
            if not unicodedata.category(char).startswith("M")
        )
        tokens = [word for word in words(unaccented) if len(word) > 1]
        return Counter(tokens + [f"{a} {b}" for a, b in zip(tokens, tokens[1:])])

    train_counts = [
        count_terms(report) for report in reports if report["split"] == "train"
    ]
    doc_freq = Counter(term for counts in train_counts for term in counts)
    expected = []
    for report in reports:
        counts = {
            term: tf for term, tf in count_terms(report).items() if doc_freq[term] >= 2
        }
        tfidf = {
            t: (1 + math.log(tf))
            * (1 + math.log((1 + len(train_counts)) / (1 + doc_freq[t])))
            for t, tf in counts.items()
        }
        base_row, l2_norm = {
            "line_id": report["line_id"],
            "split": report["split"],
        }, math.hypot(*tfidf.values())
        expected += [
            {
                **base_row,
                "term": t,
                "tf": counts[t],
                "df": doc_freq[t],
                "weight": tfidf[t] / l2_norm,
            }
            for t in tfidf
        ]
    assert_same_rows(features.bug_tfidf_weights(spark, data_dir), expected)


def test_few_shot_sample_uses_train_rows_and_is_independent_of_row_order(
    spark, data_dir, reports, tmp_path
):
    sampled_rows = records(features.bug_few_shot_sample(spark, data_dir))
    train_by_id = index_by_key(
        [report for report in reports if report["split"] == "train"], "line_id"
    )
    class_counts = Counter(report["component"] for report in train_by_id.values())
    expected_keys = {
        (component, slot + 1)
        for component, count in class_counts.items()
        for slot in range(min(count, 8))
    }
    assert index_by_key(sampled_rows, "component", "slot").keys() == expected_keys
    for line_id, row in index_by_key(sampled_rows, "line_id").items():
        report = train_by_id[line_id]
        assert (row["component"], row["model_text"]) == (
            report["component"],
            f"{report['summary']} {report['text']}",
        )
        assert (row["n_available"], row["label_id"]) == (
            class_counts[row["component"]],
            sorted(class_counts).index(row["component"]),
        )
    reversed_dir = deliver(
        tmp_path, bug_reports=read_table_rows(data_dir, "bug_reports")[::-1]
    )
    assert_same_rows(features.bug_few_shot_sample(spark, reversed_dir), sampled_rows)


def test_quality_checks_handle_empty_test_split(spark, tmp_path):
    duplicate_reports = assign_ids(
        "line_id", [{"summary": "same"}] * 2, product="Core", component="X"
    )
    data_dir = deliver(tmp_path, bug_reports=duplicate_reports)
    assert_matches_sql(
        quality.bug_train_test_checks(spark, data_dir),
        duckdb_sql.SPLIT_COMPARISON,
        data_dir,
    )
    quality.bug_split_profile(spark, data_dir, str(tmp_path / "out"))
    assert read_json(latest_run_dir(tmp_path / "out") / "profile.json")[
        "empty_splits"
    ] == ["test"]


def test_empty_table_has_zero_funnel_counts_and_cannot_be_split(spark, tmp_path):
    data_dir = deliver(tmp_path, bug_reports=[])
    assert list(corpus.bug_convert_funnel(spark, data_dir).first()) == [0, 0, 0, 0]
    with pytest.raises(InputError, match="No component has 2"):
        corpus.bug_split(spark, data_dir)


def test_input_error_names_missing_table_or_column(spark, tmp_path):
    with pytest.raises(InputError, match="bug_reports is missing"):
        corpus.bug_convert(spark, str(tmp_path))
    with pytest.raises(InputError, match="split bug corpus is missing"):
        features.bug_class_weights(spark, "", corpus_dir=str(tmp_path))
    with pytest.raises(InputError, match="text, component"):
        quality.check_integrity(spark.range(1).toDF("bug_id"))
