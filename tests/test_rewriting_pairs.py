"""Tests for the exports, datasets and generated rewrites built from the rewrite_pairs table."""

import csv
import io
import math
from collections import Counter

import pytest

from siftworks.errors import InputError
from siftworks.plans.rewriting import duckdb_sql, generation, pairs
from siftworks.plans.rewriting.drafts import PASS_PROMPTS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    index_by_key,
    deliver,
    latest_run_dir,
    assign_ids,
    read_json,
    read_json_lines,
    records,
    read_sample_rows,
    squeeze,
    read_table_rows,
    trim,
)

EDGE_CASE_PAIRS = assign_ids(
    "pair_id",
    [
        {"non_inclusiva": ' a;"b"\r\nc\\ ', "inclusiva": None, "validazione": "yes"},
        {
            "non_inclusiva": ' a;"b"\r\nc\\ ',
            "inclusiva": "later",
            "inclusiva_2": "",
            "validazione": "YES",
        },
        {"non_inclusiva": None, "inclusiva": None, "validazione": "Yes"},
        {"non_inclusiva": None, "inclusiva": None, "validazione": "Yes"},
        {"non_inclusiva": " nan ", "inclusiva": "kept by some", "validazione": " YES"},
        {"non_inclusiva": "one  word", "inclusiva": "two", "lang": "de"},
        {"non_inclusiva": "one  word\n", "inclusiva": " two", "lang": "de"},
    ],
    lang="it",
)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return deliver(
        tmp_path_factory.mktemp("pairs"),
        rewrite_pairs=read_sample_rows("rewrite_pairs") + EDGE_CASE_PAIRS,
    )


@pytest.fixture(scope="module")
def sheet(data_dir):
    return sorted(
        read_table_rows(data_dir, "rewrite_pairs"), key=lambda row: row["pair_id"]
    )


def test_approved_pairs_match_sql(spark, data_dir):
    assert_matches_sql(
        pairs.pair_review_clean(spark, data_dir), duckdb_sql.APPROVED_PAIRS, data_dir
    )


def test_split_leakage_matches_sql(spark, data_dir):
    assert_matches_sql(
        pairs.pair_split_leakage(spark, data_dir), duckdb_sql.SPLIT_LEAKAGE, data_dir
    )


def test_exports_round_trip_with_padded_input_column_names(spark, data_dir, tmp_path):
    pairs_df = spark.read.parquet(f"{data_dir}/rewrite_pairs.parquet")
    pairs_df.toDF(*[f" {name} " for name in pairs_df.columns]).write.parquet(
        str(tmp_path / "rewrite_pairs.parquet")
    )
    export_df = pairs.pair_dedup_export(spark, str(tmp_path), str(tmp_path))
    assert_matches_sql(export_df, duckdb_sql.FIRST_REWRITES, data_dir)
    assert_same_rows(
        export_df, read_json_lines(latest_run_dir(tmp_path) / "pairs_json")
    )
    csv_texts = [
        part.read_bytes().decode()
        for part in (latest_run_dir(tmp_path) / "pairs_csv").glob("*.csv")
    ]
    assert all(text.startswith("﻿pair_id;") for text in csv_texts)
    csv_rows = [
        row
        for text in csv_texts
        for row in csv.DictReader(io.StringIO(text[1:], newline=""), delimiter=";")
    ]
    assert_same_rows(
        csv_rows,
        [
            {k: "" if v is None else str(v) for k, v in row.items()}
            for row in records(export_df)
        ],
    )


def test_dataset_has_exact_split_sizes_and_keeps_test_pairs_together(
    spark, data_dir, sheet, tmp_path
):
    unique_pairs = {}
    for row in sheet:
        texts = (trim(row["non_inclusiva"] or ""), trim(row["inclusiva"] or ""))
        if not {"", "nan", "None"} & set(texts):
            unique_pairs.setdefault((row["lang"], *texts), row["pair_id"])
    expected = [
        {
            "pair_id": pair_id,
            "label": label,
            "label_id": label_id,
            "lang": lang,
            "text": texts[label_id],
        }
        for (lang, *texts), pair_id in unique_pairs.items()
        for label_id, label in enumerate(("not_inclusive", "inclusive"))
    ]
    dataset_df = pairs.pair_classification_dataset(
        spark, data_dir, str(tmp_path / "out")
    )
    assert_same_rows(dataset_df.drop("split"), expected)

    rows = records(dataset_df)
    assert set(
        Counter(row["pair_id"] for row in rows if row["split"] == "test").values()
    ) == {2}
    split_sizes = Counter((row["lang"], row["split"]) for row in rows)
    for lang, n_pairs in Counter(key[0] for key in unique_pairs).items():
        assert split_sizes[lang, "test"] == 2 * math.ceil(n_pairs / 5)
        assert split_sizes[lang, "validation"] == math.ceil(
            (2 * n_pairs - split_sizes[lang, "test"]) / 10
        )
    assert sum(
        read_json(latest_run_dir(tmp_path / "out") / "label_counts.json").values()
    ) == len(rows)
    assert_same_rows(
        pairs.pair_classification_dataset(
            spark, deliver(tmp_path, rewrite_pairs=sheet[::-1])
        ),
        rows,
    )


def test_prompts_start_with_language_specific_instruction(spark, data_dir, sheet):
    expected = [
        {"pair_id": row["pair_id"], "lang": row["lang"], "target_text": target}
        | {
            "prompt": f"{pairs.ITALIAN_PROMPT if row['lang'] == 'it' else pairs.DEFAULT_PROMPT} {sentence}"
        }
        for row in sheet
        if (sentence := squeeze(row["non_inclusiva"]))
        and (target := squeeze(row["inclusiva"]))
    ]
    prompts_df = pairs.pair_rewrite_prompts(spark, data_dir)
    assert_same_rows(prompts_df.drop("split"), expected)
    val_counts = Counter(
        row["lang"] for row in records(prompts_df) if row["split"] == "validation"
    )
    assert val_counts == {
        lang: math.ceil(n / 10)
        for lang, n in Counter(row["lang"] for row in expected).items()
    }


def test_single_pair_raises_on_empty_training_split(spark, tmp_path):
    with pytest.raises(InputError, match="No pair is left"):
        pairs.pair_rewrite_prompts(
            spark, deliver(tmp_path, rewrite_pairs=EDGE_CASE_PAIRS[-1:])
        )


def test_rewriter_beats_unchanged_baseline_on_validation_bleu(
    spark, data_dir, tmp_path
):
    generation.rewrite_generation(spark, data_dir, str(tmp_path))
    scores = index_by_key(
        read_json_lines(latest_run_dir(tmp_path) / "validation_bleu"), "lang", "system"
    )
    for lang in ("en", "it"):
        assert scores[lang, "rewriter"]["bleu"] > scores[lang, "unchanged"]["bleu"]


def test_generator_receives_training_prompts(spark, tmp_path):
    def load_generator():
        return lambda prompts: [prompt.upper() for prompt in prompts]

    actual_df = generation.rewrite_generation(
        spark,
        deliver(tmp_path, rewrite_pairs=EDGE_CASE_PAIRS[-2:]),
        generator=load_generator,
    )
    assert [row.rewrite for row in actual_df.collect()] == [
        "REWRITE THE SENTENCE USING INCLUSIVE LANGUAGE: ONE WORD"
    ] * 2


def test_retries_only_invalid_drafts(spark):
    # Stub generator responses; any unexpected prompt raises a KeyError.
    responses = {
        f"{pairs.ITALIAN_PROMPT} primo": "Subito bene. E poi altro",
        f"{pairs.ITALIAN_PROMPT} secondo": "Secondo!",
        f"{pairs.ITALIAN_PROMPT} terzo": "",
        f"{PASS_PROMPTS[1]} secondo": "Ora va",
        f"{PASS_PROMPTS[1]} terzo": "Una questione di genere",
        f"{PASS_PROMPTS[2]} terzo": "terzo",
    }
    rewriter = generation.make_retrying_rewriter(
        lambda: lambda prompts: [responses[prompt] for prompt in prompts]
    )
    rows = [
        (sentence_id, "it", sentence)
        for sentence_id, sentence in enumerate(["primo", "secondo", "terzo"])
    ]
    drafts_df = rewriter(
        spark.createDataFrame(rows, "sentence_id bigint, lang string, sentence string")
    )
    assert [row.draft for row in drafts_df.orderBy("sentence_id").collect()] == [
        "Subito bene.",
        "Ora va.",
        "terzo.",
    ]
