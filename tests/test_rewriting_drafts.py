"""Tests for cleaning, selecting and scoring rewrite drafts, checked against reference implementations."""

from collections import Counter, defaultdict
from statistics import mean

import pytest
import regex

from siftworks.plans.rewriting import drafts, duckdb_sql, metrics
from tests.support import (
    NAN,
    assert_matches_sql,
    assert_same_rows,
    index_by_key,
    deliver,
    job_name,
    assign_ids,
    read_sample_rows,
    run_duckdb_query,
    squeeze,
    read_table_rows,
    trim,
    words,
)

# Synthetic model outputs, intentionally malformed.
EDGE_CASE_OUTPUTS = assign_ids(
    "output_id",
    [
        {"drafts": None, "score": NAN},
        {
            "drafts": [None, "", " \n "],
            "sentence": None,
            "raw_label": " NON-inclusiva\xa0",
        },
        {
            "drafts": [
                "SUGGESTION \n: - Rewrite\tthe sentence using inclusive language :\n\nthe CHAIRMAN. - The chair."
            ]
        },
        {
            "drafts": ["The chair. Rewrite the sentence: again", "suggestions: stay"],
            "raw_label": "label_0",
        },
        {
            "drafts": ["..riformula la frase: usando un linguaggio inclusivo: ciao"],
            "lang": "it",
            "score": 0.6,
        },
        {
            "drafts": [
                "the chairman!?",
                "The chairman. Età età ETÀ età età, no no no. More",
                'camm ""“ok” \'"',
            ]
        },
        {
            "drafts": [
                "REWRITE the sentence using inclusive language: 𝐀𝐁 𝐀𝐁 𝐀𝐁 𝐀𝐁 a a a ab",
                "x",
            ]
        },
        {"drafts": ["word " * 30 + "long, " * 60, "The chairman. a", "l'età"]},
    ],
    analysis_id=-1,
    sent_idx=0,
    pair_id=-1,
    lang="en",
    sentence=" The chairman. ",
    raw_label="LABEL_0",
    score=0.9,
)


def phrase(*alternatives):
    return (
        r"(?i)(?<![\p{L}\p{N}_])(?:"
        + "|".join(alternatives).replace(" ", r"\s+")
        + r")(?![\p{L}\p{N}_])"
    )


def draft(row, index):
    return [*(row["drafts"] or []), None, None, None][index] or ""


def get_display_text(row):
    text = trim(
        regex.sub(
            phrase("suggestion", "suggerimento") + r"\s*:\s*", "", trim(draft(row, 0))
        )
    )
    prompts = (
        ("riscrivi la frase", "riformula la frase")
        if row["lang"] == "it"
        else ("rewrite the sentence",)
    )
    if match := regex.search(phrase(*prompts), text):
        text = trim(
            text[match.end() :].strip(" \t\n:-")
            if match.start() <= 2
            else text[: match.start()]
        )
    text = trim(
        regex.sub(
            phrase("usando un linguaggio inclusivo", "using inclusive language")
            + r"\s*:?\s*",
            "",
            text,
        )
    )
    text = trim(text.splitlines()[-1]) if text else ""
    sentence = trim(row["sentence"] or "")
    if sentence and text.lower().startswith(sentence.lower()):
        text = text[len(sentence) :].strip(" \t\n:-")
    return squeeze(text)


def stem(text):
    return squeeze(text).rstrip(".!?").lower()


def to_single_sentence(text, sentence):
    text = squeeze(text)
    for prompt in drafts.PASS_PROMPTS:
        if text.lower().startswith(prompt.lower() + " "):
            text = squeeze(text[len(prompt) :])
    if text.lower().startswith(stem(sentence)) and len(text) > len(stem(sentence)) + 3:
        text = squeeze(text[len(trim(sentence or "")) :])
    text = regex.split(r"(?<=[.!?]) ", text)[0]
    text = regex.sub(
        r"(?i)(?<![\p{L}\p{N}_])([\p{L}\p{N}_]+)(?: \1(?![\p{L}\p{N}_])){3,}",
        r"\1",
        text,
    )
    text = regex.sub('["“”]{2,}', '"', text).rstrip(" \"'")
    return text if text[-1:] in ".!?" else text + "."


def defect(candidate, sentence):
    rewrite = stem(candidate)
    original = stem(sentence)
    checks = {
        "empty": not rewrite,
        "unchanged": rewrite == original,
        "sensitive": any(
            topic in rewrite and topic not in original
            for topic in drafts.SENSITIVE_TOPICS
        ),
        "too_long": len(candidate) > 260,
        "debris": "redo" in rewrite or "camm" in rewrite,
    }
    return next((name for name, failed in checks.items() if failed), None)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return deliver(
        tmp_path_factory.mktemp("drafts"),
        sentence_outputs=read_sample_rows("sentence_outputs") + EDGE_CASE_OUTPUTS,
        rewrite_pairs=[
            *read_sample_rows("rewrite_pairs"),
            {"pair_id": -1, "lang": "it", "inclusiva": "The chair, a word."},
        ],
        lexicon=read_sample_rows("lexicon"),
    )


@pytest.fixture(scope="module")
def outputs(data_dir):
    return read_table_rows(data_dir, "sentence_outputs")


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (drafts.sentence_label_gate, duckdb_sql.GATED_LABELS),
        (metrics.rewrite_bleu, duckdb_sql.CORPUS_BLEU),
        (metrics.rewrite_embedding_match, duckdb_sql.EMBEDDING_MATCH),
    ],
    ids=job_name,
)
def test_job_matches_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_first_drafts_are_cleaned_for_display(spark, data_dir, outputs):
    expected = [
        {"output_id": row["output_id"], "rewrite": get_display_text(row)}
        for row in outputs
    ]
    assert_same_rows(drafts.rewrite_output_clean(spark, data_dir), expected)


def test_every_draft_is_reduced_to_one_sentence(spark, data_dir, outputs):
    expected = [
        {
            "output_id": row["output_id"],
            "pass_no": pass_no,
            "cleaned": to_single_sentence(text, row["sentence"]),
        }
        for row in outputs
        for pass_no, text in enumerate(row["drafts"] or [], start=1)
    ]
    assert_same_rows(drafts.generated_text_clean(spark, data_dir), expected)


def chosen(row):
    for pass_idx in range(3):
        rewrite = to_single_sentence(draft(row, pass_idx), row["sentence"])
        if not (defect_name := defect(rewrite, row["sentence"])):
            break
    return {
        "output_id": row["output_id"],
        "pass_no": pass_idx + 1,
        "rewrite": rewrite,
        "defect": defect_name,
    }


def test_multi_pass_selects_first_draft_without_defects(spark, data_dir, outputs):
    assert_same_rows(
        drafts.rewrite_multi_pass(spark, data_dir), list(map(chosen, outputs))
    )


def test_feedback_targets_first_rewritten_sentence_per_analysis(
    spark, data_dir, outputs
):
    flagged_ids = run_duckdb_query(
        f"FROM ({duckdb_sql.GATED_LABELS}) WHERE needs_rewrite", data_dir
    )["output_id"].to_pylist()
    actual_df = drafts.feedback_targets(spark, data_dir)
    targets = {}
    for row in sorted(outputs, key=lambda row: (row["sent_idx"], row["output_id"])):
        if row["output_id"] in flagged_ids and get_display_text(row):
            targets.setdefault(
                row["analysis_id"], {**row, "system_rewrite": get_display_text(row)}
            )
    assert_same_rows(
        actual_df,
        [{name: row[name] for name in actual_df.columns} for row in targets.values()],
    )


def test_rouge_matches_reference(spark, data_dir, outputs):
    def rouge_n(hyp, ref, n):
        hyp_ngrams, ref_ngrams = (
            Counter(zip(*[tokens[start:] for start in range(n)]))
            for tokens in (hyp, ref)
        )
        return (
            2
            * (hyp_ngrams & ref_ngrams).total()
            / (hyp_ngrams.total() + ref_ngrams.total() or 1)
        )

    def rouge_l(hyp, ref):
        lcs_row = [0] * (len(ref) + 1)
        for hyp_token in hyp:
            prev_row, lcs_row = lcs_row, [0]
            for j, ref_token in enumerate(ref):
                lcs_row.append(
                    prev_row[j] + 1
                    if hyp_token == ref_token
                    else max(prev_row[j + 1], lcs_row[-1])
                )
        return 2 * lcs_row[-1] / (len(hyp) + len(ref) or 1)

    references = {
        row["pair_id"]: squeeze(row["inclusiva"])
        for row in read_table_rows(data_dir, "rewrite_pairs")
    }
    scores_by_lang = defaultdict(list)
    for row in filter(lambda row: references.get(row["pair_id"]), outputs):
        hyp, ref = (
            [word.lower() for word in words(text)]
            for text in (draft(row, 0), references[row["pair_id"]])
        )
        scores = {
            "rouge1": rouge_n(hyp, ref, 1),
            "rouge2": rouge_n(hyp, ref, 2),
            "rouge_l": rouge_l(hyp, ref),
        }
        scores_by_lang[row["lang"]].append(scores)
    expected = [
        {
            "lang": lang,
            "n_pairs": len(scores),
            **{name: 100 * mean(pair[name] for pair in scores) for name in scores[0]},
        }
        for lang, scores in scores_by_lang.items()
    ]
    assert_same_rows(metrics.rewrite_rouge(spark, data_dir), expected)


def test_final_rewrites_use_same_metrics_as_first_drafts(
    spark, data_dir, outputs, tmp_path
):
    tables = {
        name: read_table_rows(data_dir, name) for name in ("rewrite_pairs", "lexicon")
    }
    final_outputs = [
        {**row, **chosen(row), "drafts": [chosen(row)["rewrite"]]} for row in outputs
    ]
    final_data_dir = deliver(tmp_path, sentence_outputs=final_outputs, **tables)
    rouge = index_by_key(metrics.rewrite_rouge(spark, final_data_dir), "lang")
    bleu = index_by_key(
        run_duckdb_query(duckdb_sql.CORPUS_BLEU, final_data_dir).to_pylist(), "lang"
    )
    embedding_match = index_by_key(
        run_duckdb_query(duckdb_sql.EMBEDDING_MATCH, final_data_dir).to_pylist(), "lang"
    )
    reference_pair_ids = {
        row["pair_id"] for row in tables["rewrite_pairs"] if squeeze(row["inclusiva"])
    }

    def build_expected_row(lang):
        lang_rows = [
            row
            for row in final_outputs
            if row["lang"] == lang and row["pair_id"] in reference_pair_ids
        ]
        return {
            **rouge[lang],
            **{
                f"n_pass_{pass_no}": sum(row["pass_no"] == pass_no for row in lang_rows)
                for pass_no in (2, 3)
            },
            "n_defective": sum(row["defect"] is not None for row in lang_rows),
            "bleu": bleu[lang]["bleu"],
            **{
                f"match_{name}": embedding_match[lang][name]
                for name in ("precision", "recall", "f1")
            },
        }

    assert_same_rows(
        metrics.rewrite_final_evaluation(spark, data_dir),
        list(map(build_expected_row, rouge)),
    )
