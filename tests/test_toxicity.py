"""Tests for the toxicity corpus, ensemble and conversation analysis jobs."""

import csv
import io
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from siftworks.plans.toxicity import (
    corpus,
    duckdb_sql,
    ensemble,
    explanations,
    identity,
)
from siftworks.sources.commits import CommitStore
from siftworks.sources.output import Output
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    auc,
    index_by_key,
    deliver,
    make_source_file_rows,
    assign_ids,
    records,
    sample_dir,
    read_sample_rows,
    run_duckdb_query,
    read_table_rows,
    trim,
    words,
)

# Synthetic conversations and files, some of them intentionally malformed.
EDGE_CASE_TEXTS = assign_ids(
    "text_id",
    [
        {
            "text": ' ""before McDorvan: hi BOT: no Medalì: no\nAl:\xa0Bo:" ',
            "toxic_flag": "\tSì",
        },
        {"text": '" "', "toxic_flag": "si"},
        {"text": None, "toxic_flag": "no"},
        {"text": "Odd, TERM odd term odd_term", "toxic_flag": None},
        {
            "text": ' "odd term" ',
            "origin": "comment",
            "misogynous": 2,
            "aggressiveness": 1,
        },
        {"text": "odd term", "origin": "other", "misogynous": -1},
    ],
    origin="conversation",
)
EDGE_CASE_TERMS = [
    {"term": term, "kind": "identity"}
    for term in ("odd term", "odd", "term odd term", "unseen", "--")
]
EDGE_CASE_FILES = {
    "empty.csv": b"",
    "talk.csv": (
        'conversation;toxic;channel\n\n" ""Al: è;\nBo: sì"" ";Sì;x\na;b;c;d\nno flag\n"";si\n'
    ).encode("latin-1"),
    "posts.tsv": 'id\ttext\tmisogynous\r\n1\t è \t1\r\n2\tno label\t01\r\n3\t"a\tb"\t0\r\n4\tshort'.encode(),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return deliver(
        tmp_path_factory.mktemp("toxicity"),
        toxic_texts=read_sample_rows("toxic_texts") + EDGE_CASE_TEXTS,
        lexicon=read_sample_rows("lexicon") + EDGE_CASE_TERMS,
        source_files=read_sample_rows("source_files")
        + make_source_file_rows("toxicity", EDGE_CASE_FILES),
    )


@pytest.fixture(scope="module")
def models_dir(toxicity_training):
    return str(toxicity_training[0] / "models")


@pytest.fixture(scope="module")
def analysed(spark, data_dir, models_dir):
    return index_by_key(
        ensemble.toxic_conversation_analysis(spark, data_dir, models_dir=models_dir),
        "text_id",
    )


def labelled(is_conversation, text, toxic_flag, row):
    if is_conversation:
        text = trim(text or "").strip('"')
        toxic = int(trim(toxic_flag or "").lower().startswith("s"))
    else:
        labels = [str(row.get(name)) for name in ("misogynous", "aggressiveness")]
        toxic = max(
            (int(label) for label in labels if label in ("0", "1")), default=None
        )
    return (
        {"text": text, "toxic": toxic}
        if toxic is not None and trim(text or "")
        else None
    )


def test_utterances_match_sql(spark, data_dir):
    assert_matches_sql(
        corpus.toxic_utterance_split(spark, data_dir), duckdb_sql.UTTERANCES, data_dir
    )


def test_identity_term_counts_match_sql(spark, data_dir):
    assert_matches_sql(
        identity.identity_term_counts(spark, data_dir),
        duckdb_sql.IDENTITY_TERM_COUNTS,
        data_dir,
    )


def test_harmonized_files_match_reference_parser(spark, data_dir):
    formats = {".csv": ("latin-1", ";"), ".tsv": ("utf-8", "\t")}
    expected = []
    for file in read_table_rows(data_dir, "source_files"):
        if (
            file["dataset"] != "toxicity"
            or (suffix := file["file_name"][-4:]) not in formats
        ):
            continue
        encoding, delimiter = formats[suffix]
        content = io.StringIO(
            file["file_bytes"].decode(encoding, "replace"), newline=""
        )
        for record_no, row in enumerate(
            csv.DictReader(content, delimiter=delimiter), start=1
        ):
            example = labelled(
                suffix == ".csv",
                row.get("conversation", row.get("text")),
                row.get("toxic"),
                row,
            )
            if example and None not in row:
                expected.append(
                    {"file_id": file["file_id"], "record_no": record_no, **example}
                )
    assert_same_rows(corpus.toxic_files_harmonize(spark, data_dir), expected)


def test_split_is_stratified_and_independent_of_row_order(spark, data_dir, tmp_path):
    texts = read_table_rows(data_dir, "toxic_texts")
    expected = [
        {"text_id": row["text_id"], "origin": row["origin"], **example}
        for row in texts
        if (
            example := labelled(
                row["origin"] == "conversation", row["text"], row["toxic_flag"], row
            )
        )
    ]
    split_df = corpus.toxic_corpus_split(spark, data_dir)
    assert_same_rows(split_df.drop("split", "shuffle_no"), expected)
    rows = records(split_df)
    assert sorted(row["shuffle_no"] for row in rows) == list(range(1, len(rows) + 1))
    for toxic in (0, 1):
        split_sizes = Counter(row["split"] for row in rows if row["toxic"] == toxic)
        assert [split_sizes["validation"], split_sizes["test"]] == pytest.approx(
            [split_sizes.total() / 20] * 2, abs=1
        )
    assert_same_rows(
        corpus.toxic_corpus_split(spark, deliver(tmp_path, toxic_texts=texts[::-1])),
        rows,
    )


def test_ensemble_meets_held_out_auc_thresholds_and_saves_summary(
    spark, toxicity_training
):
    output_dir, rows = toxicity_training
    held_out = [row for row in rows if row["split"] != "train"]
    for column, min_auc in {
        "mean_prob": 0.75,
        "prob_1": 0.65,
        "prob_2": 0.65,
        "prob_3": 0.65,
    }.items():
        assert (
            auc([row["toxic"] for row in held_out], [row[column] for row in held_out])
            >= min_auc
        )
    for row in rows:
        assert row["mean_prob"] == pytest.approx(
            (row["prob_1"] + row["prob_2"] + row["prob_3"]) / 3
        )
        assert row["predicted"] == (row["mean_prob"] > 0.5)
    summary_df = CommitStore(spark, str(output_dir / "summary")).current(
        "summary", "model_name string, tp bigint"
    )
    toxic_test_rows = [
        row for row in held_out if row["split"] == "test" and row["toxic"]
    ]
    true_positives = [
        sum(row[column] > 0.5 for row in toxic_test_rows)
        for column in ensemble.PROBABILITIES
    ]
    assert dict(summary_df.collect()) == dict(zip(ensemble.MEMBERS, true_positives))


def test_conversation_scores_match_training_scores(
    spark, toxicity_training, models_dir
):
    training_scores = index_by_key(toxicity_training[1], "text_id")
    for row in records(
        ensemble.toxic_conversation_analysis(
            spark, sample_dir("sf0.1"), models_dir=models_dir
        )
    ):
        assert row["score"] == training_scores[row["text_id"]]["mean_prob"]


def test_analysis_flags_utterances_with_highest_individual_scores(
    spark, data_dir, models_dir, analysed
):
    utterances_df = spark.createDataFrame(
        run_duckdb_query(duckdb_sql.UTTERANCES, data_dir)
    )
    scored_df = ensemble.Ensemble.obtain(
        Output(spark), data_dir, models_dir
    ).with_score(utterances_df, F.col("utterance"))
    conversations = defaultdict(list)
    for turn in records(scored_df.sort("utt_idx")):
        conversations[turn["text_id"]].append(turn)
    assert analysed.keys() == conversations.keys()
    for text_id, row in analysed.items():
        assert (row["n_utterances"], row["is_toxic"]) == (
            len(conversations[text_id]),
            row["score"] > 0.5,
        )
        candidate_turns = conversations[text_id] if row["is_toxic"] else []
        worst_turn = max(candidate_turns, key=lambda turn: turn["score"], default={})
        assert (row["worst_idx"], row["worst_utterance"]) == (
            worst_turn.get("utt_idx"),
            worst_turn.get("utterance"),
        )
        assert row["worst_score"] == worst_turn.get("score")
        assert row["toxic_idxs"] == [
            turn["utt_idx"] for turn in candidate_turns if turn["score"] > 0.5
        ]


def test_explanations_cite_terms_from_each_flagged_utterance(
    spark, data_dir, models_dir, analysed
):
    actual = index_by_key(
        explanations.toxic_explanations(spark, data_dir, models_dir=models_dir),
        "text_id",
        "utt_idx",
    )
    assert actual.keys() == {
        (text_id, utt_idx)
        for text_id, row in analysed.items()
        for utt_idx in row["toxic_idxs"]
    }
    for row in actual.values():
        normalized_text = " ".join(words(row["utterance"].lower()))
        assert all(
            term in normalized_text and term in row["explanation"]
            for term in row["evidence"]
        )


def test_generator_is_prompted_for_each_flagged_utterance(spark, data_dir, models_dir):
    def load_generator():
        return lambda prompts: [prompt[::-1] for prompt in prompts]

    rows = records(
        explanations.toxic_explanations(
            spark, data_dir, models_dir=models_dir, generator=load_generator
        )
    )
    assert rows and all(
        row["explanation"][::-1] == explanations.QUESTION % row["utterance"]
        for row in rows
    )


def test_identity_term_bias_compares_per_term_and_overall_error_rates(
    spark, toxicity_training, models_dir
):
    texts = {
        row["text_id"]: row["text"] for row in read_sample_rows("toxic_texts", "sf0.1")
    }
    held_out = [row for row in toxicity_training[1] if row["split"] != "train"]
    normalized_texts = {
        row["text_id"]: f" {' '.join(words(texts[row['text_id']].lower()))} "
        for row in held_out
    }

    def compute_error_rate(rows, label):
        errors = [row["predicted"] != label for row in rows if row["toxic"] == label]
        return sum(errors) / len(errors) if errors else None

    def compute_bias_metrics(term, rows):
        fpr = compute_error_rate(rows, 0)
        fnr = compute_error_rate(rows, 1)
        labels = [row["toxic"] for row in rows]
        probs = [row["mean_prob"] for row in rows]
        return {
            "term": term,
            "n_texts": len(rows),
            "n_toxic": sum(labels),
            "false_positive_rate": fpr,
            "false_negative_rate": fnr,
            "false_positive_gap": (
                None if fpr is None else fpr - compute_error_rate(held_out, 0)
            ),
            "auc": None if None in (fpr, fnr) else auc(labels, probs),
        }

    terms = [
        row["term"]
        for row in read_sample_rows("lexicon", "sf0.1")
        if row["kind"] == "identity"
    ]
    rows_by_term = {
        term: [
            row for row in held_out if f" {term} " in normalized_texts[row["text_id"]]
        ]
        for term in terms
    }
    expected = [
        compute_bias_metrics(term, rows) for term, rows in rows_by_term.items() if rows
    ]
    assert expected
    assert_same_rows(
        identity.identity_term_bias(spark, sample_dir("sf0.1"), models_dir=models_dir),
        expected,
    )
