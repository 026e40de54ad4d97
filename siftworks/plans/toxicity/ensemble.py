"""Train a soft-voting ensemble of three toxicity classifiers and use it to score conversations.

:func:`toxic_ensemble` saves the models under ``models`` in its output folder. Downstream jobs take
that path as ``models_dir``; if it is omitted, they train the models first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftworks.catalog import job
from siftworks.models.saving import is_saved
from siftworks.models.text import FeatureConfig, Logistic, NaiveBayes, TextClassifier
from siftworks.operators.classification import binary_summary, class_report
from siftworks.operators.probability import DECISION_THRESHOLD
from siftworks.plans.toxicity.corpus import (
    read_labelled_texts,
    toxic_corpus_split,
    utterances,
)
from siftworks.session import (
    run_concurrently,
    repartition_by_keys,
    map_concurrently,
    materialize,
)
from siftworks.sources import storage
from siftworks.sources.commits import CommitStore
from siftworks.sources.output import Output

# Each member uses different features so that their errors are less correlated.
MEMBERS = {
    "word_logistic": (FeatureConfig(min_df=2, shortest_word=1), Logistic(c=3.0)),
    "word_bayes": (
        FeatureConfig(min_df=2, longest_run=1, shortest_word=1),
        NaiveBayes(0.3),
    ),
    "character_logistic": (FeatureConfig(min_df=2, character_run=5), Logistic(c=3.0)),
}
PROBABILITIES = tuple(f"prob_{number}" for number in range(1, len(MEMBERS) + 1))
TOXIC_LABEL = "1"


@dataclass(frozen=True)
class Ensemble:
    """A soft-voting ensemble of loaded classifiers, in ``MEMBERS`` order."""

    members: list[TextClassifier]

    @classmethod
    def obtain(
        cls,
        output: Output,
        data_dir: str,
        models_dir: str | None,
        corpus: DataFrame | None = None,
    ) -> Ensemble:
        """Load the members, raising if one is missing; without ``models_dir``, train them first if needed."""
        spark = output.spark
        folder = models_dir or output.path("models")
        if not models_dir and not all(
            is_saved(spark, storage.join(folder, name)) for name in MEMBERS
        ):
            cls.train(
                toxic_corpus_split(spark, data_dir) if corpus is None else corpus,
                folder,
            )
        return cls.load(spark, folder)

    @staticmethod
    def train(corpus: DataFrame, folder: str) -> None:
        """Fit the members on the training split and save them in ``folder``."""
        examples = corpus.withColumns(
            {"id": F.col("text_id"), "label": F.col("toxic").cast("string")}
        )
        train_df = materialize(
            examples.filter(F.col("split") == "train").select("id", "text", "label")
        )

        def fit_and_save(name: str) -> None:
            TextClassifier.fit(train_df, *MEMBERS[name]).save(
                storage.join(folder, name)
            )

        map_concurrently(corpus.sparkSession, fit_and_save, MEMBERS)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Ensemble:
        """Load the members saved in ``folder``, raising if one is missing."""
        return cls(
            map_concurrently(
                spark,
                lambda name: TextClassifier.load(spark, storage.join(folder, name)),
                MEMBERS,
            )
        )

    def with_votes(self, df: DataFrame, text_col: Column) -> DataFrame:
        """Add each member's toxicity probability and their average, ``mean_prob``."""
        for name, member in zip(PROBABILITIES, self.members):
            df = member.with_probability(df, text_col, TOXIC_LABEL, name)
        return df.withColumn(
            "mean_prob", sum(map(F.col, PROBABILITIES)) / len(PROBABILITIES)
        )

    def with_score(self, df: DataFrame, text_col: Column) -> DataFrame:
        """Add only the mean probability, as ``score``."""
        return (
            self.with_votes(df, text_col)
            .drop(*PROBABILITIES)
            .withColumnRenamed("mean_prob", "score")
        )


def is_toxic(score: Column | str) -> Column:
    """Return whether a toxicity score exceeds the decision threshold."""
    return (F.col(score) if isinstance(score, str) else score) > DECISION_THRESHOLD


@job
def toxic_ensemble(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    summary_dir: str | None = None,
) -> DataFrame:
    """Train three toxicity classifiers, combine them by soft voting and evaluate them.

    Each member's test metrics are upserted into the summary table. Set ``summary_dir`` to share
    that table across runs.
    """
    output = Output.new_run(spark, output_dir, "toxic-ensemble")
    corpus = materialize(toxic_corpus_split(spark, data_dir))
    Ensemble.train(corpus, output.kept("models"))
    scored = Ensemble.load(spark, output.kept("models")).with_votes(
        repartition_by_keys(corpus, "text_id"), F.col("text")
    )
    predicted = is_toxic("mean_prob").cast("int").alias("predicted")
    scores = output.parquet(
        scored.select(
            "text_id", "toxic", "split", *PROBABILITIES, "mean_prob", predicted
        ),
        "scores",
    )

    def get_split(split: str) -> DataFrame:
        return scores.filter(F.col("split") == split).withColumnRenamed(
            "toxic", "truth"
        )

    prob_cols = [
        F.col(column).alias(name) for column, name in zip(PROBABILITIES, MEMBERS)
    ]
    member_scores = get_split("test").unpivot("truth", prob_cols, "model_name", "prob")
    summary = binary_summary(
        member_scores.withColumn("predicted", is_toxic("prob").cast("int")),
        ["model_name"],
    )
    run_concurrently(
        spark,
        [
            lambda: CommitStore(spark, summary_dir or output.kept("summary")).upsert(
                "summary", summary, ["model_name"]
            ),
            lambda: output.json_lines(
                class_report(get_split("validation")), "validation_report"
            ),
        ],
    )
    return scores


def score_conversations(
    spark: SparkSession, data_dir: str, ensemble: Ensemble
) -> tuple[DataFrame, DataFrame]:
    """Return all conversations and the utterances of the toxic ones, each with a ``score`` column."""
    conversations = read_labelled_texts(spark, data_dir).filter(
        F.col("origin") == "conversation"
    )
    scored = ensemble.with_score(conversations, F.col("text"))
    conversation_scores = materialize(
        scored.select("text_id", "score", utterances("text").alias("utterances"))
    )
    utterances_df = conversation_scores.filter(is_toxic("score")).select(
        "text_id", F.posexplode("utterances").alias("utt_idx", "utterance")
    )
    return conversation_scores, ensemble.with_score(utterances_df, F.col("utterance"))


@job
def toxic_conversation_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models_dir: str | None = None,
) -> DataFrame:
    """Score conversations for toxicity and identify the toxic utterances in those that are flagged."""
    ensemble = Ensemble.obtain(
        Output.new_run(spark, output_dir, "toxic-conversations"), data_dir, models_dir
    )
    conversation_scores, utterance_scores = score_conversations(
        spark, data_dir, ensemble
    )
    most_toxic = F.max_by(
        F.struct("utt_idx", "utterance", "score"), F.struct("score", -F.col("utt_idx"))
    )
    utterance_summary = utterance_scores.groupBy("text_id").agg(
        most_toxic.alias("worst"),
        F.sort_array(F.collect_list(F.when(is_toxic("score"), F.col("utt_idx")))).alias(
            "toxic_idxs"
        ),
    )
    return conversation_scores.join(utterance_summary, "text_id", "left").select(
        "text_id",
        F.size("utterances").alias("n_utterances"),
        "score",
        is_toxic("score").alias("is_toxic"),
        F.col("worst.utt_idx").alias("worst_idx"),
        F.col("worst.utterance").alias("worst_utterance"),
        F.col("worst.score").alias("worst_score"),
        F.coalesce("toxic_idxs", F.array().cast("array<int>")).alias("toxic_idxs"),
    )
