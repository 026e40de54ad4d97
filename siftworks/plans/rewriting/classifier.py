"""Per-language and multilingual classifiers that label sentences as inclusive or non-inclusive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftworks.catalog import job
from siftworks.models.saving import open_latest_version, save_version
from siftworks.models.text import (
    FeatureConfig,
    Logistic,
    TextClassifier,
    with_routed_prediction,
)
from siftworks.operators.classification import class_report, confusion_matrix
from siftworks.operators.frames import fetch, explode_rows
from siftworks.operators.probability import probability_metrics
from siftworks.plans.rewriting.pairs import (
    INCLUSIVE,
    NOT_INCLUSIVE,
    split_pairs,
    split_sentences,
)
from siftworks.session import (
    run_concurrently,
    repartition_by_keys,
    map_concurrently,
    materialize,
)
from siftworks.sources import storage
from siftworks.sources.output import Output

# The two sentences of a pair differ in only a few words, so unigrams carry the signal.
FEATURES = FeatureConfig(min_df=2, longest_run=1, shortest_word=1)
LEARNER = Logistic(c=3.0)
MAX_LANGUAGES = 200

_MULTILINGUAL = "multilingual"


@dataclass(frozen=True)
class SentenceClassifiers:
    """Per-language models and a multilingual model. A model is omitted if its training data lacks either class."""

    by_language: dict[str, TextClassifier]
    multilingual: TextClassifier | None

    @classmethod
    def fit(
        cls, sentences: DataFrame, *, multilingual: bool = True
    ) -> SentenceClassifiers:
        """Fit the classifiers on the training split of the sentence dataset."""
        row_id = F.struct("pair_id", "label_id").alias("id")
        train = sentences.filter(F.col("split") == "train").select(
            row_id, "lang", "text", "label"
        )
        label_sets = fetch(
            train.groupBy("lang").agg(F.collect_set("label").alias("labels")),
            "languages",
            MAX_LANGUAGES,
        )
        languages = sorted(row["lang"] for row in label_sets if len(row["labels"]) > 1)
        subsets = [train.filter(F.col("lang") == lang) for lang in languages]
        if (
            multilingual
            and len({label for row in label_sets for label in row["labels"]}) > 1
        ):
            subsets.append(train)
        models = map_concurrently(
            sentences.sparkSession,
            lambda df: TextClassifier.fit(df, FEATURES, LEARNER),
            subsets,
        )
        return cls(
            dict(zip(languages, models)),
            models[-1] if len(models) > len(languages) else None,
        )

    def save(self, spark: SparkSession, models_dir: str) -> None:
        """Save all models and their label lists as a single version."""
        names = {
            lang: f"language_{index}" for index, lang in enumerate(self.by_language)
        }
        models = {names[lang]: model for lang, model in self.by_language.items()}
        if self.multilingual:
            models[_MULTILINGUAL] = self.multilingual

        def write_models(output: Output) -> None:
            map_concurrently(
                spark, lambda name: models[name].save(output.path(name)), models
            )

        save_version(
            spark,
            models_dir,
            {"languages": names, "models": list(models)},
            write_models,
        )

    @classmethod
    def load(cls, spark: SparkSession, models_dir: str) -> SentenceClassifiers:
        """Load the latest saved version of the models, raising an error if none exists."""
        models_dir, metadata = open_latest_version(spark, models_dir)
        loaded = map_concurrently(
            spark,
            lambda name: TextClassifier.load(spark, storage.join(models_dir, name)),
            metadata["models"],
        )
        models = dict(zip(metadata["models"], loaded))
        return cls(
            {lang: models[name] for lang, name in metadata["languages"].items()},
            models.get(_MULTILINGUAL),
        )

    def with_risk(self, df: DataFrame, text_col: Column, output_col: str) -> DataFrame:
        """Add the probability that a text is non-inclusive, using the model for its ``lang`` (0.5 if there is none)."""
        scored = with_routed_prediction(
            self.by_language, df, F.col("lang"), text_col, output_col, NOT_INCLUSIVE
        )
        return scored.withColumn(
            output_col, F.coalesce(F.col(output_col).probability, F.lit(0.5))
        )

    def with_multilingual_risk(
        self, df: DataFrame, text_col: Column, output_col: str
    ) -> DataFrame:
        """Add the probability that a text is non-inclusive, using the multilingual model (0.5 if there is none)."""
        if self.multilingual is None:
            return df.withColumn(output_col, F.lit(0.5))
        return self.multilingual.with_probability(
            df, text_col, NOT_INCLUSIVE, output_col
        )


def predict_label(risk: Column) -> Column:
    """Return the more probable label."""
    return F.when(risk > 0.5, NOT_INCLUSIVE).otherwise(INCLUSIVE)


def confidence(risk: Column) -> Column:
    """Return the probability of the predicted label."""
    return F.greatest(risk, 1 - risk)


@job
def inclusive_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the sentence classifiers, save them under ``models``, and evaluate them on the test set."""
    output = Output.new_run(spark, output_dir, "inclusive-classifier")
    sentences = split_sentences(split_pairs(spark, data_dir))
    models = SentenceClassifiers.fit(sentences)
    lang_scores = models.with_risk(
        repartition_by_keys(sentences, "pair_id"), F.col("text"), "risk"
    )
    all_scores = models.with_multilingual_risk(lang_scores, F.col("text"), "risk_multi")
    scored = materialize(
        all_scores.select("pair_id", "label", "lang", "split", "risk", "risk_multi")
    )

    group_keys = ["lang", "model"]
    prob = F.col("prob")
    by_model = explode_rows(
        {"model": "own_language", "prob": F.col("risk")},
        {"model": _MULTILINGUAL, "prob": F.col("risk_multi")},
    )
    test = scored.filter(F.col("split") == "test").select(
        "lang", F.col("label").alias("truth"), by_model
    )
    predictions = test.withColumn("predicted", predict_label(prob))
    binary_labelled = test.withColumn(
        "truth", (F.col("truth") == NOT_INCLUSIVE).cast("int")
    )
    run_concurrently(
        spark,
        [
            lambda: models.save(spark, output.kept("models")),
            lambda: output.json_lines(
                class_report(predictions, group_keys), "class_report"
            ),
            lambda: output.json_lines(
                confusion_matrix(predictions, group_keys), "confusion_matrix"
            ),
            lambda: output.json_lines(
                probability_metrics(binary_labelled, group_keys), "metrics"
            ),
        ],
    )
    return scored.select(
        "pair_id",
        "label",
        "lang",
        "split",
        predict_label(F.col("risk")).alias("predicted"),
        confidence(F.col("risk")).alias("score"),
        predict_label(F.col("risk_multi")).alias("predicted_multi"),
        confidence(F.col("risk_multi")).alias("score_multi"),
    )
