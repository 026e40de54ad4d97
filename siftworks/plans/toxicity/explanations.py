"""Generate explanations for utterances flagged as toxic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftworks.catalog import job
from siftworks.models.external import LoadGenerator, with_generated_text
from siftworks.models.text import TextClassifier
from siftworks.operators.lookups import join_lookup
from siftworks.plans.toxicity.ensemble import (
    TOXIC_LABEL,
    Ensemble,
    is_toxic,
    score_conversations,
)
from siftworks.session import materialize
from siftworks.sources.output import Output

MAX_EVIDENCE_TERMS = 3
# The language model's prompt template, and the fallback explanations used when no model is given.
QUESTION = "Un filtro ha segnalato questo messaggio: «%s». Indica in due frasi che cosa può ferire chi lo legge."
EVIDENCE_ANSWER = "Le espressioni che pesano di più verso la tossicità sono: %s."
NO_EVIDENCE_ANSWER = "Nessuna singola espressione spiega il punteggio."

_UTTERANCE_KEYS = ("text_id", "utt_idx")


def with_evidence(utterances: DataFrame, model: TextClassifier) -> DataFrame:
    """Add ``evidence``: each utterance's terms with the largest positive weights for the toxic class."""
    terms = model.features.with_terms(utterances, F.col("utterance"))
    weights = model.term_pulls(TOXIC_LABEL).filter(F.col("pull") > 0)
    top_terms = F.slice(
        F.sort_array(F.collect_list(F.struct("pull", "term")), asc=False),
        1,
        MAX_EVIDENCE_TERMS,
    )
    evidence = (
        join_lookup(
            terms.select(
                *_UTTERANCE_KEYS, F.explode(F.array_distinct("terms")).alias("term")
            ),
            weights,
            "term",
        )
        .groupBy(*_UTTERANCE_KEYS)
        .agg(top_terms.term.alias("evidence"))
    )
    return utterances.join(evidence, list(_UTTERANCE_KEYS), "left").withColumn(
        "evidence", F.coalesce("evidence", F.array().cast("array<string>"))
    )


@job
def toxic_explanations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    models_dir: str | None = None,
    generator: LoadGenerator | None = None,
    question: str = QUESTION,
) -> DataFrame:
    """Generate and store an explanation for each toxic utterance in the toxic conversations.

    ``generator`` loads a language model that is prompted in batches, once per distinct utterance, with the utterance
    substituted for ``%s`` in ``question``. Without a generator, the explanation lists the word classifier's top terms.
    """
    output = Output.new_run(spark, output_dir, "toxic-explanations")
    ensemble = Ensemble.obtain(output, data_dir, models_dir)
    _, utterance_scores = score_conversations(spark, data_dir, ensemble)
    flagged = with_evidence(
        materialize(utterance_scores.filter(is_toxic("score"))), ensemble.members[0]
    )
    if generator is None:
        evidence_text = F.format_string(EVIDENCE_ANSWER, F.array_join("evidence", ", "))
        explanation = F.when(F.size("evidence") > 0, evidence_text).otherwise(
            NO_EVIDENCE_ANSWER
        )
        explained = flagged.withColumn("explanation", explanation)
    else:
        explained = with_generated_text(
            flagged, F.format_string(question, "utterance"), generator, "explanation"
        )
    return output.json_lines(explained, "explanations")
