"""Generate inclusive rewrites for a corpus of sentences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftworks.catalog import job
from siftworks.errors import InputError
from siftworks.functions import text
from siftworks.models.external import LoadGenerator, generated_text
from siftworks.operators.frames import with_columns_once, explode_rows, union_all
from siftworks.operators.overlap import bleu
from siftworks.plans.rewriting.analysis import Rewriter, with_drafts, make_word_rewriter
from siftworks.plans.rewriting.drafts import (
    PASS_PROMPTS,
    defect,
    clean_first_sentence,
    stem,
)
from siftworks.plans.rewriting.pairs import prompt, build_rewrite_examples
from siftworks.session import repartition_by_keys, materialize
from siftworks.sources.output import Output

# A word is replaced only if the human rewrites removed it from at least this fraction of the
# sentences containing it, and used the same replacement at least this many times.
MIN_REMOVAL_RATE = 0.5
MIN_AGREEMENT = 2


def learn_replacements(examples: DataFrame) -> DataFrame:
    """Return the most frequent ``replacement`` for each commonly removed ``term``, per ``lang``.

    When a rewrite adds as many new words as it removes, the two lists are aligned by position.
    """
    tokenized = with_columns_once(
        examples,
        before=text.lower_words("sentence"),
        after=text.lower_words("target_text"),
    )
    word_diffs = with_columns_once(
        tokenized,
        removed=F.array_except("before", "after"),
        added=F.array_except("after", "before"),
    )
    replacements = (
        word_diffs.filter(F.size("removed") == F.size("added"))
        .select(
            "lang",
            F.inline(
                F.arrays_zip(
                    F.col("removed").alias("term"), F.col("added").alias("replacement")
                )
            ),
        )
        .groupBy("lang", "term", "replacement")
        .count()
        .filter(F.col("count") >= MIN_AGREEMENT)
        .groupBy("lang", "term")
        .agg(F.max(F.struct("count", "replacement")).replacement.alias("replacement"))
    )
    exploded_terms = F.posexplode(
        F.concat("removed", F.array_intersect("before", "after"))
    ).alias("place", "term")
    frequently_removed = (
        word_diffs.select("lang", F.size("removed").alias("n_removed"), exploded_terms)
        .groupBy("lang", "term")
        .agg(
            F.avg((F.col("place") < F.col("n_removed")).cast("int")).alias("drop_share")
        )
        .filter(F.col("drop_share") >= MIN_REMOVAL_RATE)
    )
    return replacements.join(frequently_removed, ["lang", "term"], "left_semi")


def make_prompted_rewriter(load_generator: LoadGenerator) -> Rewriter:
    """Build a rewriter that calls a fine-tuned text generator with the prompts it was trained on."""

    def rewrite(sentences: DataFrame) -> DataFrame:
        draft = generated_text(prompt(F.col("lang"), F.col("sentence")), load_generator)
        return repartition_by_keys(sentences, "sentence_id").select(
            "sentence_id", draft.alias("draft")
        )

    return rewrite


def make_retrying_rewriter(
    load_generator: LoadGenerator, passes: int = len(PASS_PROMPTS)
) -> Rewriter:
    """Build a rewriter that cleans each draft and retries invalid ones with the next fallback prompt.

    Only sentences still without a valid draft are retried. Drafts from the last pass are kept even if invalid.
    """
    if not 1 <= passes <= len(PASS_PROMPTS):
        raise InputError(
            f"There are prompts for 1 to {len(PASS_PROMPTS)} passes, not for {passes}."
        )
    sentence = F.col("sentence")
    draft = F.col("draft")

    def generate_drafts(sentences: DataFrame, prompt_col: Column) -> DataFrame:
        drafts = repartition_by_keys(sentences, "sentence_id").withColumn(
            "draft", generated_text(prompt_col, load_generator)
        )
        return materialize(
            drafts.withColumn("draft", clean_first_sentence(draft, sentence))
        )

    def rewrite(sentences: DataFrame) -> DataFrame:
        is_valid = defect(draft, stem(sentence)).isNull()
        accepted = []
        latest = generate_drafts(sentences, prompt(F.col("lang"), sentence))
        for fallback in PASS_PROMPTS[1:passes]:
            accepted.append(latest.filter(is_valid))
            latest = generate_drafts(
                latest.filter(~is_valid), F.concat(F.lit(f"{fallback} "), sentence)
            )
        return union_all([*accepted, latest])

    return rewrite


@job
def rewrite_generation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    generator: LoadGenerator | None = None,
    passes: int | None = None,
) -> DataFrame:
    """Rewrite every sentence of the pair sheet in batches and flag invalid rewrites.

    ``generator`` loads a fine-tuned text generator. Its drafts are used as is unless ``passes`` is set,
    in which case they are cleaned and invalid ones are retried. Without a generator, word replacements
    are learned from the training pairs and saved. In both cases, the BLEU score on the validation pairs
    is written alongside a baseline score for the unchanged sentences.
    """
    output = Output.new_run(spark, output_dir, "rewrite-generation")
    examples = build_rewrite_examples(spark, data_dir)
    if generator is None:
        replacements = learn_replacements(
            repartition_by_keys(examples.filter(F.col("split") == "train"), "pair_id")
        )
        rewriter = make_word_rewriter(output.parquet(replacements, "replacements"))
    else:
        rewriter = (
            make_prompted_rewriter(generator)
            if passes is None
            else make_retrying_rewriter(generator, passes)
        )
    rewritten = with_columns_once(
        with_drafts(examples, rewriter),
        rewrite=text.normalize_whitespace(text.or_empty("draft")),
    )
    columns = ("pair_id", "lang", "split", "sentence", "target_text", "rewrite")
    stored = output.parquet(
        rewritten.select(
            *columns, defect(F.col("rewrite"), stem(F.col("sentence"))).alias("defect")
        ),
        "rewrites",
    )
    system_outputs = explode_rows(
        {"system": "rewriter", "candidate": F.col("rewrite")},
        {"system": "unchanged", "candidate": F.col("sentence")},
    )
    validation_pairs = stored.filter(F.col("split") == "validation").select(
        "lang",
        system_outputs,
        F.col("target_text").alias("reference"),
        F.lit(1).alias("copies"),
    )
    output.json_lines(bleu(validation_pairs, ["lang", "system"]), "validation_bleu")
    return stored
