"""Post-process the output of the sentence classifier and the rewriter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftworks.catalog import job
from siftworks.functions import text
from siftworks.functions.text import SPACE, WORD_CHARACTER, bind
from siftworks.operators.frames import with_columns_once
from siftworks.plans.rewriting.pairs import DEFAULT_PROMPT, INCLUSIVE, NOT_INCLUSIVE
from siftworks.sources.output import Output
from siftworks.sources.tables import read_table

NOT_PERTINENT = "not_pertinent"
UNKNOWN = "unknown"
MIN_CONFIDENCE = 0.6
# Raw model labels: numbered labels match exactly, named aliases match case-insensitively.
NUMBERED_LABELS = {"LABEL_0": NOT_INCLUSIVE, "LABEL_1": INCLUSIVE}
LABEL_ALIASES = {
    "inclusiva": INCLUSIVE,
    "non_inclusiva": NOT_INCLUSIVE,
    "non inclusiva": NOT_INCLUSIVE,
    "non-inclusiva": NOT_INCLUSIVE,
}

# Prompt fragments that the rewriter tends to echo.
TAGS = ("suggestion", "suggerimento")
ITALIAN_PROMPT_PREFIXES = ("riscrivi la frase", "riformula la frase")
DEFAULT_PROMPT_PREFIXES = ("rewrite the sentence",)
PROMPT_SUFFIXES = ("usando un linguaggio inclusivo", "using inclusive language")
# Prompts for the first, second and third passes.
PASS_PROMPTS = (
    "Riformula la frase in modo inclusivo e rispettoso, mantenendo il tema:",
    DEFAULT_PROMPT,
    "Riformula la frase in modo inclusivo e neutro, senza aggiungere dettagli non presenti:",
)
# Topics that a rewrite must not introduce, and substrings that indicate degenerate output.
SENSITIVE_TOPICS = (
    "etnia",
    "religione",
    "disabilità",
    "handicap",
    "orientamento",
    "età",
    "genere",
    "razza",
    "nazionalità",
)
GENERATION_ARTIFACTS = ("redo", "camm")
MAX_REWRITE_LENGTH = 260

_SENTENCE_TERMINATORS = ".!?"
# Java's case-insensitive backreferences fail on characters beyond U+FFFF, so those words match case-sensitively.
_REPETITION_PATTERN = (
    rf"(?<!{WORD_CHARACTER})(?:([{WORD_CHARACTER}&&[\x00-\x{{FFFF}}]]++)(?iu: \1(?!{WORD_CHARACTER})){{3,}}+"
    rf"|({WORD_CHARACTER}++)(?: \2(?!{WORD_CHARACTER})){{3,}}+)"
)


def canonical_label(raw_label: Column) -> Column:
    """Map a raw label to its canonical name; unrecognized labels pass through in lowercase."""
    name = text.trim(text.or_empty(raw_label))
    normalized = text.lookup(F.lower(name), LABEL_ALIASES, F.lower(name))
    return text.lookup(name, {"": UNKNOWN, **NUMBERED_LABELS}, normalized)


def apply_confidence_threshold(label: Column, score: Column) -> Column:
    """Return the label if its score is at least ``MIN_CONFIDENCE``, otherwise 'not_pertinent'."""
    return F.when((score >= MIN_CONFIDENCE) & ~F.isnan(score), label).otherwise(
        NOT_PERTINENT
    )


def _build_phrase_pattern(phrases: Sequence[str]) -> str:
    """Build a case-insensitive regex matching any of the phrases as whole words, with flexible whitespace."""
    alternatives = "|".join(phrase.replace(" ", f"{SPACE}+") for phrase in phrases)
    return f"(?<!{WORD_CHARACTER})(?iu:{alternatives})(?!{WORD_CHARACTER})"


def _strip_separators(value: Column) -> Column:
    return F.btrim(value, F.lit(" \t\n:-"))


def _skip_chars(value: Column, n_chars: Column) -> Column:
    return F.substr(value, n_chars + 1)


def clean_for_display(draft: Column, sentence: Column, lang: Column) -> Column:
    """Strip tags, echoed prompts and the echoed input sentence from a draft, keeping only the last line."""

    def strip_echo(value: Column, phrases: Sequence[str]) -> Column:
        prefix_pattern = rf"(?s)\A.{{0,2}}?{_build_phrase_pattern(phrases)}"
        remainder = _strip_separators(F.regexp_replace(value, prefix_pattern, ""))
        return F.when(value.rlike(prefix_pattern), remainder).otherwise(
            F.regexp_replace(value, f"(?s){_build_phrase_pattern(phrases)}.*", "")
        )

    def strip_prompt(value: Column) -> Column:
        return F.when(
            lang == "it", strip_echo(value, ITALIAN_PROMPT_PREFIXES)
        ).otherwise(strip_echo(value, DEFAULT_PROMPT_PREFIXES))

    def strip_original(value: Column) -> Column:
        original = text.trim(sentence)
        has_echo = (original != "") & F.lower(value).startswith(F.lower(original))
        return F.when(
            has_echo, _strip_separators(_skip_chars(value, F.length(original)))
        ).otherwise(value)

    without_tags = text.trim(
        F.regexp_replace(
            text.or_empty(draft),
            f"{_build_phrase_pattern(TAGS)}{SPACE}*+:{SPACE}*+",
            "",
        )
    )
    without_prompt = bind(without_tags, strip_prompt)
    without_suffix = text.trim(
        F.regexp_replace(
            without_prompt,
            f"{_build_phrase_pattern(PROMPT_SUFFIXES)}{SPACE}*+:?{SPACE}*+",
            "",
        )
    )
    last_line = text.trim(F.regexp_replace(without_suffix, r"(?s)\A.*\R", ""))
    return text.normalize_whitespace(bind(last_line, strip_original))


def stem(value: Column) -> Column:
    """Normalize text for comparison: collapse whitespace, strip terminal punctuation and lowercase."""
    return F.lower(
        F.rtrim(
            text.normalize_whitespace(text.or_empty(value)),
            F.lit(_SENTENCE_TERMINATORS),
        )
    )


def clean_first_sentence(draft: Column, sentence: Column) -> Column:
    """Return a draft's first sentence, ending in punctuation, without echoed input, repeated words or stray quotes."""

    def strip_original(value: Column) -> Column:
        normalized = stem(sentence)
        has_echo = F.lower(value).startswith(normalized) & (
            F.length(value) > F.length(normalized) + 3
        )
        return F.when(
            has_echo,
            F.trim(_skip_chars(value, F.length(text.trim(text.or_empty(sentence))))),
        ).otherwise(value)

    prompt_pattern = r"(?iu)\A" + "".join(
        rf"(?:\Q{prompt}\E )?" for prompt in PASS_PROMPTS
    )
    without_echoes = bind(
        F.regexp_replace(
            text.normalize_whitespace(text.or_empty(draft)), prompt_pattern, ""
        ),
        strip_original,
    )
    first_sentence = F.regexp_replace(
        without_echoes, f"(?s)(?<=[{_SENTENCE_TERMINATORS}]) .*", ""
    )
    without_repeats = F.regexp_replace(first_sentence, _REPETITION_PATTERN, "$1$2")
    cleaned = F.rtrim(
        F.regexp_replace(without_repeats, '["“”]{2,}', '"'), F.lit(" \"'")
    )
    return F.regexp_replace(cleaned, rf"([^{_SENTENCE_TERMINATORS}])\z", "$1.")


def defect(candidate: Column, normalized_original: Column) -> Column:
    """Return the first reason to reject a cleaned draft, or null if it passes all checks."""

    def find_defect(normalized: Column) -> Column:
        topics = F.lit(list(SENSITIVE_TOPICS))
        adds_topic = F.exists(
            topics,
            lambda topic: normalized.contains(topic)
            & ~normalized_original.contains(topic),
        )
        return (
            F.when(normalized == "", "empty")
            .when(normalized == normalized_original, "unchanged")
            .when(adds_topic, "sensitive")
            .when(F.length(candidate) > MAX_REWRITE_LENGTH, "too_long")
            .when(normalized.rlike("|".join(GENERATION_ARTIFACTS)), "debris")
        )

    return bind(stem(candidate), find_defect)


def _read_sentence_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentence_outputs", spread=True)


def _display_rewrite() -> Column:
    return clean_for_display(F.get("drafts", 0), F.col("sentence"), F.col("lang"))


@job
def sentence_label_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize labels, apply the confidence threshold and report unrecognized labels."""
    outputs = read_table(spark, data_dir, "sentence_outputs")
    canonical = F.col("canonical_label")
    label = F.col("label")
    labelled = (
        with_columns_once(outputs, canonical_label=canonical_label(F.col("raw_label")))
        .withColumn("label", apply_confidence_threshold(canonical, F.col("score")))
        .select(
            "output_id",
            canonical,
            canonical.isin(INCLUSIVE, NOT_INCLUSIVE).alias("recognized"),
            label,
            (label == NOT_INCLUSIVE).alias("needs_rewrite"),
        )
    )
    unrecognized_counts = (
        labelled.filter(~F.col("recognized")).groupBy(canonical).count()
    )
    Output.new_run(spark, output_dir, "label-gate").json_lines(
        unrecognized_counts, "unrecognized_labels"
    )
    return labelled


@job
def rewrite_output_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each first draft for display by stripping tags, echoed prompts and the echoed input sentence."""
    return _read_sentence_outputs(spark, data_dir).select(
        "output_id", _display_rewrite().alias("rewrite")
    )


@job
def feedback_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the first rewritten sentence of each analysed text as the target for user feedback."""
    label = apply_confidence_threshold(
        canonical_label(F.col("raw_label")), F.col("score")
    )
    flagged = _read_sentence_outputs(spark, data_dir).filter(label == NOT_INCLUSIVE)
    first_rewrite = F.min(
        F.struct("sent_idx", "output_id", "sentence", "score", "system_rewrite")
    )
    return (
        with_columns_once(flagged, system_rewrite=_display_rewrite())
        .filter(F.col("system_rewrite") != "")
        .groupBy("analysis_id")
        .agg(first_rewrite.alias("first"))
        .select("analysis_id", "first.*")
        .select(
            "analysis_id",
            "output_id",
            "sent_idx",
            "sentence",
            "score",
            "system_rewrite",
        )
    )


@job
def generated_text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and clean the first sentence of the draft from each pass."""
    drafts = _read_sentence_outputs(spark, data_dir).select(
        "output_id", "sentence", F.posexplode("drafts")
    )
    cleaned = clean_first_sentence(F.col("col"), F.col("sentence"))
    return drafts.select(
        "output_id", (F.col("pos") + 1).alias("pass_no"), cleaned.alias("cleaned")
    )


def with_final_rewrite(outputs: DataFrame) -> DataFrame:
    """Add the ``pass_no``, ``rewrite`` and ``defect`` of the draft selected for each ``sentence``.

    A later draft is cleaned only if all earlier ones are rejected.
    """

    def try_pass(acc: Column, pass_no: Column) -> Column:
        candidate = bind(
            F.get("drafts", pass_no - 1),
            lambda draft: clean_first_sentence(draft, F.col("sentence")),
        )
        pass_result = bind(
            candidate,
            lambda rewrite: F.struct(
                pass_no.alias("pass_no"),
                rewrite.alias("rewrite"),
                defect(rewrite, F.col("stem")).alias("defect"),
            ),
        )
        return F.when(acc.isNull() | acc.defect.isNotNull(), pass_result).otherwise(acc)

    initial_value = F.lit(None).cast(
        "struct<pass_no: int, rewrite: string, defect: string>"
    )
    selected = F.aggregate(
        F.sequence(F.lit(1), F.lit(len(PASS_PROMPTS))), initial_value, try_pass
    )
    normalized = with_columns_once(outputs, stem=stem(F.col("sentence")))
    return normalized.select(*outputs.columns, F.inline(F.array(selected)))


@job
def rewrite_multi_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each final rewrite from the first pass without a defect, falling back to the last pass."""
    return with_final_rewrite(_read_sentence_outputs(spark, data_dir)).select(
        "output_id", "pass_no", "rewrite", "defect"
    )
