"""Property-based tests comparing column functions with their pure Python equivalents."""

import unicodedata
from urllib.parse import urljoin

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from siftworks.functions import text, urls
from siftworks.operators.frames import small_frame
from siftworks.plans.rewriting.files import escape_inner_quotes
from tests import support, test_rewriting_files

batch_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def given_text_batches(*fragments):
    batch_strategy = st.randoms(use_true_random=True).map(
        lambda rng: [
            "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1000)
        ]
    )
    return given(texts=batch_strategy)


def applied(spark, expr, texts):
    df = small_frame(spark, [(value,) for value in texts], "text string")
    return [row[0] for row in df.select(expr).collect()]


@batch_settings
@given_text_batches(*" \t\n\x1f\x7f\x85\xa0​　aZ9_-é😀ﬁ²́")
def test_whitespace_ngrams_and_unicode_normalization_match_python(spark, texts):
    column = F.col("text")
    result_expr = F.struct(
        text.trim("text"),
        text.trim(column),
        text.normalize_whitespace(column),
        text.ngrams(text.words(column), 2),
        text.compose(column),
    )
    for value, row in zip(texts, applied(spark, result_expr, texts)):
        words, trimmed = support.words(value), support.trim(value)
        bigrams = [f"{a} {b}" for a, b in zip(words, words[1:])]
        assert tuple(row) == (
            trimmed,
            trimmed,
            support.squeeze(value),
            bigrams,
            unicodedata.normalize("NFC", value),
        )


@batch_settings
@given_text_batches(*'"""\\ ,:}]a')
def test_escape_inner_quotes_matches_reference_implementation(spark, texts):
    escaped = applied(spark, escape_inner_quotes(F.col("text")), texts)
    assert escaped == list(map(test_rewriting_files.escape_inner_quotes, texts))


@batch_settings
@given_text_batches("a", "b/", "./", "../", "..a", "?q", "#f")
def test_relative_url_resolution_matches_urljoin(spark, texts):
    base_url = "http://host/x/y/z?base"
    assert applied(spark, urls.resolve(F.lit(base_url), F.col("text")), texts) == [
        urljoin(base_url, url) for url in texts
    ]
