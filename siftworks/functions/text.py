"""Text column expressions. Whitespace, letters and digits always refer to their Unicode character classes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
BYTE_ORDER_MARK = "\ufeff"
SPACE = r"\p{IsWhite_Space}"
WORD_CHARACTER = r"[\p{L}\p{N}_]"
LINE_END = r"\r\n|\r|\n"
PLAIN_DECIMAL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"

# Spark has no built-in Unicode normalization function, but it bundles the ICU library, which does.
_NORMALIZER = "com.ibm.icu.text.Normalizer"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def trim(text: Column | str) -> Column:
    """Strip leading and trailing whitespace.

    Columns passed by name use a fast path: most values start and end with visible ASCII, and
    checking for that is several times cheaper than searching the list of whitespace characters.
    """
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    if not isinstance(text, str):
        return trimmed
    ascii_checks = [
        f"substr(binary(`{text}`), {position}, 1) BETWEEN X'21' AND X'7E'"
        for position in (1, -1)
    ]
    return F.when(F.expr(" AND ".join(ascii_checks)), F.col(text)).otherwise(trimmed)


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, f"{SPACE}+", " "))


def has_content(text: Column | str) -> Column:
    """Return whether the text contains a non-whitespace character; false for null."""
    return or_empty(text).rlike(f"[^{SPACE}]")


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def first_non_empty(*texts: Column | str) -> Column:
    """Return the first value that is neither null nor empty."""
    return F.coalesce(*[null_if_empty(text) for text in texts])


def matches(text: Column | str, pattern: str) -> Column:
    """Return whether the entire text matches the pattern."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def plain_decimal(text: Column) -> Column:
    """Parse digits with an optional sign and decimal point as a double; return null for any other format."""
    return F.regexp_substr(text, F.lit(rf"\A{PLAIN_DECIMAL}\z")).try_cast("double")


def truncate(text: Column, max_length: int) -> Column:
    """Truncate text for display to ``max_length`` characters, including a trailing '...' if it was shortened."""
    truncated = F.concat(F.left(text, F.lit(max_length - 3)), F.lit("..."))
    return F.when(F.length(text) > max_length, truncated).otherwise(text)


def compose(text: Column) -> Column:
    """Normalize to Unicode NFC; null becomes ''."""
    return F.java_method(
        F.lit(_NORMALIZER), F.lit("compose"), or_empty(text), F.lit(False)
    )


def fold_accents(text: Column) -> Column:
    """Normalize to Unicode NFKD and strip combining marks; null becomes ''. ASCII text is returned unchanged."""
    decomposed = F.java_method(
        F.lit(_NORMALIZER), F.lit("decompose"), or_empty(text), F.lit(True)
    )
    return F.when(F.octet_length(text) == F.length(text), text).otherwise(
        F.regexp_replace(decomposed, r"\p{M}+", "")
    )


def words(text: Column | str, min_length: int = 1) -> Column:
    """Extract words (maximal runs of letters, digits and underscores) in order of appearance."""
    return F.regexp_extract_all(text, F.lit(f"{WORD_CHARACTER}{{{min_length},}}"), 0)


def lower_words(text: Column | str) -> Column:
    """Tokenize the text into words, then lowercase each word."""
    return F.transform(words(text), lambda word: F.lower(word))


def ngrams(tokens: Column, n: int) -> Column:
    """Return all n-grams as space-separated strings. Tokens must not contain spaces."""
    if n == 1:
        return tokens
    token_pattern = "[^ ]++"
    ngram_pattern = " ".join([token_pattern] * n)
    return F.regexp_extract_all(
        F.array_join(tokens, " "), F.lit(rf"\G(?=({ngram_pattern})){token_pattern} "), 1
    )


def sentences(text: Column | str) -> Column:
    """Split text into sentences on whitespace that follows '.', '!' or '?'."""
    return F.split(text, f"(?<=[.!?]){SPACE}+")


def lookup(key: Column, mapping: dict, default: object) -> Column:
    """Look up ``key`` in a small mapping, returning ``default`` for unknown or null keys."""
    map_column = F.create_map(
        *[F.lit(item) for entry in mapping.items() for item in entry]
    )
    return F.coalesce(map_column[key], F.lit(default))


def digest(text: Column | str) -> Column:
    """Return the binary SHA-256 digest, used in place of the full text for equality comparisons."""
    return F.unhex(F.sha2(text, 256))
