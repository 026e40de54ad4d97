"""Extract elements and attributes from HTML, following browser tokenization rules."""

from __future__ import annotations

import html
import re
from html.entities import html5

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE = r"[\t\n\f\r ]"
_NAME_END = r"(?=[\t\n\f\r />])"
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|(?!["'])[^\t\n\f\r >]*+)"""
_ATTRIBUTE = rf"[^\t\n\f\r />][^\t\n\f\r />=]*+(?:{_WHITESPACE}*+={_WHITESPACE}*+{_VALUE}|(?!{_WHITESPACE}*+=))"
_ATTRIBUTES = rf"(?:[\t\n\f\r /]++|{_ATTRIBUTE})*+"
# Elements whose content is parsed as text, even if it looks like markup.
_RAW_TEXT = "script|style|textarea|title|xmp|iframe|noembed|noframes"

_REFERENCE = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|([a-zA-Z0-9]+;?))")


def extract_start_tags(page: Column | str, tag_name: str) -> Column:
    """Return the attribute text of every ``tag_name`` start tag, in document order.

    The pattern also consumes comments, raw text and other tags, so their contents are never mistaken for a tag.
    """
    pattern = "(?is)" + "|".join(
        [
            r"<!--(?:-?>|.*?(?:--!?>|\z))",
            rf"<({_RAW_TEXT}){_NAME_END}{_ATTRIBUTES}>.*?(?:</\1{_NAME_END}|\z)",
            rf"<{tag_name}{_NAME_END}({_ATTRIBUTES})>",
            rf"</?[a-z][^\t\n\f\r />]*+{_ATTRIBUTES}(?:>|.*)",
            r"<[!?/][^>]*+",
        ]
    )
    return F.array_remove(F.regexp_extract_all(page, F.lit(pattern), 2), "")


def extract_attribute(tag: Column, name: str) -> Column:
    """Return an attribute's first value, still encoded, from an :func:`extract_start_tags` entry; '' if absent."""
    name_regex = rf"{name}(?![^\t\n\f\r />=])"
    pattern = rf"(?is)\A(?:[\t\n\f\r /]++|(?!{name_regex}){_ATTRIBUTE})*+{name_regex}{_WHITESPACE}*+={_WHITESPACE}*+({_VALUE})"
    return F.regexp_replace(
        F.regexp_extract(tag, pattern, 1), r"""(?s)\A(["'])(.*)\1\z""", "$2"
    )


def escape(text: Column) -> Column:
    """Escape '&' and '<' so that the text can be used as HTML element content."""
    return F.replace(
        F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")
    )


def decode_references(value: Column) -> Column:
    """Decode character references in an attribute value. Only values containing '&' are sent to the Python UDF."""

    @F.arrow_udf("string")
    def decode(values: pa.Array) -> pa.Array:
        return pa.array(
            [v and _REFERENCE.sub(_decode_reference, v) for v in values.to_pylist()],
            pa.string(),
        )

    return F.coalesce(decode(F.when(value.contains("&"), value)), value)


def _decode_reference(reference: re.Match) -> str:
    name = reference[1]
    if name is None:
        return html.unescape(reference[0])
    # In an attribute, '&copy=1' is a query parameter and not a copyright sign.
    is_query_param = not name.endswith(";") and reference.string.startswith(
        "=", reference.end()
    )
    return reference[0] if is_query_param else html5.get(name, reference[0])
