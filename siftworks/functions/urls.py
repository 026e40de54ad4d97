"""URL column expressions based on RFC 3986. Parsing never fails: any string splits into the five components."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from siftworks.functions.text import bind, or_empty

_PARTS = r"(?s)\A([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"
_PART_NAMES = ("scheme", "authority", "path", "query", "fragment")


def parts(url: Column) -> Column:
    """Parse a URL into a struct of its five components, including delimiters; missing components are ''."""
    return F.struct(
        *[
            F.regexp_extract(url, _PARTS, i).alias(name)
            for i, name in enumerate(_PART_NAMES, start=1)
        ]
    )


def site_root(url: Column) -> Column:
    """Return ``https://<authority>/``, without normalizing the URL's authority."""
    return F.concat(
        F.lit("https://"),
        F.substr(parts(or_empty(url)).authority, F.lit(3)),
        F.lit("/"),
    )


def resolve(base_url: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base_url`` to get an absolute URL."""

    def resolve_parts(parsed: Column) -> Column:
        base, ref = parsed.page, parsed.own
        has_scheme_or_authority = (ref.scheme != "") | (ref.authority != "")
        base_dir = F.when((base.authority != "") & (base.path == ""), "/").otherwise(
            F.regexp_extract(base.path, r"(?s)\A.*/", 0)
        )
        path = F.when(
            has_scheme_or_authority | ref.path.startswith("/"), ref.path
        ).otherwise(F.concat(base_dir, ref.path))
        is_same_page = ~has_scheme_or_authority & (ref.path == "")
        return F.concat(
            F.when(ref.scheme != "", ref.scheme).otherwise(base.scheme),
            F.when(has_scheme_or_authority, ref.authority).otherwise(base.authority),
            F.when(is_same_page, base.path).otherwise(bind(path, _remove_dot_segments)),
            F.when(is_same_page & (ref.query == ""), base.query).otherwise(ref.query),
            ref.fragment,
        )

    return bind(
        F.struct(parts(base_url).alias("page"), parts(link).alias("own")), resolve_parts
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(stack: Column, segment: Column) -> Column:
        parent = F.slice(stack, 1, F.greatest(F.size(stack) - 1, F.lit(0)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", stack)
            .otherwise(F.array_append(stack, segment))
        )

    # A final '.' or '..' refers to a directory, so the result needs a trailing slash.
    relative_path = F.regexp_replace(
        F.regexp_replace(path, r"\A/", ""), r"(?<![^/])(\.\.?)\z", "$1/"
    )
    segments = F.aggregate(
        F.split(relative_path, "/"), F.array().cast("array<string>"), apply_segment
    )
    normalized_path = F.concat(
        F.when(path.startswith("/"), "/").otherwise(""), F.array_join(segments, "/")
    )
    return F.when(path.rlike(r"(?<![^/])\.\.?(?![^/])"), normalized_path).otherwise(
        path
    )
