"""Paginate news articles, newest first."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftworks.catalog import job
from siftworks.functions.text import first_non_empty
from siftworks.operators.ordered import with_row_numbers
from siftworks.operators.sampling import top_k_per_group
from siftworks.sources.tables import read_table

DEFAULT_AS_OF = "2025-03-28"
LOOKBACK_DAYS = 7
CATEGORY_PAGE_SIZE = 12
LANGUAGE_CHOICES = ("en", "it")
DEFAULT_IMAGE = "static/images/News.jpg"
HEADLINE_PAGE_SIZE = 3
HEADLINE_PAGES = 3


def _newest_first() -> list[Column]:
    return [F.desc("published_at"), F.asc("article_id")]


def _page_and_slot(page_size: int) -> list[Column]:
    offset = F.col("place") - 1
    page_no = F.floor(offset / page_size) + 1
    slot = offset % page_size + 1
    return [page_no.cast("int").alias("page_no"), slot.cast("int").alias("slot")]


@job
def news_category_pages(
    spark: SparkSession, data_dir: str, *, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Paginate articles from ``as_of`` and the preceding week by category and language filter."""
    as_of_date = date.fromisoformat(as_of)
    start, end = (
        F.lit(str(as_of_date + timedelta(days))).cast("timestamp_ntz")
        for days in (-LOOKBACK_DAYS, 1)
    )
    lang = F.col("lang")
    published = F.col("published_at")
    lang_choices = F.array_compact(
        F.array(F.lit("all"), F.when(lang.isin(*LANGUAGE_CHOICES), lang))
    )
    articles = (
        read_table(spark, data_dir, "news_articles")
        .filter(
            F.col("category").isNotNull() & (published >= start) & (published < end)
        )
        .select(
            F.explode(lang_choices).alias("lang_choice"),
            "article_id",
            "category",
            "published_at",
            "title",
            "url",
            first_non_empty("image_url", F.lit(DEFAULT_IMAGE)).alias("picture"),
        )
    )
    ranked = with_row_numbers(
        articles, ["category", "lang_choice"], _newest_first(), "place", totals=True
    )
    page_no, slot = _page_and_slot(CATEGORY_PAGE_SIZE)
    has_next = F.ceil(F.col("place") / CATEGORY_PAGE_SIZE) * CATEGORY_PAGE_SIZE < F.col(
        "place_total"
    )
    return ranked.select(
        "lang_choice",
        "article_id",
        "category",
        page_no,
        slot,
        has_next.alias("has_next"),
        "title",
        "url",
        "picture",
    )


@job
def news_outlet_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlet's nine latest articles, in three pages of three."""
    articles = read_table(spark, data_dir, "news_articles").dropna(
        subset=["outlet", "published_at"]
    )
    latest = top_k_per_group(
        articles,
        ["outlet"],
        _newest_first(),
        HEADLINE_PAGES * HEADLINE_PAGE_SIZE,
        "place",
    )
    return latest.select(
        "outlet",
        *_page_and_slot(HEADLINE_PAGE_SIZE),
        "article_id",
        "published_at",
        "title",
        "url",
    )
