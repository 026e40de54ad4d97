"""Extract image references from fetched pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftworks.catalog import job
from siftworks.functions import markup, text, urls
from siftworks.sources.tables import read_table

FILE_PREFIX = "image_"
_HTTP_OK = 200
# Delimits a page's src values so they can be decoded in one call; never occurs in HTML text.
_SEPARATOR = "\x00"


def extract_image_assets(pages: DataFrame) -> DataFrame:
    """Return one row per ``img`` element in ``html`` that references a file, resolved against the page's ``url``."""
    html = F.replace("html", F.lit(_SEPARATOR), F.lit("\N{REPLACEMENT CHARACTER}"))
    encoded = F.transform(
        markup.extract_start_tags(html, "img"),
        lambda tag: markup.extract_attribute(tag, "src"),
    )
    concatenated = pages.select(
        "article_id", "url", F.array_join(encoded, _SEPARATOR).alias("sources")
    )
    decoded = concatenated.withColumn(
        "sources", markup.decode_references(F.col("sources"))
    )
    sources = F.filter(
        F.transform(F.split("sources", _SEPARATOR), lambda source: text.trim(source)),
        lambda source: (source != "") & ~source.startswith("data:"),
    )
    return decoded.select(
        "article_id", "url", F.posexplode(sources).alias("img_idx", "src")
    ).select(
        "article_id",
        "img_idx",
        "src",
        urls.resolve(F.col("url"), F.col("src")).alias("asset_url"),
        F.concat(F.lit(FILE_PREFIX), F.substring_index("src", "/", -1)).alias(
            "file_name"
        ),
    )


@job
def page_image_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the images in successfully fetched pages with their absolute URLs and file names."""
    articles = read_table(spark, data_dir, "news_articles", spread=True)
    return extract_image_assets(
        articles.filter((F.col("http_status") == _HTTP_OK) & F.col("html").isNotNull())
    )
