"""Tests for article listing pages and image extraction from fetched HTML."""

from datetime import datetime
from html.parser import HTMLParser
from urllib.parse import urljoin

import pytest

from siftworks.plans.news import assets, duckdb_sql, pages
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    deliver,
    assign_ids,
    read_sample_rows,
    read_table_rows,
    trim,
)

EDGE_CASE_PAGE = """
    <!-- <img src="comment.png"> --><script>"<img src='script.png'>"</script><STYLE><img src=style.png></STYLE>
    <IMG ALT="a > b" SRC='../../../up.png'><img data-src="lazy.png"><img src=""><img src=" data:image/png,x">
    <img src=bare.png?a=1&amp;b=2><img src="//cdn.example/x/./y.png#top"/><img src="?only=query"><image src="no.png">
    <a title='<img src="attribute.png">'><img\nsrc = " caff&egrave;.png "><img src="/a/b/.."><img src="cut.png"
"""
EDGE_CASE_ARTICLES = assign_ids(
    "article_id",
    [
        {"html": EDGE_CASE_PAGE, "published_at": datetime(2025, 3, 21)},
        {
            "html": EDGE_CASE_PAGE,
            "http_status": 404,
            "published_at": datetime(2025, 3, 28, 23, 59, 59, 999999),
        },
        {"published_at": datetime(2025, 3, 29), "lang": "it"},
        {"published_at": datetime(2025, 3, 25), "lang": "EN", "image_url": ""},
        {"published_at": datetime(2025, 3, 25), "category": None, "outlet": None},
        {},
    ],
    url="https://news.example/a/b/page.html?id=1",
    http_status=200,
    category="odd",
    outlet="odd",
)


class ImageSourceParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.found = []
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        src = trim(dict(reversed(attrs)).get("src") or "")
        if tag == "img" and src and not src.startswith("data:"):
            self.found.append(src)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return deliver(
        tmp_path_factory.mktemp("news"),
        news_articles=read_sample_rows("news_articles") + EDGE_CASE_ARTICLES,
    )


def test_category_pages_match_sql(spark, data_dir):
    assert_matches_sql(
        pages.news_category_pages(spark, data_dir), duckdb_sql.CATEGORY_PAGES, data_dir
    )


def test_category_pages_are_empty_for_week_without_articles(spark, data_dir):
    assert pages.news_category_pages(spark, data_dir, as_of="2020-01-01").count() == 0


def test_outlet_headlines_match_sql(spark, data_dir):
    assert_matches_sql(
        pages.news_outlet_headlines(spark, data_dir),
        duckdb_sql.OUTLET_HEADLINES,
        data_dir,
    )


def test_image_assets_match_reference_html_parser(spark, data_dir):
    expected = [
        {
            "article_id": article["article_id"],
            "img_idx": img_idx,
            "src": src,
            "asset_url": urljoin(article["url"], src).replace("/./", "/"),
            "file_name": "image_" + src.rpartition("/")[2],
        }
        for article in read_table_rows(data_dir, "news_articles")
        if article["http_status"] == 200 and article["html"] is not None
        for img_idx, src in enumerate(ImageSourceParser(article["html"]).found)
    ]
    assert_same_rows(assets.page_image_assets(spark, data_dir), expected)
