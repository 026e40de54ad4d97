"""Test license scanning against reference SQL and a brute-force comparison of all blocks and templates."""

import json
import random
import re

import pytest

from siftworks.llm.duckdb_sql import LICENSE_PHRASES
from siftworks.llm.jobs import document_licenses
from siftworks.llm.licenses import WORD, scan_licenses
from tests.llm.corpora import (
    to_sorted_tuples,
    documents,
    frame,
    make_edge_case_rows,
    generate_text,
    unique,
    write_tables,
)
from tests.support import assert_matches_sql, index_by_key, records, read_sample_rows

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "apache-2.0",
    "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
    "ALL RIGHTS\nRESERVED, all_rights_reserved; cc cc by by": "cc-by,reserved",
    "GNU Lesser General Public License": "gpl,lgpl",
    "# Permission is hereby granted, free of charge,\n# to any human obtaining a copy of this software": "mit",
    "ALL RİGHTS RESERVED, all rights reserved, écc by, general public licenses": "",
    generate_text(100_000, 1) + " Released under the MIT License": "mit",
    "all rights": "",
}


def test_phrases_match_sql_and_templates_add_labels(spark, tmp_path):
    rows = read_sample_rows("documents", "sf0.001") + documents(
        [*enumerate(NOTICES, 5000), *unique(make_edge_case_rows(50))]
    )
    data_dir = write_tables(tmp_path, documents=rows)
    scanned = document_licenses(spark, data_dir)
    assert_matches_sql(scanned.drop("labels", "score"), LICENSE_PHRASES, data_dir)
    results = index_by_key(scanned, "doc_id")
    assert [results[5000 + i]["labels"] for i in range(len(NOTICES))] == list(
        NOTICES.values()
    )
    assert [results[doc_id]["score"] for doc_id in (5000, 5002, 5004, 5005, 9001)] == [
        1,
        1,
        14 / 15,
        0,
        0,
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(25)]
    templates = [
        (f"t{size}", " ".join(rng.sample(vocabulary, size)))
        for size in (1, 3, 5, 10, 12)
    ]
    rows = [
        (i, " ".join(rng.choices(vocabulary, range(1, 26), k=i))) for i in range(70)
    ]
    rows += [rows[-1], *make_edge_case_rows(50)]

    def find_expected_matches(text):
        words = re.findall(WORD, (text or "").lower())
        for start in range(0, max(len(words) - 12, 1), 12):
            for label, template in sorted(templates):
                containment = len(
                    set(template.split()) & set(words[start : start + 24])
                ) / len(template.split())
                if containment >= threshold:
                    yield {"word": start, "label": label, "containment": containment}

    actual = scan_licenses(frame(spark, rows), templates, threshold).select(
        "doc_id", "matches"
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        [(doc_id, list(find_expected_matches(text))) for doc_id, text in rows]
    )


def test_loads_templates_from_file(spark, tmp_path):
    (tmp_path / "templates.json").write_text(
        json.dumps([["house", "For use inside the house only"]])
    )
    rows = [
        (1, "ONLY for use inside the house."),
        (2, "Released under the MIT License"),
    ]
    data_dir = write_tables(tmp_path, documents=documents(rows))
    actual = document_licenses(
        spark, data_dir, templates_file=str(tmp_path / "templates.json")
    )
    assert to_sorted_tuples(actual.select("doc_id", "labels")) == [
        (1, "house"),
        (2, ""),
    ]


def test_empty_table_returns_no_licenses(spark, tmp_path):
    assert records(document_licenses(spark, write_tables(tmp_path))) == []
