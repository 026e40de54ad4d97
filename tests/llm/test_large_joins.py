"""Test the query plans used for corpora too large for broadcast joins. The email addresses are synthetic."""

import pytest

from siftworks.llm import jobs
from siftworks.operators.frames import BROADCAST_SETTING
from siftworks.operators.lookups import ROWS_PER_SALT_BUCKET
from siftworks.session import overridden
from tests.llm.corpora import (
    to_sorted_tuples,
    documents,
    make_edge_case_rows,
    generate_text,
    write_tables,
)
from tests.support import job_name


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write a skewed corpus with enough copies of one text to salt its fingerprint, digest and email join keys."""
    item = generate_text(30, 900)
    texts = [f"{generate_text(200, i)} user{i}@mail.example.com" for i in range(40)]
    texts += [f"{generate_text(900, 50)} {i}" for i in range(20)]
    texts += [f"{generate_text(60, 51)} {item} Released under the MIT License"]
    texts += [f"{generate_text(12, 52)} kim@mail.example.com"] * (
        ROWS_PER_SALT_BUCKET + 500
    )
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        documents=documents([*enumerate(texts, 10_000), *make_edge_case_rows(50)]),
        labels=[{"doc_id": 10_000 + i, "quality": 1} for i in range(20)],
        benchmark=[{"item_id": 1, "text": item}],
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.near_duplicate_groups,
        jobs.document_quality,
        jobs.benchmark_contamination,
        jobs.pseudonymized_documents,
        jobs.document_licenses,
    ],
    ids=job_name,
)
def test_results_are_unchanged_with_broadcast_joins_disabled(spark, data_dir, job):
    expected = to_sorted_tuples(job(spark, data_dir))
    with overridden(
        spark, {BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert to_sorted_tuples(job(spark, data_dir)) == expected
