"""Test each stage of the corpus pipeline. The email address is synthetic."""

import corpus_pipeline
from siftworks.llm.tables import BYTE_TOKENIZER
from tests.llm.corpora import (
    to_sorted_tuples,
    frame,
    load_reference_tokenizer,
    make_edge_case_rows,
    generate_text,
    write_tables,
)
from tests.support import (
    index_by_key,
    latest_run_dir,
    read_json,
    records,
    sample_dir,
    read_sample_rows,
)


def test_each_stage_produces_expected_rows_and_preserves_schema(spark, tmp_path):
    item = generate_text(30, 500)
    clean_rows = [(i, generate_text(300, 100 + i)) for i in range(60)]
    rejected_by_stage = {
        "quality_rules": [
            (100, generate_text(300, 700).replace(" ", " | ")),
            (101, "spam " * 100),
        ],
        "near_duplicates": [
            (102, clean_rows[0][1]),
            (103, clean_rows[1][1].replace(" ", "  ")),
        ],
        "decontamination": [
            (104, f"{generate_text(200, 701)} {item} {generate_text(50, 702)}")
        ],
    }
    rows = [
        *clean_rows,
        (105, generate_text(200, 703) + " kim@mail.example.com"),
        *make_edge_case_rows(30_000),
        *sum(rejected_by_stage.values(), []),
    ]
    labels = [{"doc_id": i, "quality": 1} for i in range(0, 60, 2)] + [{"doc_id": 100}]
    data_dir = write_tables(
        tmp_path, labels=labels, benchmark=[{"item_id": 1, "text": item}]
    )

    docs = frame(spark, rows).selectExpr("*", "cast(length(text) AS bigint) AS n_chars")
    input_dtypes, stage_outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs[name] = records(docs)

    final_ids = [*range(60), 105, 9008, 9009, None]
    expected_ids = {
        "quality_rules": [*final_ids, 9009, 102, 103, 104],
        "near_duplicates": [*final_ids, 104],
    }
    for name, actual in stage_outputs.items():
        assert to_sorted_tuples(
            [(row["doc_id"],) for row in actual]
        ) == to_sorted_tuples([(i,) for i in expected_ids.get(name, final_ids)])
    pseudonymized = index_by_key(stage_outputs["personal_data"], "doc_id")
    assert [i for i, row in pseudonymized.items() if row["text"] != dict(rows)[i]] == [
        105
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in pseudonymized.values())
    tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    for row in stage_outputs["bpe_encoding"]:
        assert (
            row["ids"]
            == tokenizer.encode(
                pseudonymized[row["doc_id"]]["text"], add_special_tokens=False
            ).ids
        )


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    assert (
        records(
            corpus_pipeline.run(spark, write_tables(tmp_path), str(tmp_path / "out"))
        )
        == []
    )
    run_dir = latest_run_dir(tmp_path / "out")
    stages = dict(corpus_pipeline.STAGES)
    assert {path.name for path in run_dir.glob("[!.]*")} == {*stages, "rows.json"}
    assert read_json(run_dir / "rows.json") == dict.fromkeys(["documents", *stages], 0)


def test_run_reports_row_count_per_stage(spark, tmp_path):
    corpus_pipeline.run(spark, sample_dir("sf0.001"), str(tmp_path))
    row_counts = {
        name: spark.read.parquet(str(latest_run_dir(tmp_path) / name)).count()
        for name, _ in corpus_pipeline.STAGES
    }
    n_documents = len(read_sample_rows("documents", "sf0.001"))
    assert read_json(latest_run_dir(tmp_path) / "rows.json") == {
        "documents": n_documents,
        **row_counts,
    }
    assert 0 < row_counts["bpe_encoding"] < row_counts["quality_rules"] < n_documents
