"""Tests for parsing pair files and feedback logs, checked against pure-Python reference parsers."""

import csv
import io
import re
import unicodedata
from collections import Counter
from contextlib import suppress
from datetime import UTC, datetime

import pytest

from siftworks.plans.rewriting import feedback, files
from tests.support import (
    NOT_JSON,
    assert_same_rows,
    deliver,
    make_source_file_rows,
    latest_run_dir,
    split_text_lines,
    read_json,
    read_json_lines,
    read_sample_rows,
    strict_json,
    read_table_rows,
    trim,
    get_typed_field,
    write_files,
)

# Synthetic test files, most of them intentionally malformed.
EDGE_CASE_PAIR_FILES = {
    "empty.csv": b"",
    "windows.csv": (
        ' Source ;TARGET;input\r\n"a;\r\n""b""";costa 5 €;x\n\nshort\nc;d;e;surplus\nnan;f\n'
    ).encode("cp1252"),
    "latin.csv": b"biased\tneutral\n\x81 a\t b \n\x81 a\tb\n",
    "unnamed.csv": b"left,right\na,b\n",
    "array.json": b'\xef\xbb\xbf [{"Source": "a", " output ": "b"}, {"source": 1, "input": "a", "target": "b"}, 7]',
    "lines.json": b'{"input": "a", "neutral": "b"}\n{"input": "a", "neutral": "b"},\n[{"input": "c", "neutral": "d"}]',
    "quotes.jsonl": "\n".join(
        [
            "﻿[",
            '{“src”: "he said "no" twice", "tgt": "a \\"b\\" c"} ,',
            '{"source": "", "src": " é\x07 ", "target": 5, "tgt": "x"}',
            '{"src": "say "a", "b"", "tgt": "c"}',
            '{"src": "tab\there"}',
            '"just "a" string"',
            "],",
        ]
    ).encode()
    + b'\r{"src": "\xff"}',
}
EDGE_CASE_LOGS = {
    "blank.json": b" \n",
    "object.json": b"{}",
    "not_utf8.json": b'["\xff"]',
    "trailing.json": b"[1] [2]",
    "entries.json": b"""[null, 7, {"timestamp_utc": "2025-03-01T00:30:00.5+01:00", "target": {"score": 1}},
        {"timestamp_utc": "2025-02-30T00:00:00Z", "language": 1, "target": [], "rewrite_correct": "true"},
        {"timestamp_utc": "2025-03-01T10:00:00", "target": {"score": "0.5", "sentence": " a "}}]""",
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    logs = [
        {**row, "file_id": -row["file_id"]}
        for row in make_source_file_rows("feedback", EDGE_CASE_LOGS)
    ]
    rows = (
        read_sample_rows("source_files")
        + make_source_file_rows("pairs", EDGE_CASE_PAIR_FILES)
        + logs
    )
    return deliver(tmp_path_factory.mktemp("files"), source_files=rows)


def read_source_file_rows(data_dir, dataset, suffixes=""):
    rows = read_table_rows(data_dir, "source_files")
    return [
        row
        for row in rows
        if row["dataset"] == dataset and row["file_name"].endswith(suffixes)
    ]


def parse_pair_records(file):
    for encoding in ("latin-1", "cp1252", "utf-8-sig"):
        with suppress(UnicodeDecodeError):
            text = file["file_bytes"].decode(encoding)
    if file["file_name"].endswith(".json"):
        values = (
            strict_json(trim(text))
            if trim(text).startswith("[")
            else list(map(strict_json, split_text_lines(text)))
        )
        return (
            []
            if values is NOT_JSON
            else [value for value in values if isinstance(value, dict)]
        )
    reader = csv.DictReader(
        io.StringIO(text, newline=""),
        delimiter=max(";,\t", key=split_text_lines(text)[0].count),
    )
    return [record for record in reader if None not in record]


def escape_inner_quotes(line):
    output_chars = []
    in_string = False
    is_escaped = False
    for index, char in enumerate(line):
        if char == '"' and not is_escaped:
            if in_string and trim(line[index + 1 :])[:1] not in list(",}]:"):
                output_chars.append("\\")
            else:
                in_string = not in_string
        is_escaped = in_string and char == "\\" and not is_escaped
        output_chars.append(char)
    return "".join(output_chars)


def iter_repaired_lines(file):
    for line_no, line in enumerate(
        split_text_lines(file["file_bytes"].decode("utf-8", "replace")), start=1
    ):
        line = re.sub(
            r"[\x00-\x08\x0a-\x1f]",
            "",
            trim(unicodedata.normalize("NFC", line).replace("﻿", "")),
        )
        line = re.sub(
            r"\s*,\Z", "", line.translate(str.maketrans("“”„«»‘’", '"""""' + "''"))
        )
        if line in ("", "[", "]"):
            continue
        attempts = {
            "valid": strict_json(line),
            "repaired": strict_json(escape_inner_quotes(line)),
            "bad": None,
        }
        status, value = next(
            attempt for attempt in attempts.items() if attempt[1] is not NOT_JSON
        )
        row = {"file_id": file["file_id"], "line_no": line_no, "status": status}
        for column, aliases in files.JSONL_FIELD_ALIASES.items():
            row[column] = next(
                (
                    trim(value[alias])
                    for alias in aliases
                    if get_typed_field(value, alias, str)
                ),
                None,
            )
        yield row


def iter_log_entries(file):
    text = file["file_bytes"].decode("utf-8", "ignore")
    value = strict_json(text) if trim(text) else []
    is_corrupt = value is NOT_JSON or text.encode() != file["file_bytes"]
    status = (
        "corrupt"
        if is_corrupt
        else "ok" if isinstance(value, list) and value else "empty"
    )
    for entry_no, entry in enumerate(value, start=1) if status == "ok" else [(0, None)]:
        target = get_typed_field(entry, "target", dict)
        timestamp = None
        with suppress(TypeError, ValueError):
            timestamp = datetime.fromisoformat(
                get_typed_field(entry, "timestamp_utc", str)
            )
        score = get_typed_field(target, "score", int, float)
        yield {
            "file_id": file["file_id"],
            "entry_no": entry_no,
            "status": status,
            "ts": (
                timestamp.astimezone(UTC).replace(tzinfo=None)
                if timestamp and timestamp.tzinfo
                else timestamp
            ),
            "lang": get_typed_field(entry, "language", str),
            "sentence": get_typed_field(target, "sentence", str),
            "score": None if score is None else float(score),
            **{
                name: get_typed_field(entry, name, bool)
                for name in ("rewrite_correct", "classification_correct")
            },
        }


def test_loads_pairs_across_encodings_and_formats(spark, data_dir, tmp_path):
    pair_counts = Counter()
    for file in read_source_file_rows(data_dir, "pairs", (".csv", ".json")):
        for record in parse_pair_records(file):
            fields = {
                trim(name).lower(): value for name, value in reversed(record.items())
            }
            columns = [
                next((name for name in names if name in fields), None)
                for names in files.COLUMN_ALIASES.values()
            ]
            pair = [trim(get_typed_field(fields, name, str) or "") for name in columns]
            if not {"", "nan", "None"} & set(pair):
                pair_counts[file["file_id"], *pair] += 1
    actual_df = files.pair_files_load(spark, data_dir, str(tmp_path))
    assert_same_rows(
        actual_df,
        [
            dict(zip(actual_df.columns, (*key, count)))
            for key, count in pair_counts.items()
        ],
    )
    reported_files = {
        row["file_name"]
        for row in read_json_lines(latest_run_dir(tmp_path) / "files_without_columns")
    }
    assert reported_files & EDGE_CASE_PAIR_FILES.keys() == {"empty.csv", "unnamed.csv"}


def test_malformed_jsonl_lines_are_repaired_or_quarantined(spark, data_dir, tmp_path):
    expected = [
        row
        for file in read_source_file_rows(data_dir, "pairs", ".jsonl")
        for row in iter_repaired_lines(file)
    ]
    assert_same_rows(files.pair_jsonl_repair(spark, data_dir, str(tmp_path)), expected)
    bad_line_keys = {
        (row["file_id"], row["line_no"]) for row in expected if row["status"] == "bad"
    }
    quarantined = read_json_lines(latest_run_dir(tmp_path) / "quarantine")
    assert {
        (row["file_id"], row["line_no"])
        for row in quarantined
        if row["error"] and row["text"]
    } == bad_line_keys
    assert (
        len(read_json_lines(latest_run_dir(tmp_path) / "records"))
        == read_json(latest_run_dir(tmp_path) / "counts.json")["kept"]
    )
    assert read_json(latest_run_dir(tmp_path) / "counts.json")["kept"] == len(
        expected
    ) - len(bad_line_keys)


def test_corrupt_logs_are_quarantined_with_original_bytes(spark, data_dir, tmp_path):
    logs = read_source_file_rows(data_dir, "feedback")
    expected = [row for file in logs for row in iter_log_entries(file)]
    assert_same_rows(
        feedback.feedback_log_recovery(spark, data_dir, str(tmp_path)), expected
    )
    corrupt_logs = [
        file for file in logs if next(iter_log_entries(file))["status"] == "corrupt"
    ]
    assert_same_rows(
        read_table_rows(latest_run_dir(tmp_path) / "quarantine", "source_files"),
        corrupt_logs,
    )


def test_reads_logs_from_directory_including_empty_files(spark, tmp_path):
    actual_df = feedback.feedback_log_recovery(
        spark, write_files(tmp_path, {**EDGE_CASE_LOGS, "nothing.json": b""})
    )
    assert Counter(row.status for row in actual_df.collect()) == {
        "empty": 3,
        "corrupt": 2,
        "ok": 5,
    }
