"""Tests for the command-line interface and job output locations."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from siftworks.catalog import all_jobs
from siftworks.cli import main
from siftworks.sources.output import Output
from tests.support import sample_dir


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert all_jobs().keys() <= set(capsys.readouterr().out.split())


def test_options_are_passed_to_job(spark, tmp_path):
    assert (
        main(
            [
                "bug_head_sample",
                sample_dir("sf0.001"),
                "--rows",
                "2",
                "--result",
                str(tmp_path / "rows"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "rows")).count() == 4


def test_invalid_input_prints_error_and_returns_nonzero_exit_code(
    spark, tmp_path, capsys
):
    assert main(["bug_convert", str(tmp_path)]) == 1
    assert "The table bug_reports is missing" in capsys.readouterr().err


def test_output_defaults_to_checkpoint_dir_and_does_not_overwrite(spark):
    output = Output(spark)
    assert Path(output.folder).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    output.parquet(spark.range(1), "rows")
    with pytest.raises(AnalysisException, match="already exists"):
        output.parquet(spark.range(1), "rows")
