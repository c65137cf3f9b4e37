"""End-to-end CLI tests, from input files to output tables."""

import csv
import re
from pathlib import Path

from tallylake import plain_sql
from tallylake.cli import main
from tallylake.directory import discover_queries
from tests.support import run_reference_sql


def write_landing_files(files: list[dict], landing_dir) -> None:
    for file in files:
        path = landing_dir / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["body"].encode())


def test_every_job_has_a_test():
    test_source = "".join(
        file.read_text("utf-8") for file in Path(__file__).parent.glob("test_*.py")
    )
    assert [
        name
        for name in discover_queries().keys() - plain_sql.names()
        if name not in test_source
    ] == []


def test_run_command_writes_job_output(spark, sample, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(["run", "batch_count_guard", "--input", sample, "--output", output_path])
        == 0
    )
    assert spark.read.parquet(output_path).count() == len(
        run_reference_sql("batch_count_guard", sample)
    )


def test_strict_mode_failure_returns_nonzero_exit_code(spark, sample, tmp_path, capsys):
    common_args = [
        "--input",
        sample,
        "--output",
        str(tmp_path),
        "--run-id",
        "r",
        "--name",
        "stopped",
    ]
    assert main(["refresh", *common_args, "--strict"]) == 1
    assert "stopped: " in capsys.readouterr().err
