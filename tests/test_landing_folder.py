"""Tests for ingesting synthetic files from a landing folder, including row counts and checksums."""

import re
import subprocess
import sys
from hashlib import sha256
from pathlib import Path

import pytest

from tallylake.bronze.landed import extraction_record
from tallylake.load import Load
from tests.landing_cases import landing_files

MEMORY_LIMITED_LOAD_SCRIPT = """
import sys
from tallylake.bronze.landed import extraction_record
from tallylake.bronze.store import replace_bronze
from tallylake.load import Load
from tallylake.session import build_session
from tallylake.sources.landing_folder import LandingFolder

settings = {"spark.master": "local[4]", "spark.driver.memory": "1g", "spark.sql.shuffle.partitions": "8"}
spark = build_session(settings | {"spark.checkpoint.dir": sys.argv[2], "spark.sql.warehouse.dir": sys.argv[2]})
load = Load.scratch(spark, "")
replace_bronze(load, LandingFolder(spark, sys.argv[1]))
print(*extraction_record(load.lake).select("loaded_rows", "sha256").first())
"""


def test_loads_175_mb_file_with_1_gb_heap(tmp_path):
    csv_path = tmp_path / "files" / "2024" / "results.csv"
    csv_path.parent.mkdir(parents=True)
    with csv_path.open("w") as csv_file:
        print(*(f"column_{n}" for n in range(114)), sep=",", file=csv_file)
        for row_id in range(92_000):
            answers = (f"an answer {row_id * n % 999_983:06d}" for n in range(112))
            print(row_id, '"two\nlines"', *answers, sep=",", file=csv_file)
    assert csv_path.stat().st_size > 175e6
    command = [
        sys.executable,
        "-c",
        MEMORY_LIMITED_LOAD_SCRIPT,
        tmp_path / "files",
        tmp_path / "scratch",
    ]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.stdout.split() == [
        "92000",
        sha256(csv_path.read_bytes()).hexdigest(),
    ], result.stderr[-3000:]
