"""The command-line runner writes a job's result."""

import os

import pytest

from conftest import data_dir
from tidemark.__main__ import main, resolve
from tidemark.plans import admissions


def test_resolve_names_a_job():
    assert resolve("admissions.total_count") is admissions.total_count
    with pytest.raises(SystemExit):
        resolve("admissions")
    with pytest.raises(SystemExit):
        resolve("admissions.no_such_job")


def test_main_writes_the_result(spark, scratch):
    out = os.path.join(scratch, "total")
    main(["admissions.total_count", os.path.join(data_dir(), "sf0.001"), out])
    assert spark.read.parquet(out).first()["count"] > 0
