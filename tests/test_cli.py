"""The command-line runner writes exactly the job's result."""

from __future__ import annotations

import os

import pytest

from placestat.__main__ import main, resolve_job
from placestat.plans import mapping


def test_cli_writes_the_job_result(spark, sf001, workdir):
    out = os.path.join(workdir, "slice_max")
    main(["mapping.slice_max", "--data", sf001, "--out", out])
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    want = sorted(tuple(r) for r in mapping.slice_max(spark, sf001).collect())
    assert got == want


@pytest.mark.parametrize("name", ["slice_max", "mapping._private", "nowhere.job", "mapping.nothing"])
def test_cli_rejects_unknown_jobs(name):
    with pytest.raises(SystemExit):
        resolve_job(name)
