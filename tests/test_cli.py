"""The command line runs a named job and writes its result."""

from __future__ import annotations

import pytest

from spindle import cli


def test_runs_a_job_and_writes_parquet(spark, tiny_dir, tmp_path):
    out = str(tmp_path / "roles")
    assert cli.main(["roles_per_kind_after_year", tiny_dir, out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["kind", "n_roles"]
    assert written.count() > 0


def test_unknown_job_is_an_error():
    with pytest.raises(SystemExit):
        cli.main(["no_such_job", "x", "y"])
