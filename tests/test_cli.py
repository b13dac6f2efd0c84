"""The job runner writes a job's result as Parquet."""

import pytest

from linkstash.plans import run


def test_runner_writes_the_job_result(spark, sf001, tmp_path):
    out = str(tmp_path / "month_cutoffs")
    run.main(["month_cutoffs", sf001, out])
    written = spark.read.parquet(out)
    assert written.columns == ["poll_id", "polled_at", "cutoff"]
    assert written.count() == spark.read.parquet(f"{sf001}/feed_polls.parquet").count()


def test_runner_rejects_unknown_jobs(sf001, tmp_path):
    with pytest.raises(SystemExit):
        run.main(["no_such_job", sf001, str(tmp_path / "x")])
