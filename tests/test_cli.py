"""The command line runs a job end to end and signals validation failures by exit status."""

import datetime as dt
import os

from rankmart import cli


def test_build_mart_and_validate(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "mart")
    assert cli.main(["build-mart", "--data", d, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert cli.main(["validate", "--data", d]) == 0
    # A made-up manifest listing one empty and one missing file fails validation.
    t = dt.datetime(2026, 1, 1)
    rows = [("a.parquet", "1", "http://x/a", 10, t), ("b.parquet", "1", "http://x/b", 0, t), ("c.parquet", "1", "http://x/c", None, t)]
    bad = tmp_path / "bad"
    spark.createDataFrame(rows, "path string, release string, url string, size_bytes long, listed_at timestamp_ntz").write.parquet(
        str(bad / "release_files.parquet")
    )
    assert cli.main(["validate", "--data", str(bad)]) == 2


def test_audit_reports_and_fails_on_errors(data_root, capsys):
    # The association tables hold NULL scores and repeated tuples, so the audit reports errors.
    assert cli.main(["audit", "--data", os.path.join(data_root, "sf0.001")]) == 1
    out = capsys.readouterr().out
    assert "check_not_null" in out and "error" in out
