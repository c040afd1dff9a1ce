"""The command line lists every job and runs one to a parquet folder."""

import os
import tempfile

from conftest import tables_dir

from roadwatch.__main__ import available_jobs, main


def test_every_job_is_listed():
    names = available_jobs()
    assert {"total_traffic", "poi_traffic", "traffic_app", "stream_total_traffic"} <= set(names)


def test_a_job_writes_its_result(spark, capsys):
    out = os.path.join(tempfile.mkdtemp(prefix="run-cli-"), "windows")
    assert main(["window_traffic", tables_dir("sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["--list"]) == 0
    assert "window_traffic" in capsys.readouterr().out
