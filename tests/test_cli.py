"""The command line runner."""

import os

import pytest

from rebatewise.__main__ import main
from rebatewise.jobs import JOBS
from rebatewise.plans import rebates


def test_list_names_every_job(capsys):
    main(["list"])
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_run_writes_once(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "labels")
    main(["run", "rebate_status_labels", "--tables", tables, "--out", out])
    assert spark.read.parquet(out).count() == rebates.rebate_status_labels(spark, tables).count()
    with pytest.raises(Exception):
        main(["run", "rebate_status_labels", "--tables", tables, "--out", out])
