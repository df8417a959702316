"""The command line lists the jobs and writes a job's result."""

import os

import pytest

from support import assert_same_rows, data_dir, spark_rows
from trendlens.__main__ import JOBS, main
from trendlens.plans.hot_items import HotItemsJob
from trendlens.sources.tables import read_table


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    printed = capsys.readouterr().out
    assert all(name in printed for name in JOBS)


def test_run_writes_the_result(spark, scratch_dir):
    out = os.path.join(scratch_dir, "word_count")
    assert main(["run", "word_count", "--data", data_dir("sf0.001"), "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["word", "cnt"] and written.count() > 0


def test_job_takes_its_parameters(spark, scratch_dir):
    out, folder = os.path.join(scratch_dir, "carts"), data_dir("sf0.001")
    assert main(["job", "hot_items", "--data", folder, "--out", out, "--key", "category_id", "--behavior", "cart",
                 "--size-ms", "7200000", "--slide-ms", "600000", "--top", "2"]) == 0
    job = HotItemsJob(key="category_id", behavior="cart", size_ms=7_200_000, slide_ms=600_000, top=2)
    expected = spark_rows(job.ranking(read_table(spark, folder, "behavior_log")))
    assert expected
    assert_same_rows(spark_rows(spark.read.parquet(f"{out}/ranking")), expected)


@pytest.mark.parametrize("options", [["--method", "GET"], ["--size-ms", "1000", "--slide-ms", "300"], ["--slide-ms", "0"]])
def test_job_refuses_parameters_that_do_not_fit(options, tmp_path):
    with pytest.raises(SystemExit):
        main(["job", "hot_items", "--data", str(tmp_path), "--out", str(tmp_path), *options])
