"""Outputs of a micro-batch become visible together."""

import os

import pytest

from support import assert_same_rows, data_dir, duck_rows, spark_rows
from trendlens.sources.tables import stream_table
from trendlens.streaming import jobs, stream_sql


def test_records_match_brute_force(spark):
    folder = data_dir("sf0.001")
    assert_same_rows(spark_rows(jobs.topic_batch_ledger(spark, folder)), duck_rows(stream_sql.TOPIC_BATCH_LEDGER_SQL, folder))
