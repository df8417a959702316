"""The history table over several loads."""

import os

from support import spark_rows
from tables import behavior_rows, write_tables
from trendlens.plans import history
from trendlens.sources.tables import read_table

# Made-up messages: one event delivered three times, one of them with spaces and a sixth field, and a bad line.
LINES = ["1,10,1,pv,1704067200", "2,10,1,pv,1704067499", "1,10,1,pv,1704067200", "no message", " 1, 10,1,pv,1704067200,x"]


def test_loads_add_each_message_once(spark, scratch_dir):
    data = write_tables(spark, os.path.join(scratch_dir, "data"), behavior_log=behavior_rows(LINES))
    raw, folder = read_table(spark, data, "behavior_log"), os.path.join(scratch_dir, "history")
    assert history.read_history(spark, folder).count() == 0
    first = sorted(r["msg_id"] for r in raw.collect())[:2]
    history.load_history(raw.where(raw.msg_id <= first[-1]), folder)
    for _ in range(2):  # the second full load finds nothing new
        history.load_history(raw, folder)
        assert sorted(spark_rows(history.read_history(spark, folder))) == [
            (first[0], 1, 10, 1, "pv", 1704067200, 3), (first[1], 2, 10, 1, "pv", 1704067499, 1)]
    assert spark.read.parquet(f"{folder}/rejects").count() == 1
