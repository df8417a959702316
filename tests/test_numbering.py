"""Numbering a whole table moves its rows once."""

from pyspark.sql import functions as F

from trendlens.operators.ordering import numbered
from trendlens.session import prepare


def test_sorted_rows_are_not_shuffled_again(spark, capsys):
    prepare(spark)
    key, before = "spark.sql.autoBroadcastJoinThreshold", spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set(key, "-1")
    try:
        found = numbered(spark.range(1000).select((999 - F.col("id")).alias("v")), [F.col("v").asc()])
        found.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert sorted(map(tuple, found.collect())) == [(i, i + 1) for i in range(1000)]
    finally:
        spark.conf.set(key, before)
