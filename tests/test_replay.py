"""How a replayed range reaches the stream."""

from pyspark.sql import functions as F

from trendlens.session import prepare
from trendlens.sources.replay import replay


def test_micro_batch_is_read_by_all_cores(spark, scratch_dir):
    """The rows of a range lie in several files, also if the table is one file with one row group."""
    prepare(spark)
    spark.range(1000).coalesce(1).write.parquet(f"{scratch_dir}/table")
    table, source = spark.read.parquet(f"{scratch_dir}/table"), f"{scratch_dir}/source"
    replay(table, source, "id", [(0, 900)], lambda: None)
    filled = spark.read.parquet(source).groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in filled) == 900
    assert len(filled) == spark.sparkContext.defaultParallelism
