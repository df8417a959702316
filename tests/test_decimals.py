"""Spellings of decimal numbers in sensor lines, and of integer properties."""

from pyspark.sql import functions as F

from trendlens.functions.parsing import decimal_or_null, json_integer


def test_point_may_stand_anywhere_in_the_digits(spark):
    texts = ["5.", ".5", " -1.5e2 ", ".", "", "1.2.3", "e5", "7"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = [r[1] for r in df.select("i", decimal_or_null(F.col("t"))).orderBy("i").collect()]
    assert found == [5.0, 0.5, -150.0, None, None, None, None, 7.0]


def test_property_needs_a_whole_object(spark):
    texts = ['{"k": 5}', ' {"a": [1], "k": 7} ', '{"k": 5} junk', '{"k": 5}]junk', '{"k": 5}}', '{"k": 5},{"k": 6}',
             '{"k": 1.5}', '{"k": "5"}', '{"a": 1}', '[{"k": 5}]', "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = [r[1] for r in df.select("i", json_integer("t", "k")).orderBy("i").collect()]
    assert found == [5, 7] + [None] * 10
