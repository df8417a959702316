"""Word counts, the side file and the topic replay.

Tokens are split on every U+0020 with trailing empty tokens dropped (an
empty line has one empty token, a line of only spaces none); case,
punctuation and Unicode form are kept, so tokens compare exactly.  Word
counts are one ``explode`` and one hash aggregate, partially aggregated in
every task, so frequent words never meet in one task unaggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.text import space_tokens
from trendlens.session import new_work_dir, prepare
from trendlens.sources.sinks import publish_to_folder, topic_messages
from trendlens.sources.tables import read_table, spread_over_cores

#: Separator between the side file and the enriched line (full-width colon).
ENRICH_SEPARATOR = "："
SIDE_FILE_VIEW = "side_file"


def tokens(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """``line_id, pos, token``: one row per token with its 0-based position."""
    return lines.select(id_col, F.posexplode(space_tokens(F.col(line_col))).alias("pos", "token"))


def count_words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``word, cnt`` over all tokens of all lines."""
    words = lines.select(F.explode(space_tokens(F.col(line_col))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def console_lines(counts: DataFrame) -> DataFrame:
    """``(word,cnt)`` text lines, the way the batch word count prints its result."""
    return counts.select(F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("cnt").cast("string"),
                                  F.lit(")")).alias("line"))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every text line with its position."""
    prepare(spark)
    return tokens(read_table(spark, data_dir, "text_lines"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every space-separated token over all text lines."""
    prepare(spark)
    return count_words(read_table(spark, data_dir, "text_lines"))


def word_count_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count over all documents, each split into lines at LF first."""
    prepare(spark)
    docs = spread_over_cores(read_table(spark, data_dir, "documents")).where(F.col("text").isNotNull())
    lines = docs.select(F.explode(F.split(F.col("text"), "\n", -1)).alias("line"))
    return count_words(lines)


def sink_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word counts as printed lines ``(word,cnt)``."""
    return console_lines(word_count(spark, data_dir))


# ---------------------------------------------------------------- side file

def side_file_table(spark: SparkSession, data_dir: str, view: str = SIDE_FILE_VIEW) -> DataFrame:
    """The side file as ``line_no, line``, registered as a view every task can read."""
    prepare(spark)
    side = read_table(spark, data_dir, "side_lines").select("line_no", "line")
    side.createOrReplaceTempView(view)
    return spark.table(view)


def side_file_from_text(spark: SparkSession, path: str, view: str = SIDE_FILE_VIEW) -> DataFrame:
    """A small text file as ``line_no, line`` (from 1, in file order), registered as a view."""
    whole = spark.read.text(path, wholetext=True)
    lines = whole.select(F.posexplode(F.split(F.regexp_replace("value", "\n\\z", ""), "\n", -1)).alias("i", "line"))
    side = lines.select((F.col("i") + 1).cast("int").alias("line_no"), "line")
    side.createOrReplaceTempView(view)
    return spark.table(view)


def side_file_prefix(side: DataFrame) -> DataFrame:
    """One row with ``prefix``, the side file as ``[l1, l2, ...]`` in line order."""
    ordered = F.array_sort(F.collect_list(F.struct("line_no", F.coalesce("line", F.lit("")).alias("line"))))
    return side.agg(F.concat(F.lit("["), F.array_join(ordered["line"], ", "), F.lit("]")).alias("prefix"))


def enrich(lines: DataFrame, prefix: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """``line_id, enriched``: every line after the one ``prefix`` and the full-width colon."""
    return lines.crossJoin(prefix).select(
        id_col, F.concat("prefix", F.lit(ENRICH_SEPARATOR), F.col(line_col)).alias("enriched"))


def side_file_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text line prefixed with the full contents of the side file."""
    prefix = side_file_prefix(side_file_table(spark, data_dir))
    return enrich(read_table(spark, data_dir, "text_lines"), prefix)


# ---------------------------------------------------------------- topic replay

def replay_to_topic(lines: DataFrame, folder: str) -> None:
    """Publish every line unchanged, without key, with one writer per partition."""
    publish_to_folder(topic_messages(lines), folder)


def sink_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages of a topic after replaying ``behavior_log`` into it."""
    prepare(spark)
    folder = new_work_dir(spark, "topic")
    replay_to_topic(read_table(spark, data_dir, "behavior_log"), folder)
    return spark.read.parquet(folder)
