"""Hot items through views and SQL.

The parsed behaviour stream is exposed as a named view with an event-time
column; counts are written with the DataFrame window DSL or as a SQL
grouping over hopping windows, and the ranking is a SQL statement.  Both
count page views per 5 minutes and derive the windows from these counts, so no
task holds a row for each of the 12 windows of a view; the forms differ only in
how they are written.

The arrival-order rule of the hot items job (a window closes once a message
with an event time at or after its end has arrived) is carried by the view
as ``closed_before``: the largest event time of earlier messages.  A page
view counts in window ``w`` when ``closed_before`` is null or before
``w.end``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.functions import parsing
from trendlens.operators.changelog import ranking_changelog
from trendlens.operators.watermark import plan_blocks, prior_max
from trendlens.operators.windows import fan_out_partitions, sliding_counts, steady_counts
from trendlens.plans.hot_items import ITEMS
from trendlens.session import prepare
from trendlens.sources.streams import register_csv_table
from trendlens.sources.tables import read_table, spread_over_cores

BEHAVIOR_VIEW = "user_behavior"
TIMED_BEHAVIOR_VIEW = "user_behavior_timed"
TOPIC_VIEW = "behavior_topic"
COUNTS_VIEW = "item_window_counts"

#: Windows end every ``SLIDE_MS`` and are numbered by their end; each page view lies in ``WINDOWS`` of them.
SLIDE_MS, WINDOWS = ITEMS.slide_ms, ITEMS.size_ms // ITEMS.slide_ms
#: Consecutive windows of an item that one task counts.
BLOCK = 8 * WINDOWS


def stretches_statement(view: str, opens: str, partitions: int) -> str:
    """Page views per item over a behaviour view, as stretches of 1-hour windows with one count.

    Views are counted per 5 minutes.  Such a count adds at the first window that
    takes it (``opens``, from the number ``pane`` of the first one that holds it)
    and subtracts after the last; running sums over these changes give the
    stretches ``first_window`` to ``last_window``.
    """
    # Spark would parse the message many times over for a condition that always holds.
    some_open = "" if opens == "pane" else "WHERE opens <= closes"
    return f"""
  SELECT item_id, first_window, next_change - 1 AS last_window, cnt FROM (
    SELECT item_id, first_window, lead(first_window) OVER item AS next_change, sum(change) OVER item AS cnt
    FROM (
      SELECT item_id, block, inline(array(
        struct(greatest(opens, block) AS first_window, n AS change),
        struct(least(closes + 1, block + {BLOCK}) AS first_window, -n AS change)))
      FROM (
        SELECT /*+ REPARTITION({partitions}, item_id, block) */ * FROM (
          SELECT *, explode(sequence(opens - pmod(opens, {BLOCK}L), closes, {BLOCK}L)) AS block FROM (
            SELECT item_id, opens, closes, count(item_id) AS n FROM (
              SELECT *, {opens} AS opens, pane + {WINDOWS - 1} AS closes FROM (
                SELECT *, unix_millis(w.end) div {SLIDE_MS}L AS pane FROM (
                  SELECT *, window(ts, '5 minutes') AS w FROM {view} WHERE behavior = 'pv'
                )
              )
            )
            {some_open}
            GROUP BY item_id, opens, closes
          )
        )
      )
    )
    WINDOW item AS (PARTITION BY item_id, block ORDER BY first_window)
  )
  WHERE cnt > 0 AND next_change > first_window
"""


def item_window_counts_statement(partitions: int) -> str:
    """Page views per item and 1-hour window hopping every 5 minutes, over the behaviour view."""
    return f"""
SELECT item_id, timestamp_millis(number * {SLIDE_MS}L) AS window_end, cnt FROM (
  SELECT item_id, explode(sequence(first_window, last_window)) AS number, cnt
  FROM ({stretches_statement(BEHAVIOR_VIEW, "pane", partitions)})
)
"""


def ranking_statement(stretches: str) -> str:
    """Top 5 of every window, ties by item id.

    Of stretches over the same windows only the best 5 can be among them, so
    the others are left out before single windows are written out.
    """
    return f"""
SELECT item_id, timestamp_millis(number * {SLIDE_MS}L) AS window_end, cnt, CAST(row_num AS BIGINT) AS row_num FROM (
  SELECT *, row_number() OVER (PARTITION BY number ORDER BY cnt DESC, item_id) AS row_num FROM (
    SELECT item_id, explode(sequence(first_window, last_window)) AS number, cnt FROM (
      SELECT *, row_number() OVER (PARTITION BY first_window, last_window ORDER BY cnt DESC, item_id) AS place
      FROM {stretches}
    )
    WHERE place <= 5
  )
)
WHERE row_num <= 5
"""


#: Number of the first window of a page view that ends after ``closed_before``.
FIRST_OPEN = f"greatest(pane, CAST(floor(unix_millis(closed_before) / {SLIDE_MS}BD) AS BIGINT) + 1)"


def hot_items_statement(partitions: int) -> str:
    """The whole hot items job as one statement over the timed behaviour view."""
    return ranking_statement(f"({stretches_statement(TIMED_BEHAVIOR_VIEW, FIRST_OPEN, partitions)})")


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return spread_over_cores(read_table(spark, data_dir, "behavior_log"))


def behavior_view(parsed: DataFrame, view: str = BEHAVIOR_VIEW) -> DataFrame:
    """Register ``msg_id, item_id, behavior, ts`` with ``ts`` as the event-time column."""
    chosen = parsed.select("msg_id", "item_id", "behavior", "ts").withWatermark("ts", "0 seconds")
    chosen.createOrReplaceTempView(view)
    return chosen


def stream_to_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed behaviour rows as the named view ``user_behavior``."""
    behavior_view(parsing.parse_user_behavior(_raw(spark, data_dir)))
    return spark.table(BEHAVIOR_VIEW)


def topic_csv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour messages with their topic metadata, as the named view ``behavior_topic``."""
    register_csv_table(_raw(spark, data_dir), TOPIC_VIEW)
    return spark.table(TOPIC_VIEW)


def window_stretches(views: DataFrame, opens: Column | None = None) -> DataFrame:
    """The rows of :func:`stretches_statement` written with the DataFrame window DSL."""
    paned = views.select("*", F.window("ts", "5 minutes").alias("w")).withColumn(
        "pane", F.expr(f"unix_millis(w.end) div {SLIDE_MS}L"))
    spans = paned.select("item_id", (F.col("pane") if opens is None else opens).alias("_from"),
                         (F.col("pane") + WINDOWS - 1).alias("_to"))
    spans = (spans if opens is None else spans.where("_from <= _to")).groupBy("item_id", "_from", "_to").agg(
        F.count("item_id").alias("_n"))
    return steady_counts(spans, ["item_id"], BLOCK).select(
        "item_id", F.col("_at").alias("first_window"), (F.col("_until") - 1).alias("last_window"), "cnt")


def item_window_counts_dsl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item window counts written with the DataFrame window DSL."""
    parsed = parsing.parse_user_behavior(_raw(spark, data_dir))
    stretches = window_stretches(parsed.where(F.col("behavior") == F.lit("pv")))
    counts = stretches.select("item_id", F.explode(F.sequence("first_window", "last_window")).alias("number"), "cnt")
    return counts.select("item_id", F.timestamp_millis(F.col("number") * SLIDE_MS).alias("window_end"), "cnt")


def item_window_counts_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item window counts written as a SQL grouping over hopping windows."""
    stream_to_view(spark, data_dir)
    return spark.sql(item_window_counts_statement(fan_out_partitions(spark)))


def timed_behavior_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``msg_id, item_id, behavior, ts, closed_before`` (see the module text)."""
    raw = _raw(spark, data_dir)
    rows = parsing.behavior_event_ms(raw)
    timed = prior_max(rows, "msg_id", "t_ms", "prior_ms", order_source=raw.select("msg_id")) \
        .where(F.col("t_ms").isNotNull())
    view = timed.select("msg_id", "item_id", "behavior", parsing.event_time(F.col("ts_s")).alias("ts"),
                        F.timestamp_millis("prior_ms").alias("closed_before"))
    view.createOrReplaceTempView(TIMED_BEHAVIOR_VIEW)
    return view


def hot_items_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot items as one SQL statement over the timed behaviour view."""
    timed_behavior_view(spark, data_dir)
    return spark.sql(hot_items_statement(fan_out_partitions(spark)))


def accepted_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``item_id, first_window, last_window, cnt`` built with the DSL under the arrival-order rule."""
    timed = timed_behavior_view(spark, data_dir)
    return window_stretches(timed.where(F.col("behavior") == F.lit("pv")), F.expr(FIRST_OPEN))


def hot_items_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window counts registered as a view, the top 5 chosen by a SQL statement."""
    accepted_window_counts(spark, data_dir).createOrReplaceTempView(COUNTS_VIEW)
    return spark.sql(ranking_statement(COUNTS_VIEW))


def retract_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hot items table result as a changelog, one step per arrival block.

    Rows are in fold order (per window, in ``change_no`` order); ``is_add``
    false retracts an earlier added identical row.  Folding every change
    leaves exactly the rows of :func:`hot_items_table`.
    """
    raw = _raw(spark, data_dir)
    timed = ITEMS.timed_rows(raw)
    blocks = plan_blocks(raw.select("msg_id"), "msg_id")
    rows = blocks.assign(timed.where(F.col("behavior") == F.lit("pv")))
    block_counts = sliding_counts(rows, ["item_id", "_block"], "t_ms", ITEMS.size_ms, ITEMS.slide_ms,
                                  threshold_col="prior_ms").withColumnRenamed("cnt", "n")
    changes = ranking_changelog(block_counts, "item_id", T.LongType(), ITEMS.top)
    return changes.orderBy("window_end_ms", "change_no").select(
        "is_add", "item_id", F.timestamp_millis("window_end_ms").alias("window_end"), "cnt", "row_num")
