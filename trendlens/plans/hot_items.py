"""Hot items: the most viewed items per sliding event-time window.

The batch jobs replay ``behavior_log`` in arrival order (``msg_id``).  A page
view counts in window ``E`` only while that window is still open, i.e. when
no earlier valid message carried an event time at or after ``E`` - the rule
a streaming job with an ascending-timestamp watermark applies.  Messages of
every behaviour move time forward; invalid lines neither count nor move
time.  Ties in a ranking are broken by the key ascending.

All functions named after a job take ``(spark, data_dir)`` and return a
DataFrame; :class:`HotItemsJob` is the parameterised job that also writes
its ranking, counts and rejects.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.functions import parsing
from trendlens.functions.reports import ITEM_LABEL, ranking_report
from trendlens.operators.heavy_hitters import approx_top_n
from trendlens.operators.ordering import numbered
from trendlens.operators.ranking import rank_in_window, top_n
from trendlens.operators.watermark import prior_max
from trendlens.operators.window_process import PaneAggregate, process_closed_windows, windowed_aggregate
from trendlens.operators.windows import first_accepted, floor_div, sliding_counts
from trendlens.session import prepare
from trendlens.sources.tables import read_table, spread_over_cores

HOUR_MS = 3_600_000
FIVE_MINUTES_MS = 300_000


@dataclass(frozen=True)
class HotItemsJob:
    """Top-N keys by filtered behaviour per sliding window, in arrival order.

    ``key`` is the grouping column (``item_id`` or ``category_id``),
    ``behavior`` the exact behaviour that counts, ``size_ms``/``slide_ms``
    the window, ``top`` the N of the ranking.  ``group_by`` adds columns
    that split a window's ranking (e.g. ``category_id`` for items per
    category).
    """

    key: str = "item_id"
    behavior: str = "pv"
    size_ms: int = HOUR_MS
    slide_ms: int = FIVE_MINUTES_MS
    top: int = 5
    group_by: tuple[str, ...] = ()

    @property
    def windows_per_row(self) -> int:
        return self.size_ms // self.slide_ms

    def timed_rows(self, raw: DataFrame) -> DataFrame:
        """Valid rows with event time ``t_ms`` and the largest earlier event time ``prior_ms``."""
        rows = parsing.behavior_event_ms(raw)
        timed = prior_max(rows, "msg_id", "t_ms", "prior_ms", order_source=raw.select("msg_id"))
        return timed.where(F.col("t_ms").isNotNull())

    def accepted_counts(self, raw: DataFrame) -> DataFrame:
        """``window_end_ms, *group_by, key, cnt`` over windows still open on arrival."""
        rows = self.timed_rows(raw).where(F.col("behavior") == F.lit(self.behavior))
        return sliding_counts(rows, [*self.group_by, self.key], "t_ms", self.size_ms, self.slide_ms,
                              threshold_col="prior_ms")

    def ranking(self, raw: DataFrame) -> DataFrame:
        counts = self.accepted_counts(raw)
        return rank_in_window(counts, ["window_end_ms", *self.group_by],
                              [F.col("cnt").desc(), F.col(self.key).asc()], self.top)

    def run(self, spark: SparkSession, data_dir: str, out_dir: str) -> None:
        """Write ``counts``, ``ranking`` and ``rejects`` under ``out_dir``.

        The ranking is read from the written counts, so the plan is cut there
        and a lost executor never sends the job back to the raw messages.
        """
        prepare(spark)
        raw = read_table(spark, data_dir, "behavior_log")
        self.accepted_counts(raw).write.mode("overwrite").parquet(f"{out_dir}/counts")
        counts = spark.read.parquet(f"{out_dir}/counts")
        rank_in_window(counts, ["window_end_ms", *self.group_by],
                       [F.col("cnt").desc(), F.col(self.key).asc()], self.top) \
            .write.mode("overwrite").parquet(f"{out_dir}/ranking")
        parsing.behavior_rejects(raw).write.mode("overwrite").parquet(f"{out_dir}/rejects")


ITEMS = HotItemsJob()
CATEGORIES = HotItemsJob(key="category_id")
ITEMS_PER_CATEGORY = HotItemsJob(top=3, group_by=("category_id",))


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return spread_over_cores(read_table(spark, data_dir, "behavior_log"))


# ---------------------------------------------------------------- parsing

def parse_user_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed behaviour rows of every valid message, replays included."""
    return parsing.parse_user_behavior(_raw(spark, data_dir))


def behavior_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that fail parsing, with the line unchanged and a reason."""
    return parsing.behavior_rejects(_raw(spark, data_dir))


def filter_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rows whose behaviour is exactly ``pv`` (case-sensitive, untrimmed)."""
    return parse_user_behavior(spark, data_dir).where(F.col("behavior") == F.lit("pv"))


# ---------------------------------------------------------------- counts without lateness

def _all_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = parsing.behavior_times(_raw(spark, data_dir)).where(F.col("behavior") == F.lit("pv"))
    return rows.withColumn("t_ms", parsing.epoch_ms(F.col("ts_s")))


def item_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per item and 1-hour window sliding by 5 minutes, all page views."""
    return sliding_counts(_all_page_views(spark, data_dir), ["item_id"], "t_ms", HOUR_MS, FIVE_MINUTES_MS)


def rank_all_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item of every window numbered by count descending, then item id."""
    return numbered(item_window_counts(spark, data_dir), [F.col("cnt").desc(), F.col("item_id").asc()],
                    ("window_end_ms",), "row_num")


def top_items_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 items per window over all page views, each window complete."""
    return top_n(item_window_counts(spark, data_dir), "window_end_ms", "item_id", 5)


# ---------------------------------------------------------------- the arrival-order job

def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 items per 1-hour window sliding by 5 minutes, windows closing on arrival."""
    return ITEMS.ranking(_raw(spark, data_dir))


def accepted_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts the hot items ranking is taken from."""
    return ITEMS.accepted_counts(_raw(spark, data_dir))


def hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 categories per window, by page views, same lateness rule."""
    return CATEGORIES.ranking(_raw(spark, data_dir)).select("window_end_ms", "category_id", "cnt", "row_num")


def hot_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 items within each category per window, same lateness rule."""
    return ITEMS_PER_CATEGORY.ranking(_raw(spark, data_dir)).select(
        "window_end_ms", "category_id", "item_id", "cnt", "row_num")


def behavior_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views that arrived after all 12 of their windows had closed."""
    rows = ITEMS.timed_rows(_raw(spark, data_dir)).where(F.col("behavior") == F.lit("pv"))
    k_lo = first_accepted("t_ms", "prior_ms", ITEMS.slide_ms)
    return rows.where(k_lo > ITEMS.windows_per_row).select(
        "msg_id", "item_id", parsing.event_time(F.col("ts_s")).alias("ts"))


def watermark_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watermark (largest earlier event time minus 1 ms) each valid row meets."""
    rows = ITEMS.timed_rows(_raw(spark, data_dir))
    wm = F.col("prior_ms") - F.lit(1)
    return rows.select("msg_id", F.col("t_ms").alias("event_ms"), wm.alias("watermark_ms"),
                       F.coalesce(F.col("t_ms") <= wm, F.lit(False)).alias("late"))


def ranking_report_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text report per window of the hot items ranking."""
    return ranking_report(hot_items(spark, data_dir), "item_id", ITEM_LABEL)


# ---------------------------------------------------------------- the shared event table

def hot_items_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot items over ``events``: view events, the integer property ``k`` as item, no lateness."""
    prepare(spark)
    events = read_table(spark, data_dir, "events")
    views = events.where((F.col("event_type") == F.lit("view")) & F.col("ts").isNotNull()).select(
        parsing.json_integer("props", "k").alias("item_id"),
        F.unix_micros(F.col("ts").cast("timestamp")).alias("t_us"))
    views = views.where(F.col("item_id").isNotNull()).select(
        "item_id", F.expr("(t_us - pmod(t_us, 1000L)) div 1000L").alias("t_ms"))
    counts = sliding_counts(views, ["item_id"], "t_ms", HOUR_MS, FIVE_MINUTES_MS)
    return top_n(counts, "window_end_ms", "item_id", 5)


# ---------------------------------------------------------------- ordering and views

def global_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """All valid rows in ascending event time, ties by msg_id; ``pos`` from 1."""
    rows = parsing.behavior_times(_raw(spark, data_dir)).select("msg_id", "ts_s")
    ordered = numbered(rows, [F.col("ts_s").asc(), F.col("msg_id").asc()])
    return ordered.select("pos", "msg_id", parsing.event_time(F.col("ts_s")).alias("ts"))


def write_sorted(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the valid rows in event-time order: range-partitioned files, each sorted."""
    global_sort(spark, data_dir).orderBy("ts", "msg_id").write.mode("overwrite").parquet(out_dir)


def hot_items_approx(spark: SparkSession, data_dir: str, divisor: int = 1000) -> DataFrame:
    """Approximate top 5 items per sliding hour over all page views, count error <= views / divisor."""
    return approx_top_n(_all_page_views(spark, data_dir), "item_id", "t_ms", HOUR_MS, FIVE_MINUTES_MS, 5,
                        divisor=divisor)


def item_window_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity per item and sliding hour: views, carts, favourites, buys, and about how many users.

    Every valid message counts (no lateness rule).  Users are counted with a
    HyperLogLog sketch, whose standard error is about 1.6 %.
    """
    rows = parsing.classify_behavior(_raw(spark, data_dir)).where(F.col("reason").isNull()).select(
        "item_id", "user_id", "behavior", parsing.epoch_ms(F.col("ts_s")).alias("t_ms"))
    behavior = F.col("behavior")
    total = lambda name: PaneAggregate(F.count_if(behavior == F.lit(name)), F.sum)
    aggs = {
        "views": total("pv"), "carts": total("cart"), "favs": total("fav"), "buys": total("buy"),
        "approx_users": PaneAggregate(F.hll_sketch_agg("user_id"), F.hll_union_agg, F.hll_sketch_estimate),
    }
    return windowed_aggregate(rows, ["item_id"], "t_ms", HOUR_MS, FIVE_MINUTES_MS, aggs)


def _top_five_logic(pdf):
    ranked = pdf.sort_values(["cnt", "item_id"], ascending=[False, True]).head(5).copy()
    ranked["row_num"] = range(1, len(ranked) + 1)
    return ranked[["window_end_ms", "item_id", "cnt", "row_num"]]


def _top_five_from_ranked(pdf):
    return _top_five_logic(pdf.drop(columns=["row_num"]) if "row_num" in pdf else pdf)


def hot_items_by_window_logic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot items with the ranking written as pandas logic run once per closed window.

    The counts are the arrival-order counts of :func:`hot_items`; the logic
    (sort, keep five, number them) runs per window through
    :func:`trendlens.operators.window_process.process_closed_windows`.
    """
    counts = ITEMS.accepted_counts(_raw(spark, data_dir)).withColumn("row_num", F.lit(0).cast("long"))
    schema = "window_end_ms BIGINT, item_id BIGINT, cnt BIGINT, row_num BIGINT"
    return process_closed_windows(counts, "window_end_ms", "item_id", _top_five_from_ranked,
                                  T.StructType.fromDDL(schema))


# ---------------------------------------------------------------- hourly traffic

def page_views_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per hour of event time (tumbling hours, every valid ``pv`` message, replays included)."""
    views = _all_page_views(spark, data_dir)
    hours = views.select(((floor_div("t_ms", HOUR_MS) + F.lit(1)) * F.lit(HOUR_MS)).alias("window_end_ms"))
    return hours.groupBy("window_end_ms").agg(F.count(F.lit(1)).alias("pv"))


def unique_visitors_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users with a page view per hour of event time, counted exactly.

    Two aggregations: (hour, user) pairs first, partially aggregated in every
    task, then pairs per hour - so a very active user or a busy hour never
    brings raw rows together in one task.
    """
    rows = parsing.classify_behavior(_raw(spark, data_dir))
    views = rows.where(parsing.is_valid(rows, parsing.SURELY_VALID_BEHAVIOR) & (F.col("behavior") == F.lit("pv")))
    pairs = views.select(((floor_div("ts_s", HOUR_MS // 1000) + F.lit(1)) * F.lit(HOUR_MS)).alias("window_end_ms"),
                         "user_id").distinct()
    return pairs.groupBy("window_end_ms").agg(F.count(F.lit(1)).alias("uv"))
