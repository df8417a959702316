"""Hot pages: the most requested URLs per sliding window, with late corrections.

The access log is replayed in arrival order (``seq``).  The watermark a
request meets is the largest event time of earlier valid requests (any
method) minus the tolerated disorder of 1 second.  A GET request counts in
window ``E`` unless the watermark has passed ``E - 1 + lateness``: before
``E - 1`` it is on time, within the next minute it is a late correction that
updates the window's count, after that it is dropped.  A request dropped by
all 120 of its windows goes to the late side output.

URLs are compared exactly as written (case, trailing slash, query string,
Unicode form).  Ties are broken by URL ascending (code point order).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions import parsing
from trendlens.functions.reports import PAGE_LABEL, ranking_report
from trendlens.operators.heavy_hitters import approx_top_n
from trendlens.operators.ranking import top_n
from trendlens.operators.sliding_ranking import sliding_top_n
from trendlens.operators.watermark import prior_max
from trendlens.operators.windows import sliding_counts, windows_after
from trendlens.session import new_work_dir, prepare
from trendlens.sources.tables import read_table

TEN_MINUTES_MS = 600_000
FIVE_SECONDS_MS = 5_000


@dataclass(frozen=True)
class HotPagesJob:
    """Top-N URLs of one method per sliding window with allowed lateness."""

    method: str = "GET"
    size_ms: int = TEN_MINUTES_MS
    slide_ms: int = FIVE_SECONDS_MS
    delay_ms: int = 1_000
    lateness_ms: int = 60_000
    top: int = 3

    @property
    def windows_per_row(self) -> int:
        return self.size_ms // self.slide_ms

    def with_watermark(self, rows: DataFrame, order_col: str = "seq", tie_breakers: tuple[str, ...] = (),
                       order_source: DataFrame | None = None) -> DataFrame:
        """Add ``wm_ms``: largest earlier event time minus the delay (null for the first row),
        and the two thresholds a window end must exceed to take the row:
        ``on_time_after`` (``E > W + 1``) and ``accept_after`` (``E > W + 1 - lateness``)."""
        timed = prior_max(rows, order_col, "t_ms", "prior_ms", tie_breakers=tie_breakers, order_source=order_source)
        wm = F.col("prior_ms") - F.lit(self.delay_ms)
        return (timed.where(F.col("t_ms").isNotNull()).withColumn("wm_ms", wm)
                .withColumn("on_time_after", wm + F.lit(1))
                .withColumn("accept_after", wm + F.lit(1 - self.lateness_ms))
                .drop("prior_ms"))

    def timed_requests(self, raw: DataFrame) -> DataFrame:
        return self.with_watermark(parsing.request_event_ms(raw), order_source=raw.select("seq"))

    def accepted_counts(self, timed: DataFrame) -> DataFrame:
        """``window_end_ms, url, cnt`` after late corrections, before ranking."""
        rows = timed.where(F.col("method") == F.lit(self.method))
        return sliding_counts(rows, ["url"], "t_ms", self.size_ms, self.slide_ms, threshold_col="accept_after")

    def ranking(self, timed: DataFrame) -> DataFrame:
        """The most requested URLs per window after late corrections."""
        rows = timed.where(F.col("method") == F.lit(self.method))
        return sliding_top_n(rows, "url", "t_ms", self.size_ms, self.slide_ms, self.top, threshold_col="accept_after")

    def lateness(self, timed: DataFrame) -> DataFrame:
        """Per request of the method: windows taken on time, as late corrections, dropped."""
        n = self.windows_per_row
        rows = timed.where(F.col("method") == F.lit(self.method))
        on_time = windows_after("t_ms", "on_time_after", self.slide_ms, n)
        accepted = windows_after("t_ms", "accept_after", self.slide_ms, n)
        return rows.select("seq", on_time.cast("int").alias("on_time"),
                           (accepted - on_time).cast("int").alias("late"),
                           (F.lit(n) - accepted).cast("int").alias("dropped"))

    def late_rows(self, timed: DataFrame) -> DataFrame:
        """Requests of the method that no window took: the late side output."""
        rows = timed.where(F.col("method") == F.lit(self.method))
        accepted = windows_after("t_ms", "accept_after", self.slide_ms, self.windows_per_row)
        return rows.where(accepted == 0).select("seq", "ip", "user_id", "ts", "method", "url")

    def run(self, spark: SparkSession, data_dir: str, out_dir: str) -> None:
        """Write parsed rows, counts, late rows, ranking and rejects under ``out_dir``.

        The classified lines are written once and every output starts from
        them, so the raw log is parsed a single time.
        """
        prepare(spark)
        lines = parsing.classify_access_log(read_table(spark, data_dir, "access_log"))
        path = new_work_dir(spark, "classified-log")
        lines.write.parquet(path)
        classified = spark.read.schema(lines.schema).parquet(path)
        classified.where(F.col("reason").isNotNull()).select("seq", "line", "reason") \
            .write.mode("overwrite").parquet(f"{out_dir}/rejects")
        rows = parsing.parsed_access_log(classified).withColumn("t_ms", F.unix_millis("ts"))
        self.with_watermark(rows).write.mode("overwrite").parquet(f"{out_dir}/parsed")
        timed = spark.read.parquet(f"{out_dir}/parsed")
        counts = self.accepted_counts(timed)
        counts.write.mode("overwrite").parquet(f"{out_dir}/counts")
        self.late_rows(timed).write.mode("overwrite").parquet(f"{out_dir}/late")
        top_n(spark.read.parquet(f"{out_dir}/counts"), "window_end_ms", "url", self.top) \
            .write.mode("overwrite").parquet(f"{out_dir}/ranking")


PAGES = HotPagesJob()


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "access_log")


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed requests of every valid log line."""
    return parsing.parse_access_log(_raw(spark, data_dir))


def access_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines that fail parsing, with the line unchanged and a reason."""
    return parsing.access_log_rejects(_raw(spark, data_dir))


def filter_get_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed requests whose method is exactly ``GET``."""
    return parse_access_log(spark, data_dir).where(F.col("method") == F.lit("GET"))


def page_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """GET requests per URL and 10-minute window sliding by 5 seconds, no lateness rule."""
    rows = parsing.request_times(_raw(spark, data_dir)).where(F.col("method") == F.lit("GET"))
    return sliding_counts(rows, ["url"], "t_ms", TEN_MINUTES_MS, FIVE_SECONDS_MS)


def hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final top 3 URLs per window after all late corrections."""
    return PAGES.ranking(PAGES.timed_requests(_raw(spark, data_dir)))


def accepted_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final GET counts per URL and window, late corrections included."""
    return PAGES.accepted_counts(PAGES.timed_requests(_raw(spark, data_dir)))


def allowed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per GET request: its windows on time, late and dropped (sum 120)."""
    return PAGES.lateness(PAGES.timed_requests(_raw(spark, data_dir)))


def late_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """GET requests too late for every one of their windows."""
    return PAGES.late_rows(PAGES.timed_requests(_raw(spark, data_dir)))


def watermark_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watermark (largest earlier event time minus 1 s) each valid request meets."""
    timed = PAGES.timed_requests(_raw(spark, data_dir))
    return timed.select("seq", F.col("t_ms").alias("event_ms"), F.col("wm_ms").alias("watermark_ms"))


def ranking_report_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text report per window of the final hot pages ranking."""
    return ranking_report(hot_pages(spark, data_dir), "url", PAGE_LABEL)


# ---------------------------------------------------------------- the shared event table

#: Start of the event table's time range; times after it are compressed 360-fold.
EVENTS_EPOCH_S = 1_704_067_200
EVENTS_COMPRESSION = 360


def event_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """A compressed, partly delayed access log built from ``events``.

    One request per event with a time and an integer property ``k``: 30 days
    squeezed into 2 hours, every 50th event from the 7th (17th, 27th)
    delayed by 15 minutes (2 minutes, 30 seconds), views and clicks as GET,
    the rest as POST, and ``/page/<k>`` as URL.  Arrival order is ``seq``,
    ties by time, event type and value.
    """
    prepare(spark)
    events = read_table(spark, data_dir, "events")
    k = parsing.json_integer("props", "k")
    rows = events.where(F.col("ts").isNotNull()).select(
        F.col("event_id").alias("seq"), "ts", "event_type", "value", k.alias("k"),
        F.unix_seconds(F.col("ts").cast("timestamp")).alias("s"))
    rows = rows.where(F.col("k").isNotNull())
    fast = F.lit(EVENTS_EPOCH_S) + F.expr(f"(s - {EVENTS_EPOCH_S}L - pmod(s - {EVENTS_EPOCH_S}L, {EVENTS_COMPRESSION}L)) div {EVENTS_COMPRESSION}L")
    delay = (F.when(F.pmod("seq", F.lit(50)) == 7, F.lit(900))
             .when(F.pmod("seq", F.lit(50)) == 17, F.lit(120))
             .when(F.pmod("seq", F.lit(50)) == 27, F.lit(30)).otherwise(F.lit(0)))
    return rows.select(
        "seq", F.col("ts").alias("event_ts"), "event_type", "value",
        ((fast - delay) * F.lit(1000)).alias("t_ms"),
        F.when(F.col("event_type").isin("view", "click"), F.lit("GET")).otherwise(F.lit("POST")).alias("method"),
        F.concat(F.lit("/page/"), F.col("k").cast("string")).alias("url"))


def hot_pages_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hot pages job over the access log derived from ``events``."""
    rows = event_access_log(spark, data_dir)
    timed = PAGES.with_watermark(rows, "seq", tie_breakers=("event_ts", "event_type", "value"))
    return PAGES.ranking(timed)


def hot_pages_approx(spark: SparkSession, data_dir: str, divisor: int = 1000) -> DataFrame:
    """Approximate top 3 URLs per 10-minute window sliding by 5 s over all GETs, error <= GETs / divisor."""
    rows = parsing.request_times(_raw(spark, data_dir)).where(F.col("method") == F.lit("GET"))
    return approx_top_n(rows, "url", "t_ms", TEN_MINUTES_MS, FIVE_SECONDS_MS, 3, divisor=divisor)
