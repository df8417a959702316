"""Text reports of a ranking: one block of text per window.

The layout is the one the ranking jobs print: a header line with the window
end, one line per rank, a blank line, a rule of 34 '=' and two newlines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Report labels, in print order: window end time, item id, page URL, popularity.
WINDOW_END_LABEL = "窗口结束时间："
ITEM_LABEL = "商品ID = "
PAGE_LABEL = "页面URL = "
HEAT_LABEL = "热门度 = "
RULE = "=" * 34


def timestamp_text(ms: Column) -> Column:
    """Epoch ms as ``yyyy-MM-dd HH:mm:ss.f`` in UTC, fraction without trailing zeros ('.0' when whole)."""
    frac = F.pmod(ms, F.lit(1000))
    frac_text = F.when(frac == 0, F.lit("0")).otherwise(
        F.regexp_replace(F.lpad(frac.cast("string"), 3, "0"), "0+$", ""))
    return F.concat(F.date_format(F.timestamp_millis(ms), "yyyy-MM-dd HH:mm:ss"), F.lit("."), frac_text)


def ranking_report(ranking: DataFrame, key_col: str, key_label: str, window_col: str = "window_end_ms",
                   count_col: str = "cnt", rank_col: str = "row_num") -> DataFrame:
    """``window_end_ms, report``: one text report per window of a top-N ranking.

    A window holds at most N ranked rows, so collecting them per window is
    bounded by N regardless of the data size.
    """
    ranked = ranking.groupBy(window_col).agg(
        F.sort_array(F.collect_list(F.struct(
            F.col(rank_col).alias("r"), F.col(key_col).cast("string").alias("k"),
            F.col(count_col).alias("c"))))
        .alias("_rows"))
    lines = F.transform("_rows", lambda x: F.concat(
        F.lit("NO"), x["r"].cast("string"), F.lit(": \t"), F.lit(key_label), x["k"], F.lit("\t"),
        F.lit(HEAT_LABEL), x["c"].cast("string"), F.lit("\n")))
    report = F.concat(F.lit(WINDOW_END_LABEL), timestamp_text(F.col(window_col)), F.lit("\n"),
                      F.array_join(lines, ""), F.lit("\n" + RULE + "\n\n"))
    return ranked.select(F.col(window_col).alias("window_end_ms"), report.alias("report"))
