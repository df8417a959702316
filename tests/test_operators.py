"""Operators against brute-force versions, on inputs with clustered ids, ties, nulls and a hot key."""

import random
from collections import Counter

from trendlens.operators.ordering import numbered, positions, sorted_ranges
from trendlens.operators.watermark import prior_max
from trendlens.operators.windows import sliding_counts


def _clustered_rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        band = rnd.randrange(4)
        order = (band << 40) + rnd.randrange(n // 2)     # ids in four far-apart bands, some repeated
        value = None if rnd.random() < 0.05 else rnd.randrange(10_000)
        rows.append((order, value))
    return rows


def test_prior_max_matches_brute_force(spark):
    rows = _clustered_rows()
    df = spark.createDataFrame(rows, "ord BIGINT, v BIGINT")
    got = Counter((r["ord"], r["v"], r["p"]) for r in prior_max(df, "ord", "v", "p", rows_per_block=100).collect())
    expected = Counter()
    for order, value in rows:
        earlier = [v for o, v in rows if o < order and v is not None]
        expected[(order, value, max(earlier) if earlier else None)] += 1
    assert got == expected


def test_positions_with_a_hot_key(spark):
    rnd = random.Random(3)
    rows = [("hot" if rnd.random() < 1 / 3 else f"k{rnd.randrange(50)}", i * 7 + rnd.randrange(5)) for i in range(4000)]
    df = spark.createDataFrame(rows, "key STRING, seq BIGINT")
    from pyspark.sql import functions as F

    got = {(r["key"], r["seq"]): r["pos"]
           for r in positions(df, [F.col("seq").asc()], F.col("seq"), ("key",), rows_per_range=200).collect()}
    expected = {}
    for key in {k for k, _ in rows}:
        for i, seq in enumerate(sorted(s for k, s in rows if k == key)):
            expected[(key, seq)] = i + 1
    assert got == expected


def test_one_group_with_equal_values_is_numbered_by_several_tasks(spark):
    from pyspark.sql import functions as F

    rows = [(1, 5, i) for i in range(3000)] + [(k, k % 3, i) for k in range(2, 9) for i in range(20)]
    random.Random(2).shuffle(rows)
    df = spark.createDataFrame(rows, "window BIGINT, cnt BIGINT, item BIGINT").repartition(6)
    order = [F.col("cnt").desc(), F.col("item").asc()]
    got = {(r["window"], r["item"]): r["pos"] for r in numbered(df, order, ("window",)).collect()}
    assert got == {(window, item): item + 1 for window, _, item in rows}
    spread = sorted_ranges(df, order, ("window",)).where("window = 1").groupBy("_range").count().collect()
    assert len(spread) > 4 and max(r["count"] for r in spread) < 1000
    everything = sorted(numbered(df, [F.col("window"), *order]).collect(), key=lambda r: r["pos"])
    assert [tuple(r) for r in everything] == [(*r, i) for i, r in enumerate(sorted(rows, key=lambda r: (r[0], -r[1], r[2])), 1)]


def test_windowed_aggregates_merge_panes(spark):
    from pyspark.sql import functions as F

    from trendlens.operators.window_process import PaneAggregate, windowed_aggregate

    rnd = random.Random(4)
    rows = [(rnd.choice("ab"), rnd.randrange(-40, 400), rnd.randrange(900)) for _ in range(6000)]
    found = windowed_aggregate(spark.createDataFrame(rows, "key STRING, t BIGINT, user BIGINT"), ["key"], "t", 60, 10, {
        "n": PaneAggregate(F.count("*"), F.sum), "last": PaneAggregate(F.max("t"), F.max),
        "users": PaneAggregate(F.hll_sketch_agg("user"), F.hll_union_agg, F.hll_sketch_estimate)}).collect()
    windows = {}
    for key, t, user in rows:
        for k in range(1, 7):
            windows.setdefault((key, (t // 10 + k) * 10), []).append((t, user))
    assert {(r["key"], r["window_end_ms"]): (r["n"], r["last"]) for r in found} == {
        w: (len(own), max(t for t, _ in own)) for w, own in windows.items()}
    for r in found:
        users = len({u for _, u in windows[r["key"], r["window_end_ms"]]})
        assert abs(r["users"] - users) <= max(2, 0.08 * users)


def test_sliding_counts_with_threshold(spark):
    rnd = random.Random(11)
    rows = []
    for _ in range(2000):
        t = rnd.randrange(-50_000, 500_000)                     # negative times too
        threshold = None if rnd.random() < 0.3 else t + rnd.randrange(-100_000, 100_000)
        rows.append(("hot" if rnd.random() < 1 / 3 else f"k{rnd.randrange(20)}", t, threshold))
    df = spark.createDataFrame(rows, "key STRING, t BIGINT, thr BIGINT")
    size, slide = 60_000, 5_000
    expected = Counter()
    for key, t, thr in rows:
        first_end = (t // slide + 1) * slide
        for k in range(size // slide):
            end = first_end + k * slide
            if thr is None or end > thr:
                expected[(end, key)] += 1
    for pane_first in (True, False):
        got = {(r["window_end_ms"], r["key"]): r["cnt"]
               for r in sliding_counts(df, ["key"], "t", size, slide, "thr", pane_first=pane_first).collect()}
        assert got == dict(expected)


def test_sliding_ranking_from_change_points(spark):
    from trendlens.operators.ranking import top_n
    from trendlens.operators.sliding_ranking import sliding_top_n

    rnd = random.Random(12)
    rows = []
    for _ in range(4000):
        t = rnd.choice([rnd.randrange(-90_000, 900_000), rnd.randrange(20_000)])
        rows.append((f"k{min(int(rnd.expovariate(0.1)), 60)}", t, None if rnd.random() < 0.5 else t + rnd.randrange(-90_000, 90_000)))
    df = spark.createDataFrame(rows, "key STRING, t BIGINT, thr BIGINT")
    for size, threshold in ((60_000, "thr"), (60_000, None), (5_000, "thr")):
        wanted = top_n(sliding_counts(df, ["key"], "t", size, 5_000, threshold), "window_end_ms", "key", 3)
        found = sliding_top_n(df, "key", "t", size, 5_000, 3, threshold)
        assert found.columns == wanted.columns and Counter(found.collect()) == Counter(wanted.collect())


def test_sessions_match_brute_force(spark):
    from pyspark.sql import functions as F

    from trendlens.operators.sessions import sessions

    rnd = random.Random(5)
    rows = []
    for seq in range(3000):
        key = "hot" if rnd.random() < 1 / 3 else f"k{rnd.randrange(30)}"
        t = rnd.randrange(0, 20_000)
        rows.append((key, t, seq))
    rows += [("edge", 0, 9000), ("edge", 15, 9001), ("edge", 31, 9002), ("edge", 31, 9003)]  # 15 apart merge, 16 split
    df = spark.createDataFrame(rows, "key STRING, t BIGINT, seq BIGINT")
    got = Counter((r["key"], r["session_start_t"], r["session_last_t"], r["n"])
                  for r in sessions(df, "key", "t", 15, {"n": F.count(F.lit(1))}, tie_breaker="seq",
                                    rows_per_block=300).collect())
    expected = Counter()
    for key in {k for k, _, _ in rows}:
        times = sorted(t for k, t, _ in rows if k == key)
        start = last = times[0]
        count = 1
        for t in times[1:]:
            if t - last <= 15:
                last, count = t, count + 1
            else:
                expected[(key, start, last, count)] += 1
                start = last = t
                count = 1
        expected[(key, start, last, count)] += 1
    assert got == expected
