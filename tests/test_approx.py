"""Approximate top-N: every answer must satisfy the error bound against exact counts."""

from collections import defaultdict

import pytest

from support import data_dir
from trendlens.plans import hot_items, hot_pages


def check_bounds(approx_rows, exact_rows, key_index, n, divisor):
    exact = defaultdict(dict)
    for end, key, cnt in exact_rows:
        exact[end][key] = cnt
    returned = defaultdict(dict)
    for end, key, est, row_num in approx_rows:
        returned[end][key] = (est, row_num)
    for end, counts in exact.items():
        total_views = sum(counts.values())
        e = total_views / divisor
        ranked = sorted(counts.values(), reverse=True)
        c_n = ranked[n - 1] if len(ranked) >= n else 0
        got = returned.get(end, {})
        assert len(got) <= n
        for key, (est, _) in got.items():
            c = counts.get(key, 0)
            assert c <= est <= c + e, (end, key, c, est, e)
            assert c >= c_n - e
        for key, c in counts.items():
            if c > c_n + e:
                assert key in got, (end, key, c, c_n, e)
        order = sorted(got.items(), key=lambda kv: (-kv[1][0], kv[0]))
        assert [r for _, (_, r) in order] == list(range(1, len(order) + 1))
    assert set(returned) <= set(exact)


@pytest.mark.parametrize("divisor", [1000, 25])
def test_hot_items_approx_bounds(spark, divisor):
    folder = data_dir("sf0.01")
    approx = [tuple(r) for r in hot_items.hot_items_approx(spark, folder, divisor=divisor).collect()]
    exact = [tuple(r) for r in hot_items.item_window_counts(spark, folder).collect()]
    check_bounds(approx, exact, 1, 5, divisor)


@pytest.mark.parametrize("divisor", [1000, 10])
def test_hot_pages_approx_bounds(spark, divisor):
    folder = data_dir("sf0.01")
    approx = [tuple(r) for r in hot_pages.hot_pages_approx(spark, folder, divisor=divisor).collect()]
    exact = [tuple(r) for r in hot_pages.page_window_counts(spark, folder).collect()]
    check_bounds(approx, exact, 1, 3, divisor)
