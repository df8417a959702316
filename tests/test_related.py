"""Strongest links between items, on made-up visits of busy users."""

import random

from trendlens.operators import related
from trendlens.session import prepare


def test_busy_users_are_not_paired_in_full(spark):
    """Links equal those of all pairs, but few of the pairs that busy users link are counted."""
    prepare(spark)
    rng = random.Random(5)
    met = {(user, 0, item) for user in (1, 2, 3) for item in range(300)}
    met |= {(user, hour, rng.choice((rng.randrange(300), rng.randrange(9) * 31)))
            for user in range(10, 60) for hour in range(3) for _ in range(3)}
    visits, users = {}, {}
    for user, hour, item in met:
        visits.setdefault((user, hour), []).append(item)
    for (user, _), items in visits.items():
        for pair in ((a, b) for a in items for b in items if a != b):
            users.setdefault(pair, set()).add(user)
    want = []
    for item in range(300):
        ranked = sorted((-len(users[item, other]), other) for other in range(300) if (item, other) in users)[:5]
        want += [(item, other, -n, i + 1) for i, (n, other) in enumerate(ranked)]
    rows = spark.createDataFrame(sorted(met), "user_id long, hour long, item_id long")
    assert sorted(map(tuple, related.strongest_links(rows, 5).collect())) == sorted(want)
    assert related.candidates(rows, 5)[1].count() < len(users) / 2 / 4


def test_short_visits_are_not_compared_with_all_candidates(spark):
    """A popular item has many candidates; its short visits are looked through instead, also those that come twice."""
    prepare(spark)
    met = [(user, 0, item) for user in range(200) for item in (0, 1 + user)] + [(user, 1, 0) for user in range(200)]
    met += [(user, hour, item) for user in range(200, 230) for hour in (0, 1) for item in (0, 1 + user % 7)]
    rows = spark.createDataFrame(met, "user_id long, hour long, item_id long")
    links = related.strongest_links(rows, 5)
    users = {item: 1 + sum(1 + user % 7 == item for user in range(200, 230)) for item in range(1, 201)}
    first = sorted(users, key=lambda item: (-users[item], item))[:5]
    assert sorted(map(tuple, links.collect())) == sorted(
        [(0, item, users[item], i + 1) for i, item in enumerate(first)] + [(item, 0, n, 1) for item, n in users.items()])
    assert "LeftSemi" in links._jdf.queryExecution().optimizedPlan().toString()
