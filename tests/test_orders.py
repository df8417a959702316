"""Order events, what leads to them and their deadlines, on small made-up logs."""

import datetime as dt
import os

import pytest

from support import assert_same_rows, data_dir, duck_rows, spark_rows
from tables import behavior_rows, numbered, write_tables
from trendlens.plans import behavior_studies, order_sql, orders, page_paths
from trendlens.sources.tables import ORDER_LOG
from trendlens.streaming import deadlines, jobs, stream_sql

FAR = 2 ** 63 - 1


def order_rows(lines, first_seq=1, minutes=0):
    """Made-up order messages, one received each minute."""
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)
    return [(first_seq + i, start + dt.timedelta(minutes=i), line) for i, line in enumerate(lines)]


def test_lines_with_and_without_deadline(spark, scratch_dir):
    lines = ["1,2,3,create,100,200", "1,2,3,pay,100,", "1,2,3,, +100 , \t", "1,2,3,pay,100", "1,2,3,pay,100,x",
             "1,2,3,pay,100,7,extra", f"{FAR + 1},2,3,pay,1,", None, ""]
    write_tables(spark, scratch_dir, order_log=order_rows(lines))
    parsed = orders.parse_order_event(spark, scratch_dir).select("seq", "event", "ts_s", "due_s")
    assert sorted(map(tuple, parsed.collect())) == [
        (1, "create", 100, 200), (2, "pay", 100, None), (3, "", 100, None), (6, "pay", 100, 7)]
    assert {r.seq for r in orders.order_rejects(spark, scratch_dir).collect()} == {4, 5, 7, 8, 9}


def test_last_view_within_a_day(spark, scratch_dir):
    day = 86_400
    views = ["1,7,1,pv,0", "1,7,1,pv,0", f"1,7,1,pv,{day - 5}", f"1,7,1,cart,{day}", f"2,7,1,pv,{day}", "3,7,1,pv,-1",
             f"4,7,1,pv,{-FAR - 1}"]
    asked = [f"10,1,7,create,{day - 6},", f"11,1,7,create,{day},", f"11,2,7,create,{day},", f"12,1,7,create,{2 * day - 5},",
             f"13,1,7,create,{2 * day - 4},", "14,3,7,create,0,", f"15,4,7,create,{FAR},", f"16,4,7,create,{-FAR - 1},",
             "17,1,7,CREATE,5,"]
    write_tables(spark, scratch_dir, behavior_log=behavior_rows(views), order_log=order_rows(asked))
    found = orders.order_last_view(spark, scratch_dir).select("order_id", "view_msg_id", "delay_s")
    assert sorted(map(tuple, found.collect())) == [
        (10, 1, day - 6), (11, 3, 5), (12, 3, day), (13, None, None), (14, 6, 1), (15, None, None), (16, 7, 0)]


def test_visits_end_with_a_pause(spark, scratch_dir):
    views = ["1,7,1,cart,0", "1,7,1,pv,10", "1,8,1,pv,20", "1,8,1,cart,20", "1,7,1,pv,1820", "1,7,1,pv,3621",
             f"1,7,1,pv,{FAR}", f"1,7,1,pv,{-FAR - 1}"]
    bought = ["50,1,8,create,30,100", "50,1,8,create,30,100", "51,1,9,create,40,100", "52,1,7,create,3621,4000",
              "50,9,9,pay,100,", "52,1,7,pay,4001,"]
    write_tables(spark, scratch_dir, behavior_log=behavior_rows(views), order_log=order_rows(bought))
    assert sorted(map(tuple, orders.visit_funnel(spark, scratch_dir).collect())) == [
        (1, -FAR - 1, -FAR - 1, 1, 0, 0, 0), (1, 0, 1820, 2, 1, 1, 1), (1, 3621, 3621, 1, 0, 1, 0), (1, FAR, FAR, 1, 0, 0, 0)]


def test_related_items_of_a_busy_user(spark, scratch_dir, monkeypatch):
    """One user who viewed most items within the hour is paired in several parts, with unchanged results."""
    monkeypatch.setattr(behavior_studies, "PAIRED_ITEMS", 7)
    views = [f"1,{i},1,pv,{i}" for i in range(60)]
    views += [f"{2 + i % 9},{i * i % 70},1,pv,{i * 97 % 9000}" for i in range(300)]
    write_tables(spark, scratch_dir, behavior_log=behavior_rows(views))
    assert_same_rows(spark_rows(behavior_studies.also_viewed(spark, scratch_dir)),
                     duck_rows(order_sql.ALSO_VIEWED_SQL, scratch_dir))


def test_steps_between_pages(spark, scratch_dir):
    """Steps of at most half an hour, also where two requests lie on both sides of a full half hour."""
    log = [("a", "10:29:59", "/x"), ("a", "10:30:00", "/y"), ("b", "10:00:00", "/x"), ("a", "11:00:00", "/x"),
           ("a", "11:30:01", "/y"), ("b", "10:00:00", "/x"), ("b", "10:00:01", "/z")]
    lines = [f"192.0.2.1 {user} - 04/03/2024:{time} +0000 GET {url}" for user, time, url in log]
    write_tables(spark, scratch_dir, access_log=numbered(lines))
    assert sorted(map(tuple, page_paths.page_paths(spark, scratch_dir).collect())) == [
        ("/x", "/x", 1, 1 / 3, 1), ("/x", "/y", 1, 1 / 3, 2), ("/x", "/z", 1, 1 / 3, 3), ("/y", "/x", 1, 1.0, 1)]


@pytest.mark.parametrize("write", ["write_meta", None])
def test_deadlines_survive_a_stop(spark, scratch_dir, monkeypatch, write):
    """Alerts are the same when the job fails just before it completes its second batch, and repeats that batch."""
    hours = [["1,1,1,create,100,500", "2,1,1,create,100,500", "3,1,1,pay,90,", "4,1,1,create,100,300", "4,1,1,create,310,"],
             ["2,1,1,cancel,500,", "1,1,1,create,100,500", "4,1,1,create,100,300", "3,1,1,create,100,600", "5,1,1,pay,550,"],
             ["1,1,1,pay,501,", "5,1,1,create,100,549", "6,1,1,create,100,700", "7,1,1,create,100,9000", "8,1,1,pay,900,"]]
    run = jobs.StreamRun(os.path.join(scratch_dir, "job"))

    def arrive(number):
        rows = spark.createDataFrame(order_rows(hours[number], 10 * number, 60 * number), ORDER_LOG)
        rows.coalesce(1).write.mode("append").parquet(run.source)

    def drain():
        return jobs.run_order_deadlines(spark, jobs.stream_table(spark, run.source, "order_log", files_per_batch=None), run)

    arrive(0)
    drain()
    arrive(1)
    if write:
        with monkeypatch.context() as failing:
            failing.setattr(deadlines, write, lambda *_: 1 / 0)
            with pytest.raises(Exception):
                drain()
    drain()
    arrive(2)
    found = drain()
    assert sorted(map(tuple, found.alerts(spark).collect())) == [(0, 4, 300), (1, 1, 500), (2, 6, 700)]
    late = found.late_orders(spark).select("batch_id", "order_id", "due_s")
    assert sorted(map(tuple, late.collect())) == [(1, 4, 300), (2, 5, 549)]


def test_unpaid_orders_match_brute_force(spark, scratch_dir):
    """The first hours of the order topic, one micro-batch each."""
    log = spark.read.parquet(os.path.join(data_dir("sf0.001"), "order_log.parquet"))
    log.where("recv_ts < '2024-03-04 08:00:00'").write.parquet(os.path.join(scratch_dir, "order_log.parquet"))
    got = spark_rows(jobs.order_timeouts(spark, scratch_dir))
    assert got
    assert_same_rows(got, duck_rows(stream_sql.ORDER_TIMEOUTS_SQL, scratch_dir))
