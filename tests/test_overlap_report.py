"""The feed-quality report on rows made up for the test."""

import datetime as dt

from airgrid.operators import schedule


def test_zero_runtimes_and_midnights_are_counted(spark):
    day = dt.date(2026, 1, 5)
    times = ["23:00:00", "23:00:00", "01:00:00", "00:30:00"]
    rows = [("a", day, i, t, f"t{i}", "g") for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "channel string, broadcast_date date, seq bigint, airtime string, raw_title string, genre string")
    got = schedule.slot_overlap_report(schedule.derive_runtime(df)).collect()
    assert [tuple(r) for r in got] == [("a", day, 4, 1, 0, 2)]
