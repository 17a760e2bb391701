"""Reports on what was broadcast, on small invented rows."""

import datetime as dt

import pytest

from airgrid.operators import broadcasts, labels, retries
from airgrid.sources.tables import empty_table

D, T = dt.date(2026, 1, 5), dt.datetime(2026, 1, 5, 12)


@pytest.fixture(scope="module")
def timeline(spark):
    rows = [
        ("A[1]", 0, "23:30:00", "달빛 07회 1부", "07회"), ("A[1]", 1, "00:30:00", "달빛 7회 2부", "7회"),
        ("A[1]", 2, "00:30:00", "달빛 8회", "8회"), ("B[2]", 0, "22:00:00", "달빛 7회 01부", "7회"), ("B[2]", 1, "23:00:00", None, ""),
    ]
    schema = "channel string, broadcast_date date, seq bigint, airtime string, raw_title string, title string, episode string, genre string"
    return broadcasts.broadcast_timeline(spark.createDataFrame([(c, D, n, t, raw, "달빛", e, None) for c, n, t, raw, e in rows], schema))


def test_slots_after_midnight_fall_on_the_next_day(timeline):
    got = {(r.channel, r.seq): (r.starts_at, r.ends_at) for r in timeline.collect()}
    assert got["A[1]", 0] == (dt.datetime(2026, 1, 5, 23, 30), dt.datetime(2026, 1, 6, 0, 30))
    assert got["A[1]", 1] == (dt.datetime(2026, 1, 6, 0, 30),) * 2
    assert got["A[1]", 2] == (dt.datetime(2026, 1, 6, 0, 30), dt.datetime(2026, 1, 6, 1, 30))


def test_showings_are_numbered_over_channels(timeline):
    got = {(r.channel, r.seq): (r.part, r.showing, r.first_at.hour) for r in broadcasts.episode_showings(timeline).collect()}
    assert got == {("B[2]", 0): ("01부", 1, 22), ("A[1]", 0): ("1부", 2, 22), ("A[1]", 1): ("2부", 1, 0), ("A[1]", 2): ("", 1, 0)}


def test_retries_end_with_a_usable_response(spark):
    later = T + dt.timedelta(hours=1)

    def table(name, rows):
        return spark.createDataFrame(rows, empty_table(spark, name).schema)

    got = retries.retry_requests(
        table("catalog_search", [("a", "tv", T, None), ("a", "tv", later, "{"), ("b", "tv", T, None), ("b", "tv", later, '{"results": []}')]),
        table("catalog_items", [("tv", 5, "detail", T, None), ("tv", 5, "other", T, None)]),
        table("search_pages", [("a 정보", "info", T, " \n"), ("c 정보", "info", T, "<p>")]),
        table("llm_replies", [("a", "fill", T, ""), ("a", "fill", later, None), ("a", "translate", T, "가")]),
    )
    assert {tuple(r) for r in got.collect()} == {
        ("catalog_search", "tv", "a", 2, later), ("detail", "tv", "5", 1, T), ("info", None, "a 정보", 1, T), ("fill", None, "a", 2, later),
    }


def test_labels_are_judged_one_by_one(spark):
    rules = spark.createDataFrame(
        [(1, "드라마", "로맨스", None), (2, "드라마", "판타지", None), (3, "예능", "여행", None)],
        "priority int, genre string, label string, keyword string",
    )
    rows = spark.createDataFrame([
        ("드라마", "로맨스, 여행,판타지"), ("영화", "여행, 코미디, 스릴러, 범죄 스릴러_수사극"), ("예능", "로맨스,여행,,기타"), (None, "여행"), ("드라마", None),
    ], "genre string, subgenre string")
    got = {(r.genre, r.subgenre): (r.relabelled, r.removed) for r in labels.relabel_cache(rows, rules).collect()}
    assert list(got.values()) == [
        ("로맨스, 판타지", ["여행"]), ("코미디, 스릴러", ["여행", "범죄 스릴러_수사극"]), ("여행, 기타", ["로맨스"]), ("여행", []), ("", []),
    ]
