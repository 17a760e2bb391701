"""Schedule operators: contract examples, odd rows, and plain-Python versions over the test tables."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from airgrid.functions import text
from airgrid.operators import cache, requests, schedule
from airgrid.sources.tables import read_table

D = dt.date(2026, 1, 5)
SLOT = "channel string, broadcast_date date, seq bigint, airtime string, raw_title string, genre string"


def _slots(spark, rows):
    return spark.createDataFrame(rows, SLOT)


def test_merge_adjacent_example(spark):
    rows = [("c", D, 0, "10:00:00", "A", "a"), ("c", D, 1, "10:00:00", "B", "b"),
            ("c", D, 2, "10:00:00", "C", "c"), ("c", D, 3, "10:30:00", "D", "d")]
    out = schedule.merge_adjacent_slots(schedule.derive_runtime(_slots(spark, rows)))
    got = sorted((r.raw_title, r.genre, r.runtime) for r in out.collect())
    assert got == [("A", "ab", 0), ("C", "c", 30), ("D", "d", 60)]


def test_merge_adjacent_four_and_nulls(spark):
    rows = [("c", D, i, "09:00:00", f"T{i}", None if i == 1 else f"g{i}") for i in range(4)]
    out = schedule.merge_adjacent_slots(schedule.derive_runtime(_slots(spark, rows)))
    got = sorted((r.seq, r.genre, r.runtime) for r in out.collect())
    assert got == [(0, "g0", 0), (2, "g2g3", 0)]


def test_runtime_midnight_and_last(spark):
    rows = [("c", D, 0, "23:30:00", "A", "x"), ("c", D, 1, "00:10:30", "B", "x"), ("c", D, 2, "00:10:30", "C", "x"),
            ("d", D, 0, "5:3:0", "Z", "x")]
    out = {(r.channel, r.seq): r.runtime for r in schedule.derive_runtime(_slots(spark, rows)).collect()}
    assert out == {("c", 0): 40, ("c", 1): 0, ("c", 2): 60, ("d", 0): 60}


def test_quarantine_and_off_air(spark):
    rows = [("c", D, 0, "24:00:00", "A", "x"), ("c", D, 1, "10:00:00", "B", "x"),
            ("d", D, 0, " 06:00:00 ", " 방송시간이 아닙니다 ", "x"), ("d", D, 1, "7:5", "B", "x"),
            ("e", D, 0, "06:00:00", "방송 시간이 아닙니다", "x"), ("e", D, 1, "07:00:00", None, "연예/오락 "),
            ("e", D, 2, "08:00:00", "방송시간이 아닙니다!", "만화")]
    q = {(r.channel): (r.n_slots, r.n_bad, r.rejected, r.reason) for r in schedule.quarantine_channel_days(_slots(spark, rows)).collect()}
    assert q == {"c": (2, 1, True, "bad_airtime"), "d": (2, 1, True, "bad_airtime"), "e": (3, 0, False, None)}
    accepted = schedule.accepted_rows(schedule.flag_channel_days(_slots(spark, rows)))
    kept = schedule.map_genre(schedule.drop_off_air(accepted)).collect()
    assert sorted((r.seq, r.raw_title, r.genre) for r in kept) == [(1, None, "예능"), (2, "방송시간이 아닙니다!", "애니")]


def test_ingest_latest_landing(spark):
    schema = SLOT + ", landed_at timestamp"
    t1, t2 = dt.datetime(2026, 1, 4, 1), dt.datetime(2026, 1, 6, 1)
    rows = [("c", D, 0, "06:00:00", "A", "g", t1), ("c", D, 1, "07:00:00", "B", "g", t1),
            ("c", D, 0, "06:00:00", "A2", "g", t2), ("c", D, 0, "06:00:00", "A2", "g", t2),
            ("c", D, 0, "06:00:00", " A2", "g", t2), ("d", D, 0, "06:00:00", "X", "g", None)]
    out = schedule.ingest_slot_feed(spark.createDataFrame(rows, schema)).collect()
    assert sorted(r.raw_title for r in out) == [" A2", "A2"]
    rep = schedule.ingest_report(spark.createDataFrame(rows, schema)).first()
    assert (rep.rows_read, rep.earlier_landing_rows, rep.repeated_rows, rep.rows_kept) == (6, 3, 1, 2)


def _py_ingest(rows):
    latest = defaultdict(lambda: None)
    for r in rows:
        if r["landed_at"] is not None:
            k = (r["channel"], r["broadcast_date"])
            latest[k] = max(latest[k], r["landed_at"]) if latest[k] else r["landed_at"]
    kept = {tuple(r) for r in rows if r["landed_at"] is not None and r["landed_at"] == latest[(r["channel"], r["broadcast_date"])]}
    return kept


def test_ingest_matches_python_on_odd(spark, data_root):
    feed = read_table(spark, f"{data_root}/odd", "slot_feed")
    rows = feed.collect()
    got = {tuple(r) for r in schedule.ingest_slot_feed(feed).collect()}
    assert got == _py_ingest(rows)
    assert schedule.ingest_slot_feed(feed).count() == len(got)


def _py_runtime(rows):
    """Runtime per (channel, date, seq) by walking each channel-day in page order."""
    days = defaultdict(list)
    for r in rows:
        days[(r["channel"], r["broadcast_date"])].append(r)
    out = {}
    for k, rs in days.items():
        rs.sort(key=lambda r: (r["seq"], r["airtime"], r["raw_title"] or ""))
        secs = [sum(int(x) * m for x, m in zip(r["airtime"].strip().split(":"), (3600, 60, 1))) for r in rs]
        for i, r in enumerate(rs):
            if i + 1 < len(rs):
                d = secs[i + 1] - secs[i]
                out[(k, r["seq"], r["raw_title"])] = (d + 86400 if d < 0 else d) // 60
            else:
                out[(k, r["seq"], r["raw_title"])] = 60
    return out


def test_runtime_matches_python_on_sf(spark, data_root):
    feed = schedule.ingest_slot_feed(read_table(spark, f"{data_root}/sf0.01", "slot_feed"))
    acc = schedule.map_genre(schedule.drop_off_air(schedule.accepted_rows(schedule.flag_channel_days(feed))))
    rows = acc.collect()
    want = _py_runtime(rows)
    got = {((r.channel, r.broadcast_date), r.seq, r.raw_title): r.runtime for r in schedule.derive_runtime(acc).collect()}
    assert got == want


def test_merge_repeated_titles(spark):
    schema = "channel string, broadcast_date date, seq bigint, airtime string, raw_title string, title string, episode string, genre string, runtime int"
    rows = [("c", D, 0, "06:00:00", "A1", "A", "", "g", 10), ("c", D, 1, "06:10:00", "A2", "A", "2회", "h", 20),
            ("c", D, 2, "06:30:00", "N", None, "", "g", 5), ("c", D, 3, "06:35:00", "N", None, "", "g", 5),
            ("c", D, 4, "06:40:00", "A3", "A", "", "g", 60)]
    out = sorted(schedule.merge_repeated_titles(spark.createDataFrame(rows, schema)).collect(), key=lambda r: r.seq)
    assert [(r.seq, r.title, r.genre, r.runtime, r.parts) for r in out] == [
        (0, "A", "g", 30, 2), (2, None, "g", 5, 1), (3, None, "g", 5, 1), (4, "A", "g", 60, 1)]


def test_combine_sources_feed_wins(spark):
    feed = _slots(spark, [("c", D, 0, "06:00:00", "F", "g"), ("c", D, 0, "06:00:00", "F", "g")])
    pages = spark.createDataFrame(
        [(1, "c", D, 0, "06:00:00", "P", "g"), (2, "d", D, 0, "06:00:00", "Q", "g")],
        "page_id bigint, " + SLOT,
    )
    got = sorted((r.source, r.channel, r.raw_title) for r in schedule.combine_slot_sources(feed, pages).collect())
    assert got == [("feed", "c", "F"), ("feed", "c", "F"), ("page", "d", "Q")]


def test_build_schedule_laws_on_odd(spark, data_root):
    feed = schedule.ingest_slot_feed(read_table(spark, f"{data_root}/odd", "slot_feed"))
    slots, rejected = schedule.build_schedule(feed)
    rows = slots.collect()
    keys = [(r.channel, r.broadcast_date, r.seq) for r in rows]
    repeated_in = {
        (r.channel, r.broadcast_date, r.seq)
        for r in feed.groupBy("channel", "broadcast_date", "seq").count().where("count > 1").collect()
    }
    seen = set()
    for k in keys:
        assert k not in seen or k in repeated_in, k
        seen.add(k)
    bad_days = {(r.channel, r.broadcast_date) for r in rejected.collect()}
    assert not bad_days & {(r.channel, r.broadcast_date) for r in rows}
    again = schedule.build_schedule(feed.repartition(5, "seq"))[0]

    def by_day(rs):
        return sorted((r.channel, str(r.broadcast_date), r.runtime) for r in rs)

    assert sorted(by_day(again.collect())) == sorted(by_day(rows))


FEED = SLOT + ", landed_at timestamp"


def test_ingest_collapses_a_hot_group_of_copies(spark):
    # A third of the feed is one repeated row of one channel-day; the other rows are spread out.
    t1, t2 = dt.datetime(2026, 1, 4, 20), dt.datetime(2026, 1, 5, 20)
    hot = [("hot[1]", D, 0, "06:00:00", "뉴스", "보도", t2)] * 3000
    spread = [(f"ch{i % 40}[{i % 40}]", D, i, "07:00:00", f"T{i}", "예능", t2) for i in range(6000)]
    older = [("hot[1]", D, 1, "06:30:00", "old", "보도", t1)] * 5
    feed = spark.createDataFrame(hot + spread + older, FEED).repartition(8)
    kept = schedule.ingest_slot_feed(feed)
    assert kept.count() == 1 + 6000
    assert kept.where("channel = 'hot[1]'").count() == 1
    # Copies are collapsed by a partial aggregate before the first shuffle.
    plan = kept._jdf.queryExecution().executedPlan().toString()
    first_shuffle = plan.rfind("Exchange hashpartitioning")
    below = plan[first_shuffle:]
    assert "HashAggregate" in below.split("RoundRobinPartitioning")[0]


def test_titles_are_listed_once_with_their_airings(spark):
    rows = [
        ("c", None, n, f"{n:02d}:00:00", title, genre)
        for n, (title, genre) in enumerate([("가나 1회", "드라마"), ("가나 1회", "드라마"), ("가나 2회", "드라마"), ("가나", None), (None, "영화")])
    ]
    feed = spark.createDataFrame(rows, SLOT)
    listed = schedule.listed_titles(feed)
    assert sorted((r.title, r.genre, r.airings) for r in listed.where("genre = '드라마'").collect()) == [("가나", "드라마", 1), ("가나", "드라마", 2)]
    nothing = spark.createDataFrame([], "title string")
    fast = cache.find_cache_misses(listed, nothing, F.col("airings"))
    plain = cache.find_cache_misses(schedule.clean_slots(feed), nothing)
    assert sorted(map(tuple, fast.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_titles_are_cleaned_after_airings_are_counted(spark):
    feed = spark.createDataFrame([], SLOT)
    misses = cache.find_cache_misses(schedule.listed_titles(feed), spark.createDataFrame([], "title string"), F.col("airings"))
    plan = misses._jdf.queryExecution().optimizedPlan().toString()
    # A test of the clean title, moved to the airings, would clean the title of each of them.
    assert not [line for line in plan.splitlines() if "Filter" in line and "regexp_replace" in line]


def test_lookup_requests_clean_each_title_once(spark):
    titles = spark.createDataFrame([("가나",), ("가나",)], "title string")
    searched = spark.createDataFrame([("가나", "tv")], "query string, content_type string")
    pages = spark.createDataFrame([("가나 정보", "info")], "query string, kind string")
    wanted = requests.build_lookup_requests(titles, searched, pages)
    assert sorted((r.kind, r.query) for r in wanted.collect()) == [("cast", "가나 출연진"), ("catalog_search", "가나")]
    plan = wanted._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(text.TITLE_TAGS[0]) == 1
