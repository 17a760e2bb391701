"""Pages picked up as they land give the same clean slots as the batch build over all pages."""

import os

from airgrid import jobs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_all_landed_files_are_one_batch(spark, tmp_path):
    """Each batch rebuilds the dates that it touches, so a backlog of files must not give a batch each."""
    line = '<tr class="point"><td>05:00:00</td><td>가나다</td><td>영화</td></tr>'  # made up for the test
    pages = spark.range(1, 7).selectExpr(
        "id AS page_id", "concat('c', id % 4) AS channel", "date'2026-01-05' AS broadcast_date",
        "timestamp'2026-01-05 01:00:00' AS fetched_at", f"'<table>{line}</table>' AS html",
    )
    pages.repartition(3).write.parquet(str(tmp_path / "schedule_pages.parquet"))
    got = jobs.stream_schedule_pages(spark, str(tmp_path))
    commits = os.path.join(jobs.state_root(spark, str(tmp_path), "page_stream"), "_stream_checkpoint", "commits")
    assert [name for name in os.listdir(commits) if name.isdigit()] == ["0"]
    assert sorted((r.page_id, r.channel, r.title) for r in got.collect()) == [
        (3, "c3", "가나다"), (4, "c0", "가나다"), (5, "c1", "가나다"), (6, "c2", "가나다"),
    ]
