"""Damaged pages, state folders and rule tables, on rows made up for the tests."""

from airgrid import jobs
from airgrid.functions import html
from airgrid.operators import labels


def test_deeply_unclosed_tags_parse():
    root = html.parse("<div>" * 20_000 + "<p>" * 20_000 + "<b class='x'>end</b>")
    found = [el for el in root.iter() if html.matches_path(el, [(html.tag("div"), "descendant"), (html.tag("b", "x"), "descendant")])]
    assert [el.text() for el in found] == ["end"]


def test_state_folders_do_not_collide(spark):
    folders = {jobs.state_root(spark, d, "job") for d in ("/a/b", "/a_b", "/a/b/", "a/b", "/a_2f_b")}
    assert len(folders) == 4


def test_large_rule_tables_work(spark):
    rules = spark.range(120_000).selectExpr(
        "cast(id as int) priority", "concat('g', id % 50) genre", "concat('l', id) label", "cast(null as string) keyword"
    )
    rows = spark.createDataFrame([("g1", "l1, l2, l119951")], "genre string, subgenre string")
    assert labels.keep_allowed_labels(rows, rules).first()["kept"].replace(" ", "") == "l1,l119951"


def test_absent_title_cache_is_empty(spark, out_dir):
    assert jobs.dedupe_title_cache(spark, out_dir).count() == 0
