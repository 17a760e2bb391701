"""Parsers of landed content: schedule pages, listing files, search pages and model replies.

Every page, file and reply below is made up for the test.
"""

import datetime as dt

import pandas as pd
import pyarrow as pa

from airgrid.operators import completion
from airgrid.sources import listings, search

D = dt.date(2026, 1, 5)
T1, T2 = dt.datetime(2026, 1, 5, 1), dt.datetime(2026, 1, 5, 2)
PAGES = "page_id bigint, channel string, broadcast_date date, fetched_at timestamp, html string"

PAGE = """<html><script>var x = '<tr class="point"><td>01:00:00</td><td>fake</td><td>g</td></tr>';</script>
<!-- <tr class="point"><td>02:00:00</td><td>hidden</td><td>g</td></tr> -->
<table>
<tr class="head"><td>time</td><td>title</td><td>genre</td></tr>
<tr class="point odd"><td> 05:00:00 </td><td><span>HD</span>
뉴스 &amp; 날씨</td><td>뉴스/정보</td></tr>
<tr class="point"><td>06:00:00</td><td>two cells</td></tr>
<tr class="x point"><td>07:30:00</td><td>드라마 1회</td><td> 드라마 </td></tr>
<tr class="point"><td>08:00:00</td><td>cut off"""


FILES = "file_name string, written_at timestamp, content string"
HEADER = "program_id,channel,airtime,title,episode,genre,subgenre,runtime,description,thumbnail,age_rating,cast"


def test_read_listings_quoting_and_bad_records(spark):
    content = (
        "﻿" + HEADER + "\n"
        '1,A[1],05:00:00,"a, b",1회,드라마,"로맨스, 코미디",60,"say ""hi""",,15세 이상,x\n'
        '2,A[1],06:00:00,t,,예능,,30,"two\nlines",,,\n'
        "3,A[1],07:00:00,too,few\n"
        "x4,A[1],08:00:00,t,,예능,,30,d,,,\n"
        '5,A[1],09:00:00,"open\n'
    )
    files = spark.createDataFrame([("daily/2026-01-04_list.csv", T1, content)], FILES)
    got = {r.line_no: r for r in listings.read_listings(files).collect()}
    assert sorted(got) == [1, 2]
    assert got[1].title == "a, b" and got[1].subgenre == "로맨스, 코미디" and got[1].description == 'say "hi"'
    assert got[1].program_id == 1 and got[1].runtime == 60 and got[1].thumbnail == ""
    assert got[2].description == "two\nlines" and got[2].episode == ""


def test_read_listings_ten_column_layout(spark):
    header = "channel,airtime,title,genre,subgenre,runtime,description,thumbnail,age_rating,cast"
    content = header + "\nB[2],05:00:00,t,예능,,45,d,,,\n"
    files = spark.createDataFrame([("channel/B_program_list_2026-01-04.csv", T1, content)], FILES)
    (row,) = listings.read_listings(files).collect()
    assert row.program_id is None and row.episode is None and row.runtime == 45


SEARCH = "query string, kind string, fetched_at timestamp, html string"

INFO = """<div class="sub_title"><span> 드라마 </span><span>x</span></div>
<div id="main_pack"><div class="a _broadcast_button_scroller"><div class="cm_content_wrap _broadcast_normal_total">
<div><div class="detail_info"><a href="#"><img src="http://img/p.jpg"></a></div></div></div></div></div>"""

CAST = """<div id="main_pack"><div class="cm_content_wrap _broadcast_normal_total"><ul>
<li><div><div><strong><a>{}</a></strong></div></div></li>{}</ul></div></div>"""


def test_search_card_reads_hint_and_thumbnail(spark):
    rows = [("t 정보", "info", T1, INFO), ("u 정보", "info", T1, None)]
    got = {r.query: (r.hint, r.thumbnail) for r in search.extract_search_card(spark.createDataFrame(rows, SEARCH)).collect()}
    assert got == {"t 정보": ("드라마", "http://img/p.jpg"), "u 정보": ("", "")}


def test_search_cast_uses_the_backup_list_and_keeps_five(spark):
    more = "".join(f"<li><div><div><strong><a> 이름{i} </a></strong></div></div></li>" for i in range(6))
    rows = [("t 출연진", "cast", T1, CAST.format("첫째", more))]
    (row,) = search.extract_search_cast(spark.createDataFrame(rows, SEARCH)).collect()
    assert row.cast == "첫째, 이름0, 이름1, 이름2, 이름3"


REPLIES = "subject string, kind string, fetched_at timestamp, reply string"
SIX = "title string, genre string, subgenre string, description string, thumbnail string, age_rating string, cast string"


def test_fill_reply_last_labelled_value_wins(spark):
    reply = "설명: a\n  설명: b\n설명:\n**장르: 예능**\n서브장르: 토크\n잡담\n출연진:  가, 나 "
    replies = spark.createDataFrame([("t", "fill", T1, "old reply"), ("t", "fill", T2, reply)], REPLIES)
    rows = spark.createDataFrame([("t", "드라마", None, "", "th", "15세 이상", None)], SIX)
    (r,) = completion.apply_fill_replies(rows, replies).collect()
    assert (r.genre, r.subgenre, r.description, r.thumbnail, r.age_rating, r.cast) == (
        "드라마", "토크", "b", "th", "15세 이상", "가, 나"
    )
    assert r.answered


def test_fill_reply_missing_keeps_starting_values(spark):
    replies = spark.createDataFrame([("other", "fill", T1, "설명: x")], REPLIES)
    rows = spark.createDataFrame([("t", "예능", "", None, "th", "7세 이상", "가")], SIX)
    (r,) = completion.apply_fill_replies(rows, replies).collect()
    assert (r.subgenre, r.description, r.cast) == ("정보 없음", "정보 없음", "가")
    assert not r.answered


def test_translations_are_tidied_and_pending_without_a_reply(spark):
    replies = spark.createDataFrame(
        [("Kim A, Lee B", "translate", T1, "가 ,나,  다,"), ("Park C", "translate", T1, "  ")], REPLIES
    )
    casts = spark.createDataFrame([("Kim A, Lee B",), ("Park C",), ("Choi D",)], "cast string")
    got = {r.cast: (r.translated, r.pending) for r in completion.apply_translations(casts, replies).collect()}
    assert got == {
        "Kim A, Lee B": ("가, 나, 다", False),
        "Park C": ("Park C", False),
        "Choi D": ("Choi D", True),
    }


def test_records_are_passed_on_file_by_file():
    """The records of a batch of files, held together, would fill a worker's memory."""
    files = pd.DataFrame({"file_name": ["a", "b"], "written_at": [None, None], "content": ["x,y\n1,2\n3,4", "x\n5"]})
    parts = list(listings._records(iter([files])))
    assert [list(part["fields"]) for part in parts] == [[["1", "2"], ["3", "4"]], [["5"]]]


def test_files_become_python_texts_one_at_a_time(monkeypatch):
    """A batch holds as many files as fit 64 MB; as Python texts they would take several times that."""
    sizes = []

    def counted(files, split=listings._records):
        return split(sizes.append(len(part)) or part for part in files)

    monkeypatch.setattr(listings, "_records", counted)
    batch = pa.record_batch({"file_name": ["a", "b"], "written_at": pa.array([T1, None]), "content": ["x,y\n1,2\n3,4", "x\n5"]})
    rows = [row for part in listings._records_by_file(iter([batch])) for row in part.to_pylist()]
    assert sizes == [1, 1]
    assert [(r["file_name"], r["written_at"], r["line_no"], r["fields"]) for r in rows] == [
        ("a", T1, 1, ["1", "2"]), ("a", T1, 2, ["3", "4"]), ("b", None, 1, ["5"]),
    ]
