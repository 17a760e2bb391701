"""Optional behaviour of label checks and fill replies, on rows made up for the tests."""

from airgrid.operators import completion, labels


def test_labels_can_be_checked_one_by_one(spark):
    rules = spark.createDataFrame(
        [(1, "드라마", "로맨스", None), (2, "드라마", "스릴러", None), (3, "예능", "토크쇼", None)],
        "priority int, genre string, label string, keyword string",
    )
    rows = spark.createDataFrame(
        [("드라마", "로맨스, 스릴러, 토크쇼"), ("영화", "토크쇼, 액션"), ("드라마", None)], "genre string, subgenre string"
    )

    def got(check, **options):
        return [r.subgenre for r in check(rows, rules, **options).select("subgenre").collect()]

    assert got(labels.drop_conflicting_labels)[0] == ""
    assert got(labels.drop_conflicting_labels, per_label=True) == ["로맨스, 스릴러", "토크쇼, 액션", None]
    assert got(labels.drop_forbidden_labels)[1] == "토크쇼, 액션"
    assert got(labels.drop_forbidden_labels, per_label=True) == ["로맨스, 스릴러, 토크쇼", "액션", None]


def test_replies_can_fill_only_missing_fields(spark):
    rows = spark.createDataFrame(
        [("가", "드라마", "", None, "", "", "")],
        "title string, genre string, subgenre string, description string, thumbnail string, age_rating string, cast string",
    )
    replies = spark.createDataFrame(
        [("가", "fill", "장르: 예능\n설명: 새 설명", None)], "subject string, kind string, reply string, fetched_at timestamp"
    )
    assert completion.apply_fill_replies(rows, replies).first()["genre"] == "예능"
    kept = completion.apply_fill_replies(rows, replies, only_missing=True).first()
    assert (kept["genre"], kept["description"]) == ("드라마", "새 설명")
