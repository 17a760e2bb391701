"""Keyword rules against a plain search, on invented rules and texts."""

import random

from pyspark.sql import functions as F

from airgrid.operators import labels
from airgrid.operators.keywords import keyword_index, with_first_rule

RULES = "scope string, keyword string, rule struct<priority:int,label:string>"
TEXTS = "id int, scope string, text string"


def found(spark, texts, rules):
    rows = with_first_rule(
        spark.createDataFrame(texts, TEXTS), F.col("scope"), F.col("text"), spark.createDataFrame(rules, RULES), "first"
    )
    return sorted((r.id, r.first and tuple(r.first)) for r in rows.select("id", F.col("first")).collect())


def plain(texts, rules):
    def first(scope, text):
        hits = [rule for s, word, rule in rules if s is not None and s == scope and word and text and word in text]
        return min(hits, default=None)

    return sorted((i, first(scope, text)) for i, scope, text in texts)


def test_first_rule_equals_a_plain_search(spark):
    rng = random.Random(5)

    def word(low, high):
        return "".join(rng.choice("가나다ab 😀") for _ in range(rng.randint(low, high)))

    rules = [(rng.choice(["x", "y", None]), word(0, 7), (n, f"label {n}")) for n in range(300)]
    texts = [(n, rng.choice(["x", "y", "z", None]), rng.choice([None, "", word(0, 40)])) for n in range(300)]
    texts += texts[:20] + [(1000, "x", "가나다" * 20_000)]
    assert found(spark, texts, rules) == plain(texts, rules)


def test_no_rules_or_no_texts(spark):
    assert found(spark, [(1, "x", "가나다")], []) == [(1, None)]
    assert found(spark, [], [("x", "가", (1, "a"))]) == []


def test_many_rules_stay_apart(spark):
    """120,000 rules: one index row each, and no row that holds several of them."""
    n = F.col("id").cast("int")
    rules = spark.range(120_000).select(
        F.lit("x").alias("scope"), F.concat(F.lit("제목 "), F.conv(n.cast("string"), 10, 36)).alias("keyword"),
        F.struct(n.alias("priority"), F.concat(F.lit("label "), n).alias("label")).alias("rule"),
    )
    assert keyword_index(rules).count() == 120_000
    texts = spark.createDataFrame([(1, "x", "새 제목 2KLM"), (2, "x", "제목")], TEXTS)
    rows = {r.id: r.first for r in with_first_rule(texts, F.col("scope"), F.col("text"), rules, "first").collect()}
    assert rows[1].priority == int("2", 36) and rows[2] is None


def test_texts_are_not_sent_to_every_task(spark):
    """A text has hundreds of pieces, so these would fill the driver even if the texts look small."""
    texts = spark.createDataFrame([(1, "x", "가나다 7")], TEXTS)
    rules = spark.createDataFrame([("x", f"다 {n}", (n, "a label")) for n in range(500)], RULES)
    found = with_first_rule(texts, F.col("scope"), F.col("text"), rules, "first")
    plan = found._jdf.queryExecution().executedPlan().toString()
    searches = [line for line in plan.splitlines() if "Join" in line and "Contains" in line]
    assert searches and all("BroadcastHashJoin" in line and "BuildRight" in line for line in searches)
    assert found.first()["first"].priority == 7


def test_label_repair_does_not_send_descriptions_to_every_task(spark):
    rows = spark.createDataFrame([("예능", "", "가나다 7")], "genre string, subgenre string, description string")
    rules = spark.createDataFrame([(n, "예능", f"라벨 {n}", f"다 {n}") for n in range(500)], "priority int, genre string, label string, keyword string")
    repaired = labels.repair_labels(rows, rules)
    plan = repaired._jdf.queryExecution().executedPlan().toString()
    searches = [line for line in plan.splitlines() if "Join" in line and "Contains" in line]
    assert searches and all("BroadcastHashJoin" in line and "BuildRight" in line for line in searches)
    assert repaired.first().repaired == "라벨 7"


def test_rows_without_a_text_are_spread_over_the_tasks(spark):
    rows = spark.createDataFrame([(n, "x", "") for n in range(8000)], TEXTS)
    rules = spark.createDataFrame([("x", "가", (1, "a label"))], RULES)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = with_first_rule(rows, F.col("scope"), F.col("text"), rules, "first")
        counts = joined.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("rows"), F.count("first"))
        tasks = [r.rows for r in counts.collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(tasks) == 8000 and max(tasks) < 2000


def test_label_repair_does_not_shuffle_all_labels_with_every_row(spark):
    rows = spark.createDataFrame([("예능", "", "가나다 7")], "genre string, subgenre string, description string")
    rules = spark.createDataFrame([(1, "예능", "라벨", "다 7")], "priority int, genre string, label string, keyword string")
    plan = labels.repair_labels(rows, rules)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]  # the last one to run comes first
    assert "_text" not in joins[0] and any("_text" in line for line in joins[1:])
