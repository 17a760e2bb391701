"""What was broadcast: real air times, first showings, titles, people, and how schedules changed.

Input are the clean slots of ``schedule.build_schedule``, or the landed feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgrid import SENTINEL
from airgrid.functions import text
from airgrid.operators.schedule import airtime_seconds, page_order
from airgrid.sources.tables import SIX_FIELDS

SLOT = ["channel", "broadcast_date", "seq"]
LAST_SLOT_SECONDS = 3_600


def broadcast_timeline(slots: DataFrame) -> DataFrame:
    """Start and end of every slot as local wall-clock times; an earlier airtime than the one before is past midnight."""
    seconds = airtime_seconds(F.col("airtime"))
    past = F.coalesce((seconds < F.lag(seconds).over(page_order())).cast("int"), F.lit(0))
    marked = slots.withColumn("_past", past)
    nights = F.sum("_past").over(page_order().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    start = F.unix_date("broadcast_date").cast("long") * 86_400 + nights * 86_400 + seconds
    timed = marked.withColumn("_start", start)
    end = F.coalesce(F.lead("_start").over(page_order()), F.col("_start") + LAST_SLOT_SECONDS)

    def clock(at: Column) -> Column:
        return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=at)

    return timed.withColumn("starts_at", clock(F.col("_start"))).withColumn("ends_at", clock(end)).drop("_past", "_start")


def episode_showings(timeline: DataFrame) -> DataFrame:
    """Each showing of an episode, numbered over all channels; leading zeros in episode and part don't matter."""
    part = F.regexp_extract(F.coalesce("raw_title", F.lit("")), r"\p{Nd}+부", 0)
    rows = timeline.where((F.col("title") != "") & (F.col("episode") != "")).withColumn("part", part)
    plain = [F.regexp_replace(c, "^0+(?=[0-9])", "") for c in ("episode", "part")]
    same = Window.partitionBy("title", *plain).orderBy("starts_at", *SLOT)
    return rows.select(
        *SLOT, "title", "episode", "part", "starts_at",
        F.row_number().over(same).cast("bigint").alias("showing"), F.first("starts_at").over(same).alias("first_at"),
    )


def title_catalogue(slots: DataFrame, unique_cache: DataFrame) -> DataFrame:
    """One row per broadcast title: airing figures, and its cached fields with the sentinel as NULL.

    Airings are first added up per channel-day, so that a title on every channel stays spread out.
    """
    days = slots.where(F.col("title") != "").groupBy("title", "channel", "broadcast_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("runtime").alias("m")
    )
    figures = days.groupBy("title").agg(
        F.sum("n").alias("airings"), F.count_distinct("channel").alias("channels"), F.count_distinct("broadcast_date").alias("days"),
        F.sum("m").alias("minutes"), F.min("broadcast_date").alias("first_date"), F.max("broadcast_date").alias("last_date"),
    )
    known = unique_cache.select("title", *[F.when(F.col(f) != SENTINEL, F.col(f)).alias(f) for f in SIX_FIELDS])
    return figures.join(known, "title", "left")


def cast_index(catalogue: DataFrame) -> DataFrame:
    """One row per person named in a cast: their titles, and the airing figures of these together."""
    names = F.transform(F.split("cast", ","), text.strip_ws)
    people = catalogue.withColumn("person", F.explode(F.array_distinct(names))).where(~F.col("person").isin("", SENTINEL))
    return people.groupBy("person").agg(
        F.sort_array(F.collect_list("title")).alias("titles"), F.sum("airings").alias("airings"),
        F.sum("minutes").alias("minutes"), F.max("last_date").alias("last_date"),
    )


def schedule_changes(feed: DataFrame) -> DataFrame:
    """Lines (airtime, raw_title) that each landing of a channel-day added or removed against the one before it."""
    day, line = ["channel", "broadcast_date"], ["airtime", "raw_title"]
    lines = feed.select(*day, "landed_at", *line).distinct()
    in_order = Window.partitionBy(*day).orderBy("landed_at")
    landings = lines.select(*day, "landed_at").distinct().select(
        *day, "landed_at", F.row_number().over(in_order).alias("_n"), F.lead("landed_at").over(in_order).alias("_next")
    )
    same = Window.partitionBy(*day, *line).orderBy("_n")
    placed = lines.join(landings, [*day, "landed_at"]).withColumns(
        {"_before": F.coalesce(F.lag("_n").over(same), F.lit(0)), "_after": F.coalesce(F.lead("_n").over(same), F.lit(0))}
    )
    added = F.when((F.col("_n") > 1) & (F.col("_before") != F.col("_n") - 1), F.struct("landed_at", F.lit("added").alias("change")))
    removed = F.when(
        F.col("_next").isNotNull() & (F.col("_after") != F.col("_n") + 1), F.struct(F.col("_next").alias("landed_at"), F.lit("removed").alias("change"))
    )
    changes = placed.select(*day, *line, F.explode(F.array_compact(F.array(added, removed))).alias("_c"))
    return changes.select(*day, "_c.landed_at", *line, "_c.change")
