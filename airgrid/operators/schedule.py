"""From landed schedule lines to clean, timed slots.

Every window here is partitioned by the channel-day ``(channel,
broadcast_date)``.  Exact repeats of feed rows are collapsed first by an
aggregate that combines map-side, so however many copies a row has, a
channel-day then holds only the lines of its landings (tens of rows) and its
partition stays small however large the feed grows.  Every later step reuses
the one hash exchange on the channel-day: the ingest, quarantine, runtime
and merge windows and the run aggregates all run in one shuffle stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airgrid.functions import text

DAY = ["channel", "broadcast_date"]
SLOT_COLUMNS = ["channel", "broadcast_date", "seq", "airtime", "raw_title", "genre"]
FEED_COLUMNS = [*SLOT_COLUMNS, "landed_at"]

# Titles a schedule page shows while a channel is off the air.
OFF_AIR_TITLES = ["방송 시간이 아닙니다", "방송시간이 아닙니다.", "방송시간이 아닙니다"]

# Source genre names replaced by the standard ones; others pass through.
GENRE_ALIASES = {"연예/오락": "예능", "뉴스/정보": "보도", "만화": "애니"}

_AIRTIME = "^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"
_VALID_AIRTIME = "(?U)^\\s*(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\\s*\\z"


def page_order() -> Window:
    """Page order inside a channel-day; repeated seq values fall back to text order.

    Rows equal in seq, airtime and raw_title are ordered by genre (NULL
    first), so the result never depends on how the input was partitioned.
    """
    return Window.partitionBy(*DAY).orderBy("seq", "airtime", "raw_title", "genre")


# ---------------------------------------------------------------- ingest


def ingest_slot_feed(feed: DataFrame) -> DataFrame:
    """Keep each channel-day's latest landing and collapse exact repeats.

    Repeats are collapsed first, by an aggregate that combines map-side, so
    any number of copies of a row is one row before it is shuffled.  The
    latest ``landed_at`` is then a window max on the channel-day, whose rows
    are now bounded by the lines of its landings.
    """
    distinct = feed.select(*FEED_COLUMNS).where(F.col("landed_at").isNotNull()).dropDuplicates(FEED_COLUMNS)
    latest = F.max("landed_at").over(Window.partitionBy(*DAY))
    return distinct.withColumn("_latest", latest).where(F.col("landed_at") == F.col("_latest")).drop("_latest")


def ingest_report(feed: DataFrame) -> DataFrame:
    """One row of counts: rows read, rows of earlier landings dropped, repeats collapsed, rows kept.

    Copies are counted by a map-side combining aggregate before the
    channel-day window, so a row repeated many times is never shuffled
    once per copy.
    """
    per_row = feed.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    latest = F.max("landed_at").over(Window.partitionBy(*DAY))
    flagged = per_row.withColumn("_latest_landing", F.col("landed_at") == latest)
    return flagged.agg(
        F.sum("n").alias("rows_read"),
        F.coalesce(F.sum(F.when(~F.coalesce("_latest_landing", F.lit(False)), F.col("n"))), F.lit(0)).alias("earlier_landing_rows"),
        F.coalesce(F.sum(F.when(F.col("_latest_landing"), F.col("n") - 1)), F.lit(0)).alias("repeated_rows"),
        F.count(F.when(F.col("_latest_landing"), 1)).alias("rows_kept"),
    )


# ------------------------------------------------------------ quarantine


def valid_airtime(airtime: Column) -> Column:
    """H:M:S with one or two digits each, in range, after stripping white space."""
    return F.coalesce(airtime.rlike(_VALID_AIRTIME), F.lit(False))


def airtime_seconds(airtime: Column) -> Column:
    """Second of the day of a valid airtime."""
    t = text.strip_ws(airtime)
    return (
        F.regexp_extract(t, _AIRTIME, 1).cast("int") * 3600
        + F.regexp_extract(t, _AIRTIME, 2).cast("int") * 60
        + F.regexp_extract(t, _AIRTIME, 3).cast("int")
    )


def flag_channel_days(rows: DataFrame) -> DataFrame:
    """Add ``rejected`` and ``reason``: a channel-day with any invalid airtime is rejected whole."""
    bad_day = F.max(F.when(valid_airtime(F.col("airtime")), 0).otherwise(1)).over(Window.partitionBy(*DAY)) == 1
    return rows.withColumn("rejected", bad_day).withColumn(
        "reason", F.when(F.col("rejected"), F.lit("bad_airtime"))
    )


def accepted_rows(flagged: DataFrame) -> DataFrame:
    return flagged.where(~F.col("rejected")).drop("rejected", "reason")


def rejected_rows(flagged: DataFrame) -> DataFrame:
    return flagged.where(F.col("rejected")).drop("rejected")


def quarantine_channel_days(rows: DataFrame) -> DataFrame:
    """One row per channel-day: slot and bad-airtime counts, the verdict and its reason."""
    bad = ~valid_airtime(F.col("airtime"))
    return (
        rows.groupBy(*DAY)
        .agg(F.count(F.lit(1)).alias("n_slots"), F.count(F.when(bad, 1)).alias("n_bad"))
        .withColumn("rejected", F.col("n_bad") > 0)
        .withColumn("reason", F.when(F.col("rejected"), F.lit("bad_airtime")))
    )


# --------------------------------------------------------- row-level steps


def drop_off_air(rows: DataFrame, titles: list[str] = OFF_AIR_TITLES) -> DataFrame:
    """Drop slots whose stripped raw title is an off-air notice; NULL titles stay."""
    t = text.strip_ws(F.col("raw_title"))
    return rows.where(F.col("raw_title").isNull() | ~t.isin(titles))


def map_genre(rows: DataFrame, aliases: dict[str, str] = GENRE_ALIASES) -> DataFrame:
    """Strip the genre and replace source names with standard ones."""
    mapping = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    g = text.strip_ws(F.col("genre"))
    return rows.withColumn("genre", F.coalesce(F.try_element_at(mapping, g), g))


def derive_runtime(rows: DataFrame) -> DataFrame:
    """Whole minutes to the next slot in page order; past midnight adds a day; last slot 60."""
    sec = airtime_seconds(F.col("airtime"))
    nxt = F.lead(sec).over(page_order())
    gap = F.when(nxt - sec < 0, nxt - sec + 86400).otherwise(nxt - sec)
    runtime = F.coalesce(F.floor(gap / 60).cast("int"), F.lit(60))
    return rows.withColumn("runtime", runtime)


def slot_overlap_report(rows: DataFrame) -> DataFrame:
    """Per channel-day of ``derive_runtime`` rows: slots without running time, over a day long, and passes of midnight.

    More than one midnight means that the lines are out of time order.
    """
    sec = airtime_seconds(F.col("airtime"))
    marked = rows.withColumn("_wraps", F.lead(sec).over(page_order()) < sec)
    return marked.groupBy("channel", "broadcast_date").agg(
        F.count(F.lit(1)).alias("slots"),
        F.count_if(F.col("runtime") == 0).alias("zero_runtime"),
        F.count_if(F.col("runtime") > 1440).alias("over_day"),
        F.count_if("_wraps").alias("midnights"),
    )


def merge_adjacent_slots(rows: DataFrame) -> DataFrame:
    """Greedily pair neighbouring slots with equal airtime text.

    Inside a run of equal airtimes, positions 0/1, 2/3, ... form pairs; the
    first row of a pair is kept with both genres concatenated (NULL read as
    ''), an odd last row stays single.  Computed with running windows only.
    """
    w = page_order()
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_air = F.lag("airtime").over(w)
    rn = F.row_number().over(w)
    df = rows.withColumn("_rn", rn).withColumn(
        "_run_start", prev_air.isNull() | ~F.col("airtime").eqNullSafe(prev_air)
    )
    df = df.withColumn("_run_first", F.max(F.when(F.col("_run_start"), F.col("_rn"))).over(running))
    df = df.withColumn("_pos", F.col("_rn") - F.col("_run_first"))
    partner = F.lead("_run_first").over(w) == F.col("_run_first")
    df = df.withColumn("_has_partner", F.coalesce(partner, F.lit(False)) & (F.col("_pos") % 2 == 0))
    df = df.withColumn(
        "genre",
        F.when(
            F.col("_has_partner"),
            F.concat(F.coalesce("genre", F.lit("")), F.coalesce(F.lead("genre").over(w), F.lit(""))),
        ).otherwise(F.col("genre")),
    )
    return df.where(F.col("_pos") % 2 == 0).drop("_rn", "_run_start", "_run_first", "_pos", "_has_partner")


def add_episode_and_title(rows: DataFrame) -> DataFrame:
    """Add ``episode``, ``rest`` (raw title without it) and the clean ``title``."""
    return (
        rows.withColumn("episode", text.extract_episode(F.col("raw_title")))
        .withColumn("rest", text.remove_episode(F.col("raw_title"), F.col("episode")))
        .withColumn("title", text.clean_title(F.col("rest")))
    )


def merge_repeated_titles(rows: DataFrame) -> DataFrame:
    """Collapse consecutive slots of a channel-day sharing a non-NULL clean title.

    Each run keeps its first row and sums the runtimes; ``parts`` is the run
    length.  The run aggregate is clustered on the channel-day, so it reuses
    the window's exchange.
    """
    w = page_order()
    prev = F.lag("title").over(w)
    start = F.col("title").isNull() | prev.isNull() | (F.col("title") != prev)
    df = rows.withColumn("_start", start.cast("int"))
    df = df.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    order = F.struct("seq", "airtime", "raw_title", "genre")
    first = F.struct("seq", "airtime", "raw_title", "title", "episode", "genre")
    out = df.groupBy(*DAY, "_run").agg(
        F.min_by(first, order).alias("f"),
        F.sum("runtime").cast("int").alias("runtime"),
        F.count(F.lit(1)).cast("int").alias("parts"),
    )
    return out.select(
        *DAY, "f.seq", "f.airtime", "f.raw_title", "f.title", "f.episode", "f.genre", "runtime", "parts"
    )


# ------------------------------------------------------------ composition


def listed_titles(accepted: DataFrame) -> DataFrame:
    """Clean title, genre and number of ``airings`` of each distinct raw title and genre in the schedule.

    The slots are those of ``clean_slots``.  A raw title is cleaned once,
    however often it is aired.
    """
    aired = merge_adjacent_slots(map_genre(drop_off_air(accepted)))
    lines = aired.groupBy("raw_title", "genre").agg(F.count(F.lit(1)).alias("airings"))
    return add_episode_and_title(lines).select("title", "genre", "airings")


def clean_slots(accepted: DataFrame, merge: bool = True) -> DataFrame:
    """Accepted slots through off-air removal, genre mapping, runtimes, pair merge, episode and title."""
    df = derive_runtime(map_genre(drop_off_air(accepted)))
    if merge:
        df = merge_adjacent_slots(df)
    return add_episode_and_title(df)


def build_schedule(slots: DataFrame, merge: bool = True) -> tuple[DataFrame, DataFrame]:
    """Clean slots of accepted channel-days, and the rejected rows with their reason.

    ``slots`` holds deduplicated schedule lines (a feed landing or extracted
    pages); extra columns such as ``page_id`` are carried along.
    """
    flagged = flag_channel_days(slots)
    return clean_slots(accepted_rows(flagged), merge), rejected_rows(flagged)


SCHEDULE_COLUMNS = [
    "channel", "broadcast_date", "seq", "airtime", "raw_title", "title", "episode", "genre", "runtime",
]


def combine_slot_sources(feed_rows: DataFrame, page_rows: DataFrame) -> DataFrame:
    """UNION ALL of feed and page slots; a channel-day present in the feed drops its page rows."""
    feed = feed_rows.select(F.lit("feed").alias("source"), *SLOT_COLUMNS)
    feed_days = feed_rows.select(*DAY).distinct()
    pages = page_rows.join(feed_days, DAY, "left_anti").select(F.lit("page").alias("source"), *SLOT_COLUMNS)
    return feed.unionByName(pages)
