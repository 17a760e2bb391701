"""DuckDB statements for the reports on what was broadcast."""

from airgrid.operators.reference_sql import SCHEDULE_SQL, UNIQUE_CACHE_SQL

_DAY = "partition by channel, broadcast_date order by seq, airtime, raw_title nulls first, genre nulls first"

# Every slot with its real start and end.
TIMELINE_SQL = f"""
with s as (select *, cast(airtime as time) as t from ({SCHEDULE_SQL})),
n as (select *, case when t < lag(t) over ({_DAY}) then 1 else 0 end as past from s),
b as (select *, (broadcast_date + cast(sum(past) over ({_DAY} rows unbounded preceding) as int)) + t as starts_at from n)
select channel, broadcast_date, seq, title, episode, starts_at,
       coalesce(lead(starts_at) over ({_DAY}), starts_at + interval 1 hour) as ends_at
from b
"""

# Broadcast titles with airing figures and cached fields.
TITLE_CATALOGUE_SQL = f"""
with s as (select * from ({SCHEDULE_SQL}) where title <> ''), c as ({UNIQUE_CACHE_SQL})
select s.title, count(*) as airings, count(distinct channel) as channels, count(distinct broadcast_date) as days,
       cast(sum(runtime) as bigint) as minutes, min(broadcast_date) as first_date, max(broadcast_date) as last_date,
       nullif(any_value(c.genre), '정보 없음') as genre, nullif(any_value(c.subgenre), '정보 없음') as subgenre,
       nullif(any_value(c.description), '정보 없음') as description, nullif(any_value(c.thumbnail), '정보 없음') as thumbnail,
       nullif(any_value(c.age_rating), '정보 없음') as age_rating, nullif(any_value(c."cast"), '정보 없음') as "cast"
from s left join c on s.title = c.title group by s.title
"""

# People named in casts, with their titles.
CAST_INDEX_SQL = f"""
with p as (
  select distinct title, airings, minutes, last_date, trim(unnest(string_split("cast", ','))) as person from ({TITLE_CATALOGUE_SQL})
)
select person, list(title order by title) as titles, cast(sum(airings) as bigint) as airings,
       cast(sum(minutes) as bigint) as minutes, max(last_date) as last_date
from p where person not in ('', '정보 없음') group by person
"""

# Lines that a landing has and its neighbour lacks.
SCHEDULE_CHANGES_SQL = """
with l as (select distinct channel, broadcast_date, landed_at, airtime, raw_title from slot_feed),
n as (select *, lag(landed_at) over (partition by channel, broadcast_date order by landed_at) as before
      from (select distinct channel, broadcast_date, landed_at from slot_feed)),
now as (select l.*, before from l join n using (channel, broadcast_date, landed_at) where before is not null),
old as (select l.channel, l.broadcast_date, n.landed_at, l.airtime, l.raw_title
        from l join n on l.channel = n.channel and l.broadcast_date = n.broadcast_date and l.landed_at = n.before)
select *, 'added' as change from (select channel, broadcast_date, landed_at, airtime, raw_title from now except select * from old)
union all
select *, 'removed' from (select * from old except select channel, broadcast_date, landed_at, airtime, raw_title from now)
"""
