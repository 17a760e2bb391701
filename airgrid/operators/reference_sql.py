"""Reference SQL of the schedule and cache steps, for checking the Spark jobs with DuckDB.

Each statement runs over the input tables registered as views under their
own names and states what the job of the same purpose returns.  They are
written independently of the DataFrame code (plain joins, windows and
aggregates) so a disagreement points at a real defect in one of the two.
"""

# White space as Python's str.strip() sees it, in RE2 syntax.
_WS = r"[\s\p{Z}\x{85}\x{0B}\x{1C}-\x{1F}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


# Each channel-day's latest landing, exact repeats counted once.
LATEST_LANDING_SQL = """
with d as (
  select distinct channel, broadcast_date, seq, airtime, raw_title, genre, landed_at
  from slot_feed where landed_at is not null
)
select channel, broadcast_date, seq, airtime, raw_title, genre, landed_at
from (select *, max(landed_at) over (partition by channel, broadcast_date) as latest from d)
where landed_at = latest
"""

_VALID = f"""
  coalesce(
    regexp_full_match({_strip('airtime')}, '[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
    and try_cast(split_part({_strip('airtime')}, ':', 1) as int) <= 23
    and try_cast(split_part({_strip('airtime')}, ':', 2) as int) <= 59
    and try_cast(split_part({_strip('airtime')}, ':', 3) as int) <= 59,
  false)
"""

# Slot and bad-airtime counts per channel-day of the latest landing.
CHANNEL_DAY_VERDICT_SQL = f"""
with kept as ({LATEST_LANDING_SQL}),
v as (select *, {_VALID} as ok from kept)
select channel, broadcast_date, count(*) as n_slots, count(*) filter (where not ok) as n_bad,
       count(*) filter (where not ok) > 0 as rejected,
       case when count(*) filter (where not ok) > 0 then 'bad_airtime' end as reason
from v group by channel, broadcast_date
"""

_ACCEPTED = f"""
accepted as (
  select k.channel, k.broadcast_date, k.seq, k.airtime, k.raw_title, k.genre
  from ({LATEST_LANDING_SQL}) k
  join ({CHANNEL_DAY_VERDICT_SQL}) q using (channel, broadcast_date)
  where not q.rejected
)
"""

_ON_AIR = f"""
on_air as (
  select * from accepted
  where raw_title is null
     or {_strip('raw_title')} not in ('방송 시간이 아닙니다', '방송시간이 아닙니다.', '방송시간이 아닙니다')
)
"""

# Accepted slots without the off-air notices.
ON_AIR_SLOTS_SQL = f"with {_ACCEPTED}, {_ON_AIR} select * from on_air"

_GENRE = f"""
standard as (
  select channel, broadcast_date, seq, airtime, raw_title,
         case {_strip('genre')} when '연예/오락' then '예능' when '뉴스/정보' then '보도'
              when '만화' then '애니' else {_strip('genre')} end as genre
  from on_air
)
"""

# On-air slots with standard genre names.
STANDARD_GENRE_SQL = f"with {_ACCEPTED}, {_ON_AIR}, {_GENRE} select * from standard"

_SECONDS = (
    f"(cast(split_part({_strip('airtime')}, ':', 1) as int) * 3600"
    f" + cast(split_part({_strip('airtime')}, ':', 2) as int) * 60"
    f" + cast(split_part({_strip('airtime')}, ':', 3) as int))"
)

# Whole minutes to the next slot in page order; a negative gap wraps past midnight; last slot 60.
SLOT_RUNTIME_SQL = f"""
with {_ACCEPTED}, {_ON_AIR}, {_GENRE},
s as (
  select *, {_SECONDS} as sec,
         lead({_SECONDS}) over (partition by channel, broadcast_date
                                order by seq, airtime nulls first, raw_title nulls first, genre nulls first) as nxt
  from standard
)
select channel, broadcast_date, seq, airtime, raw_title, genre,
       cast(case when nxt is null then 60
                 when nxt - sec < 0 then floor((nxt - sec + 86400) / 60)
                 else floor((nxt - sec) / 60) end as int) as runtime
from s
"""

# Display channel names: bracketed numbers and the white space before them removed.
CHANNEL_NAME_SQL = f"""
select channel, {_strip(f"regexp_replace(channel, '{_WS}*\\[[^\\]]*\\]', '', 'g')")} as channel_name
from channel_list
"""

# The cache made unique by title: newest date first (NULL last), then smallest fields, NULL first.
UNIQUE_CACHE_SQL = """
select title, genre, subgenre, description, thumbnail, age_rating, "cast", updated_on
from (
  select *, row_number() over (
    partition by title
    order by updated_on desc nulls last, genre nulls first, subgenre nulls first,
             description nulls first, thumbnail nulls first, age_rating nulls first, "cast" nulls first
  ) as rn
  from title_cache
)
where rn = 1
"""

_PAGE_ORDER = "partition by channel, broadcast_date order by seq, airtime nulls first, raw_title nulls first, genre nulls first"

# Neighbouring slots with equal airtime text paired greedily: the first of a pair kept with both genres.
MERGED_SLOTS_SQL = f"""
with rt as ({SLOT_RUNTIME_SQL}),
o as (
  select *, row_number() over ({_PAGE_ORDER}) as rn, lag(airtime) over ({_PAGE_ORDER}) as prev_air
  from rt
),
r as (
  select *, sum(case when prev_air is not null and prev_air = airtime then 0 else 1 end)
              over (partition by channel, broadcast_date order by rn rows unbounded preceding) as run_id
  from o
),
p as (
  select *, row_number() over (partition by channel, broadcast_date, run_id order by rn) - 1 as pos,
         lead(run_id) over (partition by channel, broadcast_date order by rn) as next_run,
         lead(genre) over (partition by channel, broadcast_date order by rn) as next_genre
  from r
)
select channel, broadcast_date, seq, airtime, raw_title,
       case when next_run = run_id then coalesce(genre, '') || coalesce(next_genre, '') else genre end as genre,
       runtime
from p where pos % 2 = 0
"""

# The leftmost episode marker (one to four digits and 회) and the raw title without it.
EPISODE_SQL = f"""
with m as ({MERGED_SLOTS_SQL}),
e as (select *, coalesce(regexp_extract(raw_title, '\\p{{Nd}}{{1,4}}회', 0), '') as episode from m)
select channel, broadcast_date, seq, raw_title, episode,
       case when episode = '' then raw_title else replace(raw_title, episode, '') end as rest
from e
"""

# Rank of every slot in the daily file order: channel, then airtime text, then page order.
LISTING_ORDER_SQL = f"""
with m as ({MERGED_SLOTS_SQL})
select broadcast_date, channel, seq,
       row_number() over (partition by broadcast_date order by channel, airtime, seq) as position,
       row_number() over (partition by broadcast_date, channel order by airtime, seq) as channel_position
from m
"""

# Per genre, its distinct labels in the order of the first priority at which each appears.
ALLOWED_LABELS_SQL = """
with first as (
  select genre, label, min(priority) as p from label_rules
  where genre is not null and label is not null group by genre, label
)
select genre, list(label order by p) as labels from first group by genre
"""

# Raw age ratings of the cache mapped onto the standard rating labels.
AGE_RATING_SQL = f"""
select title, age_rating,
  case when age_rating is null or age_rating = '' then '전체 이용가'
       else case upper({_strip('age_rating')})
              when '7' then '7세 이상' when '12' then '12세 이상' when '15' then '15세 이상'
              when '18' then '19세 이상' when '19' then '19세 이상' when '19+' then '19세 이상'
              when 'ALL' then '전체 이용가' when '전체' then '전체 이용가' when '전체 이용가' then '전체 이용가'
              else upper({_strip('age_rating')}) end
  end as rating
from title_cache
"""

# Cache text cells equal to the no-information sentinel made NULL.
SENTINEL_FREE_SQL = """
select nullif(title, '정보 없음') as title, nullif(genre, '정보 없음') as genre,
       nullif(subgenre, '정보 없음') as subgenre, nullif(description, '정보 없음') as description,
       nullif(thumbnail, '정보 없음') as thumbnail, nullif(age_rating, '정보 없음') as age_rating,
       nullif("cast", '정보 없음') as "cast"
from title_cache
"""

# Distinct cache casts, selected when non-empty and entirely ASCII.
UNTRANSLATED_CAST_SQL = """
select "cast", coalesce("cast" <> '' and regexp_full_match("cast", '[\\x00-\\x7F]+'), false) as selected
from (select distinct "cast" from title_cache)
"""

# Broadcast tags dropped from titles as whole words, ignoring case.
_TAGS = ", ".join(f"'{t.lower()}'" for t in [
    "수목드라마", "월화드라마", "일일드라마", "주말드라마", "재방송", "특별판",
    "스페셜", "본방송", "본", "재", "특집", "종영", "마지막회", "최종화",
    "HD", "SD", "NEW", "다시보기",
])
# Word characters as Java's Unicode mode sees them, and its white space.
_WORD = r"\pL\pM\p{Nd}\p{Nl}\p{Pc}"
_SPACE = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]"
_PUNCT_RUN = "[“”\"'':\\-|·,~!@#$%^&*+=]+"


def _clean_title(expr: str) -> str:
    """The clean title in SQL; whole-word tags are dropped by splitting into word and non-word runs."""
    s = f"regexp_replace({expr}, '\\([^)]*\\)', '', 'g')"
    s = f"regexp_replace({s}, '\\[[^\\]]*\\]', '', 'g')"
    s = f"regexp_replace({s}, '〈[^〉\\n]*〉', '', 'g')"
    s = f"regexp_replace({s}, '<[^>\\n]*>', '', 'g')"
    s = (
        f"array_to_string(list_filter(regexp_extract_all({s}, '[{_WORD}]+|[^{_WORD}]+'), "
        f"lambda t: lower(t) not in ({_TAGS})), '')"
    )
    s = f"regexp_replace({s}, '\\p{{Nd}}+부', '', 'g')"
    s = f"regexp_replace({s}, '{_PUNCT_RUN}', ' ', 'g')"
    s = f"regexp_replace({s}, '{_SPACE}+', ' ', 'g')"
    s = f"regexp_replace({s}, '([가-힣]){_SPACE}+([A-Za-z])', '\\1\\2', 'g')"
    s = f"regexp_replace({s}, '([A-Za-z]){_SPACE}+([가-힣])', '\\1\\2', 'g')"
    s = f"regexp_replace({s}, '^[()\\[\\]〈〉 ]+|[()\\[\\]〈〉 ]+$', '', 'g')"
    return f"regexp_replace({s}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


# Raw titles of the merged slots with their clean title keys.
CLEAN_TITLE_SQL = f"""
with e as ({EPISODE_SQL})
select raw_title, {_clean_title('rest')} as title from e
"""

# The clean, timed slots of every accepted channel-day.
SCHEDULE_SQL = f"""
with m as ({MERGED_SLOTS_SQL}),
e as (select *, coalesce(regexp_extract(raw_title, '\\p{{Nd}}{{1,4}}회', 0), '') as episode from m),
r as (select *, case when episode = '' then raw_title else replace(raw_title, episode, '') end as rest from e)
select channel, broadcast_date, seq, airtime, raw_title, {_clean_title('rest')} as title, episode, genre, runtime
from r
"""

# Slots with cached fields attached by exact title; a hit replaces the listed genre.
CACHE_LOOKUP_SQL = f"""
with s as ({SCHEDULE_SQL}), c as ({UNIQUE_CACHE_SQL})
select s.channel, s.broadcast_date, s.seq, s.title, c.title is not null as hit,
       case when c.title is not null then c.genre else s.genre end as genre,
       c.subgenre, c.description, c.thumbnail, c.age_rating, c."cast"
from s left join c on s.title = c.title
"""

# Distinct (title, genre) of slots whose title the cache lacks, with airing counts.
CACHE_MISS_SQL = f"""
with s as ({SCHEDULE_SQL})
select title, genre, count(*) as airings from s
where title is not null and title not in (select title from title_cache where title is not null)
group by title, genre
"""

# Per broadcast date: airings, cache hits, sports misses, distinct lookups needed and the hit rate.
HIT_RATE_SQL = f"""
with s as ({SCHEDULE_SQL}),
j as (select s.*, s.title in (select title from title_cache where title is not null) as hit from s)
select broadcast_date, count(*) as airings,
       count(*) filter (where coalesce(hit, false)) as hits,
       count(*) filter (where not coalesce(hit, false) and genre = '스포츠') as sports,
       count(distinct (title, genre)) filter (
         where not coalesce(hit, false) and genre is distinct from '스포츠' and title is not null) as miss_titles,
       count(*) filter (where coalesce(hit, false)) / count(*) as hit_rate
from j group by broadcast_date
"""

# Missed titles whose twice-cleaned title is a curated exact keyword take that rule's six fields.
EXACT_OVERRIDE_SQL = f"""
with m as ({CACHE_MISS_SQL}),
k as (select priority, kw from (select priority, unnest(keywords) as kw from title_overrides
                                where match_kind = 'exact') where kw is not null),
x as (
  select m.title, m.genre, min(k.priority) as p
  from m left join k on k.kw = {_clean_title('m.title')}
  group by m.title, m.genre
)
select x.title, x.p is not null as overridden,
       case when x.p is null then x.genre else o.genre end as genre,
       o.subgenre, o.description, o.thumbnail, o.age_rating, o."cast"
from x left join title_overrides o on o.priority = x.p
"""

# Cache rows whose title contains a keyword (ignoring case) take the first such rule's five fields.
KEYWORD_OVERRIDE_SQL = """
with c as (select row_number() over () as rid, * from title_cache),
k as (
  select priority, lower(kw) as kw
  from (select priority, unnest(keywords) as kw from title_overrides where match_kind = 'keyword')
  where kw is not null and lower(kw) <> ''
),
hit as (
  select c.rid, min(k.priority) as p from c join k on contains(lower(c.title), k.kw) group by c.rid
)
select c.title, hit.p as rule,
       case when hit.p is null then c.genre else o.genre end as genre,
       case when hit.p is null then c.subgenre else o.subgenre end as subgenre,
       case when hit.p is null then c.description else o.description end as description,
       case when hit.p is null then c.thumbnail else o.thumbnail end as thumbnail,
       case when hit.p is null then c.age_rating else o.age_rating end as age_rating,
       c."cast"
from c left join hit using (rid) left join title_overrides o on o.priority = hit.p
"""

# Fixed metadata of sports titles.
SPORTS_DEFAULTS_SQL = f"""
select distinct title, '스포츠' as genre, '스포츠' as subgenre, title as description, '' as thumbnail,
       '전체 이용가' as age_rating, '정보 없음' as "cast"
from ({SCHEDULE_SQL}) where genre = '스포츠'
"""


def _strip_space(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def _squash(expr: str) -> str:
    """White space runs made one space, then both ends stripped."""
    s = f"regexp_replace({expr}, '{_SPACE}+', ' ', 'g')"
    return f"regexp_replace({s}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


# Catalogue search terms of the distinct cache titles: brackets and punctuation become spaces.
SEARCH_TERMS_SQL = f"""
select title, {_squash(f"regexp_replace(title, '[()\\[\\]〈〉“”\"'':\\-|·,~!@#$%^&*+=]+', ' ', 'g')")} as terms
from (select distinct title from title_cache)
"""


def _url_terms(expr: str) -> str:
    s = f"regexp_replace({expr}, '<[^>\\n]*>', '', 'g')"
    s = f"regexp_replace({s}, '\\[[^\\]\\n]*\\]', '', 'g')"
    s = f"regexp_replace({s}, '\\([^)\\n]*\\)', '', 'g')"
    s = f"regexp_replace({s}, '〈[^〉\\n]*〉', '', 'g')"
    return _squash(f"regexp_replace({s}, '{_PUNCT_RUN}', ' ', 'g')")


# Web-search terms of the distinct cache titles: bracketed groups and punctuation removed.
URL_TERMS_SQL = f"""
select title, {_url_terms('title')} as terms from (select distinct title from title_cache)
"""


def _free_text(expr: str) -> str:
    s = f"regexp_replace({expr}, '\\([^)]*\\)', '', 'g')"
    s = f"regexp_replace({s}, '〈[^〉\\n]*〉', '', 'g')"
    return f"regexp_replace({_squash(s)}, ',{_SPACE}*,', ',', 'g')"


# Cache descriptions without asides, with squashed spaces and doubled commas collapsed.
FREE_TEXT_SQL = f"""
select title, description, {_free_text('description')} as clean from title_cache
"""

# Cache rows with double quotes removed from the subgenre and the description squashed ('' when missing).
TIDY_FIELDS_SQL = f"""
select title, replace(subgenre, '"', '') as subgenre, {_squash("coalesce(description, '')")} as description
from title_cache
"""

# Cache subgenres reduced to the labels allowed for the row's genre, in order, repeats kept.
KEPT_LABELS_SQL = f"""
with a as ({ALLOWED_LABELS_SQL})
select c.title, c.genre, c.subgenre,
       coalesce(array_to_string(list_filter(
         list_transform(string_split(c.subgenre, ','), lambda p: {_strip_space('p')}),
         lambda p: coalesce(list_contains(a.labels, p), false)), ', '), '') as kept
from title_cache c left join a on a.genre = c.genre
"""

# Documentary, animation and education rows folded into fixed genres and subgenres.
FOLDED_GENRES_SQL = """
select title,
       case genre when '다큐' then '예능' when '애니' then '애니' when '교육' then '예능' else genre end as genre,
       case genre when '다큐' then '다큐멘터리' when '애니' then '키즈' when '교육' then '교육예능' else subgenre end
         as subgenre
from title_cache
"""

# Films lose a subgenre that is wholly a variety label or the crime-thriller label.
FILM_LABELS_SQL = """
select title, genre,
       case when genre = '영화' and (subgenre = '범죄 스릴러_수사극' or subgenre in (
              select label from label_rules where genre = '예능' and label is not null))
            then '' else subgenre end as subgenre
from title_cache
"""

# Drama-only labels dropped from variety rows; drama rows keep only one exact allowed label.
CONFLICTING_LABELS_SQL = """
select title, genre,
       case when subgenre = '코미디' then subgenre
            when genre = '예능' and subgenre in ('휴먼', '로맨스', '판타지', '무협', '공포', '복수', '의학',
                 '웹툰_소설 원작', '정치_권력', '법정', '청춘', '오피스 드라마', '사극_시대극', '타임슬립',
                 '범죄 스릴러_수사극') then ''
            when genre = '드라마' and (subgenre is null or subgenre not in (
                 select label from label_rules where genre = '드라마' and label is not null)) then ''
            else subgenre end as subgenre
from title_cache
"""


def _keyword_form(expr: str) -> str:
    """Text as keyword rules compare it: non-word characters to spaces, lower-cased, squashed."""
    return _squash(f"lower(regexp_replace({expr}, '[^\\pL\\p{{Nd}}_\\t\\n\\x{{0B}}\\f\\r\\x{{85}}\\p{{Z}}]', ' ', 'g'))")


# Per cache row, the label of the first keyword rule of its genre found in the description.
KEYWORD_GUESS_SQL = f"""
with c as (select row_number() over () as rid, * from title_cache),
t as (select rid, {_keyword_form("' ' || coalesce(description, '')")} as txt from c),
k as (
  select priority, genre, {_keyword_form('keyword')} as kw from label_rules
  where genre is not null and keyword is not null
),
m as (
  select c.rid, min(k.priority) as p
  from c join t using (rid) join k on k.genre = c.genre and k.kw <> '' and contains(t.txt, k.kw)
  group by c.rid
)
select c.title, c.genre, c.description, coalesce(l.label, '') as guess
from c left join m using (rid) left join label_rules l on l.priority = m.p
"""

# Fixed keyword groups of the last-resort label, in the order they are tried.
_FALLBACK_GROUPS = [
    (["키즈", "어린이", "유아", "동요", "TV만화", "아동"], "애니", "키즈"),
    (["교육", "학습", "영어", "수학", "학교", "과학"], "예능", "교육예능"),
    (["정보", "생활", "교양", "인문학", "문화", "지식"], "예능", "교양"),
]
_FALLBACK_CASES = " ".join(
    "when " + " or ".join(f"contains(txt, '{k}')" for k in words)
    + f" then case when genre = '{need}' then '{label}' else '' end"
    for words, need, label in _FALLBACK_GROUPS
)

# Per cache row, the label of the first fallback keyword group found in the description.
FALLBACK_LABEL_SQL = f"""
select title, genre, case {_FALLBACK_CASES} else '' end as label
from (select *, coalesce(description, '') || ' ' as txt from title_cache)
"""

# Per cache genre: rows, blank subgenres, rows whose labels are all allowed, and the rest.
LABEL_REPORT_SQL = f"""
with a as ({ALLOWED_LABELS_SQL}),
r as (
  select c.genre, c.subgenre is null or c.subgenre = '' or c.subgenre = '정보 없음' as blank,
         list_filter(list_transform(string_split(coalesce(c.subgenre, ''), ','), lambda p: {_strip_space('p')}),
                     lambda p: p <> '') as labs,
         a.labels
  from title_cache c left join a on a.genre = c.genre
),
f as (
  select genre, blank,
         len(labs) > 0 and len(list_filter(labs, lambda p: not coalesce(list_contains(labels, p), false))) = 0 as ok
  from r
)
select genre, count(*) as rows, count(*) filter (where blank) as blank,
       count(*) filter (where not blank and ok) as all_allowed,
       count(*) filter (where not blank and not ok) as some_unknown
from f group by genre
"""

# Every channel paired with the newest landed broadcast date, with its date text and label.
SCHEDULE_REQUESTS_SQL = """
with rd as (
  select max(broadcast_date) as d
  from (select broadcast_date from slot_feed union all select broadcast_date from schedule_pages)
)
select channel, rd.d as broadcast_date, strftime(rd.d, '%Y-%m-%d') as date_text,
       month(rd.d) || '월 ' || day(rd.d) || '일 (' || ['월', '화', '수', '목', '금', '토', '일'][isodow(rd.d)] || ')'
         as date_label
from channel_list cross join rd
"""


def _latest_row(table: str, keys: str) -> str:
    return f"""
  select * from (
    select *, row_number() over (partition by {keys} order by fetched_at desc, body asc nulls last) as rn
    from {table}
  ) where rn = 1
"""


_OBJECT = "coalesce(json_type(case when json_valid(body) then body end) = 'OBJECT', false)"

# Per item and kind, the latest landed body and whether it is a JSON object.
ITEM_BODIES_SQL = f"""
select content_type, content_id, kind,
       case when body is null then 'failed' when {_OBJECT} then 'ok' else 'malformed' end as status,
       fetched_at, body
from ({_latest_row("(select * from catalog_items where kind in ('detail', 'credits', 'ratings'))",
                   "content_type, content_id, kind")})
"""

# Per query and content type, the latest search response's status and its integer result IDs.
SEARCH_RESULTS_SQL = f"""
with l as ({_latest_row('catalog_search', 'query, content_type')}),
s as (
  select *,
    case when body is null then 'failed'
         when not {_OBJECT} or coalesce(json_type(body, '$.results'), '') <> 'ARRAY' then 'malformed'
         when json_array_length(body, '$.results') = 0 then 'empty'
         else 'ok' end as status
  from l
)
select query, content_type, status,
  case when status = 'ok' then
    list_transform(
      list_filter(json_extract(body, '$.results[*]'),
                  lambda e: coalesce(json_type(e, '$.id') in ('BIGINT', 'UBIGINT'), false)),
      lambda e: cast(json_extract(e, '$.id') as bigint))
  else [] end as ids,
  fetched_at
from s
"""

# Per missed (title, genre): the first usable content type in genre order and its item, or pending.
CATALOG_MATCH_SQL = f"""
with m as ({CACHE_MISS_SQL}),
p as ({SEARCH_RESULTS_SQL}),
j as (
  select m.title, m.genre, m.genre in ('드라마', '예능', '보도') as tv_first,
         tv.status as tv_status, tv.ids as tv_ids, mv.status as mv_status, mv.ids as mv_ids
  from m
  left join p tv on tv.query = m.title and tv.content_type = 'tv'
  left join p mv on mv.query = m.title and mv.content_type = 'movie'
),
x as (
  select title, genre,
         case when tv_first then 'tv' else 'movie' end as t1,
         case when tv_first then tv_status else mv_status end as s1,
         case when tv_first then tv_ids else mv_ids end as i1,
         case when tv_first then 'movie' else 'tv' end as t2,
         case when tv_first then mv_status else tv_status end as s2,
         case when tv_first then mv_ids else tv_ids end as i2
  from j
),
c as (
  select *, case when s1 = 'ok' then 1 when s1 is not null and s2 = 'ok' then 2 end as pick,
         case when title = '인간극장' then 2 else 1 end as rank
  from x
)
select title, genre, pick is not null as matched,
       pick is null and (s1 is null or s2 is null) as pending,
       case pick when 1 then t1 when 2 then t2 end as content_type,
       case pick when 1 then coalesce(i1[rank], i1[1]) when 2 then coalesce(i2[rank], i2[1]) end as content_id
from c
"""

_MATCHED_ITEMS = f"""
matched as (select distinct content_type, content_id from ({CATALOG_MATCH_SQL}) where matched),
items as (
  select i.* from ({ITEM_BODIES_SQL}) i join matched using (content_type, content_id)
)
"""

# The first five named cast members of each matched item's credits, in list order.
TOP_CAST_SQL = f"""
with {_MATCHED_ITEMS}
select content_type, content_id,
       array_to_string(list_filter(
         list_transform(coalesce(json_extract(body, '$.cast[*]'), []), lambda e: json_extract_string(e, '$.name')),
         lambda n: n is not null)[1:5], ', ') as "cast"
from items where kind = 'credits' and status = 'ok'
"""

# Overview, poster URL and genre IDs and names of each matched item's detail body.
CATALOG_DETAILS_SQL = f"""
with {_MATCHED_ITEMS},
d as (select content_type, content_id, body from items where kind = 'detail' and status = 'ok')
select content_type, content_id,
       coalesce(json_extract_string(body, '$.overview'), '') as description,
       case when json_type(body, '$.poster_path') = 'VARCHAR' and json_extract_string(body, '$.poster_path') <> ''
            then 'https://image.tmdb.org/t/p/w500' || json_extract_string(body, '$.poster_path') else '' end
         as thumbnail,
       list_transform(
         list_filter(coalesce(json_extract(body, '$.genres[*]'), []),
                     lambda g: coalesce(json_type(g, '$.id') in ('BIGINT', 'UBIGINT'), false)),
         lambda g: cast(json_extract(g, '$.id') as int)) as genre_ids,
       list_transform(coalesce(json_extract(body, '$.genres[*]'), []), lambda g: json_extract_string(g, '$.name'))
         as genre_names
from d
"""

# Age certification of each matched item with a ratings row: TV takes the first KR entry's rating;
# films take the last KR entry with a non-empty certification, and its first such certification.
CERTIFICATION_SQL = f"""
with {_MATCHED_ITEMS},
r as (
  select content_type, content_id, case when status = 'ok' then body end as body
  from items where kind = 'ratings'
),
e as (
  select content_type, content_id,
    list_filter(coalesce(json_extract(body, '$.results[*]'), []),
                lambda x: json_extract_string(x, '$.iso_3166_1') = 'KR') as kr
  from r
),
f as (
  select content_type, content_id, kr,
    list_filter(
      list_transform(kr, lambda x: list_filter(
        list_transform(coalesce(json_extract(x, '$.release_dates[*]'), []),
                       lambda d: json_extract_string(d, '$.certification')),
        lambda c: c is not null and c <> '')),
      lambda cs: len(cs) > 0) as film_certs
  from e
)
select content_type, content_id,
  coalesce(case when content_type = 'tv' then json_extract_string(kr[1], '$.rating')
                else film_certs[-1][1] end, '') as age_rating
from f
"""

# Catalogue genre IDs and English genre names with the subgenre labels they give.
_GENRE_CODE_PAIRS = [
    (28, "액션"), (12, "모험"), (16, "애니메이션"), (35, "코미디"), (80, "스릴러"), (99, "다큐멘터리"),
    (18, "드라마"), (14, "판타지"), (27, "공포"), (9648, "미스터리"), (10749, "로맨스"), (878, "SF"),
    (10770, "드라마"), (53, "스릴러"), (10752, "액션"), (37, "모험"),
]
_GENRE_NAME_PAIRS = [
    ("Action", "액션"), ("Thriller", "스릴러"), ("Comedy", "코미디"), ("Drama", "드라마"), ("Romance", "로맨스"),
    ("Fantasy", "판타지"), ("Science Fiction", "SF"), ("Mystery", "미스터리"), ("Animation", "애니메이션"),
    ("Horror", "공포"), ("Documentary", "다큐멘터리"), ("Adventure", "모험"), ("Talk", "토크쇼"),
    ("Reality", "버라이어티"), ("Sci-Fi & Fantasy", "판타지"),
]
_BY_ID = "case g " + " ".join(f"when {k} then '{v}'" for k, v in _GENRE_CODE_PAIRS) + " end"
_BY_NAME = "case g " + " ".join(f"when '{k}' then '{v}'" for k, v in _GENRE_NAME_PAIRS) + " end"

# Subgenre of each matched item from its genre IDs (distinct, first-seen order), else from names.
GENRE_CODES_SQL = f"""
with d as ({CATALOG_DETAILS_SQL}),
m as (
  select content_type, content_id,
         list_filter(list_transform(genre_ids, lambda g: {_BY_ID}), lambda x: x is not null) as by_id,
         list_filter(list_transform(genre_names, lambda g: {_BY_NAME}), lambda x: x is not null) as by_name
  from d
)
select content_type, content_id,
       array_to_string(case when len(by_id) > 0
                            then list_filter(by_id, lambda x, i: list_position(by_id, x) = i)
                            else by_name end, ', ') as subgenre
from m
"""

# Requested channel-days of the newest landed date with no feed row and no usable page,
# and how many fetches of them failed.
MISSING_DAYS_SQL = """
with rd as (
  select max(broadcast_date) as d
  from (select broadcast_date from slot_feed union all select broadcast_date from schedule_pages)
),
req as (select channel, rd.d as broadcast_date from channel_list cross join rd)
select r.channel, r.broadcast_date,
       (select count(*) from schedule_pages p
        where p.channel = r.channel and p.broadcast_date = r.broadcast_date and p.html is null) as failed_fetches
from req r
where not exists (select 1 from slot_feed f where f.channel = r.channel and f.broadcast_date = r.broadcast_date)
  and not exists (select 1 from schedule_pages p
                  where p.channel = r.channel and p.broadcast_date = r.broadcast_date and p.html is not null)
"""
