"""Text cleaning expressions for titles, search terms and free text.

All functions take and return a ``Column`` and compile to JVM regular
expressions, so they stay inside whole-stage code generation.  Java regexes
treat ``\\w``, ``\\s``, ``\\d`` and ``\\b`` as ASCII unless the pattern starts
with ``(?U)``, so every Unicode-aware pattern below carries that flag.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Broadcast tags removed from titles as whole words, case-insensitively.
TITLE_TAGS = [
    "수목드라마", "월화드라마", "일일드라마", "주말드라마", "재방송", "특별판",
    "스페셜", "본방송", "본", "재", "특집", "종영", "마지막회", "최종화",
    "HD", "SD", "NEW", "다시보기",
]

# Punctuation whose runs become one space in titles and search terms.
_PUNCT = "“”\"':\\-|·,~!@#$%^&*+="

# The characters that (?U)\s matches.
_WHITE_SPACE = "\t\n\u000b\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"

_TAG_PATTERN = "(?iU)\\b(?:" + "|".join(TITLE_TAGS) + ")\\b"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (like ``str.strip()``).

    Trimming looks at both ends only; a regular expression would try every position.
    """
    return F.btrim(c, F.lit(_WHITE_SPACE))


def squash_ws(c: Column) -> Column:
    """Collapse every white-space run to one space, then strip both ends."""
    return strip_ws(F.regexp_replace(c, "(?U)\\s+", " "))


def extract_episode(raw_title: Column) -> Column:
    """Leftmost 1-4 digits followed by 회, or '' (NULL input gives '')."""
    return F.coalesce(F.regexp_extract(raw_title, "(?U)(\\d{1,4}회)", 1), F.lit(""))


def remove_episode(raw_title: Column, episode: Column) -> Column:
    """The raw title with every copy of the episode text removed."""
    return F.when(episode == "", raw_title).otherwise(F.replace(raw_title, episode, F.lit("")))


def clean_title(c: Column) -> Column:
    """The clean title key, in seven ordered steps.

    1. drop (..) and [..] groups (may span lines), then 〈..〉 and <..> (one line);
    2. drop broadcast tags as whole words, ignoring case;
    3. drop digits followed by 부;
    4. punctuation runs become a space;  5. squash white space;
    6. join Hangul and Latin letters separated by white space;
    7. strip brackets and spaces from both ends, then white space.
    """
    c = F.regexp_replace(c, "\\([^)]*\\)", "")
    c = F.regexp_replace(c, "\\[[^\\]]*\\]", "")
    c = F.regexp_replace(c, "〈[^〉\\n]*〉", "")
    c = F.regexp_replace(c, "<[^>\\n]*>", "")
    c = F.regexp_replace(c, _TAG_PATTERN, "")
    c = F.regexp_replace(c, "(?U)\\d+부", "")
    c = F.regexp_replace(c, "[" + _PUNCT + "]+", " ")
    c = F.regexp_replace(c, "(?U)\\s+", " ")
    c = F.regexp_replace(c, "(?U)([가-힣])\\s+([A-Za-z])", "$1$2")
    c = F.regexp_replace(c, "(?U)([A-Za-z])\\s+([가-힣])", "$1$2")
    c = F.regexp_replace(c, "^[()\\[\\]〈〉 ]+|[()\\[\\]〈〉 ]+\\z", "")
    return strip_ws(c)


def clean_search_terms(c: Column) -> Column:
    """Catalogue search terms: brackets and punctuation become spaces, contents kept."""
    c = F.regexp_replace(c, "[()\\[\\]〈〉" + _PUNCT + "]+", " ")
    return squash_ws(c)


def clean_url_terms(c: Column) -> Column:
    """Web-search terms: drop <..>, [..], (..), 〈..〉 groups (one line each), then punctuation."""
    c = F.regexp_replace(c, "<[^>\\n]*>", "")
    c = F.regexp_replace(c, "\\[[^\\]\\n]*\\]", "")
    c = F.regexp_replace(c, "\\([^)\\n]*\\)", "")
    c = F.regexp_replace(c, "〈[^〉\\n]*〉", "")
    c = F.regexp_replace(c, "[" + _PUNCT + "]+", " ")
    return squash_ws(c)


def clean_free_text(c: Column) -> Column:
    """Free text: drop (..) asides (any lines) and 〈..〉 (one line), squash, collapse ',,'."""
    c = F.regexp_replace(c, "\\([^)]*\\)", "")
    c = F.regexp_replace(c, "〈[^〉\\n]*〉", "")
    c = squash_ws(c)
    return F.regexp_replace(c, "(?U),\\s*,", ",")


def channel_name(channel: Column) -> Column:
    """Display name: every [..] group and the white space before it removed."""
    return strip_ws(F.regexp_replace(channel, "(?U)\\s*\\[[^\\]]*\\]", ""))


def url_quote(c: Column) -> Column:
    """Percent-encode UTF-8 text keeping letters, digits and _ . - ~ / (space as %20)."""
    e = F.url_encode(c)
    e = F.replace(e, F.lit("+"), F.lit("%20"))
    e = F.replace(e, F.lit("*"), F.lit("%2A"))
    e = F.replace(e, F.lit("%7E"), F.lit("~"))
    return F.replace(e, F.lit("%2F"), F.lit("/"))


def is_blank(c: Column) -> Column:
    """True for NULL or ''; the sentinel and white space count as filled."""
    return c.isNull() | (c == "")


def all_ascii(c: Column) -> Column:
    """True when every character is in U+0000..U+007F (and the text is non-empty)."""
    return c.rlike("\\A\\p{ASCII}+\\z")


# Raw age ratings and the standard labels they map to.
AGE_RATINGS = {
    "7": "7세 이상",
    "12": "12세 이상",
    "15": "15세 이상",
    "18": "19세 이상",
    "19": "19세 이상",
    "19+": "19세 이상",
    "ALL": "전체 이용가",
    "전체": "전체 이용가",
    "전체 이용가": "전체 이용가",
}
ALL_AGES = "전체 이용가"


def normalize_age_rating(c: Column) -> Column:
    """Blank gives all ages; otherwise strip, upper-case and map known ratings."""
    mapping = F.create_map(*[F.lit(x) for kv in AGE_RATINGS.items() for x in kv])
    u = F.upper(strip_ws(c))
    return F.when(is_blank(c), F.lit(ALL_AGES)).otherwise(
        F.coalesce(F.try_element_at(mapping, u), u)
    )


def tidy_subgenre(c: Column) -> Column:
    """Subgenre without double quotes (NULL stays NULL)."""
    return F.replace(c, F.lit('"'), F.lit(""))


def tidy_description(c: Column) -> Column:
    """Description squashed and stripped, NULL becoming ''."""
    return squash_ws(F.coalesce(c, F.lit("")))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(
        F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    )
