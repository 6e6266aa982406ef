"""Text functions as native column expressions.

Everything here compiles to JVM expressions (regular expressions, array
higher-order functions), so it runs inside whole-stage code generation over
whole tables or streams with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English stop words dropped by the search analyzer (the classic default list).
STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or such that the "
    "their then there these they this to was will with"
).split()

# A word for filtering: a maximal run of letters, marks, decimal digits and '_'.
WORD_RUN = r"[\p{L}\p{M}\p{Nd}_]+"

# A search token: a word run that may continue across one '.', ':' or
# apostrophe between letters, or one '.', ',', ';' or apostrophe between digits.
TOKEN = (
    r"[\p{L}\p{M}\p{Nd}_]+"
    r"(?:(?:(?<=[\p{L}\p{M}])[.:'’](?=\p{L})|(?<=\p{Nd})[.,;'’](?=\p{Nd}))[\p{L}\p{M}\p{Nd}_]+)*"
)

SUPPLEMENTARY = r"[\x{10000}-\x{10FFFF}]"
MENTION_ANY = r"@[A-Za-z0-9_]*"
HASHTAG_ANY = r"#[A-Za-z0-9_]*"
MENTION = r"@[A-Za-z0-9_]+"
HASHTAG = r"#[A-Za-z0-9_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_cp(c: Column | str) -> Column:
    """Lower-case one code point at a time.

    The JVM lower-cases a whole string with context rules (a final sigma
    becomes 'ς', a dotted capital I becomes two code points); mapping those
    two letters first gives the simple per-code-point result.
    """
    return F.lower(F.replace(F.replace(_col(c), F.lit("İ"), F.lit("i")), F.lit("Σ"), F.lit("σ")))


def words(c: Column | str) -> Column:
    """Lower-cased word runs of a text, stop words kept."""
    return F.regexp_extract_all(lower_cp(c), F.lit(WORD_RUN), 0)


def tokens(c: Column | str) -> Column:
    """Search tokens of a text in order, lower-cased, '_'-only tokens dropped."""
    raw = F.regexp_extract_all(lower_cp(c), F.lit(TOKEN), 0)
    return F.filter(raw, lambda t: F.length(F.translate(t, "_", "")) > 0)


def is_stop_word(term: Column) -> Column:
    return term.isin(STOP_WORDS)


def positioned_terms(c: Column | str) -> Column:
    """array<struct<pos int, term string>>: tokens numbered from 0, stop words removed."""
    numbered = F.transform(tokens(c), lambda t, i: F.struct(i.alias("pos"), t.alias("term")))
    return F.filter(numbered, lambda x: ~is_stop_word(x["term"]))


def strip_supplementary(c: Column | str) -> Column:
    """Delete code points above U+FFFF (most emoji); nothing is re-trimmed."""
    return F.regexp_replace(_col(c), SUPPLEMENTARY, "")


def mentions(c: Column | str) -> Column:
    """Every '@' with the ASCII word characters after it, space-joined, '' if none."""
    return F.array_join(F.regexp_extract_all(_col(c), F.lit(MENTION_ANY), 0), " ")


def hashtags(c: Column | str) -> Column:
    """Every '#' with the ASCII word characters after it, space-joined, '' if none."""
    return F.array_join(F.regexp_extract_all(_col(c), F.lit(HASHTAG_ANY), 0), " ")


def hashtag_list(c: Column | str) -> Column:
    """Hashtags proper ('#' plus at least one word character), in order, repeats kept."""
    return F.regexp_extract_all(_col(c), F.lit(HASHTAG), 0)


def mention_names(c: Column | str) -> Column:
    """Mentioned names without '@' (at least one word character), in order."""
    return F.regexp_extract_all(_col(c), F.lit(MENTION), 0)


def parse_count(c: Column | str) -> Column:
    """'1,234' -> 1234; anything that is not an int after dropping commas -> null."""
    return F.regexp_replace(_col(c), ",", "").try_cast("int")


# Milliseconds that a timestamp can hold, in microseconds, a day off either end.
_MOST_MS = (1 << 63) // 1000 - 86_400_000


def time_of_day(epoch_ms: Column | str, zone: str = "UTC") -> Column:
    """Epoch milliseconds as a 24-hour 'HH:mm:ss' in ``zone`` (session zone UTC); null when no timestamp can hold them."""
    ms = _col(epoch_ms)
    ts = F.timestamp_millis(F.when(ms.between(-_MOST_MS, _MOST_MS), ms))
    return timestamp_time_of_day(ts, zone)


def timestamp_time_of_day(ts: Column | str, zone: str = "UTC") -> Column:
    ts = _col(ts)
    if zone != "UTC":
        ts = F.from_utc_timestamp(ts, zone)
    return F.date_format(ts, "HH:mm:ss")


def geo_or_empty(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(""))


def collapse_whitespace(c: Column | str) -> Column:
    """Runs of HTML white space made one space, then trimmed."""
    return F.trim(F.regexp_replace(_col(c), r"[ \t\n\r\f]+", " "))


def trim_all(c: Column | str) -> Column:
    """Trim any Unicode white space from both ends."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def utc_day_start(day: Column) -> Column:
    """A date as the timestamp of 00:00 UTC that day, whatever the session zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * F.lit(86400))
