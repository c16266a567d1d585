"""ISO-8601 timestamp text -> instant, as one built-in column expression.

Spark's string-to-timestamp cast is both looser and stricter than ISO-8601:
it takes ``2025`` or ``10:30:00`` alone and refuses basic forms such as
``20250115T103000Z`` or week dates. The grammar accepted here is:

* date: calendar ``YYYY-MM-DD`` or ``YYYYMMDD``; week ``YYYY-Www[-D]`` or
  ``YYYYWww[D]``
* optional time after ``T`` or a space: ``HH``, ``HH:MM``, ``HHMM``,
  ``HH:MM:SS``, ``HHMMSS``, seconds optionally with a ``.`` or ``,``
  fraction (digits past microseconds are dropped)
* optional offset after the time: ``Z`` or ``±HH[[:]MM[[:]SS[.ffffff]]]``;
  text without an offset is read as UTC

Field ranges are checked (month, day of month, week of the ISO year, hour
0-23, minute and second 0-59, offset below 24 hours). Anything else gives
NULL, so callers can tell unparsable text from a real instant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DATE = (
    r"(\d{4})(?:-(\d{2})-(\d{2})|(\d{2})(\d{2})|-W(\d{2})(?:-([1-7]))?|W(\d{2})([1-7])?)"
)
_TIME = r"(\d{2})(?::(\d{2})(?::(\d{2}))?|(\d{2})(\d{2})?)?(?:[.,](\d+))?"
_OFFSET = r"(Z|([+-])(\d{2})(?::?(\d{2})(?::?(\d{2})(?:[.,](\d+))?)?)?)"
ISO_PATTERN = "^" + _DATE + "(?:[T ]" + _TIME + _OFFSET + r"?)?\z"

# Capture groups of ISO_PATTERN, by name.
_G = {
    "year": 1, "ext_month": 2, "ext_day": 3, "bas_month": 4, "bas_day": 5,
    "ext_week": 6, "ext_wday": 7, "bas_week": 8, "bas_wday": 9,
    "hour": 10, "ext_min": 11, "ext_sec": 12, "bas_min": 13, "bas_sec": 14,
    "frac": 15, "zone": 16, "sign": 17, "off_h": 18, "off_m": 19, "off_s": 20,
    "off_frac": 21,
}


# The form nearly all producers write: extended calendar date and time with
# seconds, an optional fraction of up to six digits, and an explicit zone.
# Spark's own cast reads exactly these correctly (ranges checked), so they
# skip the general grammar below.
COMMON_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"


def _common(text: Column) -> Column:
    return F.when(F.regexp_like(text, F.lit(COMMON_PATTERN)), text.try_cast("timestamp"))


def _groups(text: Column) -> Column:
    """All capture groups of ISO_PATTERN in one regex pass, as a string array.

    Only meaningful for text that matches; a group that took no part is ''.
    """
    template = "|".join(f"${i}" for i in range(1, len(_G) + 1))
    return F.split(F.regexp_replace(text, ISO_PATTERN, template), r"\|")


def _micros_of(frac: Column) -> Column:
    """Fraction digits -> microseconds (first six digits, right padded)."""
    return F.coalesce(F.rpad(F.substring(frac, 1, 6), 6, "0").cast("long"), F.lit(0))


def iso_instant_steps(text: Column, name: str) -> tuple[list[list[Column]], list[str]]:
    """The projections of :func:`with_iso_instant` as column lists (each to
    be added with ``select("*", ...)`` in turn) and the helper columns to
    drop afterwards; lets callers build the columns once and reuse them."""
    parts_name, common_name = f"_{name}_iso_parts", f"_{name}_iso_common"
    common = _common(text).alias(common_name)
    parts = F.when(
        F.col(common_name).isNull() & F.regexp_like(text, F.lit(ISO_PATTERN)), _groups(text)
    ).alias(parts_name)
    # Few texts get here. As a function over a list, their long rules stay out
    # of the code that runs for every record, which Java then compiles.
    rare = F.get(F.transform(F.when(F.col(parts_name).isNotNull(), F.array(parts_name)), _assemble), F.lit(0))
    instant = F.coalesce(F.col(common_name), rare).alias(name)
    return [[common], [parts], [instant]], [parts_name, common_name]


def with_iso_instant(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add column ``name``: the instant of ISO-8601 ``text``, else NULL.

    The regex groups are materialised by their own projection first, so the
    assembly below reads an array column instead of re-running the regex
    for each of its two dozen references.
    """
    steps, helpers = iso_instant_steps(text, name)
    for cols in steps:
        df = df.select("*", *cols)
    return df.drop(*helpers)


def parse_iso8601(text: Column) -> Column:
    """ISO-8601 text -> TIMESTAMP (UTC instant), or NULL when not ISO-8601.

    A single expression; in wide projections prefer :func:`with_iso_instant`.
    """
    return F.coalesce(
        _common(text), _assemble(F.when(F.regexp_like(text, F.lit(ISO_PATTERN)), _groups(text)))
    )


def _assemble(parts: Column) -> Column:
    """Instant from the capture groups of a matched text (NULL parts: NULL)."""

    def grp(name: str) -> Column:
        g = F.get(parts, F.lit(_G[name] - 1))
        return F.when(g != "", g)

    def num(name: str) -> Column:
        return grp(name).cast("int")

    matched = parts.isNotNull()
    year = F.when(num("year") >= 1, num("year"))
    month = F.coalesce(num("ext_month"), num("bas_month"))
    day = F.coalesce(num("ext_day"), num("bas_day"))
    week = F.coalesce(num("ext_week"), num("bas_week"))
    wday = F.coalesce(num("ext_wday"), num("bas_wday"), F.lit(1))

    calendar_micros = F.unix_micros(
        F.try_make_timestamp(year, month, day, F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    )
    # ISO week 1 is the week holding 4 January; weeks start on Monday
    # (dayofweek counts from Sunday = 1, so Monday is 2).
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    week1_monday = F.date_sub(jan4, F.pmod(F.dayofweek(jan4) - 2, F.lit(7)))
    week_day = F.date_add(week1_monday, (week - 1) * 7 + wday - 1)
    week_ok = (week >= 1) & (week <= 53) & (F.weekofyear(week_day) == week)
    week_micros = F.unix_date(week_day).cast("long") * 86_400_000_000
    date_micros = F.when(week.isNotNull(), F.when(week_ok, week_micros)).otherwise(calendar_micros)

    hour = F.coalesce(num("hour"), F.lit(0))
    minute = F.coalesce(num("ext_min"), num("bas_min"), F.lit(0))
    second = F.coalesce(num("ext_sec"), num("bas_sec"), F.lit(0))
    has_seconds = grp("ext_sec").isNotNull() | grp("bas_sec").isNotNull()
    frac = grp("frac")
    # A fraction belongs to the seconds; "10:30.5" is not a valid form.
    time_ok = (hour < 24) & (minute < 60) & (second < 60) & (frac.isNull() | has_seconds)
    local_micros = (
        date_micros
        + ((hour * 3600 + minute * 60 + second).cast("long") * 1_000_000)
        + _micros_of(frac)
    )

    off_h = F.coalesce(num("off_h"), F.lit(0))
    off_m = F.coalesce(num("off_m"), F.lit(0))
    off_s = F.coalesce(num("off_s"), F.lit(0))
    off_ok = (off_m < 60) & (off_s < 60) & (off_h * 3600 + off_m * 60 + off_s < 86400)
    off_micros = (off_h * 3600 + off_m * 60 + off_s).cast("long") * 1_000_000 + _micros_of(
        grp("off_frac")
    )
    signed_off = F.when(grp("sign") == "-", -off_micros).otherwise(off_micros)

    instant = F.timestamp_micros(local_micros - signed_off)
    return F.when(
        matched & time_ok & off_ok & date_micros.isNotNull(), instant
    )


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))
