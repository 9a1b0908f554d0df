"""Parsing, cleaning and rendering of the date and time texts found in exports.

All parsers are strict and total: malformed text, impossible dates and NULL
give NULL instead of an error, whatever the session's ANSI setting.  Texts
that carry no zone are read as wall-clock values (``TIMESTAMP_NTZ``) or as
UTC, so results do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The pattern the escalation exports and the report use for date-times.
SQL_DATETIME = "yyyy-MM-dd HH:mm:ss"
# Month-first activity dates, day-first target-fix dates.
MONTH_FIRST = "M/d/yyyy"
DAY_FIRST = "dd/MM/yyyy"
# ISO-8601 broker event times: an optional fraction of so many digits, then Z or +HH:MM.
ISO_SHAPE = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.%s)?(Z|[+-]\d\d:\d\d)\z"
# The same text read the old way, with a literal Z and the session zone.
ISO_LITERAL_Z = "yyyy-MM-dd'T'HH:mm:ss[.SSS]'Z'"
COMPACT_SECONDS = "yyyyMMddHHmmss"

# Shapes checked before parsing, so that lenient widths (five-digit years,
# one-digit fields) never slip through a pattern.
_SHAPES = {
    SQL_DATETIME: r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$",
    MONTH_FIRST: r"^\d{1,2}/\d{1,2}/\d{4}$",
    DAY_FIRST: r"^\d{2}/\d{2}/\d{4}$",
    COMPACT_SECONDS: r"^\d{14}$",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _shaped(text: Column, fmt: str) -> Column:
    shape = _SHAPES.get(fmt)
    return F.lit(True) if shape is None else text.rlike(shape)


def strip_backslashes(c: Column | str) -> Column:
    """Remove every backslash (the exports write ``HH\\:mm\\:ss``)."""
    return F.replace(_col(c), F.lit("\\"), F.lit(""))


def local_timestamp(c: Column | str, fmt: str = SQL_DATETIME) -> Column:
    """Read zone-less text as a wall-clock ``TIMESTAMP_NTZ``; NULL if invalid."""
    text = _col(c)
    ok = _shaped(text, fmt) & F.try_to_timestamp(text, F.lit(fmt)).isNotNull()
    return F.when(ok, F.to_timestamp_ntz(text, F.lit(fmt)))


def utc_timestamp(c: Column | str, fmt: str = SQL_DATETIME) -> Column:
    """Read zone-less text as a UTC instant (``TIMESTAMP``); NULL if invalid."""
    text = _col(c)
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(fmt + "X"))
    return F.when(_shaped(text, fmt), parsed)


# Field positions in canonical ``yyyy-MM-dd HH:mm:ss`` text (1-based start, width).
_CANONICAL_FIELDS = {"yyyy": (1, 4), "MM": (6, 2), "dd": (9, 2), "HH": (12, 2), "mm": (15, 2), "ss": (18, 2)}
_FIELD_TOKEN = re.compile(r"yyyy|MM|dd|HH|mm|ss|'[^']*'|.", re.S)
_COMPACT_TO_CANONICAL = (r"^(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})(\d{2})$", "$1-$2-$3 $4:$5:$6")


def canonical_datetime(c: Column | str, fmt: str = SQL_DATETIME) -> Column:
    """Zone-less date-time text in ``fmt`` as validated ``yyyy-MM-dd HH:mm:ss`` text.

    One strict parse decides validity (a real calendar date and time);
    the text itself is then rearranged, so no time zone is ever involved.
    NULL when the text does not parse.
    """
    text = _col(c)
    valid = _shaped(text, fmt) & F.try_to_timestamp(text, F.lit(fmt)).isNotNull()
    if fmt == SQL_DATETIME:
        canonical = text
    elif fmt == COMPACT_SECONDS:
        canonical = F.regexp_replace(text, *_COMPACT_TO_CANONICAL)
    else:
        canonical = F.date_format(F.to_timestamp_ntz(text, F.lit(fmt)), SQL_DATETIME)
    return F.when(valid, canonical)


def render_canonical(canonical: Column, fmt: str) -> Column:
    """Render canonical ``yyyy-MM-dd HH:mm:ss`` text in another field pattern."""
    if fmt == SQL_DATETIME:
        return canonical
    parts = []
    for token in _FIELD_TOKEN.findall(fmt):
        if token in _CANONICAL_FIELDS:
            start, width = _CANONICAL_FIELDS[token]
            parts.append(F.substring(canonical, start, width))
        elif token.startswith("'") and len(token) > 1:
            parts.append(F.lit(token[1:-1]))
        else:
            parts.append(F.lit(token))
    return F.concat(*parts)


def format_wall_clock(c: Column | str, fmt: str) -> Column:
    """Render a wall-clock ``TIMESTAMP_NTZ`` in a ``yyyy MM dd HH mm ss`` pattern.

    ``date_format`` would pass the value through the session zone, which
    moves wall-clock times that fall in a daylight-saving gap; the value's
    own text is rearranged instead.
    """
    return render_canonical(F.substring(_col(c).cast("string"), 1, 19), fmt)


def clean_timestamp(
    c: Column | str, in_fmt: str = SQL_DATETIME, out_fmt: str = SQL_DATETIME
) -> Column:
    """Strip backslashes, parse strictly as ``in_fmt`` and render as ``out_fmt`` text.

    Anything that does not parse, NULL included, gives NULL.  Cleaning a
    cleaned value returns it unchanged.
    """
    return render_canonical(canonical_datetime(strip_backslashes(c), in_fmt), out_fmt)


def cleaned_date(c: Column | str) -> Column:
    """Calendar date of a cleaned ``yyyy-MM-dd HH:mm:ss`` escalation time."""
    return F.substring(canonical_datetime(strip_backslashes(c)), 1, 10).cast("date")


def parse_iso_timestamp(c: Column | str, literal_z: bool = False, any_fraction: bool = False) -> Column:
    """Parse ISO-8601 text with a zone, and a fraction of up to three digits if any, into an instant.

    ``any_fraction=True`` also takes longer fractions, to the microsecond.
    Text of any other shape gives NULL.

    The zone (``Z`` or ``+HH:MM``) is honoured.  ``literal_z=True`` instead
    treats a trailing ``Z`` as plain text and reads the wall clock in the
    session zone, as older jobs did; the two agree in a UTC session.
    """
    text = F.when(_col(c).rlike(ISO_SHAPE % (r"\d+" if any_fraction else r"\d{1,3}")), _col(c))
    return F.try_to_timestamp(text, F.lit(ISO_LITERAL_Z)) if literal_z else text.try_cast("timestamp")


def parse_compact_timestamp(c: Column | str) -> Column:
    """Exactly fourteen digits ``yyyyMMddHHmmss`` read in UTC; else NULL."""
    return utc_timestamp(c, COMPACT_SECONDS)


def parse_compact_millis(c: Column | str) -> Column:
    """Exactly seventeen digits ``yyyyMMddHHmmssSSS`` read in UTC, milliseconds kept."""
    text = _col(c)
    dotted = F.regexp_replace(text, r"^(\d{14})(\d{3})$", "$1.$2")
    parsed = F.try_to_timestamp(F.concat(dotted, F.lit("Z")), F.lit("yyyyMMddHHmmss.SSSX"))
    return F.when(text.rlike(r"^\d{17}$"), parsed)


def format_timestamp(c: Column | str, fmt: str) -> Column:
    """Render an instant as text in the session zone, e.g. ``MM-yyyy-dd HH``.

    For wall-clock values read from zone-less text use ``format_wall_clock``.
    """
    return F.date_format(_col(c), fmt)


def parse_date(c: Column | str, fmt: str) -> Column:
    """Strictly parse date text in ``fmt``; NULL if it does not parse."""
    text = _col(c)
    return F.when(_shaped(text, fmt), F.try_to_date(text, fmt))


def parse_month_first_date(c: Column | str) -> Column:
    """Read the text before the first space as month/day/year.

    Month and day take one or two digits, the year four; impossible dates
    and other shapes give NULL.  Never read day-first.
    """
    head = F.substring_index(_col(c), " ", 1)
    return parse_date(head, MONTH_FIRST)


def cast_date(c: Column | str) -> Column:
    """Cast a timestamp or ISO date text to a date; NULL when the cast fails."""
    return _col(c).try_cast("date")


def epoch_seconds_of_date(d: Column | str) -> Column:
    """Seconds from the epoch to midnight UTC of a date, as ``bigint``."""
    return (F.unix_date(_col(d)).cast("bigint") * F.lit(86400)).cast("bigint")


def day_first_epoch(c: Column | str) -> Column:
    """Unix seconds of midnight UTC of day-first ``dd/MM/yyyy`` text."""
    return epoch_seconds_of_date(parse_date(c, DAY_FIRST))


def epoch_to_date(c: Column | str) -> Column:
    """UTC calendar date of Unix seconds."""
    return F.date_from_unix_date(F.floor(_col(c) / F.lit(86400)).cast("int"))


def audit_timestamp(as_of: _dt.datetime | str | None = None, fmt: str = SQL_DATETIME) -> Column:
    """The job's audit stamp as text to the second.

    ``as_of=None`` stamps the query's start time (``current_timestamp`` is
    fixed once per query); a datetime or text gives a fixed stamp.
    """
    if as_of is None:
        return F.date_format(F.current_timestamp(), fmt)
    if isinstance(as_of, _dt.datetime):
        return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S"))
    return F.lit(str(as_of))


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in hours (fractional) for two instants."""
    seconds = F.unix_micros(end) - F.unix_micros(start)
    return seconds.cast("double") / F.lit(3600.0 * 1_000_000)
