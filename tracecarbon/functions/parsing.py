"""Strict, ANSI-safe parsing of survey text and trace fields.

Survey exports carry every value as text, often padded, blank or malformed.
Plain ``cast`` raises under ANSI mode and is too lenient without it (it reads
``8:05:00`` or ``12.7`` as numbers or times), so each rule here first checks
the exact textual shape with a regular expression and only then calls
``try_cast``.  All functions return Columns and stay inside whole-stage
codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions; ``\z`` anchors at the true end of input so a
# trailing newline cannot slip through as ``$`` would allow.
_SURROUNDING_WS = r"^\s+|\s+\z"
_INT_SHAPE = r"^[+-]?[0-9]+\z"
_POINT_DECIMAL_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), _SURROUNDING_WS, "")


def is_true_flag(c: Column | str) -> Column:
    """True when the trimmed text equals 'true' in any letter case.

    NULL, blanks and every other value give false, never NULL, so the result
    can be used directly in a filter or a count.
    """
    return F.coalesce(F.lower(trim_ws(c)) == F.lit("true"), F.lit(False))


def strict_int(c: Column | str) -> Column:
    """Trimmed optionally signed run of digits that fits an int, else NULL."""
    t = trim_ws(c)
    return F.when(t.rlike(_INT_SHAPE), t.try_cast("int"))


def point_decimal(c: Column | str) -> Column:
    """Trimmed decimal number written with a point as double, else NULL.

    A decimal comma (``892,06``), exponents or any other text give NULL.
    """
    t = trim_ws(c)
    return F.when(t.rlike(_POINT_DECIMAL_SHAPE), t.try_cast("double"))


def decimal_or_null(c: Column | str) -> Column:
    """Alias of :func:`point_decimal` for numeric fields such as durations."""
    return point_decimal(c)


def truncated_int_or_zero(c: Column | str) -> Column:
    """Decimal text truncated toward zero as int; NULL or unreadable gives 0."""
    d = point_decimal(c)
    truncated = F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d))
    return F.coalesce(truncated.try_cast("int"), F.lit(0))


def strict_timestamp(c: Column | str) -> Column:
    """Parse exactly ``yyyy-MM-dd HH:mm:ss`` into TIMESTAMP_NTZ, else NULL.

    The shape check rejects ``8:05:00``, ``T`` separators, missing seconds and
    surrounding text; ``try_cast`` then rejects impossible calendar dates
    (``2025-11-31``) and hours outside 00-23.
    """
    s = _col(c)
    return F.when(s.rlike(_TIMESTAMP_SHAPE), s.try_cast("timestamp_ntz"))


def ntz_seconds(c: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a TIMESTAMP_NTZ, as long.

    Computed from the calendar date and clock fields, so no session time
    zone is involved (casting to a zone-aware timestamp would shift local
    times around daylight-saving changes).
    """
    ts = _col(c)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def ntz_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a TIMESTAMP_NTZ, as long (zone-free)."""
    ts = _col(c)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    whole = days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60
    return whole * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Wall-clock seconds from ``start`` to ``end`` (TIMESTAMP_NTZ), as long."""
    return ntz_seconds(end) - ntz_seconds(start)


def id_from_path(c: Column | str) -> Column:
    """Person ID from a trace file path: base name without the final '.csv'.

    ``raw/gps/10_5 (1).csv`` gives ``10_5 (1)``; case and spaces are kept.
    """
    base = F.substring_index(_col(c), "/", -1)
    return F.when(base.endswith(".csv"), F.substring(base, F.lit(1), F.length(base) - 4)).otherwise(base)
