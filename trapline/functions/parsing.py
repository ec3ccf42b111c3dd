"""Column expressions that parse the feed's free text.

All of these are built-in Spark expressions (regex, casts, conditionals), so
they run inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO 8601 instant: date, 'T', time, optional fraction, then 'Z' or an offset.
_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
# A zone-less ISO 8601 date-time, read as UTC.
_ISO_LOCAL = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"


def iso_instant(col: Column) -> Column:
    """Parse an ISO 8601 instant ('Z' or '+hh:mm'); NULL when not one."""
    return F.when(col.rlike(_ISO_INSTANT), col.try_cast("timestamp"))


def naive_utc(col: Column) -> Column:
    """Parse a zone-less ISO 8601 date-time as UTC, whatever the session zone."""
    return F.when(col.rlike(_ISO_LOCAL), F.concat(col, F.lit("Z")).try_cast("timestamp"))


def nan_to_null(col: Column) -> Column:
    """Spark orders NaN above every number; the feed means 'missing'."""
    return F.when(~F.isnan(col), col)


# Default distance in metres when the market name carries none.
DEFAULT_DISTANCE = 450


def extract_distance(market_name: Column) -> Column:
    """First run of digits directly followed by a lower-case 'm'; else 450."""
    digits = F.regexp_extract(market_name, r"(\d+)m", 1)
    return F.coalesce(F.nullif(digits, F.lit("")).try_cast("int"), F.lit(DEFAULT_DISTANCE))


# Grade patterns, tried in this order on the market name and then on the event
# name, case-insensitively; the label uses the first group where "{1}" appears.
GRADE_PATTERNS = [
    (r"Gr(\d+/\d+)", "Gr{1}"),
    (r"Gr\s*(\d+)", "Grade{1}"),
    (r"Grade\s*(\d+/\d+)", "Gr{1}"),
    (r"Grade\s*(\d+)", "Grade{1}"),
    (r"\b(Mdn|MDN|Maiden)\b", "Mdn"),
    (r"\b(NVC|Novice|Nvc|Nov)\b", "Novice"),
    (r"\b(Heat|HT)\b", "Heat"),
    (r"\b(Juvenile|Juv|JUV)\b", "Juvenile"),
    (r"\bA(\d{1,2})\b", "A{1}"),
    (r"\bD(\d)\b", "D{1}"),
    (r"\bC(\d)\b", "C{1}"),
    (r"\bG([567])\b", "G{1}"),
    (r"\bM(\d)\b", "M{1}"),
    (r"\bP(\d)\b", "P{1}"),
    (r"\b(OR\d*)\b", "{1}"),
    (r"\b(HC)\b", "HC"),
    (r"\b(Rest|Restricted|RST)\b", "Rest"),
]


def _grade_of(text: Column) -> Column:
    out = None
    for pattern, label in GRADE_PATTERNS:
        rx = "(?i)" + pattern
        if "{1}" in label:
            prefix = label.replace("{1}", "")
            value = F.concat(F.lit(prefix), F.regexp_extract(text, rx, 1))
        else:
            value = F.lit(label)
        cond = text.rlike(rx)
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out


def classify_grade(market_name: Column, event_name: Column) -> Column:
    """Grade label: the first pattern that matches the market name, else the
    first that matches the event name, else 'Unknown'."""
    return F.coalesce(_grade_of(market_name), _grade_of(event_name), F.lit("Unknown"))


_TRAP_PREFIX = r"^(\d+)\.\s*(.+)$"
_INTEGER = r"^\s*\d+\s*$"


def _as_trap(text: Column) -> Column:
    n = F.when(text.rlike(_INTEGER), F.trim(text).try_cast("int"))
    return F.when(n != 0, n)


def resolve_trap(metadata: Column, runner_name: Column) -> tuple[Column, Column]:
    """(trap, clean name) of a catalogue runner.

    The cloth number when present and non-empty, else the stall draw; only
    when both are missing, a leading ``"N. "`` in the name, which is then
    stripped.  Empty, non-integer or zero traps are NULL.
    """
    cloth = F.try_element_at(metadata, F.lit("CLOTH_NUMBER"))
    stall = F.try_element_at(metadata, F.lit("STALL_DRAW"))
    t = F.when(cloth.isNotNull() & (cloth != ""), cloth).otherwise(stall)
    has_prefix = runner_name.rlike(_TRAP_PREFIX)
    trap = F.when(t.isNotNull(), _as_trap(t)).when(
        has_prefix, _as_trap(F.regexp_extract(runner_name, _TRAP_PREFIX, 1)))
    name = F.when(t.isNull() & has_prefix,
                  F.regexp_extract(runner_name, _TRAP_PREFIX, 2)).otherwise(runner_name)
    return trap, name


def venue_key(venue: Column) -> Column:
    """Venue with every space removed, the way track names are written."""
    return F.replace(venue, F.lit(" "), F.lit(""))
