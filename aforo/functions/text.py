"""Column expressions that turn delivered text into typed values.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; nothing calls back into Python per row.
Parsers come in two flavours: a ``*_or_null`` form that yields NULL on
malformed input (used by quality reports) and :func:`required`, which turns a
NULL produced from non-empty input into a task failure (used by the feeds,
which must stop on malformed data rather than silently drop it).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A data line of a raw file starts with a digit; headers, titles, comments,
# quoted lines, blank lines and lines indented by a space do not.
DATA_LINE = r"^[0-9]"

# Export values: digits, optionally a decimal point followed by digits.
# Signs, exponents, commas, padding, ".5" and "5." are all rejected.
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"

# The daily feeds write this value where a reading is missing.
MISSING_FLAG = -999.0

# Day-first files: optional minus, digits, at most one decimal comma.
COMMA_DECIMAL = r"^-?[0-9]+(,[0-9]+)?\z"

# Fielded values: a number with a decimal comma or point, in any usual way of writing.
ANY_DECIMAL = r"^\s*[-+]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)([eE][-+]?[0-9]+)?\s*\z"

# d/M/yyyy H:mm with optional :ss; day, month and hour take one or two digits.
DAY_FIRST_TIMESTAMP = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?\z"

# d/M/yyyy; day and month take one or two digits.
DAY_FIRST_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"

# yyyy-mm-dd at the start of an export timestamp.
LEADING_ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"

# From the first '[' to the last ']' plus the whitespace right before it.
BRACKET_TAG = r"(?s)\s*\[.*\]"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_data_line(line: str | Column) -> Column:
    """True for raw lines that carry data (they start with a digit)."""
    return col_(line).rlike(DATA_LINE)


def field(line: str | Column, n: int, sep: str = ";") -> Column:
    """1-based field ``n`` of a separated line, no quoting; '' when missing."""
    return F.split_part(col_(line), F.lit(sep), F.lit(n))


def blank_to_null(text: str | Column) -> Column:
    """The empty string becomes NULL; nothing is trimmed."""
    return F.nullif(col_(text), F.lit(""))


def strip_bracket_tag(name: str | Column) -> Column:
    """Remove a ``[code]`` style tag (first '[' to last ']') and the space before it."""
    return F.regexp_replace(col_(name), BRACKET_TAG, "")


def is_plain_decimal(text: str | Column) -> Column:
    return col_(text).rlike(PLAIN_DECIMAL)


def plain_decimal_or_null(text: str | Column) -> Column:
    """Numeric value of an export ``valor``; NULL unless it is plain digits[.digits]."""
    t = col_(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.cast("double"))


def is_comma_decimal(text: str | Column) -> Column:
    return col_(text).rlike(COMMA_DECIMAL)


def comma_decimal_or_null(text: str | Column) -> Column:
    """Value written with a decimal comma (``-999``, ``4551,2``); NULL if malformed."""
    t = col_(text)
    return F.when(t.rlike(COMMA_DECIMAL), F.replace(t, F.lit(","), F.lit(".")).cast("double"))


def decimal_or_null(text: str | Column) -> Column:
    """Value written with a decimal comma or point (``12,5``, ``12.5``); NULL if malformed.

    The pattern keeps out what a cast takes for a number, such as ``12d`` or ``NaN``.
    """
    t = col_(text)
    return F.when(t.rlike(ANY_DECIMAL), F.replace(t, F.lit(","), F.lit(".")).try_cast("double"))


def day_first_timestamp_or_null(text: str | Column) -> Column:
    """``d/M/yyyy H:mm[:ss]`` as a wall-clock TIMESTAMP_NTZ; NULL if malformed or not a real instant.

    The pattern validates the shape and its groups give the parts;
    ``try_make_timestamp_ntz`` rejects impossible dates and times. (Measured
    faster than splitting the text into an array and indexing it.)
    """
    t = col_(text)

    def part(i: int) -> Column:
        return F.regexp_extract(t, DAY_FIRST_TIMESTAMP, i).cast("int")

    seconds = F.coalesce(F.nullif(F.regexp_extract(t, DAY_FIRST_TIMESTAMP, 7), F.lit("")).cast("int"), F.lit(0))
    return F.when(
        t.rlike(DAY_FIRST_TIMESTAMP) & (seconds < 60),
        F.try_make_timestamp_ntz(part(3), part(2), part(1), part(4), part(5), seconds.cast("decimal(8,6)")),
    )


def day_first_date_or_null(text: str | Column) -> Column:
    """``d/M/yyyy`` as a DATE; NULL if malformed or not a real date."""
    t = col_(text)

    def part(i: int) -> Column:
        return F.regexp_extract(t, DAY_FIRST_DATE, i).cast("int")

    ts = F.try_make_timestamp_ntz(part(3), part(2), part(1), F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)"))
    return F.when(t.rlike(DAY_FIRST_DATE), ts.cast("date"))


def leading_iso_date_or_null(text: str | Column) -> Column:
    """The ``yyyy-mm-dd`` at the start of an export ``fecha`` as a DATE."""
    t = col_(text)
    return F.when(t.rlike(LEADING_ISO_DATE), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def required(parsed: Column, source: Column, what: str) -> Column:
    """``parsed``, but fail the task when it is NULL although ``source`` was given.

    The message names the offending text so the bad file line can be found.
    ``parsed`` stands here once, so that each text is parsed once.
    """
    failure = F.raise_error(F.concat(F.lit(f"malformed {what}: "), source.cast("string")))
    return F.coalesce(parsed, F.when(source.isNotNull(), failure))
