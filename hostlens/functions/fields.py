"""Column expressions that read the fields of one Common Log Format line.

A line looks like::

    host ident user [dd/Mon/yyyy:HH:mm:ss zone] "request" status bytes

The rules are deliberately forgiving, because real logs are dirty: no
expression ever fails, missing text becomes ``''`` and missing numbers become
NULL. A NULL line reads like an empty one. Everything here is built from
Spark's own string functions, so it runs inside generated code with no Python
per row, and Catalyst drops every field a query does not use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, one or more digits, optionally a dot and digits; nothing
# else. Group 1 is the integer part. ``\z`` (not ``$``) so that a trailing line
# terminator does not count as part of a number.
NUMBER_PATTERN = r"^([+-]?[0-9]+)(?:\.[0-9]+)?\z"

# Separators the fields are found by.
HOST_END = " - -"
TIME_START = " - - ["
TIME_END = "]"
QUOTE = '"'
SPACE = " "


def line_text(value: Column) -> Column:
    """The line as text; a NULL line reads as ''."""
    return F.coalesce(value, F.lit(""))


def lenient_int(piece: Column) -> Column:
    """Read a piece of text as an int the way a lenient cast does.

    Accepts an optional sign, digits and an optional fraction, and keeps the
    integer part if it fits a 32-bit signed int; anything else is NULL.
    ``'12.5'`` gives 12, ``'-'`` and ``''`` give NULL.
    """
    return F.regexp_extract(piece, NUMBER_PATTERN, 1).try_cast("int")


def text_before_last(text: Column, sep: str) -> Column:
    """Text before the last occurrence of ``sep``; '' when there is none.

    Without ``sep`` the tail is the whole text and the length left over is
    negative, so no search of its own has to tell the two cases apart."""
    tail = F.substring_index(text, sep, -1)
    return F.left(text, F.length(text) - F.length(tail) - F.lit(len(sep)))


def text_after_last(text: Column, sep: str) -> Column:
    """Text after the last occurrence of ``sep``; NULL when there is none."""
    return F.when(F.instr(text, sep) > 0, F.substring_index(text, sep, -1))


def extract_host(value: Column) -> Column:
    """Client host: everything before the last ``' - -'`` of the line, or ''."""
    return text_before_last(line_text(value), HOST_END)


def extract_timestamp(value: Column) -> Column:
    """Bracketed time text, zone included, not converted.

    Runs from the last ``' - - ['`` that has a ``']'`` after it to the last
    ``']'`` of the line, or '' when there is no such bracket pair.
    """
    return timestamp_of(up_to_time_end(value))


def up_to_time_end(value: Column) -> Column:
    """The line up to its last ``']'``; '' when there is none."""
    return text_before_last(line_text(value), TIME_END)


def timestamp_of(before_close: Column) -> Column:
    """:func:`extract_timestamp` from the line's :func:`up_to_time_end`."""
    return F.coalesce(text_after_last(before_close, TIME_START), F.lit(""))


def extract_request(value: Column) -> Column:
    """Text between the last two double quotes of the line, or ''."""
    return request_of(up_to_last_quote(value))


def up_to_last_quote(value: Column) -> Column:
    """The line up to its last double quote; '' when there is none."""
    return text_before_last(line_text(value), QUOTE)


def request_of(before_close: Column) -> Column:
    """:func:`extract_request` from the line's :func:`up_to_last_quote`."""
    return F.coalesce(text_after_last(before_close, QUOTE), F.lit(""))


def last_piece(value: Column) -> Column:
    """Last space-separated piece; a trailing space makes it ''."""
    return F.substring_index(line_text(value), SPACE, -1)


def second_last_piece(value: Column) -> Column:
    """Second-to-last space-separated piece; NULL for a line with no space."""
    text = line_text(value)
    last_two = F.substring_index(text, SPACE, -2)
    return F.when(F.instr(text, SPACE) > 0, F.substring_index(last_two, SPACE, 1))


def extract_status(value: Column) -> Column:
    """HTTP status: the second-to-last space-separated piece as a number."""
    return lenient_int(second_last_piece(value))


def extract_bytes(value: Column) -> Column:
    """Reply size: the last space-separated piece as a number; '-' is NULL."""
    return lenient_int(last_piece(value))


def day_of_month(ts_text: Column) -> Column:
    """Day of month: the first two characters of the time text as a number."""
    return lenient_int(F.substring(ts_text, 1, 2))


def hour_of_day(ts_text: Column) -> Column:
    """Wall-clock hour as written: characters 13-14 of the time text.

    The zone offset is not applied, so the answer does not depend on the
    session time zone.
    """
    return lenient_int(F.substring(ts_text, 13, 2))


def month_text(ts_text: Column) -> Column:
    """Month abbreviation as written: characters 4-6 of the time text."""
    return F.substring(ts_text, 4, 3)


def year_of(ts_text: Column) -> Column:
    """Year as written: characters 8-11 of the time text as a number."""
    return lenient_int(F.substring(ts_text, 8, 4))


def host_suffix(host: Column) -> Column:
    """The host from its last '.' to the end, or '' when it has no '.'."""
    return F.coalesce(
        F.concat(F.lit("."), text_after_last(host, ".")), F.lit("")
    )


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only; every other character is kept."""
    return F.translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )


def loosened_host(host: Column) -> Column:
    """Host with ASCII letters lower-cased and trailing spaces and dots cut."""
    return F.regexp_replace(ascii_lower(host), r"[ .]+\z", "")


def share_label(name: Column, pct: Column) -> Column:
    """Legend text ``<name> - <pct to two places> %``.

    ``format_number`` rounds the exact double half-to-even, as a correctly
    rounded formatter does; the grouping commas it would add above 999 are
    removed.
    """
    pct_text = F.regexp_replace(F.format_number(pct, 2), ",", "")
    return F.concat(name, F.lit(" - "), pct_text, F.lit(" %"))
