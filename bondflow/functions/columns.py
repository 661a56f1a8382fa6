"""Typed column rules for titles, names, dates, amounts, coupons and list literals.

Each function takes and returns a ``Column``. They run on the JVM, never in Python.
The regular expressions use ``(?d)`` so that ``.`` stops only at ``\\n`` (as in
Python), and ``(?U)`` where Unicode spaces must count as whitespace.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shortest "( ... )" or "[ ... ]" span, opening with either bracket and closing with either.
BRACKETS = r"(?d)[(\[].*?[)\]]"
# Lookup cleaning: the ㈜ sign, runs of newlines and bracketed spans.
LOOKUP_NOISE = r"(?d)㈜|\n+|[(\[].*?[)\]]"
# Underwriter cell cleaning: every (Unicode) whitespace run and bracketed spans.
CELL_NOISE = r"(?Ud)\s+|[(\[].*?[)\]]"
# A list literal of quoted strings, as Python writes it: ['a', "b's"]. The quoted strings are
# written as unrolled loops with possessive quantifiers, so matching never backtracks.
_QUOTED = r"""(?:'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+")"""
LIST_LITERAL = rf"^\[\s*+(?:{_QUOTED}\s*+(?:,\s*+{_QUOTED}\s*+)*+)?\]$"
WHOLE_NUMBER = r"^\s*[+-]?[0-9]+\s*$"
DATE_PATTERN = "yyyy-M-d"

# Fixed ids of the published document.
PLACEHOLDER_BANK_ID = 141783  # the "no bookrunner" syndicate member
BOOKRUNNER_TITLE = 2
COMANAGER_TITLE = 8
FLOATING_BASIS_ID = 7
HOME_COUNTRY_ID = 119


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- titles -----------------------------------------------------------------------------

def series(title) -> Column:
    """First space-separated token starting with an ASCII digit, bracketed text removed; '' if none."""
    token = F.regexp_extract(col(title), r"(?:^| )([0-9][^ ]*)", 1)
    return F.coalesce(F.regexp_replace(token, BRACKETS, ""), F.lit(""))


def series_suffix(series_col) -> Column:
    """The series without its first three characters."""
    return F.substring(col(series_col), 4, 1 << 30)


def series_stem(series_col) -> Column:
    """All hyphen-separated parts of the series but the last, concatenated."""
    return F.replace(F.regexp_extract(col(series_col), r"(?s)^(.*)-", 1), F.lit("-"), F.lit(""))


# --- names ------------------------------------------------------------------------------

def strip_brackets(name) -> Column:
    return F.regexp_replace(col(name), BRACKETS, "")


def lookup_name(name) -> Column:
    """Bank and agent names for directory lookup: no ㈜, newlines or bracketed text."""
    return F.regexp_replace(col(name), LOOKUP_NOISE, "")


def without_company_sign(name) -> Column:
    """A name without the ㈜ sign and newlines; bracketed text stays."""
    return F.regexp_replace(col(name), "㈜|\n+", "")


def cell_text(text) -> Column:
    """Underwriter table cell text without whitespace and bracketed text."""
    return F.regexp_replace(col(text), CELL_NOISE, "")


# --- dates ------------------------------------------------------------------------------

def parse_date(text) -> Column:
    """year-month-day with optional leading zeros; impossible dates give null."""
    return F.try_to_date(col(text), DATE_PATTERN)


def previous_weekday(date_col) -> Column:
    """Friday for Saturday to Monday, else the day before; no holiday calendar."""
    d = col(date_col)
    back = F.when(F.weekday(d) == 0, 3).when(F.weekday(d) == 6, 2).otherwise(1)
    return F.date_sub(d, back)


def iso_midnight(date_col) -> Column:
    """Document date format: midnight with a literal Z."""
    return F.date_format(col(date_col), "yyyy-MM-dd'T'00:00:00'Z'")


# --- amounts ----------------------------------------------------------------------------

def whole_number(text) -> Column:
    """The text as a whole number (surrounding spaces and a sign allowed), else null."""
    t = col(text)
    return F.when(t.rlike(WHOLE_NUMBER), F.trim(t).try_cast("decimal(20,0)"))


def size_won(text) -> Column:
    """Issue size: commas removed, must be a whole number, else null."""
    return whole_number(F.replace(col(text), F.lit(","), F.lit("")))


def member_won(text) -> Column:
    """Member amount: a whole number, else the text without its last character, else 0.

    Units are dropped, not applied: '300억' reads as 300 and '300억원' as 0.
    """
    plain = F.replace(col(text), F.lit(","), F.lit(""))
    return F.coalesce(
        whole_number(plain),
        whole_number(F.regexp_replace(plain, r"(?s).$", "")),
        F.lit(0).cast("decimal(20,0)"),
    )


def to_millions(won) -> Column:
    """Won to millions, rounded half up to 2 places."""
    return F.round(col(won) / F.lit(1000000), 2).cast("decimal(18,2)")


# --- coupons ----------------------------------------------------------------------------

def is_floating(conditions) -> Column:
    """Floating when the conditions text has a % and no ^; null text is fixed."""
    c = col(conditions)
    return F.coalesce(c.contains("%") & ~c.contains("^"), F.lit(False))


def margin(conditions) -> Column:
    """The run of digits and dots just before the first %, as a decimal (sign dropped)."""
    run = F.regexp_extract(col(conditions), r"(?s)^[^%]*?([0-9.]*)%", 1)
    return F.nullif(run, F.lit("")).try_cast("decimal(12,6)")


def coupon(rate_text) -> Column:
    """Coupon rate rounded half up to 2 places, null if unreadable."""
    return F.round(F.trim(col(rate_text)).try_cast("decimal(30,10)"), 2).cast("decimal(12,6)")


def cycle_months(text) -> Column:
    """A cycle in months read as a number, so that '3.0' is 3."""
    return F.trim(col(text)).try_cast("decimal(20,6)")


# --- list literals ----------------------------------------------------------------------

def decode_list(text) -> Column:
    """A Python list literal of quoted strings to an array; '[]' and '[[]]' are empty.

    Null when the text is not such a list or holds an escape JSON cannot read (\\xa0).
    """
    t = col(text)
    return (
        F.when(t.isin("[]", "[[]]"), F.array().cast("array<string>"))
        .when(t.rlike(LIST_LITERAL), F.from_json(t, "array<string>"))
    )


def deal_number(lead_isin) -> Column:
    """Positive deal number that depends only on the lead ISIN (60 bits of its MD5, plus one)."""
    return F.conv(F.substring(F.md5(col(lead_isin)), 1, 15), 16, 10).cast("bigint") + F.lit(1)
