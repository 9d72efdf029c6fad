"""Scalar column functions for cleaning and typing raw text columns.

Source files ship numbers as text that may be empty, ``NaN``, use comma
decimals or hold junk; names come padded with spaces or tabs; codes may have
lost their leading zero.  These helpers turn such columns into typed values
with native Spark expressions so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A clean decimal number: optional sign, digits, optional dot followed by digits.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters treated as whitespace at the ends of text: space, tab, newline,
# vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\u000b\f\r"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing whitespace, tabs included (plain ``trim`` keeps tabs)."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def num(c: Column | str) -> Column:
    """Parse trimmed numeric text as double; anything else (``NaN``, ``1,5``, junk) is null."""
    t = strip_ws(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.cast("double"))


def num_to_int(c: Column | str, default: int | None = None) -> Column:
    """``num`` truncated toward zero as int; optional default for null results."""
    v = F.when(num(c).between(-2147483648.0, 2147483647.0), num(c).cast("int"))
    return F.coalesce(v, F.lit(default)) if default is not None else v


def pad_code(c: Column | str, width: int = 5) -> Column:
    """Trim and left-pad a code with zeros to ``width``; longer codes are never cut."""
    t = strip_ws(_col(c))
    return F.when(F.length(t) < width, F.lpad(t, width, "0")).otherwise(t)


def normalize_upper(c: Column | str) -> Column:
    """Name key for 'upper' alias lookups: trimmed of whitespace, upper-cased, accents kept."""
    return F.upper(strip_ws(c))


def normalize_lower(c: Column | str) -> Column:
    """Name key for 'lower' alias lookups: lower-cased only, not trimmed."""
    return F.lower(_col(c))


def day_first_date(c: Column | str) -> Column:
    """Day-first ``d/M/yyyy`` dates with one- or two-digit day and month; else null."""
    return F.try_to_date(_col(c), "d/M/yyyy")


def iso_or_day_first_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` or ``dd/MM/yyyy`` dates; anything else is null."""
    return F.coalesce(
        F.try_to_date(_col(c), "yyyy-MM-dd"),
        F.try_to_date(_col(c), "dd/MM/yyyy"),
    )


def school_type(denomination: Column | str) -> Column:
    """School type from its name: first match of MATERNELLE, then ELEMENTAIRE, else PRIMAIRE.

    Matching is on the upper-cased name, so the accented spelling and null
    names fall through to PRIMAIRE.
    """
    u = F.upper(_col(denomination))
    return (
        F.when(u.contains("MATERNELLE"), F.lit("MATERNELLE"))
        .when(u.contains("ELEMENTAIRE"), F.lit("ELEMENTAIRE"))
        .otherwise(F.lit("PRIMAIRE"))
    )


def py_round(c: Column | str, digits: int) -> Column:
    """Round a double the way Python's ``round`` does (exact binary value, ties to even).

    ``format_number`` renders the exact binary value with half-even rounding;
    the grouping commas are stripped before casting back to double.
    """
    x = _col(c)
    text = F.regexp_replace(F.format_number(x, digits), ",", "")
    return F.when(x.isNotNull() & ~F.isnan(x), text.cast("double")).otherwise(x)


def clip_lower(c: Column | str, lower: float) -> Column:
    """``max(x, lower)`` that keeps nulls null (``greatest`` would skip the null)."""
    x = _col(c)
    return F.when(x < lower, F.lit(lower)).otherwise(x)


def safe_corr(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation as an aggregate; null for a constant column or under two rows."""
    sxy = F.regr_sxy(_col(y), _col(x))
    sxx = F.regr_sxx(_col(y), _col(x))
    syy = F.regr_syy(_col(y), _col(x))
    return F.when(
        (F.regr_count(_col(y), _col(x)) >= 2) & (sxx > 0) & (syy > 0),
        F.try_divide(sxy, F.sqrt(sxx * syy)),
    )
