"""Display texts of the dashboard: prices, signed percentages, volumes, ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickcast.functions.signals import fixed

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"


def money_text(x: Column) -> Column:
    """``$123.45``."""
    return F.concat(F.lit("$"), fixed(x, 2))


def signed_pct_text(x: Column) -> Column:
    """``+1.23%`` or ``-1.23%``."""
    text = fixed(x, 2)
    return F.concat(F.when(F.startswith(text, F.lit("-")), F.lit("")).otherwise(F.lit("+")),
                    text, F.lit("%"))


def grouped_int_text(x: Column) -> Column:
    """Whole number with ``,`` between groups of three digits."""
    return F.format_number(x, 0)


def age_text(minutes: Column) -> Column:
    """``12.5 mins ago`` under an hour, else ``3.2 hours ago``."""
    return (F.when(minutes < 60, F.concat(fixed(minutes, 1), F.lit(" mins ago")))
            .otherwise(F.concat(fixed(minutes / 60, 1), F.lit(" hours ago"))))


def timestamp_text(ts: Column) -> Column:
    return F.date_format(ts, TIMESTAMP_TEXT)


def clean_name(name: Column) -> Column:
    """Trim Unicode white space and collapse inner runs to one space."""
    trimmed = F.regexp_replace(name, r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(trimmed, r"(?U)\s+", " ")
