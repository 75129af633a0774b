"""Display labels for boards and reports, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vietnamese unit word for minutes, as shown on the boards.
MINUTES_WORD = " phút"


def _round_half_up(x: Column) -> Column:
    return F.floor(x + F.lit(0.5)).cast("long")


def duration_label(minutes: Column) -> Column:
    """``16 phút`` below an hour, else ``1h 0 phút``: rounded minutes, hours split first."""
    under_hour = F.concat(_round_half_up(minutes).cast("string"), F.lit(MINUTES_WORD))
    hours = F.floor(minutes / F.lit(60.0)).cast("long")
    rest = _round_half_up(minutes - hours * F.lit(60.0))
    over_hour = F.concat(hours.cast("string"), F.lit("h "), rest.cast("string"), F.lit(MINUTES_WORD))
    return F.when(minutes < 60, under_hour).otherwise(over_hour)


def grouped_digits(amount: Column, separator: str) -> Column:
    """Whole number with a separator between each group of three digits from the right."""
    with_commas = F.format_number(amount.cast("long"), 0)
    return with_commas if separator == "," else F.translate(with_commas, ",", separator)


def one_decimal(x: Column) -> Column:
    """One decimal place, rounding the exact binary value half to even (as ``%.1f`` does)."""
    return F.call_function("format_number", x, F.lit("0.0"))
