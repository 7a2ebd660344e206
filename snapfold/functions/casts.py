"""Exact conversion of measure text to numbers.

Payload measures arrive as text (quoted numbers, or bare literals kept as their
literal text).  A value is converted only when it can be held exactly: integer
fields take ``-?digits`` that fit the type; decimal fields take
``-?digits(.digits)?`` with no more fractional digits than the scale and no
more integer digits than the precision allows.  Anything else converts to NULL
and is reported as not ok, never rounded.  Built on ``try_cast`` so it stays
inside whole-stage codegen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
PRICE_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"


@dataclass(frozen=True)
class Measure:
    """One payload measure: its key, its column, and its exact target type."""

    key: str
    column: str
    data_type: str
    integer: bool
    scale: int


# The five measures: payload key, column name and type, in log column order.
MEASURES: tuple[Measure, ...] = (
    Measure("currentBlocks", "current_blocks", "bigint", True, 0),
    Measure("difficulty", "difficulty", "decimal(38,18)", False, 18),
    Measure("reward", "reward", "decimal(38,18)", False, 18),
    Measure("networkhashrate", "hash_rate", "decimal(38,0)", True, 0),
    Measure("avgHash", "avg_hash_rate", "decimal(38,8)", False, 8),
)
MEASURE_COLUMNS: tuple[str, ...] = tuple(m.column for m in MEASURES)
MEASURE_BY_KEY = {m.key: m for m in MEASURES}


def _fraction_digits(text: Column) -> Column:
    return F.length(F.regexp_extract(text, r"\.([0-9]+)\z", 1))


def exact_number(text: Column, data_type: str, integer: bool, scale: int) -> Column:
    """``text`` converted to ``data_type`` when exact, else NULL."""
    if integer:
        shaped = text.rlike(INTEGER_PATTERN)
    else:
        shaped = text.rlike(DECIMAL_PATTERN) & (_fraction_digits(text) <= scale)
    return F.when(shaped, text.try_cast(data_type))


def measure_value(text: Column, measure: Measure) -> Column:
    """Exact value of one measure's text, NULL when absent or not exact."""
    return exact_number(text, measure.data_type, measure.integer, measure.scale)


def price_value(text: Column) -> Column:
    """A price's text as a double, NULL when absent or not a plain decimal number."""
    return F.when(text.rlike(PRICE_PATTERN), text.try_cast("double"))


def measure_ok(text: Column, measure: Measure) -> Column:
    """True when the text is NULL or converts exactly."""
    return text.isNull() | measure_value(text, measure).isNotNull()


def cast_integer_text(text: Column, data_type: str = "decimal(38,0)") -> Column:
    """Whole-number text to an exact integer; ``"1.5"`` gives NULL, not 2."""
    return exact_number(text, data_type, True, 0)


def cast_decimal_text(text: Column, precision: int, scale: int) -> Column:
    """Decimal text to an exact ``decimal(precision, scale)``, NULL if it would round."""
    return exact_number(text, f"decimal({precision},{scale})", False, scale)
