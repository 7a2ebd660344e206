"""Exact arithmetic on wide decimals.

Spark widens ``decimal(38,18) - decimal(38,18)`` to 39 digits and then drops
one fractional digit to fit 38, rounding the result.  :func:`exact_difference`
subtracts the unscaled integers instead (``decimal(38,0)``, no fractional digit
to lose) and puts the point back, so the result keeps every digit or, if it
needs more integer digits than the type has, is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _unscaled(value: Column, scale: int) -> Column:
    text = value.cast(f"decimal(38,{scale})").cast("string")
    return F.regexp_replace(text, r"\.", "").try_cast("decimal(38,0)")


def exact_difference(a: Column, b: Column, scale: int = 18) -> Column:
    """``a - b`` as ``decimal(38, scale)`` without rounding; NULL on overflow."""
    d = F.try_subtract(_unscaled(a, scale), _unscaled(b, scale))
    digits = F.abs(d).cast("string")
    padded = F.when(F.length(digits) > scale, digits).otherwise(F.lpad(digits, scale + 1, "0"))
    n = F.length(padded)
    text = F.concat(F.when(d < 0, F.lit("-")).otherwise(F.lit("")),
                    padded.substr(F.lit(1), n - F.lit(scale)),
                    F.lit("."),
                    padded.substr(n - F.lit(scale - 1), F.lit(scale)))
    return F.when(d.isNotNull(), text.try_cast(f"decimal(38,{scale})"))
