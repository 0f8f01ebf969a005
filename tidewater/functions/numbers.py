"""Number parsing and exact money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact type used for money: 37 digits leave room for one subtraction without
# losing the 18-digit scale (38 digits would drop to scale 17).
EXACT = "decimal(37,18)"
#: Digits with an optional sign, point and exponent; casts alone also take type suffixes and hexadecimal.
NUMBER = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str, data_type: str = "double") -> Column:
    """Trimmed text read as ``data_type``; anything that is not such a number is null.

    ``"12.5"`` is not an ``int``; ``"1,234"``, ``"12d"``, ``"0x1p3"`` and ``"NaN"``
    are not numbers.
    """
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(NUMBER), text.try_cast(data_type))


def to_exact(c: Column | str) -> Column:
    """Text or number as an exact decimal, taken as written (``1.005`` stays ``1.005``)."""
    return parse_number(c, EXACT)


def exact_subtract(a: Column | str, b: Column | str) -> Column:
    """``a - b`` computed in decimal and returned as double, so 0.3 - 0.1 is 0.2."""
    return (to_exact(a) - to_exact(b)).cast("double")


def round_half_up(c: Column | str, digits: int = 0, divisor: int | None = None) -> Column:
    """Half-up rounding of the exact value, optionally after dividing by ``divisor``."""
    x = to_exact(c)
    if divisor is not None:
        x = x / F.lit(divisor)
    return F.round(x, digits).cast("double")
