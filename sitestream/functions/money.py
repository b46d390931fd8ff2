"""Money: 32-bit amounts valued to the cent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(value: Column | str, precision: int = 18) -> Column:
    """Amount rounded half up to cents as a decimal; null if absent or too large."""
    col = F.col(value) if isinstance(value, str) else value
    return F.round(col.cast("double"), 2).try_cast(f"decimal({precision},2)")
