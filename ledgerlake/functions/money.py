"""Money arithmetic in exact decimals.

Sums of doubles depend on the order of addition, so amounts are rounded
half up to cents first and summed as decimals.  The double is widened to a
decimal through its shortest decimal text, so 1.005 rounds to 1.01.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
_WIDE = "decimal(38,18)"


def cents(amount: Column | str) -> Column:
    """Round an amount half up to cents as DECIMAL(18,2).

    NaN, infinities and amounts of 10**16 or more, which no account can hold,
    give null instead of an error that would stop a stream for good.
    """
    c = F.col(amount) if isinstance(amount, str) else amount
    finite = c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    return F.when(finite, F.round(c.try_cast(_WIDE), 2).try_cast(MONEY))


def sum_cents(amount: Column | str) -> Column:
    """Exact sum of amounts rounded to cents; 0 when there is nothing to add."""
    return F.coalesce(F.sum(cents(amount)), F.lit(0)).cast(MONEY)
