"""Money expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def discounted_price(price: Column | str = "l_extendedprice",
                     discount: Column | str = "l_discount") -> Column:
    """Revenue of a line after its discount: price * (1 - discount).

    Null price or discount gives a null amount, which sums ignore.
    """
    p = F.col(price) if isinstance(price, str) else price
    d = F.col(discount) if isinstance(discount, str) else discount
    return p * (F.lit(1.0) - d)
