"""Money arithmetic kept in exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_amount(quantity: Column, unit_price: Column) -> Column:
    """quantity x unit_price: an int times decimal(18,2) is an exact decimal(29,2).

    Null when the price is null, so sums skip it.
    """
    return quantity * unit_price


def sum_or_zero(value: Column) -> Column:
    """Sum where a group with no non-null value gives 0 instead of null."""
    return F.coalesce(F.sum(value), F.lit(0))
