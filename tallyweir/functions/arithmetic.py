"""Exact 64-bit integer arithmetic that never raises on overflow."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, pmod, try_add

from tallyweir.functions.columns import ColumnOrName, as_column

SIGN_BIT = -(2**63)


def floor_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without using floating point."""
    dividend = as_column(dividend)
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def wrapping_add(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Add with 64-bit two's-complement wraparound, matching counts in the wire format."""
    # Only operands of equal sign overflow, so flipping one sign bit makes the addition safe.
    flipped_sum = try_add(as_column(left).bitwiseXOR(SIGN_BIT), right)
    return coalesce(try_add(left, right), flipped_sum.bitwiseXOR(SIGN_BIT))


def wrapping_sum(column: ColumnOrName) -> Column:
    """Sum a column with the same overflow semantics as :func:`wrapping_add`."""
    bias = lit(Decimal(2**63))
    modulus = lit(Decimal(2**64))
    exact_sum = F.sum(as_column(column).cast("decimal(20, 0)"))
    return (pmod(exact_sum + bias, modulus) - bias).cast("long")
