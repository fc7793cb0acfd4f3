"""Monetary arithmetic rounded to cents, with ties rounded away from zero (HALF_UP).

In binary floating point, 1.005 x 3 is slightly less than 3.015 and would round down, so amounts are
multiplied and summed with decimal arithmetic. NaN and infinite values propagate to the result
without failing the job.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Both types leave enough precision for a 32-bit multiplier. The first one that can hold a price
# preserves its digits.
_PRICE_TYPES = ("decimal(27,20)", "decimal(27,10)")


def decompose_decimal(amount: Column) -> tuple[Column, Column]:
    """Split a finite double's string form into an unscaled integer and a base-10 exponent."""
    amount_str = amount.cast("double").cast("string")
    mantissa, exponent = (
        F.split_part(amount_str, F.lit("E"), F.lit(part)) for part in (1, 2)
    )
    scale = F.length(F.substring_index(mantissa, ".", -1))
    unscaled = F.replace(mantissa, F.lit(".")).try_cast("bigint")
    return (
        unscaled,
        F.coalesce(F.when(exponent != "", exponent.cast("int")), F.lit(0)) - scale,
    )


def extended_price(price: Column, units: Column) -> Column:
    """Multiply a double price by an integer quantity and round to cents."""
    rounded = [
        F.round(price.try_cast(dtype) * units, 2).cast("double")
        for dtype in _PRICE_TYPES
    ]
    # A price that overflows both types has no cents, so multiply it unscaled without rounding.
    unscaled, exponent = decompose_decimal(price)
    fallback = F.concat(
        unscaled.cast("decimal(19,0)") * units, F.lit("E"), exponent
    ).cast("double")
    return F.coalesce(*rounded, fallback, price * units)


def exact_sum(amount: Column) -> Column:
    """Sum whole-cent amounts exactly, regardless of row order. Return 0 if there are none.

    Amounts of magnitude 1e26 or more overflow the decimal type and are summed as doubles.
    """
    decimal_amount = amount.try_cast("decimal(28,2)")
    sums = [
        F.sum(decimal_amount).cast("double"),
        F.sum(F.when(decimal_amount.isNull(), amount)),
    ]
    decimal_sum, overflow_sum = (F.coalesce(subtotal, F.lit(0.0)) for subtotal in sums)
    return decimal_sum + overflow_sum


@dataclass(frozen=True)
class RoundedMean:
    """Exact column mean rounded to two decimals, with support for adding and retracting rows.

    Unscaled values with the same base-10 exponent are summed as integers. Doubles have a few
    hundred possible exponents and real amounts use two or three, so each group needs only a few
    partial sums at any magnitude. NaN, infinities and null are stored in place of the exponent and
    are only counted.
    """

    column: str

    @property
    def power(self) -> str:
        """Name of the exponent column, used as a grouping key."""
        return f"{self.column}_power"

    @property
    def digits(self) -> str:
        """Name of the unscaled value column to sum."""
        return f"{self.column}_digits"

    def terms(self, sign: int) -> list[Column]:
        """Return a row's `power` and signed `digits` columns. A `sign` of -1 retracts the row."""
        value = F.col(self.column).cast("double")
        unscaled, exponent = decompose_decimal(value)
        return [
            F.when(F.abs(value) < math.inf, exponent)
            .otherwise(value)
            .alias(self.power),
            F.coalesce(unscaled * sign, F.lit(0))
            .cast("decimal(28,0)")
            .alias(self.digits),
        ]

    def result(self, count_col: str) -> Column:
        """Aggregate a group's partial sums into its mean, or null if it has no values.

        `count_col` holds the row count of each partial sum.
        """
        fields = {"power": self.power, "digits": self.digits, "rows": count_col}
        partial_sum = F.struct(
            *[F.col(name).alias(field) for field, name in fields.items()]
        )

        # Nested so that it is pickled by value and executors do not need this library installed.
        def compute_mean(sums: list[dict]) -> float | None:
            non_finite = [s["power"] for s in sums if not math.isfinite(s["power"])]
            if non_finite or not sums:
                return sum(non_finite) if sums else None
            total = sum(
                int(s["digits"]) * Fraction(10) ** int(s["power"]) for s in sums
            )
            cents = math.floor(
                abs(total) * 100 / sum(s["rows"] for s in sums) + Fraction(1, 2)
            )
            return (cents if total > 0 else -cents) / 100

        @F.arrow_udf("double")
        def mean_udf(groups: pa.Array) -> pa.Array:
            return pa.array(map(compute_mean, groups.to_pylist()), pa.float64())

        return mean_udf(
            F.collect_list(F.when(F.col(self.power).isNotNull(), partial_sum))
        )
