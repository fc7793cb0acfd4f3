"""Safe division, bucketing into named bands, and checks for missing or non-finite values."""

import sys
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_missing(value: Column) -> Column:
    """Check whether a value is null or NaN."""
    return value.isNull() | F.isnan(value)


def is_finite(value: Column) -> Column:
    """Check whether a value is neither NaN nor infinite. Return null for null input."""
    return F.abs(value) < float("inf")


def is_infinite(value: Column) -> Column:
    """Check whether a value is positive or negative infinity. Return false for null input."""
    return F.abs(value).eqNullSafe(float("inf"))


def clamp_to_finite(value: Column) -> Column:
    """Clamp infinities to the finite double range, since Spark ML rejects them."""
    return F.when(is_infinite(value), F.signum(value) * sys.float_info.max).otherwise(
        value
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is null, zero or negative."""
    return F.when(denominator > 0, numerator / denominator).otherwise(0.0)


@dataclass(frozen=True)
class Bands:
    """Named numeric ranges: ascending `(upper bound, name)` pairs and a final catch-all band."""

    below: tuple[tuple[float, str], ...]
    rest: str

    @property
    def names(self) -> list[str]:
        """Band names, from the lowest band to the highest."""
        return [name for _, name in self.below] + [self.rest]

    def of(self, value: Column) -> Column:
        """Return a value's band. Upper bounds are exclusive; null and NaN map to the last band."""
        candidates = [
            F.when(value < upper_bound, name) for upper_bound, name in self.below
        ]
        return F.coalesce(*candidates, F.lit(self.rest))
