"""Column-level building blocks.

Everything here returns a ``Column`` made of built-in functions, so it stays
inside whole-stage code generation; nothing calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditpanel.schema import NEGATIVE_WEIGHT


# Largest finite half-precision value is 65504; anything at or beyond the
# rounding midpoint to the next (non-existent) step, 65520, overflows.
HALF_OVERFLOW = 65520.0
_HALF_MIN_EXPONENT = -14
_HALF_MANTISSA_BITS = 10


def _null_double() -> Column:
    return F.lit(None).cast("double")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; every other value, infinities included, is kept."""
    return F.nanvl(_col(c).cast("double"), _null_double())


def is_missing(c) -> Column:
    """True for NULL or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def half_precision(c) -> Column:
    """Round a double to the nearest IEEE binary16 value, returned as a double.

    Ties go to even, subnormals are kept, magnitudes of 65520 or more (and
    infinities) become infinity of the same sign, NaN becomes NULL.
    """
    x = nan_to_null(c)
    ax = F.abs(x)
    # Binary exponent of |x| from log2, corrected for rounding in the logarithm.
    e0 = F.floor(F.log2(ax))
    e1 = F.when(F.pow(F.lit(2.0), e0) > ax, e0 - 1).otherwise(e0)
    e = F.when(F.pow(F.lit(2.0), e1 + 1) <= ax, e1 + 1).otherwise(e1)
    exponent = F.greatest(e, F.lit(_HALF_MIN_EXPONENT))
    ulp = F.pow(F.lit(2.0), exponent - _HALF_MANTISSA_BITS)
    rounded = F.rint(x / ulp) * ulp
    return (
        F.when(x.isNull(), _null_double())
        .when(x == 0.0, x)
        .when(ax >= HALF_OVERFLOW, F.signum(x) * F.lit(float("inf")))
        .otherwise(rounded)
    )


def parse_statement_date(c) -> Column:
    """Read a statement date written ``YYYY-MM-DD`` or ``YYYY/MM/DD``.

    Anything else, including impossible calendar dates, gives NULL.
    """
    s = _col(c)
    dashed = s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    slashed = s.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$")
    return (
        F.when(dashed, F.try_to_date(s, "yyyy-MM-dd"))
        .when(slashed, F.try_to_date(s, "yyyy/MM/dd"))
    )


def class_weight(target, negative_weight: int = NEGATIVE_WEIGHT) -> Column:
    """Weight of a labelled customer in the ranking metric."""
    return F.when(_col(target) == 0, F.lit(negative_weight)).otherwise(F.lit(1)).cast("long")


def draw_hash(*parts) -> Column:
    """A non-negative 63-bit pseudo-random number from the given values.

    ``xxhash64`` of the row's own identifiers, so a draw never depends on
    partitioning, input order or which executor computes it.
    """
    return F.xxhash64(*[_col(p) if not isinstance(p, (int, float)) else F.lit(p) for p in parts]) \
        .bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def prefix_number(c, nbytes: int = 6) -> Column:
    """A double that never decreases as the string ``c`` grows in byte order.

    Built from the first ``nbytes`` UTF-8 bytes (zero padded); it serves as a
    numeric range key for strings, exact up to 6 bytes.
    """
    b = F.substring(F.encode(_col(c), "UTF-8"), 1, nbytes)
    padded = F.rpad(b, nbytes, F.unhex(F.lit("00")))
    return F.conv(F.hex(padded), 16, 10).cast("double")
