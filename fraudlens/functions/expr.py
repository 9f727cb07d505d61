"""Small column-expression helpers shared by every operator.

All helpers return native Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def np_round(c: str | Column, digits: int) -> Column:
    """Round half to even on the scaled double, the way NumPy and pandas do.

    ``rint(x * 10^d) / 10^d`` reproduces NumPy bit for bit, whereas Spark's
    ``round`` (half up on the decimal value) and ``bround`` differ on values
    whose scaled double lands just beside a half.
    """
    scale = float(10**digits)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def half_up_decimal(c: str | Column, precision: int = 5, scale: int = 2) -> Column:
    """Cast to a decimal, which rounds half up like a SQL ``CAST(... AS DECIMAL)``."""
    return col_of(c).cast(f"decimal({precision},{scale})")


def pct_rate(numerator: str | Column, denominator: str | Column, precision: int = 5, scale: int = 2) -> Column:
    """``100 * numerator / denominator`` as a decimal rounded half up; null on a zero divisor.

    Both are whole numbers. The rounding is done on the integer quotient, so
    a rate just below a half is never rounded twice.
    """
    num, den = col_of(numerator).cast("bigint"), col_of(denominator).cast("bigint")
    scaled = num * (2 * 100 * 10**scale) + den
    whole = F.round((scaled - scaled % (den * 2)) / (den * 2))
    return F.when(den != 0, (whole / float(10**scale)).cast(f"decimal({precision},{scale})"))


def mean_2dp(total: str | Column, count: str | Column) -> Column:
    """The mean of two-decimal values of at least 0 from their decimal sum, rounded half up once; null if there are none."""
    cents, n = (col_of(total) * 100).cast("bigint"), col_of(count).cast("bigint")
    scaled = cents * 2 + n
    whole = F.round((scaled - scaled % (n * 2)) / (n * 2))
    return F.when(n != 0, (whole / 100.0).cast("decimal(5,2)"))


def safe_div(numerator: str | Column, denominator: str | Column, default: float | None = 0.0) -> Column:
    """Double division that yields ``default`` when the divisor is zero or null."""
    q = F.try_divide(col_of(numerator).cast("double"), col_of(denominator).cast("double"))
    return q if default is None else F.coalesce(q, F.lit(default))


def clip(c: str | Column, lo: float | Column | None, hi: float | Column | None) -> Column:
    """Clip into ``[lo, hi]`` keeping nulls null (``least``/``greatest`` would skip them)."""
    x = col_of(c)
    out = x
    if lo is not None:
        lo_c = lo if isinstance(lo, Column) else F.lit(lo)
        out = F.when(out < lo_c, lo_c).otherwise(out)
    if hi is not None:
        hi_c = hi if isinstance(hi, Column) else F.lit(hi)
        out = F.when(out > hi_c, hi_c).otherwise(out)
    return F.when(x.isNull(), F.lit(None)).otherwise(out)


def bucketize(
    c: str | Column,
    edges: Sequence[float],
    labels: Sequence[str],
    include_lowest: bool = False,
    default: str | None = "nan",
) -> Column:
    """Right-closed binning: label ``i`` covers ``(edges[i], edges[i+1]]``.

    With ``include_lowest`` the first bin also takes its lower edge. Values
    outside every bin, and nulls, get ``default``.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("bucketize needs one more edge than labels")
    x = col_of(c)
    expr = None
    for i, label in enumerate(labels):
        lo, hi = edges[i], edges[i + 1]
        lower_ok = (x >= F.lit(lo)) if (include_lowest and i == 0) else (x > F.lit(lo))
        cond = lower_ok & (x <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def keyed_hash64(key: str | Column, salt: str) -> Column:
    """Repeatable 64-bit hash of a key under a salt (``xxhash64``, computed in the JVM)."""
    return F.xxhash64(F.lit(salt), col_of(key))


def keyed_uniform(key: str | Column, salt: str) -> Column:
    """Repeatable uniform draw in ``[0, 1)`` keyed on a value and a salt.

    The top 53 bits of a salted 64-bit hash, scaled to ``[0, 1)``. Unlike
    ``rand(seed)`` the draw depends only on the key, so it is the same
    whatever the partitioning, the executor count or a task retry.
    """
    return F.shiftrightunsigned(keyed_hash64(key, salt), 11).cast("double") / F.lit(float(2**53))


def keyed_pick(key: str | Column, salt: str, n: str | Column) -> Column:
    """0-based index in ``[0, n)`` drawn repeatably from a key."""
    return F.floor(keyed_uniform(key, salt) * col_of(n).cast("double")).cast("int")


def map_literal(mapping: dict) -> Column:
    """A ``map<k, v>`` literal column from a Python dict, keys in sorted order."""
    args: list[Column] = []
    for k in sorted(mapping):
        args.append(F.lit(k))
        args.append(F.lit(mapping[k]))
    return F.create_map(*args)
