"""Small column expressions used across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: str | Column) -> Column:
    """Trimmed, lower-cased text; used wherever codes arrive with odd case or spaces."""
    return F.lower(F.trim(col(c)))


def money(c: str | Column) -> Column:
    """A double amount as an exact two-decimal value, so sums do not drift."""
    return col(c).cast(MONEY)


def exact_sum(c: str | Column) -> Column:
    """Exact decimal sum of a money column; null when every value is null."""
    return F.sum(money(c)).cast(MONEY)


def round_half_up(c: str | Column, scale: int) -> Column:
    """Half-up rounding done on the decimal value, not on the binary double."""
    return F.round(col(c).cast("decimal(38,12)"), scale).cast("double")


def uniform(seed: int | str, *keys: str | Column) -> Column:
    """A repeatable uniform draw in [0, 1) from a seed and row keys.

    It depends only on the values, never on partitioning or task order, so reruns and
    different cluster layouts give the same draws.
    """
    h = F.xxhash64(F.lit(str(seed)), *[col(k) for k in keys])
    return F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)


def normal(seed: int | str, *keys: str | Column) -> Column:
    """A repeatable standard normal draw (Box-Muller on two independent uniforms)."""
    u1 = uniform(f"{seed}:n1", *keys)
    u2 = uniform(f"{seed}:n2", *keys)
    return F.sqrt(-2.0 * F.log(1.0 - u1)) * F.cos(2.0 * 3.141592653589793 * u2)


def mask(c: Column, blank: Column) -> Column:
    """``c`` set to null where ``blank`` is true; other values pass unchanged."""
    return F.when(blank, F.lit(None)).otherwise(c)
