"""Null-safe arithmetic, hashing keys, banding and great-circle distance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in miles and the mile-to-kilometre factor used for great-circle distances.
EARTH_RADIUS_MI = 3961.0
KM_PER_MILE = 1.60934

# Default text standing in for a NULL field inside a surrogate key.
KEY_NULL_SENTINEL = "_surrogate_key_null_"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_add(*cols) -> Column:
    """Sum with NULL read as 0; all NULL gives 0."""
    return reduce(lambda a, b: a + b, [F.coalesce(_col(c), F.lit(0)) for c in cols])


def safe_subtract(*cols) -> Column:
    """First minus the rest, NULL read as 0."""
    parts = [F.coalesce(_col(c), F.lit(0)) for c in cols]
    return reduce(lambda a, b: a - b, parts)


def safe_divide(numerator, denominator) -> Column:
    """Fractional division, NULL when the divisor is 0 or either side is NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def width_bucket(c, min_value: float, max_value: float, num_buckets: int) -> Column:
    """Equal-width histogram bucket: 0 below ``min_value``, ``num_buckets + 1`` at or above
    ``max_value``, NULL for NULL."""
    return F.width_bucket(_col(c), F.lit(min_value), F.lit(max_value), F.lit(num_buckets))


def surrogate_key(*cols, null_sentinel: str = KEY_NULL_SENTINEL) -> Column:
    """Lower-case hex MD5 of the fields rendered as text and joined by '-'; a NULL field is
    rendered as ``null_sentinel``. Dates render as yyyy-MM-dd, decimals with their scale."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(null_sentinel)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def band(c, bands, default: str) -> Column:
    """Label by the first ``(threshold, label)`` whose threshold the value exceeds;
    anything else (NULL included) gets ``default``."""
    expr = None
    for threshold, label in bands:
        cond = _col(c) > F.lit(threshold)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def haversine_distance(lat1, lon1, lat2, lon2, unit: str = "mi") -> Column:
    """Great-circle distance on a sphere of radius 3961 miles, in miles or kilometres."""
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', not {unit!r}")
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    miles = F.lit(2 * EARTH_RADIUS_MI) * F.asin(F.sqrt(a))
    return miles * F.lit(KM_PER_MILE) if unit == "km" else miles
