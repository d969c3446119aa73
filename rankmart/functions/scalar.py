"""Scalar column expressions: keys, NULL-safe arithmetic, buckets, distances, slugs, rounding.

All are compositions of built-in functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text that stands for NULL inside a surrogate key (non-legacy mode).
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"

#: Earth radius in miles and the miles-to-kilometres factor of the great-circle distance.
EARTH_RADIUS_MILES = 3961
MILES_TO_KM = 1.60934


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(fields: Sequence[Column | str], legacy_null: bool = False) -> Column:
    """Lower-case hex MD5 of the fields' text joined by '-' (the separator is not escaped).

    A NULL field becomes '' in legacy mode, else a fixed marker string.
    """
    null_text = F.lit("") if legacy_null else F.lit(SURROGATE_NULL)
    parts = [F.coalesce(_col(f).cast("string"), null_text) for f in fields]
    return F.md5(F.concat_ws("-", *parts))


def safe_add(fields: Sequence[Column | str]) -> Column:
    """Sum with NULL counted as 0; all NULL gives 0."""
    return reduce(lambda a, b: a + b, [F.coalesce(_col(f), F.lit(0)) for f in fields])


def safe_subtract(fields: Sequence[Column | str]) -> Column:
    """First field minus the others, NULL counted as 0."""
    if isinstance(fields, (str, Column)) or len(fields) < 1:
        raise TypeError("safe_subtract needs a list of fields")
    return reduce(lambda a, b: a - b, [F.coalesce(_col(f), F.lit(0)) for f in fields])


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Quotient as a double, NULL instead of an error on a zero (or NULL) denominator."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def width_bucket(expr: Column | str, min_value: float, max_value: float, num_buckets: int) -> Column:
    """Equal-width bucket: 0 below the range, n + 1 at or above its top (NaN too), NULL for NULL."""
    e = _col(expr)
    inner = F.floor((e - F.lit(min_value)) / F.lit(max_value - min_value) * F.lit(num_buckets)) + 1
    return (
        F.when(e.isNull(), F.lit(None))
        .when(e < F.lit(min_value), F.lit(0))
        .when(e >= F.lit(max_value), F.lit(num_buckets + 1))
        .otherwise(inner)
        .cast("long")
    )


def haversine_distance(lat1, lon1, lat2, lon2, unit: str = "mi") -> Column:
    """Great-circle distance with a 3961-mile radius; ``unit`` is 'mi' or 'km'."""
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', not {unit!r}")
    la1, lo1, la2, lo2 = (F.radians(_col(c)) for c in (lat1, lon1, lat2, lon2))
    a = F.pow(F.sin((la2 - la1) / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2)
    miles = F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.sqrt(a))
    return miles * F.lit(MILES_TO_KM) if unit == "km" else miles


def slugify(text: Column | str) -> Column:
    """Identifier-safe slug: lower-case, runs of spaces/dashes -> '_', drop all but [a-z0-9_],
    prefix '_' to a leading digit; NULL or '' gives ''."""
    s = F.lower(F.coalesce(_col(text), F.lit("")))
    s = F.regexp_replace(s, "[ -]+", "_")
    s = F.regexp_replace(s, "[^a-z0-9_]", "")
    return F.regexp_replace(s, "^([0-9])", "_$1")


def intervals_between(start: Column | str, end: Column | str, datepart: str = "day") -> Column:
    """Number of ``datepart`` boundaries crossed from start to end (both truncated first).

    Weeks count Monday boundaries. Negative when end precedes start; NULL if either is NULL.
    """
    part = datepart.upper()
    a = F.date_trunc(datepart, _col(start).cast("timestamp_ntz")).cast("timestamp_ntz")
    b = F.date_trunc(datepart, _col(end).cast("timestamp_ntz")).cast("timestamp_ntz")
    return F.timestamp_diff(part, a, b).cast("long")


def round_half_away(x: Column | str, digits: int = 4) -> Column:
    """Round as ``round(x * 10^d) / 10^d`` with the product in double precision.

    Rounding the scaled double (half away from zero) matches engines that round the binary value:
    0.00015 gives 0.0001, where ``round(x, 4)`` on its decimal text gives 0.0002. NaN stays NaN.
    """
    scale = float(10**digits)
    return F.round(_col(x).cast("double") * F.lit(scale), 0) / F.lit(scale)


def strip_unicode(text: Column | str) -> Column:
    """Strip leading and trailing whitespace, Unicode-aware (tabs, CR, no-break spaces too)."""
    return F.regexp_replace(_col(text), r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")
