"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation; no Python runs per row.

Times are epoch milliseconds read as wall-clock values without a time zone:
the session time zone never changes a result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ColumnOrName = Column | str

MS_PER_HOUR = 3_600_000

# The origin of epoch times, as a wall-clock timestamp without zone.
EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rate(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """100 * numerator / denominator, rounded half-up to 2 places, as a double.

    Decimal arithmetic keeps the rounding exact (23 of 160 is 14.38, where
    double arithmetic gives 14.37); a zero denominator gives NULL.
    """
    num = _col(numerator).cast("decimal(38,0)") * F.lit(100)
    return F.round(F.try_divide(num, _col(denominator).cast("decimal(38,0)")), 2).cast("double")


def count_true(c: ColumnOrName) -> Column:
    """Number of rows where a boolean is true; NULL counts as not true. Never NULL."""
    return F.count(F.when(_col(c), F.lit(1)))


def count_null(c: ColumnOrName) -> Column:
    """Number of rows where a value is NULL. Never NULL."""
    return F.count(F.when(_col(c).isNull(), F.lit(1)))


def flag(c: ColumnOrName, dtype: str = "int") -> Column:
    """1 when a boolean is true, else 0 -- false and NULL alike."""
    return F.when(_col(c), F.lit(1)).otherwise(F.lit(0)).cast(dtype)


def epoch_ms_to_timestamp(c: ColumnOrName) -> Column:
    """Epoch milliseconds to a wall-clock ``timestamp_ntz`` (NULL stays NULL)."""
    return F.timestamp_add("MILLISECOND", _col(c), F.expr(EPOCH_NTZ))


def timestamp_to_epoch_ms(c: ColumnOrName) -> Column:
    """A ``timestamp_ntz`` to epoch milliseconds, independent of the session zone."""
    delta = _col(c) - F.expr(EPOCH_NTZ)
    return (delta.cast("decimal(24,6)") * F.lit(1000)).cast("long")


def hour_of_day(ms: ColumnOrName) -> Column:
    """Hour 0-23 of an epoch-millisecond time: floor(ms / 3,600,000) mod 24."""
    return F.pmod(F.floor(_col(ms) / F.lit(MS_PER_HOUR)), F.lit(24)).cast("int")


def calendar_parts(ts: ColumnOrName) -> dict[str, Column]:
    """Hour, weekday (Sunday = 1), month and quarter of a ``timestamp_ntz``."""
    t = _col(ts)
    return {
        "hour_of_day": F.hour(t),
        "day_of_week": F.dayofweek(t),
        "month_of_year": F.month(t),
        "quarter_of_year": F.quarter(t),
    }


def cyclical(value: ColumnOrName, period: float) -> tuple[Column, Column]:
    """(sin, cos) of 2*pi*value/period with exact pi; NULL gives NULL."""
    angle = F.lit(2.0 * math.pi) * _col(value).cast("double") / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


# WGS84 ellipsoid: semi-major axis in metres and first eccentricity squared.
WGS84_A = 6378137.0
WGS84_E2 = 6.69437999014e-3


def geo_to_ecef(lat: ColumnOrName, lon: ColumnOrName) -> tuple[Column, Column, Column]:
    """Degrees to Earth-centred Earth-fixed metres on WGS84 at altitude 0."""
    phi = F.radians(_col(lat))
    lam = F.radians(_col(lon))
    n = F.lit(WGS84_A) / F.sqrt(F.lit(1.0) - F.lit(WGS84_E2) * F.pow(F.sin(phi), 2))
    x = n * F.cos(phi) * F.cos(lam)
    y = n * F.cos(phi) * F.sin(lam)
    z = n * F.lit(1.0 - WGS84_E2) * F.sin(phi)
    return x, y, z


def hash_draw(seed: int, salt: str, *cols: ColumnOrName) -> Column:
    """A uniform number in [0, 1) fixed by the row's columns, a seed and a salt.

    Unlike ``rand()``, it does not depend on partitioning or row order, so a
    re-run or a retried task draws the same. Different salts give independent
    draws for different purposes (sampling, splitting, folds).
    """
    h = F.xxhash64(F.lit(f"{salt}:{seed}"), *[_col(c) for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


ROW_KEY = "_row_key"


def with_row_key(df, name: str = ROW_KEY):
    """Add a 64-bit key made of each row's content and a number among its exact copies.

    The same rows get the same keys however they are stored, and copies are
    separate rows for random draws. Numbering the copies takes one shuffle, of
    the columns that are used later.
    """
    # Hashing skips NULLs, so which fields are NULL is hashed too.
    content = F.xxhash64(*[F.col(c) for c in df.columns], *[F.col(c).isNull() for c in df.columns])
    copy = F.row_number().over(Window.partitionBy("_content").orderBy("_content"))
    return df.withColumn("_content", content).withColumn(name, F.xxhash64("_content", copy)).drop("_content")
