"""The incident table schema and the column groups the operators share."""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 incident columns in file order, with their warehouse types
# (times are epoch milliseconds without a time zone).
INCIDENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.LongType()),
    ("case_number", T.StringType()),
    ("date", T.LongType()),
    ("block", T.StringType()),
    ("iucr", T.StringType()),
    ("primary_type", T.StringType()),
    ("description", T.StringType()),
    ("location_description", T.StringType()),
    ("arrest", T.BooleanType()),
    ("domestic", T.BooleanType()),
    ("beat", T.StringType()),
    ("district", T.IntegerType()),
    ("ward", T.IntegerType()),
    ("community_area", T.IntegerType()),
    ("fbi_code", T.StringType()),
    ("x_coordinate", T.IntegerType()),
    ("y_coordinate", T.IntegerType()),
    ("year", T.IntegerType()),
    ("updated_on", T.LongType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("location", T.StringType()),
]

INCIDENT_COLUMNS: list[str] = [name for name, _ in INCIDENT_FIELDS]

WAREHOUSE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in INCIDENT_FIELDS])

TIME_COLUMNS = ("date", "updated_on")

# Staging form: the two times are timestamps without zone instead of epoch milliseconds.
STAGING_SCHEMA = T.StructType(
    [
        T.StructField(n, T.TimestampNTZType() if n in TIME_COLUMNS else t, True)
        for n, t in INCIDENT_FIELDS
    ]
)

# Columns the staging load declares NOT NULL.
NOT_NULL_COLUMNS = ("primary_type", "arrest", "domestic")

# Maximum text lengths of the staging load, in characters.
MAX_LENGTHS: dict[str, int] = {
    "case_number": 20,
    "block": 200,
    "iucr": 10,
    "primary_type": 50,
    "description": 300,
    "location_description": 100,
    "beat": 10,
    "fbi_code": 10,
    "location": 300,
}

# Columns stored as SMALLINT in staging: their values must lie in the 16-bit range.
SMALLINT_COLUMNS = ("district", "ward", "community_area", "year")
SMALLINT_MIN, SMALLINT_MAX = -32768, 32767

# The modelling columns.
CATEGORICAL_COLUMNS = ["primary_type", "iucr", "location_description", "beat"]
NUMERIC_FILL_COLUMNS = ["district", "community_area", "x_coordinate", "y_coordinate"]

# The city box that every position should fall in (degrees, ends included).
CITY_BOX = {"lat_min": 41.6, "lat_max": 42.1, "lon_min": -87.9, "lon_max": -87.5}

# The year span the data is expected to cover.
EXPECTED_FIRST_YEAR, EXPECTED_LAST_YEAR = 2001, 2026


def simple_type_name(data_type: T.DataType) -> str:
    """The engine's short type name, such as bigint, int, string or double."""
    return data_type.simpleString()
