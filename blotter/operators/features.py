"""Row-level feature operators: time decoding, analysis and model views, fills,
cyclical and geospatial encodings.

All are narrow projections with built-in expressions: no shuffle, no Python
per row. The two encodings are also ML ``Transformer`` stages whose settings
are ``Param``s, so a saved pipeline keeps them.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.expressions import (
    ROW_KEY,
    calendar_parts,
    cyclical,
    epoch_ms_to_timestamp,
    flag,
    geo_to_ecef,
    hour_of_day,
)
from blotter.operators.analysis import complete_rows
from blotter.schema import CATEGORICAL_COLUMNS, INCIDENT_COLUMNS, NUMERIC_FILL_COLUMNS

UNKNOWN = "Unknown"


def _passthrough(df: DataFrame) -> list[str]:
    """Internal per-row key, kept through projections when present."""
    return [ROW_KEY] if ROW_KEY in df.columns else []


def filter_complete(incidents: DataFrame) -> DataFrame:
    """Rows with a time and a position, all 22 columns unchanged; repeats stay."""
    return complete_rows(incidents)


def decoded_time(date_col: str = "date") -> dict[str, F.Column]:
    """crime_date and its calendar parts from an epoch-millisecond column."""
    ts = epoch_ms_to_timestamp(date_col)
    parts = calendar_parts(ts)
    return {
        "crime_date": ts,
        "hour_of_day": hour_of_day(date_col),
        "day_of_week": parts["day_of_week"],
        "month_of_year": parts["month_of_year"],
        "quarter_of_year": parts["quarter_of_year"],
    }


def decode_incident_time(incidents: DataFrame) -> DataFrame:
    """id, the wall-clock incident time and its hour, weekday, month and quarter."""
    cols = decoded_time()
    return incidents.select("id", *[c.alias(n) for n, c in cols.items()])


DECODE_INCIDENT_TIME_SQL = """
SELECT id, epoch_ms(date) AS crime_date, hour(epoch_ms(date))::INTEGER AS hour_of_day,
       (dayofweek(epoch_ms(date)) + 1)::INTEGER AS day_of_week,
       month(epoch_ms(date))::INTEGER AS month_of_year, quarter(epoch_ms(date))::INTEGER AS quarter_of_year
FROM incident_records
"""

FEATURE_VIEW_COLUMNS = [c for c in INCIDENT_COLUMNS if c not in ("date", "updated_on")] + [
    "crime_date", "hour_of_day", "day_of_week", "month_of_year", "quarter_of_year",
    "hour_sin", "hour_cos", "day_sin", "day_cos", "arrest_flag",
]


_TIME = "timestampadd(MILLISECOND, date, TIMESTAMP_NTZ '1970-01-01 00:00:00')"
_HOUR = "CAST(pmod(floor(date / 3600000), 24) AS INT)"
#: What the analysis view adds to the stored columns, as Spark SQL (times are epoch milliseconds).
FEATURE_VIEW_EXPRESSIONS = {
    "crime_date": _TIME,
    "hour_of_day": _HOUR,
    "day_of_week": f"dayofweek({_TIME})",
    "month_of_year": f"month({_TIME})",
    "quarter_of_year": f"quarter({_TIME})",
    "hour_sin": f"sin(2 * pi() * {_HOUR} / 24)",
    "hour_cos": f"cos(2 * pi() * {_HOUR} / 24)",
    "day_sin": f"sin(2 * pi() * dayofweek({_TIME}) / 7)",
    "day_cos": f"cos(2 * pi() * dayofweek({_TIME}) / 7)",
    "arrest_flag": "CASE WHEN arrest THEN 1 ELSE 0 END",
}


def feature_view(incidents: DataFrame) -> DataFrame:
    """The 30-column analysis view over located, dated rows.

    The source columns without the two raw times, the decoded time and its
    calendar parts, cyclical hour (period 24) and weekday (period 7), and a
    0/1 arrest flag in which NULL counts as 0.
    """
    base = [c for c in INCIDENT_COLUMNS if c not in ("date", "updated_on")]
    return complete_rows(incidents).select(
        *base, *[F.expr(e).alias(n) for n, e in FEATURE_VIEW_EXPRESSIONS.items()], *_passthrough(incidents)
    )


def _sincos_sql(x: str, period: int) -> str:
    return f"sin(2 * pi() * {x} / {period}) AS {{p}}_sin, cos(2 * pi() * {x} / {period}) AS {{p}}_cos"


_COMPLETE_SQL = "date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL"

FILTER_COMPLETE_SQL = f"SELECT * FROM incident_records WHERE {_COMPLETE_SQL}"

FEATURE_VIEW_SQL = f"""
WITH t AS (
  SELECT *, epoch_ms(date) AS crime_date,
         hour(epoch_ms(date))::INTEGER AS hour_of_day,
         (dayofweek(epoch_ms(date)) + 1)::INTEGER AS day_of_week,
         month(epoch_ms(date))::INTEGER AS month_of_year,
         quarter(epoch_ms(date))::INTEGER AS quarter_of_year
  FROM incident_records WHERE {_COMPLETE_SQL})
SELECT {", ".join(c for c in INCIDENT_COLUMNS if c not in ("date", "updated_on"))},
       crime_date, hour_of_day, day_of_week, month_of_year, quarter_of_year,
       {_sincos_sql("hour_of_day", 24).format(p="hour")},
       {_sincos_sql("day_of_week", 7).format(p="day")},
       CASE WHEN arrest THEN 1 ELSE 0 END AS arrest_flag
FROM t
"""

MODEL_INPUT_COLUMNS = [
    "id", "primary_type", "iucr", "location_description", "beat", "district", "community_area",
    "x_coordinate", "y_coordinate", "latitude", "longitude", "domestic",
    "hour_of_day", "day_of_week", "month", "label",
]


def model_input(incidents: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The modelling columns of located, dated rows, and those to ``keep``; nothing is filled here.

    ``domestic`` and ``label`` (from ``arrest``) are 1.0 when true and 0.0
    when false or NULL.
    """
    t = decoded_time()
    return complete_rows(incidents).select(
        "id",
        *CATEGORICAL_COLUMNS,
        F.col("district").cast("int").alias("district"),
        F.col("community_area").cast("int").alias("community_area"),
        *[F.col(c).cast("double").alias(c) for c in ("x_coordinate", "y_coordinate", "latitude", "longitude")],
        flag("domestic", "double").alias("domestic"),
        t["hour_of_day"].alias("hour_of_day"),
        t["day_of_week"].alias("day_of_week"),
        t["month_of_year"].alias("month"),
        flag("arrest", "double").alias("label"),
        *keep,
        *_passthrough(incidents),
    )


MODEL_INPUT_SQL = f"""
SELECT id, primary_type, iucr, location_description, beat, district::INTEGER AS district,
       community_area::INTEGER AS community_area, x_coordinate::DOUBLE AS x_coordinate,
       y_coordinate::DOUBLE AS y_coordinate, latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude,
       CASE WHEN domestic THEN 1.0 ELSE 0.0 END::DOUBLE AS domestic,
       hour(epoch_ms(date))::INTEGER AS hour_of_day,
       (dayofweek(epoch_ms(date)) + 1)::INTEGER AS day_of_week,
       month(epoch_ms(date))::INTEGER AS month,
       CASE WHEN arrest THEN 1.0 ELSE 0.0 END::DOUBLE AS label
FROM incident_records WHERE {_COMPLETE_SQL}
"""

# Fills as one SQL statement, so that a fitted pipeline saves them with its
# other stages; columns other than the eight filled ones pass through.
FILL_MISSING_STATEMENT = (
    "SELECT * EXCEPT (" + ", ".join(CATEGORICAL_COLUMNS + NUMERIC_FILL_COLUMNS) + "), "
    + ", ".join(f"coalesce({c}, '{UNKNOWN}') AS {c}" for c in CATEGORICAL_COLUMNS)
    + ", "
    + ", ".join(f"coalesce(CAST({c} AS DOUBLE), -1.0D) AS {c}" for c in NUMERIC_FILL_COLUMNS)
    + " FROM __THIS__"
)


def fill_missing(rows: DataFrame) -> DataFrame:
    """NULL categories become 'Unknown'; NULL area codes and coordinates -1.0.

    The four filled numeric columns become doubles. Empty or blank text is
    a value, not a NULL, and stays.
    """
    fills = {c: F.coalesce(F.col(c), F.lit(UNKNOWN)) for c in CATEGORICAL_COLUMNS}
    fills.update(
        {c: F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in NUMERIC_FILL_COLUMNS}
    )
    return rows.withColumns(fills)


FILL_MISSING_SQL = (
    "SELECT id, "
    + ", ".join(f"coalesce({c}, '{UNKNOWN}') AS {c}" for c in CATEGORICAL_COLUMNS)
    + ", "
    + ", ".join(f"coalesce({c}::DOUBLE, -1.0) AS {c}" for c in NUMERIC_FILL_COLUMNS)
    + ", latitude, longitude, domestic, hour_of_day, day_of_week, month, label FROM ("
    + MODEL_INPUT_SQL
    + ")"
)


class CyclicalEncoder(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``<outputCol>_sin`` and ``<outputCol>_cos`` of 2*pi*x/period.

    NULL input gives NULL output. Used for hour (24), weekday (7) and month
    (12); weekday and month stay 1-based.
    """

    period = Param(Params._dummy(), "period", "length of one cycle", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, period=24.0):
        super().__init__()
        self._setDefault(period=24.0)
        self._set(**self._input_kwargs)

    @keyword_only
    def setParams(self, inputCol=None, outputCol=None, period=24.0):
        return self._set(**self._input_kwargs)

    def getPeriod(self) -> float:
        return self.getOrDefault(self.period)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        s, c = cyclical(self.getInputCol(), self.getPeriod())
        out = self.getOutputCol()
        return dataset.withColumns({f"{out}_sin": s, f"{out}_cos": c})


class GeoToEcef(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``<prefix>_x``, ``_y`` and ``_z``: WGS84 Earth-centred metres at altitude 0.

    A NULL latitude or longitude gives NULL in all three.
    """

    latCol = Param(Params._dummy(), "latCol", "latitude in degrees", typeConverter=TypeConverters.toString)
    lonCol = Param(Params._dummy(), "lonCol", "longitude in degrees", typeConverter=TypeConverters.toString)
    outputPrefix = Param(Params._dummy(), "outputPrefix", "prefix of the three outputs", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, latCol="latitude", lonCol="longitude", outputPrefix="ecef"):
        super().__init__()
        self._setDefault(latCol="latitude", lonCol="longitude", outputPrefix="ecef")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        lat, lon = self.getOrDefault(self.latCol), self.getOrDefault(self.lonCol)
        p = self.getOrDefault(self.outputPrefix)
        x, y, z = geo_to_ecef(lat, lon)
        valid = F.col(lat).isNotNull() & F.col(lon).isNotNull()
        return dataset.withColumns(
            {f"{p}_x": F.when(valid, x), f"{p}_y": F.when(valid, y), f"{p}_z": F.when(valid, z)}
        )


CYCLES = [("hour_of_day", "hour", 24.0), ("day_of_week", "day", 7.0), ("month", "month", 12.0)]


def cyclical_stages() -> list[CyclicalEncoder]:
    return [CyclicalEncoder(inputCol=i, outputCol=o, period=p) for i, o, p in CYCLES]


def cyclical_encode(rows: DataFrame) -> DataFrame:
    """id and sin/cos of hour (24), weekday (7) and month (12)."""
    for stage in cyclical_stages():
        rows = stage.transform(rows)
    return rows.select("id", *[f"{o}_{f}" for _, o, _ in CYCLES for f in ("sin", "cos")])


CYCLICAL_ENCODE_SQL = (
    "SELECT id, "
    + ", ".join(_sincos_sql(i, int(p)).format(p=o) for i, o, p in CYCLES)
    + " FROM ("
    + MODEL_INPUT_SQL
    + ")"
)


def geo_to_ecef_columns(incidents: DataFrame) -> DataFrame:
    """id and the WGS84 Earth-centred coordinates of each row's position."""
    return GeoToEcef().transform(incidents).select("id", "ecef_x", "ecef_y", "ecef_z")


GEO_TO_ECEF_SQL = """
WITH p AS (
  SELECT id, radians(latitude) AS phi, radians(longitude) AS lam,
         latitude IS NOT NULL AND longitude IS NOT NULL AS located
  FROM incident_records)
SELECT id,
       CASE WHEN located THEN 6378137.0 / sqrt(1 - 6.69437999014e-3 * pow(sin(phi), 2)) * cos(phi) * cos(lam) END
           AS ecef_x,
       CASE WHEN located THEN 6378137.0 / sqrt(1 - 6.69437999014e-3 * pow(sin(phi), 2)) * cos(phi) * sin(lam) END
           AS ecef_y,
       CASE WHEN located THEN 6378137.0 / sqrt(1 - 6.69437999014e-3 * pow(sin(phi), 2)) * (1 - 6.69437999014e-3) * sin(phi) END
           AS ecef_z
FROM p
"""
