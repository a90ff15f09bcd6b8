"""blotter: incident-record analytics on Apache Spark.

The library loads, checks and lays out tables of time-stamped, geo-located
incident records, answers volume and outcome-rate questions by time, place
and category, builds cyclical-time, geospatial and categorical features,
and trains, tunes, evaluates and publishes arrest classifiers.

Layout:

* ``functions``  -- column expressions (time decoding, rates, hash draws, CSV fields)
* ``operators``  -- lazy ``DataFrame -> DataFrame`` operators (analysis, quality,
  sampling, features, evaluation, models)
* ``sources``    -- readers and writers (tables, CSV landing files, Parquet, Avro,
  JSON, JDBC, catalog tables)
* ``plans``      -- end-to-end jobs of ``(spark, tables_dir)`` that wire sources,
  operators and sinks together
* ``streaming``  -- continuous ingest of landed CSV page files
"""

__all__ = ["schema"]
