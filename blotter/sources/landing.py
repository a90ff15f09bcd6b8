"""Landed CSV page files, held as lines: (file_name, line_no, line).

Downloads arrive as pages of CSV text. Each page starts with a header,
pages may repeat rows near their boundaries, and lines may be cut short or
carry a carriage return. These operators clean, parse, check and load such
lines. All of them are distributed: a line is parsed where it lies, and
per-file checks are grouped aggregations by file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from blotter.functions.csv_fields import (
    N_FIELDS,
    field_count,
    is_header,
    strip_cr,
    parse_line,
    raw_fields,
    to_warehouse_times,
)
from blotter.schema import (
    EXPECTED_FIRST_YEAR,
    EXPECTED_LAST_YEAR,
    INCIDENT_COLUMNS,
    INCIDENT_FIELDS,
    SMALLINT_COLUMNS,
    SMALLINT_MAX,
    SMALLINT_MIN,
    TIME_COLUMNS,
)
from blotter.session import materialize

LANDING_NOT_NULL = ("id", "primary_type", "arrest", "domestic")
LANDING_MAX_LENGTHS = {"case_number": 20}

def clean_lines(lines: DataFrame) -> DataFrame:
    """Lines without a trailing carriage return, tagged as header or empty."""
    line = strip_cr(F.col("line"))
    return lines.select(
        "file_name",
        "line_no",
        line.alias("line"),
        is_header(line).alias("is_header"),
        (line == F.lit("")).alias("is_empty"),
    )


def merge_parts(lines: DataFrame) -> DataFrame:
    """The record lines of all pages: headers and empty lines dropped.

    Lines repeated across page boundaries stay; they are distinct lines.
    """
    c = clean_lines(lines)
    return c.where(~F.col("is_header") & ~F.col("is_empty")).select("file_name", "line_no", "line")


def _reasons(b: Column) -> Column:
    """Rejection reasons of a parsed line ``b`` (see ``parse_records``)."""
    full = b["n_fields"] == N_FIELDS
    reasons = [F.when(~full, F.lit("field_count"))]
    reasons += [
        F.when(full & b[c].isNull() & ~F.array_contains(b["unreadable"], c), F.lit(f"not_null_{c}"))
        for c in LANDING_NOT_NULL
    ]
    reasons += [F.when(F.length(b[c]) > n, F.lit(f"length_{c}")) for c, n in LANDING_MAX_LENGTHS.items()]
    reasons += [
        F.when(~b[c].between(SMALLINT_MIN, SMALLINT_MAX), F.lit(f"range_{c}")) for c in SMALLINT_COLUMNS
    ]
    unreadable = F.transform(
        F.when(full, b["unreadable"]).otherwise(F.array().cast("array<string>")),
        lambda x: F.concat(F.lit("unreadable_"), x),
    )
    return F.concat(F.filter(F.array(*reasons), lambda x: x.isNotNull()), unreadable)


def parse_records(lines: DataFrame) -> DataFrame:
    """Every record line with its staging-typed fields and the reasons it would be rejected.

    Reasons: ``field_count`` (not exactly 22 fields), ``unreadable_<column>``
    (text that does not read as the column's type), ``not_null_<column>``,
    ``length_case_number`` and ``range_<column>`` (outside the 16-bit range).
    Each line is parsed once, inside the JVM.
    """
    records = merge_parts(lines)
    parsed = records.select("file_name", "line_no", "line", parse_line(F.col("line"), _reasons).alias("_p"))
    # A one-row generator ends the parse: later filters on the parsed columns
    # cannot be pushed below it, so they never evaluate the parse a second time.
    return parsed.select(
        F.inline(
            F.array(
                F.struct(
                    "file_name", "line_no", "line", "_p.n_fields",
                    *[f"_p.{c}" for c in INCIDENT_COLUMNS], "_p.reasons",
                )
            )
        )
    )


def csv_ingest(lines: DataFrame) -> DataFrame:
    """Staging rows of every line that has 22 fields that all read as their types.

    NOT NULL and uniqueness are not checked here; repeats stay.
    """
    parsed = parse_records(lines)
    ok = (F.col("n_fields") == N_FIELDS) & ~F.exists(
        "reasons", lambda r: r.startswith("unreadable_") | (r == F.lit("field_count"))
    )
    return parsed.where(ok).select(*INCIDENT_COLUMNS)


def to_warehouse_types(staged: DataFrame) -> DataFrame:
    """Staging rows to warehouse form: times to epoch milliseconds, small integers to ints."""
    cols = []
    for name, dtype in INCIDENT_FIELDS:
        c = F.col(name)
        if name in TIME_COLUMNS:
            c = to_warehouse_times(c)
        cols.append(c.cast(dtype).alias(name))
    return staged.select(*cols)


def accept_records(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted warehouse rows, rejected lines with file, line number and reason).

    Identical records count once; an id with more than one distinct record
    that passes the other rules is rejected whole (reason ``duplicate_id``).
    Per-id version counts are a grouped aggregation joined back on id, which
    adaptive execution splits if one id is very frequent.
    """
    candidates = parsed.where(F.size("reasons") == 0)
    records = to_warehouse_types(candidates.select(*INCIDENT_COLUMNS)).dropDuplicates()
    versions = records.groupBy("id").agg(F.count(F.lit(1)).alias("_versions"))
    unique_ids = versions.where(F.col("_versions") == 1).select("id")
    shared_ids = versions.where(F.col("_versions") > 1).select("id")
    accepted = records.join(unique_ids, on="id", how="left_semi")
    rule_rejects = parsed.where(F.size("reasons") > 0).select(
        "file_name", "line_no", "line", F.array_join("reasons", ";").alias("reason")
    )
    dup_rejects = candidates.join(shared_ids, on="id", how="left_semi").select(
        "file_name", "line_no", "line", F.lit("duplicate_id").alias("reason")
    )
    return accepted.select(*INCIDENT_COLUMNS), rule_rejects.unionByName(dup_rejects)


# ---------------------------------------------------------------------------
# Per-file checks before loading


def _check(file_name: Column, name: str, observed: Column, expected: str, passed: Column) -> list[Column]:
    return [
        file_name.alias("file_name"),
        F.lit(name).alias("check"),
        observed.cast("string").alias("observed"),
        F.lit(expected).alias("expected"),
        passed.alias("passed"),
    ]


def _file_facts(lines: DataFrame) -> DataFrame:
    """What the checks need to know of each file, from one parse of each line and one grouping.

    Columns: rows (lines after the first that are not empty; repeated headers
    count, as a line counter would), header_fields (NULL without a first line),
    records (lines that are neither empty nor a header), ids (distinct ones),
    no_target (records without an arrest value), first_year and last_year (of
    the column that the file's header names year; other than integers are ignored).
    """
    c = clean_lines(lines)
    names = [n for n, _ in INCIDENT_FIELDS]
    # Stored, so that its size is known and few files join without a shuffle of the lines.
    year_at = materialize(
        c.where(F.col("line_no") == 1)
        .select("file_name", F.array_position(F.split("line", ","), "year").cast("int").alias("_year_at"))
        .where(F.col("_year_at") > 0)
    )
    record = ~F.col("is_header") & ~F.col("is_empty")

    def needed(fields: Column) -> Column:
        year = F.element_at(F.array(*(fields[n] for n in names)), F.coalesce("_year_at", F.lit(names.index("year") + 1)))
        return F.struct(
            F.nullif(fields["id"], F.lit("")).alias("id"),
            F.nullif(fields["arrest"], F.lit("")).isNull().alias("no_target"),
            year.try_cast("int").alias("year"),
        )

    # The one-element array binds the parsed fields once for all that is taken from them.
    taken = F.transform(F.array(F.when(record, raw_fields(F.col("line")))), needed)
    parsed = c.join(year_at, "file_name", "left").select(
        "file_name", record.alias("record"), ((F.col("line_no") > 1) & ~F.col("is_empty")).alias("row"),
        F.when(F.col("line_no") == 1, field_count(F.col("line"))).alias("header_fields"), F.inline(taken),
    )
    return parsed.groupBy("file_name").agg(
        F.count_if("row").alias("rows"),
        F.max("header_fields").alias("header_fields"),
        F.count_if("record").alias("records"),
        F.count_distinct("id").alias("ids"),
        F.count_if(F.col("record") & F.col("no_target")).alias("no_target"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def check_row_count(lines: DataFrame, minimum: int = 8_500_000, expected_files: list[str] | None = None) -> DataFrame:
    """Does each file exist, and has the whole download enough data rows?

    One ``file_exists`` row per file with its data rows; named files that are
    absent give observed 'missing' and fail. One ``row_count`` row with an empty
    file name compares the sum over all files with ``minimum``, so the verdict
    doesn't depend on how the download was cut into pages.
    """
    counted = F.when((F.col("line_no") > 1) & ~F.col("is_empty"), F.lit(1))
    counts = clean_lines(lines).groupBy("file_name").agg(F.count(counted).alias("rows"))
    out = counts.select(*_check(F.col("file_name"), "file_exists", F.col("rows"), "", F.lit(True)))
    if expected_files:
        named = lines.sparkSession.createDataFrame([(f,) for f in expected_files], "file_name string")
        missing = named.join(counts, on="file_name", how="left_anti")
        out = out.unionByName(missing.select(*_check(F.col("file_name"), "file_exists", F.lit("missing"), "", F.lit(False))))
    total = counts.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"))
    return out.unionByName(total.select(*_check(F.lit(""), "row_count", F.col("rows"), str(minimum), F.col("rows") >= minimum)))


def _row_count_check(minimum: int) -> list[Column]:
    return _check(F.col("file_name"), "row_count", F.col("rows"), str(minimum), F.col("rows") >= minimum)


def _header_check(expected: int) -> list[Column]:
    n = F.col("header_fields")
    return _check(F.col("file_name"), "header", n, str(expected), n >= expected)


def _target_check() -> list[Column]:
    return _check(F.col("file_name"), "empty_target", F.col("no_target"), "0", F.col("no_target") == 0)


def _year_check(first_year: int, last_year: int) -> list[Column]:
    lo, hi = F.col("first_year"), F.col("last_year")
    observed = F.when(lo.isNotNull(), F.concat_ws("-", lo, hi)).otherwise(F.lit(""))
    passed = F.coalesce((lo >= first_year) & (hi <= last_year), F.lit(False))
    return _check(F.col("file_name"), "year_range", observed, f"{first_year}-{last_year}", passed)


def check_header(lines: DataFrame, expected: int = N_FIELDS) -> DataFrame:
    """Fields of each file's first line; passes with at least ``expected`` fields."""
    first = clean_lines(lines.where(F.col("line_no") == 1))
    return first.withColumn("header_fields", field_count(F.col("line"))).select(*_header_check(expected))


def check_empty_target(lines: DataFrame) -> DataFrame:
    """Records per file whose arrest field (the ninth) is empty or missing; expects none."""
    record = ~F.col("is_header") & ~F.col("is_empty")
    no_target = F.nullif(raw_fields(F.col("line"))["arrest"], F.lit("")).isNull()
    return clean_lines(lines).groupBy("file_name").agg(F.count_if(record & no_target).alias("no_target")).select(*_target_check())


def check_year_range(
    lines: DataFrame, first_year: int = EXPECTED_FIRST_YEAR, last_year: int = EXPECTED_LAST_YEAR
) -> DataFrame:
    """Smallest and largest year field per file against the expected span.

    The year field is found by its name in the file's header; years that
    are empty or not integers are ignored. A file with no valid year fails
    with observed ''.
    """
    return _file_facts(lines).select(*_year_check(first_year, last_year))


def raw_file_verification(lines: DataFrame, minimum: int = 8_500_000) -> DataFrame:
    """Five checks of each file as pass/fail rows, from one pass over the lines.

    Data rows against a minimum for a single file, fields of the header, records
    without a target, span of years, and records minus distinct ids, which is a
    warning that always passes. A file without a first line has no header row.
    """
    checks = (
        _row_count_check(minimum),
        _header_check(N_FIELDS),
        _target_check(),
        _year_check(EXPECTED_FIRST_YEAR, EXPECTED_LAST_YEAR),
        _check(F.col("file_name"), "duplicate_ids", F.col("records") - F.col("ids"), "0", F.lit(True)),
    )
    return _file_facts(lines).select(F.inline(F.array(*(F.struct(*c) for c in checks)))).where("observed is not null")


def lines_from_files(files: DataFrame, name_pattern: str = "([^/]*)$") -> DataFrame:
    """Lines of text files as (file_name, line_no, line), stored once.

    ``files`` has ``value`` and ``_metadata`` of a text source with line feeds
    as separators. Large files are read in several splits, so no task holds a
    whole file. A line's number is its place in its split plus the lines of the
    file's earlier splits; only these counts, one for each split, are ordered.
    ``name_pattern`` is a regular expression whose first group takes the file
    name from the file's path.
    """
    lines = materialize(
        files.select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("at"),  # gapless within a split
            F.col("value").alias("line"),
        )
    )
    splits = lines.groupBy("path", "split").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    begins = splits.select("path", "split", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    # Stored, so that its size is known and a few splits join without a shuffle of the lines.
    return lines.join(materialize(begins), ["path", "split"]).select(
        F.regexp_extract("path", name_pattern, 1).alias("file_name"), (F.col("at") + F.col("shift") + 1).alias("line_no"), "line"
    )


#: Text that one batch of a stream takes in, unless a number of files is asked for.
BYTES_PER_BATCH = 4 << 30


def landed_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Text files as they arrive under ``folder``, in batches of a number of files or else of ``BYTES_PER_BATCH``.

    Every batch has fixed costs and looks at what is stored already, so many small
    files belong in one.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BYTES_PER_BATCH)
    return landed_text(spark.readStream.option(*limit), folder)


def landed_text(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Text files under ``folder`` as ``lines_from_files`` takes them, from a batch or stream reader."""
    source = reader.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    return source.load(folder).select("value", "_metadata")


def read_landed_files(spark: SparkSession, folder: str, name_pattern: str = "([^/]*)$") -> DataFrame:
    """Lines of every landed text file under ``folder`` as (file_name, line_no, line)."""
    return lines_from_files(landed_text(spark.read, folder), name_pattern)


def verify_landed_files(
    spark, folder: str, manifest_path: str, minimum: int = 8_500_000, name_pattern: str = "([^/]*)$"
) -> DataFrame:
    """Check every landed file before loading and write its checksum manifest.

    Returns the five per-file checks as pass/fail rows; the manifest of
    (file_name, bytes, md5) is written as Parquet to ``manifest_path``.
    """
    from blotter.sources.files import file_manifest

    manifest = file_manifest(spark, folder).select(
        F.regexp_extract("path", name_pattern, 1).alias("file_name"), "bytes", "md5"
    )
    manifest.write.mode("overwrite").parquet(manifest_path)
    return raw_file_verification(read_landed_files(spark, folder, name_pattern), minimum)
