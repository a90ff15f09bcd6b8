"""Column expressions that read one CSV text line of an incident record.

Lines are parsed inside the JVM with ``from_csv`` (double quotes, doubled
inner quotes), so parsing stays in whole-stage code generation and scales
with the number of lines. Times are read as wall-clock values without a
time zone in either of two layouts:

* ``MM/dd/yyyy hh:mm:ss a`` (month first, 12-hour clock), and
* ``yyyy-MM-dd HH:mm:ss``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.expressions import timestamp_to_epoch_ms
from blotter.schema import INCIDENT_FIELDS, TIME_COLUMNS

MONTH_FIRST_FORMAT = "MM/dd/yyyy hh:mm:ss a"
ISO_FORMAT = "yyyy-MM-dd HH:mm:ss"

N_FIELDS = len(INCIDENT_FIELDS)

# Every field as text, in file order.
TEXT_SCHEMA = ", ".join(f"`{name}` STRING" for name, _ in INCIDENT_FIELDS)

CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

# A run of quoted text. A value with doubled inner quotes ("x ""y""") is a
# sequence of such runs, so removing every run removes the whole value.
_QUOTED_RUN = '"[^"]*"'


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def first_field(line: Column) -> Column:
    """Text before the first comma."""
    return F.substring_index(line, ",", 1)


def is_header(line: Column) -> Column:
    """A header line: its first comma-separated field is the text ``id``."""
    return first_field(line) == F.lit("id")


def field_count(line: Column) -> Column:
    """Number of comma-separated fields under CSV quoting.

    Quoted text is removed first (only on lines that have a quote), then
    the commas are counted from the length difference.
    """
    unquoted = F.when(line.contains('"'), F.regexp_replace(line, _QUOTED_RUN, "")).otherwise(line)
    return (F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1).cast("int")


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a bound variable.

    Later references read the variable, so an expensive expression (such as
    a CSV parse) is neither re-evaluated nor copied when the optimizer
    inlines the result into other expressions, e.g. a pushed-down filter.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def raw_fields(line: Column) -> Column:
    """The 22 fields of a line as a struct of text."""
    return F.from_csv(line, TEXT_SCHEMA, CSV_OPTIONS)


_MONTH_FIRST = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} (?i:AM|PM)$"
_ISO = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_WHOLE = r"^\s*[+-]?\d+\s*$"
_NUMBER = r"^\s*(?:[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|NaN)\s*$"


def parse_time(text: Column) -> Column:
    """Either time layout to ``timestamp_ntz``; any other text gives NULL."""
    month_first = F.from_csv(
        text, "v TIMESTAMP_NTZ", {"timestampNTZFormat": MONTH_FIRST_FORMAT, "mode": "PERMISSIVE"}
    )["v"]
    iso = F.from_csv(
        text, "v TIMESTAMP_NTZ", {"timestampNTZFormat": ISO_FORMAT, "mode": "PERMISSIVE"}
    )["v"]
    return F.when(text.rlike(_ISO), iso).when(text.rlike(_MONTH_FIRST), month_first)


def parse_boolean(text: Column) -> Column:
    low = F.lower(text)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def typed_value(name: str, dtype: T.DataType, text: Column) -> Column:
    """One field converted to its staging type; NULL when it does not read."""
    if name in TIME_COLUMNS:
        return parse_time(text)
    if isinstance(dtype, T.BooleanType):
        return parse_boolean(text)
    if isinstance(dtype, T.StringType):
        return text
    # A cast alone also takes texts such as "41.8d".
    pattern = _NUMBER if isinstance(dtype, (T.DoubleType, T.FloatType)) else _WHOLE
    return F.when(text.rlike(pattern), text.try_cast(dtype))


def parse_line(line: Column, reasons) -> Column:
    """A struct of the line's 22 staging-typed fields plus ``n_fields``, ``unreadable`` and ``reasons``.

    Empty fields, quoted or not, are NULL. ``unreadable`` names the fields
    whose text does not read as their type; ``reasons(v)`` builds rejection
    reasons from the struct ``v`` of typed fields. The line is parsed once.
    """
    def with_text(raw: Column) -> Column:
        texts = F.struct(*[F.nullif(raw[name], F.lit("")).alias(name) for name, _ in INCIDENT_FIELDS])
        return let(texts, with_typed)

    def with_typed(text: Column) -> Column:
        typed = F.struct(*[typed_value(name, dtype, text[name]).alias(name) for name, dtype in INCIDENT_FIELDS])
        return let(typed, lambda v: finish(text, v))

    def finish(text: Column, v: Column) -> Column:
        unreadable = F.filter(
            F.array(*[F.when(text[n].isNotNull() & v[n].isNull(), F.lit(n)) for n, _ in INCIDENT_FIELDS]),
            lambda x: x.isNotNull(),
        )
        n_fields = field_count(line)
        base = F.struct(
            n_fields.alias("n_fields"),
            *[v[n].alias(n) for n, _ in INCIDENT_FIELDS],
            unreadable.alias("unreadable"),
        )
        return let(base, lambda b: b.withField("reasons", reasons(b)))

    return let(raw_fields(line), with_text)


def to_warehouse_times(c: Column) -> Column:
    """A staging time to warehouse epoch milliseconds."""
    return timestamp_to_epoch_ms(c)
