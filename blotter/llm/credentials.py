"""Secret detection that links the parts of a credential.

Labelled secrets, access key ids and long hexadecimal strings are reported
wherever they stand. A long random-looking string alone proves little, so it is
a weak candidate: an interval join reports it only where the other parts of a
credential, an account identifier and an endpoint, stand in the same scope. The
lines of a wrapped key are one candidate, so a long key keeps its parts in scope.
Everything runs in Spark's own expressions and joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.csv_fields import let
from blotter.llm.batches import ROW, between, chunks_of, numbered, set_aside
from blotter.session import materialize

#: Kinds of reported spans, in their order at equal starts.
KINDS = ("assign", "access", "hex", "linked")
_VALUE = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGNMENT = rf"(?:(?i:password|passwd|secret|token|api_?key)){_VALUE}([A-Za-z0-9+/_.=-]+)"
LEAST_VALUE = 6
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"[0-9a-f]{24,}"
#: A line end, as such or escaped. It never gives back what it took, or long blank runs would exhaust the stack.
_BREAK = r"(?:\\[nr]|[\r\n\x20\t])++"
#: A string of 32 or more characters with a digit, a small and a capital letter, and a wrapped key's shorter last line.
WEAK_SECRET = (
    r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]*[0-9])(?=[A-Za-z0-9+/]*[a-z])(?=[A-Za-z0-9+/]*[A-Z])[A-Za-z0-9+/]{32,}"
    rf"(?:{_BREAK}[A-Za-z0-9+/]{{1,76}}={{0,2}}(?={_BREAK}-----END))?"
)
IDENTIFIER = rf"(?<![A-Za-z])(?i:user(?:name)?|login|account|client_?id|key_?id){_VALUE}[A-Za-z0-9_.@+-]{{3,}}"
ENDPOINT = r"(?<![A-Za-z])(?:https?|ftp|s3|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://[^\x00-\x20\"'<>]+"
#: Code points between the nearest edges of parts that belong to one scope.
SCOPE = 400
#: Code points between weak candidates that are lines of one: a line end, quotes, indentation.
LINE_GAP = 16
MASK = "[secret]"
#: Code points of the chunks from which masked texts are put together.
CHUNK = 4096

_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """What ``merge`` makes of 0 and the first 1, 2, 3, ... numbers of an array.

    The array is cut into about as many blocks as a block has numbers, and each
    place needs its own block only, so long arrays don't cost their length squared.
    """
    none = F.lit(0)

    def over(blocks: Column) -> Column:
        sums = F.transform(blocks, lambda block: F.aggregate(block, none, merge))

        def within(sums: Column) -> Column:
            def one(block: Column, k: Column) -> Column:
                ahead = F.aggregate(F.slice(sums, 1, k), none, merge)
                return let(ahead, lambda start: F.transform(block, lambda _, i: F.aggregate(F.slice(block, 1, i + 1), start, merge)))

            return F.flatten(F.transform(blocks, one))

        return let(sums, within)

    def blocks(values: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(values))).cast("int")
        return let(F.transform(F.sequence(F.lit(1), F.size(values), width), lambda at: F.slice(values, at, width)), over)

    return let(values, lambda v: F.when(F.size(v) > 0, blocks(v)).otherwise(F.array().cast("array<int>")))


def _located(text: Column, pattern: str, kind: int, least_value: int = 0) -> Column:
    """Start and end (code points, exclusive) of the pattern's matches from left to right.

    The text between matches and the matches themselves take turns, so their
    lengths add up to the positions. With ``least_value``, matches whose first
    group is shorter are dropped.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sizes = F.transform(matches, F.length)
    gaps = F.transform(F.split(text, pattern, -1), F.length)

    def spans(sizes: Column) -> Column:
        ends = _running(F.zip_with(sizes, F.slice(gaps, 1, F.size(sizes)), lambda s, gap: s + gap), lambda a, b: a + b)
        return F.zip_with(
            sizes, ends, lambda s, end: F.struct((end - s).alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        )

    found = let(sizes, spans)
    if least_value:
        values = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(1)), F.length)
        found = F.filter(F.zip_with(found, values, lambda span, value: F.when(value >= least_value, span)), lambda s: s.isNotNull())
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_SPANS))


def _certain(text: Column) -> Column:
    """Spans that are reported wherever they stand."""
    return F.concat(_located(text, ASSIGNMENT, 0, LEAST_VALUE), _located(text, ACCESS_KEY, 1), _located(text, HEXADECIMAL, 2))


def _parts(text: Column) -> Column:
    """The spans found in a text: certain ones, and the parts that need each other."""
    return F.struct(
        _certain(text).alias("certain"),
        _located(text, WEAK_SECRET, 3).alias("weak"),
        _located(text, IDENTIFIER, 3).alias("identifiers"),
        _located(text, ENDPOINT, 3).alias("endpoints"),
    )


def _blocks(weak: Column) -> Column:
    """Join neighbouring weak candidates: start, end and the candidates of each block, in order."""

    def begins(span: Column, i: Column) -> Column:
        return (i == 0) | (span["start"] - F.get(weak, i - 1)["end"] > LINE_GAP)

    firsts = F.filter(F.transform(weak, lambda s, i: F.when(begins(s, i), i)), lambda i: i.isNotNull())

    def blocks(firsts: Column) -> Column:
        def block(first: Column, n: Column) -> Column:
            spans = F.slice(weak, first + 1, F.coalesce(F.get(firsts, n + 1), F.size(weak)) - first)
            return F.struct(spans[0]["start"].alias("start"), F.element_at(spans, -1)["end"].alias("end"), spans.alias("spans"))

        return F.transform(firsts, block)

    # The one-element array binds the places once for all blocks.
    return F.transform(F.array(firsts), blocks)[0]


def _linked(found: DataFrame) -> DataFrame:
    """Weak secrets with an identifier and an endpoint in their scope: row number and spans.

    An access key id names both an account and its service, so it counts as either.
    """
    found = found.where(F.size("_parts.weak") > 0)

    def scopes(start: Column, end: Column) -> Column:
        return F.explode(F.sequence(F.floor(start / SCOPE), F.floor(end / SCOPE)))

    def near(name: str) -> DataFrame:
        keys = F.filter(F.col("_parts.certain"), lambda s: s["kind"] == 1)
        parts = found.select(F.col(ROW).alias("row"), F.explode(F.concat(F.col(f"_parts.{name}"), keys)).alias("part"))
        low, high = F.col("part.start") - SCOPE, F.col("part.end") + SCOPE
        return parts.select("row", low.alias("low"), high.alias("high"), scopes(low, high).alias("scope"))

    blocks = found.select(ROW, F.explode(_blocks(F.col("_parts.weak"))).alias("block"))
    places = blocks.select(ROW, "block.start", "block.end").select("*", scopes(F.col("start"), F.col("end")).alias("scope"))
    blocks = blocks.withColumn("start", F.col("block.start"))
    for other in (near("identifiers"), near("endpoints")):
        together = (
            (places[ROW] == other["row"]) & (places["scope"] == other["scope"])
            & (places["start"] <= other["high"]) & (places["end"] >= other["low"])
        )
        blocks = blocks.join(places.join(other, together, "left_semi").select(ROW, "start"), [ROW, "start"], "left_semi")
    return blocks.groupBy(ROW).agg(F.flatten(F.collect_list("block.spans")).alias("_linked"))


def find_secrets(documents: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``_spans`` to each row: its secrets, by start and then kind.

    A span has start, kind (index into ``KINDS``) and end, in code points, end
    exclusive. NULL and empty texts have no spans. Without ``keep_text`` the
    text is left out of the result and never stored.
    """
    kept = [c for c in documents.columns if keep_text or c != text]
    found = numbered(documents.select(*kept, _parts(F.coalesce(F.col(text), F.lit(""))).alias("_parts")))
    linked = materialize(_linked(found.select(ROW, "_parts")))
    spans = F.array_sort(F.concat(F.col("_parts.certain"), F.coalesce("_linked", F.array().cast(_SPANS))))
    return found.join(linked, ROW, "left").withColumn("_spans", spans).drop(ROW, "_parts", "_linked")


def _written(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def documents_with_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(documents, keep_text=False)

    def count(kind: int) -> Column:
        return F.size(F.filter("_spans", lambda s: s["kind"] == kind)).cast("long")

    certain = F.filter("_spans", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(_written(certain), 256).alias("base_sha256"),
        _written(F.col("_spans")).alias("spans"),
    )


def mask_secrets(documents: DataFrame) -> DataFrame:
    """Replace every secret in column text by a mask. All rows and columns stay.

    Only texts with a weak candidate need the join with its other parts, and so
    a stored copy; the others are masked as they are read.
    """
    own = set_aside(documents, "text")
    weak = F.coalesce(F.col("text").rlike(WEAK_SECRET), F.lit(False))
    plain = own.where(~weak).withColumn("_spans", F.array_sort(_certain(F.coalesce("text", F.lit("")))))
    found = plain.unionByName(find_secrets(own.where(weak)))

    def masked_text(ends: Column) -> Column:
        """``ends`` holds how far the spans up to each one reach. Spans that overlap get one mask."""

        def over(chunks: Column) -> Column:
            def before(span: Column, i: Column) -> Column:
                reached = F.coalesce(F.get(ends, i - 1), F.lit(0))
                return F.when(span["start"] >= reached, F.concat(between(chunks, CHUNK, reached, span["start"]), F.lit(MASK)))

            rest = between(chunks, CHUNK, F.element_at(ends, -1), F.length("text"))
            return F.concat(F.array_join(F.transform("_spans", before), ""), rest)

        return let(chunks_of(F.col("text"), CHUNK), over)

    rest = let(_running(F.transform("_spans", lambda s: s["end"]), lambda a, b: F.greatest(a, b)), masked_text)
    masked = F.when(F.size("_spans") > 0, rest).otherwise(F.col("text"))
    return found.withColumn("text", masked).select(own.columns).toDF(*documents.columns)
