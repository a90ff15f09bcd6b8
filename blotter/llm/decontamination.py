"""Find and remove passages of test items in training texts.

All items of a block form one generalised suffix automaton: its states stand for
the word sequences that occur in them. A text's words are streamed through it,
and at each word the automaton tells the longest sequence ending there that some
item holds. Where that reaches a window's length, the text repeats an item.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.batches import ROW, numbered, set_aside
from blotter.session import materialize

#: Consecutive words of an item whose occurrence counts as a repeat. Shorter items count as a whole.
WINDOW = 10
#: Words of the items in one automaton, about; more items are searched block by block.
BLOCK_WORDS = 200_000
#: Share of repeated words from which ``without_items`` drops a whole text.
MOST_COVERED = 0.5

SPANS = "array<struct<start:long,end:long>>"

#: Letters A-Z become small, digits and everything beyond ASCII stay, all else parts words.
_FORM = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def normal_words(text: str | None) -> list[bytes]:
    """The words of a text in the form in which texts and items are compared. NULL has none."""
    return (text or "").encode("utf-8", "replace").translate(_FORM).split()


class Automaton:
    """Generalised suffix automaton of some word sequences.

    ``known`` numbers the words. A state has its longest sequence's length, a link
    to the state of the longest proper ending that also occurs elsewhere, and
    edges by word, all edges in one dictionary.
    """

    def __init__(self, items: list[list[bytes]], window: int = WINDOW):
        self.window = window
        self.known: dict[bytes, int] = {}
        self.length, self.link = [0], [-1]
        self._edges: dict[tuple[int, int], int] = {}
        self._out: list[list[int]] = [[]]
        ends = [self._add([self.known.setdefault(w, len(self.known)) for w in item]) for item in items]
        del self._out
        self.shortest = min((min(len(item), window) for item in items), default=window)
        # Per state: the ending of window length, and the nearest ending that is a whole short item.
        whole = {end for end, item in zip(ends, items) if 0 < len(item) < window}
        self.full, self.short = [0] * len(self.length), [0] * len(self.length)
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            link = self.link[state]
            if self.length[state] >= window:
                self.full[state] = self.full[link] if self.length[link] >= window else state
            self.short[state] = state if state in whole else self.short[link]
        self.items: dict[int, list[int]] = {}
        for number, (end, item) in enumerate(zip(ends, items)):
            if 0 < len(item) < window:
                self.items.setdefault(end, []).append(number)
            else:
                ids = [self.known[w] for w in item]
                for state in {s for _, size, s in self.matches(ids) if size == window}:
                    self.items.setdefault(state, []).append(number)

    def _state(self, length: int, link: int) -> int:
        self.length.append(length)
        self.link.append(link)
        self._out.append([])
        return len(self.length) - 1

    def _connect(self, state: int, word: int, to: int) -> None:
        if (state, word) not in self._edges:
            self._out[state].append(word)
        self._edges[state, word] = to

    def _divided(self, state: int, word: int, to: int) -> int:
        """The state for exactly the sequences of ``state`` followed by ``word``, split from ``to`` if that holds longer ones."""
        if self.length[to] == self.length[state] + 1:
            return to
        part = self._state(self.length[state] + 1, self.link[to])
        for w in self._out[to]:
            self._connect(part, w, self._edges[to, w])
        self.link[to] = part
        while state >= 0 and self._edges.get((state, word)) == to:
            self._edges[state, word] = part
            state = self.link[state]
        return part

    def _add(self, words: list[int]) -> int:
        """Add a sequence; the state of the whole of it."""
        last = 0
        for word in words:
            there = self._edges.get((last, word))
            if there is not None:
                last = self._divided(last, word, there)
                continue
            new, state = self._state(self.length[last] + 1, 0), last
            while state >= 0 and (state, word) not in self._edges:
                self._connect(state, word, new)
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._divided(state, word, self._edges[state, word])
            last = new
        return last

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """Stream words through the automaton: where a repeat ends (exclusive), its length, and its state."""
        edges, link, length, window = self._edges, self.link, self.length, self.window
        state = size = 0
        for at, word in enumerate(words, 1):
            ahead = edges.get((state, word))
            while ahead is None and state:
                state = link[state]
                size = length[state]
                ahead = edges.get((state, word))
            if ahead is None:
                continue
            state, size = ahead, size + 1
            if size >= window:
                yield at, window, self.full[state]
            short = self.short[state]
            if short == state and size < length[state]:
                short = self.short[link[state]]
            while short:
                yield at, length[short], short
                short = self.short[link[short]]

    def repeats(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, set[int]]:
        """Starts and ends of the repeated stretches of a text, in words, and the numbers of the items repeated there.

        A repeat has known words only, so just long enough runs of these are streamed.
        """
        ids = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        runs = np.flatnonzero(np.diff(np.r_[False, ids >= 0, False].astype(np.int8))).reshape(-1, 2)
        starts, ends, states = [], [], set()
        for begin, end in runs[runs[:, 1] - runs[:, 0] >= self.shortest].tolist():
            for at, size, state in self.matches(ids[begin:end].tolist()):
                starts.append(begin + at - size)
                ends.append(begin + at)
                states.add(state)
        return *joined(starts, ends), {item for s in states for item in self.items[s]}


def joined(starts: list[int], ends: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Join stretches that touch or overlap. The result is in order."""
    order = np.argsort(np.asarray(starts, np.int64), kind="stable")
    starts, ends = np.asarray(starts, np.int64)[order], np.maximum.accumulate(np.asarray(ends, np.int64)[order])
    new = starts[1:] > ends[:-1]
    return starts[np.r_[np.full(len(starts[:1]), True), new]], ends[np.r_[new, np.full(len(ends[:1]), True)]]


def _blocks(items: DataFrame, window: int) -> tuple[DataFrame, int]:
    """Store the items' distinct word sequences, cut into blocks: piece, words, item_ids and block; and the number of blocks.

    Sequences longer than a block are cut, with an overlap that keeps every window whole.
    """

    @F.pandas_udf("array<string>")
    def pieces(texts: pd.Series) -> pd.Series:
        def cut(text: str | None) -> list[str]:
            words = normal_words(text)
            last = max(len(words) - window + 1, 1) if words else 0
            return [b" ".join(words[i : i + BLOCK_WORDS + window - 1]).decode("utf-8", "replace") for i in range(0, last, BLOCK_WORDS)]

        return pd.Series([cut(t) for t in texts], dtype=object)

    found = numbered(items.select("item_id", F.explode(pieces("text")).alias("words")).distinct())
    distinct = found.groupBy("words").agg(F.min(ROW).alias("piece"))
    size = F.length("words") - F.length(F.replace("words", F.lit(" "))) + 1
    count = (distinct.agg(F.sum(size)).first()[0] or 0) // BLOCK_WORDS + 1
    distinct = distinct.withColumn("block", F.pmod(F.xxhash64("words"), F.lit(count)))
    return materialize(found.join(distinct, "words").select("item_id", "piece", "words", "block")), count


def _search(automaton: Broadcast, numbers: np.ndarray):
    @F.pandas_udf("n_words long, starts array<long>, ends array<long>, pieces array<long>")
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = normal_words(text)
            starts, ends, pieces = automaton.value.repeats(words)
            rows.append((len(words), starts, ends, numbers[sorted(pieces)]))
        return pd.DataFrame(rows, columns=["n_words", "starts", "ends", "pieces"])

    return search


def _spans(starts: pd.Series, ends: pd.Series) -> pd.Series:
    return pd.Series([[{"start": a, "end": b} for a, b in zip(*joined(s, e))] for s, e in zip(starts, ends)], dtype=object)


def repeated_passages(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Search all ``documents``, stored with their row numbers, for passages of the ``items`` (item_id, text).

    Returns for each row number n_words, the repeated stretches ``spans`` (start
    and end in words, end exclusive, apart and in order) and ``item_ids``
    (strings, sorted, distinct). NULL and empty texts have no words, and such
    items no windows. An item with a NULL item_id is found, but can't be named.
    """
    context = documents.sparkSession.sparkContext
    named, blocks = _blocks(items, window)
    found = []
    for block in range(blocks):
        rows = named.where(F.col("block") == block).select("piece", "words").distinct().orderBy("piece").collect()
        automaton = context.broadcast(Automaton([r.words.encode("utf-8").split() for r in rows], window))
        search = _search(automaton, np.array([r.piece for r in rows], np.int64))
        found.append(materialize(documents.select(ROW, search("text").alias("_found")).select(ROW, "_found.*")))
    each = reduce(DataFrame.unionByName, found).groupBy(ROW).agg(
        F.max("n_words").alias("n_words"),
        *(F.flatten(F.collect_list(c)).alias(c) for c in ("starts", "ends", "pieces")),
    )
    hits = each.where(F.size("starts") > 0)
    ids = (
        hits.select(ROW, F.explode("pieces").alias("piece"))
        .join(named.select("piece", F.col("item_id").cast("string").alias("item_id")), "piece")
        .groupBy(ROW).agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    spans = hits.select(ROW, F.pandas_udf(_spans, SPANS)("starts", "ends").alias("spans"))
    return each.select(ROW, "n_words").join(spans, ROW, "left").join(ids, ROW, "left").select(
        ROW,
        "n_words",
        F.coalesce("spans", F.array().cast(SPANS)).alias("spans"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def covered(spans: Column) -> Column:
    """Number of words in some spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def _cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
    def cut(text: str | None, spans: list | None) -> str | None:
        if spans is None:
            return text
        raw = text.encode("utf-8", "replace")
        places = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(_FORM))]
        edges = [0, *(e for s in spans for e in (places[s["start"]][0], places[s["end"] - 1][1])), len(raw)]
        return b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])).decode("utf-8", "replace")

    return pd.Series([cut(t, s) for t, s in zip(texts, spans)], dtype=object)


def without_items(
    documents: DataFrame, items: DataFrame, window: int = WINDOW, most_covered: float = MOST_COVERED
) -> DataFrame:
    """Cut the items' passages from column text, and drop documents with a larger share of repeated words.

    All other columns and rows stay as they are, repeated rows included.
    """
    own = numbered(set_aside(documents, "text"))
    found = repeated_passages(own, items, window).where(F.size("spans") > 0)
    kept = own.join(found, ROW, "left").where(F.coalesce(covered(F.col("spans")) <= most_covered * F.col("n_words"), F.lit(True)))
    return kept.withColumn("text", F.pandas_udf(_cut, "string")("text", "spans")).select(*(c for c in own.columns if c != ROW)).toDF(*documents.columns)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    documents = numbered(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet").select("item_id", "text")
    hit = covered(F.col("spans"))
    return documents.select("doc_id", ROW).join(repeated_passages(documents, items), ROW).select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
