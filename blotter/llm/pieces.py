"""Encoding texts into vocabulary pieces, and decoding them, at any text length.

The encoder finds the segmentation with the largest sum of piece scores. Words
are segmented one by one, since no piece reaches over a word's end. A giant
document is cut into chunks. For each chunk a matrix holds the best score from
every state at its start to every state at its end, a state being how many
characters the last piece reaches past the edge. Under (max, +) these matrices
combine associatively, which gives the best state at each edge, and then every
chunk is segmented on its own.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, islice

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.csv_fields import let
from blotter.llm.batches import ROW, by_size, chunks_of, numbered, runs
from blotter.session import materialize

#: Characters in a chunk of a giant document; shorter documents are one chunk.
CHUNK_CHARS = 1 << 16
#: Characters of text encoded at a time.
BATCH_CHARS = 1 << 19
#: Words whose segmentation is kept for later texts; beyond that all are forgotten.
KNOWN_WORDS = 1 << 18
#: Longer words are segmented one at a time.
SHORT_WORD = 64
#: What a character outside the vocabulary costs below the lowest piece score.
UNKNOWN_PENALTY = 10.0
_WORD = re.compile(r"\n| *[^ \n]+| +")
_SPACE_MARK = "▁"
_FACTOR = 0x9E3779B97F4A7C15


class Numbers(dict):
    """Numbers keys from 0 in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


@dataclass
class Vocabulary:
    """Pieces with ids and scores, and a byte piece for every byte.

    ``keys`` has the hashes of all beginnings of pieces in order, ``ends`` the
    piece that ends there (id, or -1) and its score, ``buckets`` the place of the
    first key for each value of the upper 16 bits.
    """

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    texts: dict[int, bytes]
    longest: int
    unknown: float
    keys: np.ndarray = field(init=False)
    ends: tuple[np.ndarray, np.ndarray] = field(init=False)
    buckets: np.ndarray = field(init=False)
    numbers: Numbers = field(init=False)
    known: tuple[np.ndarray, np.ndarray, np.ndarray] = field(init=False)

    def __post_init__(self) -> None:
        self._forget()
        known: dict[int, tuple[int, float]] = {}
        for text, piece in self.pieces.items():
            key = 0
            for char in text:
                key = (key * _FACTOR + ord(char) + 1) % (1 << 64)
                known.setdefault(key, (-1, -np.inf))
            known[key] = piece
        # A last multiplication spreads the keys evenly over the buckets.
        known = {k * _FACTOR % (1 << 64): piece for k, piece in known.items()}
        known.setdefault((1 << 64) - 1, (-1, -np.inf))  # an end for searches
        order = sorted(known)
        self.keys = np.array(order, np.uint64)
        self.buckets = np.searchsorted(self.keys, np.arange(1 << 16, dtype=np.uint64) << np.uint64(48))
        self.ends = (np.array([known[k][0] for k in order], np.int32), np.array([known[k][1] for k in order]))

    @classmethod
    def load(cls, model: bytes) -> Vocabulary:
        """Read a piece model that has byte pieces and none that reach over a word's end."""
        reader = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces, byte_ids, texts = {}, [0] * 256, {}
        for i in range(reader.get_piece_size()):
            piece = reader.id_to_piece(i)
            if reader.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
                texts[i] = bytes([int(piece[3:5], 16)])
            elif not (reader.is_control(i) or reader.is_unknown(i) or reader.is_unused(i)):
                text = piece.replace(_SPACE_MARK, " ")
                if not re.fullmatch(r" *[^ \n]+| +", text):
                    raise ValueError(f"piece {piece!r} reaches over the end of a word")
                pieces[text] = (i, reader.get_score(i))
                texts[i] = text.encode()
        scores = [s for _, s in pieces.values() if s > -1e8]  # far lower ones mark pieces only used alone
        return cls(pieces, byte_ids, texts, max(map(len, pieces)), min(scores, default=0.0) - UNKNOWN_PENALTY)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """The place in ``self.keys`` of each key, or of the next larger one."""
        found = self.buckets[(keys >> np.uint64(48)).astype(np.int64)]
        todo = np.flatnonzero(self.keys[found] < keys)
        while len(todo):  # a bucket holds a few keys only
            found[todo] += 1
            todo = todo[self.keys[found[todo]] < keys[todo]]
        return found

    def word(self, text: str) -> tuple[array, float]:
        """Ids and score of the best segmentation of one word, ties to longer last pieces."""
        best, back = [0.0], [(0, -1)]
        for end in range(1, len(text) + 1):
            top, step = best[end - 1] + self.unknown, (end - 1, -1)
            for start in range(max(0, end - self.longest), end):
                piece = self.pieces.get(text[start:end])
                if piece and best[start] + piece[1] > top:
                    top, step = best[start] + piece[1], (start, piece[0])
            best.append(top)
            back.append(step)
        ids, end = [], len(text)
        while end:
            start, piece = back[end]
            ids += [piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(text[start:end].encode())]
            end = start
        return array("i", reversed(ids)), best[-1]

    def _short_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids and each word's number of ids, as ``word`` gives them, for many words at once."""
        text = "".join(words)
        codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype(np.uint64) + np.uint64(1)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        begin = np.cumsum(lengths) - lengths
        left = np.repeat(begin + lengths, lengths) - np.arange(len(codes))
        at, key = np.arange(len(codes)), np.zeros(len(codes), np.uint64)
        edges = []  # where a piece may stand: first character, size, id and score
        for size in range(1, self.longest + 1):  # only places where some piece goes on stay
            on = left[at] >= size
            at = at[on]
            key = key[on] * np.uint64(_FACTOR) + codes[at + size - 1]
            spread = key * np.uint64(_FACTOR)
            found = self._find(spread)
            on = self.keys[found] == spread
            at, key, found = at[on], key[on], found[on]
            whole = self.ends[0][found] >= 0
            edges.append((at[whole], np.full(whole.sum(), size, np.int8), self.ends[0][found[whole]], self.ends[1][found[whole]]))
            if size == 1:  # any character may also be spelled in bytes
                edges.append((np.arange(len(codes)), np.ones(len(codes), np.int8), np.full(len(codes), -1, np.int32), np.full(len(codes), self.unknown)))
        first, width, piece, score = map(np.concatenate, zip(*edges))
        word_of = np.repeat(np.arange(len(words)), lengths)
        place = first - begin[word_of[first]]
        order = np.argsort(place.astype(np.int16), kind="stable")
        ends = np.cumsum(np.bincount(place, minlength=1))
        # Every word has a node before each character and one at its end.
        node = first + word_of[first]
        best, chosen = np.full(len(codes) + len(words), -np.inf), np.zeros(len(codes) + len(words), np.int64)
        best[begin + np.arange(len(words))] = 0.0
        for start, stop in zip(np.r_[0, ends[:-1]], ends):
            for part in _single_targets(order[start:stop], piece):
                total, target = best[node[part]] + score[part], node[part] + width[part]
                better = total > best[target]
                best[target[better]], chosen[target[better]] = total[better], part[better]
        word, end = np.arange(len(words)), begin + lengths
        used, owners = [], []
        while len(word):
            edge = chosen[end + word]
            used.append(edge)
            owners.append(word)
            end = first[edge]
            on = end > begin[word]
            word, end = word[on], end[on]
        edge, owner = np.concatenate(used), np.concatenate(owners)
        start = first[edge]
        sort = np.argsort(start)
        start, owner, ids = start[sort], owner[sort], piece[edge[sort]]
        width = np.ones(len(start), np.int64)
        unknown = np.flatnonzero(ids < 0)
        spelled = [text[i].encode("utf-8", "replace") for i in start[unknown]]
        width[unknown] = [len(b) for b in spelled]
        out = np.repeat(ids, width)
        out[out < 0] = [self.byte_ids[b] for char in spelled for b in char]
        return out, np.bincount(owner, width, len(words)).astype(np.int64)

    def _forget(self) -> None:
        """Begin with no known words: ``numbers`` counts them, ``known`` has their ids, where each word's begin, and how many."""
        self.numbers = Numbers()
        self.known = (np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64))

    def _learn(self, words: list[str]) -> None:
        """Segment words and add them to the known ones, in their order."""
        is_short = np.fromiter(map(len, words), np.int64, len(words)) <= SHORT_WORD
        short = [w for w, s in zip(words, is_short) if s]
        ids, sizes = self._short_words(short) if short else (np.zeros(0, np.int32), np.zeros(0, np.int64))
        others = [np.frombuffer(self.word(w)[0], np.int32) for w, s in zip(words, is_short) if not s]
        sizes = np.r_[sizes, [len(x) for x in others]].astype(np.int64)
        order = np.argsort(np.argsort(~is_short, kind="stable"))
        begin = np.cumsum(sizes) - sizes + len(self.known[0])
        new = (np.concatenate([ids, *others]), begin[order], sizes[order])
        self.known = tuple(map(np.concatenate, zip(self.known, new)))

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text's best segmentation; a word is segmented when it first occurs."""
        if len(self.numbers) > KNOWN_WORDS:
            self._forget()
        before = len(self.numbers)
        split = [_WORD.findall(t) for t in texts]
        which = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(split)), np.int64)
        if len(self.numbers) > before:
            self._learn(list(islice(self.numbers, before, None)))
        ids, begin, sizes = self.known
        out = ids[runs(begin[which], sizes[which])]
        ends = np.r_[0, np.cumsum(sizes[which])][np.cumsum([len(words) for words in split], dtype=np.int64)]
        return np.split(out, ends[:-1]) if texts else []

    def encode(self, text: str) -> tuple[array, float]:
        """Ids and score of the best segmentation of a text."""
        ids, score = array("i"), 0.0
        for word in _WORD.findall(text):
            own, more = self.word(word)
            ids.extend(own)
            score += more
        return ids, score

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded, exactly."""
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")

    def transfers(self, text: str, size: int) -> np.ndarray:
        """Best scores from each state at the start to each at the end of a chunk.

        ``text`` is the chunk's ``size`` characters and what may reach past them.
        Only the words at the two edges depend on the states.
        """
        states = self.longest
        out = np.full((states, states), -np.inf)
        cuts = [m.start() for m in _WORD.finditer(text[:size]) if m.start() >= states]
        exits = range(min(states, len(text) - size + 1))
        if len(cuts) > 1:
            first, last = cuts[0], cuts[-1]
            between = self.encode(text[first:last])[1]
            ahead = [self.encode(text[i:first])[1] for i in range(states)]
            behind = [self.encode(text[last : size + j])[1] for j in exits]
            for j in exits:
                out[:, j] = np.array(ahead) + between + behind[j]
        else:
            for i in range(min(states, size + 1)):
                for j in exits:
                    out[i, j] = self.encode(text[i : size + j])[1]
        return out


def _single_targets(edges: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split edges from one place in their words so that no two of a part end at the same node."""
    spelled = piece[edges] < 0
    return edges[spelled], edges[~spelled]


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The (max, +) product of stacked transfer matrices."""
    return (first[..., :, :, None] + second[..., None, :, :]).max(axis=-2)


def edge_states(matrices: np.ndarray) -> list[int]:
    """The state at each chunk's start and at the text's end on a best path through all chunks."""
    reach, step = matrices.copy(), 1
    while step < len(reach):  # afterwards reach[c] leads from the text's start to the end of chunk c
        reach[step:] = combine(reach[:-step], reach[step:])
        step *= 2
    states = [0]
    for c in range(len(matrices) - 1, 0, -1):
        states.append(int(np.argmax(reach[c - 1][0] + matrices[c][:, states[-1]])))
    return [0, *reversed(states)]


def _loader(path: str):
    """A function that gives each task its vocabulary; the model's bytes travel with the job."""
    with open(path, "rb") as file:
        model = file.read()
    loaded: list[Vocabulary] = []

    def get() -> Vocabulary:
        if not loaded:
            loaded.append(Vocabulary.load(model))
        return loaded[0]

    return get


def encode(documents: DataFrame, model_path: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Encode texts (doc_id, text): one row for each chunk with doc_id, chunk_no and ids.

    Chunk numbers start at 0; a document's ids are those of its chunks in order.
    NULL and empty texts have one chunk without ids.
    """
    vocabulary = _loader(model_path)
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    giant = F.length("text") > chunk_chars

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:  # results leave in small parts, so a task never holds a batch of them
            texts = batch["text"].tolist()
            for a, b in by_size([len(t) for t in texts], BATCH_CHARS):
                out = batch.iloc[a:b][["doc_id", "chunk_no"]]
                yield out.assign(ids=vocabulary().encode_all(texts[a:b]))

    def whole(chunks: DataFrame) -> DataFrame:
        return chunks.select("doc_id", "chunk_no", "text").mapInPandas(encoded, "doc_id long, chunk_no int, ids array<int>")

    small = documents.where(~giant).withColumn("chunk_no", F.lit(0))

    reach = vocabulary().longest - 1

    def overlapping(parts: Column) -> Column:
        """Each chunk's own size, and its text with what a piece that begins in it can reach."""

        def one(part: Column, i: Column) -> Column:
            ahead = F.array_join(F.slice(parts, i + 2, -(-reach // chunk_chars)), "")
            return F.struct(F.length(part).alias("size"), F.concat(part, F.substring(ahead, 1, reach)).alias("text"))

        return F.transform(parts, one)

    parts = F.posexplode(let(chunks_of(F.col("text"), chunk_chars), overlapping)).alias("chunk_no", "part")
    chunks = numbered(documents.where(giant)).select("doc_id", ROW, parts).select("doc_id", ROW, "chunk_no", "part.size", "part.text")

    @F.pandas_udf("array<double>")
    def matrix(texts: pd.Series, sizes: pd.Series) -> pd.Series:
        return pd.Series([vocabulary().transfers(t, n).ravel() for t, n in zip(texts, sizes)], dtype=object)

    def states(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("chunk_no")
        size = reach + 1
        edges = edge_states(np.stack(rows["matrix"].to_numpy()).reshape(-1, size, size))
        return pd.DataFrame({ROW: rows[ROW], "chunk_no": rows["chunk_no"], "enter": edges[:-1], "leave": edges[1:]})

    edges = (
        chunks.select(ROW, "chunk_no", matrix("text", "size").alias("matrix"))
        .groupBy(ROW)
        .applyInPandas(states, f"{ROW} long, chunk_no int, enter int, leave int")
    )
    span = F.substring("text", F.col("enter") + 1, F.col("size") + F.col("leave") - F.col("enter"))
    large = chunks.join(materialize(edges), [ROW, "chunk_no"]).withColumn("text", span)
    return whole(small.select("doc_id", "chunk_no", "text").union(large.select("doc_id", "chunk_no", "text")))


def decode(ids: Column, model_path: str) -> Column:
    """The text of encoded chunks. A chunk's bytes always end with a character."""
    vocabulary = _loader(model_path)

    @F.pandas_udf("string")
    def texts(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in columns:  # results leave in small parts
            for a, b in by_size([len(x) for x in column], BATCH_CHARS // 4):
                yield pd.Series([vocabulary().decode(x.tolist()) for x in column.iloc[a:b]], dtype=object)

    return texts(ids)


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents and state for each chunk its length in characters after decoding."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    chunks = materialize(encode(spark.read.parquet(f"{tables_dir}/documents.parquet"), path))
    return chunks.select("doc_id", "chunk_no", F.size("ids").alias("n_pieces"), "ids", F.crc32(decode(F.col("ids"), path)).alias("text_crc32"))
