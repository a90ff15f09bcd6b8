"""Text quality rules based on how well a public tokenizer fits a text.

Ordinary prose in a language needs a typical number of tokens. Characters per
token, the share of tokens that are single bytes (what the vocabulary cannot
spell) and the entropy of the tokens used are measured for each text; texts far
outside the band of their language at their length are rejected. The bands come
from all documents, so they follow the corpus and the vocabulary. The fewer
documents a language has, the more its band's width follows its script's.
"""

from __future__ import annotations

import os
import unicodedata
from functools import cache, reduce
from operator import and_

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.batches import by_size, runs, set_aside
from blotter.session import materialize

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
#: Texts are compared with others of like length: this many classes for each doubling of the number of words.
LENGTH_CLASSES_PER_DOUBLING = 2
#: The number of texts at which a group's own spread counts as much as its script's.
SCRIPT_WEIGHT = 50
#: How far outside the middle half of its group a text may lie, in widths of that half.
BAND_WIDTH = 2.5
#: Bytes of text measured at a time.
BATCH_BYTES = 1 << 20

MEASURES = ("chars_per_token", "byte_share", "entropy")
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Code points below this include all letters.
_LETTERS_END = 0x40000
_SPACE, _SYMBOLS = b" \t\n\v\f\r", b"#*$%&|<>"


def vocabulary_path(folder: str | None = None) -> str:
    """The piece vocabulary with byte fallback in ``folder`` (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def repeated_words(keys: np.ndarray) -> int:
    """Words that lie in a window of ``WINDOW_WORDS`` words occurring twice or more; keys identify the words."""
    if len(keys) <= WINDOW_WORDS:
        return 0
    windows = np.zeros(len(keys) - WINDOW_WORDS + 1, np.uint64)
    for k in range(WINDOW_WORDS):
        windows = (windows ^ (windows >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + keys[k : k + len(windows)]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    marks = np.zeros(len(keys) + 1, np.int64)
    twice = order[np.r_[same, False] | np.r_[False, same]]
    marks[twice] += 1
    marks[twice + WINDOW_WORDS] -= 1
    return int((np.cumsum(marks) > 0).sum())


def _repeated_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip(_SPACE)]
    return len(lines) - len(set(lines))


@cache
def _scripts() -> tuple[list[str], np.ndarray]:
    """Names of the scripts, and each code point's place among them; place 0 is for what is no letter."""
    names = {"": 0}
    place = np.zeros(_LETTERS_END + 1, np.uint16)
    for point in range(_LETTERS_END):
        if chr(point).isalpha():
            place[point] = names.setdefault(unicodedata.name(chr(point), "").split(" ")[0], len(names))
    return list(names), place


def script(text: str) -> str:
    """The script of most letters of a text, by the first word of their Unicode names; empty without a letter."""
    if text.isascii():
        return "LATIN" if any(map(str.isalpha, text)) else ""
    names, place = _scripts()
    counts = np.zeros(len(names), np.int64)
    for at in range(0, len(text), BATCH_BYTES):
        points = np.frombuffer(text[at : at + BATCH_BYTES].encode("utf-32-le", "replace"), np.uint32)
        counts += np.bincount(place[np.minimum(points, _LETTERS_END)], minlength=len(names))
    counts[0] = 0
    return names[counts.argmax()]


def measure(texts: list[str], model: sentencepiece.SentencePieceProcessor, is_byte: np.ndarray) -> pd.DataFrame:
    """Counts, tokenizer measures and script of each text; measures are NULL without words."""
    encoded = [t.encode("utf-8", "replace") for t in texts]
    split = [t.split() for t in encoded]
    lengths = np.array([len(w) for w in split])
    flat = [w for words in split for w in words]
    keys = np.fromiter(map(hash, flat), np.int64, len(flat)).view(np.uint64)
    ends = np.cumsum(lengths)
    counts = [
        (
            len(words),
            len(text) - len(raw) + len(raw.translate(None, _SPACE)),
            len(raw) - len(raw.translate(None, _SYMBOLS)),
            _repeated_lines(raw),
            repeated_words(keys[end - len(words) : end]),
        )
        for text, raw, words, end in zip(texts, encoded, split, ends)
    ]
    out = pd.DataFrame(counts, columns=list(_COUNTS))
    # Each distinct word is tokenized once; its tokens are then laid out at all its places.
    _, first, which = np.unique(keys, return_index=True, return_inverse=True)
    pieces = model.encode([flat[i].decode("utf-8", "replace") for i in first], num_threads=1) if flat else []
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    tokens = np.fromiter((t for p in pieces for t in p), np.int64, int(sizes.sum()))
    begin = np.cumsum(sizes) - sizes
    each = sizes[which]
    used = tokens[runs(begin[which], each)]
    text_of = np.repeat(np.repeat(np.arange(len(texts)), lengths), each)
    total = np.bincount(text_of, minlength=len(texts))
    pairs, times = np.unique(text_of * len(is_byte) + used, return_counts=True)
    spread = np.bincount(pairs // len(is_byte), times * np.log2(times), len(texts))
    with np.errstate(divide="ignore", invalid="ignore"):
        out["chars_per_token"] = out["word_chars"] / total
        out["byte_share"] = np.bincount(text_of, is_byte[used], len(texts)) / total
        # Relative to the most that a text of this length can have, so that short and long texts compare.
        out["entropy"] = (np.log2(total) - spread / total) / np.log2(np.maximum(total, 2))
    out["script"] = pd.Series(map(script, texts), dtype=object)
    return out


def measures(text: Column, vocabulary: str) -> Column:
    """A struct of the counts, tokenizer measures and script; a NULL text counts as empty.

    ``vocabulary`` is the path of a piece model. The model's bytes travel with
    the job, so executors need no copy of the file.
    """
    with open(vocabulary, "rb") as file:
        proto = file.read()
    loaded: list = []

    @F.pandas_udf(", ".join([*(f"{c} long" for c in _COUNTS), *(f"{m} double" for m in MEASURES), "script string"]))
    def of(texts: pd.Series) -> pd.DataFrame:
        if not loaded:
            model = sentencepiece.SentencePieceProcessor(model_proto=proto)
            loaded.extend((model, np.array([model.is_byte(i) for i in range(model.get_piece_size())])))
        values = texts.fillna("").tolist()
        parts = [measure(values[a:b], *loaded) for a, b in by_size([len(t) for t in values], BATCH_BYTES)]
        return pd.concat(parts, ignore_index=True) if parts else measure([], *loaded)

    return of(text)


def _quartiles(usual: DataFrame, *keys: str) -> DataFrame:
    """Number of texts and quartiles of each measure, by ``keys``."""
    quartiles = (F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(m) for m in MEASURES)
    return usual.groupBy(*keys).agg(F.count("*").alias("members"), *quartiles)


def _inside(measure: str) -> Column:
    """Whether a measure lies in the band of its text's group.

    The band is the group's middle half with room on both sides. The fewer texts
    the group has, the more of the width comes from the script, and the more room
    there is for the error of the quartiles. Nothing jumps at any number of texts.
    """
    own, script, members = F.col(f"_own.{measure}"), F.col(f"_script.{measure}"), F.col("_own.members")
    width = (members * (own[2] - own[0]) + SCRIPT_WEIGHT * (script[2] - script[0])) / (members + SCRIPT_WEIGHT)
    # At least a fiftieth of the median, so that very uniform groups keep some room.
    room = F.greatest((BAND_WIDTH + 2 / F.sqrt(members)) * width, own[1] * 0.02, F.lit(0.02))
    return F.coalesce(F.col(measure).between(own[0] - room, own[2] + room), F.lit(True))


def judge(measured: DataFrame, group: str = "lang") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to a stored table of measures.

    A text fails on too few words or too many repeated ones. Others are kept if
    every measure lies in the band of the group's texts of like length, as
    measures vary more, and around other values, in short texts. Copies count
    once in a band. Texts without a group are judged among those of their script.
    """
    repeated = 100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    failed = (F.col("n_words") < LEAST_WORDS) | repeated
    name = F.when(F.col(group).isNotNull(), F.struct(F.lit("group").alias("by"), F.col(group).cast("string").alias("name")))
    name = F.coalesce(name, F.struct(F.lit("script").alias("by"), F.col("script").alias("name")))
    length = F.floor(LENGTH_CLASSES_PER_DOUBLING * F.log2(F.greatest("n_words", F.lit(1))))
    grouped = measured.withColumn("_group", name).withColumn("_length", length)
    usual = grouped.where(~failed).select("_group", "script", "_length", "n_words", *MEASURES).distinct()
    # Stored tables' sizes are known, so small tables of bands join without a shuffle of the texts.
    own = materialize(_quartiles(usual, "_group", "_length").select("_group", "_length", F.struct("members", *MEASURES).alias("_own")))
    scripts = materialize(_quartiles(usual, "script", "_length").select("script", "_length", F.struct(*MEASURES).alias("_script")))
    judged = grouped.join(own, ["_group", "_length"], "left").join(scripts, ["script", "_length"], "left")
    inside = reduce(and_, map(_inside, MEASURES))
    return judged.select(
        *(F.col(f"`{c}`") for c in measured.columns), failed.alias("base_failed"), (~failed & inside).alias("kept")
    )


def document_quality(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Quality counts, tokenizer measures and verdict of every document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = documents.select("doc_id", "lang", measures(F.col("text"), vocabulary_path(tokenizer_dir)).alias("found"))
    measured = materialize(found.select("doc_id", "lang", "found.*"))
    return judge(measured).select("doc_id", *_COUNTS, "base_failed", "kept", *MEASURES)


def of_good_quality(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Keep the documents that pass every rule, with their columns."""
    own = set_aside(documents, "text", "lang")
    found = own.withColumn("_found", measures(F.col("text"), vocabulary_path(tokenizer_dir)))
    stored = materialize(found.select(*own.columns, "_found.*"))
    return judge(stored).where("kept").select(own.columns).toDF(*documents.columns)
