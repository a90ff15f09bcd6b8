"""Word-level language identification with a linear-chain conditional random field.

Each word's label depends on its own form (affixes, character trigrams and the
whole word as a lexicon entry) and on its neighbours through learned
transitions, so texts that switch language are labelled word by word. The
forward-backward algorithm gives each word's probability of each language; a
document gets the language with the largest average.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.batches import by_size, set_aside
from blotter.session import materialize

UNDETERMINED = "und"
#: Rows of the hashed feature table.
FEATURES = 1 << 17
#: Bounds of the training sample: texts for each language (for 64 languages), and characters taken from each.
TEXTS_PER_LANGUAGE = 400
WINDOW_CHARS = 1200
#: Words in one spliced training sequence, and the mean run of words in one language.
SEQUENCE_WORDS = 64
RUN_WORDS = 16
TRAINING_STEPS = 40
#: Bytes of text labelled at a time.
BATCH_BYTES = 2 << 20
#: Documents less certain than this are rejected by the filter.
LEAST_SCORE = 0.4
#: So are those with a smaller share of words spelled as in their language, which holds for any number of languages.
LEAST_KNOWN = 0.6

_BYTES = np.arange(256, dtype=np.uint8)
_IN_WORD = (_BYTES >= 128) | np.isin(_BYTES, np.frombuffer(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, np.where(_IN_WORD, _BYTES, 32)).astype(np.uint8)
_POWERS = np.cumprod(np.full(256, 0x100000001B3, np.uint64), dtype=np.uint64)


@dataclass
class Words:
    """Words of some texts: where each begins in ``grams``, its length, its text and its other features."""

    start: np.ndarray
    size: np.ndarray
    text: np.ndarray
    grams: np.ndarray
    forms: np.ndarray


def _slot(key: np.ndarray, kind: int) -> np.ndarray:
    """Hash 64-bit keys of one feature kind to rows of the feature table."""
    mixed = (key + np.uint64(kind * 0x51ED270B)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - FEATURES.bit_length() + 1)).astype(np.int32)


def words_of(texts: list[str]) -> Words:
    """Split texts into runs of letters (ASCII letters and all non-ASCII bytes) with their features."""
    encoded = [t.encode("utf-8", "replace") for t in texts]
    raw = np.frombuffer(b"   " + b" ".join(encoded) + b"   ", np.uint8)
    inside = _IN_WORD[raw]
    low = _LOWER[raw].astype(np.uint64)
    change = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    start, end = change[::2], change[1::2]
    size = end - start
    letters = np.flatnonzero(inside)
    grams = _slot(low[letters - 1] << np.uint64(16) | low[letters] << np.uint64(8) | low[letters + 1], 1)
    first = np.cumsum(size) - size
    place = np.arange(len(letters)) - np.repeat(first, size)
    whole = np.add.reduceat(low[letters] * _POWERS[place & 255], first) if len(start) else np.zeros(0, np.uint64)
    one, two, three = (np.uint64(8 * i) for i in (1, 2, 3))
    prefix = low[start] | low[start + 1] << one | low[start + 2] << two | low[np.minimum(start + 3, end)] << three
    suffix = low[end - 1] | low[end - 2] << one | low[end - 3] << two | low[np.maximum(end - 4, start - 1)] << three
    ends = np.cumsum([len(e) + 1 for e in encoded]) + 3
    return Words(first, size, np.searchsorted(ends, start, "right"), grams,
                 np.stack([_slot(whole, 2), _slot(prefix, 3), _slot(suffix, 4)], axis=1))


@dataclass
class Field:
    """A trained model: languages, feature weights and transition scores between neighbouring words.

    ``seen`` tells which letter trigrams occurred in each language's training texts.
    """

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    seen: np.ndarray | None = None

    def emissions(self, words: Words) -> np.ndarray:
        """Each word's score for each language."""
        out = self.weights[words.forms].sum(axis=1)
        return out + np.add.reduceat(self.weights[words.grams], words.start) if len(words.start) else out

    def marginals(self, scores: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over consecutive sequences of the given lengths (each 1 or more).

        Returns each word's probability of each language, and the expected
        number of transitions between languages.
        """
        order = np.argsort(-lengths, kind="stable")
        begin = (np.cumsum(lengths) - lengths)[order]
        steps = int(lengths.max())
        active = np.searchsorted(-lengths[order], -np.arange(steps), "left")
        offset = np.r_[0, np.cumsum(active)]
        index = np.concatenate([begin[:n] + t for t, n in enumerate(active)])
        emit = np.exp(scores - scores.max(axis=1, keepdims=True))[index]
        move = np.exp(self.transitions - self.transitions.max()).astype(emit.dtype)
        ahead = emit.copy()
        ahead[: active[0]] /= ahead[: active[0]].sum(axis=1, keepdims=True)
        for t in range(1, steps):
            now = ahead[offset[t] : offset[t + 1]]
            now *= ahead[offset[t - 1] : offset[t - 1] + active[t]] @ move
            now /= now.sum(axis=1, keepdims=True)
        back = np.ones_like(emit)
        between = np.zeros(move.shape)
        for t in range(steps - 1, 0, -1):
            here = slice(offset[t], offset[t + 1])
            later = emit[here] * back[here]
            before = slice(offset[t - 1], offset[t - 1] + active[t])
            reached = later @ move.T
            total = (ahead[before] * reached).sum(axis=1, keepdims=True)
            between += move * (ahead[before].T @ (later / total))
            back[before] = reached / reached.sum(axis=1, keepdims=True)
        both = ahead * back
        out = np.empty_like(both)
        out[index] = both / both.sum(axis=1, keepdims=True)
        return out, between

    def label(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's average probability of each language, its number of words, and the share of them that are known.

        A word is known if all its trigrams were seen in the text's likeliest language.
        """
        words = words_of(texts)
        counts = np.bincount(words.text, minlength=len(texts))
        out, known = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        if len(words.start):
            some = np.flatnonzero(counts)
            each, _ = self.marginals(self.emissions(words), counts[some])
            out[some] = np.add.reduceat(each.astype(np.float64), (np.cumsum(counts) - counts)[some]) / counts[some, None]
            language = np.repeat(out.argmax(axis=1)[words.text], words.size)
            spelled = np.logical_and.reduceat(self.seen[words.grams, language], words.start)
            known = np.bincount(words.text, spelled, len(texts)) / np.maximum(counts, 1)
        return out, counts, known


def train(texts: list[str], labels: list[str], steps: int = TRAINING_STEPS, seed: int = 7) -> Field:
    """Fit a field to labelled texts.

    The texts are spliced into sequences that switch language now and then, so
    that the transitions are learned from changes as well as from repeats.
    """
    languages = sorted(set(labels))
    words = words_of(texts)
    truth = np.array([languages.index(x) for x in labels], np.int64)[words.text]
    rng = np.random.default_rng(seed)
    of_language = [np.flatnonzero(truth == k) for k in range(len(languages))]
    of_language = [x for x in of_language if len(x)]
    runs, total = [], 0
    while total < max(len(truth), SEQUENCE_WORDS):
        own = of_language[rng.integers(len(of_language))]
        at = rng.integers(len(own))
        runs.append(own[at : at + 1 + rng.geometric(1 / RUN_WORDS)])
        total += len(runs[-1])
    sequence = np.concatenate(runs)[: total - total % SEQUENCE_WORDS]
    lengths = np.full(len(sequence) // SEQUENCE_WORDS, SEQUENCE_WORDS)
    gold = np.eye(len(languages))[truth[sequence]]
    pairs = np.arange(len(sequence) - 1)[np.arange(1, len(sequence)) % SEQUENCE_WORDS > 0]
    seen = gold[pairs].T @ gold[pairs + 1]
    field = Field(languages, np.zeros((FEATURES, len(languages)), np.float32), np.zeros((len(languages),) * 2, np.float32),
                  np.zeros((FEATURES, len(languages)), bool))
    field.seen[words.grams, np.repeat(truth, words.size)] = True
    state = [(p, np.zeros_like(p), np.zeros_like(p)) for p in (field.weights, field.transitions)]
    for step in range(1, steps + 1):
        found, between = field.marginals(field.emissions(words)[sequence], lengths)
        missing = gold - found
        slopes = [np.zeros(field.weights.shape), (seen - between) / len(sequence)]
        for k in range(len(languages)):
            word = np.bincount(sequence, missing[:, k], len(truth)) / len(sequence)
            slopes[0][:, k] = np.bincount(words.grams, np.repeat(word, words.size), FEATURES)
            slopes[0][:, k] += np.bincount(words.forms.ravel(), np.repeat(word, words.forms.shape[1]), FEATURES)
        for (value, mean, square), slope in zip(state, slopes):  # Adam with a little decay
            slope = slope - 1e-7 * value
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return field


def training_sample(labelled: DataFrame) -> DataFrame:
    """A bounded sample of rows of text and lang, with texts of every language.

    Each language gets up to ``TEXTS_PER_LANGUAGE`` distinct texts, or fewer (at
    least one) if there are more than 64 languages. Of each text one window of
    ``WINDOW_CHARS`` characters is taken, at a place that depends on the text.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    # The counts' known size spares a shuffle of the texts.
    texts = materialize(labelled.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("texts")))
    wanted = max(1, min(TEXTS_PER_LANGUAGE, 64 * TEXTS_PER_LANGUAGE // max(texts.count(), 1)))
    start = 1 + F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - WINDOW_CHARS, F.lit(1)))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text"))
    return (
        labelled.join(texts, "lang")
        .where(draw < (1.2 * wanted + 20) / F.col("texts"))
        .select(F.substring("text", start.cast("int"), F.lit(WINDOW_CHARS)).alias("text"), "lang")
        .distinct()
        .withColumn("place", place)
        .where(F.col("place") <= wanted)
        .orderBy(F.xxhash64("text"), "text", "lang")
        .select("text", "lang")
    )


def fit(labelled: DataFrame) -> Field | None:
    """Train on a bounded sample of ``labelled`` (text, lang); None without a labelled word."""
    rows = training_sample(labelled).toPandas()
    rows = rows[[len(words_of([t]).start) > 0 for t in rows["text"]]] if len(rows) else rows
    return train(rows["text"].tolist(), rows["lang"].tolist()) if len(rows) else None


def predict(field: Field | None, text: Column) -> Column:
    """A struct of lang, score and share of known words (both 0 to 1) for each text.

    ``und`` with zeros if the text is NULL or has no letter, or if nothing was learned.
    """

    @F.pandas_udf("lang string, score double, known double")
    def label(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("")
        order = np.argsort(-texts.str.len().to_numpy(), kind="stable")  # like lengths together
        lang, score, known = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts)), np.zeros(len(texts))
        values = texts.to_numpy()[order]
        for a, b in by_size([len(t) for t in values], BATCH_BYTES):
            share, counts, known[order[a:b]] = field.label(list(values[a:b]))
            some, best = counts > 0, share.argmax(axis=1)
            lang[order[a:b][some]] = np.array(field.languages, object)[best[some]]
            score[order[a:b][some]] = np.clip(share.max(axis=1)[some], 0, 1)
        return pd.DataFrame({"lang": lang, "score": score, "known": known})

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(0.0).alias("known"))
    if field is None:
        return unknown
    return F.when(text.rlike(r"\p{L}"), label(text)).otherwise(unknown)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a fourth of the documents is never learned from."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    field = fit(documents.where(~_held_out()))
    found = documents.select("doc_id", predict(field, F.col("text")).alias("found"))
    return found.select(
        "doc_id",
        F.coalesce(_held_out(), F.lit(False)).alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"),
    )


def in_known_language(documents: DataFrame) -> DataFrame:
    """Keep documents whose words mostly belong to one of the languages in column lang.

    Documents without a letter, those with no language above ``LEAST_SCORE``,
    and those with fewer known words than ``LEAST_KNOWN``, go. If no row is labelled, all documents with a letter stay.
    """
    field = fit(documents)
    if field is None:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    own = set_aside(documents, "text")
    found = own.withColumn("_found", predict(field, F.col("text")))
    good = (F.col("_found.score") >= LEAST_SCORE) & (F.col("_found.known") >= LEAST_KNOWN)
    return found.where(good).select(own.columns).toDF(*documents.columns)
