"""Licence detection with a positional index of rare words.

The index maps words to their positions in licence notices, short forms and
SPDX identifiers. Only the rarest words of each notice (by document frequency in
the corpus) are in it, as many as it takes for one to be there wherever enough
of the notice is. A text's words are looked up, each posting gives a place where
its notice would begin, and the notice is reported if enough of its other words
stand around their relative positions and its mandatory phrase stands among them.
Function words don't count, so wordings that differ in them are found as well.
Everything runs inside Spark's own expressions, row by row, without a shuffle of
texts.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Label, words of the notice, and the phrase that must stand in it.
NOTICES = (
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    ("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    ("agpl", "licensed under the gnu affero general public license", "affero general public license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "person obtaining a copy"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("bsd", "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software", "endorse or promote products derived from this software"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee is hereby granted"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    ("zlib", "in no event will the authors be held liable for any damages arising from the use of this software", "authors be held liable for any damages"),
    ("zlib", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software", "altered source versions must be plainly marked"),
    ("bsl-1.0", "distributed under the boost software license version 1 0", "boost software license"),
    ("epl", "made available under the terms of the eclipse public license", "eclipse public license"),
    ("artistic-2.0", "licensed under the artistic license 2 0", "artistic license 2 0"),
    ("cc0-1.0", "creative commons cc0 1 0 universal public domain dedication", "cc0 1 0"),
    ("cc-by", "creative commons attribution international license", "creative commons attribution international"),
    # Short forms, which must stand as they are.
    ("apache-2.0", "license apache 2 0", "license apache 2 0"),
    ("apache-2.0", "apache 2 0 license", "apache 2 0 license"),
    ("gpl-2.0", "gplv2", "gplv2"),
    ("gpl-2.0", "gnu gpl v2", "gnu gpl v2"),
    ("gpl-3.0", "gplv3", "gplv3"),
    ("gpl-3.0", "gnu gpl v3", "gnu gpl v3"),
    ("lgpl", "lgplv2", "lgplv2"),
    ("lgpl", "lgplv3", "lgplv3"),
    ("agpl", "agplv3", "agplv3"),
    ("cc0-1.0", "cc0 1 0", "cc0 1 0"),
)
#: Labels of SPDX identifiers, which stand after "SPDX-License-Identifier:".
SPDX = {
    "Apache-2.0": "apache-2.0",
    "MIT": "mit",
    "GPL-2.0": "gpl-2.0",
    "GPL-3.0": "gpl-3.0",
    "LGPL": "lgpl",
    "AGPL": "agpl",
    "BSD": "bsd",
    "MPL-2.0": "mpl-2.0",
    "ISC": "isc",
    "Unlicense": "unlicense",
    "Zlib": "zlib",
    "BSL-1.0": "bsl-1.0",
    "EPL": "epl",
    "Artistic-2.0": "artistic-2.0",
    "CC0-1.0": "cc0-1.0",
}
#: Creative Commons licences have the same short and long forms in every version.
CC_TERMS = {
    "cc-by": ("by", "attribution"),
    "cc-by-sa": ("by sa", "attribution sharealike"),
    "cc-by-nc": ("by nc", "attribution noncommercial"),
    "cc-by-nd": ("by nd", "attribution noderivatives"),
    "cc-by-nc-sa": ("by nc sa", "attribution noncommercial sharealike"),
    "cc-by-nc-nd": ("by nc nd", "attribution noncommercial noderivatives"),
}
CC_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")
#: Labels of phrases that are reported wherever they stand.
PHRASES = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))
#: Function words, left out of notices and texts before positions are compared.
COMMON = frozenset("a an and any are as be for in into is it its may of on or our that the this to under use with you your".split())
#: The share of a notice's words that must be in place.
IN_PLACE = 0.75

_WORD = r"0-9A-Za-z\x{80}-\x{10FFFF}"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _telling(phrase: str) -> list[str]:
    return [w for w in phrase.split() if w not in COMMON]


def _templates() -> list[tuple[str, list[str], str]]:
    """Label, telling words and mandatory phrase of everything that the index finds."""
    forms = [*NOTICES]
    for name, label in SPDX.items():
        form = f"spdx license identifier {name.lower().replace('-', ' ').replace('.', ' ')}"
        forms.append((label, form, form))
    for label, terms in CC_TERMS.items():
        for version in CC_VERSIONS:
            forms += [(label, form, form) for form in (f"cc {terms[0]} {version}", f"creative commons {terms[1]} {version}")]
    return [(label, _telling(notice), " ".join(_telling(phrase))) for label, notice, phrase in forms]


TEMPLATES = _templates()
#: All telling words of the notices.
INDEXED = sorted({w for _, words, _ in TEMPLATES for w in words})


def _words(text: Column) -> Column:
    """The lower-case words of a text, in order."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(f"[{_WORD}]+"), F.lit(0))


def word_rarity(texts: DataFrame) -> dict[str, float]:
    """Inverse document frequency of each licence word over all of ``texts`` (column text)."""
    rows = (
        texts.select(F.explode(F.array_distinct(F.filter(_words(F.col("text")), lambda w: w.isin(INDEXED)))).alias("word"))
        .groupBy("word")
        .count()
        .collect()  # one row for each indexed word at most
    )
    seen = {r["word"]: r["count"] for r in rows}
    return {w: 1.0 / (1 + seen.get(w, 0)) for w in INDEXED}


def postings(rarity: dict[str, float]) -> dict[str, list[tuple[int, int]]]:
    """The index: for each word the templates (by number) it leads to, and its positions in them."""
    index: dict[str, list[tuple[int, int]]] = {}
    for number, (_, words, _) in enumerate(TEMPLATES):
        rarest = sorted(range(len(words)), key=lambda k: (-rarity[words[k]], words[k], k))
        # With enough words in place, at most this many less one are missing, so one of the rarest is there.
        for k in rarest[: len(words) - ceil(IN_PLACE * len(words)) + 1]:
            index.setdefault(words[k], []).append((number, k))
    return index


def _starts(words: Column, phrase: str) -> Column:
    """Indexes from 0 at which the words of ``phrase`` stand consecutively."""
    first, *rest = phrase.split()

    def here(word: Column, i: Column) -> Column:
        out = word == first
        for k, other in enumerate(rest, 1):
            out = out & (F.get(words, i + k) == other)
        return out

    places = F.transform(words, lambda w, i: F.when(here(w, i), i))
    return F.filter(places, lambda i: i.isNotNull())


def _notices(words: Column, rarity: dict[str, float]) -> Column:
    """Labels and shares of the notices found in a text's telling words.

    A notice's word is in place if it stands where the rare word that led there
    puts it, or one place off, so one added or missing word does no harm. The
    text may begin or end within the notice.
    """
    index = postings(rarity)
    lists = F.create_map(
        *(
            x
            for word, places in index.items()
            for x in (F.lit(word), F.array(*(F.struct(F.lit(n).alias("notice"), F.lit(k).alias("at")) for n, k in places)))
        )
    )
    templates = F.array(
        *(
            F.struct(F.lit(label).alias("label"), F.array(*map(F.lit, notice)).alias("words"), F.lit(f" {phrase} ").alias("phrase"))
            for label, notice, phrase in TEMPLATES
        )
    )
    places = F.transform(words, lambda w, i: F.when(w.isin(list(index)), F.struct(w.alias("word"), i.alias("i"))))
    places = F.filter(places, lambda p: p.isNotNull())

    def begins(place: Column) -> Column:
        return F.transform(
            F.element_at(lists, place["word"]), lambda p: F.struct(p["notice"].alias("notice"), (place["i"] - p["at"]).alias("begin"))
        )

    def compare(candidate: Column) -> Column:
        template, begin = F.get(templates, candidate["notice"]), candidate["begin"]

        def in_place(word: Column, k: Column) -> Column:
            return F.array_contains(F.array(*(F.coalesce(F.get(words, begin + k + off), F.lit("")) for off in (-1, 0, 1))), word)

        size = F.size(template["words"])
        share = F.size(F.filter(template["words"], in_place)) / size
        first = F.greatest(begin - 1, F.lit(0))
        around = F.array_join(F.slice(words, first + 1, F.greatest(begin + size + 1 - first, F.lit(0))), " ")
        verified = F.concat(F.lit(" "), around, F.lit(" ")).contains(template["phrase"])
        return F.struct(template["label"].alias("label"), F.when(verified, share).otherwise(0.0).alias("share"))

    found = F.transform(F.array_distinct(F.flatten(F.transform(places, begins))), compare)
    return F.array_distinct(F.filter(found, lambda n: n["share"] >= IN_PLACE))


def scan(text: Column, rarity: dict[str, float]) -> Column:
    """A struct of what a text holds: n_words, phrases (label, starts) and notices (label, share).

    Starts are word indexes from 0. A NULL text has no words. Labels can repeat
    among the notices, with another share.
    """

    def of(words: Column) -> Column:
        # All phrases end with this word, so texts without it need no search.
        has_phrase = F.array_contains(words, "license")
        phrases = (
            F.struct(F.lit(x).alias("label"), F.when(has_phrase, _starts(words, p)).otherwise(F.array().cast("array<int>")).alias("starts"))
            for x, p in PHRASES
        )
        telling = F.filter(words, lambda w: ~w.isin(list(COMMON)))
        return F.struct(
            F.size(words).alias("n_words"),
            F.filter(F.array(*phrases), lambda p: F.size(p["starts"]) > 0).alias("phrases"),
            F.transform(F.array(telling), lambda bound: _notices(bound, rarity))[0].alias("notices"),
        )

    # The one-element arrays bind the words once for all expressions that read them.
    return F.transform(F.array(_words(F.coalesce(text, F.lit("")))), of)[0]


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document, and where its licence phrases stand."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    rows = documents.select("doc_id", scan(F.col("text"), word_rarity(documents)).alias("found"))
    starts = F.flatten(F.col("found.phrases.starts"))
    base, notices = F.col("found.phrases.label"), F.col("found.notices.label")
    return rows.select(
        "doc_id",
        F.col("found.n_words").cast("long").alias("n_words"),
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, notices)), ",").alias("labels"),
        F.when(F.size(base) > 0, 1.0)
        .otherwise(F.coalesce(F.array_max(F.col("found.notices.share")), F.lit(0.0)))
        .alias("score"),
    )
