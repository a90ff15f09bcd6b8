"""Operators that cut long texts: the time follows the length, and nothing is lost."""

import time

import pytest
from pyspark.sql import functions as F

from blotter.llm import packing, warc
from blotter.llm.batches import between, chunks_of

MILLION = 1 << 20


def text_of(millions):
    return ("word \u00e9\U0001d11e\n" * (millions * MILLION // 8 + 1))[: millions * MILLION]


def packed(spark, text):
    rows = packing.packed_texts(spark.createDataFrame([(1, text)], "doc_id long, text string")).orderBy("piece").collect()
    assert "".join(r.text for r in rows) == text


def archived(spark, text, folder):
    pages = spark.createDataFrame([(1, "http://example.org/", text)], "page_id long, url string, html string")
    warc.write_archives(pages, folder, chunk_chars=1 << 16)
    assert warc.read_archives(spark, folder).count() == len(text) >> 16


@pytest.mark.parametrize("job", ["packed", "archived"])
def test_twice_the_text_takes_about_twice_the_time(spark, tmp_path, job):
    seconds = []
    for n, millions in enumerate((1, 8, 16)):  # the first run warms up
        text, began = text_of(millions), time.monotonic()
        packed(spark, text) if job == "packed" else archived(spark, text, str(tmp_path / str(n)))
        seconds.append(time.monotonic() - began)
    assert seconds[2] < 3 * seconds[1] + 2


def test_parts_of_chunked_texts(spark):
    text = "ab\u00e9\U0001d11e\n\r\nxyz" * 3
    places = [(a, b) for a in range(len(text) + 1) for b in range(len(text) + 1)]
    rows = spark.createDataFrame([(text, a, b) for a, b in places], "text string, a int, b int")
    found = rows.select("a", "b", between(chunks_of(F.col("text"), 4), 4, F.col("a"), F.col("b")).alias("part")).collect()
    assert all(r.part == text[r.a : r.b] for r in found)


def test_chunks_of_mixed_short_and_long_code_points(spark):
    text = "a\U0001f600" * 300_000
    found = spark.createDataFrame([(text,)], "text string").select(chunks_of(F.col("text"), 1 << 18).alias("chunks")).first().chunks
    assert [len(c) for c in found] == [1 << 18, 1 << 18, 600_000 - (1 << 19)]
    assert "".join(found) == text
