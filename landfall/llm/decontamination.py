"""Find benchmark texts inside documents, so that models aren't trained on their own tests.

A benchmark text is cut into windows of a few consecutive words, and each document is searched for
all windows at once, by Wu and Manber's method: a table says how far the search may move on from
any block of bytes, so that most of a text is never looked at. Where a block ends some window's
first bytes, the windows in that block's bucket are compared with the text itself. A word is a
longest run of ASCII letters and digits and of signs outside ASCII; the case of A-Z doesn't count.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import read_corpus, written

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # after lower-casing
_TO_WORDS = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
_SLICE = 4096  # words of a benchmark text that one row holds
_SHIFT_SLOTS = 1 << 22
TABLE_BYTES = 32 << 20  # windows that one search table, and so each task, holds at once


class SearchTable(NamedTuple):
    """Strings of at least ``reach`` bytes, found by the block that ends their first ``reach``."""

    reach: int
    block: int
    shifts: bytes
    buckets: dict[bytes, list[tuple[bytes, list[str]]]]


def search_table(strings: list[tuple[bytes, list[str]]]) -> SearchTable:
    """The table of some strings, each with the ids of its items."""
    reach = min(len(s) for s, _ in strings)
    block = min(8, max(2, reach // 2))
    shifts = bytearray([min(reach - block + 1, 255)]) * _SHIFT_SLOTS
    buckets = defaultdict(list)
    for s, items in strings:
        buckets[s[reach - block : reach]].append((s, items))
        for end in range(max(block, reach - 254), reach + 1):
            slot = crc32(s[end - block : end]) % _SHIFT_SLOTS
            shifts[slot] = min(shifts[slot], reach - end)
    return SearchTable(reach, block, bytes(shifts), dict(buckets))


def search_tables(strings: Iterable[tuple[bytes, list[str]]]) -> list[SearchTable]:
    """One table for each range of lengths, as the shortest string limits every step."""
    by_length = defaultdict(list)
    for s, items in strings:
        by_length[min(len(s).bit_length(), 6)].append((s, items))
    return [search_table(group) for group in by_length.values()]


def occurrences(text: bytes, table: SearchTable) -> Iterator[tuple[int, int, list[str]]]:
    """First byte, last byte + 1 and items of every occurrence of the table's strings."""
    reach, block, shifts, buckets = table
    end = reach
    while end <= len(text):
        last = text[end - block : end]
        if step := shifts[crc32(last) % _SHIFT_SLOTS]:
            end += step
            continue
        for s, items in buckets.get(last, ()):
            if text.startswith(s, end - reach):
                yield end - reach, end - reach + len(s), items
        end += 1


def find_in(text: bytes, tables: list[SearchTable]) -> tuple[int, list[int], list[str]]:
    """Number of words, places of the words inside occurrences, and ids of the items found."""
    words = text.translate(_TO_WORDS).split()
    joined = b" " + b" ".join(words) + b" "
    found = sorted((f for table in tables for f in occurrences(joined, table)), key=lambda f: f[:2])
    hits, items, word, at = [], set(), 0, 0  # ``word`` words begin before byte ``at``
    for start, end, ids in found:
        items.update(ids)
        if end - 1 > at:
            first = max(start, at)
            word += joined.count(b" ", at, first)
            inside = joined.count(b" ", first, end - 1)
            hits.extend(range(word, word + inside))
            word, at = word + inside, end - 1
    return len(words), hits, sorted(items)


def benchmark_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """``string`` (a window with a space around each word) and ``items``, the ids that have it.

    A text of fewer words than ``length`` is one window; one without words has none.
    """
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))

    def starts(step: int) -> Column:
        return F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)), F.lit(step))

    slices = F.transform(starts(_SLICE), lambda i: F.slice("words", i, _SLICE + length - 1))
    windows = F.transform(starts(1), lambda i: F.array_join(F.slice("words", i, length), " "))
    item = F.col("item_id").cast("string").alias("item")
    return (
        benchmark.select(item, words.alias("words")).filter("size(words) > 0")
        .select("item", F.explode(slices).alias("words"))
        .select("item", F.explode(windows).alias("window"))
        .groupBy(F.concat(F.lit(" "), "window", F.lit(" ")).cast("binary").alias("string"))
        .agg(F.collect_set("item").alias("items"))
    )


def _searched(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """``documents`` with what ``find_in`` says of each text; all ``windows`` go to every task."""
    rows = windows.toArrow()
    strings = zip(rows["string"].to_pylist(), rows["items"].to_pylist())
    tables = documents.sparkSession.sparkContext.broadcast(search_tables(strings))
    kept = [c for c in documents.columns if c != "text"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_in(t.as_buffer().to_pybytes(), tables.value) for t in batch["text"]]
            n_words, hits, items = zip(*found) if found else ((), (), ())
            yield pa.record_batch(
                {c: batch[c] for c in kept}
                | {
                    "n_words": pa.array(n_words, pa.int64()),
                    "hits": pa.array(hits, pa.list_(pa.int32())),
                    "items": pa.array(items, pa.list_(pa.string())),
                }
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name != "text")
    return documents.mapInArrow(search, f"{schema}, n_words long, hits array<int>, items array<string>")


def find_benchmark_texts(
    documents: DataFrame, benchmark: DataFrame, length: int = 10, table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """Each document's words that also stand, ``length`` in a row, in a benchmark text.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other
    columns are left out. Returns a row for each document, repeated ones too: ``doc_id``,
    ``n_words``, ``hits`` (the places of those words, from 0) and ``items`` (the ids of their
    benchmark texts as sorted strings). A null text has no words. Benchmark texts without an id
    count for ``hits`` alone, and those that share an id count as one.

    Windows of more than ``table_bytes`` are searched for in parts, each over all documents.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    windows = written(benchmark_windows(benchmark, length), "benchmark-windows")
    size = F.octet_length("string") + 20 * F.size("items")
    parts = (windows.agg(F.sum(size)).first()[0] or 0) // table_bytes + 1
    if parts == 1:
        return _searched(texts, windows)
    texts = written(texts, "texts")
    rows = texts.select("doc_id", "text", F.struct("_metadata.file_path", "_metadata.row_index").alias("row"))
    part = F.pmod(F.xxhash64("string"), F.lit(parts))
    found = _searched(rows, windows.filter(part == 0))
    for k in range(1, parts):
        found = found.union(_searched(rows, windows.filter(part == k)))

    def all_of(name: str) -> Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)

    one = found.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), all_of("hits"), all_of("items"))
    return one.drop("row")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and a digest of the texts it has."""
    found = find_benchmark_texts(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
