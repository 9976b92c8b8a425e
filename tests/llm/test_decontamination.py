"""Benchmark texts found in documents, against a search through all windows of small made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from landfall.llm.decontamination import WORD, find_benchmark_texts


def words_of(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(WORD, lower)


def expected(documents, benchmark, length):
    windows = {}
    for item, text in benchmark:
        words = words_of(text)
        for i in range(max(1, len(words) - length + 1)) if words else ():
            windows.setdefault(tuple(words[i : i + length]), set()).add(item)
    out = []
    for doc, text in documents:
        words, hits, items = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hits.update(range(i, i + size))
                    items |= windows[tuple(words[i : i + size])] - {None}
        out.append((str(doc), len(words), sorted(hits), sorted(map(str, items))))
    return sorted(out)


def random_texts(seed):
    rng = random.Random(seed)
    some = ["a", "Of", "THE", "é", "straße", "日本", "x" * 300, "12", "answer", "question"]
    text = lambda n: "".join(rng.choice(some) + rng.choice([" ", ", ", "\n", "-", "' "]) for _ in range(n))
    benchmark = [(i, text(rng.choice([1, 2, 3, 9, 10, 11, 40]))) for i in range(12)]
    benchmark += [(None, text(12)), (3, text(14)), (20, None), (21, ""), (22, " .,;"), (23, benchmark[0][1])]
    documents = [(1, None), (2, ""), (3, "?!"), (None, text(30)), (4, text(5)), (4, text(5))]
    for i in range(60):
        parts = [rng.choice(benchmark)[1] or "" for _ in range(rng.randint(0, 3))]
        documents.append((100 + i, text(rng.randint(0, 30)) + "/".join(parts).upper() + text(3)))
    documents += [documents[-1], (9000, "long " * 50_000 + benchmark[5][1])]
    return documents, benchmark


@pytest.mark.parametrize("length, table_bytes", [(10, 1 << 25), (3, 1 << 25), (10, 10_000)])
def test_matches_a_search_for_every_window(spark, length, table_bytes):
    documents, benchmark = random_texts(length)
    docs = spark.createDataFrame([(i, t, 7) for i, t in documents], "doc_id long, text string, items int")
    items = spark.createDataFrame([(i, t, 7) for i, t in benchmark], "item_id long, text string, window int")
    got = find_benchmark_texts(docs, items, length, table_bytes).collect()
    assert sorted((str(r[0]), r[1], r[2], r[3]) for r in got) == expected(documents, benchmark, length)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert find_benchmark_texts(docs.limit(0), items).collect() == []
    assert [tuple(r) for r in find_benchmark_texts(docs, items.limit(0)).collect()] == [(1, 2, [], [])]
