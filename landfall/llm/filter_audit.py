"""How quality filters overlap: what each of them removes, in every order of applying them.

Documents are counted by the set of filters that they fail. Per part of the corpus these counts
make a decision diagram: each level asks for one filter, and two branches lead on to the documents
that pass it and to those that fail it. Exchanging two neighbouring levels gives the diagram of
another order without looking at the documents again, and a walk from the top along the branches
that pass gives what each step of that order removes and keeps.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from operator import add
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import read_corpus, written

_SPACE = re.compile(rb"[ \t-\r]")
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_INSIDE_SIGNS = bytes(range(0x80, 0xC0))  # UTF-8 bytes that don't begin a code point
_SLICE = 1 << 20


class Node(NamedTuple):
    """Some documents: their counts, and those of them that pass and fail the level's filter."""

    counts: tuple[int, ...]
    passed: Node | None = None
    failed: Node | None = None


def _above(passed: Node, failed: Node) -> Node:
    return Node(tuple(map(add, passed.counts, failed.counts)), passed, failed)


def diagram(leaves: Sequence[tuple[int, ...]]) -> Node:
    """The diagram of counts by failures; the first level's filter is the highest bit."""
    level = [Node(tuple(counts)) for counts in leaves]
    while len(level) > 1:
        same = lru_cache(None)(_above)  # equal parts of the diagram are one node
        level = [same(*pair) for pair in zip(level[::2], level[1::2])]
    return level[0]


def swapped(top: Node, level: int) -> Node:
    """The diagram with ``level`` (0 at the top) and the next one exchanged."""

    @lru_cache(None)
    def below(node: Node, depth: int) -> Node:
        if depth < level:
            return _above(below(node.passed, depth + 1), below(node.failed, depth + 1))
        p, f = node.passed, node.failed
        return _above(_above(p.passed, f.passed), _above(p.failed, f.failed))

    return below(top, 0)


def neighbour_swaps(n: int) -> Iterator[int]:
    """Places k to exchange with k + 1, one after another, that lead through all orders of n things."""
    if n < 2:
        return
    yield from reversed(range(n - 1))  # the last thing moves to the front
    for i, k in enumerate(neighbour_swaps(n - 1)):
        yield k + (i % 2 == 0)
        yield from range(n - 1) if i % 2 == 0 else reversed(range(n - 1))


def steps_of_all_orders(leaves: Sequence[tuple[int, ...]], filters: str) -> Iterator[tuple]:
    """Order, step from 1, filter, kept and removed counts, for every order of ``filters``."""
    top, order = diagram(leaves), list(filters)
    swaps = neighbour_swaps(len(filters))
    while True:
        node = top
        for step, name in enumerate(order, 1):
            yield "".join(order), step, name, node.passed.counts, node.failed.counts
            node = node.passed
        if (k := next(swaps, None)) is None:
            return
        top = swapped(top, k)
        order[k], order[k + 1] = order[k + 1], order[k]


def audit_filters(checked: DataFrame, filters: str, measures: Sequence[str] = ()) -> DataFrame:
    """What each filter removes from each part, for all orders of the filters.

    ``checked`` has a row for each document: ``part``, a boolean column for each letter of
    ``filters`` (true: the document fails it) and boolean ``measures``. Null counts as false, and
    as a part of its own. Other columns are left out. Returns for each part, ``filter_order`` and
    ``step`` the numbers of documents: ``kept``, ``removed``, ``redundant`` (failing the step's
    filter, but removed earlier), ``unique_fails`` (failing that filter alone), for each measure
    ``<measure>_lost`` (removed here, and true for it) and ``shapley``, the filter's ``removed``
    summed over all orders. No documents give no rows.

    The orders of n filters are n!, so this is for a handful of filters.
    """
    failures = sum(F.coalesce(F.col(f), F.lit(False)).cast("int") * (1 << i) for i, f in enumerate(reversed(filters)))
    counts = checked.groupBy("part", failures.alias("failures")).agg(
        F.count("*").alias("documents"), *[F.count_if(m).alias(m) for m in measures]
    )
    lost = [f"{m}_lost" for m in measures]

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        leaves = [(0,) * (1 + len(measures))] * (1 << len(filters))
        for failed, *numbers in rows.drop(columns="part").itertuples(index=False):
            leaves[failed] = tuple(map(int, numbers))
        steps = list(steps_of_all_orders(leaves, filters))
        failing = {name: removed[0] for _, step, name, _, removed in steps if step == 1}
        alone = {name: removed[0] for _, step, name, _, removed in steps if step == len(filters)}
        total = Counter()
        for _, _, name, _, removed in steps:
            total[name] += removed[0]
        out = [
            (order, step, kept[0], removed[0], failing[name] - removed[0], alone[name], *removed[1:], total[name])
            for order, step, name, kept, removed in steps
        ]
        columns = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", *lost, "shapley"]
        found = pd.DataFrame(out, columns=columns)
        found.insert(0, "part", rows["part"].iloc[0])
        return found

    numbers = ", ".join(f"{c} long" for c in ("kept", "removed", "redundant", "unique_fails", *lost, "shapley"))
    return counts.groupBy("part").applyInPandas(audit, f"part string, filter_order string, step int, {numbers}")


def _word_counts(text: bytes) -> tuple[int, int]:
    """Number of words and of distinct words; a long text is split slice by slice."""
    total, distinct, start = 0, set(), 0
    while start < len(text):
        space = _SPACE.search(text, start + _SLICE)
        end = space.end() if space else len(text)
        words = text[start:end].split()
        total += len(words)
        distinct.update(words)
        start = end
    return total, len(distinct)


def _checks(text: bytes) -> tuple[bytes, bool, bool, bool, bool]:
    words, distinct = _word_counts(text)
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    signs = len(text.translate(None, _INSIDE_SIGNS))
    return (
        hashlib.sha256(text).digest(),
        words < 50,
        100 * distinct < 65 * words,
        100 * capitals > 5 * signs,
        len(text.translate(None, b"#$%&*|")) < len(text),
    )


def with_failures(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the source; null: empty) and which of five filters each document fails.

    A: fewer than 50 words. B: under 65% of its words are distinct. C: over 5% capitals A-Z.
    D: holds one of ``#$%&*|``. E: a document with a smaller id has the same text. A null text is
    an empty one. Rows with one id and text are no copies of each other, and a document without
    an id is no copy and has none.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_checks(text.as_buffer().to_pybytes()) for text in batch["text"]]
            columns = zip(*found) if found else [()] * 5
            kinds = [pa.binary(), *[pa.bool_()] * 4]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "part": batch["part"]}
                | {name: pa.array(c, kind) for name, c, kind in zip(("digest", *"ABCD"), columns, kinds)}
            )

    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    flags = ", ".join(f"{f} boolean" for f in "ABCD")
    checked = written(texts.mapInArrow(check, f"doc_id long, part string, digest binary, {flags}"), "checked-texts")
    copied = checked.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    return checked.join(copied, "digest", "left").select(
        "doc_id", "part", *"ABCD", F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).alias("E")
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five filters' overlaps per source, with the good and the toxic documents lost."""
    labels = read_corpus(spark, tables_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    checked = with_failures(read_corpus(spark, tables_dir, "documents")).join(labels, "doc_id", "left")
    return audit_filters(checked, "ABCDE", ("good", "toxic"))
