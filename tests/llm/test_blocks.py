"""Blocks of documents: bounded by bytes, and sending no more than their values to many tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from landfall.llm import common, passages, similar
from landfall.llm.common import document_blocks, measure, pack_arrays, unpack_all, unpack_arrays


def test_arrays_come_back_and_single_values_stay_small():
    arrays = np.array([2**64 - 1, 5], np.uint64), np.array([7, 2**32 - 1], np.uint32), np.array([True, False])
    back = unpack_arrays(pa.scalar(pack_arrays(*arrays)), np.uint64, np.uint32, np.bool_)
    assert all((a == b).all() and a.dtype == b.dtype for a, b in zip(arrays, back, strict=True))
    assert len(pack_arrays(arrays[0][:1])) < 32


def test_long_neighbours_lie_in_blocks_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(common, "BLOCK_BYTES", 50_000)
    rows = [(i, "x" * (20_000 if 100 <= i < 140 else 10)) for i in range(3000)] + [(5000, "y" * 90_000), (None, "z"), (-3, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    # The document of 90,000 signs exceeds the bound alone, so that ids are told apart one by one.
    assert measure(documents)[1] == 0
    size, bits = measure(documents.filter("doc_id < 5000"))
    assert size == 800_000 + 2960 * 10 and bits == 1
    found = document_blocks(documents, bits).toArrow()
    held = [unpack_all(pa.chunked_array([[x]]))["doc_id"].to_pylist() for x in found["packed"].to_pylist()]
    assert sorted(i for ids in held for i in ids) == sorted(i for i, _ in rows if i is not None)
    assert all(i >> bits == block for ids, block in zip(held, found["block"].to_pylist()) for i in ids)


@pytest.mark.parametrize("copies", [1, 4])
def test_what_blocks_send_grows_with_the_corpus(spark, monkeypatch, copies):
    """With far more tasks than values in a block, a value still costs one small row at most."""
    sent, compare = spark.sparkContext.accumulator(0), passages._elsewhere

    def counted(table):
        sent.add(sum(len(x.as_py()) + 20 for x in table["sent"]))
        return compare(table)

    monkeypatch.setattr(passages, "_elsewhere", counted)
    monkeypatch.setattr(passages, "HASHES_PER_TASK", 2)
    monkeypatch.setattr(similar, "PER_TASK", 5)
    text = [" ".join(f"{i}w{k}" for k in range(60)) for i in range(20 * copies)]
    documents = spark.createDataFrame([(i * 2048, t) for i, t in enumerate(text + text[:1])], "doc_id long, text string")
    cut = {r.doc_id: r.n_removed for r in passages.cut_repeated_passages(documents).collect()}
    assert cut == {i * 2048: 60 * (i == len(text)) for i in range(len(text) + 1)}
    assert 0 < sent.value < 60 * 60 * len(text)
    groups = {r.doc_id: r.component_id for r in similar.similar_groups(documents).collect()}
    assert groups == {i * 2048: i % len(text) * 2048 for i in range(len(text) + 1)}
