"""Find passages that documents share and cut them from all but the first document.

Windows of words are compared level by level. The shortest windows are anchors: of the short
windows inside each full one, the one with the least hash. Equal windows have equal anchors,
so only anchors, about a quarter of all positions, are compared across the corpus. Windows
around an anchor that repeats are extended to about twice the length, compared again, and so on
until the full length is reached or no candidate is left.

Each block of documents sends its distinct hashes once to the tasks that compare them, so a
passage in a third of all documents costs one value per block, and gets back one bit for each.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import (
    block_texts,
    document_blocks,
    measure,
    pack_arrays,
    read_corpus,
    unpack_arrays,
    with_replies,
    written,
)
from landfall.llm.hashing import window_hashes, words_of

HASHES_PER_TASK = 2_000_000
_SENT = "block long, level int, part long, sent binary"
_REPLY = "block long, level int, part long, bits binary"
_KEPT = "doc_id long, n_words long, n_removed long, kept binary"


def levels(length: int) -> list[int]:
    """Window lengths from the anchors' to ``length``, each at most twice the one before."""
    out = [length]
    while out[0] > 7:
        out.insert(0, (out[0] + 1) // 2)
    return out


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


class _Block:
    """A block's words, and at each level the windows that are still candidates."""

    def __init__(self, packed: pa.ChunkedArray, length: int):
        self.ids, self.texts = block_texts(packed)
        self.words, self.length = words_of(self.texts), length
        n = len(self.words.hash) - length + 1
        text = self.words.text
        self.at = np.flatnonzero(text[:n] == text[length - 1 :]) if n > 0 else np.zeros(0, np.int64)

    def hashes(self, level: int) -> np.ndarray:
        """For each candidate window, the hash that stands for it at a level."""
        size = levels(self.length)[level]
        if not len(self.at):
            return np.zeros(0, np.uint64)
        values = window_hashes(self.words.hash, size)
        if level == 0:
            return _sliding_min(values, self.length - size + 1)[self.at]
        if size == self.length:
            return values[self.at]
        return np.minimum(values[self.at], values[self.at + self.length - size])

    def seen(self, level: int, parts: int, replies: pa.Table) -> np.ndarray:
        """Which candidates' hashes the comparison found in another block (see ``_compare``)."""
        values, place = np.unique(self.hashes(level), return_inverse=True)
        found, part = np.zeros(len(values), bool), values % np.uint64(parts)
        for row in replies.to_pylist():
            if row["level"] == level:
                at = np.flatnonzero(part == row["part"])
                found[at] = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=len(at)) > 0
        return found[place]

    def narrow(self, level: int, parts: int, replies: pa.Table) -> None:
        """Keep the candidates whose hash at ``level`` is in more than one document."""
        if len(self.at):
            self.at = self.at[self.seen(level, parts, replies) | self.again(level, both=True)]

    def again(self, level: int, both: bool) -> np.ndarray:
        """Candidates whose hash is in an earlier document of this block (``both``: or a later)."""
        values, place = np.unique(self.hashes(level), return_inverse=True)
        text = self.words.text[self.at]
        first, last = np.full(len(values), len(self.ids)), np.full(len(values), -1)
        np.minimum.at(first, place, text)
        np.maximum.at(last, place, text)
        return first[place] < (last[place] if both else text)

    def send(self, key: int, level: int, parts: int) -> pa.Table:
        values = np.unique(self.hashes(level))
        part = values % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        ends = np.searchsorted(part[order], np.arange(parts, dtype=np.uint64), "right")
        rows = [
            (i, pack_arrays(chunk))
            for i, chunk in enumerate(np.split(values[order], ends[:-1]))
            if len(chunk)
        ]
        return pa.table(
            {
                "block": pa.array([key] * len(rows), pa.int64()),
                "level": pa.array([level] * len(rows), pa.int32()),
                "part": pa.array([r[0] for r in rows], pa.int64()),
                "sent": pa.array([r[1] for r in rows], pa.binary()),
            }
        )


def _compare(sent: pa.Table, earlier_only: bool) -> pa.Table:
    """For each block and each hash it sent: is it in another (or only: an earlier) block?"""
    blocks = sent["block"].to_numpy()
    order = np.argsort(blocks, kind="stable")
    chunks = [unpack_arrays(sent["sent"][int(i)], np.uint64)[0] for i in order]
    _, first, place, count = np.unique(
        np.concatenate(chunks), return_index=True, return_inverse=True, return_counts=True
    )
    found = first[place] < np.arange(len(place)) if earlier_only else count[place] > 1
    ends = np.cumsum([len(c) for c in chunks])[:-1]
    bits = [np.packbits(x).tobytes() for x in np.split(found, ends)]
    return pa.table(
        {
            "block": blocks[order],
            "level": sent["level"].take(order),
            "part": sent["part"].take(order),
            "bits": pa.array(bits, pa.binary()),
        }
    )


def _elsewhere(sent):
    return _compare(sent, earlier_only=False)


def _earlier(sent):
    return _compare(sent, earlier_only=True)


def cut_repeated_passages(documents: DataFrame, length: int = 13) -> DataFrame:
    """Remove every word covered by a window that also starts in an earlier document.

    ``documents`` needs ``doc_id`` (unique; rows without one are left out) and ``text``; earlier
    means a smaller id. A window is ``length`` consecutive words of one document, whatever white space lies
    between them. Windows are judged on the input, not on what is left of it. Returns
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (binary: the kept words joined by one
    space). A null or empty text gives zeros and empty bytes; a text that repeats a passage
    only within itself keeps it; other columns are ignored.
    """
    n_levels = len(levels(length))
    size, bits = measure(documents)
    parts = 1 + size // 6 // 4 // HASHES_PER_TASK  # words, and anchors among them
    blocks = document_blocks(documents, bits)
    replies = None
    for level in range(n_levels):

        def candidates(key, packed, got, level=level):
            block = _Block(packed, length)
            for before in range(level):
                block.narrow(before, parts, got)
            return block.send(key, level, parts)

        last = level == n_levels - 1

        if replies is None:
            sent = blocks.groupBy("block").applyInArrow(
                lambda key, table: candidates(key[0].as_py(), table["packed"], None), _SENT
            )
        else:
            sent = with_replies(blocks, replies, candidates, _SENT)
        found = written(sent.groupBy("part").applyInArrow(_earlier if last else _elsewhere, _REPLY), "passages")
        replies = found if replies is None else replies.unionByName(found)

    def keep(key, packed, got):
        block = _Block(packed, length)
        for level in range(n_levels - 1):
            block.narrow(level, parts, got)
        n = len(block.words.hash)
        cover = np.zeros(n + 1, np.int64)
        if len(block.at):
            last = n_levels - 1
            cut = block.at[block.seen(last, parts, got) | block.again(last, both=False)]
            np.add.at(cover, cut, 1)
            np.add.at(cover, cut + length, -1)
        removed = np.cumsum(cover[:n]) > 0
        text = block.words.text
        n_words = np.bincount(text, minlength=len(block.ids))
        n_removed = np.bincount(text[removed], minlength=len(block.ids))
        ends = np.cumsum(n_words)
        kept = []
        for i, raw in enumerate(block.texts):
            words = raw.as_py().split()
            if n_removed[i]:
                gone = removed[ends[i] - n_words[i] : ends[i]]
                words = [w for w, x in zip(words, gone.tolist()) if not x]
            kept.append(b" ".join(words))
        return pa.table(
            {"doc_id": block.ids, "n_words": n_words, "n_removed": n_removed, "kept": pa.array(kept, pa.binary())}
        )

    return with_replies(blocks, replies, keep, _KEPT)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses to passages of 13 words seen in earlier documents,
    with a digest of what is left."""
    cut = cut_repeated_passages(read_corpus(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
