"""Join documents whose sets of word shingles overlap almost wholly.

Prefix filter: sort every set by one global order of shingles. Two sets that are similar enough
must share a shingle among the first few of each, whatever the order. So candidates must share
such a prefix shingle under each of several orders, and only those are compared in full. The
orders put frequent shingles last, by exact counts, so that neither passages that many documents
share nor chance repeats make candidates.

The filter under the first order runs over the whole corpus and leaves groups of documents that
may be linked. There the smaller set of a pair must have the shared shingle in an even shorter
prefix, so pages of one template that each have too much of their own form no group. Groups go to tasks in bounded pieces, where the filters under all orders are
intersected and the rest is counted exactly. Documents that are already linked through others
are not compared again, so thousands of near copies cost little more than their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import (
    BLOCK_BITS,
    block_texts,
    document_blocks,
    measure,
    pack,
    pack_arrays,
    read_corpus,
    unpack,
    unpack_all,
    unpack_arrays,
    with_replies,
    written,
)
from landfall.llm.components import connected_components
from landfall.llm.hashing import mixed, shingles, words_of

PER_TASK = 2_000_000  # shingles counted or compared in one task
PIECE = 500_000  # shingles compared in full in one task, about 3 MB of text
ORDERS = 2


def _order(values: np.ndarray, weight: np.ndarray, order: int) -> np.ndarray:
    """Sort keys of shingles under one global order: by weight class, then by a hash."""
    salted = mixed(values + np.uint64(order * 0x9E3779B97F4A7C15 % 2**64))
    return (weight.astype(np.uint64) << np.uint64(58)) | (salted >> np.uint64(6))


def _slots(values: np.ndarray, parts: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Distinct shingles of a block and, for each part, where its own ones are among them."""
    known = np.unique(values)
    part = (known % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    return known, np.split(order, np.cumsum(np.bincount(part, minlength=parts))[:-1])


def _classes(sent: pa.Table) -> pa.Table:
    """For each shingle that blocks sent, the size class (its logarithm) of its total count."""
    rows = [unpack_arrays(x, np.uint32, np.int32) for x in sent["packed"]]
    slots, counts = map(np.concatenate, zip(*rows))
    _, place = np.unique(slots, return_inverse=True)
    classes = np.log2(np.bincount(place, counts))[place].astype(np.uint8)
    ends = np.cumsum([len(slot) for slot, _ in rows])[:-1]
    packed = pa.array([pack_arrays(x) for x in np.split(classes, ends)], pa.binary())
    return pa.table({"block": sent["block"], "part": sent["part"], "packed": packed})


def _prefix_lengths(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many first shingles two sets of enough similarity can't both have to themselves."""
    return sizes - (percent * sizes + 99) // 100 + 1


def _early_lengths(sizes: np.ndarray, percent: int) -> np.ndarray:
    """The same for a set and others that are no smaller, which must share more of it."""
    return sizes - (2 * percent * sizes + 99 + percent) // (100 + percent) + 1


def _prefixes(keys: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the shingles in each set's prefix, by the order that ``keys`` state.

    Sets of ``sizes`` follow one another in ``keys``. The second array tells which positions
    are in the shorter prefix, where larger sets must share one.
    """
    ends, out, early = np.cumsum(sizes), [np.zeros(0, np.int64)], [np.zeros(0, bool)]
    lengths = (_prefix_lengths(sizes, percent).tolist(), _early_lengths(sizes, percent).tolist())
    for end, size, first, short in zip(ends.tolist(), sizes.tolist(), *lengths):
        if size:
            out.append(np.argpartition(keys[end - size : end], (short - 1, first - 1))[:first] + (end - size))
            early.append(np.arange(first) < short)
    return np.concatenate(out), np.concatenate(early)


def _chained(sets: np.ndarray, sizes: np.ndarray, tokens: np.ndarray, early: np.ndarray, percent: int) -> np.ndarray:
    """Pairs that connect all sets that may be similar by a prefix shingle they share.

    In the order of sizes, each set follows the last one that has the shingle early.
    """
    order = np.lexsort((sets, sizes, tokens))
    sets, sizes, tokens, early = sets[order], sizes[order], tokens[order], early[order]
    at = np.arange(len(sets))
    last = np.append(-1, np.maximum.accumulate(np.where(early, at, -1)))[:-1]
    near = (last >= 0) & (tokens[last] == tokens) & (100 * sizes[last] >= percent * sizes)
    heads, first, late = at.copy(), np.flatnonzero(early), np.flatnonzero(near & ~early)
    heads[first] = np.maximum.accumulate(np.where(near[first], 0, first))
    heads[late] = heads[last[late]]
    heads = sets[heads]
    return np.unique(np.stack([heads, sets])[:, heads != sets], axis=1)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of equal values in a sorted array."""
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else values
    return starts, np.append(starts[1:], len(values))


def links(
    ids: np.ndarray, texts: pa.Array, known: np.ndarray, words: int, percent: int
) -> list[tuple[int, int]]:
    """Links that connect all of some texts that are similar, directly or through others.

    Texts with equal values in ``known`` are connected already.
    """
    text, value = shingles(words_of(texts, lower=True), words)
    sizes = np.bincount(text, minlength=len(ids))
    _, token, count = np.unique(value, return_inverse=True, return_counts=True)
    weight = np.minimum(count.astype(np.int64), 63)[token]

    class Lists:
        """Who holds which of the shingles at some positions that several texts have."""

        def __init__(self, at: np.ndarray):
            at = at[count[token[at]] > 1]
            by_text, by_token = at[np.argsort(text[at], kind="stable")], at[np.argsort(token[at], kind="stable")]
            self.own, self.holders = token[by_text], text[by_token]
            self.own_ends = np.searchsorted(text[by_text], np.arange(len(ids)), "right")
            self.own_starts = np.append(0, self.own_ends[:-1])
            self.starts, self.ends = (np.searchsorted(token[by_token], self.own, s) for s in ("left", "right"))

        def sharing(self, i: int) -> np.ndarray:
            """For every text, how many shingles it shares with text i."""
            mine = slice(self.own_starts[i], self.own_ends[i])
            found = [self.holders[a:b] for a, b in zip(self.starts[mine], self.ends[mine])]
            return np.bincount(np.concatenate(found), minlength=len(ids)) if found else np.zeros(len(ids), int)

    filters = [Lists(_prefixes(_order(value, weight, k), sizes, percent)[0]) for k in range(ORDERS)]
    every = Lists(np.arange(len(text)))
    root, found = np.unique(known, return_inverse=True)[1], []
    for i in range(len(ids)):
        may = root != root[i]
        may[i:] = False
        for prefixes in filters:
            if may.any():
                may &= prefixes.sharing(i) > 0
        if may.any():
            both = every.sharing(i)
            either = sizes + sizes[i] - both
            for j in np.flatnonzero(may & (100 * both >= percent * either)):
                if root[i] != root[j]:
                    found.append((int(ids[i]), int(ids[j])))
                    root[root == root[j]] = root[i]
    return found


def similar_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by similar shingle sets, directly or through other documents.

    ``documents`` needs ``doc_id`` (rows without one are left out) and ``text``; other columns are ignored.
    A set holds a text's distinct runs of ``words`` words with A-Z lower-cased, or the whole
    text if it has fewer words. Two documents link when their sets share ``percent`` percent of
    their union or more. Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    id in the group. A null, empty or blank text has no shingles and is linked with nothing.
    """
    size, bits = measure(documents)
    blocks = document_blocks(documents, bits)
    parts = 1 + size // 6 // PER_TASK

    def count(table):
        return _classes(table)

    def send(key, table):
        _, value = shingles(words_of(block_texts(table["packed"])[1], lower=True), words)
        known, places = _slots(value, parts)
        counts = np.bincount(np.searchsorted(known, value), minlength=len(known)).astype(np.int32)
        # The part is in the low bits and the slot in the high ones, so 32 bits are enough.
        slots = (known >> np.uint64(32)).astype(np.uint32)
        rows = [(i, pack_arrays(slots[at], counts[at])) for i, at in enumerate(places) if len(at)]
        return pa.table(
            {
                "block": pa.array([key[0].as_py()] * len(rows), pa.int64()),
                "part": pa.array([r[0] for r in rows], pa.int64()),
                "packed": pa.array([r[1] for r in rows], pa.binary()),
            }
        )

    def prefixes(_, packed, replies):
        """Part -1 gets each document's size and set hash, the others prefix shingles."""
        ids, texts = block_texts(packed)
        text, value = shingles(words_of(texts, lower=True), words)
        sizes = np.bincount(text, minlength=len(ids))
        ends = np.cumsum(sizes)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(value, dtype=np.uint64)))
        sets = mixed(sums[ends] - sums[ends - sizes]).view(np.int64)
        out = [(-1, pack({"doc_id": ids, "n_shingles": sizes, "set": sets}), None)]
        known, places = _slots(value, parts)
        classes = np.zeros(len(known), np.uint8)
        for part, reply in zip(replies["part"].to_pylist(), replies["packed"]):
            classes[places[part]] = unpack_arrays(reply, np.uint8)[0]
        weight = classes[np.searchsorted(known, value)]
        at, early = _prefixes(_order(value, weight, 0), sizes, percent)
        shared = weight[at] > 0  # nobody else has the others
        at, early = at[shared], early[shared]
        part = value[at] % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        at, early, part = at[order], early[order], part[order]
        for start, end in zip(*_runs(part)):
            used, place = np.unique(text[at[start:end]], return_inverse=True)
            about = pack_arrays(sets[used], sizes[used])
            tokens = pack_arrays(value[at[start:end]], place.astype(np.uint32), early[start:end])
            out.append((int(part[start]), about, tokens))
        part, about, tokens = zip(*out)
        return pa.table({"part": part, "about": pa.array(about, pa.binary()), "tokens": pa.array(tokens, pa.binary())})

    def candidates(table):
        """Chain the sets that share a prefix shingle and don't differ too much in size."""
        sets, sizes, tokens, early = [], [], [], []
        for about, packed in zip(table["about"], table["tokens"]):
            own_sets, own_sizes = unpack_arrays(about, np.int64, np.int64)
            token, place, first = unpack_arrays(packed, np.uint64, np.uint32, np.bool_)
            sets.append(own_sets[place])
            sizes.append(own_sizes[place])
            tokens.append(token)
            early.append(first)
        pairs = _chained(*map(np.concatenate, (sets, sizes, tokens, early)), percent)
        return pa.table({"a": pairs[0], "b": pairs[1]})

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch["about"]:
                yield from unpack(row.as_buffer()).to_batches()

    sent = blocks.groupBy("block").applyInArrow(send, "block long, part long, packed binary")
    classes = sent.groupBy("part").applyInArrow(count, "block long, part long, packed binary")
    found = with_replies(blocks, classes, prefixes, "part long, about binary, tokens binary")
    found = written(found, "prefixes")
    sets = found.filter("part = -1").select("about").mapInArrow(
        unpacked, "doc_id long, n_shingles long, set long"
    )
    pairs = found.filter("part >= 0").groupBy("part").applyInArrow(candidates, "a long, b long")
    groups = connected_components(pairs)
    first = sets.filter("n_shingles > 0").groupBy("set").agg(
        F.min("doc_id").alias("first"), F.max("n_shingles").alias("size")
    )
    members = written(
        first.join(groups.withColumnRenamed("node", "set"), "set").select(
            F.col("first").alias("doc_id"), F.col("component").alias("group"), "size"
        ),
        "members",
    )
    linked = _linked_members(documents, members, words, percent, bits)
    named = first.join(linked.withColumnRenamed("node", "first"), "first", "left").select(
        "set", F.coalesce("component", "first").alias("component_id")
    )
    return sets.join(named, (sets["set"] == named["set"]) & (sets["n_shingles"] > 0), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _linked_members(
    documents: DataFrame, members: DataFrame, words: int, percent: int, bits: int = BLOCK_BITS
) -> DataFrame:
    """Compare the members of each group; returns ``node`` and ``component`` of linked ones.

    A group of more than a task's share is cut into pieces. Each piece is first compared with
    itself and with one common sample of the group, which links nearly all that can be linked.
    Then whatever is outside the group's main component is cut into pieces of its own, and each
    of these is compared with every other piece. So no link is missed, no task gets more than
    two pieces, and pairs known to be connected are never compared.
    """
    blocks = document_blocks(documents, bits)
    sizes = members.groupBy("group").agg(F.ceil(F.sum("size") / PIECE).cast("int").alias("pieces"))
    cut = (
        members.join(sizes, "group")
        .withColumn("spread", F.xxhash64("doc_id"))
    )
    tasks = 1 + (members.agg(F.sum("size")).first()[0] or 0) // PIECE

    def task(piece):
        return F.pmod(F.xxhash64("group", piece), F.lit(tasks)).alias("task")

    home = cut.select("doc_id", task(F.pmod("spread", "pieces")))
    every = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece")

    def visits(rows: DataFrame) -> DataFrame:
        return rows.select("doc_id", "group", every).select("doc_id", task(F.col("piece").cast("long")))

    def compared(places: DataFrame, meetings: DataFrame | None = None) -> DataFrame:
        """Links within each task; ``meetings`` (task, meets) sends a task's rows on to others."""
        places = places.distinct().withColumn("block", F.shiftright("doc_id", bits))

        def send(_, packed, wanted):
            out = []
            if wanted.num_rows:
                ids, texts = block_texts(packed)
                wanted = wanted.sort_by("task")
                to, who, known = (wanted[c].to_numpy() for c in ("task", "doc_id", "known"))
                for start, end in zip(*_runs(to)):
                    at = np.searchsorted(ids, who[start:end])
                    rows = {"doc_id": ids[at], "known": known[start:end], "text": texts.take(pa.array(at))}
                    out.append((int(to[start]), pack(rows)))
            return pa.table(
                {"task": pa.array([x[0] for x in out], pa.int64()), "packed": pa.array([x[1] for x in out], pa.binary())}
            )

        def compare(table):
            rows = unpack_all(table["packed"])
            text = rows["text"].combine_chunks()
            text = text.chunk(0) if isinstance(text, pa.ChunkedArray) else text
            pairs = links(rows["doc_id"].to_numpy(), text, rows["known"].to_numpy(), words, percent)
            return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})

        sent = with_replies(blocks, places, send, "task long, packed binary")
        if meetings is not None:
            sent = sent.join(meetings, "task").select(F.col("meets").alias("task"), "packed")
        return written(sent.groupBy("task").applyInArrow(compare, "a long, b long"), "links")

    sample = cut.filter("pieces > 1 and pmod(xxhash64(spread), pieces) = 0")
    found = compared(home.union(visits(sample)).withColumn("known", F.col("doc_id")))
    linked = connected_components(found)
    large = cut.filter("pieces > 1")
    if large.isEmpty():
        return linked
    named = large.join(linked.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    main = named.groupBy("group", "component").count().groupBy("group").agg(
        F.max_by("component", F.struct("count", "component")).alias("main")
    )
    sides = written(named.join(main, "group").withColumn("outside", F.col("component") != F.col("main")), "sides")
    pieces = lambda side: F.ceil(F.sum(F.when(side, F.col("size")).otherwise(0)) / PIECE).cast("int")
    cuts = sides.groupBy("group").agg(
        pieces(F.col("outside")).alias("outer"), pieces(~F.col("outside")).alias("inner")
    ).filter("outer > 0")
    number = F.when(F.col("outside"), F.pmod("spread", "outer")).otherwise(F.col("outer") + F.pmod("spread", "inner"))
    places = sides.join(cuts, "group").select(
        "doc_id", F.xxhash64("group", number.cast("int")).alias("task"), F.col("component").alias("known")
    )
    # Every outer piece meets all pieces after it; there is an inner one at least.
    meetings = (
        cuts.select("group", "outer", "inner", F.explode(F.expr("sequence(0, outer - 1)")).alias("a"))
        .select("group", "a", F.explode(F.expr("sequence(a + 1, outer + inner - 1)")).alias("b"))
        .select("group", F.xxhash64("group", "a", "b").alias("meets"), F.explode(F.array("a", "b")).alias("piece"))
        .select(F.xxhash64("group", "piece").alias("task"), "meets")
    )
    return connected_components(found.union(compared(places, meetings)))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent or more of their runs of four words."""
    return similar_groups(read_corpus(spark, tables_dir, "documents"), words=4, percent=85)
