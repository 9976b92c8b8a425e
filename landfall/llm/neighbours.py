"""Nearest vectors by cosine: probed lists, scanned a few dimensions at a time.

Vectors fall into lists around centres fitted on a bounded sample; a query probes the lists
nearest to it. The sample also tells how many lists that must be: few where vectors gather in
clusters, about half of them where they are spread evenly. Within a list, vectors are turned by one random rotation, which spreads distance
evenly over the columns. So the distance over the first columns foretells the whole one, and a
candidate is given up as soon as a test says that it is farther than the best found so far.
Survivors are scored exactly, in double precision, on the vectors as given.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.common import read_corpus, written

SAMPLE = 20_000  # vectors that the lists' centres are fitted on
MOST_LISTS = 1024
FOUND = 0.95  # share of the nearest vectors that the probed lists are to hold
ASKED = 400  # vectors of the sample that tell how many lists that takes
PIECE = 4096  # vectors, or queries, of one list in one task
COLUMNS = 16  # dimensions added between two tests
MANY = 20  # of so many candidates one must be left to go on with all of them together
AT_ONCE = 1 << 22  # numbers compared at once in a task
DOUBT = 1.6  # how sure the test is before it gives up a candidate; more is surer


def _matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows of doubles; shorter ones are filled up with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _centres(sample: np.ndarray, lists: int) -> np.ndarray:
    """Directions around which the sample gathers (k-means on the unit sphere)."""
    rng = np.random.default_rng(1)
    centres = sample[rng.choice(len(sample), lists, replace=False)]
    for _ in range(10):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1)
        centres = np.where(length[:, None] > 1e-9, sums / np.maximum(length, 1e-9)[:, None], centres)
    return centres


def _lists_to_probe(sample: np.ndarray, centres: np.ndarray, count: int) -> int:
    """How many of the lists nearest to a vector hold nearly all of its ``count`` nearest others."""
    if len(sample) < 2:
        return 1
    asked = np.random.default_rng(4).choice(len(sample), min(ASKED, len(sample)), replace=False)
    cosines = sample[asked] @ sample.T
    cosines[np.arange(len(asked)), asked] = -2
    count = min(count, len(sample) - 1)
    nearest = np.argpartition(-cosines, count - 1, axis=1)[:, :count]
    lists = (sample @ centres.T).argmax(axis=1)[nearest]
    place = np.argsort(np.argsort(-(sample[asked] @ centres.T), axis=1), axis=1)
    return int(np.ceil(np.quantile(np.take_along_axis(place, lists, axis=1), FOUND))) + 1


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``a`` to every row of ``b``."""
    return np.einsum("ij,ij->i", a, a)[:, None] + np.einsum("ij,ij->i", b, b) - 2 * a @ b.T


def scan(
    queries: np.ndarray, vectors: np.ndarray, keys: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query, its ``count`` nearest of ``vectors``: queries and vectors by number, cosines.

    Equal cosines go by smaller key.
    """
    width = vectors.shape[1]
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((width, width)))[0]
    units, exact = _unit(vectors), _unit(queries)
    turned, asked = units @ turn, exact @ turn
    steps = np.arange(COLUMNS, width, COLUMNS)
    limits = steps / width * (1 + DOUBT / np.sqrt(steps)) ** 2
    count, tried = min(count, len(units)), min(8 * count, len(units))
    out = []
    for start in range(0, len(asked), size := max(1, AT_ONCE // turned.size)):
        rows = asked[start : start + size]
        far = _distances(rows[:, :COLUMNS], turned[:, :COLUMNS])
        # The nearest by the first columns, measured in full, bound what can be among the best.
        some = np.argpartition(far, tried - 1, axis=1)[:, :tried]
        whole = ((turned[some] - rows[:, None]) ** 2).sum(axis=2)
        best = np.argpartition(whole, count - 1, axis=1)[:, :count]
        bound = np.take_along_axis(whole, best, axis=1).max(axis=1)
        sure = np.zeros(far.shape, bool)
        np.put_along_axis(sure, np.take_along_axis(some, best, axis=1), True, axis=1)
        near, tests = np.ones(far.shape, bool), list(zip(steps, limits))
        # While many are left, a matrix product adds the next columns; then each pair is on its own.
        while tests:
            at, limit = tests.pop(0)
            near &= sure | (far <= bound[:, None] * limit + 1e-9)
            if not tests or np.count_nonzero(near) < near.size / MANY:
                break
            far += _distances(rows[:, at : at + COLUMNS], turned[:, at : at + COLUMNS])
        q, v = np.nonzero(near)
        far, sure = far[q, v], sure[q, v]
        for later, limit in tests:
            gap = turned[v, at : at + COLUMNS] - rows[q, at : at + COLUMNS]
            far = far + np.einsum("ij,ij->i", gap, gap)
            near = sure | (far <= bound[q] * limit + 1e-9)
            q, v, far, sure, at = q[near], v[near], far[near], sure[near], later
        score = (units[v] * exact[start + q]).sum(axis=1)
        order = np.lexsort((keys[v], -score, q))
        q, v, score = q[order], v[order], score[order]
        top = np.arange(len(q)) - np.searchsorted(q, q) < count
        out.append((start + q[top], v[top], score[top]))
    return tuple(map(np.concatenate, zip(*out)))


def nearest_vectors(
    vectors: DataFrame, id_col: str, vector_col: str, is_query: Column, count: int = 5
) -> DataFrame:
    """The ``count`` nearest other rows of each row that ``is_query`` picks.

    ``vectors`` needs a unique long id and an array of numbers; ``is_query`` is an expression
    over its columns. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    cosine. Equal scores go by smaller id. Vectors that are null, empty or zero, or hold a null
    or a number that isn't finite, neither ask nor answer. Where lengths differ, the shorter
    vector counts as filled up with zeros. With fewer candidates than ``count``, all are given.

    Equal vectors are searched once, whatever their number: a query needs no more than
    ``count + 1`` of them.
    """
    odd = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks")
    ).filter(~odd & F.exists("vector", lambda x: x != 0))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    least = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = written(
        rows.withColumn("n", least).filter(F.col("n") <= count + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .withColumn("key", F.col("ids")[0]),
        "vectors",
    )
    asked = written(
        rows.filter("asks").join(distinct, "vector").select(F.col("id").alias("query_id"), "key"), "queries"
    )
    total = distinct.count()
    lists = int(min(MOST_LISTS, max(1, total**0.5 // 2)))
    share = min(1.0, 1.2 * SAMPLE / max(total, 1))
    sample = distinct.sample(share, seed=3).limit(SAMPLE) if share < 1 else distinct
    points = sample.select("vector").toArrow()["vector"]
    centres, probed = np.zeros((1, width)), 1
    if len(points):
        units = _unit(_matrix(points, width))
        centres = _centres(units, min(lists, len(units)))
        probed = _lists_to_probe(units, centres, count)
    lists = len(centres)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = _unit(_matrix(batch["vector"], width)) @ centres.T
            yield pa.record_batch({"key": batch["key"], "vector": batch["vector"], "list": near.argmax(axis=1)})

    kind = distinct.select("key", "vector").schema.add("list", "long")
    held = written(distinct.select("key", "vector").mapInArrow(place, kind), "lists")
    sizes = np.zeros(lists, np.int64)
    for row in held.groupBy("list").count().collect():  # at most MOST_LISTS rows
        sizes[row["list"]] = row["count"]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = np.argsort(-(_unit(_matrix(batch["vector"], width)) @ centres.T), axis=1)
            held_before = np.cumsum(sizes[order], axis=1) - sizes[order]
            wanted = (np.arange(lists) < probed) | (held_before <= count)
            query, at = np.nonzero(wanted & (sizes[order] > 0))
            rows = batch.take(pa.array(query))
            yield pa.record_batch({"key": rows["key"], "vector": rows["vector"], "list": order[query, at]})

    questions = distinct.join(asked.select("key").distinct(), "key", "left_semi").select("key", "vector")
    probes = written(questions.mapInArrow(probe, kind), "probes")
    # A large list is cut into pieces of vectors and of queries; every pair of pieces is a task.
    cuts = (
        held.groupBy("list").agg(F.ceil(F.count("*") / PIECE).alias("of_held"))
        .join(probes.groupBy("list").agg(F.ceil(F.count("*") / PIECE).alias("of_asked")), "list")
    )

    def cut(df: DataFrame, own: str, other: str) -> DataFrame:
        other_piece = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other)
        own_piece = F.pmod(F.xxhash64("key"), F.col(own)).alias(own)
        return df.join(F.broadcast(cuts), "list").select("key", "vector", "list", own_piece, other_piece)

    def search(held_rows, asked_rows):
        q, v, score = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        if held_rows.num_rows and asked_rows.num_rows:
            queries, vectors = (_matrix(t["vector"], width) for t in (asked_rows, held_rows))
            q, v, score = scan(queries, vectors, held_rows["key"].to_numpy(), count + 1)
        return pa.table({"asked": asked_rows["key"].take(pa.array(q)), "key": held_rows["key"].take(pa.array(v)), "score": score})

    task = ["list", "of_held", "of_asked"]
    found = (
        cut(held, "of_held", "of_asked").groupBy(*task)
        .cogroup(cut(probes, "of_asked", "of_held").groupBy(*task))
        .applyInArrow(search, "asked long, key long, score double")
    )

    def best(df: DataFrame, by: str, order: str, most: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(by).orderBy(F.col("score").desc(), order))
        return df.withColumn("rank", rank).filter(F.col("rank") <= most)

    near = best(found, "asked", "key", count + 1).drop("rank").join(distinct.select("key", "ids"), "key")
    each = near.select("asked", "score", F.explode("ids").alias("vec_id"))
    answers = best(each, "asked", "vec_id", count + 1).drop("rank")
    others = asked.join(answers, asked["key"] == answers["asked"]).filter("vec_id != query_id")
    return best(others, "query_id", "vec_id", count).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by cosine."""
    vectors = read_corpus(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, "vec_id", "embedding", F.col("vec_id") % 50 == 0)
