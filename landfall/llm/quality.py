"""Score texts for quality with an additive model whose parts can be read as tables.

Each text becomes a few counts and shares. The model adds up one table per feature and one per
chosen pair of features, which cyclic boosting fills: in every round each table in turn gets a
small step towards what the others leave unexplained, shaped by a shallow tree over its bins.
Scoring finds each feature's bin and adds the tables' values, for a whole batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import read_corpus, written

FIT_ROWS = 40_000  # labelled rows that the model is fitted on, at most
BINS, ROUNDS, PAIR_ROUNDS, PAIRS, RATE, LEAST_ROWS = 48, 150, 60, 8, 0.1, 10
FEATURES = (
    "length", "words", "word_length", "letters", "capitals", "digits", "symbols", "marks", "not_ascii",
    "distinct_words", "repeated_next", "lines", "distinct_lines", "short_words", "distinct_ends",
)


def _kind(chars: str | range) -> np.ndarray:
    out = np.zeros(256)
    out[[ord(c) if isinstance(c, str) else c for c in chars]] = 1
    return out


_KINDS = np.stack(
    [
        _kind([*range(65, 91), *range(97, 123), *range(128, 256)]), _kind(range(65, 91)), _kind(range(48, 58)),
        _kind("#$%&*+/<=>@\\^_`{|}~"), _kind("!\"'(),-.:;?[]"), _kind(range(128, 256)),
    ],
    axis=1,
)


def text_features(text: bytes) -> list[float]:
    """The values of ``FEATURES`` for one text; an empty one has zeros."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _KINDS / len(text)
    n, lines = len(words), text.split(b"\n")
    return [
        np.log1p(len(text)), np.log1p(n), len(text) / n, *shares,
        len(set(words)) / n**0.75,  # long texts repeat more words
        sum(map(bytes.__eq__, words, words[1:])) / n,
        len(lines) / n, len(set(lines)) / len(lines),
        sum(len(w) < 4 for w in words) / n,
        len({w[-2:] for w in words}) / n**0.5,
    ]


def with_features(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``features`` of every document; nothing but the text is looked at."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [text_features(x.as_py() or b"") for x in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "features": pa.array(values, pa.list_(pa.float64()))})

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(rows, "doc_id long, features array<double>")


@dataclass
class AdditiveModel:
    """``edges`` cut features into bins; ``tables`` and ``pairs`` hold what each bin adds."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, values: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, values[:, i], "right") for i, e in enumerate(self.edges)]

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(values), self.base)
        if self.edges and len(values):
            bins = self.bins(values)
            for table, at in zip(self.tables, bins):
                total += table[at]
            for (i, j), table in self.pairs.items():
                total += table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-total))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Newton steps by bin, equal within each leaf of a tree over neighbouring bins."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    total_g, total_h = g.sum(), h.sum()
    if depth and len(g) > 1:
        gain = _gain(left_g, left_h) + _gain(total_g - left_g, total_h - left_h) - _gain(total_g, total_h)
        at = int(gain.argmax()) + 1
        if gain[at - 1] > 1e-9:
            return np.concatenate([_tree(g[:at], h[:at], depth - 1), _tree(g[at:], h[at:], depth - 1)])
    return np.full(len(g), total_g / (total_h + 1.0))


def _pair_tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """The best cut of the rows of a table, then the best of the columns on either side."""
    rows = _tree(g.sum(1), h.sum(1), 1)
    out = np.empty_like(g)
    for value in np.unique(rows):
        side = rows == value
        out[side] = _tree(g[side].sum(0), h[side].sum(0), 1)
    return out


def fit(values: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Learn a model from rows of features and labels 0 or 1.

    With labels of one kind only, every score is near that label; with none, it is one half.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(base=float(np.log(share / (1 - share))))
    if len(labels) < LEAST_ROWS or labels.min() == labels.max():
        return model
    cuts = np.linspace(0, 1, BINS + 1)[1:-1]
    model.edges = [np.unique(np.quantile(column, cuts)) for column in values.T]
    bins, sizes = model.bins(values), [len(e) + 1 for e in model.edges]
    model.tables = [np.zeros(n) for n in sizes]
    total = np.full(len(labels), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(ROUNDS):
        for at, table in zip(bins, model.tables):
            g, h = (np.bincount(at, x, len(table)) for x in slopes())
            step = RATE * _tree(g, h)
            table += step
            total += step[at]
    flat = {(i, j): bins[i] * sizes[j] + bins[j] for i in range(len(bins)) for j in range(i)}
    shape = {(i, j): (sizes[i], sizes[j]) for i, j in flat}

    def sums(pair: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
        n, m = shape[pair]
        return tuple(np.bincount(flat[pair], x, n * m).reshape(n, m) for x in slopes())

    def left(pair: tuple[int, int]) -> float:
        g, h = sums(pair)
        return float((_pair_tree(g, h) * g).sum())

    for pair in sorted(flat, key=left, reverse=True)[:PAIRS]:
        model.pairs[pair] = np.zeros(shape[pair])
    for _ in range(PAIR_ROUNDS):
        for pair, table in model.pairs.items():
            step = RATE * _pair_tree(*sums(pair))
            table += step
            total += step.ravel()[flat[pair]]
    return model


def fit_on(features: DataFrame, labels: DataFrame, label_col: str = "quality") -> AdditiveModel:
    """Fit on at most ``FIT_ROWS`` labelled documents, the same ones every time."""
    known = labels.select("doc_id", F.col(label_col).cast("double").alias("label")).dropna()
    rows = features.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS).toArrow()
    values = rows["features"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    return fit(values, (rows["label"].to_numpy() > 0.5).astype(float))


def with_scores(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1; higher: label 1 is likelier) of every row of features."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["features"].flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": model.score(values)})

    return features.select("doc_id", "features").mapInArrow(rows, "doc_id long, score double")


def of_quality(documents: DataFrame, model: AdditiveModel, least: float = 0.5) -> DataFrame:
    """The rows of ``documents`` whose text scores ``least`` or more, judged where they are read."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            values = np.array([text_features(x.as_py() or b"") for x in texts]).reshape(-1, len(FEATURES))
            yield batch.filter(pa.array(model.score(values) >= least))

    return documents.mapInArrow(rows, documents.schema)


def held_out():
    """A fixed third of all documents, by id, whose labels are not learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` of every document, learned from labels that aren't held out.

    ``documents`` needs ``doc_id`` (unique, not null) and ``text``, ``labels`` the same ids and
    ``quality`` (0, 1 or null). Null and empty texts get a score too.
    """
    features = written(with_features(documents), "features")
    return with_scores(features, fit_on(features, labels.filter(~held_out())))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, with a mark on those whose labels were not learned from."""
    scores = quality_scores(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "labels"))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
