"""From raw documents to token ids: filter, deduplicate, pseudonymise, mix and encode.

Each stage takes what the one before kept, as a written table, so that any of them can be run
again alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import read_corpus, written
from landfall.llm.mixing import mix_sources, source_targets, word_counts
from landfall.llm.pseudonyms import pseudonymise, secret_key
from landfall.llm.quality import fit_on, held_out, of_quality, with_features
from landfall.llm.similar import similar_groups
from landfall.llm.tokens import encode, read_tokenizer


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model, learned from the labelled ones, does not reject."""
    labels = read_corpus(spark, tables_dir, "labels").filter(~held_out())
    return of_quality(docs, fit_on(with_features(docs), labels))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that share four fifths of their five-word runs, the one with the least id.

    Of several rows with one id, one stays. Rows without an id are left out.
    """
    others = similar_groups(docs, words=5, percent=80).filter("doc_id != component_id").select("doc_id")
    kept = docs.dropna(subset=["doc_id"]).join(others, "doc_id", "left_anti").select(docs.columns)
    repeated = written(docs.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-ids")
    one_each = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(one_each).select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The same documents with pseudonyms in place of personal data."""
    replaced = pseudonymise(docs, key=secret_key())
    return replaced.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as its source's target asks for; some not at all.

    Ids are unique here, as the stage for near duplicates leaves them.
    """
    sizes = written(word_counts(docs), "words")
    copies = mix_sources(sizes, source_targets(sizes)).filter("copies > 0").select("doc_id", "copies")
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    return rows.join(copies, "doc_id").select(F.inline(F.array_repeat("row", F.col("copies").cast("int"))))


def to_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit) of each row."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = encode(docs, read_tokenizer(path))
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", replace_personal_data),
    ("mixing", mix),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next one reads it."""
    docs = read_corpus(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
