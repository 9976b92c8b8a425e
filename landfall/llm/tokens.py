"""Encode texts as token ids and decode them, with each distinct word encoded once.

White space always separates tokens of the vocabularies this serves, so a text's ids are those
of its words, in order. Blocks of documents send their distinct words to tasks that encode each
word once for all blocks, and put the ids back together by the words' positions.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.common import block_texts, document_blocks, measure, read_corpus, with_replies

BYTES_PER_PART = 24 << 20  # text whose distinct words one task encodes
AT_ONCE = 10_000  # words; the library keeps far more about each one than its ids


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def _pieces(definition: str) -> list[str]:
    """The vocabulary by id, which is as small as the tokenizer file."""
    tokenizer = _tokenizer(definition)
    known = tokenizer.get_vocab(with_added_tokens=True)
    return [tokenizer.id_to_token(i) or "" for i in range(max(known.values()) + 1)]


def read_tokenizer(path: str) -> str:
    """A tokenizer's JSON definition, to pass to ``encode`` and ``decode``."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _distinct_words(texts: pa.Array, parts: int) -> list[list[bytes]]:
    """The words of some texts, sorted, by the part that encodes them."""
    words: set[bytes] = set()
    for text in texts:
        words.update(text.as_py().split())
    out: list[list[bytes]] = [[] for _ in range(parts)]
    for word in sorted(words):
        out[zlib.crc32(word) % parts].append(word)
    return out


def _split_ids(data: bytes, end: int) -> list[bytes]:
    """The ids of each word, from compressed ids that have ``end`` after each word's."""
    ids = np.frombuffer(zlib.decompress(data), np.min_scalar_type(end))
    stops = np.flatnonzero(ids == end)
    starts = np.append(0, stops[:-1] + 1)
    whole = ids.astype("<u4").tobytes()
    return [whole[a:b] for a, b in zip((4 * starts).tolist(), (4 * stops).tolist())]


def _joined_pieces(ids: bytes | None, pieces: list[str]) -> str:
    return " ".join(map(pieces.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def encode(documents: DataFrame, definition: str, with_text: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` (binary, little-endian unsigned 32-bit) of each document.

    ``documents`` needs ``doc_id`` (rows without one are left out) and ``text``; other columns are ignored.
    The ids are those of the tokenizer without added special tokens, truncation or padding; a
    null or empty text has none. The tokenizer's own special tokens count when a text spells
    them out, as the library does by default. ``with_text`` adds ``text``, decoded from the ids
    as ``decode`` does it, by the task that holds them already.
    """
    size, bits = measure(documents)
    parts = 1 + size // BYTES_PER_PART
    blocks = document_blocks(documents, bits)
    pieces = _pieces(definition)
    end = len(pieces)  # one more than any id
    schema = "doc_id long, ids binary" + ", text string" * with_text
    kind = pa.list_(pa.from_numpy_dtype(np.min_scalar_type(end)))

    def send(key, table):
        _, texts = block_texts(table["packed"])
        words = enumerate(_distinct_words(texts, parts))
        rows = [(i, zlib.compress(b"\n".join(w), 1)) for i, w in words if w]
        return pa.table(
            {
                "block": pa.array([key[0].as_py()] * len(rows), pa.int64()),
                "part": pa.array([r[0] for r in rows], pa.int64()),
                "words": pa.array([r[1] for r in rows], pa.binary()),
            }
        )

    def encode_part(table):
        sent = [pa.array(zlib.decompress(x.as_py()).split(b"\n"), pa.binary()) for x in table["words"]]
        seen = pa.chunked_array(sent).dictionary_encode().unify_dictionaries()
        words, ids = seen.chunk(0).dictionary, []
        for at in range(0, len(words), AT_ONCE):
            some = [w.decode("utf-8", "replace") for w in words.slice(at, AT_ONCE).to_pylist()]
            found = _tokenizer(definition).encode_batch(some, add_special_tokens=False)
            ids.append(pa.array([[*x.ids, end] for x in found], kind))
        ids = pa.concat_arrays(ids)
        packed = [zlib.compress(ids.take(chunk.indices).flatten().to_numpy(), 1) for chunk in seen.chunks]
        return pa.table(
            {"block": table["block"], "part": table["part"], "ids": pa.array(packed, pa.binary())}
        )

    def join(_, packed, replies: pa.Table) -> pa.Table:
        keys, texts = block_texts(packed)
        words, ids_of = _distinct_words(texts, parts), {}
        for part, ids in zip(replies["part"].to_pylist(), replies["ids"]):
            ids_of.update(zip(words[part], _split_ids(ids.as_py(), end)))
        ids = [b"".join(map(ids_of.__getitem__, text.as_py().split())) for text in texts]
        out = {"doc_id": keys, "ids": pa.array(ids, pa.binary())}
        if with_text:
            out["text"] = pa.array([_joined_pieces(x, pieces) for x in ids], pa.string())
        return pa.table(out)

    sent = blocks.groupBy("block").applyInArrow(send, "block long, part long, words binary")
    replies = sent.groupBy("part").applyInArrow(encode_part, "block long, part long, ids binary")
    return with_replies(blocks, replies, join, schema)


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with each id joined to its piece: ``doc_id``, ``ids``, ``text``.

    Pieces are separated by spaces, as the library decodes a vocabulary without a decoder.
    A null or empty ``ids`` decodes to an empty text.
    """
    pieces = _pieces(definition)

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                decoded = [_joined_pieces(x.as_py(), pieces) for x in rows["ids"]]
                yield pa.record_batch({"doc_id": rows["doc_id"], "ids": rows["ids"], "text": decoded})

    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(texts, "doc_id long, ids binary, text string")


def token_digests(
    spark: SparkSession, tables_dir: str, tokenizer: str = "word_bpe_49k.json"
) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to.

    ``tokenizer`` is a file in the folder that TOKENIZER_DIR names, or a whole path.
    """
    definition = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], tokenizer))
    encoded = encode(read_corpus(spark, tables_dir, "documents"), definition, with_text=True)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
