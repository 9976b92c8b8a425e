"""Shared pieces of the corpus operators: tables, written steps and packed blocks of rows.

Several operators work on *blocks*: the documents of one range of ids, packed into one
compressed Arrow buffer. A block is small enough for one task whatever the corpus size,
costs one shuffle row, and lets a whole block be hashed or encoded with array operations.

Blocks send values to the tasks that compare them, one row for each pair of block and task. Such a
row holds one value at least and little beside its values, so that what is sent grows with the
corpus and no faster, also when there are more tasks than values in a block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.session import fresh_dir

BLOCK_BITS = 11  # 2,048 document ids to a block, or fewer where texts are long:
BLOCK_BYTES = 64 << 20  # text of one block, unless a single document has more
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the corpus folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    This cuts the lineage: a lost executor costs a re-read, and later steps that use the
    rows several times do not compute them again.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pack(columns: dict | pa.Table) -> bytes:
    """Columns (arrays of one length) as compressed Arrow bytes."""
    table = columns if isinstance(columns, pa.Table) else pa.table(columns)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, table.schema, options=options) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(data: bytes | pa.Buffer) -> pa.Table:
    with pa.ipc.open_stream(data) as stream:
        return stream.read_all()


def unpack_all(column: pa.ChunkedArray) -> pa.Table | None:
    """The rows of all packed buffers of a column, or None if it has none."""
    tables = [unpack(x.as_buffer()) for x in column if x.is_valid]
    return pa.concat_tables(tables).combine_chunks() if tables else None


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Arrays of numbers in few bytes, also where they hold one value each."""
    raw = b"".join(a.tobytes() for a in arrays)
    return len(raw).to_bytes(4, "little") + pa.compress(raw, "zstd", asbytes=True)


def unpack_arrays(data: pa.Scalar, *kinds: type) -> list[np.ndarray]:
    """The arrays, all of one length, that ``pack_arrays`` packed; ``kinds`` are their types."""
    data = data.as_buffer()
    size = int.from_bytes(data[:4], "little")
    raw = pa.decompress(data[4:], size, "zstd")
    widths = [np.dtype(kind).itemsize for kind in kinds]
    n = size // sum(widths)
    return [np.frombuffer(raw, kind, n, n * sum(widths[:i])) for i, kind in enumerate(kinds)]


def measure(documents: DataFrame) -> tuple[int, int]:
    """Bytes of all texts, and how many low bits of the ids one block may span."""
    bits = BLOCK_BITS
    while True:
        block = F.shiftright(F.col("doc_id").cast("long"), bits)
        sizes = documents.groupBy(block).agg(F.sum(F.octet_length("text")).alias("bytes"))
        total, largest = (x or 0 for x in sizes.agg(F.sum("bytes"), F.max("bytes")).first())
        if not bits or largest <= BLOCK_BYTES:
            return total, bits
        bits = max(0, bits - math.ceil(math.log2(largest / BLOCK_BYTES)))


def document_blocks(documents: DataFrame, bits: int) -> DataFrame:
    """``documents`` (doc_id, text) as rows of ``block`` long and ``packed`` binary.

    Blocks span 2 to the power of ``bits`` ids and are numbered in the order of their documents' ids. One block may come in several
    rows, each with other documents. A null text is packed as an empty one; rows without an id
    are left out.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy() >> bits
            found = np.unique(keys)
            rows = pa.Table.from_batches([batch])
            packed = [pack(rows.filter(pa.array(keys == key))) for key in found]
            yield pa.record_batch({"block": found, "packed": pa.array(packed, pa.binary())})

    texts = documents.dropna(subset=["doc_id"]).select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    return texts.mapInArrow(blocks, "block long, packed binary")


def block_texts(packed: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """The ids and texts of a block's documents, in the order of ids."""
    table = unpack_all(packed).sort_by("doc_id")
    return table["doc_id"].to_numpy(), table["text"].cast(pa.large_binary()).combine_chunks()


def with_replies(blocks: DataFrame, replies: DataFrame, work: Callable, schema: str) -> DataFrame:
    """Run ``work(key, packed, replies)`` on each block together with the rows sent to it.

    ``replies`` has a column ``block``; a block without replies gets an empty table, and
    replies to a block that has no documents are left out.
    """

    def both(key, left, right):
        if left.num_rows == 0:
            return out_schema.empty_table()
        return work(key[0].as_py(), left["packed"], right)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    out_schema = to_arrow_schema(StructType.fromDDL(schema))
    return blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(both, schema)
