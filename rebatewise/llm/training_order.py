"""Token sequences written in training order, as binary shards with a fixed stride.

Documents are tokenized and packed end to end, with an end-of-text token after
each, into sequences of equal length.  A keyed permutation (a Feistel network,
walked again while it leaves the range) gives every sequence its global slot,
so the shuffled order needs no sort by random keys and can be computed, or
undone, for any single sequence.  Each shard holds a fixed range of slots, one
record after the other: the sequence as little-endian 16-bit ids and a line
end.  The record of a slot therefore starts at a known byte of a known shard,
and a reader can resume anywhere.

Null and empty texts still have their end-of-text token.  Repeated rows are
packed again.  The last sequence of each input partition is filled up with
end-of-text tokens.  Extra columns are ignored.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebatewise.llm.hashing import mix
from rebatewise.llm.secrets import encoding
from rebatewise.llm.tables import read, tokenizer_path
from rebatewise.sources.storage import work_dir

SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 32_768
ROUNDS = 6
# Large pages let the compression find text that repeats across documents.
PACKED_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "9",
    "parquet.page.size": str(16 << 20),
    "parquet.page.row.count.limit": "1000000",
}


def permuted(index: np.ndarray, size: int, key: int, inverse: bool = False) -> np.ndarray:
    """The slot of each index below ``size`` under ``key``; with ``inverse``, the index of each slot."""
    half = max(1, math.ceil(max(size - 1, 1).bit_length() / 2))
    mask = np.uint64((1 << half) - 1)
    rounds = list(range(ROUNDS))[:: -1 if inverse else 1]
    slot, walking = index.astype(np.uint64), np.ones(len(index), bool)
    while walking.any():
        left, right = slot[walking] >> np.uint64(half), slot[walking] & mask
        if inverse:
            left, right = right, left
        for k in rounds:
            left, right = right, left ^ (mix(right + mix(np.array([key * ROUNDS + k], np.uint64))) & mask)
        if inverse:
            left, right = right, left
        slot[walking] = left << np.uint64(half) | right
        walking = slot >= size
    return slot.astype(np.int64)


def packed_sequences(docs: DataFrame, path: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """(task, number, first_doc_id, tokens): the documents of each input partition packed into sequences."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoding(path)
        end = np.array([tokens.n_vocab], np.uint16)
        task, number = TaskContext.get().partitionId(), 0
        rest, rest_doc = np.zeros(0, np.uint16), None

        def batch_of(stream: np.ndarray, first: list) -> pa.RecordBatch:
            values = pa.array(stream.astype("<u2").reshape(len(first), length).view(f"V{2 * length}").ravel().tolist(), pa.binary())
            numbers = pa.array(range(number, number + len(first)), pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.array([task] * len(first), pa.int32()), numbers, pa.array(first, pa.int64()), values],
                ["task", "number", "first_doc_id", "tokens"],
            )

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = part.column(0).to_pylist()
                parts, starts, total = [rest], [0], len(rest)
                for text in part.column(1):
                    starts.append(total)
                    own = tokens.encode_to_numpy(text.as_py() or "", disallowed_special=()).astype(np.uint16)
                    parts += [own, end]
                    total += len(own) + 1
                stream = np.concatenate(parts)
                whole = len(stream) // length
                owners = [rest_doc if len(rest) else ids[0], *ids]
                place = np.searchsorted(starts, np.arange(whole + 1) * length, "right") - 1
                if whole:
                    yield batch_of(stream[: whole * length], [owners[p] for p in place[:whole]])
                    number += whole
                rest, rest_doc = stream[whole * length :], owners[place[whole]]
        if len(rest):
            yield batch_of(np.concatenate([rest, np.repeat(end, length - len(rest))]), [rest_doc])

    return docs.select("doc_id", "text").mapInArrow(pack, "task int, number long, first_doc_id long, tokens binary")


def write_in_training_order(
    docs: DataFrame, folder: str, path: str, key: int = 1, length: int = SEQUENCE_TOKENS, per_shard: int = SHARD_SEQUENCES
) -> DataFrame:
    """Write the shards to ``folder``/shards and return where each sequence went.

    The result has (slot, shard, byte_offset, sequence_id, first_doc_id); ``sequence_id`` counts in input order.
    """
    spark = docs.sparkSession
    # Slots depend on how many sequences there are, so the tokens are written once before they are dealt out.
    packed_sequences(docs, path, length).write.options(**PACKED_OPTIONS).parquet(os.path.join(folder, "packed"))
    packed = spark.read.parquet(os.path.join(folder, "packed"))
    counts = sorted(tuple(r) for r in packed.groupBy("task").count().collect())
    before = np.concatenate([[0], np.cumsum([n for _, n in counts])]).tolist()
    size = before[-1]
    starts = spark.createDataFrame([(task, b) for (task, _), b in zip(counts, before)], "task int, before long")

    @F.pandas_udf("long")
    def slot_of(index: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), size, key))

    # One row for each input partition.
    numbered = packed.join(F.broadcast(starts), "task").withColumn("sequence_id", F.col("before") + F.col("number"))
    placed = numbered.withColumn("slot", slot_of("sequence_id")).withColumn("shard", F.expr(f"cast(slot div {per_shard} as int)"))

    # Sequences are shuffled compressed: one by one they get smaller than as blocks of a shuffle file.
    @F.pandas_udf("binary")
    def compressed(tokens: pd.Series) -> pd.Series:
        codec = pa.Codec("zstd", 6)
        return tokens.map(lambda t: codec.compress(t, asbytes=True))

    @F.pandas_udf("binary")
    def restored(tokens: pd.Series) -> pd.Series:
        codec = pa.Codec("zstd")
        return tokens.map(lambda t: codec.decompress(t, 2 * length, asbytes=True))

    shards = placed.select("shard", "slot", compressed("tokens").alias("tokens"))
    shards = shards.repartitionById(max(1, math.ceil(size / per_shard)), "shard")
    shards = shards.select("shard", "slot", restored("tokens").cast("string").alias("value")).sortWithinPartitions("shard", "slot")
    shards.select("shard", "value").write.partitionBy("shard").text(os.path.join(folder, "shards"))
    offset = (F.col("slot") % per_shard * (2 * length + 1)).alias("byte_offset")
    return placed.select("slot", "shard", offset, "sequence_id", "first_doc_id")


def records(content: bytes, length: int = SEQUENCE_TOKENS) -> np.ndarray:
    """The sequences of one shard, or of any part of it that starts at a record, one per row."""
    return np.frombuffer(content, np.dtype([("tokens", "<u2", (length,)), ("end", "u1")]))["tokens"]


def document_training_order(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Writes all documents as shards in training order and returns the place of every sequence."""
    path = tokenizer_path("byte_bpe_50k.tiktoken", path)
    return write_in_training_order(read(spark, tables_dir, "documents"), work_dir(spark, "training_order"), path)
