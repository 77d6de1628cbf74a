"""Token ids of whole documents in compact binary files.

Ids are stored with Simple-8b coding: each 64-bit word starts with a 4-bit selector, which says
how many of the next ids it holds and with how many bits each.  Values of more than 60 bits stand
in a list of escapes.  A block restarts the coding every ``LANE`` ids and notes where each such
lane begins, so all lanes are coded side by side and any of them can be read alone.

A file row holds consecutive documents: their ids and lengths, and one block

    4 x uint32  number of ids, words, lanes and escapes
    uint32[]    first word of each lane
    uint64[]    words
    uint64[]    escapes

in little-endian order, with the documents in ascending order over all files.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from larder.llm.tokens import encoder, tokenizer_file
from larder.session import ensure_checkpoint_dir, run_token

# Values in a word and bits of each, by selector; selector 1 points to an escape.
COUNTS = np.array([240, 1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE = 1
LANE = 480

# Ids that one row of a file holds, unless a single document has more.
ROW_IDS = 1_000_000

ROWS = "shard int, ids_before long, doc_ids array<long>, lengths array<long>, block binary"


# Bits of each value that fits into 16.
_SHORT = np.frexp(np.arange(2**16, dtype=np.float64))[1].astype(np.uint8)


def _bits(values: np.ndarray) -> np.ndarray:
    """Bits that each value needs."""
    if values.max(initial=0) < len(_SHORT):
        return _SHORT[values]
    high = values >> np.uint64(32)
    return np.where(high > 0, 32 + np.frexp(high.astype(np.float64))[1], np.frexp(values.astype(np.float64))[1]).astype(np.uint8)


def _selectors(values: np.ndarray) -> np.ndarray:
    """Best selector for a word that starts at each position, within its lane."""
    n = len(values)
    left = np.minimum(LANE - np.arange(n) % LANE, n - np.arange(n)).astype(np.uint16)
    best = np.full(n, ESCAPE, dtype=np.uint8)
    # Most bits among the next ``size`` values, for one count after the other.
    size, most = 1, _bits(values)
    for selector in range(15, -1, -1):
        count = int(COUNTS[selector])
        if selector == ESCAPE or count > n:
            continue
        while size < count:
            step = min(size, count - size)
            most = np.maximum(most[: len(most) - step], most[step:])
            size += step
        np.putmask(best[: len(most)], (most <= BITS[selector]) & (left[: len(most)] >= count), selector)
    return best


def encode_block(values: np.ndarray) -> bytes:
    values = values.astype(np.uint64)
    best = _selectors(values)
    at = np.arange(0, len(values), LANE)
    stop = np.minimum(at + LANE, len(values))
    begins = np.zeros(len(values), dtype=bool)
    while len(at):
        begins[at] = True
        at = at + COUNTS[best[at]]
        going = at < stop
        at, stop = at[going], stop[going]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, np.arange(0, len(values), LANE))
    chosen = best[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    escapes = values[starts[chosen == ESCAPE]]
    words[chosen == ESCAPE] |= np.arange(len(escapes), dtype=np.uint64)
    for selector in np.flatnonzero(np.bincount(chosen)):
        if selector != ESCAPE and BITS[selector]:
            own = np.flatnonzero(chosen == selector)
            at, packed = starts[own], words[own]
            for k in range(COUNTS[selector]):
                packed |= values[at + k] << np.uint64(k * BITS[selector])
            words[own] = packed
    head = np.array([len(values), len(words), len(first), len(escapes)], dtype="<u4")
    return b"".join([head.tobytes(), first.astype("<u4").tobytes(), words.astype("<u8").tobytes(), escapes.astype("<u8").tobytes()])


def decode_block(block: bytes) -> np.ndarray:
    n, n_words, n_lanes, n_escapes = np.frombuffer(block, "<u4", 4)
    words = np.frombuffer(block, "<u8", n_words, 16 + 4 * int(n_lanes))
    escapes = np.frombuffer(block, "<u8", n_escapes, 16 + 4 * int(n_lanes) + 8 * int(n_words))
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    values = np.zeros(int(n), dtype=np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        own = np.flatnonzero(selectors == selector)
        if selector == ESCAPE:
            values[starts[own]] = escapes[(words[own] & np.uint64(2**60 - 1)).astype(np.int64)]
        elif BITS[selector]:
            mask = np.uint64(2 ** int(BITS[selector]) - 1)
            at, packed = starts[own], words[own]
            for k in range(COUNTS[selector]):
                values[at + k] = packed >> np.uint64(k * BITS[selector]) & mask
    return values


def _encoded(path: str, end_id: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        tokens = encoder(path)
        docs, ids, size = [], [], 0

        def row() -> pa.RecordBatch:
            values = [[shard], [before], [docs], [[len(x) for x in ids]], [encode_block(np.concatenate(ids))]]
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(v, k) for v, k in zip(values, kinds)], ["shard", "ids_before", "doc_ids", "lengths", "block"])

        for batch in batches:
            for doc, text in zip(batch.column("id"), batch.column("text")):
                own = np.append(tokens.encode(text.as_py() or ""), np.uint32(end_id))
                if docs and size + len(own) > ROW_IDS:
                    yield row()
                    before += size
                    docs, ids, size = [], [], 0
                docs.append(doc.as_py())
                ids.append(own)
                size += len(own)
        if docs:
            yield row()
    return rows


def write_token_files(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 0) -> None:
    """Encode every text with the tokenizer file, append ``end_id`` and write all ids to ``path``.

    Documents are stored in ascending order of ``id_col`` (null first, equal ids in any order).
    Null texts count as empty and have only the end id.  ``path`` must not exist yet.
    """
    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    ordered.mapInArrow(_encoded(tokenizer, end_id), ROWS).write.option("compression", "zstd").parquet(path)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, before, docs, lengths, block in zip(*(c.to_pylist() for c in batch.columns)):
            ids = decode_block(block).astype("<u4")
            ends = np.cumsum(lengths)
            sums = [zlib.crc32(ids[end - n : end].tobytes()) for end, n in zip(ends, lengths)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard] * len(docs), pa.int32()), pa.array(docs, pa.int64()),
                 pa.array(before + ends - lengths, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                ["shard", "doc_id", "within", "n_tokens", "ids_crc32"])


def read_token_summary(spark: SparkSession, path: str) -> DataFrame:
    """What the files at ``path`` hold, one row per document.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``
    over its ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(ROWS).parquet(path)
    rows = files.mapInArrow(_summaries, "shard int, doc_id long, within long, n_tokens long, ids_crc32 long")
    in_row = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    # One row per file: small however large the corpus is.
    shards = files.groupBy("shard").agg(F.max(F.col("ids_before") + in_row).alias("size"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(shards), "shard").select("doc_id", (F.col("base") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the ids of all ``documents`` to new files in the shared folder and read them back."""
    path = f"{ensure_checkpoint_dir(spark)}/token-ids-{run_token()}"
    write_token_files(spark.read.parquet(f"{source_dir}/documents.parquet"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_summary(spark, path)
