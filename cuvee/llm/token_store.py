"""Token files: ids in a compact binary form, written and read with numpy.

A token file is a Parquet table of blocks, so any store that Spark reaches can hold it and a
failed task leaves nothing behind. A block holds consecutive documents, about ``BLOCK_IDS``
ids, and can be read alone:

``block``       range and number of the block; blocks in this order are in doc_id order
``doc_ids``     the documents, ascending
``lengths``     ids of each document, coded like the ids themselves
``ranks``       the block's distinct ids, most frequent first
``control``     two bits for each id: how many bytes its rank takes, less one; four to a byte
``data``        the ranks, each in as few little-endian bytes as hold it

Frequent ids have small ranks and take one byte. A block is decoded without a loop over its
ids: a table gives the four lengths behind each control byte, running sums give the place of
every rank, and ranks are looked up as ids.

Defined cases: null texts are encoded as empty ones and hold the end id only; rows that
share a doc_id are stored one after the other; an empty table gives a file without blocks.
Rows without a doc_id come first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cuvee.llm.ranges import default_ranges, range_of, range_starts
from cuvee.llm.tokens import stored_type, tokenize

BLOCK_IDS = 1 << 20
LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1   # of four ranks, by control byte

BLOCK_SCHEMA = ("range int, number int, doc_ids array<bigint>, n_ids bigint, length_control binary, "
                "length_data binary, ranks binary, control binary, data binary")


def pack_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """(control, data) for unsigned numbers below 2 ** 32."""
    numbers = numbers.astype("<u4")
    sizes = 1 + (numbers > 0xFF) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    codes = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    codes[:len(numbers)] = sizes - 1
    control = (codes.reshape(-1, 4) << np.arange(0, 8, 2, dtype=np.uint8)).sum(1, dtype=np.uint8)
    used = np.arange(4) < sizes[:, None]
    return control.tobytes(), numbers.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The numbers behind pack_numbers, as 32-bit unsigned integers."""
    sizes = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    places = np.cumsum(sizes) - sizes
    stored = np.frombuffer(data + b"\0\0\0", np.uint8)
    out = stored[places].astype(np.uint32)
    for more in range(1, int(sizes.max(initial=1))):
        long = np.flatnonzero(sizes > more)
        out[long] |= stored[places[long] + more].astype(np.uint32) << np.uint32(8 * more)
    return out


def encode_block(ids: np.ndarray, lengths: np.ndarray) -> tuple[bytes, ...]:
    """The binary columns of a block, from length_control on."""
    counts = np.bincount(ids)
    ranked = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank_of = np.zeros(len(counts), np.uint32)
    rank_of[ranked] = np.arange(len(ranked))
    return (*pack_numbers(lengths), ranked.astype("<u4").tobytes(), *pack_numbers(rank_of[ids]))


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, text: str = "text"
                 ) -> None:
    """Encode every document's whole text into a token file at ``path``.

    Documents are dealt to ranges of doc_id, so the file is in order though no task sees
    more than its own ranges.
    """
    docs = docs.select("doc_id", text)
    starts = range_starts(docs, "doc_id", default_ranges(docs))
    place = F.coalesce(range_of(F.col("doc_id"), starts), F.lit(0)) if starts else F.lit(0)

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, at, held, size = 0, None, [], 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate([i for _, i in held])
            lengths = np.array([len(i) for _, i in held])
            values = [at, number, [d for d, _ in held], len(ids), *encode_block(ids, lengths)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, kinds)],
                                              [f.name for f in kinds])

        for batch in batches:
            for place, doc_id, ids in zip(*(batch.column(i) for i in range(3))):
                if held and (place.as_py() != at or size >= BLOCK_IDS):
                    yield block()
                    number, held, size = number + 1, [], 0
                at = place.as_py()
                held.append((doc_id.as_py(), np.frombuffer(ids.as_py(), kind)))
                size += len(held[-1][1])
        if held:
            yield block()

    kind, kinds = stored_type(tokenizer), _arrow_fields()
    (tokenize(docs.withColumn("range", place), tokenizer, end_id, text)
     .select("range", "doc_id", "ids").repartition("range")
     .sortWithinPartitions("range", "doc_id").mapInArrow(blocks, BLOCK_SCHEMA)
     .write.parquet(path))


def _arrow_fields() -> list[pa.Field]:
    numbers = [pa.field("range", pa.int32()), pa.field("number", pa.int32()),
               pa.field("doc_ids", pa.list_(pa.int64())), pa.field("n_ids", pa.int64())]
    return numbers + [pa.field(n, pa.binary()) for n in
                      ("length_control", "length_data", "ranks", "control", "data")]


def read_tokens(blocks: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids (32-bit, binary).

    The first id of each range comes from the blocks' sizes: one row for each range.
    """
    sizes = blocks.groupBy("range").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select(F.col("range").alias("_range"),
                          F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy("range").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    places = (blocks.select("range", "number", "n_ids")
              .withColumn("_before", F.coalesce(F.sum("n_ids").over(within), F.lit(0)))
              .join(firsts, F.col("range") == F.col("_range"))
              .select(F.col("range").alias("_range"), F.col("number").alias("_number"),
                      (F.col("_first") + F.col("_before")).alias("start")))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i].as_py() for n in batch.schema.names}
                lengths = unpack_numbers(row["length_control"], row["length_data"],
                                         len(row["doc_ids"])).astype(np.int64)
                ids = np.frombuffer(row["ranks"], "<u4")[
                    unpack_numbers(row["control"], row["data"], row["n_ids"])]
                ends = np.cumsum(lengths)
                parts = [ids[a:b].tobytes() for a, b in zip(ends - lengths, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - lengths),
                     pa.array(lengths), pa.array(parts, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    placed = blocks.join(places, (F.col("range") == F.col("_range"))
                         & (F.col("number") == F.col("_number"))).drop("_range", "_number")
    return placed.mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
