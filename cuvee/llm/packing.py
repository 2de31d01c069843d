"""Packing tokenized documents into fixed windows with every source in proportion.

Each source's documents form a queue, and every window of ``WINDOW`` tokens is filled by
deficit round-robin: a window credits each source with its share of the tokens, and the
source with the largest credit is served next, from the front of its queue, until the
window is full. What a source got too much or too little stays on its account for the next
windows. Shares are the sources' own shares of all tokens, so all queues end together and
nothing is left over.

Work is spread by cutting every queue at the same fractions of its length into places of
about ``PLACE_IDS`` tokens, whatever their number of documents. Cuts are rounded on the
running total, so what one place owes a source the next one has. A place ends with windows
of 2048, 1024, ... tokens, as its rest needs, each a power of two: nothing is padded.

Rows that repeat a document stand apart in their queue: all first copies come before all
second ones.

Defined cases: null texts are encoded as empty ones and hold the end id only; a null source
is a queue of its own; rows that share a doc_id are packed each on its own; an empty table
gives no pieces.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cuvee.llm.storage import Scratch
from cuvee.llm.tokens import stored_type, tokenize

WINDOW = 4096
LEAST = 256                 # tokens that a source is served at once, if it has them
PLACE_IDS = 1 << 21
MOST_WINDOWS = 1 << 20      # of one place, for numbering

PIECES = ("doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint, ids binary")


def _count_before(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the task's number and the tokens of the row's source before it in this task."""
    task, seen = TaskContext.get().partitionId(), defaultdict(int)
    for batch in batches:
        before = []
        for source, n in zip(batch.column("source").to_pylist(), batch.column("n_tokens").to_pylist()):
            before.append(seen[source])
            seen[source] += n
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([task] * len(before), pa.int32()), pa.array(before, pa.int64())],
            [*batch.schema.names, "task", "before"])


def fill_windows(sources: list[str | None], lengths: list[int], window: int = WINDOW,
                 least: int = LEAST) -> Iterator[tuple[int, int, int, int, int]]:
    """(row, start in the row, length, window number, offset) for queued rows of tokens.

    Rows of a source are served in the given order.
    """
    names = {s: i for i, s in enumerate(dict.fromkeys(sources))}
    queues: list[list[int]] = [[] for _ in names]
    for row in reversed(range(len(sources))):
        if lengths[row]:
            queues[names[sources[row]]].append(row)
    shares = np.array([sum(lengths[r] for r in q) for q in queues], float)
    total = int(shares.sum())
    shares /= max(total, 1)
    credit = np.where(shares > 0, 0.0, -np.inf)
    done = [0] * len(lengths)
    rest = [1 << b for b in reversed(range(window.bit_length())) if (total % window) >> b & 1]
    for number, size in enumerate([window] * (total // window) + rest):
        credit += size * shares
        offset = 0
        while offset < size:
            source = int(credit.argmax())
            row = queues[source][-1]
            left = lengths[row] - done[row]
            served = max(least, int(credit[source]))
            if left < served + least // 2:
                served = left
            served = min(served, size - offset)
            yield row, done[row], served, number, offset
            done[row] += served
            offset += served
            credit[source] -= served
            if done[row] == lengths[row]:
                queues[source].pop()
                if not queues[source]:
                    credit[source] = -np.inf


def copies_apart(table: pa.Table) -> pa.Table:
    """The rows in the order of their queues, with copies of a document far from each other."""
    by = [(n, "ascending") for n in ("source", "doc_id", "start")]
    table = table.take(pc.sort_indices(table, by))
    keys = list(zip(*[table[n].to_pylist() for n, _ in by]))
    copy = [0] * len(keys)
    for i in range(1, len(keys)):
        if keys[i] == keys[i - 1]:
            copy[i] = copy[i - 1] + 1
    if not any(copy):
        return table
    return table.take(pc.sort_indices(table.append_column("copy", pa.array(copy)),
                                      [by[0], ("copy", "ascending"), *by[1:]]))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, text: str = "text") -> DataFrame:
    """The pieces of all windows: which tokens of which document stand where.

    ``ids`` are the piece's own ids as little-endian 32-bit numbers.
    """
    kind = stored_type(tokenizer)
    scratch = Scratch(docs.sparkSession, "packing")
    rows = tokenize(docs.select("doc_id", "source", text), tokenizer, end_id, text)
    counted = rows.select("*", F.lit(0).alias("task"), F.lit(0).cast("long").alias("before"))
    queued = scratch.keep(rows.mapInArrow(_count_before, counted.schema), "tokens")

    sums = queued.groupBy("source", "task").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.partitionBy("source").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = scratch.keep(sums.select(
        F.col("source").alias("_source"), F.col("task").alias("_task"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"),
        F.sum("n").over(Window.partitionBy("source")).alias("source_tokens"), "n"), "bases")
    total = bases.agg(F.sum("n")).first()[0] or 0
    places = max(1, round(total / PLACE_IDS))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = kind.itemsize
        for batch in batches:
            out: list[tuple] = []
            for r in batch.to_pylist():
                at, all_ids = r["first"], r["source_tokens"]
                start = 0
                while start < r["n_tokens"]:
                    place = ((at + start + 1) * places - 1) // all_ids
                    end = min(r["n_tokens"], (place + 1) * all_ids // places - at)
                    out.append((place, r["doc_id"], r["source"], start, r["n_tokens"],
                                r["ids"][start * width:end * width]))
                    start = end
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), types)] if out else
                [pa.array([], t) for t in types], names)

    names = ["place", "doc_id", "source", "start", "doc_tokens", "ids"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
    dealt = (queued.join(bases, F.col("source").eqNullSafe(F.col("_source"))
                         & (F.col("task") == F.col("_task")))
             .select("doc_id", "source", "n_tokens", "ids", "source_tokens",
                     (F.col("base") + F.col("before")).alias("first"))
             .mapInArrow(cut, "place bigint, doc_id bigint, source string, start bigint, "
                              "doc_tokens bigint, ids binary"))

    def pack(table: pa.Table) -> pa.Table:
        table = copies_apart(table)
        column = {n: table[n].to_pylist() for n in names}
        ids = [np.frombuffer(i, kind).astype("<u4") for i in column["ids"]]
        pieces = [(column["doc_id"][r], column["source"][r], column["start"][r] + a, n,
                   column["doc_tokens"][r], column["place"][r] * MOST_WINDOWS + window, offset,
                   ids[r][a:a + n].tobytes())
                  for r, a, n, window, offset in fill_windows(column["source"], [len(i) for i in ids])]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*pieces), (
            pa.int64(), pa.string(), *[pa.int64()] * 5, pa.binary()))],
            names=[c.split()[0] for c in PIECES.split(", ")])

    return dealt.groupBy("place").applyInArrow(pack, PIECES)
