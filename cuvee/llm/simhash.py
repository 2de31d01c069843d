"""SimHash near-duplicates by covering locality-sensitive hashing.

A document's fingerprint has 64 bits; a bit is set if it is set in over half the hashes of
the text's word shingles. Fingerprints that differ in at most ``distance`` bits are linked,
and linked documents form groups.

To find every link without comparing all pairs, each bit position gets a vector of
``distance + 1`` binary digits, and each non-zero vector v makes one mask: the positions
whose vector has an odd product with v. Any ``distance`` positions leave some v orthogonal
to all their vectors, so two fingerprints within the distance agree under that mask and
meet in its table. No link can be missed.

Equal fingerprints are reduced to one before the tables. Inside a bucket, fingerprints are
linked to one of their local group, never pair by pair; a bucket too large to search
directly is covered again with other masks.

Defined cases: A-Z are lower-cased and words are separated by ASCII white space; a text of
fewer words than a shingle is one shingle; null and blank texts have fingerprint 0, which
is linked like any other. Rows that share a doc_id each keep their own fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.llm.components import connected_components
from cuvee.llm.storage import Scratch, bound_batches

SHINGLE = 4
DISTANCE = 4
SEED = 42
BITS = 64
DIRECT = 20_000         # largest bucket that is searched without further masks
STEP = 1 << 16          # shingles whose bits are counted at a time


def simhash(text: bytes | None, size: int = SHINGLE) -> int:
    """The fingerprint of UTF-8 text, as an unsigned 64-bit number."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e + i for i, e in enumerate(accumulate(map(len, words)))]
    starts = [0, *(e + 1 for e in ends[:-1])]
    ends = ends[size - 1:] or ends[-1:]
    count, ones = len(ends), np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, count, STEP):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in
                           zip(starts[at:at + STEP], ends[at:at + STEP])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<u8")[0])


def covering_masks(distance: int = DISTANCE, turn: int = 0) -> list[int]:
    """Masks such that any ``distance`` positions are left out together by one of them.

    Vectors are dealt to positions in turn, which keeps the masks equally wide; ``turn``
    deals them differently for another, independent covering.
    """
    kinds = 2 ** (distance + 1) - 1
    step = (1, 3, 5, 7, 9, 11, 13)[turn % 7]
    vectors = [(p * step + turn) // (1 + turn % 3) % kinds + 1 for p in range(BITS)]
    return [sum(1 << p for p, m in enumerate(vectors) if (m & v).bit_count() % 2)
            for v in range(1, kinds + 1)]


def _link_bucket(prints: np.ndarray, distance: int, turn: int = 1) -> Iterator[np.ndarray]:
    """Links (member, first member) that connect what is connected in one bucket."""
    if len(prints) > DIRECT and turn < 7:
        for mask in covering_masks(distance, turn):
            keys = prints & np.uint64(mask)
            order = np.argsort(keys, kind="stable")
            cuts = np.flatnonzero(np.diff(keys[order])) + 1
            for part in np.split(prints[order], cuts):
                if len(part) > 1:
                    yield from _link_bucket(part, distance, turn + 1)
        return
    rest = prints
    while len(rest) > 1:
        first, rest = rest[0], rest[1:]
        found, waiting = [], [first]
        while waiting and len(rest):
            near = np.bitwise_count(rest ^ waiting.pop()) <= distance
            if near.any():
                found.append(rest[near])
                waiting.extend(rest[near])
                rest = rest[~near]
        if found:
            members = np.concatenate(found)
            yield np.stack([members, np.full(len(members), first)])


def _link_sorted(batches: Iterable[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links within runs of equal (mask, key) in rows sorted by them."""
    def links(mask: np.ndarray, key: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        cuts = np.flatnonzero((np.diff(mask) != 0) | (np.diff(key) != 0)) + 1
        edges = np.concatenate([[0], cuts, [len(key)]])
        sizes = np.diff(edges)
        pairs = edges[:-1][sizes == 2]
        near = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= distance]
        out = [np.stack([prints[near + 1], prints[near]])]
        for i in np.flatnonzero(sizes > 2):
            out.extend(_link_bucket(prints[edges[i]:edges[i + 1]], distance))
        a, b = np.concatenate(out, axis=1).astype("<u8").view("<i8")
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    held: list[list[np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [batch.column(0).to_numpy(), batch.column(1).to_numpy(),
                batch.column(2).to_numpy().view("<u8")]
        last = np.flatnonzero((rows[0] != rows[0][-1]) | (rows[1] != rows[1][-1]))
        cut = last[-1] + 1 if len(last) else 0      # the last run may go on in the next batch
        if held and (cut or held[-1][0][-1] != rows[0][0] or held[-1][1][-1] != rows[1][0]):
            held.append([r[:cut] for r in rows])
            yield links(*(np.concatenate(c) for c in zip(*held)))
            held = []
        elif cut:
            yield links(*(r[:cut] for r in rows))
        held.append([r[cut:] for r in rows])
    if held:
        yield links(*(np.concatenate(c) for c in zip(*held)))


def simhash_documents(docs: DataFrame, text: str = "text", size: int = SHINGLE,
                      name: str = "doc_id") -> DataFrame:
    """The rows' names and ``print``, the 64-bit fingerprint as a signed long."""
    named = docs.select(name, text)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            prints = np.array([simhash(t.as_py(), size) for t in texts], "<u8").view("<i8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)],
                                             [name, "print"])

    schema = named.select(name, F.lit(0).cast("long").alias("print")).schema
    return bound_batches(named).mapInArrow(run, schema)


def link_fingerprints(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within the distance."""
    masks = covering_masks(distance)
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(m)).alias("key"))
                     for i, m in enumerate(signed)])
    return (prints.select("print").distinct().select("print", F.inline(keys))
            .select("mask", "key", "print").repartition("mask", "key")
            .sortWithinPartitions("mask", "key")
            .mapInArrow(lambda batches: _link_sorted(batches, distance), "a bigint, b bigint"))


def _rooted(prints: DataFrame, name: str, distance: int) -> DataFrame:
    """(print, first, root): each fingerprint's least name and the root of its group."""
    roots = connected_components(link_fingerprints(prints, distance))
    firsts = prints.groupBy("print").agg(F.min(name).alias("first"))
    return firsts.join(roots, firsts["print"] == roots["vertex"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))


def near_duplicates(docs: DataFrame, text: str = "text", size: int = SHINGLE,
                    distance: int = DISTANCE) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the group's least doc_id."""
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.keep(simhash_documents(docs, text, size), "prints")
    rooted = _rooted(prints, "doc_id", distance)
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    member = scratch.keep(rooted.join(groups, "root").select("print", "component_id"), "members")
    return prints.join(member, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, text: str = "text", size: int = SHINGLE,
             distance: int = DISTANCE) -> DataFrame:
    """One row of each near-duplicate group, that with the least doc_id.

    Rows are told apart by doc_id and a hash of the text, so different texts under one doc_id
    are different documents. A row without a doc_id stays only if no row of its group has one.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"),
                   F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64(text).alias("hash"))
    prints = scratch.keep(simhash_documents(docs.select(row.alias("row"), text), text, size, "row"),
                          "prints")
    firsts = _rooted(prints, "row", distance).groupBy("root").agg(F.min("first").alias("first"))
    key = ["_unnamed", "_id", "_hash"]
    kept = firsts.select("first.*").toDF(*key)
    named = docs.withColumns({k: row[k[1:]] for k in key})
    return named.join(kept, key, "left_semi").dropDuplicates(key).drop(*key)
