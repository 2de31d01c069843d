"""A quality classifier: logistic regression on hashed word n-grams.

Features are single words and pairs, once as written in lower case and once by their shape
(runs of capitals, small letters and digits, with punctuation kept), hashed into a fixed
number of slots; a pair of equal words is one feature of its own. A text's value for a
feature is its share among the text's features, so a score is a sparse dot product.

Weights are trained with follow-the-regularised-leader updates, on a bounded sample of
about ``SAMPLE`` labelled documents chosen by a hash of doc_id, in one task. Every text is
scored whole.

Defined cases: null and blank texts have no words and score by the intercept alone; with no
labelled rows every score is 0.5, and one class only pulls all scores towards it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.llm.storage import bound_batches

SLOT_BITS = 20
SLOTS = 1 << SLOT_BITS
SAMPLE = 10_000
UPDATES = 30_000        # documents seen in training, over as many passes as that takes
KEEP = 0.7              # least score of a document that counts as good
SCALE = 20.0            # feature values are shares of a text times this
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.05, 0.5
MOST_WORDS = 300_000    # distinct words whose hashes a task remembers
STEP = 100_000          # words of a text that are hashed at a time

SHAPES = ((re.compile(r"[^\W\d_]+"), lambda m: "A" if len(m[0]) > 1 and m[0].isupper() else "a"),
          (re.compile(r"\d+"), lambda m: "0"))


class _Words(dict):
    """Row numbers of words in a table of two hashes, one of the word and one of its shape."""

    def __init__(self) -> None:
        super().__init__()
        self.hashes = np.zeros((MOST_WORDS, 2), np.uint64)

    def __missing__(self, word: str) -> int:
        shape = word
        for pattern, by in SHAPES:
            shape = pattern.sub(by, shape)
        row = self[word] = len(self)
        self.hashes[row] = xxhash.xxh64_intdigest(word.lower(), 1), xxhash.xxh64_intdigest(shape, 2)
        return row


class Features:
    """Slots of a text's features; remembers the hashes of words it has met."""

    def __init__(self) -> None:
        self.words = _Words()

    def slots(self, text: str | None) -> np.ndarray:
        """One slot for every occurrence of a feature in the text."""
        words = (text or "").split()
        if not words:
            return np.empty(0, np.int64)
        return np.concatenate([self._part(words[at:at + STEP + 1], at + STEP < len(words))
                               for at in range(0, len(words), STEP)])

    def _part(self, words: list[str], more: bool) -> np.ndarray:
        """Features of up to STEP words; one word more, if any, only ends the last pair."""
        if len(self.words) + len(words) > MOST_WORDS:
            self.words = _Words()
        rows = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        word, shape = self.words.hashes[rows].T
        both = word[1:] * np.uint64(0x9E3779B97F4A7C15) ^ word[:-1]
        both[word[1:] == word[:-1]] = 7
        shapes = shape[1:] * np.uint64(0xC2B2AE3D27D4EB4F) ^ shape[:-1]
        single = slice(len(words) - more)
        mixed = np.concatenate([word[single], shape[single], both, shapes])
        return (mixed * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _probability(margin: float) -> float:
    return float(1.0 / (1.0 + np.exp(-np.clip(margin, -35.0, 35.0))))


def train(rows: list[tuple[str | None, int]]) -> tuple[float, np.ndarray]:
    """(intercept, weights) from labelled texts, by follow-the-regularised-leader updates."""
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)     # the last slot is the intercept
    features = Features()
    examples = []
    for text, label in rows:
        slots, counts = np.unique(features.slots(text), return_counts=True)
        values = counts * (SCALE / max(counts.sum(), 1))
        examples.append((np.append(slots, SLOTS), np.append(values, 1.0), label))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        w = -(z[at] - np.sign(z[at]) * L1) / ((BETA + np.sqrt(n[at])) / ALPHA + L2)
        return np.where(np.abs(z[at]) <= L1, 0.0, w)

    order = np.random.default_rng(1)
    for _ in range(max(1, min(30, UPDATES // max(len(examples), 1)))):
        for i in order.permutation(len(examples)):
            at, values, label = examples[i]
            w = weights(at)
            gradient = (_probability(w @ values) - label) * values
            grown = n[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * w
            n[at] = grown
    w = weights(slice(None))
    return float(w[-1]), w[:-1].astype(np.float32)


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "quality"
                ) -> tuple[float, np.ndarray]:
    """Train on a sample of the labelled rows; returns the model's non-zero weights whole.

    The model's size is fixed by the number of slots.
    """
    rows = labelled.where(F.col(label).isNotNull())
    count = rows.count()
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("quality")), 11) / F.lit(2.0 ** 53)
    sample = rows.where(draw < SAMPLE / max(count, 1)).select(
        "doc_id", text, F.col(label).cast("int").alias("label"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if batches else None
        found = sorted(table.to_pylist(), key=lambda r: (r["doc_id"] is None, r["doc_id"], r["label"]))
        bias, weights = train([(r[text], r["label"]) for r in found])
        slots = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(slots, -1)), pa.array(np.append(weights[slots], bias))],
            ["slot", "weight"])

    weights, bias = np.zeros(SLOTS, np.float32), 0.0
    if count:
        model = sample.repartition(1).mapInArrow(run, "slot bigint, weight double").toArrow()
        slot, weight = model["slot"].to_numpy(), model["weight"].to_numpy()
        weights[slot[slot >= 0]] = weight[slot >= 0]
        bias = float(weight[slot < 0].sum())
    return bias, weights


def score_quality(docs: DataFrame, model: tuple[float, np.ndarray], text: str = "text"
                  ) -> DataFrame:
    """All rows and columns, with score (0 to 1) and predicted (1: good) added.

    Columns of these names in the input are replaced.
    """
    kept = docs.drop("score", "predicted")
    bias, dense = model
    slots = np.flatnonzero(dense)
    values = dense[slots]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(SLOTS, np.float32)
        weights[slots] = values
        features = Features()
        for batch in batches:
            scores = []
            for t in batch.column(text):
                at = features.slots(t.as_py())
                dot = float(weights[at].sum(dtype=np.float64)) * SCALE / max(len(at), 1)
                scores.append(_probability(bias + dot))
            good = [int(s >= KEEP) for s in scores]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64()), pa.array(good, pa.int32())],
                [*batch.schema.names, "score", "predicted"])

    schema = kept.select("*", F.lit(0.0).alias("score"), F.lit(0).alias("predicted")).schema
    return bound_batches(kept).mapInArrow(run, schema)
