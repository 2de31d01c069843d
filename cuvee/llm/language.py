"""Language identification by compression.

Each language gets a dictionary, plain text of that language, and a text is taken to be in
the language whose dictionary compresses it smallest. The margin to the runner-up measures
the certainty: texts whose margin is too narrow for their length are rejected, as are texts
without a letter and those that two languages compress equally well.

Texts are compared in lower case. Dictionaries are fitted on a bounded sample: about
``SAMPLE`` labelled documents for each language, chosen by a hash of doc_id, joined up to
``DICTIONARY`` bytes. Of a long document a piece enters, chosen by the hash too. Whole texts are
classified, in blocks, so that a long text cannot become its own dictionary.

Defined cases: null, empty and letterless texts are ``und`` with score 0 and rejected; equal
sizes go to the language with more labelled documents; with no labelled documents every
text is ``und``. Rows are classified on their own, so repeated rows get equal results.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.llm.storage import bound_batches

SAMPLE = 150
LONGEST = 20_000        # characters of a document that enter the sample
DICTIONARY = 64 * 1024
BLOCK = 8192
LEVEL = 6               # finds short matches, which lower levels miss
NARROW = 0.002          # least margin, as a share of the bytes, in whole bytes
# Least margin of short texts, in bytes. Of 189 labelled documents under 500 bytes outside the
# dictionaries and in the right language, it rejects 12 ties of at most 25 bytes and 2 others;
# of texts from 50 to 499 bytes in a language without a dictionary, it rejects 55 %.
LEAST = 3
UNKNOWN = "und"
WORDLIKE = re.compile(r"[^\W\d_]")     # letters, and signs such as ½ that count as word characters


def fit_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang"
                     ) -> dict[str, bytes]:
    """A dictionary for each language of the labelled rows, commonest language first."""
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    counts = rows.groupBy(lang).count().orderBy(F.desc("count"), lang).collect()
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for r in counts for x in (r[lang], SAMPLE / r["count"])])
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("dictionary")), 11) / F.lit(2.0 ** 53)
    spare = F.greatest(F.length(text) - LONGEST, F.lit(0))
    start = F.pmod(F.xxhash64("doc_id", F.lit("piece")), spare + 1).cast("int") + 1
    piece = F.substring(text, start, LONGEST).alias("piece")
    drawn: dict[str, list[tuple[float, str]]] = {r[lang]: [] for r in counts}
    for r in rows.where(draw < share[F.col(lang)]).select(lang, piece, draw.alias("d")).collect():
        drawn[r[lang]].append((r["d"], r["piece"]))
    return {name: "\n".join(t for _, t in sorted(texts)).lower().encode()[:DICTIONARY]
            for name, texts in drawn.items() if texts}


def has_letter(text: str) -> bool:
    return any(found.group().isalpha() for found in WORDLIKE.finditer(text))


class Classifier:
    """Compressors for every language; made once in each task."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        self.compressors = []
        for name, content in dictionaries.items():
            words = zstandard.ZstdCompressionDict(content,
                                                  dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            self.compressors.append((name, zstandard.ZstdCompressor(
                level=LEVEL, dict_data=words, write_content_size=False)))

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """(language, score, rejected); the score is 1 - 2 ** -(margin in bytes)."""
        if not self.compressors or not text or not has_letter(text):
            return UNKNOWN, 0.0, True
        data = text.lower().encode()
        blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]
        sizes = [sum(len(c.compress(b)) for b in blocks) for _, c in self.compressors]
        best = min(range(len(sizes)), key=sizes.__getitem__)
        others = sizes[:best] + sizes[best + 1:]
        margin = min(others) - sizes[best] if others else len(data)
        return (self.compressors[best][0], 1.0 - 2.0 ** -min(margin, 1000),
                margin < max(LEAST, int(NARROW * len(data))))


def identify(docs: DataFrame, dictionaries: Mapping[str, bytes], text: str = "text") -> DataFrame:
    """All rows and columns, with lang_pred, score and rejected added.

    Columns of these names in the input are replaced.
    """
    added = ["lang_pred", "score", "rejected"]
    kept = docs.drop(*added)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(dictionaries)
        for batch in batches:
            found = [classifier.classify(t.as_py()) for t in batch.column(text)]
            columns = [pa.array([f[i] for f in found], kind)
                       for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns],
                                             [*batch.schema.names, *added])

    schema = kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"),
                         F.lit(True).alias("rejected")).schema
    return bound_batches(kept).mapInArrow(run, schema)
