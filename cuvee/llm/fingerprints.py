"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A sketch is the sorted array of the ``k`` smallest distinct 48-bit hashes of a text's
five-word shingles. Two sketches estimate how alike the shingle sets are (resemblance),
how much of one lies in the other (containment) and how many distinct shingles a text
has; with at most ``k`` shingles every answer is exact. The sketch of a union is the
bottom k of the joined sketches, so parts of a document, a site or a whole corpus can be
sketched apart and merged.

Defined cases: words are lower-cased and separated by ASCII white space, and in scripts
without spaces each letter is a word; a text of fewer
than five words is one shingle; null and blank texts have the empty sketch, which
resembles another empty sketch fully and anything else not at all. Everything is built
from SQL functions; one document is one row, whatever its length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cuvee.llm.text import let, words

SHINGLE = 5
K = 128
HASH_BITS = 48

# Letters of scripts written without spaces between words; each counts as a word. All lie in the
# first range, which spares other texts the slower look at a letter's script.
UNSPACED = r"[\x{E00}-\x{3FFFF}&&[" + "".join(rf"\p{{Is{script}}}" for script in (
    "Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar")) + "]]"


def shingle_hashes(text: Column, size: int = SHINGLE) -> Column:
    """A 48-bit hash for every shingle of ``size`` words, repeats included."""
    spaced = F.regexp_replace(F.lower(text), UNSPACED, " $0 ")
    word_hashes = F.transform(words(spaced), lambda w: F.xxhash64(w))
    return let(word_hashes, lambda h: F.when(F.size(h) == 0, F.array().cast("array<bigint>"))
               .otherwise(F.transform(
                   F.sequence(F.lit(1), F.greatest(F.size(h) - (size - 1), F.lit(1))),
                   lambda i: F.shiftrightunsigned(F.xxhash64(F.slice(h, i, F.lit(size))),
                                                  64 - HASH_BITS))))


def bottom(hashes: Column, k: int = K) -> Column:
    """The ``k`` smallest distinct hashes, ascending."""
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def sketch(text: Column, k: int = K, size: int = SHINGLE) -> Column:
    return bottom(shingle_hashes(text, size), k)


def merge(a: Column, b: Column, k: int = K) -> Column:
    """The sketch of the union of two sketched shingle sets."""
    return bottom(F.concat(a, b), k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the union's shingles that both texts have (0 to 1)."""
    return let(merge(a, b, k), lambda u: F.when(F.size(u) == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(u, F.array_intersect(a, b))) / F.size(u)))


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise(
        F.lit((k - 1) * 2.0 ** HASH_BITS) / (F.element_at(a, -1) + 1))


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the first text's shingles that the second has (0 to 1)."""
    both = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), both / distinct_shingles(a, k)))


def encode(a: Column) -> Column:
    """The sketch as base64 text of its 48-bit hashes, most significant byte first."""
    digits = HASH_BITS // 4
    packed = F.unhex(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), digits, "0")), ""))
    return F.replace(F.base64(packed), F.lit("\r\n"), F.lit(""))


def merge_sketches(df: DataFrame, by: Sequence[str], column: str = "sketch",
                   k: int = K) -> DataFrame:
    """One sketch per group of rows, such as all parts of a document or a whole source.

    The k smallest hashes are ranked inside each task before the shuffle, so a group that
    holds most of the rows sends at most ``k`` hashes from each task. Null sketches count
    as empty; a group with no hashes keeps an empty sketch.
    """
    hashes = df.select(*by, F.explode_outer(column).alias("_hash")).distinct()
    nearest = Window.partitionBy(*by).orderBy(F.col("_hash").asc_nulls_last())
    return (hashes.withColumn("_rank", F.row_number().over(nearest)).where(F.col("_rank") <= k)
            .groupBy(*by).agg(F.sort_array(F.collect_list("_hash")).alias(column)))


def fingerprint_documents(docs: DataFrame, text: str = "text", k: int = K) -> DataFrame:
    """Every document with its ``sketch``, its text ``fingerprint`` and ``shingles``."""
    return (docs.withColumn("sketch", sketch(F.col(text), k))
            .withColumn("fingerprint", encode(F.col("sketch")))
            .withColumn("shingles", distinct_shingles(F.col("sketch"), k)))
