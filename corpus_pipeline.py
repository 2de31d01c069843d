"""The corpus pipeline: raw documents in, packed training windows out.

Each stage is a function (spark, docs, folder) that returns a DataFrame; its result is
written as Parquet and read back as the next stage's documents. All stages but the last
return the columns of the documents table. A filter that finds nothing to learn from keeps
all documents and warns. The table may have any other columns: each stage carries them along
packed in one, so their names can't clash with those that the stage works with. A stage's
result and working tables are deleted once the next one is written.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm import language, mixing, packing, quality, simhash, tokens
from cuvee.llm.storage import Scratch, passing_tables
from cuvee.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def carried(docs: DataFrame, operator: Callable[[DataFrame], DataFrame], *used: str) -> DataFrame:
    """The rows that ``operator`` keeps or repeats, with all columns of ``docs`` as they were.

    It sees doc_id, text and the columns ``used``; all others travel in one struct.
    """
    used = ("doc_id", "text", *used)
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    kept = operator(docs.select(*used, (F.struct(*rest) if rest else F.lit(0)).alias("others")))
    return kept.select(*[F.col(c) if c in used else F.col("others").getField(c).alias(c)
                         for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    known = language.fit_dictionaries(docs)
    if not known:
        warnings.warn("No document has a language label: all are kept.", stacklevel=2)
        return docs
    return carried(docs, lambda d: language.identify(d, known).where("not rejected"))


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labelled ones, rejects."""
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    labelled = docs.select("doc_id", "text").join(labels, "doc_id")
    if labelled.agg(F.count_distinct("quality")).first()[0] < 2:
        warnings.warn("No labels tell good documents from bad ones: all are kept.", stacklevel=2)
        return docs
    model = quality.fit_quality(labelled)
    return carried(docs, lambda d: quality.score_quality(d, model).where("predicted = 1"))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return carried(docs, simhash.keep_one)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that sources meet their target weights."""
    return carried(docs, mixing.mix_documents, "source")


def packed_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into training windows."""
    return packing.pack_documents(docs, tokens.tokenizer_path(), end_id=2)


STAGES: list[tuple[str, Stage]] = [
    ("language_id", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("mixing", mixed_sources),
    ("packing", packed_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a data folder."""
    scratch = Scratch(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with passing_tables():
            docs = scratch.keep(stage(spark, docs, sf_dir), name)
        scratch.drop_before(1)
    return docs
