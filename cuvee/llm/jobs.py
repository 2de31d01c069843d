"""The corpus jobs over the tables of a data folder, each a function (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm import (language, line_rules, mixing, neighbours, packing, quality, simhash, token_store,
                       tokens, whitening)
from cuvee.session import new_run_dir
from cuvee.sources.tables import read_table


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    plan = mixing.plan_mix(read_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("copies") * F.col("size")).alias("taken"), "copies", "source")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's 64-bit fingerprint and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def _fold(folds: int) -> F.Column:
    """The fold of a document, from a checksum of its number."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from three of four folds of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    learn = docs.join(labels, "doc_id").where(_fold(4) != 2)
    scored = quality.score_quality(docs, quality.fit_quality(learn))
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four of five folds."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    known = language.fit_dictionaries(docs.where(_fold(5) != 0))
    found = language.identify(docs.drop("lang"), known)
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score",
                        "rejected")


def token_file(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token file and list what it holds, read back from it."""
    path = new_run_dir(spark, "tokens")
    token_store.write_tokens(read_table(spark, folder, "documents"), path,
                             tokens.tokenizer_path(), end_id=1)
    back = token_store.read_tokens(spark.read.schema(token_store.BLOCK_SCHEMA).parquet(path))
    return back.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into windows of 4096 tokens: one row for each piece."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"),
                                    tokens.tokenizer_path(), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset", "source")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, by inner product."""
    vectors = read_table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return neighbours.nearest(vectors, vectors.where("id % 20 = 0"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 32 strongest whitened components: one row for each of them."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, "
                                         "whitened double, explained double, identity_error double")
    error = whitening.identity_error(vectors, model)
    shares = F.lit([float(v) / model.trace for v in model.eigenvalues[:whitening.COMPONENTS]])
    return (whitening.whiten(vectors, model)
            .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    F.col("deviation").try_cast("long").alias("deviation"), "whitened",
                    F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules for every document, with lines that many of its source repeat left out."""
    return line_rules.judge_documents(read_table(spark, folder, "documents")).drop("left_text")
