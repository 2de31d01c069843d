"""Mixing sources to target weights, by pivotal dependent rounding.

Every source gets a target number of words from its weight. Its documents then share one
expected number of copies, target / size, which is rarely whole. Whole parts are taken as
they are. The fractional parts are rounded against each other: two documents meet, words
move at random from one to the other until one of them is in or out entirely, and the
other goes on to meet the next. The words in play stay the same at every meeting and each
document's chance equals its fraction, so a source ends within one document of its target.

Meetings run in groups of about ``GROUP`` documents dealt by a hash of the document number;
each group leaves one open document, and these meet again in the next level, until one is
left for each source. It goes in or out, and settled documents of that last group, largest
first, change sides wherever that brings the source nearer to its target. A source of any size is spread
over many groups, and levels grow with the logarithm of the largest source. Random draws
are hashes of document numbers, so reruns agree.

Defined cases: null and blank texts have size 0 and are taken 0 times; a null source is a
source of its own; rows that share a doc_id and a source are taken or left together; with
no words at all every target is 0. Everything is built from SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cuvee.llm.storage import Scratch
from cuvee.llm.text import let, word_count

GROUP = 128
MOST_COPIES = 3
WEIGHTS = (1, 2, 3)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most: int = MOST_COPIES) -> DataFrame:
    """One row per source: its number, size, documents and target words.

    Sources in code point order, null last, get ``weights`` in turn and share all words.
    A target stops at ``most`` times its source's size and the excess goes to the others
    by weight. With sources sorted by the level at which they stop, the common level is
    the largest of (words left) / (weight left), which two running sums give. The windows
    see one row for each source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                             F.count(F.lit(1)).alias("documents"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(by_name)
    weighted = per_source.withColumn("source_no", number).withColumn(
        "weight", F.element_at(F.lit(list(weights)), F.pmod(F.col("source_no") - 1,
                                                            F.lit(len(weights))).cast("int") + 1))
    stops = F.col("source_size") * most / F.col("weight")
    before = Window.orderBy("stop", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    onwards = Window.orderBy("stop", "source_no").rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = (F.sum("source_size").over(everything)
            - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
    return (weighted.withColumn("stop", stops)
            .withColumn("level", left / F.sum("weight").over(onwards))
            .withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(F.col("source_size") * float(most),
                                          F.col("weight") * F.col("level")))
            .select("source", "source_no", "source_size", "documents", "target"))


def _chance(*parts: Column) -> Column:
    """A repeatable number in [0, 1) from a hash of its arguments."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(2.0 ** 53)


def _meet(a: Column, b: Column) -> Column:
    """Move words between two open documents until one is whole: (settled, still open)."""
    up = F.least(a["size"] - a["words"], b["words"])
    down = F.least(a["words"], b["size"] - b["words"])

    def moved(d: Column, words: Column) -> Column:
        return F.struct(d["id"].alias("id"), d["size"].alias("size"), words.alias("words"))

    def pair(settled: Column, still: Column) -> Column:
        return F.struct(settled.alias("settled"), still.alias("still"))

    def settle(m: Column) -> Column:
        up, down = m["up"], m["down"]
        rises = _chance(a["id"], b["id"]) * (up + down) < down
        full_a, empty_a = moved(a, a["size"]), moved(a, F.lit(0.0))
        full_b, empty_b = moved(b, b["size"]), moved(b, F.lit(0.0))
        return (F.when(rises & (a["size"] - a["words"] <= b["words"]),
                       pair(full_a, moved(b, b["words"] - up)))
                .when(rises, pair(empty_b, moved(a, a["words"] + up)))
                .when(a["words"] <= b["size"] - b["words"],
                      pair(empty_a, moved(b, b["words"] + down)))
                .otherwise(pair(full_b, moved(a, a["words"] - down))))

    return let(F.struct(up.alias("up"), down.alias("down")), settle)


def _play(group: Column) -> Column:
    """All meetings of one group in turn: the settled documents and the one still open."""
    start = F.struct(F.filter(group, lambda _: F.lit(False)).alias("settled"),
                     F.get(group, F.lit(0)).alias("still"))

    def step(at: Column, entrant: Column) -> Column:
        return let(_meet(at["still"], entrant), lambda m: F.struct(
            F.concat(at["settled"], F.array(m["settled"])).alias("settled"),
            m["still"].alias("still")))

    return F.aggregate(F.slice(group, F.lit(2), F.size(group)), start, step)


def _finish(end: Column) -> Column:
    """Settle a source's last open document, and turn others over while that comes nearer.

    ``miss`` is what the source still lacks (or, below 0, has too much).
    """
    still = end["still"]
    largest_first = F.sort_array(F.transform(end["settled"], lambda d: F.struct(
        d["size"].alias("size"), d["id"].alias("id"), d["words"].alias("words"))), asc=False)

    def unit(d: Column, words: Column) -> Column:
        return F.struct(d["id"].alias("id"), d["size"].alias("size"), words.alias("words"))

    def step(at: Column, d: Column) -> Column:
        turned = at["miss"] + F.when(d["words"] > 0, d["size"]).otherwise(-d["size"])
        better = F.abs(turned) < F.abs(at["miss"])
        words = F.when(better, d["size"] - d["words"]).otherwise(d["words"])
        return F.struct(F.when(better, turned).otherwise(at["miss"]).alias("miss"),
                        F.concat(at["units"], F.array(unit(d, words))).alias("units"))

    def option(words: Column) -> Column:
        start = F.struct((still["words"] - words).alias("miss"), F.array(unit(still, words)).alias("units"))
        return F.aggregate(largest_first, start, step, lambda at: F.struct(
            F.abs(at["miss"]).alias("miss"), at["units"].alias("units")))

    return F.array_min(F.array(option(F.lit(0.0)), option(still["size"])))["units"]


def round_documents(units: DataFrame, largest: int) -> DataFrame:
    """Round every (source_no, id, size, words) to words = size or words = 0.

    ``documents`` is the number of units of the row's source; ``largest`` its maximum.
    """
    scratch = Scratch(units.sparkSession, "mixing")
    settled = []
    level = units.select("source_no", F.ceil(F.col("documents") / GROUP).alias("groups"),
                         F.struct("id", F.col("size").cast("double").alias("size"),
                                  F.col("words").cast("double").alias("words")).alias("unit"))
    groups, depth = largest, 0
    while True:
        groups = -(-groups // GROUP)
        place = F.pmod(F.xxhash64("unit.id", F.lit(depth)), F.col("groups"))
        played = (level.groupBy("source_no", "groups", place.alias("place"))
                  .agg(F.sort_array(F.collect_list("unit")).alias("group"))
                  .select("source_no", "groups", _play(F.col("group")).alias("end"))
                  .select("source_no", "groups", "end.still",
                          F.when(F.col("groups") > 1, F.col("end.settled"))
                          .otherwise(_finish(F.col("end"))).alias("settled")))
        played = scratch.keep(played, f"level{depth}")
        settled.append(played.select("source_no", F.explode("settled").alias("unit")))
        if groups <= 1:
            break
        level = played.where("groups > 1").select(
            "source_no", F.ceil(F.col("groups") / GROUP).alias("groups"),
            F.col("still").alias("unit"))
        depth += 1
    done = reduce(DataFrame.unionByName, settled)
    return done.select("source_no", "unit.id", (F.col("unit.words") > 0).alias("extra"))


def plan_mix(docs: DataFrame, text: str = "text", weights: tuple[int, ...] = WEIGHTS,
             most: int = MOST_COPIES) -> DataFrame:
    """doc_id, source, size, source_size, target and copies for every (doc_id, source)."""
    scratch = Scratch(docs.sparkSession, "mix-sizes")
    sizes = scratch.keep(
        docs.select("doc_id", "source", word_count(F.col(text)).alias("size"))
        .groupBy("doc_id", "source").agg(F.sum("size").alias("size")), "sizes")
    targets = scratch.keep(source_targets(sizes, weights, most).coalesce(1), "targets")
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    dealt = (sizes.join(targets.withColumnRenamed("source", "_source"),
                        F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
             .withColumn("whole", F.floor(share + 1e-9))
             .withColumn("part", F.greatest(share - F.col("whole"), F.lit(0.0))))
    open_units = dealt.where("size > 0 and part > 1e-9").select(
        "source_no", "documents", F.struct("doc_id", "source_no").alias("id"), "size",
        (F.col("part") * F.col("size")).alias("words"))
    largest = targets.agg(F.max("documents")).first()[0] or 0
    extra = round_documents(open_units, largest).where("extra").select(
        F.col("id.doc_id").alias("_doc"), F.col("source_no").alias("_no"), F.lit(1).alias("_one"))
    return (dealt.join(extra, F.col("doc_id").eqNullSafe(F.col("_doc"))
                       & (F.col("source_no") == F.col("_no")), "left")
            .select("doc_id", "source", "size", "source_size", "target",
                    F.when(F.col("size") > 0, F.col("whole") + F.coalesce("_one", F.lit(0)))
                    .otherwise(0).cast("int").alias("copies")))


def mix_documents(docs: DataFrame, text: str = "text", weights: tuple[int, ...] = WEIGHTS,
                  most: int = MOST_COPIES) -> DataFrame:
    """The mix itself: every document repeated as often as it is taken, columns unchanged."""
    plan = plan_mix(docs, text, weights, most).where("copies > 0").select(
        F.col("doc_id").alias("_doc"), F.col("source").alias("_source"), "copies")
    copies = F.sequence(F.lit(1), F.col("_copies"))
    return (docs.join(plan.withColumnRenamed("copies", "_copies"),
                      F.col("doc_id").eqNullSafe(F.col("_doc"))
                      & F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("_copy", F.explode(copies)).select(*docs.columns))
