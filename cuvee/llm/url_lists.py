"""URL filters whose lists change over time.

List entries are dated events: on a day an entry (a host, a domain or the start of a path)
is put on a list to block or to allow, or taken off again. Events become validity
intervals, and every capture is judged by the entries that were active when it was
fetched. An entry covers its host with all hosts below it, and every path that goes on from
its own. The most specific active entry decides, that with the longest host and among these
that with the longest path, so an allowed path can lie in a blocked domain; if an entry is on
several lists, block wins. Hosts ignore case, paths don't.

Defined cases: captures with a null or unreadable URL or no fetch time match nothing and
are not blocked; repeated events change nothing; of several events for the same entry of
a list at the same time the strongest counts (block, then allow, then removal); events
with a null in list, entry, action or time are ignored. Every capture is returned once
with all its columns; a repeated capture row stays repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ACTIONS = ("remove", "allow", "block")      # weakest first


def url_host(url: Column) -> Column:
    """Lower-case host of an http(s) URL, without user, port or final dot; '' if none."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")),
                             r"^(?i:https?)://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.rtrim(F.lower(found), F.lit("."))


def _filled(path: Column) -> Column:
    """The parts of a path that aren't empty."""
    return F.filter(F.split(path, "/"), lambda p: p != "")


def url_parts(url: Column) -> Column:
    """Host and path parts of a URL; null if it has no host."""
    path = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^:]+://[^/?#]+/([^?#]*)", 1)
    host = url_host(url)
    return F.when(host != "", F.concat(F.array(host), _filled(path)))


def entry_parts(entry: Column) -> Column:
    """Host and path parts of a list entry, written as those of a URL are.

    An http(s) scheme, a port and whatever follows the path make no difference.
    """
    place = F.regexp_replace(F.regexp_replace(entry, r"^\s*(?i:https?)://", ""), r"[?#].*$|\s+$", "")
    host = F.regexp_replace(F.lower(F.substring_index(place, "/", 1)), r"\.?(:\d*)?$", "")
    return F.concat(F.array(host), _filled(F.regexp_extract(place, r"(?s)^[^/]*/(.*)$", 1)))


def covering_entries(place: Column) -> Column:
    """Every list entry that would cover a host and path, as (entry, labels, parts).

    For ``b.org/x/y`` these are org, org/x, org/x/y, b.org, b.org/x and b.org/x/y.
    """
    parts = F.split(place, "/")
    labels = F.split(parts[0], r"\.")
    return F.flatten(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda j: F.struct(
            F.concat_ws("/", F.array_join(F.slice(labels, -i, i), "."),
                        F.slice(parts, F.lit(2), j - 1)).alias("entry"),
            i.alias("labels"), j.alias("parts")))))


def validity_intervals(events: DataFrame) -> DataFrame:
    """(list, entry, strength, valid_from, valid_to) while an entry is on a list.

    ``valid_to`` is exclusive, and null for entries that are still active.
    """
    strength = F.array_position(F.lit(list(ACTIONS)), F.lower("action")).cast("int")
    dated = (events.select("list", F.array_join(entry_parts(F.col("entry")), "/").alias("entry"),
                           strength.alias("strength"), "at")
             .where("list is not null and entry is not null and strength > 0 and at is not null")
             .groupBy("list", "entry", "at").agg(F.max("strength").alias("strength")))
    order = Window.partitionBy("list", "entry").orderBy("at")
    return (dated.withColumn("valid_to", F.lead("at").over(order))
            .where("strength > 1").withColumnRenamed("at", "valid_from"))


def judge_captures(captures: DataFrame, events: DataFrame, url: str = "url",
                   fetched: str = "fetched_at") -> DataFrame:
    """Captures with ``blocked`` and the list, entry and date that decided.

    Captures are first reduced to distinct cases (the host, as much of the path as any list
    entry has, and the fetch time), so a busy page is looked up once for each moment. The
    joins are plain equi-joins that adaptive execution splits where a key is common.
    Columns named ``blocked`` or ``decided_by`` are replaced.
    """
    spans = validity_intervals(events).withColumnRenamed("entry", "_entry")
    deepest = spans.agg(F.coalesce(F.max(F.size(F.split("_entry", "/"))), F.lit(1)).alias("_deepest"))
    keyed = (captures.crossJoin(F.broadcast(deepest))
             .withColumn("_case", F.array_join(
                 F.slice(url_parts(F.col(url)), F.lit(1), F.col("_deepest")), "/"))
             .withColumn("_at", F.col(fetched)).drop("_deepest"))
    cases = (keyed.where("_case is not null and _at is not null").select("_case", "_at").distinct()
             .select("_case", "_at", F.inline(covering_entries(F.col("_case")))))
    active = cases.join(spans, (F.col("entry") == F.col("_entry"))
                        & (F.col("_at") >= F.col("valid_from"))
                        & (F.col("valid_to").isNull() | (F.col("_at") < F.col("valid_to"))))
    rank = F.struct("labels", "parts", "strength", "list", "entry", "valid_from")
    decided = active.groupBy("_case", "_at").agg(F.max(rank).alias("_by"))
    return (keyed.join(decided, ["_case", "_at"], "left")
            .withColumn("blocked", F.coalesce(F.col("_by.strength") == len(ACTIONS), F.lit(False)))
            .withColumn("decided_by", F.when(F.col("_by").isNotNull(), F.struct(
                F.col("_by.list").alias("list"), F.col("_by.entry").alias("entry"),
                F.col("_by.valid_from").alias("valid_from"))))
            .drop("_case", "_at", "_by"))
