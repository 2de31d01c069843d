"""Fixed-start k-means run separately within every group of rows.

The number of groups grows with the data, so the centres stay distributed: a
table with one row per group and one column per centre coordinate
(``c{cluster}_{i}``). Each update joins the rows to that table, computes every
row's squared distance to its group's k centres with plain column arithmetic
(compiled, no per-row lambdas), picks the nearest (ties to the lower id) and
aggregates per group with fixed-width sums. Partial aggregation makes the sums
skew-proof: a group holding a third of all rows is reduced inside every task
before anything is shuffled.

The centre table is broadcast only when its row count is under a limit. Beyond
it the join is a shuffle join on (group, salt): every row gets one of ``salts``
salt values and the centre table is replicated once per salt, so a hot group is
spread over many tasks. Each update's small centre table is computed once into
the cache and checkpointed from there to the shared folder, so the next update
plans against a short lineage instead of every previous update.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.functions.vectors import widened
from cuvee.operators.kmeans import KMeansModel, persisted
from cuvee.session import checkpoint_root

BROADCAST_GROUP_LIMIT = 500_000
SALTS = 32


def _c(j: int, i: int) -> str:
    return f"c{j}_{i}"


def _assigned(points: DataFrame, centres: DataFrame, group: str, k: int, d: int,
              n_groups: int, broadcast_limit: int, salts: int) -> DataFrame:
    """Rows with ``cluster`` (0-based) and ``d2`` under their group's centres."""
    if n_groups <= broadcast_limit:
        joined = points.join(F.broadcast(centres), group)
    else:
        xs = [F.col(f"x{i}") for i in range(d)]
        salted = points.withColumn("_salt", F.pmod(F.xxhash64(*xs), F.lit(salts)))
        spread = centres.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        joined = salted.join(spread, [group, "_salt"]).drop("_salt")
    dist = []
    for j in range(k):
        terms = [(F.col(f"x{i}") - F.col(_c(j, i))) * (F.col(f"x{i}") - F.col(_c(j, i)))
                 for i in range(d)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        dist.append(total.alias(f"_d{j}"))
    with_d = joined.select(group, *[f"x{i}" for i in range(d)], *dist)
    ds = [F.col(f"_d{j}") for j in range(k)]
    best = ds[0] if k == 1 else F.least(*ds)
    cluster = None
    for j, dj in enumerate(ds):
        cluster = F.when(dj == best, j) if cluster is None else cluster.when(dj == best, j)
    return with_d.select(group, *[f"x{i}" for i in range(d)],
                         cluster.alias("cluster"), best.alias("d2"))


def fit_fixed_start_by_group(df: DataFrame, group: Column | str, start: KMeansModel,
                             updates: int = 5, group_name: str = "grp",
                             broadcast_limit: int = BROADCAST_GROUP_LIMIT,
                             salts: int = SALTS) -> DataFrame:
    """Per group: ``updates`` Lloyd updates from ``start``, then a final assignment.

    ``df`` holds usable rows (features all numbers); rows whose group is null are
    left out. Returns one row per group and cluster, empty clusters included:
    ``group_name``, cluster, centre (after the updates), rows and cost of the final
    assignment.
    """
    checkpoint_root(df.sparkSession)
    g = F.col(group) if isinstance(group, str) else group
    k, d = start.k, len(start.features)
    points_df = (df.select(g.alias(group_name),
                           *[x.alias(f"x{i}") for i, x in enumerate(widened(start.features))])
                 .where(F.col(group_name).isNotNull()))
    with persisted(points_df) as points:
        groups = points.select(group_name).distinct()
        n_groups = groups.count()
        init = [F.lit(float(start.centres[j][i])).alias(_c(j, i))
                for j in range(k) for i in range(d)]
        centres = _cut(groups.select(group_name, *init))
        for _ in range(updates):
            assigned = _assigned(points, centres, group_name, k, d, n_groups,
                                 broadcast_limit, salts)
            sums = []
            for j in range(k):
                hit = F.col("cluster") == j
                sums.append(F.count_if(hit).alias(f"n{j}"))
                sums += [F.sum(F.when(hit, F.col(f"x{i}"))).alias(f"s{j}_{i}") for i in range(d)]
            stats = assigned.groupBy(group_name).agg(*sums)
            moved = centres.join(stats, group_name, "left").select(
                group_name,
                *[F.when(F.col(f"n{j}") > 0, F.col(f"s{j}_{i}") / F.col(f"n{j}"))
                  .otherwise(F.col(_c(j, i))).alias(_c(j, i))
                  for j in range(k) for i in range(d)])
            centres = _cut(moved)
        final = (_assigned(points, centres, group_name, k, d, n_groups, broadcast_limit, salts)
                 .groupBy(group_name, "cluster")
                 .agg(F.count(F.lit(1)).alias("rows"), F.sum("d2").alias("cost")))
        every = centres.select(group_name, F.inline(F.array(*[
            F.struct(F.lit(j).alias("cluster"),
                     F.array(*[F.col(_c(j, i)) for i in range(d)]).alias("centre"))
            for j in range(k)])))
        result = (every.join(final, [group_name, "cluster"], "left")
                  .select(group_name, F.col("cluster").cast("int"), "centre",
                          F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                          F.coalesce("cost", F.lit(0.0)).alias("cost")))
        return _cut(result)


def _cut(df: DataFrame) -> DataFrame:
    """A small table computed once and checkpointed, with its lineage cut."""
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    cached.count()
    out = cached.checkpoint()
    cached.unpersist()
    return out
