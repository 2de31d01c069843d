"""A cluster model of each winery, kept current month by month beside a common one.

A centre is the mean of all rows it was ever given, so a winery's model is its centres and
their row counts. Each month's loads meet these models in one pass, which also assigns every
row to the common model's centres and adds up both by winery. The result is written as the
month's snapshot: a row for each winery so far. It holds all that the next month needs, and the
common model is the sum of all snapshots, so earlier loads are never read again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee import schema as S
from cuvee.functions.text import strip_space, utc_day
from cuvee.functions.vectors import widened
from cuvee.operators.kmeans import Centres, KMeansModel, start_model
from cuvee.plans.common import RAW7_K2, usable
from cuvee.plans.refresh import month_start, next_month
from cuvee.session import new_run_dir
from cuvee.sources import store, tables


def _names(k: int, d: int, *letters: str) -> list[str]:
    """Count and coordinate columns of every cluster, for each letter."""
    return [n for a in letters for c in range(k) for n in (f"{a}{c}", *[f"{a}{c}_{i}" for i in range(d)])]


def _schema(k: int, d: int) -> str:
    """``t``: rows so far and centre; ``n``: rows and sums of the month; ``g``: the same by common centres."""
    return "winery_code string, month date, " + ", ".join(f"{n} double" for n in _names(k, d, "t", "n", "g"))


def _sums(letter: str, cluster: Column, k: int, d: int) -> list[Column]:
    return [col for c in range(k) for col in (
        F.count_if(cluster == c).cast("double").alias(f"{letter}{c}"),
        *[F.sum(F.when(cluster == c, F.col(f"x{i}")).otherwise(0.0)).alias(f"{letter}{c}_{i}") for i in range(d)])]


def common_centres(total: Sequence[float], start: KMeansModel) -> Centres:
    """The common model from its counts and sums; a centre never given a row stays."""
    width = len(start.features) + 1
    parts = [total[c * width:(c + 1) * width] for c in range(start.k)]
    return tuple(tuple(s / p[0] for s in p[1:]) if p[0] else tuple(old) for p, old in zip(parts, start.centres))


def _month_rule(start: KMeansModel) -> Callable[[DataFrame, DataFrame, Centres], DataFrame]:
    """A function (loads, known models, common centres) -> every winery's model after the month.

    Its columns are built once, and the common centres are joined as one row of data, so that
    Spark compiles the same code once for all months.
    """
    k, d = start.k, len(start.features)
    xs = [F.col(f"x{i}") for i in range(d)]

    def cluster(name: str, at: Callable[[int, int], Column]) -> Column:
        near = [F.struct(sum(((x - at(c, i)) * (x - at(c, i)) for i, x in enumerate(xs)), F.lit(0.0)).alias("d2"),
                         F.lit(c).alias("cluster")) for c in range(k)]
        return (F.least(*near) if k > 1 else near[0])["cluster"].alias(name)

    def moved(c: int, i: int) -> Column:
        before, new = F.coalesce(f"t{c}", F.lit(0.0)), F.coalesce(f"n{c}", F.lit(0.0))
        old = F.coalesce(f"t{c}_{i}", F.lit(start.centres[c][i]))
        return F.when(new > 0, (old * before + F.col(f"n{c}_{i}")) / (before + new)).otherwise(old)

    placed = ["winery_code", *xs, cluster("own", lambda c, i: F.coalesce(f"t{c}_{i}", F.lit(start.centres[c][i]))),
              cluster("shared", lambda c, i: F.col(f"p{c}_{i}"))]
    sums = [*_sums("n", F.col("own"), k, d), *_sums("g", F.col("shared"), k, d)]
    after = [F.coalesce("winery_code", "_winery").alias("winery_code"),
             *[col for c in range(k) for col in (
                 (F.coalesce(f"t{c}", F.lit(0.0)) + F.coalesce(f"n{c}", F.lit(0.0))).alias(f"t{c}"),
                 *[moved(c, i).alias(f"t{c}_{i}") for i in range(d)])],
             *[F.coalesce(n, F.lit(0.0)).alias(n) for n in _names(k, d, "n", "g")]]
    same = F.col("winery_code").eqNullSafe(F.col("_winery"))
    point = "all int not null, " + ", ".join(f"p{c}_{i} double not null" for c in range(k) for i in range(d))

    def step(loads: DataFrame, known: DataFrame, common: Centres) -> DataFrame:
        # The models grow with the number of wineries, so they are not broadcast.
        models = known.select(F.col("winery_code").alias("_winery"), *_names(k, d, "t")).hint("merge")
        row = loads.sparkSession.createDataFrame([(0, *[v for centre in common for v in centre])], point)
        joined = (loads.withColumn("all", F.explode(F.array(F.lit(0)))).join(F.broadcast(row), "all")
                  .join(models, same, "left"))
        month = joined.select(*placed).groupBy("winery_code").agg(*sums)
        return models.join(month, same, "full").select(*after)

    return step


def refresh_wineries(samples: DataFrame, start: KMeansModel, kept: str) -> DataFrame:
    """Add every month after the last kept one to folder ``kept``; returns all months' models.

    One row for each winery, month with loads of it, and cluster. ``drift`` is how far the
    centre lies from the common model's. Call it once a month's loads are complete.
    """
    spark, k, d = samples.sparkSession, start.k, len(start.features)
    schema, shared = _schema(k, d), _names(k, d, "g")
    rows = usable(samples, start.features).where("loaded_at IS NOT NULL")
    total, commons, last = [0.0] * len(shared), [], store.latest_snapshot(spark, kept)
    known = spark.createDataFrame([], schema)
    if last is not None:
        known = spark.read.schema(schema).parquet(store.snapshot_path(kept, last))
        past = (spark.read.schema(schema).parquet(f"{kept}/{store.SNAPSHOT_PREFIX}*").groupBy("month")
                .agg(*[F.sum(n).alias(n) for n in shared]).orderBy("month").collect())
        for r in past:
            total = [a + b for a, b in zip(total, r[1:])]
            commons.append((r["month"], common_centres(total, start)))
        rows = rows.where(F.col("loaded_at") >= month_start(next_month(commons[-1][0])))
    split = new_run_dir(spark, "winery_loads")
    (rows.select(F.upper(strip_space("winery_code")).alias("winery_code"),
                 *[x.alias(f"x{i}") for i, x in enumerate(widened(start.features))],
                 F.trunc(utc_day("loaded_at"), "month").alias("month"))
     .hint("rebalance", "month").write.partitionBy("month").parquet(split))
    columns = "winery_code string, " + ", ".join(f"x{i} double" for i in range(d))
    months = spark.read.schema(f"{columns}, month date").parquet(split).select("month").distinct().collect()
    step = _month_rule(start)
    for month in sorted(r["month"] for r in months):
        loads = spark.read.schema(columns).parquet(f"{split}/month={month}")
        path = store.snapshot_path(kept, month.year * 100 + month.month)
        after = step(loads, known, common_centres(total, start))
        (after.withColumn("month", F.lit(month)).select(*known.columns).coalesce(8)
         .write.mode("overwrite").parquet(path))
        known = spark.read.schema(schema).parquet(path)
        total = [a + b for a, b in zip(total, known.agg(*[F.sum(n) for n in shared]).first())]
        commons.append((month, common_centres(total, start)))
    if not commons:
        return spark.createDataFrame([], "winery_code string, month date, cluster int, centre array<double>, "
                                         "rows bigint, total_rows bigint, drift double")
    common = spark.createDataFrame([(m, c, list(v)) for m, centres in commons for c, v in enumerate(centres)],
                                   "month date, cluster int, common array<double>")
    every = spark.read.schema(schema).parquet(f"{kept}/{store.SNAPSHOT_PREFIX}*")
    each = F.inline(F.array(*[F.struct(
        F.lit(c).alias("cluster"), F.array(*[f"t{c}_{i}" for i in range(d)]).alias("centre"),
        F.col(f"n{c}").cast("long").alias("rows"), F.col(f"t{c}").cast("long").alias("total_rows"))
        for c in range(k)]))
    away = F.aggregate(F.zip_with("centre", "common", lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                       lambda a, b: a + b)
    return (every.where(" + ".join(f"n{c}" for c in range(k)) + " > 0").select("winery_code", "month", each)
            .join(F.broadcast(common), ["month", "cluster"])        # k rows for each month
            .select("winery_code", "month", "cluster", "centre", "rows", "total_rows",
                    F.when(F.col("total_rows") > 0, F.sqrt(away)).alias("drift")))


def winery_model_refresh(spark: SparkSession, folder: str, kept: str | None = None) -> DataFrame:
    """Each winery's monthly centres, and how far they lie from those of all wineries together."""
    start = start_model(tables.start_centres(spark, folder), RAW7_K2, S.SELECTED)
    return refresh_wineries(tables.wine_samples(spark, folder), start, kept or new_run_dir(spark, "winery_models"))
