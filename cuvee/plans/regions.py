"""Groups of wines that round clusters don't describe: overlapping, long or bent ones, and outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee import schema as S
from cuvee.operators.density import find_regions
from cuvee.operators.kmeans import persisted, start_model
from cuvee.operators.mixture import fit_mixture
from cuvee.operators.pca import fit_pca
from cuvee.operators.scaling import fit_robust
from cuvee.operators.tree import fit_tree
from cuvee.plans.certainty import latest_samples
from cuvee.plans.common import RAW7_K2, usable
from cuvee.session import new_run_dir
from cuvee.sources import tables

FAR_OFF = 3.0           # interquartile ranges from the median beyond which readings weigh no more


def soft_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """How far each sample belongs to each of two clusters that may overlap.

    Clusters have their own shapes and sizes. Their shares, means and covariances are kept as a
    table, to place later samples.
    """
    samples = usable(latest_samples(spark, folder, S.SELECTED)).select("sample_id", *S.SELECTED)
    start = start_model(tables.start_centres(spark, folder), RAW7_K2, S.SELECTED)
    with persisted(samples.select(*S.SELECTED)) as points:
        model = fit_mixture(points, start)
    model.to_table(spark).write.parquet(new_run_dir(spark, "soft_clusters"))
    return model.assign(samples).select("sample_id", "cluster", "memberships")


def even_readings(rows: DataFrame) -> tuple[list[Column], list[Column]]:
    """Each reading's distance from the median in interquartile ranges; the same up to ``FAR_OFF``."""
    stats = fit_robust(rows, S.SELECTED)
    even = [x - F.lit(m) for x, m in zip(stats.scaled(), stats.scaled_point(stats.median))]
    return even, [F.greatest(F.least(x, F.lit(FAR_OFF)), F.lit(-FAR_OFF)).alias(f)
                  for x, f in zip(even, S.SELECTED)]


def component_places(rows: DataFrame, axes: int = 3) -> list[Column]:
    """Coordinates of samples on their main components, each in its own interquartile range.

    Readings far off the median count as ``FAR_OFF`` when the components are fitted, so a few of
    them can't turn the axes.
    """
    even, near = even_readings(rows)
    scores = fit_pca(rows.select(*near), S.SELECTED, axes).scores(xs=even)
    names = [f"pc{i + 1}" for i in range(axes)]
    return fit_robust(rows.select(*scores), names).scaled(scores)


def dense_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Regions where many samples are alike, whatever their shape, and the samples outside them.

    ``cluster`` is null for outliers; ``core`` tells whether a sample lies in a region's dense
    part or at its edge. The regions are kept as a table.
    """
    samples = usable(latest_samples(spark, folder, S.SELECTED)).select("sample_id", *S.SELECTED)
    with persisted(samples) as rows:
        places = component_places(rows)
        regions = find_regions(rows, places, width=0.25, share=0.0005)
    regions.to_table(spark).write.parquet(new_run_dir(spark, "dense_regions"))
    return regions.assign(samples, places).select("sample_id", "cluster", "core")


def cluster_tree(spark: SparkSession, folder: str) -> DataFrame:
    """How two clusters of samples split into three, and so on up to seven.

    ``parent`` is the cluster that a cluster was part of before the last split, ``cost`` its
    squared distances in interquartile ranges, and ``means`` its mean readings in those ranges
    from the median. Readings far off count as ``FAR_OFF`` ranges.
    """
    samples = usable(latest_samples(spark, folder, S.SELECTED))
    _, near = even_readings(samples)
    with persisted(samples.select(*near)) as rows:
        tree = fit_tree(rows, S.SELECTED)
    table = []
    for k in range(2, min(7, tree.leaves) + 1):
        now, before = tree.groups(k), tree.groups(k - 1)
        for cluster, summary in enumerate(tree.summaries(k)):
            parent = before[now.index(cluster)]
            table.append((k, cluster, parent, summary.rows, summary.cost, summary.mean.tolist()))
    return spark.createDataFrame(
        table, "clusters int, cluster int, parent int, rows bigint, cost double, means array<double>")
