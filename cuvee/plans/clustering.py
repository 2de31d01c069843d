"""Analyses of the repeatable (fixed-start) k-means clustering of the samples.

The starting centres come from the named sets of the ``start_centres`` table.
A fit runs five Lloyd updates and then assigns every usable row once more to the
final centres. Usable rows have the chosen measurements all present and not NaN;
repeated rows count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuvee import schema as S
from cuvee.functions.predicates import is_reading
from cuvee.functions.text import strip_space, utc_day
from cuvee.operators import evaluation
from cuvee.operators.curation import latest_per_key
from cuvee.operators.kmeans import (
    KMeansModel,
    fit_fixed_start,
    persisted,
    start_model,
    sweep_until_stable,
)
from cuvee.operators.scaling import fit_robust
from cuvee.plans import sql_blocks as Q
from cuvee.plans.common import RAW7_K2, fixed_start_fit, usable, written
from cuvee.session import new_run_dir
from cuvee.sources import tables

KEYS = ("sample_id", "loaded_at", S.GRADE)


def _clustered(spark: SparkSession, folder: str, samples: DataFrame | None = None,
               keep: tuple[str, ...] = KEYS) -> tuple[DataFrame, KMeansModel]:
    """Usable rows with their final fixed-start cluster (set raw7_k2)."""
    if samples is None:
        samples = tables.wine_samples(spark, folder)
    fit = fixed_start_fit(spark, folder, samples)
    rows = usable(samples).select(*keep, *S.SELECTED)
    return fit.model.assign(rows), fit.model


def threshold_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Do two clusters separate low grades from high ones?

    Counts grades below 6 and from 6 up, inside and outside cluster 0, of the
    fixed-start two-cluster result over the seven selected raw measurements.
    """
    clustered, _ = _clustered(spark, folder, keep=(S.GRADE,))
    return evaluation.threshold_counts(clustered)


def _curated(spark: SparkSession, folder: str, keep: tuple[str, ...]) -> DataFrame:
    """The selected measurements and ``keep`` of each sample's latest load.

    Other columns, long remarks among them, are left out before the shuffle.
    """
    needed = tables.wine_samples(spark, folder).select(
        *dict.fromkeys(("sample_id", "loaded_at", *keep, *S.SELECTED)))
    return written(latest_per_key(needed, "sample_id", "loaded_at"), "curated")


def curated_threshold_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Threshold counts over the curated table (latest load of each sample)."""
    curated = _curated(spark, folder, (S.GRADE,))
    clustered, _ = _clustered(spark, folder, curated, keep=(S.GRADE,))
    return evaluation.threshold_counts(clustered, with_total="samples")


def kmeans_fixed_start(spark: SparkSession, folder: str) -> DataFrame:
    """Final centres, sizes and cost of the fixed-start two-cluster k-means."""
    return fixed_start_fit(spark, folder, final_stats=True).summary(spark)


def kmeans_fixed_start_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster id and distance to its centre for every usable sample row."""
    samples = tables.wine_samples(spark, folder)
    fit = fixed_start_fit(spark, folder, samples)
    rows = usable(samples).select(*KEYS, *S.SELECTED)
    return fit.model.assign(rows, distance_col="distance").select(*KEYS, "cluster", "distance")


def kmeans_all_features_fixed_start(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed-start two-cluster k-means over all eleven raw measurements."""
    return fixed_start_fit(spark, folder, centre_set="raw11_k2", features=S.MEASUREMENTS,
                           final_stats=True).summary(spark)


def kmeans_scaled_fixed_start(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed-start k-means on measurements divided by their exact IQR."""
    fit, _, _ = _scaled_fit(spark, folder)
    return fit.summary(spark)


def _scaled_fit(spark: SparkSession, folder: str):
    samples = tables.wine_samples(spark, folder)
    rows = usable(samples)
    stats = fit_robust(rows.select(*S.SELECTED), S.SELECTED, exact=True)
    start = start_model(tables.start_centres(spark, folder), "scaled7_k2", S.SELECTED)
    with persisted(stats.apply(rows)) as points:
        fit = fit_fixed_start(points, start, 5)
    return fit, stats, rows


def kmeans_until_stable(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed-start k-means run until no row changes cluster (at most 20 updates)."""
    start = start_model(tables.start_centres(spark, folder), RAW7_K2, S.SELECTED)
    with persisted(usable(tables.wine_samples(spark, folder)).select(*S.SELECTED)) as points:
        fit = sweep_until_stable(points, [start], 20)[0]
    data = [(c, list(centre), fit.rows[c], fit.cost[c], fit.updates)
            for c, centre in enumerate(fit.model.centres)]
    return spark.createDataFrame(
        data, "cluster int, centre array<double>, rows bigint, cost double, updates int")


def elbow_k_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Cost of stable k-means for k = 2..7, to choose k by the elbow method.

    All six runs advance together, sharing one pass over the rows per iteration.
    """
    centres = tables.start_centres(spark, folder)
    ks = list(range(2, 8))
    starts = [start_model(centres, f"raw7_k{k}", S.SELECTED) for k in ks]
    with persisted(usable(tables.wine_samples(spark, folder)).select(*S.SELECTED)) as points:
        fits = sweep_until_stable(points, starts, 20)
    data = [(k, float(sum(f.cost)), f.updates, min(f.rows)) for k, f in zip(ks, fits)]
    return spark.createDataFrame(data, "k int, cost double, updates int, smallest bigint")


def cluster_feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Size, mean selected measurements and mean grade of each cluster."""
    clustered, _ = _clustered(spark, folder, keep=(S.GRADE,))
    g = F.col(S.GRADE)
    graded = F.when(is_reading(g), g.cast("double"))
    return (clustered.groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.array(*[F.avg(F.col(c).cast("double")) for c in S.SELECTED]).alias("means"),
                 F.count(graded).alias("graded_rows"),
                 F.avg(graded).alias("mean_quality")))


def grade_cluster_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per grade value and cluster."""
    clustered, _ = _clustered(spark, folder, keep=(S.GRADE,))
    return evaluation.grade_cluster_crosstab(clustered)


def grade_cluster_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-by-ten equal-width histogram of grade against cluster id."""
    clustered, _ = _clustered(spark, folder, keep=(S.GRADE,))
    graded = clustered.where(is_reading(S.GRADE))
    return evaluation.histogram_2d(graded, S.GRADE, "cluster", 10, "grade_bin", "cluster_bin")


def cluster_style_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Clustered rows with each cluster's display colour and label attached."""
    clustered, _ = _clustered(spark, folder, keep=("sample_id", "loaded_at"))
    styles = tables.cluster_styles(spark, folder).select("cluster", "colour", "label")
    joined = clustered.join(styles, "cluster", "left")
    return joined.select("sample_id", "loaded_at", "cluster", "colour", "label")


def silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Mean squared-Euclidean silhouette of the fixed-start two-cluster result."""
    fit = fixed_start_fit(spark, folder)
    points = usable(tables.wine_samples(spark, folder)).select(*S.SELECTED)
    score = evaluation.mean_silhouette(points, fit.model)
    return spark.createDataFrame([(score,)], "silhouette double")


def silhouette_per_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Size and mean silhouette of each non-empty cluster."""
    fit = fixed_start_fit(spark, folder)
    points = usable(tables.wine_samples(spark, folder)).select(*S.SELECTED)
    return (evaluation.silhouette_scores(points, fit.model)
            .groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("silhouette").alias("silhouette")))


def silhouette_scaled_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Silhouette of the scaled-space clustering, in scaled and in raw units."""
    fit, stats, rows = _scaled_fit(spark, folder)
    raw_names = [f"raw_{c}" for c in S.SELECTED]
    both = rows.select(*[F.col(c).alias(r) for c, r in zip(S.SELECTED, raw_names)],
                       *[x.alias(c) for x, c in zip(stats.scaled(), S.SELECTED)])
    with persisted(both) as points:
        scaled = evaluation.mean_silhouette(points, fit.model)
        raw = evaluation.mean_silhouette(points, fit.model, score_features=raw_names)
    return spark.createDataFrame([(scaled, raw)], "scaled_space double, raw_space double")


def score_incoming_samples(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Nearest cluster of each new sample under the fixed-start model.

    Repeated deliveries of a sample are identical, so one row per sample_id is
    kept; samples with a missing or NaN measurement get null cluster and distance.
    ``out`` (a new folder by default) keeps the model's centres and the scores.
    """
    out = out or new_run_dir(spark, "incoming_scores")
    model = fixed_start_fit(spark, folder).model
    model.to_table(spark).write.parquet(f"{out}/centres")
    scores = score_rows(model, tables.distinct_incoming(spark, folder, S.SELECTED))
    scores.write.parquet(f"{out}/scores")
    return spark.read.schema(scores.schema).parquet(f"{out}/scores")


def score_rows(model: KMeansModel, rows: DataFrame) -> DataFrame:
    """sample_id, cluster, distance; both null for rows with an unusable feature."""
    ok = F.lit(True)
    for c in model.features:
        ok = ok & is_reading(c)
    near = model.nearest()
    return rows.select(
        "sample_id",
        F.when(ok, near.getField("cluster")).alias("cluster"),
        F.when(ok, F.sqrt(near.getField("d2"))).alias("distance"))


# ---------------------------------------------------------------------------
# Reference SQL

_D = len(S.SELECTED)
_FIXED = Q.fixed_start_ctes(S.SELECTED, RAW7_K2, 2)

THRESHOLD_COUNTS_SQL = _FIXED + """
SELECT CAST(count_if(low AND cluster = 0) AS BIGINT) AS low_in,
       CAST(count_if(low AND cluster <> 0) AS BIGINT) AS low_out,
       CAST(count_if(high AND cluster = 0) AS BIGINT) AS high_in,
       CAST(count_if(high AND cluster <> 0) AS BIGINT) AS high_out
FROM (SELECT f.cluster,
             p.quality IS NOT NULL AND NOT isnan(p.quality) AND p.quality < 6 AS low,
             p.quality IS NOT NULL AND NOT isnan(p.quality) AND p.quality >= 6 AS high
      FROM fin f JOIN pts p USING (rid))
"""

KMEANS_FIXED_START_SQL = _FIXED + f""",
cl AS ({Q.clusters_values_sql(2, _D, "cw5")})
SELECT cl.cluster, cl.centre, CAST(count(f.rid) AS BIGINT) AS rows,
       coalesce(sum(f.d2), 0.0) AS cost
FROM cl LEFT JOIN fin f ON f.cluster = cl.cluster
GROUP BY cl.cluster, cl.centre
"""

KMEANS_FIXED_START_ASSIGN_SQL = _FIXED + """
SELECT p.sample_id, p.loaded_at, p.quality, f.cluster, sqrt(f.d2) AS distance
FROM fin f JOIN pts p USING (rid)
"""

GRADE_CLUSTER_CROSSTAB_SQL = _FIXED + """
SELECT p.quality, f.cluster, CAST(count(*) AS BIGINT) AS rows
FROM fin f JOIN pts p USING (rid)
GROUP BY p.quality, f.cluster
"""

CLUSTER_FEATURE_PROFILE_SQL = _FIXED + f"""
SELECT f.cluster, CAST(count(*) AS BIGINT) AS rows,
       [{", ".join(f"avg(p.x{i})" for i in range(_D))}] AS means,
       CAST(count_if(p.quality IS NOT NULL AND NOT isnan(p.quality)) AS BIGINT) AS graded_rows,
       avg(CASE WHEN p.quality IS NOT NULL AND NOT isnan(p.quality)
                THEN CAST(p.quality AS DOUBLE) END) AS mean_quality
FROM fin f JOIN pts p USING (rid)
GROUP BY f.cluster
"""

GRADE_CLUSTER_HISTOGRAM_SQL = _FIXED + """,
g AS (SELECT CAST(p.quality AS DOUBLE) AS q, CAST(f.cluster AS DOUBLE) AS c
      FROM fin f JOIN pts p USING (rid)
      WHERE p.quality IS NOT NULL AND NOT isnan(p.quality)),
b AS (SELECT CASE WHEN min(q) = max(q) THEN min(q) - 0.5 ELSE min(q) END AS q0,
             CASE WHEN min(q) = max(q) THEN max(q) + 0.5 ELSE max(q) END AS q1,
             CASE WHEN min(c) = max(c) THEN min(c) - 0.5 ELSE min(c) END AS c0,
             CASE WHEN min(c) = max(c) THEN max(c) + 0.5 ELSE max(c) END AS c1 FROM g)
SELECT CAST(least(floor(10 * (q - q0) / (q1 - q0)), 9) AS INTEGER) AS grade_bin,
       CAST(least(floor(10 * (c - c0) / (c1 - c0)), 9) AS INTEGER) AS cluster_bin,
       CAST(count(*) AS BIGINT) AS rows
FROM g, b
GROUP BY 1, 2
"""

CLUSTER_STYLE_LOOKUP_SQL = _FIXED + """
SELECT p.sample_id, p.loaded_at, f.cluster, s.colour, s.label
FROM fin f JOIN pts p USING (rid) LEFT JOIN cluster_styles s ON s.cluster = f.cluster
"""

CURATED_THRESHOLD_COUNTS_SQL = Q.fixed_start_ctes(
    S.SELECTED, RAW7_K2, 2, keep=("quality",),
    source="(SELECT * FROM wine_samples QUALIFY row_number() OVER "
           "(PARTITION BY sample_id ORDER BY loaded_at DESC) = 1)") + """
SELECT CAST(count_if(low AND cluster = 0) AS BIGINT) AS low_in,
       CAST(count_if(low AND cluster <> 0) AS BIGINT) AS low_out,
       CAST(count_if(high AND cluster = 0) AS BIGINT) AS high_in,
       CAST(count_if(high AND cluster <> 0) AS BIGINT) AS high_out,
       CAST(count(*) AS BIGINT) AS samples
FROM (SELECT f.cluster,
             p.quality IS NOT NULL AND NOT isnan(p.quality) AND p.quality < 6 AS low,
             p.quality IS NOT NULL AND NOT isnan(p.quality) AND p.quality >= 6 AS high
      FROM fin f JOIN pts p USING (rid))
"""

_ALL11 = Q.fixed_start_ctes(S.MEASUREMENTS, "raw11_k2", 2)
KMEANS_ALL_FEATURES_FIXED_START_SQL = _ALL11 + f""",
cl AS ({Q.clusters_values_sql(2, len(S.MEASUREMENTS), "cw5")})
SELECT cl.cluster, cl.centre, CAST(count(f.rid) AS BIGINT) AS rows,
       coalesce(sum(f.d2), 0.0) AS cost
FROM cl LEFT JOIN fin f ON f.cluster = cl.cluster
GROUP BY cl.cluster, cl.centre
"""

# Silhouette from per-cluster moments: the summed squared distance from x to the
# rows of a cluster with n rows, mean m and within sum of squares W is n|x-m|^2 + W.
SILHOUETTE_SQL = _FIXED + f""",
lab AS (SELECT p.*, f.cluster FROM pts p JOIN fin f USING (rid)),
mom AS (SELECT cluster, count(*) AS n,
               {", ".join(f"avg(x{i}) AS m{i}" for i in range(_D))} FROM lab GROUP BY cluster),
wss AS (SELECT l.cluster, sum({" + ".join(f"(l.x{i} - m.m{i}) * (l.x{i} - m.m{i})" for i in range(_D))}) AS w
        FROM lab l JOIN mom m USING (cluster) GROUP BY l.cluster),
tot AS (SELECT l.rid, l.cluster AS own, m.cluster AS other, m.n,
               m.n * ({" + ".join(f"(l.x{i} - m.m{i}) * (l.x{i} - m.m{i})" for i in range(_D))}) + w.w AS total
        FROM lab l JOIN mom m ON true JOIN wss w ON w.cluster = m.cluster),
ab AS (SELECT rid, own,
              max(CASE WHEN other = own AND n > 1 THEN total / (n - 1) END) AS a,
              min(CASE WHEN other <> own THEN total / n END) AS b,
              max(CASE WHEN other = own THEN n END) AS n_own
       FROM tot GROUP BY rid, own),
s AS (SELECT CASE WHEN n_own = 1 OR greatest(a, b) = 0 THEN 0.0
                  ELSE (b - a) / greatest(a, b) END AS s, own FROM ab)
SELECT avg(s) AS silhouette FROM s
"""

SILHOUETTE_PER_CLUSTER_SQL = SILHOUETTE_SQL.replace(
    "SELECT avg(s) AS silhouette FROM s",
    "SELECT own AS cluster, CAST(count(*) AS BIGINT) AS rows, avg(s) AS silhouette "
    "FROM s GROUP BY own")

SCORE_INCOMING_SAMPLES_SQL = Q.fixed_start_ctes(S.SELECTED, RAW7_K2, 2) + f""",
inc AS (SELECT DISTINCT ON (sample_id) sample_id,
               {", ".join(f"CAST({c} AS DOUBLE) AS x{i}" for i, c in enumerate(S.SELECTED))},
               {Q.usable_sql(S.SELECTED)} AS ok
        FROM incoming_samples),
dist AS (SELECT p.sample_id, p.ok,
                {", ".join(f"({' + '.join(f'(p.x{i} - w.c{c}_x{i}) * (p.x{i} - w.c{c}_x{i})' for i in range(_D))}) AS d{c}" for c in range(2))}
         FROM inc p, cw5 w),
near AS (SELECT sample_id, ok, d0, d1, {Q.nearest_case_sql(2)} AS cluster FROM dist)
SELECT sample_id,
       CASE WHEN ok THEN cluster END AS cluster,
       CASE WHEN ok THEN sqrt(CASE WHEN cluster = 0 THEN d0 ELSE d1 END) END AS distance
FROM near
"""


def _scaled_source() -> tuple[str, str]:
    from cuvee.plans.features import _RANGES

    cols = ", ".join(
        f"CASE WHEN (SELECT r FROM rng WHERE feature = '{f}') = 0 THEN 0.0 "
        f"ELSE CAST({f} AS DOUBLE) / (SELECT r FROM rng WHERE feature = '{f}') END AS {f}"
        for f in S.SELECTED)
    raw = ", ".join(f"CAST({f} AS DOUBLE) AS raw_{f}" for f in S.SELECTED)
    return _RANGES, (f"(SELECT sample_id, loaded_at, quality, {raw}, {cols} FROM wine_samples "
                     f"WHERE {Q.usable_sql(S.SELECTED)})")


_RNG, _SCALED_SRC = _scaled_source()
_SCALED = Q.fixed_start_ctes(S.SELECTED, "scaled7_k2", 2, source=_SCALED_SRC, pre=[_RNG])

KMEANS_SCALED_FIXED_START_SQL = _SCALED + f""",
cl AS ({Q.clusters_values_sql(2, _D, "cw5")})
SELECT cl.cluster, cl.centre, CAST(count(f.rid) AS BIGINT) AS rows,
       coalesce(sum(f.d2), 0.0) AS cost
FROM cl LEFT JOIN fin f ON f.cluster = cl.cluster
GROUP BY cl.cluster, cl.centre
"""


# ---------------------------------------------------------------------------
# Further checks of the clustering


def cluster_grade_purity(spark: SparkSession, folder: str) -> DataFrame:
    """How well each cluster matches one grade: modal grade, purity, entropy.

    Over usable rows with a grade, per fixed-start cluster: graded_rows, the most
    common grade (the lowest one on a tie), purity (its share of the cluster) and
    the entropy of the cluster's grade distribution in bits. Two aggregations,
    both partially aggregated, so a dominant grade or cluster costs nothing extra.
    """
    clustered, _ = _clustered(spark, folder, keep=(S.GRADE,))
    cells = (clustered.where(is_reading(S.GRADE))
             .groupBy("cluster", S.GRADE).agg(F.count(F.lit(1)).alias("n")))
    total = F.sum("n").over(Window.partitionBy("cluster"))
    shares = cells.withColumn("total", total).withColumn("p", F.col("n") / F.col("total"))
    best = F.max(F.struct(F.col("n"), (-F.col(S.GRADE)).alias("neg")))
    return (shares.groupBy("cluster")
            .agg(F.first("total").alias("graded_rows"),
                 (-best.getField("neg")).cast("float").alias("modal_grade"),
                 (best.getField("n") / F.first("total")).alias("purity"),
                 (-F.sum(F.col("p") * F.log2("p"))).alias("entropy")))


def incoming_cluster_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Do new samples fall into the clusters as the graded ones do?

    Shares of each fixed-start cluster among usable graded rows and among distinct
    usable incoming samples, and the shift between them.
    """
    samples = tables.wine_samples(spark, folder)
    model = fixed_start_fit(spark, folder, samples).model
    graded = model.assign(usable(samples).select(*S.SELECTED))
    incoming = model.assign(usable(tables.distinct_incoming(spark, folder, S.SELECTED))
                            .select(*S.SELECTED))

    def shares(df: DataFrame) -> list[float]:
        # one count per cluster id: at most k rows reach the driver
        counts = {r["cluster"]: int(r["n"]) for r in
                  df.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).collect()}
        total = sum(counts.values())
        return [counts.get(c, 0) / total if total else 0.0 for c in range(model.k)]

    graded_share, incoming_share = shares(graded), shares(incoming)
    rows = [(c, graded_share[c], incoming_share[c], incoming_share[c] - graded_share[c])
            for c in range(model.k)]
    return spark.createDataFrame(
        rows, "cluster int, graded_share double, incoming_share double, shift double")


CLUSTER_GRADE_PURITY_SQL = _FIXED + """,
cells AS (SELECT f.cluster, p.quality, count(*) AS n FROM fin f JOIN pts p USING (rid)
          WHERE p.quality IS NOT NULL AND NOT isnan(p.quality) GROUP BY 1, 2),
tot AS (SELECT cluster, sum(n) AS total FROM cells GROUP BY cluster),
modal AS (SELECT cluster, quality AS modal_grade, n FROM cells
          QUALIFY row_number() OVER (PARTITION BY cluster ORDER BY n DESC, quality) = 1)
SELECT c.cluster, CAST(t.total AS BIGINT) AS graded_rows, m.modal_grade,
       m.n / t.total AS purity, -sum((c.n / t.total) * log2(c.n / t.total)) AS entropy
FROM cells c JOIN tot t USING (cluster) JOIN modal m USING (cluster)
GROUP BY c.cluster, t.total, m.modal_grade, m.n
"""

INCOMING_CLUSTER_SHIFT_SQL = _FIXED + f""",
inc AS (SELECT DISTINCT ON (sample_id) sample_id,
               {", ".join(f"CAST({c} AS DOUBLE) AS x{i}" for i, c in enumerate(S.SELECTED))}
        FROM incoming_samples WHERE {Q.usable_sql(S.SELECTED)}),
dist AS (SELECT {", ".join(f"({' + '.join(f'(p.x{i} - w.c{c}_x{i}) * (p.x{i} - w.c{c}_x{i})' for i in range(_D))}) AS d{c}" for c in range(2))}
         FROM inc p, cw5 w),
ic AS (SELECT {Q.nearest_case_sql(2)} AS cluster FROM dist),
gs AS (SELECT cluster, count(*) / sum(count(*)) OVER () AS graded_share FROM fin GROUP BY cluster),
iss AS (SELECT cluster, count(*) / sum(count(*)) OVER () AS incoming_share FROM ic GROUP BY cluster),
cl AS (SELECT 0 AS cluster UNION ALL SELECT 1)
SELECT cl.cluster, coalesce(gs.graded_share, 0.0) AS graded_share,
       coalesce(iss.incoming_share, 0.0) AS incoming_share,
       coalesce(iss.incoming_share, 0.0) - coalesce(gs.graded_share, 0.0) AS shift
FROM cl LEFT JOIN gs USING (cluster) LEFT JOIN iss USING (cluster)
"""


def cluster_grade_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Chance-corrected agreement of the clusters with the two-way grade band.

    Adjusted Rand index between the fixed-start cluster and the band (grade <= 5
    or above) over usable rows with a grade: 1 for identical partitions, about 0
    for independent ones. Computed from the cluster-by-band contingency table,
    which has at most k x 2 cells.
    """
    from cuvee.functions.banding import grade_band

    clustered, _ = _clustered(spark, folder, keep=(S.GRADE,))
    cells = (clustered.where(is_reading(S.GRADE))
             .groupBy("cluster", grade_band(S.GRADE, 2).alias("band"))
             .agg(F.count(F.lit(1)).alias("n")))
    counts = [(r["cluster"], r["band"], int(r["n"])) for r in cells.collect()]
    return spark.createDataFrame([adjusted_rand(counts)], "rows bigint, ari double")


def adjusted_rand(cells: list[tuple[int, int, int]]) -> tuple[int, float | None]:
    """(rows, adjusted Rand index) from contingency cells (a, b, count)."""
    def pairs(x: int) -> float:
        return x * (x - 1) / 2

    n = sum(c for _, _, c in cells)
    rows_a: dict[int, int] = {}
    rows_b: dict[int, int] = {}
    for a, b, c in cells:
        rows_a[a] = rows_a.get(a, 0) + c
        rows_b[b] = rows_b.get(b, 0) + c
    index = sum(pairs(c) for _, _, c in cells)
    sa, sb = sum(map(pairs, rows_a.values())), sum(map(pairs, rows_b.values()))
    if n < 2:
        return n, None
    expected = sa * sb / pairs(n)
    top = (sa + sb) / 2
    return n, (1.0 if top == expected else (index - expected) / (top - expected))


CLUSTER_GRADE_AGREEMENT_SQL = _FIXED + """,
cells AS (SELECT f.cluster, CASE WHEN p.quality <= 5 THEN 0 ELSE 1 END AS band, count(*) AS n
          FROM fin f JOIN pts p USING (rid)
          WHERE p.quality IS NOT NULL AND NOT isnan(p.quality) GROUP BY 1, 2),
s AS (SELECT sum(n) AS total, sum(n * (n - 1) / 2) AS idx FROM cells),
ra AS (SELECT sum(a * (a - 1) / 2) AS sa FROM (SELECT sum(n) AS a FROM cells GROUP BY cluster)),
rb AS (SELECT sum(b * (b - 1) / 2) AS sb FROM (SELECT sum(n) AS b FROM cells GROUP BY band))
SELECT CAST(total AS BIGINT) AS rows,
       (idx - sa * sb / (total * (total - 1) / 2))
       / ((sa + sb) / 2 - sa * sb / (total * (total - 1) / 2)) AS ari
FROM s, ra, rb
"""


def winery_cluster_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per winery and measurement month (UTC), how its samples fall into the clusters.

    Over the curated table (latest load of each sample) with usable readings and
    the fixed-start clusters: winery_code (trimmed, upper case), month (first day),
    cluster, samples and share (of the winery's samples that month). The counts
    are one partially aggregated group-by, so a winery holding a large share of
    the rows is collapsed inside every task; the shares are taken over the small
    aggregated table.
    """
    curated = _curated(spark, folder, ("winery_code", "measured_at"))
    clustered, _ = _clustered(spark, folder, curated, keep=("winery_code", "measured_at"))
    return monthly_shares(clustered)


def monthly_shares(clustered: DataFrame) -> DataFrame:
    """Samples of each winery, measurement month and cluster, and their share of the month."""
    counts = (clustered.groupBy(F.upper(strip_space(F.col("winery_code"))).alias("winery_code"),
                                F.trunc(utc_day("measured_at"), "month").alias("month"),
                                "cluster")
              .agg(F.count(F.lit(1)).alias("samples")))
    total = F.sum("samples").over(Window.partitionBy("winery_code", "month"))
    return counts.withColumn("share", F.col("samples") / total)


WINERY_CLUSTER_SHARE_BY_MONTH_SQL = Q.fixed_start_ctes(
    S.SELECTED, RAW7_K2, 2, keep=("winery_code", "measured_at"),
    source="(SELECT * FROM wine_samples QUALIFY row_number() OVER "
           "(PARTITION BY sample_id ORDER BY loaded_at DESC) = 1)") + """,
cnt AS (SELECT upper(regexp_replace(p.winery_code, '^\\s+|\\s+$', '', 'g')) AS winery_code,
               CAST(date_trunc('month', timezone('UTC', p.measured_at)) AS DATE) AS month,
               f.cluster, count(*) AS samples
        FROM fin f JOIN pts p USING (rid) GROUP BY 1, 2, 3)
SELECT winery_code, month, cluster, CAST(samples AS BIGINT) AS samples,
       samples / sum(samples) OVER (PARTITION BY winery_code, month) AS share
FROM cnt
"""
