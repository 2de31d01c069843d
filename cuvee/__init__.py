"""cuvee: cluster and profile wine-laboratory measurements with Spark.

The package turns graded lab measurements into features, clusters them with
k-means, projects them onto principal components and checks the clusters
against the sensory grade. Every operator takes and returns Spark DataFrames,
so the row-level work stays on the executors; only model-sized state (a few
centres, a d x d covariance matrix, quantile brackets) reaches the driver.

Layout:

* ``sources``   -- reading the sample tables and the raw ``;``-delimited exports
* ``functions`` -- Column-level helpers (validity, grade bands, vector maths)
* ``operators`` -- DataFrame operators (quantiles, scaling, k-means, PCA, ...)
* ``plans``     -- the named analyses, each a function of (spark, folder)
* ``streaming`` -- the same work kept current from streamed input
"""

__all__ = ["schema", "session"]
