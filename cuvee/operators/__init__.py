"""DataFrame operators: quantiles, scaling, k-means (fixed start, grouped, Spark ML),
principal components, evaluation, curation and size-checked joins."""
