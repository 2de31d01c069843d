"""Feature vectors for ``pyspark.ml``: assembly and element extraction.

The analyses keep features as scalar columns or double arrays. These helpers
build and read Spark ML vectors for callers who feed ``pyspark.ml`` estimators
directly; both are JVM-side transformations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assemble_vector(df: DataFrame, cols: Sequence[str], output: str = "features",
                    on_invalid: str = "error") -> DataFrame:
    """Append the columns, in order, as one ML vector column.

    ``on_invalid``: 'error' fails on a null or NaN value, 'skip' drops such rows,
    'keep' keeps them (NaN in the vector).
    """
    from pyspark.ml.feature import VectorAssembler

    if on_invalid not in ("error", "skip", "keep"):
        raise ValueError(f"on_invalid must be error, skip or keep, not {on_invalid!r}")
    assembler = VectorAssembler(inputCols=list(cols), outputCol=output,
                                handleInvalid=on_invalid)
    return assembler.transform(df)


def vector_elements(vector: str | Column, n: int, prefix: str = "v") -> list[Column]:
    """The first ``n`` elements of an ML vector column as double columns, 0-based."""
    from pyspark.ml.functions import vector_to_array

    arr = vector_to_array(F.col(vector) if isinstance(vector, str) else vector)
    return [arr[i].alias(f"{prefix}{i}") for i in range(n)]
