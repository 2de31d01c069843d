"""Clusters of any shape, found where rows lie close together, and the rows outside them.

Space is cut into equal cells. A cell that holds at least ``share`` of all rows is dense, and
touching dense cells, corners included, belong together unless rows thin out between them: a
cluster stands apart if its fullest cell holds ``rise`` times the rows of the fullest way out
of it. Rows beside a dense cell belong to its cluster, and all others are outliers.

At most 1 / ``share`` cells can be dense, whatever the table's size. So only they are fetched
and linked; the rows are counted once and then meet a small table. Counts are summed within
each task first, so a cell that holds most of the rows is no burden.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Cell = tuple[int, ...]

MOST_CELLS = 1_000_000      # dense cells and their surroundings
FARTHEST = 1e15             # cells are numbered up to here


def cell_numbers(places: Sequence[Column], width: float) -> Column:
    """The cell of a row, as an array; null if a coordinate is missing or no finite number."""
    sound = F.lit(True)
    for place in places:
        sound = sound & place.isNotNull() & (F.abs(place / F.lit(width)) < F.lit(FARTHEST))
    return F.when(sound, F.array(*[F.floor(p / F.lit(width)).cast("bigint") for p in places]))


def around(cell: Cell) -> Iterator[Cell]:
    """The cell and all that touch it."""
    return itertools.product(*[(i - 1, i, i + 1) for i in cell])


def link_cells(rows: dict[Cell, int], rise: float) -> dict[Cell, int]:
    """Cluster of each dense cell; clusters are numbered by falling rows, then by fullest cell.

    Cells are added from the fullest down, and each joins its fullest neighbour. Where clusters
    meet, the lower ones are absorbed unless their peaks rise far enough above the meeting
    place. An infinite ``rise`` joins all cells that touch.
    """
    up: dict[Cell, Cell] = {}

    def rank(cell: Cell) -> tuple[int, Cell]:
        return -rows[cell], cell

    def peak(cell: Cell) -> Cell:
        while up[cell] != cell:
            up[cell] = up[up[cell]]
            cell = up[cell]
        return cell

    for cell in sorted(rows, key=rank):
        touching = [c for c in around(cell) if c in up]
        near = {peak(c) for c in touching}
        up[cell] = min(touching, key=rank, default=cell)
        highest = min(near, key=rank, default=cell)
        for other in near - {highest}:
            if rows[other] < rise * rows[cell]:
                up[other] = highest
    sizes = Counter()
    for cell in rows:
        sizes[peak(cell)] += rows[cell]
    order = sorted(sizes, key=lambda top: (-sizes[top], rank(top)))
    return {cell: order.index(peak(cell)) for cell in rows}


@dataclass(frozen=True)
class DenseRegions:
    """Dense cells of one width with their rows and clusters."""

    width: float
    rows: dict[Cell, int]
    clusters: dict[Cell, int]

    def surroundings(self) -> dict[Cell, int]:
        """Cluster of each cell beside dense ones: that of the fullest, ties to the lowest cell."""
        out: dict[Cell, int] = {}
        for cell in sorted(self.rows, key=lambda c: (-self.rows[c], c)):
            for near in around(cell):
                out.setdefault(near, self.clusters[cell])
        return {cell: cluster for cell, cluster in out.items() if cell not in self.rows}

    def to_table(self, spark: SparkSession) -> DataFrame:
        """(cell, cluster, dense) for the dense cells and those beside them."""
        known = [(list(c), i, True) for c, i in self.clusters.items()]
        known += [(list(c), i, False) for c, i in self.surroundings().items()]
        return spark.createDataFrame(known, "cell array<bigint>, cluster int, dense boolean")

    def assign(self, df: DataFrame, places: Sequence[Column]) -> DataFrame:
        """Append ``cluster``, null for outliers, and ``core``: whether the row's cell is dense."""
        table = self.to_table(df.sparkSession).toDF("_cell", "cluster", "_dense")
        return (df.withColumn("_cell", cell_numbers(places, self.width))
                .join(F.broadcast(table), "_cell", "left")
                .select(*df.columns, "cluster", F.coalesce("_dense", F.lit(False)).alias("core")))


def find_regions(df: DataFrame, places: Sequence[Column], width: float, share: float,
                 rise: float = 2.0, fewest: int = 5) -> DenseRegions:
    """The dense regions of ``df``, whose rows lie at the coordinates ``places``.

    In small tables, a dense cell needs ``fewest`` rows.
    """
    if not 0 < share <= 1 or 3 ** len(places) / share > MOST_CELLS:
        raise ValueError(f"{share} of the rows in {len(places)} dimensions allows too many dense cells")
    cells = df.groupBy(cell_numbers(places, width).alias("cell")).agg(F.count(F.lit(1)).alias("rows"))
    least = max(fewest, math.ceil(share * df.count()))
    dense = cells.where(F.col("cell").isNotNull() & (F.col("rows") >= least)).collect()
    rows = {tuple(r["cell"]): r["rows"] for r in dense}
    return DenseRegions(width, rows, link_cells(rows, rise))
