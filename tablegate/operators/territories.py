"""Infer a region label, such as a state, from coordinates using labelled points."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    struct,
)

from tablegate.functions.geo import BoundingBox
from tablegate.sources.workspace import materialize

# The grid has 4**_QUADTREE_DEPTH squares regardless of data volume, so it can always be broadcast.
_QUADTREE_DEPTH = 8
_GRID_SIZE = 2**_QUADTREE_DEPTH


@dataclass(frozen=True)
class TerritoryMap:
    """A lookup table from each grid square in a bounding box to its label."""

    box: BoundingBox
    squares: DataFrame

    @classmethod
    def learn(
        cls, rows: DataFrame, label_col: str, box: BoundingBox, min_votes: int = 3
    ) -> "TerritoryMap":
        """Fit the map by plurality vote over a quadtree of the labelled points inside ``box``.

        Each square takes the most frequent label of the smallest enclosing cell in which that label
        has at least ``min_votes``, falling back to the root cell. This keeps borders precise where
        data is dense while ignoring isolated mislabelled points.
        """
        votes = (
            rows.filter(box.holds() & isnotnull(label_col))
            .groupBy(_grid_square_id(box), label_col)
            .count()
        )
        cell_keys = ["height", "cell_row", "cell_column"]
        cell_labels = (
            _explode_ancestor_cells(votes)
            .groupBy(*cell_keys, label_col)
            .agg(F.sum("count").alias("votes"))
            .filter((col("votes") >= min_votes) | (col("height") == _QUADTREE_DEPTH))
            .groupBy(cell_keys)
            .agg(max_by(label_col, struct("votes", label_col)).alias("label"))
        )
        squares = (
            _explode_ancestor_cells(
                rows.sparkSession.range(_GRID_SIZE**2).toDF("square")
            )
            .join(broadcast(cell_labels), cell_keys)
            .groupBy("square")
            .agg(min_by("label", "height").alias("label"))
        )
        return cls(box, materialize(squares))

    def predict(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Return the rows inside the bounding box, with their square's label in ``output_col``."""
        labels = broadcast(self.squares.withColumnRenamed("label", output_col))
        rows_in_box = rows.filter(self.box.holds()).select(
            "*", _grid_square_id(self.box)
        )
        return rows_in_box.join(labels, "square", "left").drop("square")


def _grid_square_id(box: BoundingBox) -> Column:
    def bin_index(name: str, low: float, high: float) -> Column:
        return least(
            floor((col(name) - low) / (high - low) * _GRID_SIZE), lit(_GRID_SIZE - 1)
        )

    row = bin_index("lat", box.lat_min, box.lat_max)
    column = bin_index("lon", box.lon_min, box.lon_max)
    return (row * _GRID_SIZE + column).alias("square")


def _explode_ancestor_cells(squares: DataFrame) -> DataFrame:
    return squares.selectExpr(
        "*", f"explode(sequence(0, {_QUADTREE_DEPTH})) AS height"
    ).selectExpr(
        "*",
        f"shiftright(square DIV {_GRID_SIZE}, height) AS cell_row",
        f"shiftright(square % {_GRID_SIZE}, height) AS cell_column",
    )
