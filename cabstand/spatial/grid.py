"""Aggregate trip endpoints on a spatial grid and find connected dense areas."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.geo import Point, has_finite_coordinates
from cabstand.operators.graph import connected_components, relabel, spanning_forest
from cabstand.operators.lookup import Lookup
from cabstand.schema import LABEL, SIDES
from cabstand.scratch import materialize
from cabstand.spatial.tiles import CELL, TILE, into_tiles

CELLS_PER_DEGREE = 1000
CELLS_PER_TILE = 256


def build_density_grid(trips: DataFrame, sides: tuple[str, ...] = SIDES) -> DataFrame:
    """Compute the trip count and mean duration per side and non-empty 0.001-degree cell."""
    stack_args = ", ".join(
        f"'{side}', {side}_latitude, {side}_longitude" for side in sides
    )
    cell_cols = [
        F.expr(f"floor({axis} * {CELLS_PER_DEGREE}) AS cell_{axis}") for axis in "yx"
    ]
    return (
        trips.selectExpr(LABEL, f"stack({len(sides)}, {stack_args}) AS (side, y, x)")
        .filter(has_finite_coordinates(Point("y", "x")))
        .groupBy("side", *cell_cols)
        .agg(F.count("*").alias("trip_count"), F.avg(LABEL).alias("mean_seconds"))
    )


def find_dense_areas(
    grid: DataFrame, cells_per_tile: int = CELLS_PER_TILE
) -> DataFrame:
    """Group the cells of one side's grid with above-average trip counts into connected areas.

    Cells that share an edge or a corner are connected. An area is identified by its minimum cell.
    Components are labelled per tile, so only those that cross a tile boundary need merging.
    """
    cells = materialize(
        grid.selectExpr(*CELL, "trip_count", "monotonically_increasing_id() AS id")
    )
    [mean] = cells.selectExpr(
        "coalesce(sum(trip_count) DIV nullif(count(*), 0), 0)"
    ).first()
    dense = cells.filter(F.col("trip_count") > mean).selectExpr(
        "*", "cell_y AS y", "cell_x AS x"
    )
    tile_components = materialize(
        into_tiles(dense, side=str(cells_per_tile), margin="1")
        .groupBy(*TILE)
        .applyInArrow(
            _label_tile_components, f"{cells.schema.toDDL()}, home boolean, patch long"
        )
    )

    owned_cells = tile_components.filter("home")
    halo_cells = tile_components.filter("NOT home").selectExpr("id", "patch AS b")
    cross_tile_edges = owned_cells.selectExpr("id", "patch AS a").join(halo_cells, "id")
    labelled = relabel(owned_cells, connected_components(cross_tile_edges), "patch")
    area_stats = labelled.groupBy("patch").agg(
        F.expr("min(struct(cell_y AS area_y, cell_x AS area_x)) AS first_cell"),
        F.count("*").alias("area_cells"),
        F.sum("trip_count").alias("area_trips"),
    )
    enriched = Lookup.compute(area_stats).join_to(labelled, ["patch"])
    return enriched.select(
        *CELL, "trip_count", "first_cell.*", "area_cells", "area_trips"
    )


def _label_tile_components(tile: pa.Table) -> pa.Table:
    y, x = (tile[name].to_numpy() - tile[name].to_numpy().min() + 1 for name in CELL)
    row_at = np.full((y.max() + 2, x.max() + 2), -1)
    row_at[y, x] = np.arange(len(y))
    neighbours = np.stack(
        [row_at[y + dy, x + dx] for dy, dx in ((0, 1), (1, -1), (1, 0), (1, 1))]
    )
    _, labels = spanning_forest(
        np.nonzero(neighbours >= 0)[1], neighbours[neighbours >= 0], len(y)
    )
    cells = tile.select([*CELL, "trip_count", "id", "home"])
    return cells.append_column("patch", tile["id"].take(labels))
