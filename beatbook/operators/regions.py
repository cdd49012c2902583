"""Connected-component labelling of grid cells.

Components are labelled within square tiles in parallel, then merged across tile borders in
progressively larger blocks. A task processes one tile or the borders within one block, never a whole
region, and the number of passes does not depend on a region's length or shape.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from beatbook.sources.scratch import materialize

TILE_CELLS = 256
MAX_EDGES_PER_TASK = 200_000

_BLOCK_TILES = 8
# Half of a cell's eight neighbours, so each adjacent pair is visited once.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))
# A cell's ID is x * _STRIDE + y, which orders cells by x and then y.
_STRIDE = 2**32


def label_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to num_nodes - 1 with the lowest node in their component, given the edges `src[i]`-`dst[i]`."""
    root = np.arange(num_nodes)
    while not np.array_equal(root[src], root[dst]):
        edge_roots = np.sort([root[src], root[dst]], axis=0)
        np.minimum.at(root, edge_roots[1], edge_roots[0])
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def connected_regions(
    cells: DataFrame,
    weight: str,
    tile_cells: int = TILE_CELLS,
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Group distinct cells (`cell_x`, `cell_y`) into regions connected by sides or corners (8-connectivity).

    Each cell keeps its integer `weight` and gains its region's lowest cell (`region_x`, `region_y`)
    and totals (`region_cells`, `region_weight`).
    """

    def label_tile_components(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("cell")
        cell_ids = tile["cell"].to_numpy()
        neighbour_ids = cell_ids[:, None] + np.array(
            [dx * _STRIDE + dy for dx, dy in _FORWARD_NEIGHBOUR_OFFSETS]
        )
        indices = np.searchsorted(cell_ids, neighbour_ids).clip(max=len(cell_ids) - 1)
        has_neighbour = cell_ids[indices] == neighbour_ids
        return tile.assign(
            piece=cell_ids[
                label_connected_components(
                    len(cell_ids), has_neighbour.nonzero()[0], indices[has_neighbour]
                )
            ]
        )

    tile_exprs = [
        f"floor(cell_{axis} / {tile_cells:d}) AS tile_{axis}" for axis in "xy"
    ]
    tiled = cells.selectExpr(
        "cell_x", "cell_y", weight, f"cell_x * {_STRIDE} + cell_y AS cell", *tile_exprs
    )
    labelled_cells = tiled.groupBy("tile_x", "tile_y").applyInPandas(
        label_tile_components, tiled.selectExpr("*", "0L piece").schema
    )
    labelled_cells = materialize(labelled_cells)

    components = labelled_cells.groupBy("piece").agg(
        expr("count(*) AS cells"), expr(f"sum({weight}) AS weight")
    )
    components = _merge_tile_components(
        components,
        _find_cross_tile_edges(labelled_cells, tile_cells),
        max_edges_per_task,
    )
    regions = components.groupBy("region").agg(
        expr("sum(cells) AS region_cells"), expr("sum(weight) AS region_weight")
    )
    region_coords = (
        f"floor((region + {_STRIDE // 2}) / {_STRIDE}) AS region_x",
        f"region - region_x * {_STRIDE} AS region_y",
    )
    cells_with_regions = labelled_cells.join(
        components.select("piece", "region").join(regions, "region"), "piece"
    )
    return cells_with_regions.selectExpr(
        "cell_x", "cell_y", weight, *region_coords, "region_cells", "region_weight"
    )


def _find_cross_tile_edges(labelled_cells: DataFrame, tile_cells: int) -> DataFrame:
    """Return the pairs of components `a` and `b` that are adjacent across a tile border, with the tile of each."""
    border_cells = labelled_cells.where(
        " OR ".join(
            f"pmod(cell_{axis}, {tile_cells}) IN (0, {tile_cells - 1})" for axis in "xy"
        )
    )
    neighbours_sql = ", ".join(
        f"cell + {dx * _STRIDE + dy}" for dx, dy in _FORWARD_NEIGHBOUR_OFFSETS
    )
    src = border_cells.selectExpr(
        "piece a",
        "tile_x a_x",
        "tile_y a_y",
        f"explode(array({neighbours_sql})) AS cell",
    )
    dst = border_cells.selectExpr("piece b", "tile_x b_x", "tile_y b_y", "cell")
    return src.join(dst, "cell").drop("cell")


def _merge_tile_components(
    components: DataFrame, edges: DataFrame, max_edges_per_task: int
) -> DataFrame:
    """Add `region`, the lowest component ID reachable from each component."""

    def merge_block(block: pd.DataFrame) -> pd.DataFrame:
        labels, endpoints = np.unique(
            np.concatenate([block["a"], block["b"]]), return_inverse=True
        )
        return pd.DataFrame(
            {
                "old": labels,
                "new": labels[
                    label_connected_components(len(labels), *endpoints.reshape(2, -1))
                ],
            }
        )

    components = components.withColumn("region", col("piece"))
    while True:
        edges = materialize(edges.where("a != b").distinct())
        is_last_pass = edges.count() <= max_edges_per_task
        block_exprs = [
            f"{0 if is_last_pass else name} div {_BLOCK_TILES} AS {name}"
            for name in ("a_x", "a_y", "b_x", "b_y")
        ]
        edges = edges.selectExpr("a", "b", *block_exprs)
        in_same_block = expr("a_x = b_x AND a_y = b_y")
        label_mapping = materialize(
            edges.where(in_same_block)
            .groupBy("a_x", "a_y")
            .applyInPandas(merge_block, "old long, new long")
        )
        components = _relabel(components, "region", label_mapping)
        if is_last_pass:
            return components
        edges = _relabel(
            _relabel(edges.where(~in_same_block), "a", label_mapping),
            "b",
            label_mapping,
        )


def _relabel(df: DataFrame, label_col: str, label_mapping: DataFrame) -> DataFrame:
    joined = df.join(
        label_mapping.withColumnRenamed("old", label_col), label_col, "left"
    )
    return joined.withColumn(label_col, coalesce("new", label_col)).drop("new")
