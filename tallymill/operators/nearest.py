"""Exact k-nearest-neighbour search on the globe that scales to any point density.

A single fixed grid joins every target to every nearby candidate, which is quadratic in dense areas.
This search refines the grid iteratively instead. Candidates are aggregated into coarse grid cells,
and the cell statistics are used to prune cells that cannot contain a target's neighbours. Distances
are computed for the remaining sparse cells, and the step is repeated on a finer grid for the dense
ones. A 3D Cartesian grid needs no special handling at the poles or the antimeridian.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.geo import chord_to_arc_m, to_cartesian_m, great_circle_km
from tallymill.operators.projection import alias_columns
from tallymill.operators.ranking import top_n_per_group
from tallymill.sources.folders import Store, materialize, scratch_space

_AXES = ("x", "y", "z")
_COORDINATE_COLUMNS = ["latitude", "longitude"]
_SITE_COLUMNS = [*_COORDINATE_COLUMNS, *_AXES]

_SUBDIVISION = 4
_SMALL_CELL_POINTS = 48
# Padding on distance bounds to absorb floating-point error. Subdivision also stops at this size.
_TOLERANCE_M = 1e-6


def nearest_neighbours(
    targets: DataFrame, candidates: DataFrame, count: int, radius_m: int
) -> DataFrame:
    """Return each target's `count` nearest candidates within `radius_m`, one row per pair.

    Both inputs need a valid `latitude` and `longitude`; candidates need a unique `neighbour_id`.
    The result has the target's columns, the candidate's non-coordinate columns, `distance_m` in
    whole metres and a 1-based `neighbour_rank`. Distance ties are broken by the lower id.
    """
    candidate_columns = [
        name for name in candidates.columns if name not in _COORDINATE_COLUMNS
    ]
    position = to_cartesian_m(F.col("latitude"), F.col("longitude"))

    # Deduplicate co-located targets, and keep only the lowest ids among co-located candidates.
    sites = targets.select(*_COORDINATE_COLUMNS).distinct().withColumns(position)
    points = top_n_per_group(
        candidates, _COORDINATE_COLUMNS, ["neighbour_id"], count, "_rank"
    ).select(
        F.struct(*_COORDINATE_COLUMNS, *candidate_columns).alias("point"),
        *alias_columns(position),
    )

    with scratch_space(targets.sparkSession) as store:
        distances = _search_grid(sites, store(points), count, radius_m, store)
        order_by = ["distance_m", "point.neighbour_id"]
        nearest = top_n_per_group(
            distances, _COORDINATE_COLUMNS, order_by, count, "neighbour_rank"
        ).select(
            *_COORDINATE_COLUMNS,
            *[f"point.{name}" for name in candidate_columns],
            "distance_m",
            "neighbour_rank",
        )
        # Spark can split a skewed join key only when both sides of the join are freshly shuffled.
        return targets.join(materialize(nearest), _COORDINATE_COLUMNS)


def _search_grid(
    sites: DataFrame, points: DataFrame, count: int, radius_m: int, store: Store
) -> DataFrame:
    """Return site-point pairs with distances, a superset of every site's nearest neighbours."""
    padded_radius_m = radius_m + 1
    # Cell sizes are powers of two, so that dividing by them is exact and the grids nest.
    cell_size = float(2 ** padded_radius_m.bit_length())
    frontier = sites.withColumns({"reach": F.lit(radius_m).cast("long")})
    for axis in _AXES:
        bounds = [
            F.floor((F.col(axis) + offset) / cell_size)
            for offset in (-padded_radius_m, padded_radius_m)
        ]
        frontier = frontier.withColumn(f"step_{axis}", F.explode(F.sequence(*bounds)))
    root_cell = F.struct(*[F.col(f"step_{axis}").alias(axis) for axis in _AXES])
    frontier = frontier.select(*_SITE_COLUMNS, "reach", root_cell.alias("parent"))

    distance_dfs = []
    while True:
        cell_size /= _SUBDIVISION
        site_cells = store(
            _prune_cells(
                frontier.join(_summarise_cells(points, cell_size), "parent"), count
            )
        )
        is_dense = (F.col("members") > _SMALL_CELL_POINTS) & F.lit(
            cell_size > _TOLERANCE_M
        )
        indexed_points = points.withColumn("cube", _grid_cell(cell_size))
        distance_dfs.append(
            _compute_distances(site_cells.filter(~is_dense), indexed_points)
        )
        if site_cells.filter(is_dense).isEmpty():
            return reduce(DataFrame.unionByName, distance_dfs)
        frontier = site_cells.filter(is_dense).select(
            *_SITE_COLUMNS, "reach", F.col("cube").alias("parent")
        )
        dense_cells = store(site_cells.filter(is_dense).select("cube").distinct())
        points = store(
            indexed_points.join(dense_cells, "cube", "left_semi").drop("cube")
        )


def _grid_cell(cell_size: float) -> Column:
    return F.struct(*[F.floor(F.col(axis) / cell_size).alias(axis) for axis in _AXES])


def _summarise_cells(points: DataFrame, cell_size: float) -> DataFrame:
    """Return each cell's `parent`, point count (`members`), lowest id and bounding box."""
    parent = _grid_cell(cell_size * _SUBDIVISION)
    cell = _grid_cell(cell_size)
    return points.groupBy(parent.alias("parent"), cell.alias("cube")).agg(
        F.count("*").alias("members"),
        F.min("point.neighbour_id").alias("lowest_id"),
        *[F.min(axis).alias(f"low_{axis}") for axis in _AXES],
        *[F.max(axis).alias(f"high_{axis}") for axis in _AXES],
    )


def _prune_cells(site_cells: DataFrame, count: int) -> DataFrame:
    """Drop site-cell pairs that are out of range or provably outranked by `count` candidates."""
    axis_offsets = [
        (F.col(f"low_{a}") - F.col(a), F.col(a) - F.col(f"high_{a}")) for a in _AXES
    ]
    min_distance = (
        _surface_distance_m([F.greatest(*pair, F.lit(0.0)) for pair in axis_offsets])
        - _TOLERANCE_M
    )
    max_distance = (
        _surface_distance_m([F.least(*pair) for pair in axis_offsets]) + _TOLERANCE_M
    )
    with_bounds = site_cells.select(
        *_SITE_COLUMNS,
        "reach",
        "cube",
        "members",
        "lowest_id",
        _round_metres(min_distance).alias("near"),
        _round_metres(max_distance).alias("far"),
    ).filter(F.col("near") <= F.col("reach"))

    distance_window = Window.partitionBy(*_COORDINATE_COLUMNS).orderBy(
        "far", "lowest_id"
    )
    site_window = distance_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_enough_points = F.sum("members").over(distance_window) >= count
    # When many candidates tie on distance, a cell can only be pruned by id.
    cutoff = F.nth_value(F.array("far", "lowest_id"), count).over(site_window)
    return (
        with_bounds.withColumns({"enough": has_enough_points, "cutoff": cutoff})
        .withColumn(
            "reach",
            F.least(
                "reach", F.min(F.when(F.col("enough"), F.col("far"))).over(site_window)
            ),
        )
        .filter(F.col("near") <= F.col("reach"))
        .filter(
            F.col("cutoff").isNull() | (F.array("near", "lowest_id") <= F.col("cutoff"))
        )
        .select(*_SITE_COLUMNS, "reach", "cube", "members")
    )


def _compute_distances(site_cells: DataFrame, indexed_points: DataFrame) -> DataFrame:
    """Compute each site's distance to the points in its cells, keeping those within `reach`."""
    coordinates = map(
        F.col, [*_COORDINATE_COLUMNS, "point.latitude", "point.longitude"]
    )
    return (
        site_cells.join(indexed_points.select("cube", "point"), "cube")
        .withColumn(
            "distance_m",
            _round_metres(great_circle_km(*coordinates) * 1000).cast("int"),
        )
        .filter(F.col("distance_m") <= F.col("reach"))
        .select(*_COORDINATE_COLUMNS, "point", "distance_m")
    )


def _surface_distance_m(deltas: list[Column]) -> Column:
    return chord_to_arc_m(F.sqrt(sum(delta * delta for delta in deltas)))


def _round_metres(metres: Column) -> Column:
    return F.floor(metres + 0.5)
