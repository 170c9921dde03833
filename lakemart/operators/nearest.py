"""An exact nearest-neighbour join by great-circle distance."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.operators.groups import keep_first, per_key
from lakemart.storage.scratch import materialize

EARTH_RADIUS_KM = 6371.0
# The grid is refined until no cell holds more sites than this.
CELL_CAPACITY = 64

_COORDINATE_COLUMNS = ["latitude", "longitude"]
_AXES = ("x", "y", "z")
_CELL = [f"cell_{axis}" for axis in _AXES]
_REFINEMENT_FACTOR = 4
# Tolerance on the unit sphere (a few micrometres on Earth), larger than any floating-point rounding error.
_EPSILON = 1e-12


def great_circle_km(
    latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column
) -> Column:
    sin_half_dlat = F.sin(F.radians(other_latitude - latitude) / 2)
    sin_half_dlon = F.sin(F.radians(other_longitude - longitude) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(latitude))
        * F.cos(F.radians(other_latitude))
        * sin_half_dlon
        * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def with_nearest_site(
    points: DataFrame,
    sites: DataFrame,
    radius_km: float,
    cell_capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Add the nearest ``site`` within the radius and its ``distance_km`` to each point, or nulls if there is none.

    Both DataFrames need ``latitude`` and ``longitude``; ties go to the smallest ``site``. Points are joined to sites
    on the cells of a 3D Cartesian grid, which has no discontinuity at the poles or the antimeridian. If sites are
    dense, the grid is refined and cells that cannot contain a point's nearest site are pruned.
    """
    sites = materialize(
        _with_cartesian_coordinates(
            sites.groupBy(_COORDINATE_COLUMNS).agg(F.min("site").alias("site"))
        )
    )
    max_chord = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2) + _EPSILON
    cell_width = 2 * max_chord

    search_cells = _with_cartesian_coordinates(
        points.select(_COORDINATE_COLUMNS).distinct()
    )
    for axis, cell in zip(_AXES, _CELL):
        cell_bounds = (
            F.floor((F.col(axis) + sign * max_chord) / cell_width) for sign in (-1, 1)
        )
        search_cells = search_cells.withColumn(
            cell, F.explode(F.sequence(*cell_bounds))
        )
    while cell_width > _EPSILON and _exceeds_cell_capacity(
        sites, cell_width, cell_capacity
    ):
        cell_width /= _REFINEMENT_FACTOR
        search_cells = materialize(
            _refine_search_cells(search_cells, sites, cell_width, max_chord)
        )

    candidates = search_cells.join(
        _with_grid_cells(sites, cell_width).select(
            *_CELL, "site", F.struct(*_COORDINATE_COLUMNS).alias("at")
        ),
        _CELL,
    )
    distance = great_circle_km(
        F.col("latitude"),
        F.col("longitude"),
        F.col("at.latitude"),
        F.col("at.longitude"),
    )
    within_radius = candidates.select(
        *_COORDINATE_COLUMNS, "site", distance.alias("distance_km")
    ).filter(F.col("distance_km") <= radius_km)
    # Round to micrometres so that equidistant sites tie despite floating-point error.
    ranked = within_radius.withColumn(
        "_micrometres", F.rint(F.col("distance_km") * 1e9)
    )
    return points.join(
        keep_first(ranked, _COORDINATE_COLUMNS, ["_micrometres", "site"]).drop(
            "_micrometres"
        ),
        _COORDINATE_COLUMNS,
        "left",
    )


def _with_cartesian_coordinates(df: DataFrame) -> DataFrame:
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    return df.withColumns(
        {
            "x": F.cos(latitude) * F.cos(longitude),
            "y": F.cos(latitude) * F.sin(longitude),
            "z": F.sin(latitude),
        }
    )


def _with_grid_cells(sites: DataFrame, cell_width: float) -> DataFrame:
    return sites.withColumns(
        {cell: F.floor(F.col(axis) / cell_width) for axis, cell in zip(_AXES, _CELL)}
    )


def _exceeds_cell_capacity(sites: DataFrame, cell_width: float, capacity: int) -> bool:
    return (
        not _with_grid_cells(sites, cell_width)
        .groupBy(_CELL)
        .count()
        .filter(F.col("count") > capacity)
        .isEmpty()
    )


def _refine_search_cells(
    search_cells: DataFrame, sites: DataFrame, cell_width: float, max_chord: float
) -> DataFrame:
    """Subdivide the search cells, pruning those whose bounding box is farther than a known site or the radius."""
    bounding_boxes = (
        _with_grid_cells(sites, cell_width)
        .groupBy(_CELL)
        .agg(
            F.struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
            F.struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
            F.min(F.struct(*_AXES)).alias("member"),
        )
    )
    boxes_by_parent = bounding_boxes.withColumn("child", F.struct(*_CELL)).withColumns(
        {cell: F.floor(F.col(cell) / _REFINEMENT_FACTOR) for cell in _CELL}
    )
    site_distance = _euclidean_norm(
        [F.col("member")[axis] - F.col(axis) for axis in _AXES]
    )
    box_distance = _euclidean_norm(
        [
            F.greatest(
                F.col("low")[axis] - F.col(axis),
                F.col(axis) - F.col("high")[axis],
                F.lit(0.0),
            )
            for axis in _AXES
        ]
    )
    candidates = search_cells.join(boxes_by_parent, _CELL)
    with_upper_bound = candidates.join(
        per_key(candidates, _COORDINATE_COLUMNS, F.min(site_distance).alias("bound")),
        _COORDINATE_COLUMNS,
    )
    return with_upper_bound.filter(
        box_distance <= F.least("bound", F.lit(max_chord)) + _EPSILON
    ).select(*_COORDINATE_COLUMNS, *_AXES, "child.*")


def _euclidean_norm(offsets: list[Column]) -> Column:
    return F.sqrt(sum(offset * offset for offset in offsets))
