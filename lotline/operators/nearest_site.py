"""Nearest-neighbour search on the globe, with no distance limit and no cross join.

Sites are indexed in a tree of 3D bounding boxes. All points traverse the tree together, with one
equi-join per level. A box is pruned once its minimum distance from a point exceeds the distance to
a known site, so each point is compared only with the sites in a few leaf boxes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from lotline.functions.geo import great_circle_km, unit_vector
from lotline.operators.lookup import Lookup
from lotline.workspace import checkpoint, run_in_parallel

_AXES = ("x", "y", "z")
_SITES_PER_BOX = 32
# Each box is a quarter as wide as its parent; the deepest are a few millimetres wide.
_MAX_DEPTH = 16
# In unit-sphere units: under a centimetre on Earth, but well above floating-point error.
_DISTANCE_TOLERANCE = 1e-9


def find_nearest_site(
    points_df: DataFrame,
    point_key: str,
    sites_df: DataFrame,
    site_key: str,
    coordinates: Sequence[str],
) -> DataFrame:
    """Return each point's unique ``point_key``, its nearest ``site_key`` and ``distance_km``.

    Both inputs must have non-null ``coordinates`` columns (latitude and longitude). Ties are broken
    by the lowest site key. The result is empty if there are no sites.
    """
    unique_sites_df = checkpoint(_deduplicate_sites(sites_df, site_key, coordinates))
    depth = _choose_tree_depth(unique_sites_df)
    box_lookup, leaf_lookup = run_in_parallel(
        points_df.sparkSession,
        lambda: Lookup(_build_bounding_boxes(unique_sites_df, depth), ["_box"]),
        lambda: Lookup(
            unique_sites_df.selectExpr(f"path[{depth}] AS _box", "site", "lat", "lng"),
            ["_box"],
        ),
    )

    box_dist_sq = " + ".join(
        f"pow(greatest(low_{a} - {a}, {a} - high_{a}, 0), 2)" for a in _AXES
    )
    site_dist_sq = " + ".join(f"pow({a} - member_{a}, 2)" for a in _AXES)
    search_radius = (
        F.min(expr(f"sqrt({site_dist_sq})")).over(Window.partitionBy(point_key))
        + _DISTANCE_TOLERANCE
    )
    point_cols = [point_key, *coordinates, *_AXES]
    candidates_df = (
        points_df.withColumns(dict(zip(_AXES, unit_vector(*coordinates), strict=True)))
        .repartition(
            int(points_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            point_key,
        )
        .select(*point_cols, expr("explode(sequence(0L, 7L)) AS _box"))
    )
    for _ in range(depth):
        children_df = box_lookup.attach(candidates_df, "inner").withColumn(
            "_reach", search_radius
        )
        candidates_df = children_df.filter(f"sqrt({box_dist_sq}) <= _reach").select(
            *point_cols, col("inner_box").alias("_box")
        )

    distance = great_circle_km(*coordinates, "lat", "lng").alias("distance_km")
    closest = F.min(struct(distance, col("site").alias(site_key))).alias("closest")
    nearest_df = (
        leaf_lookup.attach(candidates_df, "inner").groupBy(point_key).agg(closest)
    )
    return nearest_df.select(point_key, "closest.*").select(
        point_key, site_key, "distance_km"
    )


def _deduplicate_sites(
    sites_df: DataFrame, site_key: str, coordinates: Sequence[str]
) -> DataFrame:
    """Keep one site per location and add ``path``, its box IDs from octant to deepest level."""
    octant = "bigint(if(x < 0, 4, 0) + if(y < 0, 2, 0) + if(z < 0, 1, 0))"
    scales = (2 * 4**level for level in range(_MAX_DEPTH))
    box_ids = (
        f"xxhash64({s}, floor(x * {s}), floor(y * {s}), floor(z * {s}))" for s in scales
    )
    return (
        sites_df.groupBy(*coordinates)
        .agg(F.min(site_key))
        .toDF("lat", "lng", "site")
        .withColumns(dict(zip(_AXES, unit_vector("lat", "lng"), strict=True)))
        .withColumn("path", expr(f"array({octant}, {', '.join(box_ids)})"))
    )


def _choose_tree_depth(sites_df: DataFrame) -> int:
    """Return the first level where no box exceeds ``_SITES_PER_BOX``, from 1 to ``_MAX_DEPTH``."""
    counts_df = (
        sites_df.selectExpr("posexplode(path) AS (level, box)")
        .groupBy("level", "box")
        .count()
    )
    (depth,) = (
        counts_df.filter(f"count > {_SITES_PER_BOX}")
        .selectExpr("max(level) + 1")
        .first()
    )
    return min(depth or 1, _MAX_DEPTH)


def _build_bounding_boxes(sites_df: DataFrame, depth: int) -> DataFrame:
    """Return the child boxes of each ``_box``, with their bounds and a representative site."""
    explode_path_sql = f"posexplode(slice(path, 1, {depth})) AS (level, _box)"
    aggregations = [
        f"{aggregate} AS {name}_{axis}"
        for axis in _AXES
        for name, aggregate in (
            ("low", f"min({axis})"),
            ("high", f"max({axis})"),
            ("member", f"min(struct(x, y, z)).{axis}"),
        )
    ]
    parent_child_df = sites_df.selectExpr("*", explode_path_sql).withColumn(
        "inner_box", expr("path[level + 1]")
    )
    return parent_child_df.groupBy("_box", "inner_box").agg(*map(expr, aggregations))
