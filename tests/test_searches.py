"""Test nearest-neighbour and nearest-site searches against brute-force results."""

import random

import numpy as np
import pytest

from lotline.operators.nearest_site import find_nearest_site
from lotline.operators.neighbours import find_nearest_neighbours
from lotline.workspace import small_table

LOCATION_SCHEMA_TEMPLATE = "{} bigint, latitude double, longitude double"


def neighbour_rows() -> list[tuple]:
    """Return (group, key, position, value) rows whose skew, ties and nulls make banding hard."""
    rng = random.Random(0)
    rows = [("huge", rng.randrange(3000), rng.random() < 0.9) for _ in range(4000)]
    rows += [("huge", 1500, True)] * 700
    rows += [("mostly without values", n, n % 450 == 7) for n in range(1500)]
    rows += [("all tied", 5, rng.random() < 0.5) for _ in range(600)]
    rows += [("no values", n, False) for n in range(300)]
    rows += [("pair", 1, True), ("pair", 2, True), ("alone", 1, True)]
    keys = rng.sample(range(-(10**6), 10**6), len(rows))
    return [
        (group, key, float(position), rng.random() if has_value else None)
        for key, (group, position, has_value) in zip(keys, rows, strict=True)
    ]


@pytest.mark.parametrize("k", [1, 5])
def test_finds_nearest_neighbours_and_breaks_ties_by_lowest_key(spark, either_plan, k):
    rows = neighbour_rows()
    df = small_table(spark, rows, "kind string, id bigint, size double, price double")
    result = find_nearest_neighbours(df, ["kind"], "id", "size", "price", k).collect()
    actual = {row.id: [neighbour.key for neighbour in row.neighbours] for row in result}
    assert len(result) == len(rows)

    groups, keys, positions, values = map(np.array, zip(*rows, strict=True))
    has_value = ~np.isnan(values.astype(float))
    for group, key, position, _ in rows:
        is_candidate = (groups == group) & has_value & (keys != key)
        order = np.lexsort(
            (keys[is_candidate], np.abs(positions[is_candidate] - position))
        )
        assert actual[key] == keys[is_candidate][order[:k]].tolist()


def test_ties_spanning_many_bands_resolve_to_lowest_keys(spark, large_data_plans):
    tied_df = spark.range(4000).selectExpr(
        "0 AS kind", "id", "5D AS size", "1D AS price"
    )
    actual = find_nearest_neighbours(
        tied_df, ["kind"], "id", "size", "price", 5
    ).filter("id > 4")
    assert actual.select("neighbours.key").distinct().collect() == [([0, 1, 2, 3, 4],)]


def test_neighbour_order_is_correct_when_distances_round_to_same_value(spark):
    rows = [(0, key, 1000.0 + key, 1.0) for key in range(20)]
    rows += [(0, 98, -1e30, None), (0, 99, 1e30, None)]
    df = small_table(spark, rows, "kind int, id bigint, size double, price double")
    actual = dict(
        find_nearest_neighbours(df, ["kind"], "id", "size", "price", 3).collect()
    )
    assert [[row.key for row in actual[key]] for key in (98, 99)] == [
        [0, 1, 2],
        [19, 18, 17],
    ]


def distances_km(point, sites: np.ndarray) -> np.ndarray:
    (lat, lng), (lats, lngs) = np.radians(point), np.radians(sites).T
    lng_term = np.cos(lat) * np.cos(lats) * np.sin((lngs - lng) / 2) ** 2
    return (
        2
        * 6371
        * np.arcsin(np.sqrt(np.minimum(np.sin((lats - lat) / 2) ** 2 + lng_term, 1)))
    )


def collect_nearest_sites(spark, points, sites) -> dict[int, tuple[int, float]]:
    dfs = [
        small_table(
            spark,
            [(key, *coord) for key, coord in enumerate(coords)],
            LOCATION_SCHEMA_TEMPLATE.format(name),
        )
        for name, coords in (("point", points), ("site", sites))
    ]
    nearest_df = find_nearest_site(
        dfs[0], "point", dfs[1], "site", ["latitude", "longitude"]
    )
    return {row.point: (row.site, row.distance_km) for row in nearest_df.collect()}


def test_nearest_site_matches_brute_force_worldwide(spark, either_plan):
    rng = random.Random(0)

    def gen_coords(n, centre=(0, 0), spread=(90, 180)):
        return [
            tuple(rng.uniform(c - r, c + r) for c, r in zip(centre, spread))
            for _ in range(n)
        ]

    sites = (
        gen_coords(60)
        + gen_coords(300, (40, -74), (0.3, 0.3))
        + [(89.9, 0), (0, 179.99)]
    )
    points = (
        gen_coords(300)
        + gen_coords(100, (40, -74), (0.5, 0.5))
        + [(89.9, 180), (0, -179.99)]
    )
    actual = collect_nearest_sites(spark, points, sites)
    for key, point in enumerate(points):
        distances = distances_km(point, np.array(sites))
        assert actual[key] == (distances.argmin(), pytest.approx(distances.min()))


def test_nearest_site_breaks_ties_by_lowest_key(spark):
    sites = [(10, 21), (10, 19), (50, 50), (50, 50)]
    actual = collect_nearest_sites(spark, [(10, 20), (50, 50)], sites)
    assert (actual[0][0], actual[1]) == (0, (2, 0.0))


def test_nearest_site_handles_antipodal_site_and_empty_sites(spark):
    assert collect_nearest_sites(spark, [(30, 10)], [(-30, -170)]) == {
        0: (0, pytest.approx(np.pi * 6371))
    }
    assert collect_nearest_sites(spark, [(30, 10)], []) == {}
