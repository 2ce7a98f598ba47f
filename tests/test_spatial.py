"""Tests comparing spatial searches on dense grids with brute-force SQL over all field pairs."""

from __future__ import annotations

import random
import re

import pytest

from fieldlake.agronomy.moisture import dry_zones, estimate_unsensed
from fieldlake.expected import load_expected_sql
from fieldlake.operators.spatial import SiteGrid, get_geolocated_fields
from fieldlake.quality.neighbours import neighbour_check
from fieldlake.sources.snapshot import Snapshot
from tests.compare import assert_matches_sql, get_physical_plan
from tests.rows import (
    timestamp_at,
    make_df,
    make_raw_df,
    make_reading,
    values,
    write_snapshot,
)


def field(field_id, latitude, longitude) -> dict:
    return {
        "field_id": field_id,
        "latitude": latitude,
        "longitude": longitude,
        "utc_offset_minutes": 0,
    }


@pytest.fixture(scope="module")
def clustered(spark, tmp_path_factory) -> str:
    rng = random.Random(5)
    coordinates = [
        *[(10.0, 20.0)] * 12,
        *((rng.gauss(10.08, 0.005), rng.gauss(20, 0.005)) for _ in range(40)),
        *((rng.uniform(9.7, 10.3), rng.uniform(19.7, 20.3)) for _ in range(60)),
        *((rng.uniform(89.85, 90), rng.uniform(-180, 180)) for _ in range(20)),
        *(
            (rng.gauss(0, 0.05), rng.choice([-1, 1]) * rng.uniform(179.9, 180))
            for _ in range(20)
        ),
        (None, 20.0),
    ]
    registry = [
        field(f"F{index}", *lat_lon) for index, lat_lon in enumerate(coordinates)
    ]
    readings = [
        make_reading(
            metric, rng.randrange(30, 46), timestamp_at(days=day), entry["field_id"]
        )
        for entry in registry
        for day in range(2)
        for metric in ("air_temperature", "soil_moisture")
        if rng.random() < 0.6
    ]
    folder = tmp_path_factory.mktemp("clustered")
    return write_snapshot(folder, field_registry=registry, raw_sensor_readings=readings)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (neighbour_check, "neighbour_check"),
        (dry_zones, "dry_zones"),
        (estimate_unsensed, "estimate_unsensed_fields"),
    ],
)
def test_subdividing_dense_grid_cells_preserves_results(
    spark, scratch, clustered, job, statement
):
    snapshot = Snapshot(spark, clustered)
    result_df = job(snapshot.readings, snapshot.registry, scratch, crowded=6)
    assert_matches_sql(result_df, load_expected_sql(statement), clustered)


def test_dense_cluster_search_avoids_all_pairs_join(spark, scratch):
    rng = random.Random(6)
    dense_fields = [
        field(str(n), rng.gauss(10, 0.004), rng.gauss(20, 0.004)) for n in range(3000)
    ]
    sites_df = scratch.save(
        get_geolocated_fields(make_df(spark, "field_registry", dense_fields))
    )
    grid = SiteGrid(sites_df, 10)

    assert grid.surroundings().count() <= 8 * len(dense_fields)
    assert grid.nearest(sites_df, 3).count() <= 100 * len(dense_fields)


def test_nearest_shuffles_pairs_before_sorting_and_keeps_only_closest(spark, scratch):
    collinear_fields = [field(str(n), 0.0, n / 128) for n in range(-6, 7)]
    sites_df = scratch.save(
        get_geolocated_fields(make_df(spark, "field_registry", collinear_fields))
    )
    nearest_df = SiteGrid(sites_df, 15).nearest(sites_df.filter("field_id = '0'"), 2)

    assert re.search(
        r"(?s)Sort .*Exchange hashpartitioning\(site.*Join",
        get_physical_plan(nearest_df),
    )
    assert values(nearest_df, "near_site") == [
        "0.0,-0.0078125",
        "0.0,0.0",
        "0.0,0.0078125",
    ]


def test_dry_zones_connect_fields_transitively_across_regions(spark, scratch):
    registry = [field(f"F{n:04d}", 0.0, n * 0.08) for n in range(700) if n != 500]
    readings = [
        make_reading("soil_moisture", 10, field=entry["field_id"]) for entry in registry
    ]
    zones_df = dry_zones(
        make_raw_df(spark, readings),
        make_df(spark, "field_registry", registry),
        scratch,
    )

    sizes_df = zones_df.groupBy("zone_id", "zone_fields").count()
    assert values(sizes_df, *sizes_df.columns) == [
        ("F0000", 500, 500),
        ("F0501", 199, 199),
    ]
