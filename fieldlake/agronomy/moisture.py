"""Daily soil moisture across fields: by farm, as drought zones, and where there is no sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.functions.aggregates import mean, mean_excess
from fieldlake.functions.times import event_date
from fieldlake.metrics import SOIL_MOISTURE
from fieldlake.operators.components import connected_components
from fieldlake.operators.joins import join_summary
from fieldlake.operators.records import pivot_non_null_readings
from fieldlake.operators.spatial import (
    DENSE_SITE_THRESHOLD,
    SiteGrid,
    distance_order,
    get_geolocated_fields,
)
from fieldlake.schemas import FIELD_DAY_KEY
from fieldlake.sources.folders import ScratchFolder

DRY_THRESHOLD_PCT = SOIL_MOISTURE.bands[0].below

# Region width in grid cells, which limits each region to a few tens of thousands of cells.
_GRID_CELLS_ACROSS_REGION = 128

# Lower bound on donor distance when computing inverse distance weights.
_MIN_DISTANCE_KM = 0.01


def compute_daily_moisture(readings: DataFrame) -> DataFrame:
    """Compute mean soil ``moisture`` and an ``is_dry`` flag per field and day."""
    return (
        pivot_non_null_readings(readings, SOIL_MOISTURE)
        .groupBy("field_id", event_date())
        .agg(
            mean(SOIL_MOISTURE.column).alias("moisture"),
            (mean_excess(SOIL_MOISTURE.column, DRY_THRESHOLD_PCT) < 0).alias("is_dry"),
        )
    )


def compute_farm_rollup(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Roll up area-weighted daily moisture and dry area per farm, per location and in total."""
    day, location, farm = map(F.col, ("event_date", "location_name", "farm_id"))
    area = F.col("area_ha")
    level = (
        F.when(F.grouping(location) == 1, "total")
        .when(F.grouping(farm) == 1, "location")
        .otherwise("farm")
    )
    aggregates = {
        "field_count": F.count("*"),
        "area_ha": F.sum(area),
        "mean_soil_moisture_pct": F.sum(area * F.col("moisture")) / F.sum(area),
        "dry_area_ha": F.sum(F.when(F.col("is_dry"), area).otherwise(0.0)),
    }
    return (
        compute_daily_moisture(readings)
        .join(registry.filter((area > 0) & ~F.isnan(area)), "field_id")
        .groupingSets(
            [[day, location, farm], [day, location], [day]], day, location, farm
        )
        .agg(
            level.alias("level"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .select(day, "level", location, farm, *aggregates)
    )


def dry_zones(
    readings: DataFrame,
    registry: DataFrame,
    scratch: ScratchFolder,
    link_km: float = 10,
    crowded: int = DENSE_SITE_THRESHOLD,
) -> DataFrame:
    """Group each day's dry fields into zones: connected components of fields within ``link_km``.

    Fields in the same grid cell are always connected, so components are computed on the cell graph,
    whose size depends on the area covered rather than the number of fields.
    """
    dry_fields = scratch.save(
        _join_field_locations(
            compute_daily_moisture(readings).filter("is_dry"), registry
        )
    )
    grid = SiteGrid(dry_fields, link_km, ["event_date"], crowded)
    edges = grid.surroundings().select(
        "event_date",
        grid.region(_GRID_CELLS_ACROSS_REGION).alias("region"),
        grid.patch().alias("node"),
        F.col("node_patch").alias("other"),
    )
    components = connected_components(edges.distinct(), ["event_date"], scratch)

    cell_key = ["event_date", "node"]
    zone_window = Window.partitionBy("event_date", "component")
    field_cells = dry_fields.withColumn("node", grid.patch())
    zones = (
        field_cells.groupBy(cell_key)
        .agg(F.min("field_id").alias("first_field"), F.count("*").alias("fields"))
        .join(components, cell_key)
        .select(
            *cell_key,
            F.min("first_field").over(zone_window).alias("zone_id"),
            F.sum("fields").over(zone_window).alias("zone_fields"),
        )
    )
    return join_summary(field_cells, zones, cell_key).select(
        "event_date", "field_id", "zone_id", "zone_fields"
    )


def estimate_unsensed(
    readings: DataFrame,
    registry: DataFrame,
    scratch: ScratchFolder,
    donors: int = 3,
    radius_km: float = 15,
    crowded: int = DENSE_SITE_THRESHOLD,
) -> DataFrame:
    """Interpolate missing daily moisture from the nearest fields with readings (donors).

    Uses inverse squared distance weighting (Shepard, 1968). Estimates are computed once per site,
    and only the first ``donors`` fields by id at each site are eligible as donors.
    """
    measured = scratch.save(
        _join_field_locations(compute_daily_moisture(readings), registry)
    )
    fields = get_geolocated_fields(registry)
    site_day_key = ["site", "event_date"]

    def select_top_donors(df: DataFrame, *order_by) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(site_day_key).orderBy(*order_by))
        return df.withColumn("place", rank).filter(F.col("place") <= donors)

    candidates = select_top_donors(measured, "field_id").select(
        "event_date", F.col("site").alias("near_site"), "field_id", "moisture"
    )
    nearest_sites = SiteGrid(measured, radius_km, ["event_date"], crowded).nearest(
        fields, donors
    )
    nearby_donors = nearest_sites.join(candidates, ["event_date", "near_site"])

    distance = F.col("distance_km")
    moisture = F.col("moisture")
    weight = F.greatest(distance, F.lit(_MIN_DISTANCE_KM)) ** -2
    weighted_mean = F.sum(moisture * weight) / F.sum(weight)
    estimate = F.least(F.greatest(weighted_mean, F.min(moisture)), F.max(moisture))
    estimates = (
        select_top_donors(nearby_donors, distance_order(), "field_id")
        .groupBy(site_day_key)
        .agg(
            F.count("*").cast("int").alias("donors"),
            estimate.alias("soil_moisture_pct"),
        )
    )
    return (
        fields.join(estimates, "site")
        .join(measured, list(FIELD_DAY_KEY), "left_anti")
        .select(*FIELD_DAY_KEY, "donors", "soil_moisture_pct")
    )


def _join_field_locations(daily_moisture: DataFrame, registry: DataFrame) -> DataFrame:
    return daily_moisture.join(get_geolocated_fields(registry), "field_id").select(
        *FIELD_DAY_KEY, "moisture", "site", "point"
    )
