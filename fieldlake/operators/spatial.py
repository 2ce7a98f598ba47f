"""Radius and nearest-neighbour searches that avoid all-pairs comparisons in dense areas.

Fields with the same coordinates form one site. Sites are indexed in a grid of cubic cells that is
recursively subdivided in dense areas. A search descends level by level, accepting or pruning whole
cells and expanding only the remaining candidates. Sparse areas need a single step.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlake.functions.geo import (
    AXES,
    chord_to_arc,
    chord_distance,
    arc_to_chord,
    grid_cell_id,
    to_cartesian,
)
from fieldlake.operators.joins import join_summary
from fieldlake.session import repartition_for_fanout

DENSE_SITE_THRESHOLD = 32

_MAX_DEPTH = 7
_DIVISIONS = 4

# Stops rounding error from accepting or pruning a cell; borderline cases are checked per site.
_MARGIN_KM = 1e-6


def get_geolocated_fields(registry: DataFrame) -> DataFrame:
    """Return the fields with finite coordinates, adding a ``site`` id and a Cartesian ``point``."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    is_finite = (F.abs(latitude) < float("inf")) & (F.abs(longitude) < float("inf"))
    return registry.filter(is_finite).withColumns(
        {
            "site": F.concat_ws(",", latitude, longitude),
            "point": to_cartesian(latitude, longitude),
        }
    )


def distance_order() -> Column:
    """Return a sort key for ``distance_km`` in whole micrometres, so rounding errors tie."""
    return F.rint(F.col("distance_km") * 1e9)


class _Area(NamedTuple):
    """A subset of sites and the number of grid levels between them and the top level."""

    sites: DataFrame
    depth: int


class SiteGrid:
    """A spatial index of the sites in ``df`` for searches within ``radius_km``.

    Sites are only matched within the same ``group_cols`` group. ``df`` is read several times, so
    materialize it first. A node is either a grid cell or a single site.
    """

    def __init__(
        self,
        df: DataFrame,
        radius_km: float,
        group_cols: Sequence[str] = (),
        crowded: int = DENSE_SITE_THRESHOLD,
    ):
        self.by = list(group_cols)
        self.sites = df.select(*group_cols, "site", "point").distinct()
        self.reach = arc_to_chord(radius_km)
        self.depth = self._depth_needed(crowded)
        self._areas = self._split(crowded) if self.depth else [_Area(self.sites, 0)]

    def patch(self) -> Column:
        """Return a row's patch: a cell whose sites are all within the radius of each other."""
        return self._cube(1)

    def region(self, patches_per_side: int) -> Column:
        """Return a row's region: a cube of patches. ``patches_per_side`` must be a power of two."""
        return grid_cell_id(F.col("point"), self._side(1) * patches_per_side)

    def nodes_holding(self) -> Column:
        """Return an array of all nodes that contain a row's site."""
        return F.array(
            *(self._cube(level) for level in range(1, self.depth + 1)), F.col("site")
        )

    def surroundings(self) -> DataFrame:
        """For each site, find nodes that cover it and every site within the radius exactly once.

        Returns the group columns, ``site``, ``point``, ``node`` and the node's ``node_patch``.
        """
        matches = []
        for area in self._areas:
            frontier = self._entered(self.sites)
            for level in range(1, area.depth + 2):
                pairs = self._opened(frontier, area, level)
                within_radius = F.col("farthest") <= self.reach
                matches.append(
                    pairs.filter(within_radius).select(
                        *self.sites.columns, "node", "node_patch"
                    )
                )
                frontier = pairs.filter(~within_radius)
        return reduce(DataFrame.unionByName, matches)

    def neighbourhoods(self) -> DataFrame:
        """Return each ``site`` with its surrounding ``nodes`` and their ``neighbourhood`` hash.

        Sites in a dense cluster usually have the same nodes and therefore share a hash. The array
        stays short because whole cells cover everything except the edge of the search radius.
        """
        nodes = F.sort_array(F.collect_list("node"))
        nodes_hash = F.unhex(F.sha2(F.array_join(nodes, " "), 256))
        per_site = self.surroundings().groupBy("site", *self.by)
        return per_site.agg(nodes.alias("nodes"), nodes_hash.alias("neighbourhood"))

    def nearest(self, probes: DataFrame, k: int) -> DataFrame:
        """Find each probe's ``k`` nearest sites within the radius, including ties.

        Probes need ``site`` and ``point`` columns and are matched against every group. Returns
        the group columns, ``site``, ``near_site`` and ``distance_km``.

        A few probes fan out to many pairs, so the pairs are repartitioned before ranking. Spark
        then sizes the sort tasks by the pairs instead of sorting in the tasks that produced them.
        """
        probes = repartition_for_fanout(probes.select("site", "point").distinct())
        candidates = (self._nearest(probes, k, area) for area in self._areas)
        rank = F.rank().over(
            Window.partitionBy("site", *self.by).orderBy(distance_order())
        )
        return (
            reduce(DataFrame.unionByName, candidates)
            .repartition("site", *self.by)
            .withColumn("place", rank)
            .filter(F.col("place") <= k)
            .drop("place")
        )

    def _nearest(self, probes: DataFrame, k: int, area: _Area) -> DataFrame:
        probe_window = Window.partitionBy("site", *self.by)
        cumulative_sites = F.sum("sites").over(probe_window.orderBy("farthest"))
        distance_bound = F.min(F.when(F.col("so_far") >= k, F.col("farthest"))).over(
            probe_window
        )
        frontier = self._entered(probes)
        for level in range(1, area.depth + 1):
            frontier = (
                self._opened(frontier, area, level)
                .withColumn("so_far", cumulative_sites)
                .withColumn("bound", F.coalesce(distance_bound, F.lit(self.reach)))
                .filter(F.col("nearest") <= F.col("bound"))
            )
        return self._opened(frontier, area, area.depth + 1).select(
            *self.by,
            "site",
            F.col("node").alias("near_site"),
            chord_to_arc(F.col("nearest")).alias("distance_km"),
        )

    def _side(self, level: int) -> float:
        return 2 * (self.reach + 2 * _MARGIN_KM) / _DIVISIONS**level

    def _cube(self, level: int) -> Column:
        return grid_cell_id(F.col("point"), self._side(level))

    def _depth_needed(self, crowded: int) -> int:
        """Return the first level with no dense cells. The finest cells are a metre or two wide."""
        cells = F.array(*(self._cube(level) for level in range(_MAX_DEPTH)))
        (max_dense_level,) = (
            self.sites.select(*self.by, F.posexplode(cells).alias("level", "cube"))
            .groupBy(*self.by, "level", "cube")
            .count()
            .agg(F.max(F.when(F.col("count") > crowded, F.col("level"))))
            .first()
        )
        return 0 if max_dense_level is None else max_dense_level + 1

    def _split(self, crowded: int) -> list[_Area]:
        """Split the sites into those in sparse top-level cells and those in dense ones."""
        indexed_sites = self.sites.withColumn("top", self._cube(0))
        cell_keys = [*self.by, "top"]
        dense_cells = (
            indexed_sites.groupBy(cell_keys).count().filter(F.col("count") > crowded)
        )
        return [
            _Area(join_summary(indexed_sites, dense_cells, cell_keys, "left_anti"), 0),
            _Area(
                join_summary(indexed_sites, dense_cells, cell_keys, "left_semi"),
                self.depth,
            ),
        ]

    def _entered(self, probes: DataFrame) -> DataFrame:
        """Pair each probe with the top-level cells its radius can overlap, at most two per axis."""
        radius = self.reach + _MARGIN_KM
        corners = product((-radius, radius), repeat=len(AXES))
        cells = F.array(
            *(grid_cell_id(F.col("point"), self._side(0), corner) for corner in corners)
        )
        return probes.withColumn("node", F.explode(F.array_distinct(cells)))

    def _nodes(self, area: _Area, level: int) -> DataFrame:
        """Return a level's nodes with their bounding spheres (``centre`` and radius ``spread``)."""
        indexed_sites = area.sites.withColumns(
            {"parent": self._cube(level - 1), "node_patch": self.patch()}
        )
        common_cols = [*self.by, "parent", "node_patch"]
        if level > area.depth:
            return indexed_sites.select(
                *common_cols,
                F.col("site").alias("node"),
                F.col("point").alias("centre"),
                F.lit(0.0).alias("spread"),
            )
        bbox_min, bbox_max = (
            F.struct(*(agg_func(f"point.{axis}").alias(axis) for axis in AXES))
            for agg_func in (F.min, F.max)
        )
        return indexed_sites.groupBy(*common_cols, self._cube(level).alias("node")).agg(
            F.struct(*(((bbox_min[a] + bbox_max[a]) / 2).alias(a) for a in AXES)).alias(
                "centre"
            ),
            (chord_distance(bbox_min, bbox_max) / 2 + _MARGIN_KM).alias("spread"),
            F.count("*").alias("sites"),
        )

    def _opened(self, frontier: DataFrame, area: _Area, level: int) -> DataFrame:
        """Expand each node into its children that overlap the radius, with site distance bounds."""
        group_cols = [name for name in self.by if name in frontier.columns]
        probes = frontier.select(
            *group_cols, "site", "point", F.col("node").alias("parent")
        )
        distance = chord_distance(F.col("point"), F.col("centre"))
        node_radius = F.col("spread")
        return (
            join_summary(probes, self._nodes(area, level), [*group_cols, "parent"])
            .withColumns(
                {"nearest": distance - node_radius, "farthest": distance + node_radius}
            )
            .filter(F.col("nearest") <= self.reach)
        )
