"""All named queries. Each is a function of a session and a snapshot folder."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fieldlake.agronomy import queries as agronomy
from fieldlake.operators import queries as operators
from fieldlake.operators import steps
from fieldlake.plans import queries as plans
from fieldlake.quality import queries as quality
from fieldlake.sources import queries as sources
from fieldlake.streaming import queries as streaming
from fieldlake.weather import queries as weather

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    return {
        name: function
        for module in (
            sources,
            operators,
            steps,
            plans,
            streaming,
            quality,
            agronomy,
            weather,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
