"""The six metrics that a field station measures, with their units and agronomic status bands."""

from __future__ import annotations

from dataclasses import dataclass

CRITICAL_LOW = "critical_low"
CRITICAL_HIGH = "critical_high"
IDEAL = "ideal"
UNKNOWN = "unknown"

# Crop growth stages in chronological order.
PHASES = ("emergence", "vegetative", "flowering", "pod_set", "pod_fill")
DEFAULT_PHASE = "vegetative"


@dataclass(frozen=True)
class Band:
    """A status and its upper bound: ``below`` (exclusive), ``up_to`` (inclusive) or unbounded."""

    status: str
    below: int | None = None
    up_to: int | None = None


@dataclass(frozen=True)
class Metric:
    """The definition of a measured quantity.

    ``type`` is its name in long-format readings and ``column`` in wide-format records. TRUSTED stores
    it as a decimal with ``precision`` and scale 2. ``lowest`` and ``highest`` are its physical bounds.
    """

    type: str
    unit: str
    column: str
    precision: int
    lowest: int | None = None
    highest: int | None = None
    bands: tuple[Band, ...] = ()

    @property
    def stored_type(self) -> str:
        return f"decimal({self.precision},2)"

    @property
    def overflow_at(self) -> int:
        """The smallest magnitude that overflows the metric's decimal type in TRUSTED."""
        return 10 ** (self.precision - 2)

    @property
    def status_column(self) -> str:
        return f"{self.type}_status"


# Status bands for soybeans, in ascending order of value.
AIR_TEMPERATURE_BANDS = (
    Band(CRITICAL_LOW, below=15),
    Band("alert_low", below=20),
    Band(IDEAL, up_to=30),
    Band("alert_high", up_to=35),
    Band(CRITICAL_HIGH),
)
SOIL_MOISTURE_BANDS = (
    Band(CRITICAL_LOW, below=40),
    Band("alert_low", below=60),
    Band(IDEAL, up_to=80),
    Band(CRITICAL_HIGH),
)
PRECIPITATION_BANDS = (
    Band(UNKNOWN, below=0),
    Band("dry", up_to=0),
    Band("light_rain", up_to=10),
    Band("heavy_rain"),
)

AIR_TEMPERATURE = Metric(
    "air_temperature", "°C", "air_temperature_c", 5, bands=AIR_TEMPERATURE_BANDS
)
AIR_HUMIDITY = Metric("air_humidity", "%", "air_humidity_pct", 5, lowest=0, highest=100)
SOIL_TEMPERATURE = Metric("soil_temperature", "°C", "soil_temperature_c", 5)
SOIL_MOISTURE = Metric(
    "soil_moisture",
    "%",
    "soil_moisture_pct",
    5,
    lowest=0,
    highest=100,
    bands=SOIL_MOISTURE_BANDS,
)
PRECIPITATION = Metric(
    "precipitation", "mm", "precipitation_mm", 6, bands=PRECIPITATION_BANDS
)
SOLAR_RADIATION = Metric("solar_radiation", "W/m²", "solar_radiation_wm2", 6, lowest=0)

METRICS = (
    AIR_TEMPERATURE,
    AIR_HUMIDITY,
    SOIL_TEMPERATURE,
    SOIL_MOISTURE,
    PRECIPITATION,
    SOLAR_RADIATION,
)
METRIC_COLUMNS = tuple(metric.column for metric in METRICS)

LABELLED_METRICS = tuple(metric for metric in METRICS if metric.bands)

# Metrics whose critical bands indicate crop stress.
STRESS_METRICS = (AIR_TEMPERATURE, SOIL_MOISTURE)

# Metrics that change gradually, so a jump or a flatline suggests a sensor fault.
GRADUAL_METRICS = (AIR_TEMPERATURE, AIR_HUMIDITY, SOIL_TEMPERATURE, SOIL_MOISTURE)

# Values outside these ranges indicate error codes or unit mismatches, not real weather.
PLAUSIBLE_CELSIUS = (-50, 60)
PLAUSIBLE_PERCENT = (0, 100)
