"""Table definitions and schema validation for the raw and stored tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()


class SchemaError(ValueError):
    """A required input column is missing or has an incompatible type."""


@dataclass(frozen=True)
class Table:
    """A table definition: its name within a folder and its ordered column names and types."""

    name: str
    columns: Mapping[str, DataType]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )

    def path(self, folder: str) -> str:
        return f"{folder}/{self.name}.parquet"


DAY_KEY = ["scenario", "nom_dep", "code_dep", "year", "time"]
SERIES_KEY = ["scenario", "nom_dep", "code_dep", "year"]
YEAR_KEY = ["scenario", "nom_dep", "year"]
DEPARTMENT_YEAR_KEY = ["nom_dep", "year"]
HARVEST_MEASURES = ["yield", "area", "production"]

STRESS_FEATURES = [
    "dry_periods_count",
    "max_dry_spell_days",
    "freeze_days_count",
    "heat_days_count",
    "heavy_rain_days_count",
]
SEASONAL_FEATURES = [
    f"{statistic}_{season}"
    for statistic in ("temp_max", "temp_mean", "temp_min", "temp_std", "total_precip")
    for season in ("growing", "non_growing")
]
CLIMATE_FEATURES = [*STRESS_FEATURES, *SEASONAL_FEATURES, "winter_precip_total"]
ANNUAL_FEATURES = [
    "temp_mean",
    "temp_std",
    "temp_max",
    "temp_growing_mean",
    "temp_growing_max",
    "precip_total",
    "precip_growing_total",
]

PANEL_CATEGORIES = ["nom_dep", "soil_class", "sowing_type"]
PANEL_MEASURES = ["nitrogen_kg_ha", "irrigated_pct", "spring_temp_c", "spring_rain_mm"]

_HARVEST_COLUMNS = dict.fromkeys(HARVEST_MEASURES, DOUBLE)
_LINE_COLUMNS = {"file_name": TEXT, "line_no": LONG, "line": TEXT}
_YEAR_KEY_COLUMNS = {"scenario": TEXT, "nom_dep": TEXT, "year": INT}
_FEATURE_COLUMNS = {
    name: LONG if name in STRESS_FEATURES else DOUBLE for name in CLIMATE_FEATURES
}
_YIELD_COLUMNS = {"nom_dep": TEXT, "year": INT, "yield": DOUBLE}
_LABELLED_COLUMNS = {**_YIELD_COLUMNS, **_FEATURE_COLUMNS}

CLIMATE_READINGS = Table(
    "climate_readings",
    {
        "scenario": TEXT,
        "nom_dep": TEXT,
        "code_dep": TEXT,
        "time": TIME,
        "year": INT,
        "metric": TEXT,
        "value": DOUBLE,
    },
)
CLIMATE_LATE = Table("climate_late", {"delivery_no": INT, **CLIMATE_READINGS.columns})
HARVESTS = Table(
    "harvests", {"row_no": LONG, "department": TEXT, "year": INT, **_HARVEST_COLUMNS}
)
FORECASTS = Table("forecasts", {**_YEAR_KEY_COLUMNS, "predicted_yield": DOUBLE})
MODEL_PANEL = Table(
    "model_panel",
    {
        "row_no": LONG,
        "nom_dep": TEXT,
        "year": INT,
        "scenario": TEXT,
        "yield": DOUBLE,
        "soil_class": TEXT,
        "sowing_type": TEXT,
        **dict.fromkeys(PANEL_MEASURES, DOUBLE),
    },
)
BOUNDARIES = Table("boundaries", {"feature_no": LONG, "feature": TEXT})
NAME_FIXES = Table("name_fixes", {"profile": TEXT, "spelling": TEXT, "canonical": TEXT})
HARVEST_LINES = Table("harvest_lines", _LINE_COLUMNS)
FORECAST_LINES = Table("forecast_lines", _LINE_COLUMNS)

SILVER_YIELD = Table("silver_yield", {"nom_dep": TEXT, "year": INT, **_HARVEST_COLUMNS})
SILVER_CLIMATE = Table(
    "silver_climate",
    {
        "scenario": TEXT,
        "nom_dep": TEXT,
        "code_dep": TEXT,
        "year": INT,
        "time": TIME,
        "precip": DOUBLE,
        "temp_max": DOUBLE,
        "temp_mean": DOUBLE,
    },
)
GOLD_FEATURES = Table("gold_features", {**_YEAR_KEY_COLUMNS, **_FEATURE_COLUMNS})
TRAINING = Table("training", _LABELLED_COLUMNS)
VALIDATION = Table("validation", _LABELLED_COLUMNS)
SCENARIOS = Table("scenarios", GOLD_FEATURES.columns)
ANNUAL_MODEL = Table(
    "annual_model", {**_YIELD_COLUMNS, **dict.fromkeys(ANNUAL_FEATURES, DOUBLE)}
)
WEATHER_STRESS = Table(
    "weather_stress", {**_YEAR_KEY_COLUMNS, **dict.fromkeys(STRESS_FEATURES, LONG)}
)
FEED_QUALITY = Table(
    "feed_quality",
    {
        "scenario": TEXT,
        "metric": TEXT,
        **dict.fromkeys(["n_rows", "n_missing", "n_infinite", "n_negative"], LONG),
        **dict.fromkeys(["min_value", "max_value", "mean_value"], DOUBLE),
        "last_time": TIME,
    },
)

# Source types that may be cast to each declared type.
_COMPATIBLE_SOURCE_TYPES = {
    TEXT: (StringType,),
    INT: (IntegralType,),
    LONG: (IntegralType,),
    DOUBLE: (NumericType,),
    TIME: (TimestampNTZType, TimestampType, DateType),
}


def require_columns(
    actual: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``SchemaError`` listing any missing required columns."""
    missing = sorted(set(required) - set(actual))
    if missing:
        raise SchemaError(f"{source} lacks required columns: {', '.join(missing)}")


def conform(df: DataFrame, table: Table) -> DataFrame:
    """Validate ``df`` against the table's schema, then select and cast the declared columns."""
    actual_types = {field.name: field.dataType for field in df.schema}
    require_columns(actual_types, table.columns, table.name)
    casts = {
        name: dtype
        for name, dtype in table.columns.items()
        if actual_types[name] != dtype
    }
    type_errors = [
        f"{name} is {actual_types[name].simpleString()}, not {dtype.simpleString()}"
        for name, dtype in casts.items()
        if not isinstance(actual_types[name], _COMPATIBLE_SOURCE_TYPES[dtype])
    ]
    if type_errors:
        raise SchemaError(
            f"{table.name} has columns of the wrong type: {'; '.join(type_errors)}"
        )
    return df.select(
        [
            F.col(name).cast(casts[name]) if name in casts else name
            for name in table.columns
        ]
    )
