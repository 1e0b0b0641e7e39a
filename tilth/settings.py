"""Climate feed constants and default job parameters."""

from __future__ import annotations

from dataclasses import dataclass

# Scenario names in the climate feed, and the published label for each future scenario.
HISTORICAL = "historical"
MIDDLE_SCENARIO = "ssp2_4_5"
SCENARIO_LABELS = {
    "ssp1_2_6": "scenario_126",
    "ssp2_4_5": "scenario_245",
    "ssp5_8_5": "scenario_585",
}

# Metric names in the climate feed, and the daily table column that each one maps to.
MEAN_TEMPERATURE = "near_surface_air_temperature"
MAX_TEMPERATURE = "daily_maximum_near_surface_air_temperature"
PRECIPITATION = "precipitation"
DAILY_MEASURES = {
    MEAN_TEMPERATURE: "temp_mean",
    MAX_TEMPERATURE: "temp_max",
    PRECIPITATION: "precip",
}

ZERO_CELSIUS_K = 273.15
HISTORICAL_YEARS = (1982, 2014)
LAST_TRAINING_YEAR = 2011
BASELINE_YEAR = 2014
SEED = 42


@dataclass(frozen=True)
class FeatureSettings:
    """Thresholds and season definitions for the yearly climate features.

    A winter is the ``autumn_months`` of one year followed by the ``winter_months`` of the next.
    ``in_task_days`` is the maximum number of daily rows per department-year that a single task
    should process. ``None`` skips the check, for a feed known to have at most a few rows per day.
    The last three settings select the input columns from the daily table.
    """

    dry_below_mm: float = 0.1
    min_spell_days: int = 7
    freeze_below_k: float = 273.15
    heat_above_k: float = 303.15
    heavy_rain_above_mm: float = 20.0
    growing_months: tuple[int, ...] = (3, 4, 5, 6, 7)
    autumn_months: tuple[int, ...] = (9, 10, 11, 12)
    winter_months: tuple[int, ...] = (1, 2)
    in_task_days: int | None = 1_000_000
    rain_column: str = "precip"
    extreme_temp_column: str = "temp_max"
    seasonal_temp_column: str = "temp_mean"

    def __post_init__(self) -> None:
        if self.min_spell_days < 1 or (
            self.in_task_days is not None and self.in_task_days < 1
        ):
            raise ValueError("min_spell_days and in_task_days must be at least 1")
        months = (*self.growing_months, *self.autumn_months, *self.winter_months)
        if not all(1 <= month <= 12 for month in months):
            raise ValueError("months must lie between 1 and 12")
        if set(self.autumn_months) & set(self.winter_months):
            raise ValueError("autumn_months and winter_months must not overlap")


@dataclass(frozen=True)
class ImpactSettings:
    """Prices, inclusive year ranges and department counts for the impact metrics."""

    price_usd_per_t: float = 120.0
    past_years: tuple[int, int] = (2010, 2014)
    future_years: tuple[int, int] = (2040, 2050)
    co2_t_per_ha: float = 100.0
    n_best_kept: int = 70
    n_weakest_dropped: int = 20

    def __post_init__(self) -> None:
        if self.n_best_kept < 1 or self.n_weakest_dropped < 0:
            raise ValueError(
                "n_best_kept must be positive and n_weakest_dropped not negative"
            )
        if any(start > end for start, end in (self.past_years, self.future_years)):
            raise ValueError("a period must not end before it starts")
