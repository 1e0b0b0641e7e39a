"""Job that builds the dashboard tables from harvest, forecast and boundary files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilth.dashboard.history import baseline_area, kpi_aggregates
from tilth.dashboard.projection import validate_growth_rate, conditional_kpi_aggregates
from tilth.dashboard.tables import build_history_table, build_projection_table
from tilth.functions.aggregates import total
from tilth.functions.numbers import finite_or_null
from tilth.functions.text import strip
from tilth.operators.tables import all_not_null
from tilth.regions.boundaries import region_table
from tilth.regions.keys import french_name_fixes
from tilth.regions.matching import find_name_collisions, with_previous_name
from tilth.reporting import warn_about
from tilth.schemas import DOUBLE, HARVEST_MEASURES, HARVESTS, INT, LONG, TEXT, Table
from tilth.settings import HISTORICAL, SCENARIO_LABELS
from tilth.sources.csv_files import forecast_output, read_csv, read_forecast_csv
from tilth.sources.files import require_paths
from tilth.sources.geojson import read_boundaries
from tilth.sources.parquet import read_tables, write_table
from tilth.sources.scratch import materialize
from tilth.threads import run_concurrently

# Maps each history measure to its projection column.
_PROJECTED_COLUMNS = {
    "yield": "yield_pred",
    "area": "area_adj",
    "production": "production_pred",
}
_GEO_COLUMNS = {"dep_norm": TEXT, "department_geo": TEXT}

HISTORY = Table("history", {**HARVESTS.columns, **_GEO_COLUMNS})
PROJECTION = Table(
    "projection",
    {
        **{"scenario": TEXT, "department": TEXT, "year": INT, **_GEO_COLUMNS},
        **dict.fromkeys(["area_baseline", *_PROJECTED_COLUMNS.values()], DOUBLE),
    },
)
YEARLY_TOTALS = Table(
    "yearly_totals",
    {
        **{"series": TEXT, "year": INT, "n_rows": LONG},
        **dict.fromkeys(["total_area", "total_production", "weighted_yield"], DOUBLE),
        **{f"n_map_{measure}": LONG for measure in HARVEST_MEASURES},
    },
)


@dataclass(frozen=True)
class DashboardFiles:
    """Paths to a ``;``-delimited harvest CSV, the directory of three forecast CSVs and a GeoJSON map.

    ``multiline`` allows quoted line breaks in the harvest CSV.
    """

    harvests_csv: str
    forecast_dir: str
    geojson: str
    multiline: bool = False


def run_dashboard(
    spark: SparkSession,
    files: DashboardFiles,
    output_dir: str,
    growth_pct: float = 0.0,
    name_fixes: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the history, projection and yearly totals tables, and return the totals.

    ``growth_pct`` is the annual area growth, from -10 to 10. Blank departments and non-finite numbers
    are treated as null. Name collisions, unmatched departments and departments without a baseline
    area are written to ``reports``. ``name_fixes`` defaults to the French department corrections.
    """
    validate_growth_rate(growth_pct)
    scenarios = SCENARIO_LABELS.values()
    reports_dir = f"{output_dir}/reports"
    forecast_paths = [
        forecast_output(files.forecast_dir, scenario) for scenario in scenarios
    ]
    require_paths(spark, [files.harvests_csv, *forecast_paths, files.geojson])
    harvests = read_csv(spark, files.harvests_csv, HARVESTS, ";", files.multiline)
    forecasts = read_forecast_csv(spark, files.forecast_dir, scenarios)
    harvests, forecasts, regions = run_concurrently(
        spark,
        [
            lambda: materialize(_blanks_to_null(harvests, "department")),
            lambda: materialize(_blanks_to_null(forecasts, "nom_dep")),
            lambda: materialize(
                region_table(materialize(read_boundaries(spark, files.geojson)))
            ),
        ],
    )
    name_fixes = french_name_fixes(spark) if name_fixes is None else name_fixes

    def write_history() -> None:
        write_table(
            build_history_table(harvests, regions, name_fixes, reports_dir),
            output_dir,
            HISTORY,
        )

    def write_projection() -> None:
        baseline = baseline_area(harvests)
        projection = build_projection_table(
            forecasts, baseline, regions, name_fixes, growth_pct, reports_dir
        )
        write_table(projection, output_dir, PROJECTION)

    def report_collisions() -> None:
        collisions = find_name_collisions(with_previous_name(regions, name_fixes))
        warn_about("region names that collide", collisions, reports_dir)

    run_concurrently(spark, [write_history, write_projection, report_collisions])
    return write_table(
        _yearly_totals(_series(spark, output_dir)), output_dir, YEARLY_TOTALS
    )


def read_map_values(
    spark: SparkSession,
    output_dir: str,
    year: int,
    measure: str,
    series: str = HISTORICAL,
) -> DataFrame:
    """Read the rows shown on a map of one year's yield, area or production.

    ``series`` is ``historical`` or a scenario.
    """
    if measure not in HARVEST_MEASURES:
        raise ValueError(
            f"measure must be one of {', '.join(HARVEST_MEASURES)}: {measure!r}"
        )
    df = _series(spark, output_dir).filter(
        (F.col("series") == series) & (F.col("year") == year)
    )
    return df.select("department", "department_geo", measure).dropna()


def _blanks_to_null(df: DataFrame, name_col: str) -> DataFrame:
    finite_exprs = {
        column: finite_or_null(column)
        for column, dtype in df.dtypes
        if dtype == "double"
    }
    return df.withColumns(
        {name_col: F.when(strip(name_col) != "", F.col(name_col)), **finite_exprs}
    )


def _series(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read and union the history and projection tables, using the history column names."""
    history, projection = read_tables(spark, output_dir, HISTORY, PROJECTION)
    keys = ["year", "department", "department_geo"]
    observed = history.select(
        F.lit(HISTORICAL).alias("series"), *keys, *_PROJECTED_COLUMNS
    )
    return observed.union(
        projection.select("scenario", *keys, *_PROJECTED_COLUMNS.values())
    )


def _yearly_totals(series: DataFrame) -> DataFrame:
    """Aggregate all rows by series and year. Projected weighted yield uses only production map rows."""
    measures = "production", "area", "yield"
    observed = kpi_aggregates(*measures)[-1]
    projected = conditional_kpi_aggregates(
        all_not_null(["department_geo", "production"]), *measures
    )[-1]
    weighted_yield = F.when(F.col("series") == HISTORICAL, observed).otherwise(
        projected
    )
    return series.groupBy("series", "year").agg(
        F.count("*").alias("n_rows"),
        total("area").alias("total_area"),
        total("production").alias("total_production"),
        weighted_yield.alias("weighted_yield"),
        *[
            F.count_if(all_not_null(["department_geo", m])).alias(f"n_map_{m}")
            for m in measures
        ],
    )
