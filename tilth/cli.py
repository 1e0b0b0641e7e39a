"""Climate and crop-yield analytics on Apache Spark."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tilth.catalog import named_queries
from tilth.deliveries.ingest import ingest_forecasts, ingest_harvests
from tilth.impact.report import run_impact_report
from tilth.models.panel import PANEL_TREES, EARLY_STOPPING_ROUNDS
from tilth.models.regressors import MODEL_TYPES
from tilth.models.runs import DEFAULT_EXPERIMENT
from tilth.operators.tables import slice_panel, union_tagged
from tilth.plans.dashboard import DashboardFiles, read_map_values, run_dashboard
from tilth.plans.forecast import DEFAULT_MODEL_TYPES, run_forecast_stage
from tilth.plans.full_run import FullRun
from tilth.plans.gold import run_gold_stage
from tilth.plans.handover import reconcile_handover
from tilth.plans.holdout import run_holdout_forecast
from tilth.plans.scoring import score_with_stored_run
from tilth.plans.silver import run_silver_stage
from tilth.reporting import log
from tilth.schemas import HARVEST_MEASURES, NAME_FIXES
from tilth.session import build_session
from tilth.settings import HISTORICAL, LAST_TRAINING_YEAR, ImpactSettings
from tilth.sources.csv_files import read_lines
from tilth.sources.geojson import read_boundaries
from tilth.sources.parquet import read_table
from tilth.streaming import feed

_INGEST_FUNCTIONS = {"harvests": ingest_harvests, "forecasts": ingest_forecasts}
_STREAMS = {
    "daily": feed.daily_climate_stream,
    "stress": feed.weather_stress_stream,
    "quality": feed.feed_quality_stream,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show its result or save it as Parquet."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    result = args.action(
        SparkSession.getActiveSession() or build_session(args.master), args
    )
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(args.show, truncate=False)


def _silver(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage 1: clean harvests.csv and climate_readings.parquet."""
    return run_silver_stage(spark, args.bronze_dir, args.silver_dir)


def _gold(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage 2: derive the yearly features and the modelling tables."""
    gold = run_gold_stage(
        spark, args.silver_dir, args.gold_dir, args.last_training_year
    )
    return gold.stacked().groupBy("dataset").count()


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stage 3: train and evaluate models, and forecast the scenarios."""
    dirs = (args.gold_dir, args.models_dir)
    forecasts = run_forecast_stage(spark, *dirs, args.experiment, args.model_types)
    return union_tagged("model_type", forecasts)


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run all three stages, skipping those that are up to date."""
    job = FullRun(
        args.bronze_dir,
        args.output_dir,
        args.experiment,
        args.model_types,
        args.last_training_year,
    )
    job.run(spark)
    return job.stored_tables(spark)


def _holdout(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train on prepared panel data with early stopping, and predict the final holdout years."""
    tree_params = replace(PANEL_TREES, n_trees=args.max_rounds)
    return run_holdout_forecast(
        spark, args.panel_csv, args.output_dir, tree_params, args.patience
    )


def _impact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the financial, land-use and carbon impact of published forecasts."""
    periods = (tuple(args.past_years), tuple(args.future_years))
    settings = ImpactSettings(
        args.price, *periods, args.co2_per_ha, args.keep, args.drop
    )
    return run_impact_report(spark, args.silver_dir, args.forecast_dir, settings)


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Forecast the scenarios with a saved model, without retraining."""
    return score_with_stored_run(
        spark, args.models_dir, args.gold_dir, args.output_dir, args.run
    )


def _handover(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile published forecasts with the data read by the loader and the impact analysis."""
    return reconcile_handover(
        spark, args.forecast_dir, args.silver_dir, args.reports_dir
    )


def _dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build and write the dashboard tables from harvest, forecast and GeoJSON files."""
    files = DashboardFiles(args.harvests_csv, args.forecast_dir, args.geojson)
    fixes = read_table(spark, args.name_fixes, NAME_FIXES) if args.name_fixes else None
    return run_dashboard(spark, files, args.output_dir, args.growth, fixes)


def _map(spark: SparkSession, args: Namespace) -> DataFrame:
    """List one year's map values from the saved dashboard tables."""
    return read_map_values(
        spark, args.dashboard_dir, args.year, args.measure, args.series
    )


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest a directory of CSV files with inconsistent headers."""
    result = _INGEST_FUNCTIONS[args.kind](read_lines(spark, args.folder))
    result.warn(args.reports)
    return result.rows


def _boundaries(spark: SparkSession, args: Namespace) -> DataFrame:
    """Parse GeoJSON files into a table of boundary features."""
    return read_boundaries(spark, args.geojson)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from a directory of incoming readings."""
    stream = _STREAMS[args.table](feed.read_feed(spark, args.feed_dir), args.store_dir)
    if args.every:
        stream.trigger(processingTime=args.every).start().awaitTermination()
    else:
        feed.drain(stream)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a directory of raw Parquet tables."""
    result = named_queries()[args.name](spark, args.data_dir)
    return slice_panel(result, args.scenarios, args.departments, args.years)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tilth", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit gives one")
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=40, metavar="ROWS", help="rows to print"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(action: Callable, *path_args: str) -> ArgumentParser:
        name = action.__name__.lstrip("_")
        summary = action.__doc__
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    add_command(_silver, "bronze_dir", "silver_dir")
    gold = add_command(_gold, "silver_dir", "gold_dir")
    train = add_command(_train, "gold_dir", "models_dir")
    run = add_command(_run, "bronze_dir", "output_dir")
    for command in (gold, run):
        command.add_argument(
            "--last-training-year", type=int, default=LAST_TRAINING_YEAR
        )
    for training_command in (train, run):
        training_command.add_argument("--experiment", default=DEFAULT_EXPERIMENT)
        training_command.add_argument(
            "--model-types", nargs="+", choices=MODEL_TYPES, default=DEFAULT_MODEL_TYPES
        )

    holdout = add_command(_holdout, "panel_csv", "output_dir")
    holdout.add_argument("--max-rounds", type=int, default=PANEL_TREES.n_trees)
    holdout.add_argument("--patience", type=int, default=EARLY_STOPPING_ROUNDS)

    impact = add_command(_impact, "silver_dir", "forecast_dir")
    defaults = ImpactSettings()
    impact.add_argument(
        "--price", type=float, default=defaults.price_usd_per_t, help="USD per tonne"
    )
    impact.add_argument("--past-years", type=int, nargs=2, default=defaults.past_years)
    impact.add_argument(
        "--future-years", type=int, nargs=2, default=defaults.future_years
    )
    impact.add_argument(
        "--co2-per-ha", type=float, default=defaults.co2_t_per_ha, help="tonnes"
    )
    impact.add_argument(
        "--keep", type=int, default=defaults.n_best_kept, help="best departments"
    )
    impact.add_argument(
        "--drop", type=int, default=defaults.n_weakest_dropped, help="weakest ones"
    )

    score = add_command(_score, "models_dir", "gold_dir", "output_dir")
    score.add_argument(
        "--run", help="the run's name; by default the one with the lowest error"
    )
    add_command(_handover, "forecast_dir", "silver_dir", "reports_dir")

    dashboard = add_command(
        _dashboard, "harvests_csv", "forecast_dir", "geojson", "output_dir"
    )
    dashboard.add_argument(
        "--growth", type=float, default=0.0, help="of area, in percent a year"
    )
    dashboard.add_argument(
        "--name-fixes", metavar="DIR", help="a folder with name_fixes.parquet"
    )
    map_command = add_command(_map, "dashboard_dir")
    map_command.add_argument("year", type=int)
    map_command.add_argument("measure", choices=HARVEST_MEASURES)
    map_command.add_argument(
        "--series", default=HISTORICAL, help="historical, or a scenario"
    )

    ingest = add_command(_ingest, "folder")
    ingest.add_argument("--kind", choices=_INGEST_FUNCTIONS, required=True)
    ingest.add_argument(
        "--reports", metavar="DIR", help="keep the lists of what was left out"
    )
    add_command(_boundaries, "geojson")

    stream = add_command(_stream, "feed_dir", "store_dir")
    stream.add_argument("--table", choices=_STREAMS, required=True)
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '5 minutes'"
    )

    queries = add_command(_query).add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, function in named_queries().items():
        query = queries.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        query.add_argument("data_dir")
        query.add_argument("--scenarios", nargs="+", help="show only these scenarios")
        query.add_argument(
            "--departments", nargs="+", help="show only these departments"
        )
        query.add_argument(
            "--years", type=int, nargs=2, help="show only this range of years"
        )
    return parser
