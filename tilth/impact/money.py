"""Financial impact of restricting production to the highest-yield departments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.functions.aggregates import total
from tilth.functions.numbers import present
from tilth.operators.joins import lookup_join, join_group_stats
from tilth.operators.ordering import top_k_per_group
from tilth.operators.tables import union_all
from tilth.settings import ImpactSettings
from tilth.sources.scratch import materialize


def yield_uplift(forecasts: DataFrame, n_best: int) -> DataFrame:
    """Return the department count, overall mean yield and top ``n_best`` mean per scenario."""
    valid_yield = F.when(F.isnotnull("nom_dep"), present("predicted_yield"))
    departments = forecasts.groupBy("scenario", "nom_dep").agg(
        F.avg(valid_yield).alias("yield")
    )
    overall = departments.groupBy("scenario").agg(
        F.count("yield").alias("n_departments"), F.avg("yield").alias("average_yield")
    )
    best = top_k_per_group(
        departments, n_best, [F.desc_nulls_last("yield"), "nom_dep"], ["scenario"]
    )
    best_mean = best.groupBy("scenario").agg(F.avg("yield").alias("best_yield"))
    return lookup_join(overall, best_mean, ["scenario"], match_nulls=True)


def financial_impact(
    forecasts: DataFrame, yields: DataFrame, settings: ImpactSettings = ImpactSettings()
) -> DataFrame:
    """Compute each scenario's yearly gain if the mean national area had top-department yields."""
    yearly = yields.groupBy("year").agg(total(present("area")).alias("area"))
    mean_area = yearly.agg(F.avg("area").alias("mean_yearly_area"))
    # If no department is excluded, the means differ only by rounding error, so the gain is zero.
    all_selected = F.col("n_departments").between(1, settings.n_best_kept)
    uplift = F.when(all_selected, 0.0).otherwise(
        F.col("best_yield") - F.col("average_yield")
    )
    return join_group_stats(
        yield_uplift(forecasts, settings.n_best_kept), mean_area
    ).select(
        "scenario",
        "best_yield",
        "average_yield",
        "mean_yearly_area",
        (uplift * F.col("mean_yearly_area") * settings.price_usd_per_t).alias(
            "impact_usd"
        ),
    )


def with_overall_impact(per_scenario: DataFrame) -> DataFrame:
    """Append an ``All`` row with the mean impact across scenarios, flagged by ``is_overall``."""
    scenarios = materialize(per_scenario)
    overall = scenarios.agg(
        F.lit("All").alias("scenario"),
        F.lit(True).alias("is_overall"),
        F.avg("impact_usd").alias("impact_usd"),
    )
    combined = union_all([scenarios.withColumn("is_overall", F.lit(False)), overall])
    return combined.select(
        "scenario", "is_overall", *scenarios.drop("scenario").columns
    )
