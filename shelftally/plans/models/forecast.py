"""Three-month category revenue forecast using global growth and per-series level and seasonality."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    cos,
    explode,
    expr,
    greatest,
    least,
    lit,
    sin,
    try_divide,
    when,
)

from shelftally.functions.money import coalesce_to_zero, safe_divide, total
from shelftally.functions.months import split_period
from shelftally.plans.kpis.programme import Programme
from shelftally.plans.models.training import HOLDOUT_MONTHS, report_quality
from shelftally.rules import STANDARD_RULES, Rules
from shelftally.session import materialize, resolve_output_folder
from shelftally.sources.tables import Source

_SERIES_KEYS = ["bu", "category"]


def _compute_yoy_growth(
    history: DataFrame, history_months: int, max_growth: float
) -> float:
    """Return the clamped year-over-year growth factor of total revenue over up to 12 recent months."""
    age = col("age")
    window_months = min(12, history_months - 12)
    recent = total("faturamento", where=age < window_months)
    prior_year = total("faturamento", where=age.between(12, 11 + window_months))
    growth = history.agg(
        when((recent > 0) & (prior_year > 0), safe_divide(recent, prior_year))
    ).first()[0]
    return min(max(growth or 1.0, 1 / max_growth), max_growth)


def _fit_seasonal_model(
    history: DataFrame, history_months: int, growth: float, growth_years: float
) -> DataFrame:
    """Fit each series' ``level`` and the ``cosine`` and ``sine`` coefficients of its annual seasonality.

    Values are adjusted for growth and averaged per calendar month. The coefficients are shrunk by
    the share of the seasonal signal attributable to residual noise, so sparse series stay flat.
    """
    age = col("age")
    years_observed = ceil((history_months - age % 12) / 12)
    adjusted_revenue = col("faturamento") * F.pow(
        growth, least(age / 12, lit(growth_years))
    )
    # Sum as decimals so the result does not depend on row order.
    monthly_means = [
        total(
            (adjusted_revenue / years_observed).cast("decimal(38,2)"),
            where=age % 12 == month,
        )
        .cast("double")
        .alias(f"m{month}")
        for month in range(12)
    ]

    def sum_over_months(term: str) -> Column:
        return expr(" + ".join(term.format(month) for month in range(12)))

    squared_amplitude = expr("cosine * cosine + sine * sine")
    residual_variance = (
        sum_over_months("pow(m{0} - level, 2)") - 6 * squared_amplitude
    ) / 9
    shrinkage_factor = greatest(
        lit(0.0), 1 - try_divide(residual_variance / 3, squared_amplitude)
    )
    return (
        history.groupBy(*_SERIES_KEYS)
        .agg(*monthly_means, total("faturamento", where=age == 0).alias("last_value"))
        .withColumns(
            {
                "level": sum_over_months("m{0}") / min(12, history_months),
                "cosine": sum_over_months("m{0} * cos({0} * pi() / 6)") / 6,
                "sine": sum_over_months("m{0} * sin({0} * pi() / 6)") / 6,
            }
        )
        .withColumn("kept", shrinkage_factor if history_months >= 12 else lit(0.0))
        .withColumns({name: col(name) * col("kept") for name in ("cosine", "sine")})
        .select(*_SERIES_KEYS, "last_value", "level", "cosine", "sine")
    )


def forecast_category_revenue(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    rules: Rules = STANDARD_RULES,
    hold_out: bool = True,
    max_growth: float = 1.5,
    growth_years: float = 3,
) -> DataFrame:
    """Forecast each category's invoiced revenue for the latest three months from earlier months.

    ``actual`` is the revenue invoiced in each holdout month. The summed absolute error is reported
    against a naive baseline that repeats each series' last training month. If ``hold_out`` is
    false, the forecast covers the three months after the latest month instead.

    ``max_growth`` caps the estimated annual growth or decline factor, and ``growth_years`` caps the
    years of growth applied to historical values. Pass ``math.inf`` to disable either limit.
    """
    if max_growth < 1:
        raise ValueError("max_growth must be at least 1")
    monthly_revenue = materialize(
        Programme.load(spark, source, rules)
        .facts("category")
        .groupBy(*_SERIES_KEYS, "period")
        .agg(total("faturamento").alias("faturamento"))
    )
    min_period, max_period = monthly_revenue.agg(
        F.min("period"), F.max("period")
    ).first()
    cutoff_period = (max_period or 0) - (HOLDOUT_MONTHS if hold_out else 0)
    history_months = max(1, cutoff_period - (min_period or 0) + 1)
    age = cutoff_period - col("period")
    history = monthly_revenue.withColumn("age", age).filter(
        "age >= 0 AND category IS NOT NULL"
    )
    growth = _compute_yoy_growth(history, history_months, max_growth)

    angle = age * math.pi / 6
    seasonal = col("level") + col("cosine") * cos(angle) + col("sine") * sin(angle)
    forecast_periods = lit([cutoff_period + step + 1 for step in range(HOLDOUT_MONTHS)])
    forecasts = (
        _fit_seasonal_model(history, history_months, growth, growth_years)
        .withColumn("period", explode(forecast_periods))
        .join(monthly_revenue, [*_SERIES_KEYS, "period"], "left")
        .select(
            "bu",
            col("category").alias("ppa"),
            *split_period(),
            greatest(lit(0.0), seasonal * F.pow(growth, -age / 12)).alias("forecast"),
            coalesce_to_zero("faturamento").alias("actual"),
            "last_value",
        )
    )
    if not hold_out:
        return forecasts.drop("actual", "last_value")
    forecasts = materialize(forecasts)
    report_quality(
        forecasts,
        resolve_output_folder(spark, output_dir),
        "forecast_model_report",
        "summed_absolute_error",
        model=expr("sum(abs(forecast - actual))"),
        baseline=expr("sum(abs(last_value - actual))"),
    )
    return forecasts.drop("last_value")
