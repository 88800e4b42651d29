"""Scorecards for past months, comparing current values with those as of each month's close."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    dayofmonth,
    explode,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from shelftally.functions.money import VALUE_TYPES, coalesce_to_zero
from shelftally.functions.months import (
    in_rolling_windows,
    to_period,
    date_to_period,
    label_to_period,
    split_period,
    period_to_year,
)
from shelftally.operators.unions import union_all
from shelftally.plans.kpis.dashboard import (
    NUMERIC_ASSORTMENT,
    NUMERIC_COVERAGE,
    REVENUE,
    REVENUE_YTD,
    UNITS,
    WEIGHTED_ASSORTMENT,
    WEIGHTED_COVERAGE,
    kpi_facts,
    build_kpi_table,
)
from shelftally.plans.kpis.programme import Programme, build_month_grid
from shelftally.plans.kpis.scorecard import (
    validate_value_type,
    payout_band,
    scorecard_columns,
)
from shelftally.plans.reconciliation.detail import DETAIL_INPUTS
from shelftally.rules import STANDARD_RULES, Rules
from shelftally.session import materialize, resolve_output_folder
from shelftally.sinks.tables import replace_partitions
from shelftally.sources.schemas import TARGETS
from shelftally.sources.tables import Source

_SCORECARD_KEYS = ["ano", "mes_num", "tipo_vlr"]


def _first_open_period(closing_day: int) -> Column:
    """Return the later of the line's month and the earliest month still open when it arrived."""
    received_date = col("received_at").cast("date")
    oldest_open = date_to_period(received_date) - (
        dayofmonth(received_date) <= closing_day
    ).cast("int")
    return greatest(to_period(), oldest_open)


def _compute_kpis_at_close(
    programme: Programme, facts: DataFrame, grid: DataFrame
) -> DataFrame:
    """Compute point-in-time KPIs as of each month's close, for all months in one query plan."""
    period = col("period")
    known_from = col("known_from")
    rules = programme.rules
    on_time_facts = facts.filter(known_from == period)
    # A late-arriving line counts towards year-to-date revenue from its known_from month onwards.
    ytd_facts = facts.filter(
        period_to_year(known_from) == period_to_year(period)
    ).withColumn("period", known_from)
    rolling_facts = in_rolling_windows(facts, rules.numeric_months).filter(
        known_from <= period
    )
    single_month_programme = programme.applied_to(
        rules=replace(rules, numeric_months=1)
    )
    return union_all(
        build_kpi_table(kpi_programme, as_of_facts, kpis=kpis, grid=grid)
        for kpi_programme, as_of_facts, kpis in (
            (
                programme,
                on_time_facts,
                (REVENUE, WEIGHTED_COVERAGE, WEIGHTED_ASSORTMENT),
            ),
            (programme, ytd_facts, (REVENUE_YTD,)),
            (
                single_month_programme,
                rolling_facts,
                (NUMERIC_COVERAGE, NUMERIC_ASSORTMENT),
            ),
        )
    )


def rescore_closed_months(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    rules: Rules = STANDARD_RULES,
    months: Sequence[int] | None = None,
    value_types: Sequence[str] = VALUE_TYPES,
    closing_day: int = 10,
) -> DataFrame:
    """Rescore past months with late-arriving sales and report which payout bands changed.

    Every target row is scored for each of ``value_types`` in every month that the sales span,
    optionally filtered to ``months`` (YYYYMM, e.g. 202603). A month closes at the end of
    ``closing_day`` in the following month; ``realizado_at_close`` and ``faixa_at_close`` only
    include lines received by then. Only the selected months and value types are overwritten in the
    output tables.
    """
    programme = Programme.load(spark, source, rules, needs=(*DETAIL_INPUTS, TARGETS))
    sales = programme.sales.withColumn("known_from", _first_open_period(closing_day))
    facts = kpi_facts(programme.applied_to(sales), by=["known_from"])
    grid = materialize(build_month_grid(facts, rules))
    selected_types = lit(
        [validate_value_type(name) for name in dict.fromkeys(value_types)]
    )

    join_keys = ["kpi", "bu", *_SCORECARD_KEYS]
    kpis_at_close = _compute_kpis_at_close(programme, facts, grid).withColumnRenamed(
        "realizado", "at_close"
    )
    applicable_types = when(col("tipo_vlr") == UNITS, selected_types).otherwise(
        array("tipo_vlr")
    )
    actuals = build_kpi_table(programme, facts, grid=grid).join(
        kpis_at_close, join_keys
    )
    actuals = actuals.withColumn("tipo_vlr", explode(applicable_types))

    partitions = grid.select("period").distinct()
    if months is not None:
        partitions = partitions.filter(
            col("period").isin([label_to_period(month) for month in months])
        )
    partitions = partitions.select(
        *split_period(), explode(selected_types).alias("tipo_vlr")
    )
    # Safe to collect into an array: one entry per month and value type.
    partition_values = partitions.agg(collect_list(struct(*_SCORECARD_KEYS))).scalar()
    actual_at_close = coalesce_to_zero("at_close")
    scores = (
        programme.tables[TARGETS]
        .withColumn("scorecards", partition_values)
        .select("*", inline("scorecards"))
        .join(actuals, join_keys, "left")
        .select(
            "row_id",
            "tipo_vlr",
            *scorecard_columns(to_period()),
            actual_at_close.alias("realizado_at_close"),
            payout_band(actual_at_close).alias("faixa_at_close"),
        )
    )
    leading_cols = ["row_id", *_SCORECARD_KEYS]
    scores = materialize(
        scores.select(*leading_cols, *scores.drop(*leading_cols).columns)
    )
    folder = resolve_output_folder(spark, output_dir)
    band_changed = "faixa_de_ganho != faixa_at_close"
    replace_partitions(scores, folder, "monthly_scorecards", partitions)
    replace_partitions(
        scores.filter(band_changed), folder, "changed_payout_bands", partitions
    )
    return scores
