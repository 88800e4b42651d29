"""Score a month's KPIs against the programme's targets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, when

from shelftally.functions.money import (
    INVOICED,
    VALUE_TYPES,
    to_decimal,
    coalesce_to_zero,
    safe_divide,
)
from shelftally.functions.months import (
    period_to_month,
    to_period,
    label_to_period,
    period_to_year,
)
from shelftally.plans.kpis.dashboard import UNITS, kpi_facts, build_kpi_table
from shelftally.plans.kpis.programme import Programme, expand_by_bu
from shelftally.plans.reconciliation.detail import DETAIL_INPUTS
from shelftally.rules import STANDARD_RULES, Rules
from shelftally.session import materialize, resolve_output_folder
from shelftally.sinks.tables import replace_partitions
from shelftally.sources.schemas import TARGETS
from shelftally.sources.tables import Source

# Payout percentages that have a column in the target sheet, in descending order.
PAYOUT_BANDS = (100, 50, 30)


def validate_value_type(value_type: str) -> str:
    """Return ``value_type`` unchanged, or raise ``ValueError`` if it is unsupported."""
    if value_type not in VALUE_TYPES:
        raise ValueError(
            f"A value type is {' or '.join(VALUE_TYPES)}, not {value_type}"
        )
    return value_type


def _compute_scorecard_actuals(
    programme: Programme, month: int, value_type: str
) -> DataFrame:
    """Compute a month's actuals per KPI and BU from its year-to-date and rolling-window sales."""
    start_period = min(month // 12 * 12, month - programme.rules.numeric_months + 1)
    facts = kpi_facts(programme.within(range(start_period, month + 1)))
    months = programme.spark.range(start_period, month + 1, numPartitions=1).toDF(
        "period"
    )
    kpis = build_kpi_table(programme, facts, grid=expand_by_bu(months, programme.rules))
    actuals = kpis.filter(
        (to_period() == month) & col("tipo_vlr").isin(value_type, UNITS)
    )
    return actuals.select("kpi", "bu", "realizado")


def attainment(actual: Column, target: Column) -> list[Column]:
    """Return ``pct_atingimento`` and ``status``. A target of 0 (a blank cell) means no target."""
    target_status = when(actual >= target, "ATINGIDO").otherwise("NAO_ATINGIDO")
    status = when(target == 0, "SEM_META").otherwise(target_status)
    return [
        safe_divide(actual * 100, target).alias("pct_atingimento"),
        status.alias("status"),
    ]


def payout_band(actual: Column) -> Column:
    """Return the highest payout band whose target is set and met, or 0 if there is none."""
    targets = {band: to_decimal(f"ganho_{band}") for band in PAYOUT_BANDS}
    bands_met = [
        when((target > 0) & (actual >= target), band)
        for band, target in targets.items()
    ]
    return coalesce(*bands_met, lit(0)).cast("bigint")


def scorecard_columns(month: Column) -> list[Column]:
    """Return the scorecard columns for a target row joined to its ``realizado`` for ``month``."""
    actual = coalesce_to_zero("realizado")
    target = to_decimal("ganho_100")
    return [
        col("kpi"),
        col("bu"),
        period_to_year(month).alias("ano"),
        period_to_month(month).alias("mes_num"),
        target.alias("meta"),
        actual.alias("realizado"),
        *attainment(actual, target),
        payout_band(actual).alias("faixa_de_ganho"),
    ]


def target_scorecard(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    rules: Rules = STANDARD_RULES,
    month: int | None = None,
    value_type: str = INVOICED,
) -> DataFrame:
    """Publish a monthly scorecard with target, actual, attainment, status and payout band.

    Every target row is scored for one ``month`` (YYYYMM, e.g. 202603) and one ``value_type``,
    defaulting to the latest month's invoiced values. That month's partition is overwritten, even
    if the result is empty; other months are preserved.
    """
    programme = Programme.load(spark, source, rules, needs=(*DETAIL_INPUTS, TARGETS))
    period = programme.latest_period() if month is None else label_to_period(month)
    period_col = lit(period).cast("bigint")
    actuals = _compute_scorecard_actuals(
        programme, period or 0, validate_value_type(value_type)
    )
    # Safe to broadcast: one row per KPI and business unit.
    targets = programme.tables[TARGETS].join(broadcast(actuals), ["kpi", "bu"], "left")
    scorecard = materialize(targets.select("row_id", *scorecard_columns(period_col)))
    partition = spark.range(1, numPartitions=1).select(
        period_to_year(period_col).alias("ano"),
        period_to_month(period_col).alias("mes_num"),
    )
    replace_partitions(
        scorecard,
        resolve_output_folder(spark, output_dir),
        "target_scorecard",
        partition,
    )
    return scorecard
