"""Build per-office scorecards of actuals against programme targets from the raw workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence

from shelftally.functions.money import INVOICED
from shelftally.functions.months import to_period, period_to_year
from shelftally.plans.kpis.dashboard import UNITS, kpi_facts, build_kpi_table
from shelftally.plans.kpis.programme import Programme, expand_by_bu
from shelftally.plans.kpis.scorecard import scorecard_columns
from shelftally.plans.workbooks.folders import (
    FOLDER_SCOPE,
    load_folder_tables,
    report_rejected,
)
from shelftally.plans.workbooks.reading import Workbooks
from shelftally.rules import STANDARD_RULES, Rules
from shelftally.session import resolve_output_folder
from shelftally.sinks.tables import publish_table
from shelftally.sources.schemas import STANDARD_LAYOUT, TARGETS, Layout
from shelftally.sources.tables import Source
from shelftally.sources.workbooks import workbook_files


def office_scorecards(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Score each office's latest month against its target sheet.

    Each folder is a separate programme with its own catalog, registry and thresholds, so its rows
    match running ``target_scorecard`` on that folder alone. ``row_index`` is the target's row in
    the source sheet.
    """
    workbooks = Workbooks(workbook_files(spark, source), layout)
    folder = resolve_output_folder(spark, output_dir)
    report_rejected(workbooks, folder)
    programme = Programme(load_folder_tables(workbooks), rules, scope=FOLDER_SCOPE)

    facts = kpi_facts(programme)
    latest_period = col("latest")
    offices = facts.groupBy("folder").agg(F.max("period").alias("latest"))
    ytd_periods = explode(
        sequence(period_to_year(latest_period) * 12, latest_period)
    ).alias("period")
    grid = expand_by_bu(offices.select("folder", ytd_periods), rules)
    actuals = (
        build_kpi_table(programme, facts, grid=grid)
        .filter(col("tipo_vlr").isin(INVOICED, UNITS))
        .select("folder", to_period().alias("latest"), "kpi", "bu", "realizado")
    )
    scorecards = (
        programme.tables[TARGETS]
        .join(offices, "folder", "left")
        .join(actuals, ["folder", "latest", "kpi", "bu"], "left")
        .select("folder", "row_id.row_index", *scorecard_columns(latest_period))
    )
    return publish_table(scorecards, folder, "office_scorecards")
