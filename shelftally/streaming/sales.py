"""Route and aggregate streaming sales lines and track late arrivals, which are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_sub, dayofmonth, weekday

from shelftally.functions.cells import apply_types
from shelftally.functions.money import VALUE_COLUMNS, to_decimal, total, sum_values
from shelftally.functions.months import to_period, date_to_period, split_period
from shelftally.operators.filters import keep_where
from shelftally.plans.kpis.programme import IN_PROGRAMME, Programme
from shelftally.plans.kpis.revenue import year_to_date
from shelftally.rules import STANDARD_RULES, Rules
from shelftally.session import run_in_parallel, materialize, resolve_output_folder
from shelftally.sinks.versioned import AppendTable, KeyedTable
from shelftally.sources.schemas import SALES
from shelftally.streaming.runner import (
    run_available_now,
    build_batch_writer,
    read_stream,
)

_TYPED_LINE_SCHEMA = f"line_id bigint, source_file string, received_at timestamp_ntz, {SALES.typed_cell_schema}"
_FLAGGED_SCHEMA = f"{_TYPED_LINE_SCHEMA}, bu string, tipo string, outcome string"
_BU_MONTH_KEYS = ["bu", "ano", "mes_num"]
_REVENUE_SCHEMA = (
    "bu string, ano bigint, mes_num bigint, line_count bigint, "
    "venda decimal(28,2), faturamento decimal(28,2), faturamento_ytd decimal(28,2)"
)
_WEEK_SCHEMA = (
    "week_start date, line_count bigint, undated_lines bigint, late_lines bigint, "
    "late_faturamento decimal(28,2)"
)


def read_typed_sales_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the sales lines as a stream and apply their declared types."""
    return apply_types(
        read_stream(spark, input_dir, SALES, files_per_batch), SALES.cells
    )


def read_kpi_sales_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the typed sales stream and drop the columns that no KPI uses.

    Spark cannot push column pruning from inside ``foreachBatch`` down to the scan.
    """
    unused_columns = (
        "mes",
        "codigo",
        "codigo_rca",
        "nome_rca",
        "codigo_supervisor",
        "nome_supervisor",
    )
    return read_typed_sales_stream(spark, input_dir, files_per_batch).drop(
        "source_file", *unused_columns
    )


def stream_flag_sales(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Join each incoming line to its product and store, and route it by ``outcome``.

    In-programme lines are appended to ``programme_lines``; all others go to ``mismatched_lines``
    for correction.
    """
    folder = resolve_output_folder(spark, output_dir)
    programme = Programme.load(spark, input_dir, rules, needs=())
    programme_table = AppendTable(
        spark, f"{folder}/programme_lines", _FLAGGED_SCHEMA, max_changes=None
    )
    mismatched_table = AppendTable(
        spark, f"{folder}/mismatched_lines", _FLAGGED_SCHEMA, max_changes=None
    )

    def route_batch(sales_df: DataFrame, batch_id: int) -> None:
        matched_df = programme.applied_to(sales_df).matched_lines()
        lines_df = programme.with_outcome(matched_df, spread_by="line_id")
        lines_df = materialize(lines_df.select(*programme_table.empty.columns))
        run_in_parallel(
            spark,
            lambda: programme_table.append(
                batch_id, lines_df.filter(col("outcome") == IN_PROGRAMME)
            ),
            lambda: mismatched_table.append(
                batch_id, lines_df.filter(col("outcome") != IN_PROGRAMME)
            ),
        )

    stream_df = read_typed_sales_stream(spark, input_dir, files_per_batch)
    run_available_now(folder, flag_sales=build_batch_writer(stream_df, route_batch))
    invoiced_amount = to_decimal("vlr_faturamento").alias("faturamento")
    routed_df = programme_table.read().unionByName(mismatched_table.read())
    return routed_df.select(
        "line_id", "cnpj", "ean_regular", "bu", "tipo", "outcome", invoiced_amount
    )


def stream_monthly_revenue(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Maintain monthly and year-to-date revenue per BU; late lines update their original month.

    Each batch is pre-aggregated as in the batch jobs, so a large registry is joined to store
    totals rather than individual lines. Months whose totals or year-to-date values change are
    upserted into ``monthly_revenue``.
    """
    folder = resolve_output_folder(spark, output_dir)
    programme = Programme.load(spark, input_dir, rules, needs=())
    table = KeyedTable(
        spark, f"{folder}/monthly_revenue", _REVENUE_SCHEMA, _BU_MONTH_KEYS
    )

    def upsert_batch(sales_df: DataFrame, batch_id: int) -> None:
        facts_df = programme.applied_to(sales_df).facts()
        stored_df = table.read(as_of=batch_id - 1)
        monthly_df = (
            facts_df.select("bu", *split_period(), "line_count", *VALUE_COLUMNS)
            .unionByName(stored_df.drop("faturamento_ytd"))
            .groupBy(*_BU_MONTH_KEYS)
            .agg(F.sum("line_count").alias("line_count"), *sum_values())
            .withColumn("period", to_period())
            .withColumn("faturamento_ytd", year_to_date(col("faturamento"), "bu"))
        )
        table.replace(
            batch_id, monthly_df.join(stored_df, stored_df.columns, "left_anti")
        )

    stream_df = read_kpi_sales_stream(spark, input_dir, files_per_batch)
    run_available_now(
        folder, monthly_revenue=build_batch_writer(stream_df, upsert_batch)
    )
    return table.read()


def stream_late_arrivals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    closing_day: int = 10,
) -> DataFrame:
    """Aggregate the count and revenue of lines received after month close, by arrival week.

    A month closes at the end of ``closing_day`` in the following month. Weeks start on Monday,
    with no time zone conversion. The late lines themselves are appended to ``late_lines``.
    """
    folder = resolve_output_folder(spark, output_dir)
    table = KeyedTable(spark, f"{folder}/weekly_arrivals", _WEEK_SCHEMA, ["week_start"])
    arrival_date = col("received_at").cast("date")
    lag_months = date_to_period(arrival_date) - col("period")
    is_late = (lag_months > 1) | (
        (lag_months == 1) & (dayofmonth(arrival_date) > closing_day)
    )
    lines_df = read_typed_sales_stream(spark, input_dir, files_per_batch).withColumn(
        "period", to_period()
    )
    weekly_df = lines_df.groupBy(
        date_sub(arrival_date, weekday(arrival_date)).alias("week_start")
    ).agg(
        count("*").alias("line_count"),
        count_if(col("period").isNull()).alias("undated_lines"),
        count_if(is_late).alias("late_lines"),
        total(to_decimal("vlr_faturamento"), where=is_late).alias("late_faturamento"),
    )

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        # Materialize even if this batch was already written: state is only saved when it is computed.
        table.replace(batch_id, materialize(updates_df))

    late_lines_writer = (
        keep_where(lines_df, is_late).drop("period").writeStream.format("parquet")
    )
    run_available_now(
        folder,
        weekly_arrivals=build_batch_writer(weekly_df, upsert_batch),
        late_lines=late_lines_writer.option("path", f"{folder}/late_lines"),
    )
    return table.read()
