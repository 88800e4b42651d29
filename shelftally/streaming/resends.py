"""Upsert corrected exports from a feed with duplicate and out-of-order file deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, max_by, struct

from shelftally.functions.money import VALUE_COLUMNS, sum_values, with_decimal_values
from shelftally.plans.upkeep.resends import (
    REJECTED_SCHEMA,
    STORE_MONTH_KEY,
    accepted_resends,
    get_rejected_resends,
    delivery_version,
)
from shelftally.session import resolve_output_folder
from shelftally.sinks.versioned import AppendTable, KeyedTable
from shelftally.sources.schemas import RESENDS
from shelftally.streaming.runner import (
    run_available_now,
    build_batch_writer,
    read_stream,
)

_STORE_MONTH_SCHEMA = "cnpj string, ano bigint, mes_num bigint"
_LINE_SCHEMA = (
    f"resend_id bigint, received_at timestamp_ntz, source_file string, {_STORE_MONTH_SCHEMA}, "
    "venda decimal(18,2), faturamento decimal(18,2)"
)
_TOTAL_SCHEMA = (
    f"{_STORE_MONTH_SCHEMA}, version_count bigint, source_file string, line_count bigint, "
    "venda decimal(28,2), faturamento decimal(28,2)"
)


def _get_latest_totals(lines_df: DataFrame) -> DataFrame:
    latest_totals = max_by(
        struct("source_file", "line_count", *VALUE_COLUMNS), delivery_version()
    )
    return (
        lines_df.groupBy(*STORE_MONTH_KEY, "received_at", "source_file")
        .agg(count("*").alias("line_count"), *sum_values())
        .groupBy(*STORE_MONTH_KEY)
        .agg(count("*").alias("version_count"), latest_totals.alias("newest"))
        .select("*", "newest.*")
    )


def stream_resend_upserts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the totals of the latest version of each resent store-month.

    Accepted lines are deduplicated across all batches, and each batch recomputes the store-months
    it adds lines to. A late-arriving older version therefore never overwrites a newer one, and a
    version may span batches. Lines without a store or a valid month are quarantined.
    """
    folder = resolve_output_folder(spark, output_dir)
    lines_table = AppendTable(
        spark, f"{folder}/resent_lines", _LINE_SCHEMA, by_month=True
    )
    quarantine = AppendTable(spark, f"{folder}/quarantined_resends", REJECTED_SCHEMA)
    totals_table = KeyedTable(
        spark,
        f"{folder}/resent_store_months",
        _TOTAL_SCHEMA,
        STORE_MONTH_KEY,
        by_month=True,
    )

    def upsert_batch(resends_df: DataFrame, batch_id: int) -> None:
        rejected_df = quarantine.unseen(
            get_rejected_resends(resends_df), "resend_id", as_of=batch_id - 1
        )
        quarantine.append(batch_id, rejected_df)
        accepted_df = with_decimal_values(accepted_resends(resends_df)).select(
            *lines_table.empty.columns
        )
        new_lines_df = lines_table.unseen(
            accepted_df.distinct(), "resend_id", "ano", "mes_num", as_of=batch_id - 1
        )
        appended_df = lines_table.append(batch_id, new_lines_df)
        previous_df = lines_table.look_up(
            appended_df.select(*STORE_MONTH_KEY), as_of=batch_id - 1
        )
        totals_table.replace(
            batch_id, _get_latest_totals(appended_df.unionByName(previous_df))
        )

    stream_df = read_stream(spark, input_dir, RESENDS, files_per_batch)
    run_available_now(
        folder, resend_upserts=build_batch_writer(stream_df, upsert_batch)
    )
    return totals_table.read()
