"""Merge corrected exports. A resent file fully replaces each store-month it contains."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, struct, when

from shelftally.functions.cells import apply_types
from shelftally.functions.months import is_valid_month
from shelftally.operators.filters import keep_where
from shelftally.operators.joins import Dimension, split_by_bloom_filter
from shelftally.plans.upkeep.deliveries import IngestionLedger, filter_lines_by_files
from shelftally.session import (
    run_in_parallel,
    materialize,
    resolve_output_folder,
    stage,
)
from shelftally.sinks.versioned import AppendTable, KeyedTable
from shelftally.sources.schemas import RESENDS, SALES
from shelftally.sources.tables import InputTables, Source

STORE_MONTH_KEY = ["cnpj", "ano", "mes_num"]
REJECTED_SCHEMA = f"{RESENDS.raw_schema}, reason string"

_STORED_SALES_SCHEMA = (
    "origin string, source_id bigint, source_file string, received_at timestamp_ntz, "
    + SALES.typed_cell_schema
)


def delivery_version() -> Column:
    """Return a line's delivery version. The highest version of a store-month takes precedence."""
    return struct("received_at", "source_file")


def _rejection_reason() -> Column:
    return when(col("cnpj").isNull(), "no_cnpj").when(~is_valid_month(), "bad_month")


def accepted_resends(raw: DataFrame) -> DataFrame:
    """Return the typed resent lines that have a tax id and a valid month."""
    return keep_where(apply_types(raw, RESENDS.cells), _rejection_reason().isNull())


def get_rejected_resends(raw: DataFrame) -> DataFrame:
    """Return the distinct invalid resent lines, with their raw values and rejection ``reason``."""
    key_types = {name: RESENDS.cells[name] for name in STORE_MONTH_KEY}
    typed = apply_types(raw.withColumn("raw", struct(*raw.columns)), key_types)
    return (
        typed.select("raw.*", _rejection_reason().alias("reason"))
        .dropna(subset="reason")
        .distinct()
    )


def _filter_lines_by_versions(
    versions: DataFrame, lines: DataFrame, id_column: str
) -> DataFrame:
    """Return the ``lines`` whose store-month and ``version`` are in ``versions``."""
    version_lookup = Dimension(
        versions, [*STORE_MONTH_KEY, "version"], match_nulls=True
    )
    return version_lookup.attach(lines, "left_semi", spread_by=id_column)


def get_latest_lines(resends: DataFrame) -> DataFrame:
    """Return the deduplicated lines from the latest version of each store-month."""
    lines = materialize(resends.distinct()).withColumn("version", delivery_version())
    latest_versions = lines.groupBy(*STORE_MONTH_KEY).agg(
        F.max("version").alias("version")
    )
    return _filter_lines_by_versions(
        materialize(latest_versions), lines, "resend_id"
    ).drop("version")


def open_sales_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the typed sales table in which :func:`merge_sales_resends` replaces store-months."""
    path = f"{folder}/merged_sales"
    return KeyedTable(spark, path, _STORED_SALES_SCHEMA, STORE_MONTH_KEY, by_month=True)


def _with_origin(lines: DataFrame, origin: str, id_column: str) -> DataFrame:
    return lines.withColumn("origin", lit(origin)).withColumnRenamed(
        id_column, "source_id"
    )


def split_by_resends(
    sales: DataFrame, resends: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the original lines into those replaced by the accepted resends and those retained."""
    resent_keys = Dimension(
        materialize(resends.select(*STORE_MONTH_KEY).distinct()), STORE_MONTH_KEY
    )
    if resent_keys.small:
        return resent_keys.attach(sales, "left_semi"), resent_keys.attach(
            sales, "left_anti"
        )
    candidates, unmatched = split_by_bloom_filter(sales, resent_keys.rows)
    flag_lookup = resent_keys.with_rows(
        resent_keys.rows.withColumn("_resent", lit(True))
    )
    flagged = stage(flag_lookup.attach(candidates, "left", spread_by="line_id"))
    replaced, retained = (
        flagged.filter(condition).drop("_resent")
        for condition in ("_resent", "_resent IS NULL")
    )
    return replaced, unmatched.unionByName(retained)


def merge_lines(sales: DataFrame, resends: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge typed sales and accepted resends into the rows :func:`merge_sales_resends` stores.

    Return the merged lines and the original lines that were replaced.
    """
    latest_resends = _with_origin(get_latest_lines(resends), "resend", "resend_id")
    replaced, retained = split_by_resends(sales, latest_resends)
    return (
        _with_origin(retained, "original", "line_id").unionByName(latest_resends),
        replaced,
    )


def _get_updated_store_months(
    existing: DataFrame, incoming: DataFrame
) -> DataFrame | None:
    """Return the latest version of each store-month where that version has new lines, or None.

    Versions are compared across ``existing`` and ``incoming``, so files may arrive out of order, in
    parts, or more than once. Original lines have a null version, so any resend supersedes them.
    """
    candidates = materialize(
        existing.withColumn("is_new", lit(False))
        .unionByName(incoming.withColumn("is_new", lit(True)))
        .groupBy(*existing.columns)
        .agg(bool_and("is_new").alias("is_new"))
        .withColumn("version", when(col("origin") == "resend", delivery_version()))
    )
    changed_versions = materialize(
        candidates.groupBy(*STORE_MONTH_KEY)
        .agg(F.max(struct("version", "is_new")).alias("winner"))
        .filter("winner.is_new")
        .select(*STORE_MONTH_KEY, "winner.version")
    )
    return (
        None
        if changed_versions.isEmpty()
        else _filter_lines_by_versions(changed_versions, candidates, "source_id")
    )


def _replace_store_months(table: KeyedTable, store_months: DataFrame | None) -> None:
    if store_months is not None:
        table.replace(table.next_version(), store_months)


def _update_stored_sales(
    table: KeyedTable, ledger: IngestionLedger, sales: DataFrame, resends: DataFrame
) -> None:
    def ingest_sales() -> None:
        if is_first_run:
            table.replace(0, _with_origin(sales, "original", "line_id"))
        elif not new_files.isEmpty():
            new_lines = materialize(
                _with_origin(
                    filter_lines_by_files(new_files, sales), "original", "line_id"
                )
            )
            _replace_store_months(
                table,
                _get_updated_store_months(
                    table.look_up(new_lines.select(*STORE_MONTH_KEY)), new_lines
                ),
            )

    def get_resend_updates() -> DataFrame | None:
        incoming = _with_origin(resends, "resend", "resend_id")
        existing = (
            table.empty
            if is_first_run
            else table.look_up(incoming.select(*STORE_MONTH_KEY))
        )
        return _get_updated_store_months(existing.filter("origin = 'resend'"), incoming)

    def record_ingested_files() -> None:
        if not new_files.isEmpty():
            ledger.record(new_files)

    is_first_run = table.latest_version() is None
    new_files = ledger.new_files(sales)
    _, resend_updates = run_in_parallel(table.spark, ingest_sales, get_resend_updates)
    run_in_parallel(
        table.spark,
        lambda: _replace_store_months(table, resend_updates),
        record_ingested_files,
    )


def _append_to_quarantine(quarantine: AppendTable, rejected: DataFrame) -> None:
    new_rows = quarantine.unseen(rejected, "resend_id")
    if quarantine.latest_version() is None or not new_rows.isEmpty():
        quarantine.append(quarantine.next_version(), new_rows)


def merge_sales_resends(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Merge corrected exports into the stored sales, keeping each store-month's latest version.

    The first run loads all typed sales; later runs ingest newly arrived lines regardless of id.
    Only affected months are read, and only changed store-months are written, atomically.
    Resent lines without a tax id or a valid month are quarantined.
    """
    tables = InputTables(spark, source)
    folder = resolve_output_folder(spark, output_dir)
    sales = tables[SALES]
    resends = tables.raw(RESENDS)
    table = open_sales_table(spark, folder)
    ledger = IngestionLedger(spark, f"{folder}/merged_sales_files")
    quarantine = AppendTable(spark, f"{folder}/rejected_resends", REJECTED_SCHEMA)

    run_in_parallel(
        spark,
        lambda: _update_stored_sales(table, ledger, sales, accepted_resends(resends)),
        lambda: _append_to_quarantine(quarantine, get_rejected_resends(resends)),
    )
    return table.read().drop("source_file", "received_at")
