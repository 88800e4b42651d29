"""Incrementally refresh the consolidated base from new sales and corrected exports."""

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, lit, when, xxhash64

from shelftally.operators.joins import Dimension
from shelftally.operators.unions import union_all
from shelftally.plans.kpis.consolidation import (
    CONSOLIDATED_KEY,
    CONSOLIDATED_SCHEMA,
    build_consolidated_base,
)
from shelftally.plans.kpis.programme import Programme
from shelftally.plans.upkeep.deliveries import IngestionLedger, filter_lines_by_files
from shelftally.plans.upkeep.resends import (
    STORE_MONTH_KEY,
    accepted_resends,
    get_latest_lines,
)
from shelftally.rules import STANDARD_RULES, Rules
from shelftally.session import materialize, resolve_output_folder
from shelftally.sinks.versioned import AppendTable, KeyedTable
from shelftally.sources.schemas import CATALOG, REGISTRY, RESENDS, SALES, THRESHOLDS
from shelftally.sources.tables import MissingInputError, Source

_KEY_COLUMNS = list(CONSOLIDATED_KEY)
_CHANGE_SCHEMA = (
    "cnpj string, bu string, ano bigint, mes_num bigint, tipo_vlr string, change_type string, "
    "valor_before decimal(28,2), positivado_before bigint, "
    "valor_after decimal(28,2), positivado_after bigint"
)


def open_base_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table maintained by :func:`refresh_consolidated_base`."""
    path = f"{folder}/consolidated_base"
    return KeyedTable(spark, path, CONSOLIDATED_SCHEMA, _KEY_COLUMNS, by_month=True)


def _build_change_log(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return an insert, update or delete record for each key whose value changed."""
    old = before.selectExpr(
        *_KEY_COLUMNS, "valor AS valor_before", "positivado AS positivado_before"
    )
    new = after.selectExpr(
        *_KEY_COLUMNS, "valor AS valor_after", "positivado AS positivado_after"
    )
    change_type = (
        when(col("valor_before").isNull(), "insert")
        .when(col("valor_after").isNull(), "delete")
        .otherwise("update")
    )
    changed = old.join(new, _KEY_COLUMNS, "full").filter(
        "NOT valor_before <=> valor_after"
    )
    return changed.withColumn("change_type", change_type)


def _settings_checksum(programme: Programme) -> int:
    """Compute a checksum of the catalog, registry, thresholds and rules to detect changes."""
    tables = (programme.tables[spec] for spec in (CATALOG, REGISTRY, THRESHOLDS))
    hashes = union_all(
        table.select(xxhash64(*table.columns).alias("row")) for table in tables
    )
    checksum = hashes.agg(bit_xor("row")).first()[0] or 0
    return checksum ^ zlib.crc32(repr(programme.rules).encode())


def _recompute_affected_store_months(
    programme: Programme, ledger: IngestionLedger, new_files: DataFrame
) -> DataFrame:
    """Recompute the base for the store-months in ``new_files``, using all their original lines."""
    sales = programme.sales
    is_stale = col("settings") != ledger.settings
    missing_files = ledger.absent_files(sales).filter(
        is_stale | lit(not new_files.isEmpty())
    )
    if missing_file := missing_files.first():
        raise MissingInputError(
            f"Input {SALES.name} lacks earlier lines of {missing_file.source_file}"
        )
    affected_keys = materialize(
        filter_lines_by_files(new_files, sales).select(*STORE_MONTH_KEY).distinct()
    )
    lines = Dimension(affected_keys, STORE_MONTH_KEY).attach(
        sales, "left_semi", spread_by="line_id"
    )
    return materialize(build_consolidated_base(programme.applied_to(lines)))


def refresh_consolidated_base(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Update the stored consolidated base for the resent store-months, and return the changes.

    The source must contain all sales and resends received so far. The first run builds the base
    from the sales. Later runs first recompute the store-months with new sales, or all store-months
    if the catalog, registry, thresholds or rules have changed. Resends are applied next, and their
    changes are appended to the change log and returned. Nothing is written if nothing is new.
    """
    programme = Programme.load(spark, source, rules, needs=(SALES, RESENDS, THRESHOLDS))
    folder = resolve_output_folder(spark, output_dir)
    base = open_base_table(spark, folder)
    change_log = AppendTable(
        spark, f"{folder}/consolidated_changes", _CHANGE_SCHEMA, confirmed_by=base
    )
    settings_checksum = _settings_checksum(programme)
    ledger = IngestionLedger(
        spark, f"{folder}/consolidated_files", settings_checksum, confirmed_by=base
    )
    new_files = ledger.new_files(programme.sales)
    if base.latest_version() is None:
        ledger.record(new_files, step=0)
        base.replace(0, build_consolidated_base(programme))
        new_files = new_files.limit(0)
        recomputed = base.empty
    else:
        recomputed = _recompute_affected_store_months(programme, ledger, new_files)

    resent_lines = get_latest_lines(accepted_resends(programme.tables.raw(RESENDS)))
    resent_lines = materialize(resent_lines).withColumnRenamed("resend_id", "line_id")
    resent_keys = resent_lines.select(*STORE_MONTH_KEY)
    recomputed_keys = recomputed.select(*STORE_MONTH_KEY)
    is_full_refresh = (
        not ledger.table.read().filter(col("settings") != settings_checksum).isEmpty()
    )
    existing = materialize(
        base.read()
        if is_full_refresh
        else base.look_up(resent_keys.union(recomputed_keys))
    )
    before = recomputed
    if not is_full_refresh:
        before = recomputed.unionByName(
            existing.join(recomputed_keys, STORE_MONTH_KEY, "left_anti")
        )
    corrected = build_consolidated_base(programme.applied_to(resent_lines))
    after = materialize(
        corrected.unionByName(before.join(resent_keys, STORE_MONTH_KEY, "left_anti"))
    )

    changes = materialize(_build_change_log(before, after))
    if changes.isEmpty() and new_files.isEmpty():
        return change_log.empty
    version = base.next_version()
    logged_changes = change_log.append(version, changes)
    ledger.record(new_files, version)
    base.replace(
        version,
        after.subtract(existing),
        cleared=existing.join(after, _KEY_COLUMNS, "left_anti"),
    )
    return logged_changes
