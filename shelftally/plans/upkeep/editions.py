"""Store registry history. An edition is a full snapshot of the registry with an effective date."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    get,
    lag,
    lit,
    make_date,
    max_by,
    struct,
    when,
)

from shelftally.functions.money import total
from shelftally.functions.months import period_to_month, split_period, period_to_year
from shelftally.operators.grouping import get_first_per_key
from shelftally.operators.unions import union_all
from shelftally.plans.kpis.programme import Programme, is_enrolled
from shelftally.rules import STANDARD_RULES, Rules
from shelftally.session import materialize, resolve_output_folder
from shelftally.sinks.tables import publish_table
from shelftally.sinks.versioned import AppendTable, KeyedTable
from shelftally.sources.schemas import EDITIONS, REGISTRY
from shelftally.sources.tables import InputTables, Source

ATTRIBUTES = [name for name in REGISTRY.cells if name != "cnpj"]
TRACKED_ATTRIBUTES = [name for name in ATTRIBUTES if name != "grupo"]

_MASTER_SCHEMA = (
    f"{REGISTRY.typed_cell_schema}, first_edition date, edition_count bigint"
)
_ROW_SCHEMA = f"row_id bigint, edition_date date, {REGISTRY.typed_cell_schema}"
_REJECTED_SCHEMA = f"{_ROW_SCHEMA}, reason string"
_ROW_KEY = ["edition_date", "row_id"]


def _deduplicate_editions(editions: DataFrame) -> DataFrame:
    """Keep the first row per store in each edition."""
    return get_first_per_key(editions, ["edition_date", "cnpj"])


def _edition_dates(editions: DataFrame) -> Column:
    """Return a sorted array of the distinct edition dates as a scalar subquery."""
    return editions.agg(array_sort(collect_set("edition_date"))).scalar()


def _get_rejected_rows(df: DataFrame, accepted: DataFrame) -> DataFrame:
    reason = when(col("cnpj").isNull(), "blank_key").otherwise("repeated_key")
    join_keys = [name for name in _ROW_KEY if name in df.columns]
    return df.join(accepted, join_keys, "left_anti").withColumn("reason", reason)


def _upsert_master(master: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert newer rows into ``master``; ``listed`` flags the stores present in ``updates``."""
    is_update = col("row_id").isNotNull()
    recency = struct(is_update, "edition_date")
    return (
        union_all([master, updates])
        .groupBy("cnpj")
        .agg(
            *[max_by(name, recency).alias(name) for name in ATTRIBUTES],
            bool_or(is_update).alias("listed"),
            F.min(coalesce("first_edition", "edition_date")).alias("first_edition"),
            F.sum(coalesce("edition_count", lit(1))).alias("edition_count"),
        )
    )


def apply_editions(editions: DataFrame, folder: str) -> KeyedTable:
    """Upsert unprocessed edition rows into the master table, and return the table.

    Applied rows are retained, and each store with a new row is recomputed from its full history.
    An edition can therefore arrive late or across several files, and the result is always the same
    as applying all editions in date order.
    """
    spark = editions.sparkSession
    master = KeyedTable(spark, f"{folder}/edition_master", _MASTER_SCHEMA, ["cnpj"])
    applied, quarantine = (
        AppendTable(spark, f"{folder}/{name}_edition_rows", schema, confirmed_by=master)
        for name, schema in (("applied", _ROW_SCHEMA), ("rejected", _REJECTED_SCHEMA))
    )
    new_rows = materialize(applied.unseen(editions, *_ROW_KEY))
    if not new_rows.isEmpty():
        version = master.next_version()
        affected_rows = applied.look_up(new_rows.select("cnpj")).unionByName(new_rows)
        deduplicated = materialize(_deduplicate_editions(affected_rows))
        applied.append(version, new_rows)
        quarantine.append(
            version,
            quarantine.unseen(
                _get_rejected_rows(affected_rows, deduplicated), *_ROW_KEY
            ),
        )
        master.replace(version, _upsert_master(master.empty, deduplicated))
    return master


def upsert_store_master(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Maintain one row per store ever listed, with its latest attributes; flag removed stores.

    The current registry is undated and always treated as the latest edition, so each run reapplies
    it on top of the stored editions. Rows with a blank or duplicate tax id are quarantined.
    """
    tables = InputTables(spark, source)
    folder = resolve_output_folder(spark, output_dir)
    registry = tables[REGISTRY]
    master = apply_editions(tables[EDITIONS], folder)
    current_stores = get_first_per_key(registry, ["cnpj"])
    publish_table(
        _get_rejected_rows(registry, current_stores), folder, "rejected_registry_rows"
    )
    current_edition = current_stores.withColumn("edition_date", lit(None).cast("date"))
    return publish_table(
        _upsert_master(master.read(), current_edition), folder, "store_master"
    )


def store_history(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish an SCD Type 2 history of each store's chain, enrolment, segment and class.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), the date of the
    first edition that changes or omits the store. Current versions have a null ``valid_to``.
    """
    editions = InputTables(spark, source)[EDITIONS]
    # After deduplication, each window partition has at most one row per edition.
    store_window = Window.partitionBy("cnpj").orderBy("edition_no")
    tracked_values = struct(*TRACKED_ATTRIBUTES)
    edition_no = col("edition_no")
    is_same_version = lag(tracked_values).over(store_window).eqNullSafe(
        tracked_values
    ) & (lag(edition_no).over(store_window) == edition_no - 1)
    history = (
        _deduplicate_editions(editions)
        .withColumn("dates", _edition_dates(editions))
        .withColumn(
            "edition_no", array_position("dates", col("edition_date")).cast("int")
        )
        .withColumn("next_date", get("dates", edition_no))
        .withColumn("version_no", count_if(~is_same_version).over(store_window))
        .groupBy("cnpj", "version_no", *TRACKED_ATTRIBUTES)
        .agg(
            F.min("edition_date").alias("valid_from"),
            max_by("next_date", edition_no).alias("valid_to"),
        )
        .select("cnpj", "valid_from", "valid_to", "version_no", *TRACKED_ATTRIBUTES)
    )
    return publish_table(
        history, resolve_output_folder(spark, output_dir), "store_history"
    )


def revenue_as_registered(
    spark: SparkSession, source: Source, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compare monthly revenue under the point-in-time registry and the current registry.

    Each month uses the edition in effect on its first day. ``gained`` is revenue eligible only
    under the current registry, and ``lost`` is revenue eligible only under that edition.
    """
    programme = Programme.load(spark, source, rules)
    editions = programme.tables[EDITIONS]
    enrolment_flags = sorted({flag for _, flag in rules.enrolment})
    first_day = make_date(
        period_to_year(col("period")), period_to_month(col("period")), lit(1)
    )
    effective_date = array_max(F.filter("dates", lambda day: day <= col("first_day")))
    store_months = (
        programme.listed_lines()
        .groupBy("cnpj", "bu", "period")
        .agg(total("faturamento").alias("faturamento"))
    )
    enrolled_then = col("counted_then")
    enrolled_now = col("counts_now")
    return (
        programme.stores.attach(store_months, "left")
        .select(*store_months.columns, is_enrolled(rules).alias("counts_now"))
        .withColumns({"dates": _edition_dates(editions), "first_day": first_day})
        .withColumn("edition_date", effective_date)
        .join(
            _deduplicate_editions(editions).select(
                "edition_date", "cnpj", *enrolment_flags
            ),
            ["edition_date", "cnpj"],
            "left",
        )
        .withColumn("counted_then", is_enrolled(rules))
        .filter(enrolled_then | enrolled_now)
        .groupBy("bu", *split_period(), "edition_date")
        .agg(
            total("faturamento", where=enrolled_then).alias("faturamento_then"),
            total("faturamento", where=enrolled_now).alias("faturamento_now"),
            total("faturamento", where=~enrolled_then).alias("gained"),
            total("faturamento", where=~enrolled_now).alias("lost"),
        )
    )
