"""Split sales lines by whether they match the product catalog or the store registry."""

from pyspark.sql import DataFrame, SparkSession

from shelftally.functions.money import VALUE_COLUMNS, with_decimal_values
from shelftally.operators.joins import build_key_lookup
from shelftally.operators.unions import union_with_label
from shelftally.session import materialize, resolve_output_folder
from shelftally.sinks.tables import publish_tables
from shelftally.sources.schemas import CATALOG, REGISTRY, SALES
from shelftally.sources.tables import InputTables, Source


def _publish_split(
    sales: DataFrame,
    reference: DataFrame,
    join_key: str,
    table_names: dict[str, str],
    folder: str,
) -> DataFrame:
    """Write lines matching ``reference`` to the first table and unmatched lines to the second."""
    lookup = build_key_lookup(reference, join_key, "on_record")
    flagged = lookup.attach(sales, "left", spread_by="line_id")
    if not lookup.small:
        # Materialize to avoid repeating the shuffle for each of the two writes.
        flagged = materialize(flagged)
    conditions = ("on_record IS NOT NULL", "on_record IS NULL")
    splits = (flagged.filter(condition).drop("on_record") for condition in conditions)
    published = publish_tables(dict(zip(table_names.values(), splits)), folder)
    lines = union_with_label(
        {side: published[table] for side, table in table_names.items()}, "side"
    )
    return with_decimal_values(lines).select(
        "line_id", "side", join_key, *VALUE_COLUMNS
    )


def split_sales_by_catalog(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Split sales into two tables by whether the barcode is in the manufacturer's catalog.

    Each line is written to exactly one table. Lines with a null barcode are labelled ``outside``.
    """
    tables = InputTables(spark, source)
    table_names = {"inside": "sales_inside_catalog", "outside": "sales_outside_catalog"}
    folder = resolve_output_folder(spark, output_dir)
    return _publish_split(
        tables[SALES], tables[CATALOG], "ean_regular", table_names, folder
    )


def split_sales_by_store(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Split sales into two tables by whether the buyer is in the store registry.

    Each line is written to exactly one table. Lines with a null tax id are labelled ``unknown``.
    """
    tables = InputTables(spark, source)
    table_names = {"known": "sales_known_stores", "unknown": "sales_unknown_stores"}
    folder = resolve_output_folder(spark, output_dir)
    return _publish_split(tables[SALES], tables[REGISTRY], "cnpj", table_names, folder)
