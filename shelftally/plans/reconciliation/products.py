"""Manufacturer reference data for the reconciliation: product flags and per-BU minimums."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from shelftally.functions.cells import strip_whitespace
from shelftally.operators.grouping import get_first_per_key
from shelftally.operators.joins import mark_members
from shelftally.sources.schemas import CATALOG, CATEGORIES, FOCUS, THRESHOLDS
from shelftally.sources.tables import InputTables, Source


def get_focus_barcodes(focus: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Unpivot the focus list's regular and alternate barcodes into ``ean_regular``."""
    barcodes = explode(array("ean_regular", "outros_eans_validos"))
    return focus.select(*scope, barcodes.alias("ean_regular"))


def _flag_listed_products(
    products: DataFrame,
    lookup: DataFrame,
    key_column: str,
    flag_column: str,
    scope: Sequence[str],
) -> DataFrame:
    lookup_keys = lookup.select(*scope, strip_whitespace(key_column).alias("_stripped"))
    flagged = mark_members(
        products.withColumn("_stripped", strip_whitespace(key_column)),
        lookup_keys,
        flag_column,
    )
    return flagged.drop("_stripped")


def mark_focus_items(
    products: DataFrame, focus: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``sortimento``: 1 if the trimmed barcode is on the focus list of any BU."""
    return _flag_listed_products(
        products, get_focus_barcodes(focus, scope), "ean_regular", "sortimento", scope
    )


def mark_numeric_categories(
    products: DataFrame, categories: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``numerica``: 1 if the trimmed category is in the numeric assortment of any BU."""
    return _flag_listed_products(products, categories, "ppa", "numerica", scope)


def get_bu_minimums(thresholds: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each BU's first minimum as ``meta_positivada``, even if it is blank (read as 0)."""
    first_per_bu = get_first_per_key(thresholds, [*scope, "bu"])
    return first_per_bu.select(
        *scope, "bu", col("valor_minimo").alias("meta_positivada")
    )


def product_base(spark: SparkSession, source: Source) -> DataFrame:
    """Add the focus item and numeric assortment flags to every catalog row.

    Both lookups ignore leading and trailing whitespace, and blank values match each other.
    """
    tables = InputTables(spark, source)
    products = mark_focus_items(tables[CATALOG], tables[FOCUS])
    return mark_numeric_categories(products, tables[CATEGORIES])


def first_threshold_per_bu(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate the threshold sheet to one buyer activation threshold per BU."""
    return get_bu_minimums(InputTables(spark, source)[THRESHOLDS])
