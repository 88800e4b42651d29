"""Detect duplicate, malformed and inconsistent join keys, and measure the sales they affect."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    min_by,
    regexp_replace,
    struct,
    when,
    zeroifnull,
)

from shelftally.functions.cells import (
    TAX_ID_DIGITS,
    is_digit_string,
    as_barcode,
    as_tax_id,
    is_valid_tax_id,
    strip_whitespace,
)
from shelftally.functions.money import to_decimal, coalesce_to_zero, total
from shelftally.operators.filters import keep_where
from shelftally.operators.grouping import most_frequent, get_first_per_key
from shelftally.operators.joins import join_on, mark_members
from shelftally.operators.unions import union_with_label
from shelftally.session import materialize, tasks_for
from shelftally.sources.schemas import CATALOG, REGISTRY, SALES
from shelftally.sources.tables import InputTables, Source

# Maps each sales foreign key to the table it references.
KEY_TABLES = {"cnpj": REGISTRY, "ean_regular": CATALOG}
# Ten digit substitutions and one transposition per position.
_TYPO_VARIANTS_PER_ID = 11 * TAX_ID_DIGITS


def _aggregate_sales_by_key(sales: DataFrame) -> DataFrame:
    """Aggregate line count and invoiced revenue by ``key_kind`` and ``key_value`` in one pass."""
    return (
        sales.withColumn("faturamento", to_decimal("vlr_faturamento"))
        .unpivot("faturamento", list(KEY_TABLES), "key_kind", "key_value")
        .groupBy("key_kind", "key_value")
        .agg(count("*").alias("line_count"), total("faturamento").alias("faturamento"))
    )


def duplicate_key_inflation(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate barcodes and tax ids, and how much each inflates the reconciliation detail.

    ``variant_count`` is 1 if the duplicates are identical and higher if they conflict. Null counts
    as a key because the detail uses null-safe joins.
    """
    tables = InputTables(spark, source)
    duplicates = {
        key: tables[spec]
        .groupBy(lit(spec.name).alias("table_name"), col(key).alias("key_value"))
        .agg(
            count("*").alias("copy_count"),
            count_distinct(struct(*spec.cells)).alias("variant_count"),
        )
        .filter("copy_count > 1")
        for key, spec in KEY_TABLES.items()
    }
    sales_by_key = _aggregate_sales_by_key(tables[SALES])
    line_count = zeroifnull("line_count")
    extra_copies = col("copy_count") - 1
    return join_on(
        union_with_label(duplicates, "key_kind"),
        sales_by_key,
        ["key_kind", "key_value"],
        "left",
    ).select(
        "table_name",
        "key_value",
        "copy_count",
        "variant_count",
        line_count.alias("line_count"),
        (line_count * extra_copies).alias("extra_rows"),
        coalesce_to_zero(col("faturamento") * extra_copies).alias("extra_faturamento"),
    )


def _with_repaired_key(keys: DataFrame) -> DataFrame:
    """Add the normalized key as ``repaired``, keeping only rows where it is all digits."""
    cleaned = regexp_replace(strip_whitespace("key_value"), r"\.0\z|[./-]", "")
    normalized_tax_id = when(col("key_kind") == "cnpj", as_tax_id("repaired"))
    return (
        keys.withColumn("repaired", cleaned)
        .withColumn("repaired", normalized_tax_id.otherwise(as_barcode("repaired")))
        .transform(keep_where, is_digit_string("repaired"))
    )


def repair_join_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find sales keys that fail to match a store or product only because of formatting.

    Both sides are normalized by removing surrounding whitespace, a trailing ``.0``, dots, slashes
    and hyphens. ``matched_key`` is the first reference key with the same normalized value.
    """
    tables = InputTables(spark, source)
    return find_key_repairs(tables, tables[SALES])


def find_key_repairs(tables: InputTables, sales: DataFrame) -> DataFrame:
    """Compute the result of :func:`repair_join_keys` for any typed sales DataFrame."""
    keys_by_kind = {
        key: get_first_per_key(tables[spec], [key]).select(
            "row_id", col(key).alias("key_value")
        )
        for key, spec in KEY_TABLES.items()
    }
    reference_keys = union_with_label(keys_by_kind, "key_kind")
    unmatched = _aggregate_sales_by_key(sales).join(
        reference_keys, ["key_kind", "key_value"], "left_anti"
    )
    matches = (
        _with_repaired_key(reference_keys)
        .groupBy("key_kind", "repaired")
        .agg(min_by("key_value", "row_id").alias("matched_key"))
    )
    repairs = _with_repaired_key(unmatched).join(matches, ["key_kind", "repaired"])
    sales_key = col("key_value").alias("sales_key")
    return repairs.select(
        "key_kind", sales_key, "matched_key", "line_count", "faturamento"
    )


def _generate_typo_variants(buyers: DataFrame) -> DataFrame:
    """Generate up to 139 other ids from ``cnpj`` by one substitution or adjacent transposition."""
    digit = "CAST(new_digit AS STRING)"
    position = "CAST(slip_position AS INT)"
    prefix = f"left(cnpj, {position} - 1)"
    replaced = f"concat({prefix}, {digit}, substr(cnpj, {position} + 1))"
    adjacent_digits = f"substr(cnpj, {position}, 2)"
    swapped = (
        f"concat({prefix}, reverse({adjacent_digits}), substr(cnpj, {position} + 2))"
    )
    return (
        buyers.withColumn(
            "slip_position", expr(f"explode(sequence(1L, {TAX_ID_DIGITS}L))")
        )
        .withColumn("new_digit", expr("explode(array_append(sequence(0, 9), NULL))"))
        .withColumn("slip", expr("IF(new_digit IS NULL, 'swapped', 'replaced')"))
        .withColumn("candidate_cnpj", expr(f"coalesce({replaced}, {swapped})"))
    )


def suggest_store_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest registered stores whose tax id is one typo away from an unregistered tax id.

    Typo variants are generated and joined to the registry, which avoids pairwise comparison of ids.
    """
    tables = InputTables(spark, source)
    registry = tables[REGISTRY].select("cnpj")
    # Avoid an anti join: Spark would push it below the aggregation, where hot buyer keys cause skew.
    buyers = materialize(
        tables[SALES]
        .groupBy("cnpj")
        .agg(count("*").alias("line_count"))
        .transform(mark_members, registry, "registered")
        .transform(keep_where, is_valid_tax_id("cnpj") & (col("registered") == 0))
    )
    num_partitions = tasks_for(
        spark, _TYPO_VARIANTS_PER_ID * buyers.count() + registry.count()
    )
    buyers = buyers.repartition(num_partitions, "cnpj")
    typo_variants, registered_ids = (
        df.repartition(num_partitions, "candidate_cnpj")
        for df in (
            _generate_typo_variants(buyers),
            registry.toDF("candidate_cnpj").distinct(),
        )
    )
    suggestions = typo_variants.join(
        registered_ids.hint("shuffle_hash"), "candidate_cnpj", "left_semi"
    )
    return suggestions.select(
        "cnpj",
        "candidate_cnpj",
        "slip",
        "slip_position",
        "line_count",
        count("*").over(Window.partitionBy("cnpj")).alias("candidate_count"),
    )


def count_code_barcode_pairs(sales: DataFrame) -> DataFrame:
    """Return the ``line_count`` for each observed pair of product code and all-digit barcode."""
    pairs = sales.groupBy("codigo", "ean_regular").agg(count("*").alias("line_count"))
    return materialize(pairs).filter(is_digit_string("ean_regular"))


def product_code_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """List the product codes sold under several barcodes, and barcodes sold under several codes.

    ``is_main`` flags each code's most frequent barcode by line count.
    """
    tables = InputTables(spark, source)
    pairs = count_code_barcode_pairs(tables[SALES]).filter("codigo != 0")
    codes = pairs.groupBy("codigo").agg(
        count("*").alias("barcodes_of_code"),
        most_frequent("ean_regular", "line_count").alias("main"),
    )
    barcodes = pairs.groupBy("ean_regular").agg(count("*").alias("codes_of_barcode"))
    return (
        pairs.transform(join_on, codes, ["codigo"])
        .transform(join_on, barcodes, ["ean_regular"])
        .filter("barcodes_of_code > 1 OR codes_of_barcode > 1")
        .transform(mark_members, tables[CATALOG].select("ean_regular"), "listed")
        .select(
            *pairs.columns,
            "barcodes_of_code",
            "codes_of_barcode",
            (col("ean_regular") == col("main")).alias("is_main"),
            col("listed").cast("boolean"),
        )
    )
