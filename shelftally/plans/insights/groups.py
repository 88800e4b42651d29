"""Entity resolution: group barcodes by product and chains by owner."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if

from shelftally.functions.cells import is_digit_string
from shelftally.functions.money import to_decimal, total
from shelftally.operators.graphs import connected_components, find_roots
from shelftally.operators.grouping import get_first_per_key
from shelftally.operators.joins import join_on
from shelftally.operators.unions import union_with_label
from shelftally.plans.quality.keys import count_code_barcode_pairs
from shelftally.plans.reconciliation.products import get_focus_barcodes
from shelftally.session import materialize
from shelftally.sources.schemas import CATALOG, FOCUS, REGISTRY, SALES
from shelftally.sources.tables import InputTables, Source


def barcode_families(spark: SparkSession, source: Source) -> DataFrame:
    """Group barcodes that identify the same product, across any number of repacks.

    Two barcodes are linked if the focus list names one as the other's alternate, or if both were
    sold under the same product code. A family's id is its smallest barcode.
    """
    tables = InputTables(spark, source)
    sales_pairs = count_code_barcode_pairs(tables[SALES])
    coded_pairs = sales_pairs.filter("codigo != 0")
    # Link each barcode to its code's smallest barcode to connect them without generating all pairs.
    min_barcodes = coded_pairs.groupBy("codigo").agg(
        F.min("ean_regular").alias("smallest")
    )
    alternates = tables[FOCUS].filter(
        is_digit_string("ean_regular") & is_digit_string("outros_eans_validos")
    )
    edges = (
        join_on(coded_pairs, min_barcodes, ["codigo"])
        .select("ean_regular", "smallest")
        .union(alternates.select("ean_regular", "outros_eans_validos"))
    )
    sources = {
        "sales": sales_pairs,
        "catalog": tables[CATALOG],
        "focus": get_focus_barcodes(tables[FOCUS]),
    }
    barcodes = materialize(
        union_with_label(sources, "origin")
        .filter(is_digit_string("ean_regular"))
        .groupBy("ean_regular")
        .agg(bool_or(col("origin") == "catalog").alias("listed"))
        .join(
            connected_components(edges).toDF("ean_regular", "family_id"),
            "ean_regular",
            "left",
        )
        .withColumn("family_id", coalesce("family_id", "ean_regular"))
    )
    families = barcodes.groupBy("family_id").agg(
        count("*").alias("family_size"), count_if("listed").alias("listed_count")
    )
    return join_on(barcodes, families, ["family_id"]).drop("listed")


def chain_roots(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each store's chain hierarchy to its root owner, and total the revenue per owner.

    The root is the first id that is unregistered or has no parent other than itself. If the parent
    references form a cycle, it is the smallest id in the cycle.
    """
    tables = InputTables(spark, source)
    parents = get_first_per_key(tables[REGISTRY], ["cnpj"]).select("cnpj", "cnpj_rede")
    revenue = (
        tables[SALES]
        .groupBy("cnpj")
        .agg(total(to_decimal("vlr_faturamento")).alias("revenue"))
    )
    stores = materialize(find_roots(parents).toDF("cnpj", "root_id", "depth"))
    group_totals = (
        stores.join(revenue, "cnpj", "left")
        .groupBy("root_id")
        .agg(
            count("*").alias("group_stores"),
            total("revenue").alias("group_faturamento"),
        )
    )
    return join_on(stores, group_totals, ["root_id"])
