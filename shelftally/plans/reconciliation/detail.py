"""Reconciliation detail: a full outer join of sales, products and stores."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit, pmod, when, xxhash64

from shelftally.operators.joins import Dimension, join_on
from shelftally.operators.ranking import add_row_number_by_keys, number_rows
from shelftally.plans.reconciliation.products import (
    get_bu_minimums,
    mark_focus_items,
    mark_numeric_categories,
)
from shelftally.session import (
    run_in_parallel,
    materialize,
    resolve_output_folder,
    get_shuffle_partitions,
)
from shelftally.sinks.tables import publish_table
from shelftally.sources.schemas import (
    CATALOG,
    CATEGORIES,
    FOCUS,
    REGISTRY,
    SALES,
    TARGETS,
    THRESHOLDS,
    TableSpec,
)
from shelftally.sources.tables import InputTables, Source, TypedTables

DETAIL_INPUTS = (SALES, CATALOG, REGISTRY, THRESHOLDS, FOCUS, CATEGORIES)
# Row ids of the joined inputs. Together they form the composite key of a detail row.
SOURCE_ROW_COLUMNS = ("catalog_row", "line_id", "registry_row")
_ORDER_KEYS = ("cnpj", "ean_regular", *SOURCE_ROW_COLUMNS)
_SAMPLES_PER_TASK = 100

# The dashboard depends on the table and column names of both published tables.
DETAIL_TABLE = "dataFrame_principal_detalhe"
TARGET_TABLE = "Metas"
FLAGS = (
    "possui_ppa_cadastrada_vd",
    "ppa_com_venda_bu",
    "cnpj_fora_da_base_de_lojas",
    "cnpj_sem_venda",
)
DETAIL_SCHEMA = (
    "id bigint, possui_ppa_cadastrada_vd string, ppa_com_venda_bu string, "
    "cnpj_fora_da_base_de_lojas string, cnpj_sem_venda string, "
    "bu string, ppa string, ean_regular string, "
    "sortimento bigint, numerica bigint, meta_positivada bigint, "
    "ano bigint, mes string, mes_num bigint, cnpj string, codigo bigint, "
    "venda double, faturamento double, quantidade bigint, "
    "codigo_rca string, nome_rca string, codigo_supervisor string, nome_supervisor string, "
    "hc bigint, fr bigint, bpc bigint, "
    "cnpj_rede string, tipo string, classificacao_pdv string, grupo string"
)
DETAIL_COLUMNS = tuple(field.split()[0] for field in DETAIL_SCHEMA.split(","))
DETAIL_HEADERS = {name: name.upper() for name in DETAIL_COLUMNS}
TARGET_HEADERS = {
    "kpi": "KPI",
    "bu": "BU",
    "unidade_de_medida": "UNIDADE_DE_MEDIDA",
    "ganho_100": "100%_DO_GANHO",
    "ganho_50": "50%_DO_GANHO",
    "ganho_30": "30%_DO_GANHO",
}


def load_detail_inputs(
    spark: SparkSession, source: Source, *extra_specs: TableSpec
) -> InputTables:
    """Return the input tables after validating that the detail inputs and ``extra_specs`` exist."""
    tables = InputTables(spark, source)
    tables.require(*DETAIL_INPUTS, *extra_specs)
    return tables


def _yes_or_no(condition: Column) -> Column:
    return when(condition, "SIM").otherwise("NAO")


def _flag_products(tables: TypedTables, scope: Sequence[str]) -> DataFrame:
    return materialize(
        tables[CATALOG]
        .withColumnRenamed("row_id", "catalog_row")
        .transform(mark_focus_items, tables[FOCUS], scope)
        .transform(mark_numeric_categories, tables[CATEGORIES], scope)
        .join(get_bu_minimums(tables[THRESHOLDS], scope), [*scope, "bu"], "left")
    )


def reconcile(
    tables: TypedTables, scope: Sequence[str] = (), match_null_keys: bool = True
) -> DataFrame:
    """Join sales to products, then to stores, keeping unmatched rows from every side.

    Duplicate join keys fan out, and null keys match each other by default, so that data quality
    issues are visible in the detail. The ``scope`` columns are added to every join key.

    Spark can neither broadcast nor split a skewed key in a full outer join, so each join is
    implemented as a left join from sales, unioned with the unmatched dimension rows.
    """
    return _join_stores(*_prepare_join_sides(tables, scope, match_null_keys))


def _prepare_join_sides(
    tables: TypedTables, scope: Sequence[str], match_null_keys: bool
) -> tuple[DataFrame, Dimension, DataFrame]:
    """Return the sales joined to products, the store dimension, and the unmatched stores."""
    sales = tables[SALES].withColumnsRenamed(
        {"vlr_venda": "venda", "vlr_faturamento": "faturamento"}
    )

    def prepare_products() -> tuple[Dimension, DataFrame]:
        df = _flag_products(tables, scope)
        products = Dimension(
            df, [*scope, "ean_regular"], match_null_keys, row_id="catalog_row"
        )
        null_cnpj = lit(None).cast("string")
        return products, materialize(
            products.unmatched(sales).withColumn("cnpj", null_cnpj)
        )

    def prepare_stores() -> tuple[Dimension, DataFrame]:
        df = tables[REGISTRY].withColumnRenamed("row_id", "registry_row")
        stores = Dimension(df, [*scope, "cnpj"], match_null_keys, row_id="registry_row")
        return stores, materialize(stores.unmatched(sales))

    (products, unsold_products), (stores, stores_without_sales) = run_in_parallel(
        sales.sparkSession, prepare_products, prepare_stores
    )
    # Unsold products have a null cnpj, so they can match registry rows with a null tax id.
    unmatched_stores = stores.with_rows(stores_without_sales).unmatched(unsold_products)

    sales_with_products = (
        products.attach(sales, "left", spread_by="line_id")
        .unionByName(unsold_products, allowMissingColumns=True)
        .withColumns(
            {
                "possui_ppa_cadastrada_vd": _yes_or_no(col("bu").isNotNull()),
                "ppa_com_venda_bu": _yes_or_no(col("venda").isNotNull()),
            }
        )
    )
    return sales_with_products, stores, unmatched_stores


def _join_stores(
    lines: DataFrame, stores: Dimension, unmatched_stores: DataFrame
) -> DataFrame:
    joined = stores.attach(lines, "left", spread_by="line_id")
    return _with_store_flags(
        joined.unionByName(unmatched_stores, allowMissingColumns=True)
    )


def _with_store_flags(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "cnpj_fora_da_base_de_lojas": _yes_or_no(col("cnpj_rede").isNull()),
            "cnpj_sem_venda": _yes_or_no(col("venda").isNull()),
        }
    )


def detail_order() -> list[Column]:
    """Return the sort order used to assign ``id``: store, barcode, then source row ids."""
    return [asc_nulls_last(key) for key in _ORDER_KEYS]


def _sample_keys(df: DataFrame, id_column: str, row_count: int) -> DataFrame:
    """Sample by hash of ``id_column``, keeping a few of the ``row_count`` input rows per task.

    The sample is only used to choose partition boundaries.
    """
    sample_size = _SAMPLES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    is_sampled = pmod(xxhash64(id_column), lit(row_count // sample_size + 1)) == 0
    return df.filter(col(id_column).isNotNull() & is_sampled)


def _join_stores_with_row_ids(
    lines: DataFrame, stores: Dimension, unmatched_stores: DataFrame, line_count: int
) -> DataFrame:
    """Return the rows of :func:`reconcile` with an ``id``, shuffling the lines only once."""
    if stores.small:
        joined = _join_stores(lines, stores, unmatched_stores)
        return add_row_number_by_keys(
            joined, _ORDER_KEYS, "id", _sample_keys(joined, "line_id", line_count)
        )
    registry, unmatched_stores = (
        df.withColumn("_pairs", lit(True)) for df in (stores.rows, unmatched_stores)
    )
    lines = lines.withColumn(
        "_pairs", col("cnpj").isNotNull() | lit(stores.match_nulls)
    )
    join_keys = ["cnpj", "_pairs"]
    row_count = line_count + registry.count()
    sample = join_on(
        _sample_keys(lines, "line_id", row_count), registry, join_keys, "left"
    ).unionByName(
        _sample_keys(unmatched_stores, "registry_row", row_count),
        allowMissingColumns=True,
    )
    # Add one placeholder line per tax id without sales, so the join picks up its registry rows.
    lines = lines.unionByName(
        unmatched_stores.select(*join_keys).distinct(), allowMissingColumns=True
    )
    return _with_store_flags(
        add_row_number_by_keys(lines, _ORDER_KEYS, "id", sample, registry)
    )


def build_numbered_detail(
    tables: TypedTables, scope: Sequence[str] = (), match_null_keys: bool = True
) -> DataFrame:
    """Build the 30 detail columns, with a sequential ``id`` starting at 1 within each ``scope``."""
    if scope:
        detail = reconcile(tables, scope, match_null_keys)
        detail = detail.selectExpr(*scope, *DETAIL_COLUMNS[1:], *SOURCE_ROW_COLUMNS)
        numbered = number_rows(
            detail, detail_order(), "id", within=scope, drop=SOURCE_ROW_COLUMNS
        )
    else:
        join_sides = _prepare_join_sides(tables, scope, match_null_keys)
        numbered = _join_stores_with_row_ids(*join_sides, tables[SALES].count())
    return numbered.selectExpr(*scope, *DETAIL_COLUMNS)


def rename_to_headers(
    df: DataFrame, headers: Mapping[str, str], scope: Sequence[str] = ()
) -> DataFrame:
    """Select the ``scope`` and ``headers`` columns, renaming the latter to their published names."""
    return df.selectExpr(*scope, *headers).toDF(*scope, *headers.values())


def reconciliation_detail(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    file_format: str = "parquet",
    match_null_keys: bool = True,
) -> DataFrame:
    """Reconcile all sales with the catalog and the registry, and publish the numbered detail.

    The output contains every sales line, plus all products and stores without sales.
    Four SIM/NAO flags indicate whether the product is in the catalog, whether the product has a
    sale, whether the buyer has no chain in the registry and whether the store has no sale.
    """
    tables = load_detail_inputs(spark, source)
    folder = resolve_output_folder(spark, output_dir)
    detail = rename_to_headers(
        build_numbered_detail(tables, match_null_keys=match_null_keys), DETAIL_HEADERS
    )
    published = publish_table(detail, folder, DETAIL_TABLE, file_format=file_format)
    return published.toDF(*DETAIL_COLUMNS)


def publish_targets(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish all programme target rows as is, with the amounts cast to the money type."""
    targets = rename_to_headers(
        InputTables(spark, source)[TARGETS].orderBy("row_id"), TARGET_HEADERS
    )
    folder = resolve_output_folder(spark, output_dir)
    published = publish_table(targets, folder, TARGET_TABLE, file_format=file_format)
    return published.toDF(*TARGET_HEADERS)
