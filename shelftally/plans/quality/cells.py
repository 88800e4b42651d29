"""Cast the sales export to its schema, audit type coercion losses and quarantine invalid lines."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    split,
    struct,
    when,
    xxhash64,
)

from shelftally.functions.cells import (
    INT,
    MONEY,
    is_digit_string,
    apply_types,
    is_valid_tax_id,
    read_int,
    read_money,
    parse_number,
)
from shelftally.functions.months import to_period, is_valid_month
from shelftally.operators.filters import keep_where
from shelftally.operators.grouping import most_frequent
from shelftally.operators.joins import Dimension, join_on
from shelftally.operators.unions import union_with_label
from shelftally.session import materialize, resolve_output_folder
from shelftally.sinks.tables import publish_table
from shelftally.sources.schemas import REGISTRY, SALES, TARGETS, THRESHOLDS, TableSpec
from shelftally.sources.tables import TYPED_SALES, InputTables, Source

MAX_BARCODE_DIGITS = 14
# Lines that match on all of these columns are duplicates.
LINE_CONTENT_COLUMNS = ("source_file", *SALES.cells)


def typed_sales(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Cast the sales to their declared types and publish them without dropping any lines.

    Declared columns missing from the export are omitted with a warning. The table is partitioned
    by month. It can replace the raw sales in a source folder, which lets jobs skip casting and
    prune partitions by month.
    """
    typed = apply_types(InputTables(spark, source).as_found(SALES), SALES.cells)
    period = (
        to_period()
        if {"ano", "mes_num"} <= set(typed.columns)
        else lit(None).cast("bigint")
    )
    folder = resolve_output_folder(spark, output_dir)
    published = publish_table(
        typed.withColumn("period", period), folder, TYPED_SALES, ["period"]
    )
    return published.drop("source_file", "received_at", "period")


def _unpivot_numeric_cells(table: DataFrame, spec: TableSpec) -> DataFrame:
    structs_sql = ", ".join(
        f"struct('{name}' AS column_name, {cell_type == MONEY} AS is_money, {name} AS cell)"
        for name, cell_type in spec.cells.items()
        if cell_type in (INT, MONEY)
    )
    return table.selectExpr(f"inline(array({structs_sql}))")


def coercion_loss_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the numeric cells in each column that type coercion sets to 0, truncates or rounds.

    Each cell is classified as ``missing``, ``unreadable``, ``altered`` or ``clean``. Cells are
    grouped by raw value first, so each distinct value is parsed only once.
    """
    tables = InputTables(spark, source)
    specs = (SALES, REGISTRY, THRESHOLDS, TARGETS)
    cells_by_table = {
        spec.name: _unpivot_numeric_cells(tables.raw(spec), spec) for spec in specs
    }
    cells = union_with_label(cells_by_table, "table_name")
    parsed_value = when(col("is_money"), read_money("cell")).otherwise(
        read_int("cell").cast("double")
    )
    outcome = (
        when(col("cell").isNull(), "missing")
        .when(col("typed").isNull(), "unreadable")
        .when(col("typed") != parse_number("cell"), "altered")
        .otherwise("clean")
    )
    return (
        cells.groupBy(*cells.columns)
        .count()
        .withColumn("typed", parsed_value)
        .groupBy("table_name", "column_name", outcome.alias("outcome"))
        .agg(
            F.sum("count").alias("cell_count"),
            most_frequent("cell", "count").alias("commonest_cell"),
        )
    )


def _with_cell_violations(lines: DataFrame) -> DataFrame:
    """Add ``faults``, a comma-separated list of the cell-level rules each raw line violates."""
    numbers = (
        read_money("vlr_venda"),
        read_money("vlr_faturamento"),
        read_int("quantidade"),
    )
    key_types = {
        name: SALES.cells[name] for name in ("ano", "mes_num", "cnpj", "ean_regular")
    }
    rules = {
        "bad_month": ~is_valid_month(),
        "bad_cnpj": ~is_valid_tax_id("cnpj").eqNullSafe(True),
        "bad_barcode": ~is_digit_string(
            "ean_regular", most=MAX_BARCODE_DIGITS
        ).eqNullSafe(True),
        "bad_number": reduce(or_, (number.isNull() for number in numbers)),
    }
    violations = concat_ws(
        ",", *[when(is_violated, reason) for reason, is_violated in rules.items()]
    )
    typed = apply_types(lines.withColumn("raw", struct(*lines.columns)), key_types)
    return typed.select("raw.*", violations.alias("faults"))


def _find_suspect_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that have ``faults`` or are potential duplicates by content hash.

    Counting by hash avoids grouping on all columns for the many lines that are unique.
    """
    hashed = lines.withColumn("content_hash", xxhash64(*LINE_CONTENT_COLUMNS))
    duplicate_hashes = (
        hashed.groupBy("content_hash")
        .agg(count("*").alias("alike"))
        .filter("alike > 1")
    )
    duplicate_lookup = Dimension(materialize(duplicate_hashes), ["content_hash"])
    checked = _with_cell_violations(
        duplicate_lookup.attach(hashed, "left", spread_by="line_id")
    )
    return keep_where(checked, expr("faults != '' OR alike > 1")).select(
        *lines.columns, "faults"
    )


def _with_violation_reasons(lines: DataFrame) -> DataFrame:
    """Return the invalid raw lines, with the violated rules listed in ``reasons``."""
    suspect_lines = materialize(_find_suspect_lines(lines))
    first_occurrences = suspect_lines.groupBy(*LINE_CONTENT_COLUMNS).agg(
        F.min("line_id").alias("first_copy")
    )
    violations = concat_ws(
        ",", "faults", when(col("line_id") > col("first_copy"), "repeated")
    )
    return (
        join_on(suspect_lines, first_occurrences, LINE_CONTENT_COLUMNS)
        .select(
            *lines.columns, array_remove(split(violations, ","), "").alias("reasons")
        )
        .filter("size(reasons) > 0")
    )


def quarantine_sales_lines(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid sales lines for the branches to correct, and return one row per violation.

    The rules are ``bad_month``, ``bad_cnpj``, ``bad_barcode``, ``bad_number`` and ``repeated`` (a
    duplicate of an earlier line in the same file). Quarantined lines keep their raw values. All
    other lines are cast to their declared types and published as ``accepted_lines``.
    """
    tables = InputTables(spark, source)
    folder = resolve_output_folder(spark, output_dir)
    quarantined = publish_table(
        _with_violation_reasons(tables.raw(SALES)), folder, "quarantined_lines"
    )
    quarantined_ids = Dimension(quarantined.select("line_id"), ["line_id"])
    publish_table(
        quarantined_ids.attach(tables[SALES], "left_anti"), folder, "accepted_lines"
    )
    return quarantined.select(
        "line_id", explode("reasons").alias("reason"), "source_file"
    )
