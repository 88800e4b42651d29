"""Filter sales down to the lines eligible for the programme, the input to every KPI.

A line is eligible if its month is valid, its barcode is in the catalog, and its buyer is registered
and enrolled in the product's BU. Barcodes and tax ids are deduplicated to their first row, so,
unlike in the reconciliation detail, the joins never duplicate a sales line.
"""

import copy
from collections.abc import Sequence
from functools import cached_property, reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from shelftally.functions.cells import strip_whitespace
from shelftally.functions.money import (
    TOTAL_TYPE,
    VALUE_COLUMNS,
    sum_units,
    sum_values,
    with_decimal_values,
)
from shelftally.functions.months import to_period, split_period
from shelftally.operators.grouping import get_first_per_key
from shelftally.operators.joins import SALT, Dimension, join_on
from shelftally.plans.reconciliation.products import get_bu_minimums
from shelftally.rules import STANDARD_RULES, Rules
from shelftally.session import run_in_parallel, materialize, tasks_for
from shelftally.sources.schemas import (
    CATALOG,
    CATEGORIES,
    FOCUS,
    REGISTRY,
    SALES,
    THRESHOLDS,
    TableSpec,
)
from shelftally.sources.tables import InputTables, Source, TypedTables, filter_by_period

IN_PROGRAMME = "programme"
STORE_COLUMNS = ("chain_id", "tipo", "classificacao_pdv")
_BU_MONTH_KEYS = ("bu", "period")


def is_enrolled(rules: Rules) -> Column:
    """Return whether the registry flags enrol the store in the row's ``bu``; never null."""
    flags = [when(col("bu") == bu, col(flag)) for bu, flag in rules.enrolment]
    return coalesce(*flags).eqNullSafe(1)


def in_segment(segment: str) -> Column:
    """Return whether the store's ``tipo`` equals ``segment`` exactly; never null."""
    return col("tipo").eqNullSafe(segment)


def exclude_wholesalers(df: DataFrame, rules: Rules) -> DataFrame:
    """Drop wholesalers, which only count towards revenue. Stores with a null segment are kept."""
    return df.filter(~in_segment(rules.wholesale_segment))


def meets_activation_threshold(amount_col: str) -> Column:
    """Return whether an amount is positive and at least the row's ``meta_positivada``, if set."""
    return expr(f"{amount_col} > 0 AND {amount_col} >= coalesce(meta_positivada, 0)")


def map_barcodes_to_focus_items(
    focus: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Map each whitespace-stripped ``barcode`` in the focus list to its ``focus_item``.

    A regular barcode maps to itself. An alternate maps to the lowest regular barcode that lists it.
    """
    regular = strip_whitespace("ean_regular")
    alternate = strip_whitespace("outros_eans_validos")
    barcode_pairs = focus.select(
        *scope,
        regular.alias("regular"),
        explode(array(regular, alternate)).alias("barcode"),
    )
    item = when(bool_or(col("barcode") == col("regular")), col("barcode")).otherwise(
        coalesce(F.min("regular"), "barcode")
    )
    return barcode_pairs.groupBy(*scope, "barcode").agg(item.alias("focus_item"))


class Programme:
    """The programme's product and store dimensions, activation thresholds and eligible sales.

    Args:
        tables: the typed input tables.
        scope: columns, such as an office's folder, that partition every table into independent
            programmes. They are added to every join key.
    """

    def __init__(
        self,
        tables: TypedTables,
        rules: Rules = STANDARD_RULES,
        scope: Sequence[str] = (),
    ) -> None:
        self.spark = tables[CATALOG].sparkSession
        self.tables = tables
        self.rules = rules
        self.scope = tuple(scope)
        self.products, self.stores = run_in_parallel(
            self.spark, self._first_products, self._first_stores
        )
        self._sales: DataFrame | None = None
        self._periods: range | None = None

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        source: Source,
        rules: Rules = STANDARD_RULES,
        needs: Sequence[TableSpec] = (SALES,),
    ) -> Self:
        """Load a source, failing fast if it lacks the catalog, registry or a table in ``needs``."""
        tables = InputTables(spark, source)
        tables.require(*dict.fromkeys([*needs, CATALOG, REGISTRY]))
        return cls(tables, rules)

    @property
    def sales(self) -> DataFrame:
        return self.tables[SALES] if self._sales is None else self._sales

    def applied_to(
        self, sales: DataFrame | None = None, rules: Rules | None = None
    ) -> Self:
        """Return a copy with the same dimensions but other typed sales (e.g. a batch) or rules."""
        clone = copy.copy(self)
        clone.rules = rules or self.rules
        clone._sales = self._sales if sales is None else sales
        return clone

    def within(self, periods: range | None) -> Self:
        """Return a copy filtered to the months in ``periods``; None includes all months."""
        clone = copy.copy(self)
        clone._periods = periods
        return clone

    def enrolments(self) -> DataFrame:
        """Return one row per store and enrolled BU."""
        return _build_enrolments(self.tables[REGISTRY], self.rules, self.scope)

    def lines(self, *detail_cols: str) -> DataFrame:
        """Return eligible sales lines with ``period``, decimal values, product and store columns.

        ``detail_cols`` can request these additional product columns:

        - ``category``: ``ppa`` with whitespace stripped;
        - ``focus_item``: the item the barcode maps to for weighted assortment, otherwise null;
        - ``numeric_category`` and ``numeric_barcode``: category and barcode if the category counts
          towards numeric assortment, otherwise null.
        """
        lines = self.stores.attach(self.listed_lines(*detail_cols), spread_by="line_id")
        return lines.filter(is_enrolled(self.rules))

    def listed_lines(self, *detail_cols: str) -> DataFrame:
        """Return lines with a valid month and a product in the catalog, regardless of buyer."""
        if self._reads_source:
            sales = self.tables.dated_sales(self._periods)
        else:
            sales = filter_by_period(self.sales, self._periods)
        return self._products_with(detail_cols).attach(
            with_decimal_values(sales), spread_by="line_id"
        )

    def dealt_lines(
        self, *detail_cols: str, where: Column | None = None, copies: int = 1
    ) -> DataFrame:
        """Return :meth:`lines` repartitioned so groupings by :attr:`store_month` share one shuffle.

        The partition count scales with the sales row count times ``copies``, the fan-out per line.
        """
        lines = self.listed_lines(*detail_cols)
        if where is not None:
            lines = lines.filter(where)
        can_prune_months = self._reads_source and self._periods is not None
        sales = (
            self.tables.dated_sales(self._periods) if can_prune_months else self.sales
        )
        num_tasks = tasks_for(self.spark, copies * sales.count())
        return self.stores.attach_in_tasks(
            lines, num_tasks, _BU_MONTH_KEYS, sales
        ).filter(is_enrolled(self.rules))

    @property
    def store_month(self) -> tuple[str, ...]:
        """The grouping keys of :meth:`dealt_lines` at store, BU and month grain, including salt."""
        return (*self._grain(()), SALT)

    def per_store(
        self,
        detail_cols: Sequence[str],
        *aggregates: Column,
        where: Column | None = None,
    ) -> DataFrame:
        """Aggregate eligible lines by store, BU and ``detail_cols``, and add the store columns.

        The registry is joined after aggregation, when each store has few rows. With a large
        registry, monthly groups are too many for a scan task to hold, so the lines are
        repartitioned first.
        """
        if "period" in detail_cols and not self.stores.small:
            keys = dict.fromkeys(
                [*self.scope, "cnpj", "bu", *detail_cols, *self.stores.rows.columns]
            )
            grouped = self.dealt_lines(*detail_cols, where=where).groupBy(*keys, SALT)
            return grouped.agg(*aggregates).drop(SALT)
        lines = self.listed_lines(*detail_cols)
        if where is not None:
            lines = lines.filter(where)
        grouped = lines.groupBy(*self.scope, "cnpj", "bu", *detail_cols).agg(
            *aggregates
        )
        return self.stores.attach(grouped).filter(is_enrolled(self.rules))

    def totals(self, *detail_cols: str, where: Column | None = None) -> DataFrame:
        """Sum values, units and ``line_count`` by store, BU, ``period`` and ``detail_cols``."""
        units = sum_units().alias("quantidade")
        line_count = count("*").alias("line_count")
        totals = self.per_store(
            ("period", *detail_cols), *sum_values(), units, line_count, where=where
        )
        return totals.select(
            *self._grain(detail_cols), *VALUE_COLUMNS, "quantidade", "line_count"
        )

    def facts(self, *detail_cols: str, where: Column | None = None) -> DataFrame:
        """Return line-level facts with the schema of :meth:`totals`, for downstream aggregation.

        No shuffle is needed when the registry is broadcast.
        """
        if self.stores.small:
            lines = (
                self.lines(*detail_cols)
                if where is None
                else self.lines(*detail_cols).filter(where)
            )
        else:
            lines = self.dealt_lines(*detail_cols, where=where)
        values = [f"CAST({name} AS {TOTAL_TYPE}) AS {name}" for name in VALUE_COLUMNS]
        units = "CAST(quantidade AS DECIMAL(38, 0)) AS quantidade"
        line_count = "1L AS line_count"
        return lines.selectExpr(*self._grain(detail_cols), *values, units, line_count)

    def stored_totals(self, measures: Sequence[str]) -> DataFrame:
        """Materialize ``measures`` from :meth:`totals` so they can be reused without a rescan."""
        return materialize(self.totals().select(*self._grain(()), *measures))

    def segment_totals(
        self, segment: str, aggregates: Sequence[Column], *detail_cols: str
    ) -> DataFrame:
        """Materialize a segment's aggregates by store, BU, ``period`` and non-null ``detail_cols``.

        All other lines are only needed to determine which months have sales. They are reduced to
        one row per month, with null keys, before the shuffle.
        """
        is_included = reduce(
            and_, [col(name).isNotNull() for name in detail_cols], in_segment(segment)
        )
        key_names = ("cnpj", "chain_id", "tipo", "bu", *detail_cols)
        keys = [when(is_included, col(name)).alias(name) for name in key_names]
        return materialize(
            self.facts(*detail_cols).groupBy("period", *keys).agg(*aggregates)
        )

    def latest_period(self) -> int | None:
        """Return the latest month with an eligible line, or None if there is none.

        Sales partitioned by month are scanned newest first to avoid reading older partitions.
        """
        spans = [self._periods]
        if self._reads_source and self._periods is None:
            spans = self.tables.spans_from_newest()
        return next(
            filter(None, (self.within(span)._highest_period() for span in spans)), None
        )

    def with_minimum(self, df: DataFrame) -> DataFrame:
        """Add the activation threshold ``meta_positivada``, null if the row's BU has none."""
        business_units = self.rules.business_units if self.rules.minimum_applies else ()
        minimums = self._minimums.filter(col("bu").isin(*business_units))
        if self.scope:
            return join_on(df, minimums, [*self.scope, "bu"], "left")
        # Safe to broadcast: at most one row per business unit.
        return df.join(broadcast(minimums), "bu", "left")

    def matched_lines(self) -> DataFrame:
        """Left join all sales lines to the products; ``listed`` is true for matched lines."""
        lines = with_decimal_values(self.sales).withColumn("period", to_period())
        products = self.products.with_rows(
            self.products.rows.withColumn("listed", lit(True))
        )
        return products.attach(lines, "left", spread_by="line_id")

    def with_outcome(
        self, matched_lines: DataFrame, spread_by: str | None = None
    ) -> DataFrame:
        """Add store columns and ``outcome``: the first exclusion reason, or else ``programme``."""
        outcome = (
            when(col("period").isNull(), "bad_month")
            .when(col("listed").isNull(), "unlisted_product")
            .when(col("chain_id").isNull(), "unregistered_store")
            .when(~is_enrolled(self.rules), "bu_not_enrolled")
            .otherwise(IN_PROGRAMME)
        )
        return self.stores.attach(matched_lines, "left", spread_by).withColumn(
            "outcome", outcome
        )

    @property
    def _reads_source(self) -> bool:
        return self._sales is None and isinstance(self.tables, InputTables)

    def _highest_period(self) -> int | None:
        if self.stores.small:
            df = self.lines()
        else:
            df = self.per_store((), F.max("period").alias("period"))
        return df.agg(F.max("period")).collect()[0][0]

    def _grain(self, detail_cols: Sequence[str]) -> tuple[str, ...]:
        return (*self.scope, "cnpj", *STORE_COLUMNS, "bu", "period", *detail_cols)

    def _first_products(self) -> Dimension:
        catalog = self.tables[CATALOG]
        keys = [*self.scope, "ean_regular"]
        # For sizing: these copies are an upper bound on the product columns that lines() adds.
        copies = enumerate(["ppa", "ppa", "ean_regular", "ean_regular", "ean_regular"])
        sizing_df = catalog.withColumns({f"_copy_{i}": col(name) for i, name in copies})
        return Dimension(
            get_first_per_key(catalog, keys).drop("row_id"), keys, sized_by=sizing_df
        )

    def _first_stores(self) -> Dimension:
        registry = self.tables[REGISTRY].drop("grupo")
        keys = [*self.scope, "cnpj"]
        return Dimension(
            _deduplicate_stores(registry, self.scope), keys, sized_by=registry
        )

    @cached_property
    def _minimums(self) -> DataFrame:
        return get_bu_minimums(self.tables[THRESHOLDS], self.scope)

    def _products_with(self, detail_cols: Sequence[str]) -> Dimension:
        scope = self.scope
        products = self.products.rows.withColumns(
            {
                "category": strip_whitespace("ppa"),
                "barcode": strip_whitespace("ean_regular"),
            }
        )
        if "focus_item" in detail_cols:
            focus_items = map_barcodes_to_focus_items(self.tables[FOCUS], scope)
            products = products.join(focus_items, [*scope, "barcode"], "left")
        if "numeric_category" in detail_cols:
            categories = self.tables[CATEGORIES].select(
                *scope, strip_whitespace("ppa").alias("category")
            )
            categories = categories.distinct().withColumn(
                "numeric_category", col("category")
            )
            products = products.join(
                categories, [*scope, "category"], "left"
            ).withColumn(
                "numeric_barcode",
                expr("IF(numeric_category IS NULL, NULL, ean_regular)"),
            )
        return self.products.with_rows(products)


def _deduplicate_stores(registry: DataFrame, scope: Sequence[str]) -> DataFrame:
    stores = get_first_per_key(registry, [*scope, "cnpj"]).drop("row_id")
    return stores.withColumn("chain_id", coalesce("cnpj_rede", "cnpj"))


def expand_by_bu(df: DataFrame, rules: Rules) -> DataFrame:
    """Explode each row into one row per programme ``bu``."""
    return df.withColumn("bu", explode(lit(list(rules.business_units))))


def _build_enrolments(
    registry: DataFrame, rules: Rules, scope: Sequence[str] = ()
) -> DataFrame:
    enrolments = expand_by_bu(_deduplicate_stores(registry, scope), rules).filter(
        is_enrolled(rules)
    )
    return enrolments.select(*scope, "cnpj", "bu", *STORE_COLUMNS, "grupo")


def expand_by_month(groups: DataFrame | None, facts: DataFrame) -> DataFrame:
    """Return every ``period`` from the first to the last in ``facts``, per row of ``groups``."""
    span = facts.agg(sequence(F.min("period"), F.max("period")).alias("periods"))
    if groups is not None:
        span = groups.withColumn("periods", span.scalar())
    return span.withColumn("period", explode("periods")).drop("periods")


def build_month_grid(
    facts: DataFrame, rules: Rules, by: Sequence[str] = (), scope: Sequence[str] = ()
) -> DataFrame:
    """Build a dense grid of every BU and every month that ``facts`` spans, per ``by`` group.

    The month range is computed separately for each ``scope`` value.
    """
    groups = facts.select(*scope, *by).distinct() if by or scope else None
    if not scope:
        return expand_by_bu(expand_by_month(groups, facts), rules)
    spans = facts.groupBy(*scope).agg(
        sequence(F.min("period"), F.max("period")).alias("period")
    )
    months = groups.join(spans, list(scope)).withColumn("period", explode("period"))
    return expand_by_bu(months, rules)


def expand_store_bus(
    spark: SparkSession, source: Source, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """List each store's enrolled BUs (zero to four), based on its first registry row."""
    return _build_enrolments(InputTables(spark, source)[REGISTRY], rules)


def programme_sales(
    spark: SparkSession, source: Source, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Select the sales lines eligible for the programme, with product and store columns."""
    lines = Programme.load(spark, source, rules).lines()
    return lines.select(
        "line_id",
        "ano",
        "mes_num",
        "cnpj",
        "chain_id",
        "tipo",
        "classificacao_pdv",
        "ean_regular",
        "bu",
        "ppa",
        *VALUE_COLUMNS,
        "quantidade",
        "codigo_rca",
        "codigo_supervisor",
    )


def revenue_exclusion_bridge(
    spark: SparkSession, source: Source, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Break down monthly exported revenue by programme eligibility and exclusion reason.

    Each line gets the first outcome that applies: ``bad_month`` (reported as month 0 of year 0),
    ``unlisted_product``, ``unregistered_store``, ``bu_not_enrolled`` or ``programme``.
    """
    programme = Programme.load(spark, source, rules)
    facts = programme.matched_lines().withColumn("line_count", lit(1))
    aggregates = [F.sum("line_count").alias("line_count"), *sum_values()]
    if not programme.stores.small:
        facts = facts.groupBy("cnpj", "bu", "period", "listed").agg(*aggregates)
    return (
        programme.with_outcome(facts)
        .groupBy("period", "outcome")
        .agg(*aggregates)
        .select(*split_period(), "outcome", "line_count", *VALUE_COLUMNS)
        .fillna(0, ["ano", "mes_num"])
    )
