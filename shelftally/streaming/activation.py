"""Streaming activation alerts and coverage.

Per-buyer totals can never expire because a line may arrive months late, and a batch may be heavily
skewed toward one buyer. State is therefore stored in tables and updated with joins and
aggregations, rather than a stateful function that would process each buyer's lines in one task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, struct, when

from shelftally.functions.money import coalesce_to_zero, total
from shelftally.functions.months import in_rolling_windows, split_period
from shelftally.operators.ranking import add_running_sums
from shelftally.operators.unions import union_all
from shelftally.plans.kpis.programme import (
    Programme,
    meets_activation_threshold,
    in_segment,
)
from shelftally.rules import STANDARD_RULES, Rules
from shelftally.session import materialize, resolve_output_folder
from shelftally.sinks.versioned import AppendTable, KeyedTable
from shelftally.sources.schemas import THRESHOLDS
from shelftally.streaming.runner import run_available_now, build_batch_writer
from shelftally.streaming.sales import read_kpi_sales_stream

_CHAIN_MONTH_KEYS = ["chain_id", "bu", "ano", "mes_num"]
_CHAIN_MONTH_SCHEMA = "chain_id string, bu string, ano bigint, mes_num bigint"
_ARRIVAL_TYPE = "struct<received_at: timestamp_ntz, line_id: bigint>"
_LINE_SCHEMA = (
    f"{_CHAIN_MONTH_SCHEMA}, arrival {_ARRIVAL_TYPE}, faturamento decimal(28,2)"
)
_ALERT_SCHEMA = f"{_CHAIN_MONTH_SCHEMA}, line_id bigint, valor_at_alert decimal(28,2)"
_TOTAL_SCHEMA = f"{_ALERT_SCHEMA}, valor_final decimal(28,2), still_active boolean, last_arrival {_ARRIVAL_TYPE}"

_WINDOW_KEYS = ["bu", "ano", "mes_num"]
_STORE_WINDOW_KEYS = ["cnpj", *_WINDOW_KEYS]
_WINDOW_SCHEMA = "bu string, ano bigint, mes_num bigint"
_STORE_SCHEMA = f"cnpj string, {_WINDOW_SCHEMA}, valor decimal(28,2), activated boolean"
_COVERAGE_SCHEMA = f"{_WINDOW_SCHEMA}, buying_stores bigint, activated_stores bigint"


class ActivationAlerts:
    """Tracks running totals and activation alerts per weighted chain, BU and month."""

    def __init__(self, programme: Programme, folder: str) -> None:
        spark = programme.spark
        self.programme = programme
        self.lines = AppendTable(
            spark, f"{folder}/weighted_lines", _LINE_SCHEMA, by_month=True
        )
        self.totals, self.alerts = (
            KeyedTable(
                spark, f"{folder}/{name}", schema, _CHAIN_MONTH_KEYS, by_month=True
            )
            for name, schema in (
                ("chain_totals", _TOTAL_SCHEMA),
                ("activation_alerts", _ALERT_SCHEMA),
            )
        )

    def add(self, sales_df: DataFrame, batch_id: int) -> None:
        """Update the totals with a micro-batch of typed sales lines and store any new alerts.

        Alerts invalidated by out-of-order lines are corrected or retracted.
        """
        weighted_df = self.programme.applied_to(sales_df).lines()
        weighted_df = weighted_df.filter(
            in_segment(self.programme.rules.weighted_segment)
        )
        new_lines_df = weighted_df.withColumn(
            "arrival", struct("received_at", "line_id")
        )
        entries_df = self._with_history(
            self.lines.append(batch_id, new_lines_df), batch_id
        )
        totals_df = materialize(self._totals_after(entries_df))
        previous_alerts_df = self.alerts.look_up(
            totals_df.select(*_CHAIN_MONTH_KEYS), as_of=batch_id - 1
        )
        alerts_df = totals_df.filter("line_id IS NOT NULL").select(
            *previous_alerts_df.columns
        )
        self.alerts.replace(
            batch_id,
            alerts_df.subtract(previous_alerts_df),
            cleared=previous_alerts_df.subtract(alerts_df),
        )
        self.totals.replace(batch_id, totals_df)

    def _with_history(self, lines_df: DataFrame, batch_id: int) -> DataFrame:
        """Union the batch's lines with one opening-balance row per group from its stored total.

        Groups with out-of-order arrivals get their previous lines instead, so they can be replayed.
        """
        earliest_df = lines_df.groupBy(*_CHAIN_MONTH_KEYS).agg(
            F.min("arrival").alias("earliest")
        )
        stored_df = self.totals.look_up(
            lines_df.select(*_CHAIN_MONTH_KEYS), as_of=batch_id - 1
        )
        existing_groups_df = stored_df.join(earliest_df, _CHAIN_MONTH_KEYS)
        opening_balances_df = existing_groups_df.filter(
            "last_arrival < earliest"
        ).selectExpr(
            *_CHAIN_MONTH_KEYS,
            "last_arrival AS arrival",
            "valor_final AS faturamento",
            "struct(line_id, valor_at_alert) AS stored_alert",
        )
        replay_keys_df = existing_groups_df.filter("last_arrival >= earliest").select(
            *_CHAIN_MONTH_KEYS
        )
        if replay_keys_df.isEmpty():
            return union_all([lines_df, opening_balances_df])
        return union_all(
            [
                lines_df,
                opening_balances_df,
                self.lines.look_up(replay_keys_df, as_of=batch_id - 1),
            ]
        )

    def _totals_after(self, entries_df: DataFrame) -> DataFrame:
        running_totals_df = add_running_sums(
            entries_df, ["arrival"], _CHAIN_MONTH_KEYS, {"valor": col("faturamento")}
        )
        candidate_alert = struct(
            "arrival.line_id", col("valor").alias("valor_at_alert")
        )
        alert = coalesce(
            "stored_alert", when(meets_activation_threshold("valor"), candidate_alert)
        )
        alert_arrival = when(col("alert.line_id").isNotNull(), col("arrival"))
        return (
            self.programme.with_minimum(running_totals_df)
            .withColumn("alert", alert)
            .groupBy(*_CHAIN_MONTH_KEYS, "meta_positivada")
            .agg(
                min_by("alert", alert_arrival).alias("first_alert"),
                total("faturamento").alias("valor_final"),
                F.max("arrival").alias("last_arrival"),
            )
            .select(
                "*",
                "first_alert.*",
                meets_activation_threshold("valor_final").alias("still_active"),
            )
        )


def stream_activation_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Emit one alert when a weighted chain's invoiced total first reaches a BU's monthly threshold.

    Lines are ordered by ``received_at``, then ``line_id``. The result has the triggering line and
    the running total at that point; ``still_active`` is false if returns later undid the activation.
    """
    folder = resolve_output_folder(spark, output_dir)
    tracker = ActivationAlerts(
        Programme.load(spark, input_dir, rules, needs=[THRESHOLDS]), folder
    )
    stream_df = read_kpi_sales_stream(spark, input_dir, files_per_batch)
    run_available_now(
        folder, activation_alerts=build_batch_writer(stream_df, tracker.add)
    )
    return tracker.totals.read().filter("line_id IS NOT NULL").drop("last_arrival")


class RollingCoverage:
    """Tracks each numeric-segment store's total per rolling window and the resulting coverage."""

    def __init__(self, programme: Programme, folder: str) -> None:
        spark = programme.spark
        self.programme = programme
        self.stores = KeyedTable(
            spark,
            f"{folder}/store_windows",
            _STORE_SCHEMA,
            _STORE_WINDOW_KEYS,
            by_month=True,
        )
        self.coverage = KeyedTable(
            spark, f"{folder}/bimester_coverage", _COVERAGE_SCHEMA, _WINDOW_KEYS
        )

    def add(self, sales_df: DataFrame, batch_id: int) -> None:
        """Upsert store totals from a micro-batch of typed lines and apply the coverage deltas."""
        purchases_df = materialize(self._purchases(sales_df))
        previous_df = self.stores.look_up(
            purchases_df.select(*_STORE_WINDOW_KEYS), as_of=batch_id - 1
        )
        previous_df = previous_df.withColumnRenamed("activated", "was_activated")
        stores_df = (
            self.programme.with_minimum(
                purchases_df.join(previous_df, _STORE_WINDOW_KEYS, "left")
            )
            .withColumn("valor", coalesce_to_zero("valor") + col("bought"))
            .withColumn("activated", meets_activation_threshold("valor"))
        )
        self.stores.replace(batch_id, stores_df)
        self.coverage.replace(batch_id, self._coverage_after(stores_df, batch_id))

    def _purchases(self, sales_df: DataFrame) -> DataFrame:
        rules = self.programme.rules
        return (
            self.programme.applied_to(sales_df)
            .facts()
            .filter(in_segment(rules.numeric_segment))
            .transform(in_rolling_windows, rules.numeric_months)
            .groupBy("cnpj", "bu", *split_period())
            .agg(total("faturamento").alias("bought"))
        )

    def _coverage_after(self, stores_df: DataFrame, batch_id: int) -> DataFrame:
        deltas_df = stores_df.selectExpr(
            *_WINDOW_KEYS,
            "BIGINT(was_activated IS NULL) AS buying_stores",
            "BIGINT(activated) - BIGINT(was_activated <=> true) AS activated_stores",
        )
        agg_exprs = [
            F.sum(name).alias(name) for name in ("buying_stores", "activated_stores")
        ]
        return (
            deltas_df.unionByName(self.coverage.read(as_of=batch_id - 1))
            .groupBy(*_WINDOW_KEYS)
            .agg(*agg_exprs)
        )


def stream_bimester_coverage(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Maintain counts of buying and activated numeric-segment stores per rolling two-month window.

    A line contributes to the windows ending in its own month and the next. A return can deactivate
    a store.
    """
    folder = resolve_output_folder(spark, output_dir)
    tracker = RollingCoverage(
        Programme.load(spark, input_dir, rules, needs=[THRESHOLDS]), folder
    )
    stream_df = read_kpi_sales_stream(spark, input_dir, files_per_batch)
    run_available_now(
        folder, bimester_coverage=build_batch_writer(stream_df, tracker.add)
    )
    return tracker.coverage.read()
