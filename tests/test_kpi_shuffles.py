"""Test that KPI jobs shuffle each sales line once and scale partition counts with input size."""

from unittest.mock import patch

from shelftally import jobs
from shelftally.plans.kpis import dashboard
from tests.support import plans


def test_sales_are_shuffled_once_for_all_sales_force_levels(spark_at_scale, example):
    with patch.object(dashboard, "stage", wraps=dashboard.stage) as stage_spy:
        jobs.kpis_by_sales_force(spark_at_scale, example)
    (facts_df,) = stage_spy.call_args.args
    product_shuffles = set(plans.find_shuffles_with_column("bu", facts_df))
    assert (
        len(
            product_shuffles.intersection(
                plans.find_shuffles_with_column("period", facts_df)
            )
        )
        == 1
    )
    assert not plans.find_shuffles_with_column("member_code", facts_df)


def test_uncorrected_lines_are_shuffled_once_for_all_correction_states(spark, example):
    with patch(
        "shelftally.plans.upkeep.restating.kpi_facts", wraps=dashboard.kpi_facts
    ) as kpi_facts_spy:
        jobs.restate_kpis_after_corrections(spark, example)
    (programme,) = kpi_facts_spy.call_args.args
    assert programme.sales.count() < 2 * plans.count_sales_lines(spark, example)


def test_buyer_counts_for_all_levels_share_one_shuffle(spark, messy):
    session = plans.create_small_task_session(
        spark, plans.count_sales_lines(spark, messy) // 20
    )
    breakdown_df = jobs.sales_force_breakdown(session, messy)
    buyer_shuffles = set(plans.find_shuffles_with_column("cnpj", breakdown_df))
    (sales_shuffle,) = buyer_shuffles.intersection(
        plans.find_shuffles_with_column("bu", breakdown_df)
    )
    assert plans.tasks_of(sales_shuffle) >= 20


def test_facts_are_shuffled_before_rolling_window_expansion(spark, example):
    programme = dashboard.Programme.load(spark, example)
    rolling_kpis = [dashboard.NUMERIC_COVERAGE, dashboard.NUMERIC_ASSORTMENT]
    kpi_df = dashboard.build_kpi_table(
        programme, dashboard.kpi_facts(programme), kpis=rolling_kpis
    )
    shuffles = plans.find_shuffles_with_column("cnpj", kpi_df)
    assert len(shuffles) == 2 and not any("period" in shuffle for shuffle in shuffles)


def test_dashboard_aggregation_partition_count_scales_with_input_size(spark, messy):
    session = plans.create_small_task_session(
        spark, plans.count_sales_lines(spark, messy) // 20
    )
    with patch.object(dashboard, "stage") as mock_stage:
        dashboard.kpi_facts(dashboard.Programme.load(session, messy))
    (facts_df,) = mock_stage.call_args.args
    assert not plans.find_shuffles_with_column("grain", facts_df)
    assert (
        max(map(plans.tasks_of, plans.find_shuffles_with_column("period", facts_df)))
        >= 20
    )


def test_kpi_table_shuffles_chains_once_per_weighted_kpi(spark, example):
    programme = dashboard.Programme.load(spark, example)
    weighted_kpis = [dashboard.WEIGHTED_COVERAGE, dashboard.WEIGHTED_ASSORTMENT]
    kpi_df = dashboard.build_kpi_table(
        programme, dashboard.kpi_facts(programme), kpis=weighted_kpis
    )
    shuffles = plans.find_shuffles_with_column("chain_id", kpi_df)
    assert len(shuffles) == 2 and all(
        "REPARTITION_BY_NUM" in shuffle for shuffle in shuffles
    )


def test_product_facts_are_not_preaggregated_by_store_and_product(
    spark_at_scale, example
):
    facts_df = dashboard.Programme.load(spark_at_scale, example).facts("ean_regular")
    assert "sum(" not in plans.get_plan_text(facts_df)
