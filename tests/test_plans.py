"""Test query plan and session properties that results on small datasets would not reveal."""

import re
import shutil
from unittest.mock import PropertyMock, patch

import pytest
from pyspark import SparkContext

from shelftally import jobs
from shelftally.operators.joins import Dimension
from shelftally.operators.ranking import get_top_n_per_group
from shelftally.plans.kpis.dashboard import (
    WEIGHTED_COVERAGE,
    kpi_facts,
    build_kpi_table,
)
from shelftally.plans.kpis.programme import Programme
from shelftally.plans.reconciliation.detail import load_detail_inputs, reconcile
from shelftally.session import (
    run_in_parallel,
    resolve_output_folder,
    get_shared_folder,
    stage,
)
from shelftally.sources.schemas import CATALOG, REGISTRY, SALES


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_sales_scan_columns(plan):
    """Return the set of columns read by each scan of the sales table."""
    scans = re.findall(
        r"Output \[\d+\]: \[(.*)\]\nBatched.*\nLocation.*sellout_lines", plan
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in scans]


def test_reconcile_with_small_lookups_does_not_shuffle_sales(spark, sample, plan_of):
    plan = plan_of(reconcile(load_detail_inputs(spark, sample)))
    assert not re.search("FullOuter|NestedLoop", plan)
    assert not re.search(r"\) Exchange\nInput.*line_id", plan)


@pytest.mark.parametrize(
    ("spec", "key"), [(REGISTRY, "cnpj"), (CATALOG, "ean_regular")]
)
def test_unmatched_scans_only_sales_join_key(spark, sample, plan_of, spec, key):
    tables = load_detail_inputs(spark, sample)
    assert get_sales_scan_columns(
        plan_of(Dimension(tables[spec], [key]).unmatched(tables[SALES]))
    ) == [{key}]


def test_joins_with_large_lookups_are_salted(spark_at_scale, messy, plan_of):
    plan = plan_of(jobs.programme_sales(spark_at_scale, messy))
    shuffles = re.findall(r"\) Exchange\nInput.*line_id.*\nArguments: (.*)", plan)
    assert shuffles and all("_salt" in keys for keys in shuffles)
    broadcasts = re.findall(r"\) BroadcastExchange\nInput (.*)", plan)
    assert all("_key_hash" in columns for columns in broadcasts)


def test_consolidate_store_bu_uses_single_pruned_scan(spark, sample, plan_of):
    required_columns = {
        "ano",
        "mes_num",
        "cnpj",
        "ean_regular",
        "vlr_venda",
        "vlr_faturamento",
    }
    assert get_sales_scan_columns(
        plan_of(jobs.consolidate_store_bu(spark, sample))
    ) == [required_columns]


@pytest.mark.parametrize(
    "job",
    [jobs.kpis_by_store_class, jobs.suggest_store_matches, jobs.focus_assortment_gaps],
)
def test_grids_and_lookups_avoid_cross_joins_and_python_udfs(
    spark, example, plan_of, job
):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython", plan_of(job(spark, example))
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, plan_of):
    df = spark.range(1_000).selectExpr("id", "id % 3 AS kind")
    assert "row_number(), 50, Partial" in plan_of(
        get_top_n_per_group(df, ["id"], "n", ["kind"], 50)
    )


def test_intermediate_tables_are_staged_in_configured_folder(spark, tmp_path):
    session = spark.newSession()
    with patch.object(session.conf, "get", return_value=str(tmp_path)):
        assert resolve_output_folder(session, None).startswith(str(tmp_path))
        assert stage(session.range(3)).count() == 3
    assert list(tmp_path.glob("shelftally/stage-*/*.parquet"))


def test_cluster_does_not_fall_back_to_local_folder(spark):
    with (
        patch.object(spark.conf, "get", return_value=None),
        patch.object(SparkContext, "getCheckpointDir", return_value=None),
        patch.object(
            SparkContext, "master", PropertyMock(return_value="yarn"), create=True
        ),
        pytest.raises(RuntimeError, match="spark.checkpoint.dir"),
    ):
        get_shared_folder(spark)


def test_run_in_parallel_propagates_exceptions(spark):
    assert run_in_parallel(spark, lambda: 1, lambda: 2) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda: 1, lambda: 1 / 0)


def test_latest_period_does_not_scan_older_typed_sales_partitions(
    spark, sample, tmp_path
):
    for spec in (CATALOG, REGISTRY):
        shutil.copy(f"{sample}/{spec.name}.parquet", tmp_path)
    jobs.typed_sales(spark, sample, str(tmp_path))
    sales_path = tmp_path / "typed_sales"
    # Simulate a mistyped year on an ineligible line and an unreadable partition for an old month.
    ineligible_df = (
        spark.read.parquet(str(sales_path))
        .filter("cnpj IS NULL")
        .drop("period")
        .limit(1)
    )
    ineligible_df.write.parquet(f"{sales_path}/period=119000")
    (sales_path / "period=23000").mkdir()
    programme = Programme.load(spark, str(tmp_path))
    (sales_path / "period=23000" / "part-0.parquet").write_text("not a Parquet file")
    assert programme.latest_period() == Programme.load(spark, sample).latest_period()


def test_kpi_scan_prunes_partitions_by_grain(spark, example, plan_of):
    programme = Programme.load(spark, example)
    coverage_df = build_kpi_table(
        programme, kpi_facts(programme), kpis=[WEIGHTED_COVERAGE]
    )
    assert re.search(r"PartitionFilters: .*grain#\w+ = weighted", plan_of(coverage_df))


def test_facts_schema_is_independent_of_registry_size(spark, spark_at_scale, example):
    small_df, large_df = (
        Programme.load(session, example).facts("ppa")
        for session in (spark, spark_at_scale)
    )
    assert small_df.dtypes == large_df.dtypes
