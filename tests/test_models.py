"""Each model outperforms its baseline on held-out data, without data leakage."""

from collections import Counter
from statistics import fmean

import numpy as np
import pytest

from shelftally import jobs
from shelftally.functions import cells
from tests.support.background import ahead_of_time, get_selected_cases
from tests.support.compare import assert_same_rows, run_reference_sql
from tests.support.plain_cells import as_int
from tests.support.tables import read_rows, write_tables

MODEL_INPUTS = ("sellout_lines", "product_catalog", "store_registry", "bu_thresholds")


def period_of(row):
    return row["ano"] * 12 + row["mes_num"] - 1


@pytest.fixture(scope="module")
def lines(sample):
    return run_reference_sql("programme_lines", sample).to_pylist()


@pytest.fixture(scope="module")
def latest(lines):
    return max(map(period_of, lines))


@pytest.fixture
def altered(sample, tmp_path):
    """Return a factory that copies the sample, overriding values in one table's matching rows."""

    def write_with_overrides(table_name, predicate, **overrides):
        rows = {name: read_rows(sample, name) for name in MODEL_INPUTS}
        rows[table_name] = [
            row | overrides if predicate(row) else row for row in rows[table_name]
        ]
        return write_tables(tmp_path / "altered", rows)

    return write_with_overrides


def make_start_period_filter(start_period):
    return (
        lambda line: as_int(line["ano"]) * 12 + as_int(line["mes_num"]) - 1
        >= start_period
    )


def assert_reported_metrics(spark, report_path, model_score, baseline_score):
    report = spark.read.parquet(str(report_path)).first()
    assert (report.model, report.baseline) == pytest.approx(
        (model_score, baseline_score)
    )


def test_store_class_model_beats_baseline_without_leakage(
    spark, sample, altered, tmp_path
):
    stores = run_reference_sql("first_stores", sample).to_pylist()
    classes = {store["cnpj"]: store["classificacao_pdv"] for store in stores}
    expected = []
    for cnpj in set(
        run_reference_sql("typed_sales", sample)["cnpj"].drop_null().to_pylist()
    ):
        if len(cnpj) == 14 and cnpj.isdigit():
            label = classes.get(cnpj) if classes.get(cnpj) in set("ABCDE") else None
            split = "test" if cnpj[-1] in "05" else "train"
            expected.append((cnpj, split if label else "unlabelled", label))
    result_df = jobs.infer_store_class(spark, sample, str(tmp_path))
    assert_same_rows(result_df.drop("predicted_class"), expected)

    train_counts = Counter(label for _, split, label in expected if split == "train")
    test_rows = result_df.filter("split_name = 'test'").collect()
    assert {row.predicted_class for row in result_df.collect()} <= set(train_counts)
    accuracy = fmean(row.known_class == row.predicted_class for row in test_rows)
    baseline = fmean(
        row.known_class == max(sorted(train_counts), key=train_counts.get)
        for row in test_rows
    )
    assert accuracy > baseline
    assert_reported_metrics(
        spark, tmp_path / "store_class_model_report", accuracy, baseline
    )

    def is_held_out(store):
        return (store["cnpj"] or "").endswith(("0", "5"))

    relabelled_source = altered("store_registry", is_held_out, classificacao_pdv="A")
    rerun_df = jobs.infer_store_class(spark, relabelled_source).select(
        "cnpj", "predicted_class"
    )
    assert_same_rows(rerun_df, result_df.select("cnpj", "predicted_class"))


@pytest.fixture(scope="module")
def outcome(request, spark, spark_at_scale, messy, example, empty):
    setups = {
        "messy": (spark_at_scale, messy),
        "tiny": (spark, example),
        "empty": (spark, empty),
    }

    def run_job(job, tables):
        return job(*setups[tables]).drop("known_class").collect()

    with ahead_of_time(
        run_job, get_selected_cases(request, "job", "tables")
    ) as get_result:
        yield get_result


@pytest.mark.parametrize("job", jobs.JOBS_BY_AREA["Models"])
@pytest.mark.parametrize("tables", ["messy", "tiny", "empty"])
def test_small_or_dirty_input_produces_no_nulls_or_nans(outcome, job, tables):
    values = [value for row in outcome(job, tables) for value in row]
    assert None not in values
    assert np.isfinite([value for value in values if isinstance(value, float)]).all()
    assert not values or tables != "empty"
