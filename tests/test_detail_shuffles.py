import pytest

from shelftally.plans.reconciliation.detail import (
    load_detail_inputs,
    build_numbered_detail,
)
from tests.support import plans
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("match_null_keys", [True, False])
def test_large_registry_does_not_add_second_shuffle(
    spark, spark_at_scale, messy, match_null_keys
):
    baseline_df, at_scale_df = (
        build_numbered_detail(
            load_detail_inputs(session, messy), match_null_keys=match_null_keys
        )
        for session in (spark, spark_at_scale)
    )
    assert len(plans.find_shuffles_with_column("ppa_com_venda_bu", at_scale_df)) == 1
    assert_same_rows(at_scale_df, baseline_df)
