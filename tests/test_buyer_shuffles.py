from unittest.mock import patch

from shelftally import jobs
from tests.support import plans


def test_typo_lookup_partition_count_scales_with_candidate_count(spark_at_scale, messy):
    with patch(
        "shelftally.plans.quality.keys.tasks_for", return_value=37
    ) as mock_tasks_for:
        suggestions_df = jobs.suggest_store_matches(spark_at_scale, messy)
    assert mock_tasks_for.call_args.args[1] > 139
    assert 37 in map(
        plans.tasks_of, plans.find_shuffles_with_column("slip", suggestions_df)
    )


def test_registered_buyer_lines_are_only_shuffled_on_salted_keys(spark_at_scale, messy):
    with patch("shelftally.plans.quality.mismatches.number_rows") as mock_number_rows:
        jobs.unregistered_buyers(spark_at_scale, messy)
    buyers_df = mock_number_rows.call_args.args[0]
    assert "LeftAnti" not in plans.get_plan_text(buyers_df)
    assert all(
        "_salt" in shuffle
        for shuffle in plans.find_shuffles_with_column("line_id", buyers_df)
    )
