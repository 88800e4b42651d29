"""Quality filtering: fixed base rules, followed by robust multivariate outlier detection."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    posexplode,
    sqrt,
    to_json,
    when,
)

from shelftally.llm.common.documents import (
    broadcast_if_small,
    select_keyed_texts,
    drop_rejected,
)
from shelftally.llm.common.workspace import Workspace, materialize
from shelftally.llm.quality.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_distance,
)
from shelftally.llm.quality.statistics import STATISTICS, compute_text_statistics

# Feature expressions, each mapped to the minimum scale assumed for prose. Log and square-root
# transforms stabilize the variance of ratios. Length is excluded because long text is not low
# quality. One repeated header can dominate a short text, so repetition ratios are smoothed as if
# each text had ten extra non-repeated lines of ten words.
FEATURES = {
    "ln(greatest(word_chars, 1) / n_words)": 0.06,
    "sqrt(n_symbols / greatest(word_chars, 1))": 0.03,
    "sqrt(n_digits / greatest(word_chars, 1))": 0.08,
    "sqrt(n_capitals / greatest(word_chars, 1))": 0.05,
    "sqrt(n_dup_lines / (n_lines + 10))": 0.12,
    "sqrt(n_repeat_words / (n_words + 100))": 0.12,
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`evaluate_quality`.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated windows. Each remaining document is compared with
    its peer group: the documents with the same values in the ``peers`` columns. If a group has
    fewer than ``min_peers`` rows, grouping columns are dropped from right to left. ``support`` is
    the most concentrated fraction of the group, used to fit the estimate. ``false_alarms`` is the
    false positive rate of the outlier threshold under a normal distribution.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    peers: Sequence[str] = ("lang", "source")
    min_peers: int = 60
    support: float = 0.75
    false_alarms: float = 1e-4


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Apply the base rules and outlier detection to each row.

    Returns ``doc_id``, the text statistics, ``base_failed``, ``kept``, ``distance`` and
    ``text_hash``. ``distance`` is the Mahalanobis distance from the minimum covariance determinant
    estimate of the row's peer group. It is null if the row fails the base rules, as null and empty
    texts do, or if fewer than ``min_peers`` rows in the corpus pass them. In both cases only the
    base rules apply.

    Null is treated as a separate language or source. Each row is counted and evaluated separately.
    """
    base_failed = (col("n_words") < max(rules.min_words, 1)) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    feature_vector = array(
        *[expr(feature) / min_scale for feature, min_scale in FEATURES.items()]
    )
    threshold = chi_square_quantile(1 - rules.false_alarms, len(FEATURES))
    text_stats = compute_text_statistics(
        select_keyed_texts(docs, _build_scopes(rules.peers).alias("scopes"))
    )
    with Workspace() as workspace:
        doc_features = workspace.store(
            text_stats.withColumn("base_failed", base_failed)
        )
        doc_features = doc_features.withColumn(
            "point", when(~col("base_failed"), feature_vector)
        )
        scope_members = doc_features.filter("NOT base_failed").select(
            "scopes", "point", posexplode("scopes").alias("depth", "scope")
        )
        scope_mapping = workspace.store(
            _select_narrowest_scopes(scope_members, rules.min_peers)
        )
        selected_scopes = broadcast_if_small(scope_mapping.select("scope"))
        points = workspace.store(
            scope_members.join(selected_scopes, "scope", "left_semi").select(
                "scope", "point"
            )
        )
        estimates = fit_robust_covariance(points, len(FEATURES), rules.support)
        estimates = broadcast_if_small(
            workspace.store(scope_mapping.join(estimates, "scope"))
        )
        distance_sq = squared_distance(len(FEATURES))
        is_accepted = ~col("base_failed") & coalesce(
            distance_sq <= threshold, lit(True)
        )
        result_columns = [
            "base_failed",
            is_accepted.alias("kept"),
            sqrt(distance_sq).alias("distance"),
        ]
        joined = doc_features.join(estimates, "scopes", "left")
        return materialize(
            joined.select("doc_id", *STATISTICS, *result_columns, "text_hash")
        )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their columns.

    Rows with the same id and text are all dropped if any of them is rejected.
    """
    return drop_rejected(docs, evaluate_quality(docs, rules).filter("NOT kept"))


def _build_scopes(peer_columns: Sequence[str]) -> Column:
    """Build the array of a row's group keys, from the whole corpus to the narrowest group."""
    values = array(*[col(name).cast("string") for name in peer_columns])
    return array(
        *[to_json(F.slice(values, 1, depth)) for depth in range(len(peer_columns) + 1)]
    )


def _select_narrowest_scopes(scope_members: DataFrame, min_peers: int) -> DataFrame:
    """Map each ``scopes`` array to its narrowest scope with at least ``min_peers`` rows, if any."""
    group_counts = scope_members.groupBy("scopes", "depth", "scope").count()
    scope_sizes = group_counts.groupBy("scope").agg(F.sum("count").alias("size"))
    eligible_scopes = group_counts.join(
        scope_sizes.filter(col("size") >= min_peers), "scope", "left_semi"
    )
    return eligible_scopes.groupBy("scopes").agg(
        max_by("scope", "depth").alias("scope")
    )
