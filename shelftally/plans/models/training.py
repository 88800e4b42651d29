"""Shared helpers for reproducible training sets and model evaluation reports."""

import logging
import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, lit

from shelftally.session import materialize
from shelftally.sinks.tables import publish_table

log = logging.getLogger(__name__)

SEED = 7
HOLDOUT_MONTHS = 3
EXAMPLES_PER_TASK = 200_000
MIN_TASKS = 4


def feature_vector(*features: Column) -> Column:
    """Assemble numeric or boolean columns into a Spark ML feature vector."""
    return array_to_vector(array(*[feature.cast("double") for feature in features]))


def repartition_deterministically(
    examples: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition and sort about ``row_count`` examples by their unique ``keys``, then materialize.

    Seeded algorithms sample per partition, so reruns only produce the same model if partitioning
    and row order are independent of the input files and session settings.
    """
    num_partitions = max(MIN_TASKS, math.ceil(row_count / EXAMPLES_PER_TASK))
    return materialize(
        examples.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    )


def report_quality(
    predictions: DataFrame,
    folder: str,
    name: str,
    metric: str,
    model: Column,
    baseline: Column,
) -> None:
    """Compute model and baseline scores on holdout ``predictions``, then publish and log them."""
    scores = predictions.agg(
        lit(metric).alias("metric"),
        count("*").alias("cases"),
        model.cast("double").alias("model"),
        baseline.cast("double").alias("baseline"),
    )
    log.info("%s: %s", name, publish_table(scores, folder, name).first().asDict())
