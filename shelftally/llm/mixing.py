"""Weighted sampling of sources, without sorting or shuffling the documents.

Each document gets a deterministic pseudo-random sample key (the ``ticket`` column). To sample a
source at 2.4 times its size, every document is included twice, and those with a key below a
threshold are included a third time. The threshold is found from a histogram of sizes over the keys'
leading bits, refining only the bucket that contains the boundary. Sample keys do not depend on the
budget, so smaller samples are subsets of larger ones.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from shelftally.llm.common.documents import broadcast_if_small, total, text_or_empty
from shelftally.llm.common.workspace import Workspace, materialize
from shelftally.operators.joins import join_on
from shelftally.operators.ranking import number_rows

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SAMPLE_KEY_BITS = 60
_BUCKET_BITS = 12


def fixed_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a function that assigns ``weights`` by source (including null), defaulting to 0."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        rows = [(source, float(weight)) for source, weight in weights.items()]
        source_weights = sources.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        return join_on(sources, source_weights, ["source"], "left").fillna(
            0.0, ["weight"]
        )

    return assign_weights


def cyclic_weights(pattern: Sequence[float]) -> WeightFunction:
    """Return a function that assigns the weights in ``pattern`` to sources round-robin.

    Sources are ordered by code point, with nulls last.
    """

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked_sources = number_rows(sources, [col("source").asc_nulls_last()], "place")
        pattern_index = ((col("place") - 1) % len(pattern)).cast("int")
        weight = lit([float(weight) for weight in pattern])[pattern_index]
        return ranked_sources.withColumn("weight", weight).drop("place")

    return assign_weights


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of sampled ``copies`` and words (``taken``) per row and ``budget``.

    Also returns ``doc_id``, ``source``, the row's ``size`` in words, and its source's
    ``source_size`` and ``target``. A budget is a multiple of the corpus word count, allocated by
    weight. Each target is capped at ``max_epochs`` times the source size, and the excess is
    redistributed to the other sources by weight. A source's sampled size is within half a document
    of its target.

    Null is treated as a separate source. Null text has size 0, and a source with no words is not
    sampled. Duplicate rows share a sample key, so they are sampled together as one document.
    """
    sizes = materialize(_compute_document_sizes(docs, seed))
    copy_counts = _with_copy_counts(
        sizes, _build_sampling_plan(sizes, weight_fn, budgets, max_epochs)
    )
    metrics = ["size", "source_size", "target", "size * copies AS taken"]
    return copy_counts.selectExpr("doc_id", *metrics, "copies", "source", "budget")


def sample_documents(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row unchanged, repeated ``copies`` times as computed by :func:`mix_sources`."""
    with Workspace() as workspace:
        plan = _build_sampling_plan(
            workspace.store(_compute_document_sizes(docs, seed)),
            weight_fn,
            [budget],
            max_epochs,
        )
    keyed_docs = docs.select(struct("*").alias("row"), *_source_and_sample_key(seed))
    repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
    return _with_copy_counts(keyed_docs, plan).select("row", repeats).select("row.*")


def _source_and_sample_key(seed: int) -> list[Column]:
    doc_hash = xxhash64(
        lit(seed), col("doc_id").cast("bigint"), text_or_empty(col("text"))
    )
    sample_key = shiftrightunsigned(doc_hash, 64 - _SAMPLE_KEY_BITS)
    return [col("source").cast("string").alias("source"), sample_key.alias("ticket")]


def _compute_document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    size = regexp_count(text_or_empty(col("text")), lit(WORD_PATTERN)).cast("bigint")
    return docs.select("doc_id", size.alias("size"), *_source_and_sample_key(seed))


def _with_copy_counts(keyed_docs: DataFrame, plan: DataFrame) -> DataFrame:
    joined = join_on(keyed_docs, broadcast_if_small(plan), ["source"])
    return joined.withColumn("copies", expr("epochs + int(ticket < threshold)"))


def _build_sampling_plan(
    sizes: DataFrame,
    weight_fn: WeightFunction,
    budgets: Sequence[float],
    max_epochs: int,
) -> DataFrame:
    """Compute the full ``epochs`` and the ``threshold`` for an extra copy per source and budget."""
    if min(budgets) < 0 or max_epochs < 1:
        raise ValueError(
            "Budgets must not be negative, and max_epochs must be at least 1"
        )
    with Workspace() as workspace:
        sources = workspace.store(
            sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        sources = workspace.store(weight_fn(sources))
        corpus_size = total(sources, "source_size")
        allocations = [
            _allocate_budget(sources, budget * corpus_size, max_epochs).withColumn(
                "budget", lit(budget)
            )
            for budget in sorted(set(map(float, budgets)))
        ]
        target_expr = "bigint(round(target))"
        size_expr = "nullif(source_size, 0)"
        targets = reduce(DataFrame.unionByName, allocations).selectExpr(
            "*",
            f"zeroifnull({target_expr} DIV {size_expr}) AS epochs",
            f"{target_expr} % {size_expr} AS wanted",
        )
        thresholds = _compute_sampling_thresholds(
            sizes, targets.filter("wanted > 0"), workspace
        )
        plan = join_on(targets.drop("wanted"), thresholds, ["source", "budget"], "left")
        return materialize(plan.fillna(0, ["threshold"]))


def _allocate_budget(
    sources: DataFrame, word_budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget across sources by weighted water-filling.

    Increases the words per unit of weight until the uncapped sources cover the remaining budget.
    """
    cap = col("source_size") * max_epochs
    weight = greatest("weight", lit(0.0))
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap).otherwise(0)), F.sum(when(~is_capped, weight))
        ).first()
        if (
            not uncapped_weight
            or (word_budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            target = least(cap, weight * words_per_weight).alias("target")
            return sources.select("source", "source_size", target)
        words_per_weight = (word_budget - capped_words) / uncapped_weight


def _compute_sampling_thresholds(
    sizes: DataFrame, targets: DataFrame, workspace: Workspace
) -> DataFrame:
    """Find the key threshold that samples closest to ``wanted`` words per source and budget."""
    search_ranges = targets.selectExpr("source", "budget", "wanted", "0L AS prefix")
    # Each window partition holds only one histogram's buckets, regardless of source size.
    cumulative_words = F.sum("words").over(
        Window.partitionBy("source", "budget").orderBy("bucket")
    )
    candidates = sizes.filter("size > 0")
    for shift in range(_SAMPLE_KEY_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        bucket = shiftright("ticket", shift)
        histogram = candidates.groupBy("source", bucket.alias("bucket")).agg(
            F.sum("size").alias("words"),
            F.min("ticket").alias("lowest"),
            F.max("ticket").alias("highest"),
        )
        histogram = histogram.withColumn("prefix", shiftright("bucket", _BUCKET_BITS))
        boundaries = workspace.store(
            join_on(histogram, search_ranges, ["source", "prefix"])
            .withColumn("wanted", col("wanted") - cumulative_words + col("words"))
            .filter("wanted >= 0 AND wanted < words")
        )
        if boundaries.filter("lowest < highest").isEmpty():
            break
        search_ranges = boundaries.selectExpr(
            "source", "budget", "wanted", "bucket AS prefix"
        )
        active_prefixes = broadcast_if_small(search_ranges.select("source", "prefix"))
        candidates = sizes.filter("size > 0").withColumn("prefix", bucket)
        candidates = join_on(
            candidates, active_prefixes, ["source", "prefix"], "left_semi"
        )
    threshold_expr = "lowest + int(2 * wanted > words) AS threshold"
    return boundaries.selectExpr("source", "budget", threshold_expr)
