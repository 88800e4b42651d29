"""License detection using the Dice coefficient of word bigrams.

A license may span a whole file, a few paragraphs or a single sentence, so every run of consecutive
lines and sentences is compared with the templates. Three filters prune nearly all comparisons
without missing any matches. With ``r = threshold / (2 - threshold)``, a passage can match a
template of ``t`` bigrams only if

* it has between ``t * r`` and ``t / r`` bigrams,
* at least a fraction ``r`` of them occur in the templates, and
* it shares ``t * r`` bigrams with the template, and therefore one of any ``t - t * r + 1``. The
  longest are chosen as these *markers* because they are rare in ordinary text.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_sort,
    array_union,
    arrays_zip,
    broadcast,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    explode,
    expr,
    flatten,
    floor,
    get,
    inline,
    least,
    length,
    lit,
    log2,
    lower,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shelftally.llm.common.documents import select_keyed_texts, join_findings
from shelftally.llm.common.workspace import materialize
from shelftally.llm.licenses.templates import get_standard_templates

# The templates are broadcast, so their total length is limited.
MAX_TEMPLATE_CHARACTERS = 8_000_000
# Spellings that license texts use interchangeably.
_SPELLING_REPLACEMENTS = {"licenc": "licens", "https:": "http:"}
# A segment ends at the first line or sentence boundary after a word.
_SEGMENT_PATTERN = r"(?s)[^\p{L}\p{N}]*+.*?(?:\n|[.!?]\s|\z)"
_RUN_TYPE = "struct<first int, last int, passage string, own array<string>>"
_EPSILON = 1e-9


def find_license_passages(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Return one row per distinct ``passage`` of each text whose ``dice`` score meets the threshold.

    ``license`` comes from the best-matching template, with ties broken by name. ``templates`` are
    (license, text) pairs and default to the standard set. Matching ignores case, punctuation and
    whitespace. Also returns ``doc_id``, ``text_hash`` and the ``shared`` bigram count.

    Overlapping passages are treated as the same notice if they match the same template, or match
    different licenses with similar shared bigram counts. Only the best match is returned.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    template_pairs = get_standard_templates() if templates is None else templates
    template_df = _build_template_table(docs.sparkSession, template_pairs, threshold)
    markers, vocabulary, max_bigrams = template_df.agg(
        *(
            array_distinct(flatten(collect_list(name)))
            for name in ("markers", "bigrams")
        ),
        coalesce(F.max("most"), lit(0)),
    ).first()

    def has_marker(bigrams: Column) -> Column:
        return exists(bigrams, lambda bigram: bigram.isin(markers))

    def get_max_match_size(bigrams: Column) -> Column:
        """Return an upper bound on the size of a match containing only these bigrams."""
        in_vocabulary = array_distinct(
            F.filter(bigrams, lambda bigram: bigram.isin(vocabulary))
        )
        return least(
            F.size(in_vocabulary) * (2 - threshold) / threshold + _EPSILON,
            lit(max_bigrams),
        )

    def is_candidate(bigrams: Column) -> Column:
        return has_marker(bigrams) & (F.size(bigrams) <= get_max_match_size(bigrams))

    def build_runs(segments: Column) -> Column:
        max_size = get_max_match_size(flatten(segments["joined"]))
        return _let(
            max_size,
            lambda max_size: _build_candidate_runs(
                segments, max_size, has_marker, is_candidate
            ),
        )

    passages = (
        select_keyed_texts(docs)
        .filter(has_marker(_extract_bigrams(col("text"))))
        .select(
            "doc_id",
            "text_hash",
            inline(_let(_split_segments(col("text")), build_runs)),
        )
        .withColumn("band", _size_bucket(F.size("own")))
    )
    size_buckets = explode(
        sequence(_size_bucket(col("fewest")), _size_bucket(col("most")))
    )
    candidates = passages.join(
        broadcast(template_df.withColumn("band", size_buckets)), "band"
    )
    best_template = F.min(
        struct((-col("dice")).alias("rank"), "license", "dice", "shared", "template")
    )
    matches = (
        candidates.filter("size(own) BETWEEN fewest AND most")
        .withColumn("shared", F.size(array_intersect("own", "bigrams")))
        .withColumn("dice", expr("2 * shared / (size(own) + size(bigrams))"))
        .filter(col("dice") >= threshold)
        .groupBy("doc_id", "text_hash", "first", "last", "passage")
        .agg(best_template.alias("best"))
        .select("doc_id", "text_hash", "first", "last", "passage", "best.*")
    )
    best_matches = _select_best_matches(matches)
    return best_matches.select(
        "doc_id", "text_hash", "passage", "license", "dice", "shared"
    ).distinct()


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id``, primary ``license`` and its ``dice`` score, and all ``licenses``.

    The primary license is the one whose passage shares the most bigrams with its template, with
    ties broken by higher Dice score and then by name. Unmatched rows, including null or empty
    texts, get nulls and an empty list. See :func:`find_license_passages` for the matching rules.
    """
    sort_keys = [(-col(name)).alias(f"by_{name}") for name in ("shared", "dice")]
    doc_matches = find_license_passages(docs, templates, threshold).groupBy(
        "doc_id", "text_hash"
    )
    doc_matches = doc_matches.agg(
        F.min(struct(*sort_keys, "license", "dice")).alias("main"),
        sort_array(collect_set("license")).alias("licenses"),
    )
    joined = join_findings(
        select_keyed_texts(docs).select("doc_id", "text_hash"), materialize(doc_matches)
    )
    licenses = coalesce("licenses", array()).alias("licenses")
    return joined.select("doc_id", "main.license", "main.dice", licenses)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, bound as a lambda variable so it is evaluated only once."""
    return transform(array(value), func)[0]


def _tokenize(text: Column) -> Column:
    normalized = lower(text)
    for variant, canonical in _SPELLING_REPLACEMENTS.items():
        normalized = replace(normalized, lit(variant), lit(canonical))
    return array_remove(split(normalized, r"[^\p{L}\p{N}]+"), "")


def _pair_adjacent_words(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return transform(
        next_words, lambda word, index: concat(get(words, index), lit(" "), word)
    )


def _extract_bigrams(text: Column) -> Column:
    """Return the word bigrams of the normalized text, in order."""
    return _let(_tokenize(text), _pair_adjacent_words)


def _split_segments(text: Column) -> Column:
    """Split text into line and sentence segments, each with its ``text`` and ``inner`` bigrams.

    ``joined`` also includes the bigram that spans the boundary with the previous segment.
    """
    segment_texts = regexp_extract_all(text, lit(_SEGMENT_PATTERN), 0)
    tokenized = transform(
        segment_texts, lambda x: struct(x.alias("text"), _tokenize(x).alias("words"))
    )

    def add_bigrams(segments: Column) -> Column:
        def build_segment(segment: Column, index: Column) -> Column:
            prev_word = coalesce(
                F.slice(get(segments, index - 1)["words"], -1, 1), array()
            )
            return struct(
                segment["text"].alias("text"),
                _pair_adjacent_words(segment["words"]).alias("inner"),
                _let(concat(prev_word, segment["words"]), _pair_adjacent_words).alias(
                    "joined"
                ),
            )

        return transform(segments, build_segment)

    return _let(
        F.filter(tokenized, lambda segment: F.size(segment["words"]) > 0), add_bigrams
    )


def _build_candidate_runs(
    segments: Column,
    max_size: Column,
    has_marker: Callable[[Column], Column],
    is_candidate: Callable[[Column], Column],
) -> Column:
    """Build candidate runs of segments ``first`` to ``last``, with ``passage`` text and ``own`` bigrams.

    A run is extended until it exceeds ``max_size`` bigrams or its first segment contributes no
    unique bigrams, after which it would only duplicate the runs starting at the next segment.
    """

    def get_distinct_bigrams(first: Column, count: Column) -> Column:
        tail_bigrams = flatten(F.slice(segments, first + 2, count - 1)["joined"])
        return array_union(get(segments, first)["inner"], tail_bigrams)

    def build_runs_from(segment: Column, first: Column) -> Column:
        remaining = F.size(segments) - first

        def try_upper_bound(count: Column) -> Column:
            def should_stop(size: Column) -> Column:
                return (size > max_size) | (
                    size == F.size(get_distinct_bigrams(first + 1, count - 1))
                )

            reached_bound = _let(
                F.size(get_distinct_bigrams(first, count)), should_stop
            )
            return when(count >= remaining, remaining).when(reached_bound, count)

        def extend_run(state: Column, last: Column) -> Column:
            def update_state(bigrams: Column) -> Column:
                text = array_join(
                    F.slice(segments, first + 1, last - first + 1)["text"], ""
                )
                run = struct(first, last, btrim(text, lit(" \t\r\n")), bigrams).cast(
                    _RUN_TYPE
                )
                should_emit = (F.size(bigrams) > F.size(state["own"])) & is_candidate(
                    bigrams
                )
                runs = when(should_emit, concat(state["runs"], array(run)))
                return struct(
                    bigrams.alias("own"), runs.otherwise(state["runs"]).alias("runs")
                )

            segment_bigrams = when(last == first, segment["inner"]).otherwise(
                get(segments, last)["joined"]
            )
            return _let(array_union(state["own"], segment_bigrams), update_state)

        def collect_runs(count: Column) -> Column:
            last_indices = when(
                has_marker(get_distinct_bigrams(first, count)),
                sequence(first, first + count - 1),
            )
            initial_state = struct(array(), array())
            initial_state = initial_state.cast(
                f"struct<own array<string>, runs array<{_RUN_TYPE}>>"
            )
            return aggregate(
                last_indices.otherwise(array()), initial_state, extend_run
            )["runs"]

        trial_counts = lit([2**power for power in range(1, 31)])
        null_count = lit(None).cast("int")
        max_segments = aggregate(
            trial_counts, null_count, lambda acc, n: coalesce(acc, try_upper_bound(n))
        )
        return _let(max_segments, collect_runs)

    return flatten(transform(segments, build_runs_from))


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Greedily select each text's matches, best first, skipping any that conflict with a selected one."""

    def has_conflict(left: Column, right: Column) -> Column:
        overlaps = (left["first"] <= right["last"]) & (right["first"] <= left["last"])
        similar_size = (2 * left["shared"] > right["shared"]) & (
            2 * right["shared"] > left["shared"]
        )
        license_conflict = similar_size & (left["license"] != right["license"])
        return overlaps & ((left["template"] == right["template"]) | license_conflict)

    def append_if_no_conflict(selected: Column, match: Column) -> Column:
        is_suppressed = exists(
            selected, lambda better_match: has_conflict(better_match, match)
        )
        return when(is_suppressed, selected).otherwise(concat(selected, array(match)))

    sort_keys = [
        "rank",
        expr("-shared AS by_shared"),
        expr("last - first AS by_length"),
    ]
    match = struct(
        *sort_keys, "license", "first", "last", "template", "passage", "dice", "shared"
    )
    ranked = sort_array(collect_list(match)).alias("ranked")
    selected = aggregate("ranked", F.slice("ranked", 1, 0), append_if_no_conflict)
    doc_matches = matches.groupBy("doc_id", "text_hash").agg(ranked)
    return doc_matches.select("doc_id", "text_hash", inline(selected))


def _size_bucket(size: Column) -> Column:
    """Return the log-scale join key that pairs passages with templates of similar size."""
    return floor(2 * log2(size))


def _build_template_table(
    spark: SparkSession, templates: Sequence[tuple[str, str]], threshold: float
) -> DataFrame:
    """Build a DataFrame of each template's ``bigrams``, ``markers`` and match size bounds."""
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(f"The templates exceed {MAX_TEMPLATE_CHARACTERS} characters")
    ratio = threshold / (2 - threshold)
    template_arrays = [
        lit([pair[index] for pair in templates]).cast("array<string>")
        for index in (0, 1)
    ]
    longest_first = array_sort("bigrams", lambda a, b: length(b) - length(a))
    return (
        spark.range(1, numPartitions=1)
        .select(inline(arrays_zip(*template_arrays)))
        .toDF("license", "wording")
        .select(
            "license", array_distinct(_extract_bigrams(col("wording"))).alias("bigrams")
        )
        .filter("size(bigrams) > 0")
        .withColumn("template", xxhash64("bigrams"))
        .withColumn("fewest", ceil(F.size("bigrams") * ratio - _EPSILON).cast("int"))
        .withColumn("most", floor(F.size("bigrams") / ratio + _EPSILON))
        .withColumn(
            "markers", F.slice(longest_first, 1, expr("size(bigrams) - fewest + 1"))
        )
    )
