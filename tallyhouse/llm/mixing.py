"""Mix sources to target weights by Pareto order sampling (Rosén, 1997).

If a source's target is 2.4 times its size, every document is included twice and the remaining 0.4
is sampled. Each document has an inclusion probability and a uniform random number, and is ranked
by the odds of the number divided by the odds of the probability. Documents are sampled in rank
order up to the word count set by the target.

Documents are never sorted. Each source's cutoff rank is found by radix selection over histograms,
so a source of any size is distributed across all tasks. Everything runs in the JVM.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhouse.llm.tables import wrap_rows_in_struct, stored
from tallyhouse.llm.words import NON_SPACE_WORD_PATTERN
from tallyhouse.operators.frames import project, aggregate_by
from tallyhouse.operators.joins import null_safe_join

_DIGIT_BITS = 10
_RANK_BITS = 4 * _DIGIT_BITS


def plan_mixture(
    documents: DataFrame,
    weight: Column,
    preference: Column | None = None,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mixture.

    Sizes are word counts, split on ASCII whitespace. The mixture is ``share`` times the corpus size
    and is allocated by ``weight``, an expression over ``source`` and its zero-based ``position``
    in code point order. Each target is capped at ``max_copies`` times the source's size, and the
    excess is redistributed by weight. Within a source, inclusion probabilities are proportional
    to ``preference``, a positive expression over a document's ``size`` and its full ``row``, and
    are uniform by default.

    Returns each ``row`` as a struct, with ``size``, ``source_size``, the source's ``target``,
    ``inclusion``, ``copies`` and ``taken`` (words included). Each source is within half a document
    of its target. The result depends on the ``seed`` and the rows, but not on row order.

    A null source is treated as its own source and sorts last. Null and blank texts have size 0 and
    get no copies. Null or negative weights are treated as 0. Duplicate rows all count and are
    sampled together, like one longer document. Ids may be null, and empty input returns no rows.
    """
    rows = wrap_rows_in_struct(
        documents,
        source="source",
        size=regexp_count(coalesce("text", lit("")), lit(NON_SPACE_WORD_PATTERN)).cast(
            "long"
        ),
        random=(shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5)
        / 2**52,
    )
    # Cast to decimal so that sums do not depend on row order.
    preference = greatest(lit(1) if preference is None else preference, lit(1e-6))
    rows = rows.withColumn("preference", preference.cast("decimal(18, 6)"))

    doc_stats = stored(rows.drop("row"))
    sources = stored(
        _with_quotas(
            _with_targets(_aggregate_sources(doc_stats, weight), share, max_copies)
        )
    )
    cutoffs = _find_rank_cutoffs(
        _with_sampling_rank(doc_stats, sources).filter("size > 0"), sources
    )
    sources = stored(null_safe_join(sources, cutoffs, ["source"], "left"))

    copies = expr("IF(size > 0, certain + int(rank < cut), 0)")
    plan = _with_sampling_rank(rows, sources).withColumns(
        {"copies": copies, "taken": copies * col("size")}
    )
    return plan.select(
        "row", "size", "source_size", "target", "inclusion", "copies", "taken"
    )


def apply_mixture_plan(plan: DataFrame) -> DataFrame:
    """Return the original rows of a :func:`plan_mixture` result, each repeated ``copies`` times."""
    repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
    return plan.select("row", repeats).select("row.*")


def _aggregate_sources(doc_stats: DataFrame, weight: Column) -> DataFrame:
    """Compute each source's totals and weight, deriving positions from sorted range partitions."""
    totals = aggregate_by(
        doc_stats,
        ["source"],
        source_size=F.sum("size"),
        mass=F.sum(col("preference") * col("size")).cast("double"),
    )
    numbered = totals.orderBy(asc_nulls_last("source")).withColumns(
        {"range": spark_partition_id(), "number": monotonically_increasing_id()}
    )
    numbered = stored(numbered)
    partition_stats = aggregate_by(
        numbered, ["range"], sources=count("*"), first=F.min("number")
    )
    partition_offset = F.sum("sources").over(Window.orderBy("range")) - col("sources")
    with_offsets = numbered.join(
        project(partition_stats, "range", shift=partition_offset - col("first")),
        "range",
    )
    with_positions = with_offsets.withColumn("position", col("number") + col("shift"))
    weight = greatest(weight.cast("double"), lit(0.0))
    return stored(
        project(with_positions, "source", "source_size", "mass", weight=weight)
    )


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add ``target`` word counts by weight, iteratively redistributing capped sources' excess."""
    cap = col("source_size") * float(max_copies)
    weight = col("weight")
    allocation, prev_n_capped = lit(0.0), -1
    while True:
        is_capped = allocation > cap
        n_capped, remaining_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * share - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(allocation, cap))
        allocation = weight * remaining_words / uncapped_weight
        prev_n_capped = n_capped


def _with_quotas(sources: DataFrame) -> DataFrame:
    """Add ``certain`` (guaranteed copies per document) and ``sampled`` (extra words to sample)."""
    guaranteed_copies = expr("nvl(floor(try_divide(target, source_size)), 0)")
    words_to_sample = greatest(
        col("target") - guaranteed_copies * col("source_size"), lit(0.0)
    )
    return sources.withColumns(
        {"certain": guaranteed_copies, "sampled": words_to_sample}
    )


def _with_sampling_rank(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the source's columns, ``inclusion`` and a ``rank`` that increases with the odds ratio."""
    inclusion = expr(
        "least(nvl(try_divide(sampled * double(preference), mass), 0D), 1D)"
    )
    odds_numerator = col("random") * (1 - inclusion)
    odds_denominator = (1 - col("random")) * inclusion
    rank = floor(
        odds_numerator / (odds_numerator + odds_denominator) * (2**_RANK_BITS - 1)
    )
    joined = null_safe_join(rows, sources, ["source"])
    return joined.withColumns({"inclusion": inclusion, "rank": rank})


def _find_rank_cutoffs(ranked: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the exclusive rank cutoff that brings each source closest to its sampling quota."""
    ranks = stored(ranked.select("source", "size", "rank"))
    digit_window = Window.partitionBy("source").orderBy("digits")
    search_state = project(sources, "source", found=lit(0), missing="sampled")
    for shift in range(_RANK_BITS - _DIGIT_BITS, -1, -_DIGIT_BITS):
        candidates = null_safe_join(ranks, search_state, ["source"]).filter(
            shiftright("rank", shift + _DIGIT_BITS) == col("found")
        )
        histogram = aggregate_by(
            candidates.withColumn("digits", shiftright("rank", shift)),
            ["source", "digits", "missing"],
            words=F.sum("size"),
        )
        remaining_words = col("missing") - (
            F.sum("words").over(digit_window) - col("words")
        )
        buckets = project(
            histogram, "source", "words", found="digits", missing=remaining_words
        )
        search_state = stored(buckets.filter("missing > 0 AND missing <= words"))
    cutoff = expr("nvl(found + int(words < 2 * missing), 0)")
    return project(
        null_safe_join(sources, search_state, ["source"], "left"), "source", cut=cutoff
    )
