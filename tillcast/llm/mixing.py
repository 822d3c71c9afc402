"""Mix sources to target weights with Pareto order sampling, using only DataFrame functions.

A source whose target is 1.4 times its size contributes one guaranteed copy of every document. The remaining 0.4 is
sampled without replacement to a fixed word count. Each document gets an inclusion probability ``p`` and a seeded
uniform random number ``u``, and documents are selected in order of ``(u / (1 - u)) / (p / (1 - p))``; see
Rosén (1997), "On sampling with probability proportional to size".
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.errors import InvalidInputError
from tillcast.llm.corpus import broadcast_if_small, deduplicate_by_id, null_to_empty
from tillcast.llm.scratch import Store, stored, workspace
from tillcast.operators.ordering import RANGE_COLUMN, add_row_positions
from tillcast.session import task_count

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_UNIFORM_STEPS = 2**52


@dataclass(frozen=True)
class Mixture:
    """Configuration for how much to sample from each source.

    ``weights`` is either a mapping from source to weight (0 for unlisted sources) or a sequence cycled over the
    sources in code-point order, nulls last. The total target is ``budget`` times the corpus word count. Each source
    is capped at ``max_copies`` times its size, and any shortfall is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    budget: float = 1.5
    max_copies: int = 2
    seed: int = 42

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0 or self.max_copies < 1:
            raise InvalidInputError(
                "A mixture needs weights and a budget of 0 or more, and at least one copy"
            )


def plan_mix(
    docs: DataFrame, mixture: Mixture = Mixture(), priority: Column | None = None
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns ``doc_id, size, source_size, target, taken, copies, source``, with sizes in words. Each source's selected
    word count is within half a document of its target. Inclusion probabilities are proportional to ``priority``,
    an expression over ``docs`` such as a quality score. It defaults to the logarithm of the size, so stubs are
    sampled less often than full documents. Documents without a positive priority are sampled last.

    The plan depends on the seed, not on partitioning; ties go to the smaller id. A null source is treated like any
    other. Null and empty texts have size 0 and get only the guaranteed copies. Rows are deduplicated by id, and
    rows with a null id are dropped.
    """
    return _build_plan(deduplicate_by_id(docs), mixture, priority)


def mix_sources(
    docs: DataFrame, mixture: Mixture = Mixture(), priority: Column | None = None
) -> DataFrame:
    """Apply :func:`plan_mix` and return one row per copy, with a 1-based ``copy_no`` (overwritten if present)."""
    docs = deduplicate_by_id(docs)
    plan = _build_plan(docs, mixture, priority).filter(F.col("copies") > 0)
    selected = docs.drop("copy_no").join(
        broadcast_if_small(plan.selectExpr("doc_id", "copies AS copy_no")), "doc_id"
    )
    return selected.withColumn(
        "copy_no", F.explode(F.sequence(F.lit(1), F.col("copy_no")))
    )


def _build_plan(
    docs: DataFrame, mixture: Mixture, priority: Column | None
) -> DataFrame:
    with workspace(docs.sparkSession, "mixing") as store:
        doc_sizes = store(_compute_doc_sizes(docs, priority))
        source_targets = store(_compute_source_targets(doc_sizes, mixture, store))
        ranked_docs = store(
            _with_pareto_ranks(_join_by_source(doc_sizes, source_targets), mixture.seed)
        )
        copies = (F.col("whole_copies") + F.col("drawn").cast("int")).cast("int")
        plan = _draw_sample(ranked_docs, store).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (copies * F.col("size")).alias("taken"),
            copies.alias("copies"),
            "source",
        )
        return stored(plan, "mix-plan")


def _compute_doc_sizes(docs: DataFrame, priority: Column | None) -> DataFrame:
    size = (
        F.regexp_count(null_to_empty("text"), F.lit(_WORD_PATTERN))
        .cast("long")
        .alias("size")
    )
    if priority is None:
        return docs.select("doc_id", "source", size).withColumn(
            "priority", F.log1p("size")
        )
    clamped_priority = F.greatest(
        F.nanvl(priority.cast("double"), F.lit(0.0)), F.lit(0.0)
    )
    return docs.select("doc_id", "source", size, clamped_priority.alias("priority"))


def _compute_source_targets(
    doc_sizes: DataFrame, mixture: Mixture, store: Store
) -> DataFrame:
    """Allocate the budget across sources by water-filling.

    Source cardinality can be high (e.g. web domains), so no single task holds all sources.
    """
    source_size = F.col("source_size")
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.count("*").alias("n_docs"),
        F.sum((F.col("priority") * F.col("size")).cast("decimal(38,12)"))
        .cast("double")
        .alias("priority_mass"),
    )
    sources = store(
        _with_weights(totals, mixture.weights, store).withColumn(
            "cap", source_size * mixture.max_copies
        )
    )
    level = _solve_water_level(sources, mixture.budget)
    return (
        sources.withColumn(
            "target", F.least(F.col("cap").cast("double"), F.col("weight") * level)
        )
        .withColumn(
            "whole_copies",
            F.coalesce(F.floor(F.try_divide("target", source_size)), F.lit(0)),
        )
        .withColumn(
            "sample_words", F.col("target") - F.col("whole_copies") * source_size
        )
        .drop("weight", "cap")
    )


def _with_weights(
    sources: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    store: Store,
) -> DataFrame:
    """Add each source's ``weight``, looked up by name or by its position in a range-partitioned sort of the names."""
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    sort_cols = ("is_unnamed", "source")
    n_partitions = task_count(sources.sparkSession)
    partitioned = sources.withColumn(
        "is_unnamed", F.isnull("source")
    ).repartitionByRange(n_partitions, *sort_cols)
    indexed = add_row_positions(
        store(partitioned.withColumn(RANGE_COLUMN, F.spark_partition_id())),
        [],
        sort_cols,
    )
    weight = F.get(
        F.lit([float(weight) for weight in weights]),
        (F.col("pos") % len(weights)).cast("int"),
    )
    return indexed.select(*sources.columns, weight.alias("weight"))


def _solve_water_level(sources: DataFrame, budget: float) -> float:
    """Solve for the words per unit of weight that exhaust the budget, with each source limited to its ``cap``.

    Each iteration redistributes the remaining budget among uncapped sources until no more reach their cap. This is
    Newton's method on a concave function, so the iteration count is logarithmic. Each iteration collects only four
    values to the driver.
    """
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = F.col("cap") <= F.col("weight") * level
        n_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("cap")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38,18)"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return level
        level = max(level, (budget * n_words - capped_words) / float(uncapped_weight))
        prev_n_capped = n_capped


def _join_by_source(df: DataFrame, source_stats: DataFrame) -> DataFrame:
    """Null-safe left join on ``source``. Spark broadcasts ``source_stats`` if small, or else splits skewed keys."""
    lookup_df = source_stats.withColumnRenamed("source", "of_source")
    return df.join(
        lookup_df, F.col("source").eqNullSafe(F.col("of_source")), "left"
    ).drop("of_source")


def _with_pareto_ranks(docs: DataFrame, seed: int) -> DataFrame:
    """Add ``rank`` and a ``band`` that increases with it; both are null when there is nothing to sample.

    A probability of 1 gives rank 0, which guarantees selection. A source with n documents has about sqrt(n) bands.
    """
    uniform = (
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(_UNIFORM_STEPS)) + 0.5
    ) / _UNIFORM_STEPS
    normalized_priority = F.coalesce(
        F.try_divide("priority", "priority_mass"), F.lit(0.0)
    )
    probability = F.least(normalized_priority * F.col("sample_words"), F.lit(1.0))
    odds_ratio = F.try_divide(uniform / (1 - uniform) * (1 - probability), probability)
    rank = F.when(
        (F.col("size") > 0) & (F.col("sample_words") > 0),
        F.coalesce(odds_ratio, uniform * 1e300),
    )
    # Convert the rank to a quantile by inverting the rank formula at the source's average inclusion probability.
    rate = F.try_divide("sample_words", "source_size")
    quantile = F.when(
        probability > 0, 1 - (1 - rate) / (1 - rate + F.col("rank") * rate)
    ).otherwise(1 + uniform)
    band = F.when(F.col("rank").isNotNull(), F.floor(quantile * F.sqrt("n_docs")))
    return (
        docs.withColumn("rank", rank)
        .withColumn("band", band)
        .drop("priority", "priority_mass", "n_docs")
    )


def _draw_sample(ranked_docs: DataFrame, store: Store) -> DataFrame:
    """Flag as ``drawn`` the prefix of each source's ranking whose word count is closest to its sample size.

    Per-band totals locate the cutoff band, so only that band is sorted rather than the whole source.
    """
    bands = ranked_docs.filter(F.col("band").isNotNull()).groupBy(
        "source", "sample_words", "band"
    )
    words_before = F.sum("size").over(
        Window.partitionBy("source").orderBy("band")
    ) - F.col("size")
    cutoffs = (
        bands.agg(F.sum("size").alias("size"))
        .withColumn("before", words_before)
        .filter(F.col("before") < F.col("sample_words"))
        .groupBy("source")
        .agg(F.max("band").alias("last_band"), F.max("before").alias("words_before"))
    )
    joined = _join_by_source(ranked_docs, store(cutoffs))
    in_last_band = F.coalesce(F.col("band") == F.col("last_band"), F.lit(False))
    cum_words = F.col("words_before") + F.sum("size").over(
        Window.partitionBy("source").orderBy("rank", "doc_id")
    )
    cutoff_docs = joined.filter(in_last_band).withColumn(
        "drawn", cum_words - F.col("size") / 2 <= F.col("sample_words")
    )
    other_docs = joined.filter(~in_last_band).withColumn(
        "drawn", (F.col("band") < F.col("last_band")).eqNullSafe(True)
    )
    return other_docs.unionByName(cutoff_docs)
