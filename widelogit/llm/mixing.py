"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet each source's target word count, this selects those closest to
a uniform rate in relative entropy. The rates are exponential tilts,
``min(max_repeats, budget * exp(tilt * size))``, with one tilt per source. The tilts minimize a
convex dual, solved by Newton's method with one aggregation per iteration. The rates are then
rounded to integer copy counts. Per-source state stays in DataFrames, so any number of sources is
supported.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widelogit.llm.expressions import WORD_PATTERN, text_or_empty
from widelogit.llm.rows import join_to_documents, row_key
from widelogit.plans.lookup import prepare_join_side, lookup_join
from widelogit.plans.windows import running_totals
from widelogit.storage.scratch import RollingCheckpoints, materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

TOLERANCE = 1e-6
MAX_NEWTON_STEPS = 100
# A tilt large enough to push every rate to its cap, or to zero when negated.
SATURATING_TILT = 1000.0
# Rates are summed in fixed point, as multiples of 1 / RATE_UNITS, so sums are exact in any order.
RATE_UNITS = 1 << 20


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources get a weight of zero."""
    if any(not weight >= 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), w) for name, w in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))

    return add_weights


def cyclic_weights(*pattern: float) -> Weighting:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        single_group = sources.withColumn("all", F.lit(0))
        ranked = running_totals(
            single_group, ["all"], [F.asc_nulls_last("source")], {"n": F.lit(1)}
        )
        index = ((F.col("running_n") - 1) % len(pattern)).cast("int")
        weight = F.lit([float(weight) for weight in pattern])[index]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def plan_mix(
    documents: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_repeats: int = 2,
) -> DataFrame:
    """Deterministically compute how many copies of each document to include in the mix.

    A total of ``budget`` times the corpus word count is allocated to sources by weight. Each source
    is capped at ``max_repeats`` times its own word count, and the excess is redistributed to the
    others. No document gets more than ``max_repeats`` copies.

    Returns ``row``, ``size``, ``source_size``, ``target``, ``rate`` and ``copies``. Rows with the
    same id, text and source are deduplicated, with their count in ``rows``. A null source is
    treated as a regular source, and a null or blank text has size 0 and no copies. Documents are
    never split, regardless of length. Empty input returns no rows.
    """
    if budget <= 0 or max_repeats < 1:
        raise ValueError("budget and max_repeats must be positive")
    source = F.col("source").cast("string")
    size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = documents.select(_key(), source.alias("source"), size.alias("size"))
    unique_docs = materialize(
        doc_sizes.groupBy("row", "source", "size")
        .agg(F.count("*").alias("rows"), F.sum("size").alias("words"))
        .withColumn("source_key", F.xxhash64("source"))
    )
    sources = unique_docs.groupBy("source_key", "source").agg(
        F.sum("words").alias("source_size")
    )
    sources = materialize(weighting(sources))
    n_sources = sources.count()

    def join_on_source(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        return lookup_join(df, lookup_df, key="source_key", max_table_rows=n_sources)

    base_rate = min(budget, max_repeats)
    targets = _allocate_capped_targets(sources, budget, max_repeats)
    tilts = _solve_dual(unique_docs, targets, join_on_source, base_rate, max_repeats)
    rates = join_on_source(unique_docs, tilts).withColumn(
        "rate", _sampling_rate(base_rate, max_repeats)
    )
    rates = rates.drop("source", "tilt")
    rounded = _settle(materialize(_round_systematically(rates)), join_on_source)
    return rounded.select(
        "row", "rows", "size", "source_size", "target", "rate", "copies"
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document by its planned number of copies, preserving all columns."""
    joined = join_to_documents(
        documents, _key(), prepare_join_side(plan.select("row", "copies"))
    )
    return joined.select("doc", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "doc.*"
    )


def _key() -> Column:
    return row_key(text_or_empty(), F.col("source").cast("string"))


def _sampling_rate(base_rate: float, max_repeats: int) -> Column:
    tilted = base_rate * F.exp(F.col("tilt") * F.col("size"))
    return F.when(
        F.col("size") > 0, F.least(tilted, F.lit(float(max_repeats)))
    ).otherwise(0.0)


def _allocate_capped_targets(
    sources: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Allocate target word counts by weight, redistributing the excess from capped sources."""
    cap = F.col("source_size") * float(max_repeats)
    weight = F.col("weight")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= words_per_weight * weight
        n_capped, remaining_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * budget
            - F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, words_per_weight * weight))
        words_per_weight = remaining_words / uncapped_weight
        prev_n_capped = n_capped


def _solve_dual(
    docs: DataFrame,
    targets: DataFrame,
    join_on_source: Callable,
    base_rate: float,
    max_repeats: int,
) -> DataFrame:
    """Solve for each source's ``tilt`` using Newton's method with a bisection fallback.

    The dual's gradient is the expected word count minus the target. Its Hessian is diagonal
    because each document belongs to one source. Both are computed from documents pre-aggregated
    by source and size.
    """
    sizes = materialize(
        docs.groupBy("source_key", "size").agg(F.sum("words").alias("words"))
    )
    target = F.col("target")
    tilt = F.col("tilt")
    rate = _sampling_rate(base_rate, max_repeats)
    source_cols = ["source_key", "source_size", "target"]
    initial_tilt = (
        F.when(target >= F.col("source_size") * max_repeats, SATURATING_TILT)
        .when(target == 0, -SATURATING_TILT)
        .otherwise(0.0)
    )
    state = targets.select(
        *source_cols,
        initial_tilt.alias("tilt"),
        F.least(
            F.log(F.try_divide(target / base_rate, "source_size")) - 1, F.lit(0)
        ).alias("low"),
        (F.log(F.lit(max_repeats / base_rate)) + 1).alias("high"),
    )

    expected = F.col("words") * rate
    gradient = F.col("expected") - target
    converged = F.abs(gradient) <= TOLERANCE * target
    low = F.when(gradient < 0, tilt).otherwise(F.col("low"))
    high = F.when(gradient > 0, tilt).otherwise(F.col("high"))
    newton = tilt - F.try_divide(gradient, "curvature")
    candidate = F.when((newton > low) & (newton < high), newton).otherwise(
        (low + high) / 2
    )
    # Cast to single precision to drop the digits that depend on summation order.
    next_tilt = F.when(converged, tilt).otherwise(candidate.cast("float"))

    checkpoints = RollingCheckpoints()
    for _ in range(MAX_NEWTON_STEPS):
        sums = join_on_source(sizes, state).groupBy(*source_cols, "tilt", "low", "high")
        sums = sums.agg(
            F.sum(expected).alias("expected"),
            F.sum(F.when(rate < max_repeats, expected * F.col("size"))).alias(
                "curvature"
            ),
        )
        updates = [next_tilt.alias("tilt"), low.alias("low"), high.alias("high")]
        state = sums.select(*source_cols, *updates, converged.alias("solved"))
        state = checkpoints.save(
            state, measures=[F.count_if(~F.col("solved")).alias("unsolved")]
        )
        if not checkpoints.measured.unsolved:
            return state.select(*source_cols, "tilt")
    raise ArithmeticError(
        f"the rates are not balanced after {MAX_NEWTON_STEPS} Newton steps"
    )


def _round_systematically(rates: DataFrame) -> DataFrame:
    """Round rates to integer copy counts using systematic sampling.

    A rate is rounded up when the source's running sum of fractional parts crosses an integer, so
    the probability of rounding up equals its fractional part. Because the sum is ordered by size,
    each source deviates from its target by less than the size of its largest document.
    """
    fraction = F.floor(F.col("rate") % 1 * RATE_UNITS)
    order_by = [F.desc("size"), F.xxhash64("row"), "row"]
    totals = running_totals(rates, ["source_key"], order_by, {"fraction": fraction})
    shifted_total = F.col("running_fraction") + F.pmod("source_key", F.lit(RATE_UNITS))
    copies = F.floor("rate") + (shifted_total % RATE_UNITS < fraction).cast("int")
    return totals.select(*rates.columns, copies.cast("int").alias("copies"))


def _settle(rounded: DataFrame, join_on_source: Callable) -> DataFrame:
    """Flip the rounding of a few small documents to offset the rounding error from a large one."""
    copies = F.col("copies")
    words = F.col("words")
    gap = F.col("gap")
    gaps = rounded.groupBy("source_key").agg(
        (F.max("target") - F.sum(copies * words)).alias("gap")
    )
    can_flip = ((F.col("rate") - copies) * gap > 0) & (words <= F.abs(gap))
    totals = running_totals(
        join_on_source(rounded, gaps),
        ["source_key"],
        [F.xxhash64("row"), "row"],
        {"moved": F.when(can_flip, words).otherwise(0)},
    )
    should_flip = can_flip & (F.col("running_moved") - words / 2 < F.abs(gap))
    return totals.withColumn(
        "copies", copies + F.when(should_flip, F.sign(gap).cast("int")).otherwise(0)
    )
