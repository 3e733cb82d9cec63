"""Mix sources to target weights using pivotal sampling (Deville and Tillé, 1998).

A source's target implies the same, usually fractional, number of copies for each of its documents.
Independent rounding would add sampling error, so dependent rounding is used instead. Mass, measured
in words, is randomly transferred between two fractional copies until one is integral, preserving
their sum and expected values. Each block of documents leaves one residual fraction. These are
tree-reduced to one per source, which is rounded by a final random draw.

The implementation uses only DataFrame functions and hash-based randomness, so it is deterministic.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmroll.errors import ConfigurationError
from firmroll.llm.rows import join_results, row_key, word_count
from firmroll.operators.ordered import add_global_position
from firmroll.operators.skew import skew_join
from firmroll.sources.scratch import materialize


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 128,
) -> DataFrame:
    """Add each document's ``size`` in words, ``source_size``, ``target`` and number of ``copies``.

    The budget, ``budget_share`` of the total word count, is allocated to sources by their
    ``weight`` in ``weights``. Targets are capped at ``max_copies`` times the source size, and the
    excess is redistributed by weight. Each source ends within one document of its target and meets
    it in expectation, so many small sources do not bias the mix. Ties need no special handling:
    half a copy is rounded up with probability 0.5.

    A null ``source`` is treated as a regular source. Sources without a positive weight and null or
    empty texts get no copies. Long texts are never split. Ids may be null. Rows with the same id,
    text and source all count towards the size but are rounded as one document, so they get the same
    number of copies. Empty input gives empty output. Other columns are preserved unless their names
    collide with an output column.

    ``fan_in`` is the approximate number of members per block.
    """
    if fan_in < 2 or budget_share < 0 or max_copies < 1:
        raise ConfigurationError(
            "a mix needs fan_in >= 2, budget_share >= 0 and max_copies >= 1"
        )
    key = row_key("source")
    sampling_units = materialize(
        docs.groupBy(key.alias("key"), word_count(F.col("text")).alias("size"))
        .count()
        .select(
            "key",
            "size",
            _source_join_key("key.source"),
            F.expr("size * count AS words"),
        )
    )
    source_sizes = sampling_units.groupBy("pool").agg(
        F.sum("words").alias("source_size"),
        F.ceil(F.count("*") / fan_in).alias("n_blocks"),
    )
    weights_by_source = weights.filter("weight > 0").groupBy(_source_join_key("source"))
    weighted = source_sizes.join(
        weights_by_source.agg(F.sum("weight").cast("double").alias("weight")),
        "pool",
        "left",
    )
    sources = _with_targets(
        materialize(weighted.fillna(0, ["weight"])), budget_share, max_copies
    )

    expected_copies = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0.0)
    sampling_rates = skew_join(sampling_units, sources, ["pool"]).withColumn(
        "wanted", expected_copies
    )
    fractions = sampling_rates.filter("wanted % 1 > 0").select(
        "pool",
        F.pmod(F.xxhash64("key", F.lit(seed)), "n_blocks").alias("block"),
        _fractional_copy(
            F.col("key"), F.col("words"), F.expr("wanted % 1 * words")
        ).alias("fraction"),
    )
    n_blocks = sources.agg(F.max("n_blocks")).first()[0] or 1
    extra_copies = _sample_extra_copies(fractions, n_blocks, fan_in, seed).withColumn(
        "extra", F.lit(1)
    )
    copies = F.expr("CAST(floor(wanted) + coalesce(extra, 0) AS int) AS copies")
    plan = sampling_rates.join(extra_copies, "key", "left").select(
        "key", "size", "source_size", "target", copies
    )
    return join_results(docs, plan, key)


def explode_copies(plan: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a 1-based ``copy`` index."""
    copy_indices = F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies"))
    return plan.withColumn("copy", F.explode(copy_indices))


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""
    sources = docs.select("source", F.isnull("source").alias("missing")).distinct()
    weight_index = (F.col("position") % len(weights)).cast("int")
    weight = F.array(*(F.lit(float(value)) for value in weights))[weight_index]
    return add_global_position(sources, ["missing", "source"]).select(
        "source", weight.alias("weight")
    )


def _source_join_key(source_col: str) -> Column:
    """Wrap the source column in a struct to make a null-safe join key."""
    return F.struct(source_col).alias("pool")


def _with_targets(
    sources: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Add each source's ``target`` word count by water-filling.

    The words per unit of weight increase until the uncapped sources absorb the remaining budget.
    """
    cap = F.col("source_size") * max_copies
    words_per_weight, n_capped = 0.0, None
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        totals = sources.agg(
            (F.sum("source_size") * budget_share).alias("budget"),
            F.sum(F.when(is_capped, cap).otherwise(0)).alias("spent"),
            F.sum(F.when(~is_capped, F.col("weight"))).alias("open_weight"),
            F.count_if(is_capped).alias("n_full"),
        ).first()
        if totals.n_full == n_capped or not totals.open_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * words_per_weight, cap)
            )
        words_per_weight = max(
            words_per_weight, (totals.budget - totals.spent) / totals.open_weight
        )
        n_capped = totals.n_full


def _fractional_copy(key: Column, n_words: Column, mass: Column) -> Column:
    """Build a struct for a copy of ``n_words`` words that adds ``mass`` words in expectation."""
    return F.struct(
        key.alias("key"), n_words.cast("double").alias("words"), mass.alias("mass")
    )


def _sample_extra_copies(
    fractions: DataFrame, n_blocks: int, fan_in: int, seed: int
) -> DataFrame:
    """Return the ``key`` of every fraction that is rounded up to an extra copy."""
    key_type = fractions.schema["fraction"].dataType["key"].dataType
    null_key = F.lit(None).cast(key_type)
    initial_state = _sampling_state(
        _fractional_copy(null_key, F.lit(0), F.lit(0.0)),
        F.array_compact(F.array(null_key)),
    )
    members = F.sort_array(F.collect_list("fraction"))
    final_state = F.aggregate(
        members, initial_state, lambda acc, x: _pivotal_sampling_step(acc, x, seed)
    )
    selected_dfs = []
    while True:
        blocks = materialize(
            fractions.groupBy("pool", "block").agg(final_state.alias("outcome"))
        )
        selected_dfs.append(blocks.select(F.explode("outcome.raised").alias("key")))
        fractions = blocks.selectExpr(
            "pool", f"block DIV {fan_in} AS block", "outcome.fraction"
        )
        if n_blocks == 1:
            is_selected = _deterministic_uniform(seed, F.col("key")) * F.col(
                "words"
            ) < F.col("mass")
            selected_residuals = (
                fractions.select("fraction.*").filter(is_selected).select("key")
            )
            return reduce(DataFrame.union, selected_dfs, selected_residuals)
        n_blocks = -(-n_blocks // fan_in)


def _deterministic_uniform(seed: int, *keys: Column) -> Column:
    """Return a uniform pseudorandom value in [0, 1) determined by ``seed`` and ``keys``."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(len(keys)), *keys), 11)
        / 2**53
    )


def _sampling_state(fraction: Column, selected_keys: Column) -> Column:
    return F.struct(fraction.alias("fraction"), selected_keys.alias("raised"))


def _pivotal_sampling_step(state: Column, candidate: Column, seed: int) -> Column:
    """Transfer mass between a block's residual fraction and the next until one reaches 0 or 1."""
    pivot = state["fraction"]
    total_mass = pivot["mass"] + candidate["mass"]
    gain, loss = (
        F.least(unit["words"], total_mass) - unit["mass"] for unit in (pivot, candidate)
    )

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        residual = _fractional_copy(
            donor["key"], donor["words"], total_mass - recipient["words"]
        )
        rounded_up = _sampling_state(
            residual, F.concat(state["raised"], F.array(recipient["key"]))
        )
        rounded_down = _sampling_state(
            _fractional_copy(recipient["key"], recipient["words"], total_mass),
            state["raised"],
        )
        return F.when(total_mass >= recipient["words"], rounded_up).otherwise(
            rounded_down
        )

    # This probability keeps the step unbiased: the pivot's expected gain equals its expected loss.
    pivot_gains = (
        _deterministic_uniform(seed, pivot["key"], candidate["key"]) * (gain + loss)
        < loss
    )
    return F.when(pivot_gains, transfer_mass(pivot, candidate)).otherwise(
        transfer_mass(candidate, pivot)
    )
