"""Column expressions for sampling without replacement, and recursive quota splitting using them.

All randomness comes from hashing a seed, so results are deterministic across task retries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    concat,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from varve.llm.columns import let, uniform
from varve.session import get_shuffle_partitions

# Outcomes more than _MAX_STD_DEVS * (standard deviation + 1) from the mean have a probability too
# small to resolve in double precision.
_MAX_STD_DEVS = 9
_LEVELS_PER_SHUFFLE = 6


def hypergeometric(
    population: Column, successes: Column, draws: Column, quantile: Column
) -> Column:
    """Sample how many of a ``population``'s ``successes`` occur in ``draws`` without replacement.

    Inverts the exact CDF at ``quantile``, a number in [0, 1). The cost grows with the standard
    deviation, and therefore with the square root of the number of draws.
    """
    success_rate = successes / greatest(population, lit(1))
    std_dev = sqrt(
        draws
        * success_rate
        * (1 - success_rate)
        * (population - draws)
        / greatest(population, lit(1))
    )
    margin = _MAX_STD_DEVS * (std_dev + 1)
    low = greatest(
        lit(0), draws + successes - population, floor(draws * success_rate - margin)
    )
    high = least(successes, draws, ceil(draws * success_rate + margin))

    def advance_cdf(state: Column, count: Column) -> Column:
        factor = (successes - count) / (count + 1) * (draws - count)
        weight = state.weight * factor / (population - successes - draws + count + 1)
        return _cdf_state(count, weight, state.mass + state.weight)

    def accumulate_until(target_mass: Column) -> Column:
        return aggregate(
            sequence(low, high),
            _cdf_state(low, lit(1.0), lit(0.0)),
            lambda state, count: when(state.mass > target_mass, state).otherwise(
                advance_cdf(state, count)
            ),
        )

    return let(
        quantile * accumulate_until(lit(float("inf"))).mass, accumulate_until
    ).outcome


def _cdf_state(outcome: Column, weight: Column, mass: Column) -> Column:
    """Build the CDF accumulator: an outcome, the next outcome's weight, and the cumulative mass."""
    return struct(outcome.alias("outcome"), weight.alias("weight"), mass.alias("mass"))


def multivariate_hypergeometric(counts: Column, draws: Column, seed: Column) -> Column:
    """Sample per-category counts for ``draws`` items taken without replacement from ``counts``."""

    def make_state(population: Column, remaining: Column, drawn: Column) -> Column:
        return struct(
            population.alias("pool"), remaining.alias("draws"), drawn.alias("drawn")
        )

    def sample_category(state: Column, count: Column) -> Column:
        return let(
            hypergeometric(
                state.pool, count, state.draws, uniform(seed, size(state.drawn))
            ),
            lambda sampled: make_state(
                state.pool - count,
                state.draws - sampled,
                concat(state.drawn, array(sampled)),
            ),
        )

    population = aggregate(
        counts, lit(0).cast("long"), lambda total, count: total + count
    )
    initial_state = make_state(
        population, draws.cast("long"), array().cast("array<long>")
    )
    return aggregate(counts, initial_state, sample_category).drawn


def split_quotas(quotas: DataFrame, shard_size: int, seed: int) -> DataFrame:
    """Split each ``source_no``'s ``quota`` across shards as a uniform shuffle of all items would.

    Each tree node holds a range of shards and their quota from each source. One multivariate
    hypergeometric sample fills the left half, and the right half gets the remainder. Totals are
    therefore exact, and every shard except the last has ``shard_size`` items.

    Returns ``shard``, ``source_no``, ``first`` and ``quota``. A shard's items from a source are
    indexed from ``first``, and these index ranges do not overlap between shards.
    """
    total = quotas.agg(F.sum("quota")).first()[0] or 0
    num_shards = -(-total // shard_size)
    root_quota = _quota_struct(col("source_no"), lit(0).cast("long"), col("quota"))
    nodes = quotas.agg(sort_array(collect_list(root_quota)).alias("shares")).select(
        lit(0).cast("long").alias("shard"),
        lit(num_shards).cast("long").alias("width"),
        "shares",
    )
    for level in range(1, max(num_shards - 1, 0).bit_length() + 1):
        nodes = _bisect_shard_ranges(nodes, shard_size, seed)
        if level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(
                get_shuffle_partitions(quotas.sparkSession), "shard"
            )
    return nodes.select("shard", inline("shares"))


def _quota_struct(source_no: Column, offset: Column, quota: Column) -> Column:
    return struct(
        source_no.alias("source_no"), offset.alias("first"), quota.alias("quota")
    )


def _bisect_shard_ranges(nodes: DataFrame, shard_size: int, seed: int) -> DataFrame:
    shard = col("shard")
    width = col("width")
    half = shiftright("width", 1)
    drawn = multivariate_hypergeometric(
        col("shares.quota"), half * shard_size, xxhash64(lit(seed), shard, width)
    )
    left = zip_with(
        "shares", "drawn", lambda s, n: _quota_struct(s.source_no, s.first, n)
    )
    right = zip_with(
        "shares",
        "drawn",
        lambda s, n: _quota_struct(s.source_no, s.first + n, s.quota - n),
    )

    def make_node(first_shard: Column, num_shards: Column, shares: Column) -> Column:
        nonzero_shares = F.filter(shares, lambda share: share.quota > 0)
        return struct(
            first_shard.alias("shard"),
            num_shards.alias("width"),
            nonzero_shares.alias("shares"),
        )

    children = array(
        make_node(shard, half, left), make_node(shard + half, width - half, right)
    )
    return nodes.withColumn("drawn", drawn).select(inline(children)).where(width > 0)
