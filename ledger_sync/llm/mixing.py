"""Source mixing to target weights by entropy balancing.

Among all sampling rates that meet each source's target word count, entropy balancing picks those with the lowest
relative entropy to a uniform rate of 1 (Hainmueller, "Entropy Balancing for Causal Effects", 2012). The rates are
exponentially tilted, ``rate = min(max_repeats, exp(tilt * size))``, with one Lagrange multiplier per source. The
multipliers minimise a convex dual whose gradient is the expected word count minus the target and whose Hessian is
diagonal, so each Newton step is a single aggregation. The rates are then rounded to integer copy counts.

Sources, multipliers and documents all stay in DataFrames; only scalars are collected to the driver.
"""

import math

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from ledger_sync.llm import corpus
from ledger_sync.operators.ids import assign_ids
from ledger_sync.operators.keyed import join_per_key
from ledger_sync.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SOURCE_KEY = ["source"]
_SAMPLING_UNIT_KEY = [*corpus.ROW_KEY, "source"]
_TOLERANCE = 1e-4
_MAX_STEPS = 100


def cyclic_weights(docs: DataFrame, period: int = 3) -> DataFrame:
    """Assign weights 1, 2, ..., ``period`` round-robin to the sources, sorted by code point with nulls last."""
    ranked = assign_ids(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "rank"
    )
    return ranked.select("source", ((F.col("rank") - 1) % period + 1).alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan with one row per input row.

    The columns are ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``rate``, ``copies`` and ``taken``.

    Sizes are word counts. A ``fraction`` of all words is allocated across sources by ``weights`` (``source``,
    ``weight``). Each target is capped at ``max_repeats`` times the source size, and the excess is redistributed by
    weight. Each source's sampled word count is within half a document of its target, and copy counts are
    deterministic for a given ``seed``.

    Null is treated as a regular source, and sources without a positive weight get no copies. A null or empty text has
    size 0 and is kept once. Texts are never truncated. Rows with the same id, source and text are sampled as one
    larger document and get the same copy count. Other columns are ignored, and empty input returns no rows.
    """
    units = _plan_sampling_units(docs, weights, fraction, max_repeats, seed)
    rows = units.select("*", F.explode(F.sequence(F.lit(1), "repeats")))
    return rows.selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "rate",
        "copies",
        "copies * size AS taken",
    )


def mix_corpus(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Resample the corpus using the copy counts from :func:`plan_mix`, preserving all columns."""
    sampled_units = _plan_sampling_units(
        docs, weights, fraction, max_repeats, seed
    ).filter("copies > 0")
    copy_counts = corpus.broadcast_if_small(
        materialize(sampled_units.select(*_SAMPLING_UNIT_KEY, "copies"))
    )
    rows = join_per_key(
        corpus.pack_rows(docs, "source"), copy_counts, _SAMPLING_UNIT_KEY
    )
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def _plan_sampling_units(
    docs: DataFrame, weights: DataFrame, fraction: float, max_repeats: int, seed: int
) -> DataFrame:
    if fraction <= 0 or max_repeats < 1:
        raise ValueError("share must be positive, and max_repeats at least 1")
    word_count = F.regexp_count(corpus.text_or_empty(), F.lit(WORD_PATTERN)).cast(
        "long"
    )
    doc_sizes = docs.select(*corpus.row_key(), "source", word_count.alias("size"))
    units = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("repeats"))
    )
    # Rates depend only on source and size, so the Newton steps need only the word totals per (source, size).
    histogram = materialize(
        units.groupBy("source", "size").agg(
            F.expr("sum(size * repeats) AS words"), F.count("*").alias("units")
        )
    )
    sources = histogram.groupBy("source").agg(
        F.sum("words").alias("source_size"), F.sum("units").alias("units")
    )
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = join_per_key(sources, weights, _SOURCE_KEY, "left").withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )
    sources = materialize(sources)
    n_sources = sources.count()

    tilts = _solve_tilts(
        histogram,
        _allocate_source_targets(sources, fraction, max_repeats),
        n_sources,
        max_repeats,
    )
    units_with_tilts = join_per_key(
        units, corpus.broadcast_if_small(tilts, n_sources), _SOURCE_KEY
    )
    return _sample_copy_counts(
        units_with_tilts.withColumn("rate", _sampling_rate(max_repeats)),
        n_sources,
        seed,
    )


def _allocate_source_targets(
    sources: DataFrame, fraction: float, max_repeats: int
) -> DataFrame:
    """Allocate target word counts by water-filling, redistributing the excess from capped sources by weight."""
    weight = F.col("weight")
    capacity = F.col("source_size") * float(max_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (capacity <= weight * words_per_weight)
        remaining_words = F.sum("source_size") * fraction - F.sum(
            F.when(is_capped, capacity).otherwise(0.0)
        )
        next_estimate = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return sources.withColumn(
                "target", F.least(capacity, weight * words_per_weight)
            )
        words_per_weight = next_estimate


def _sampling_rate(max_repeats: int) -> Column:
    exponent = F.col("tilt") * F.col("size")
    zero_weight_case = F.when(F.col("weight") == 0, 0.0)
    return zero_weight_case.when(
        exponent >= math.log(max_repeats), float(max_repeats)
    ).otherwise(F.exp(exponent))


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, n_sources: int, max_repeats: int
) -> DataFrame:
    """Solve for each source's ``tilt`` using Newton's method with a bisection fallback."""
    source_cols = ["source", "source_size", "units", "weight", "target"]
    tilt, low, high, target, expected = map(
        F.col, ("tilt", "low", "high", "target", "expected")
    )
    # Nonzero document sizes are at least 1, so the tilt lies between 0 and the log of the mean rate.
    log_mean_rate = F.coalesce(F.log(F.try_divide(target, "source_size")), F.lit(0.0))
    initial_tilt = F.when(
        target >= F.col("source_size") * max_repeats, math.log(max_repeats)
    ).otherwise(0.0)
    state = targets.withColumns(
        {
            "tilt": initial_tilt,
            "low": F.least(log_mean_rate, F.lit(0.0)),
            "high": F.greatest(log_mean_rate, F.lit(0.0)),
        }
    )

    rate = _sampling_rate(max_repeats)
    moments = (
        _deterministic_sum(rate * F.col("words")).alias("expected"),
        _deterministic_sum(
            F.when(rate < max_repeats, rate * F.col("words") * F.col("size"))
        ).alias("curvature"),
    )
    converged = F.abs(expected - target) <= _TOLERANCE * (target + 1)
    bracket = {
        "low": F.when(expected < target, tilt).otherwise(low),
        "high": F.when(expected > target, tilt).otherwise(high),
    }
    # The log of the expected word count is nearly linear in the tilt, so log-space steps converge from a poor start.
    newton_tilt = tilt + F.log(F.try_divide(target, expected)) * F.try_divide(
        expected, "curvature"
    )
    next_tilt = (
        F.when(converged, tilt)
        .when(newton_tilt.between(low, high), newton_tilt)
        .otherwise((low + high) / 2)
    )

    for _ in range(_MAX_STEPS):
        joined = join_per_key(
            histogram.drop("units"),
            corpus.broadcast_if_small(state, n_sources),
            _SOURCE_KEY,
        )
        aggregated = (
            joined.groupBy(*source_cols, "tilt", "low", "high")
            .agg(*moments)
            .withColumns(bracket)
        )
        next_state = aggregated.select(
            *source_cols,
            next_tilt.alias("tilt"),
            "low",
            "high",
            converged.alias("solved"),
        )
        observation = Observation()
        state = materialize(
            next_state.observe(observation, F.count_if(~F.col("solved")).alias("open"))
        )
        if not n_sources or not observation.get["open"]:
            return state.select(*source_cols, "tilt")
    raise ArithmeticError(f"the rates did not converge in {_MAX_STEPS} steps")


def _deterministic_sum(values: Column) -> Column:
    """Sum as decimals so that the result is independent of row order and reproducible across runs."""
    return F.sum(values.cast("decimal(38,6)")).cast("double")


def _sample_copy_counts(units: DataFrame, n_sources: int, seed: int) -> DataFrame:
    """Assign each unit ``floor(rate)`` copies, plus one extra copy in priority order until the target is met.

    Priorities come from Pareto sampling (Rosén, 1997), so the probability of an extra copy is roughly the
    fractional part of the rate. Priorities are bucketed into bands, and only the band in which a source reaches its
    target is sorted.
    """
    base_copies = F.floor("rate")
    word_count = F.col("size") * F.col("repeats")
    fraction = F.col("rate") - base_copies
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *_SAMPLING_UNIT_KEY), 12) + 0.5
    ) / 2.0**52
    priority = (
        uniform * (1 - fraction) / (uniform * (1 - fraction) + fraction * (1 - uniform))
    )
    ranked = units.withColumns(
        {
            "priority": priority,
            "band": F.floor(priority * F.sqrt("units")),
            "optional": F.when(fraction > 0, word_count).otherwise(0),
        }
    )

    bands = ranked.groupBy("source", "target", "band").agg(
        F.sum(base_copies * word_count).alias("certain"),
        F.sum("optional").alias("optional"),
    )
    by_source = Window.partitionBy("source")
    preceding_words = F.sum("optional").over(by_source.orderBy("band")) - F.col(
        "optional"
    )
    bands = bands.withColumn(
        "missing", F.col("target") - F.sum("certain").over(by_source) - preceding_words
    )
    cutoffs = (
        bands.filter("missing > 0")
        .groupBy("source")
        .agg(F.max("band").alias("edge"), F.min("missing").alias("missing"))
    )
    ranked = join_per_key(
        ranked,
        corpus.broadcast_if_small(materialize(cutoffs), n_sources),
        _SOURCE_KEY,
        "left",
    )

    window = by_source.orderBy("priority", *corpus.ROW_KEY).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    reduces_error = F.sum("optional").over(window) - F.col("optional") / 2 < F.col(
        "missing"
    )
    in_cutoff_band = F.expr("optional > 0 AND band <=> edge")
    flagged = ranked.filter(~in_cutoff_band).withColumn(
        "extra", F.expr("optional > 0 AND (band < edge) IS TRUE")
    )
    flagged = flagged.unionByName(
        ranked.filter(in_cutoff_band).withColumn("extra", reduces_error)
    )
    return flagged.withColumn("copies", base_copies + F.col("extra").cast("long"))
