"""Temperature-based source mixing, implemented with DataFrame functions only.

A source's weight is its token share raised to an exponent, then normalised: 1 keeps the natural distribution
and 0 makes it uniform. The exponent is found by bisection. Each source's documents are hashed into blocks, and
the source is sampled in epochs, each a new permutation of its blocks, until its token budget is exhausted.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronomart.llm.texts import named, exclude_columns, whole_text
from chronomart.operators.joins import null_safe_join
from chronomart.sources.scratch import materialize, materialize_with_metrics

RESULT_COLUMNS = ("n_tokens", "epoch", "block", "position", "weight", "exponent")

# A single aggregation over the sources evaluates every midpoint that this many bisection steps could visit.
_STEPS_PER_PASS = 7
_PASSES = 3
_TOLERANCE = 1e-12

# Running sums over a permutation use 2**_SEGMENT_BITS segments, so no task sorts all blocks of a large source.
_SEGMENT_BITS = 10


@dataclass(frozen=True)
class Mix:
    """Settings for sampling `budget` times the corpus token count, in blocks of about `block_tokens`.

    The exponent is chosen so that the weights reach `entropy`, given as a fraction of the uniform entropy, or
    is 1 if the natural distribution already reaches it. It is increased if a source would otherwise be repeated
    more than `max_epochs` times, so with `entropy=1` only the epoch limit determines it.
    """

    budget: float = 0.9
    entropy: float = 0.98
    max_epochs: float = 4.0
    block_tokens: int = 2**16
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.budget <= self.max_epochs
            and 0 <= self.entropy <= 1
            and self.block_tokens > 0
        ):
            raise ValueError(
                "Need 0 < budget <= max_epochs, 0 <= entropy <= 1 and block_tokens > 0"
            )


def word_token_count() -> Column:
    """Count the words delimited by ASCII whitespace, plus one end-of-document token."""
    return F.regexp_count(whole_text(), F.lit(r"\S+")) + 1


def compute_source_weights(
    docs: DataFrame, config: Mix = Mix(), tokens: Column | None = None
) -> DataFrame:
    """Return `source_tokens`, `exponent`, `weight` and the token `budget` for each `source`.

    Per-source rows are never collected to the driver; the bisection only needs a few aggregates over them.
    """
    sources, metrics = materialize_with_metrics(
        docs.groupBy("source").agg(F.sum(_token_count(tokens)).alias("source_tokens")),
        sources=F.count("*"),
        tokens=F.sum("source_tokens"),
    )
    total_tokens = metrics["tokens"] or 1
    share = F.col("source_tokens") / total_tokens
    exponent, norm = _bisect_exponent(
        sources.select(share.alias("share")), metrics["sources"], config
    )
    weight = share**exponent / norm
    budget = F.round(weight * (config.budget * total_tokens)).cast("long")
    return sources.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "budget": budget}
    )


def mix_sources(
    docs: DataFrame, config: Mix = Mix(), tokens: Column | None = None
) -> DataFrame:
    """Return each row of `docs` once per time it is sampled, with all its columns plus `RESULT_COLUMNS`.

    `epoch` is the zero-based pass over the source. `position`, from 0 to 1, is the fraction of the source's
    budget consumed at the document's midpoint; when sorted by it, any contiguous range of the result has the
    target weights. A document is sampled if its midpoint falls within the budget, so each budget is met to
    within half a document, and sample counts within a source differ by at most one.

    `tokens` is the per-document token count and defaults to `word_token_count`. Null counts and counts below 1
    are treated as 1, as are null and empty texts. A null source is treated as a separate source. Duplicate rows
    and rows with a null id are sampled like any other. The sample depends on the rows and the seed, not on row
    order or partitioning.
    """
    passthrough_cols = exclude_columns(docs.columns, RESULT_COLUMNS)
    rows = docs.select(
        "source",
        _token_count(tokens).alias("n_tokens"),
        F.xxhash64(F.lit(config.seed), "doc_id", whole_text()).alias("draw"),
        F.struct(*map(named, passthrough_cols)).alias("row"),
        F.struct(*map(named, exclude_columns(passthrough_cols, ["text"])))
        .cast("string")
        .alias("tie_break"),
    )
    doc_sizes = materialize(rows.select("source", "n_tokens", "draw"))
    sources = compute_source_weights(doc_sizes, config, F.col("n_tokens"))
    block_counts = sources.select(
        "source", F.ceil(F.col("source_tokens") / config.block_tokens).alias("blocks")
    )

    def assign_blocks(df: DataFrame) -> DataFrame:
        joined = null_safe_join(df, block_counts, ["source"], "inner")
        return joined.withColumn("block", F.pmod("draw", "blocks")).withColumn(
            "key", F.struct("source", "block")
        )

    blocks = (
        assign_blocks(doc_sizes)
        .groupBy("key")
        .agg(F.sum("n_tokens").alias("block_tokens"))
        .select("*", "key.source")
    )
    schedule = _build_epoch_schedule(
        null_safe_join(blocks, sources, ["source"], "inner"), config.seed
    )
    midpoint = F.col("block_start") + F.col("offset") + F.col("n_tokens") / 2
    return (
        assign_blocks(rows)
        .withColumn(
            "offset", _exclusive_running_sum("n_tokens", ["key"], ["draw", "tie_break"])
        )
        .join(schedule, "key")
        .where(midpoint < F.col("budget"))
        .withColumn("position", midpoint / F.col("budget"))
        .select("row.*", *RESULT_COLUMNS)
    )


def _token_count(tokens: Column | None) -> Column:
    return F.greatest(
        (word_token_count() if tokens is None else tokens).cast("long"), F.lit(1)
    )


def _exclusive_running_sum(
    value_col: str, partition_cols: list[str], order_cols: list[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window) - F.col(value_col)


def _bisect_exponent(
    shares: DataFrame, n_sources: int, config: Mix
) -> tuple[float, float]:
    """Return the smallest exponent within the entropy and epoch limits, and its normalisation constant.

    Entropy and epoch count both decrease as the exponent grows. At 1, every source is sampled for `budget`
    epochs, which is within the limit.
    """
    low, high, norm = 0.0, 1.0, 1.0
    for _ in range(_PASSES if n_sources > 1 else 0):
        step = (high - low) / 2**_STEPS_PER_PASS
        exponents = F.transform(
            F.sequence(F.lit(0), F.lit(2**_STEPS_PER_PASS - 1)),
            lambda n: low + n * step,
        )
        raw_weight = F.col("share") ** F.col("exponent")
        candidates = (
            shares.withColumn("exponent", F.explode(exponents))
            .groupBy("exponent")
            .agg(
                F.sum(raw_weight).alias("norm"),
                (
                    F.log(F.sum(raw_weight))
                    - F.sum(raw_weight * F.log(raw_weight)) / F.sum(raw_weight)
                ).alias("entropy"),
                (
                    config.budget
                    * F.max(raw_weight / F.col("share"))
                    / F.sum(raw_weight)
                ).alias("epochs"),
            )
            .where(
                F.col("entropy") <= config.entropy * math.log(n_sources) + _TOLERANCE
            )
            .where(F.col("epochs") <= config.max_epochs + _TOLERANCE)
        )
        high, norm = min(
            candidates.select("exponent", "norm").collect(), default=(high, norm)
        )
        if high == low:
            break
        low = high - step
    return high, norm


def _build_epoch_schedule(blocks: DataFrame, seed: int) -> DataFrame:
    """Return the starting token offset within its source of each (block, epoch) pair that starts within budget."""
    block_epochs = materialize(
        blocks.where("budget > 0")
        .withColumn(
            "epoch", F.expr("explode(sequence(0L, (budget - 1) div source_tokens))")
        )
        .withColumn("turn", F.xxhash64(F.lit(seed), "epoch", "key"))
        .withColumn("stretch", F.shiftright("turn", 64 - _SEGMENT_BITS))
    )
    segment_keys = ["source", "epoch", "stretch"]
    segments = block_epochs.groupBy(*segment_keys).agg(
        F.sum("block_tokens").alias("tokens")
    )
    segments = segments.select(
        *segment_keys,
        _exclusive_running_sum("tokens", ["source", "epoch"], ["stretch"]).alias(
            "before"
        ),
    )
    block_offsets = block_epochs.withColumn(
        "within", _exclusive_running_sum("block_tokens", segment_keys, ["turn", "key"])
    )
    return (
        null_safe_join(block_offsets, segments, segment_keys, "inner")
        .withColumn("block_start", F.expr("epoch * source_tokens + before + within"))
        .where("block_start < budget")
        .select("key", "epoch", "block_start", "budget", "weight", "exponent")
    )
