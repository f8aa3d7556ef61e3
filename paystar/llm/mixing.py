"""Mix sources with temperature-scaled sampling weights, using only DataFrame functions.

A source with a fraction ``p`` of all tokens gets a weight proportional to ``p ** exponent``. An
exponent of 1 keeps the original proportions, and 0 weights all sources equally. Each source then
fills its quota of the token budget by iterating over blocks of documents, reshuffled every epoch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from paystar.llm.frames import unique_column_name
from paystar.operators.relational import skew_safe_join
from paystar.operators.running import Ordering
from paystar.sources.folders import materialize

MIX_COLUMNS = ("n_tokens", "weight", "epoch", "position")

# Each pass over the sources evaluates every midpoint of the next five bisection steps.
_STEPS_PER_PASS = 1 << 5
_PASSES = 4
# Floating-point sums are order-dependent, so round weights and limits to this many digits.
_ROUNDING_DIGITS = 12


@dataclass(frozen=True)
class MixConfig:
    """Settings for the mix. ``max_epochs`` takes precedence if it conflicts with ``min_entropy``.

    Attributes:
        min_entropy: Target entropy of the weights, as a fraction of the uniform entropy.
        max_epochs: Maximum number of passes over any source. Must be at least ``budget``.
        budget: Number of output tokens, as a multiple of the corpus token count.
        block_documents: Approximate number of documents per block.
        seed: Seed for block assignment and shuffle order.
    """

    min_entropy: float = 0.95
    max_epochs: float = 4.0
    budget: float = 1.0
    block_documents: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.min_entropy <= 1:
            raise ValueError("min_entropy must be between 0 and 1")
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError("the budget must be positive and within max_epochs")
        if self.block_documents < 1:
            raise ValueError("a block needs at least one document")


def word_count(text_col: str) -> Column:
    """Count words separated by ASCII whitespace, as a proxy for the token count."""
    return regexp_count(col(text_col).cast("string"), lit(r"\S+"))


def mix_sources(
    docs: DataFrame,
    config: MixConfig = MixConfig(),
    *,
    tokens: Column | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Sample documents to match each source's weight, returning one row per occurrence.

    Each source stops at the document boundary closest to its quota, and repeats no document until
    all have been sampled. A null source is treated as its own source. Documents with no tokens are
    never sampled. Rows with null or duplicate ids are sampled like any other. The result does not
    depend on partitioning.

    Args:
        docs: The input documents.
        config: The entropy and epoch limits and the token budget.
        tokens: Token count per document. Defaults to the :func:`word_count` of ``text``.
        id_col: Column hashed to assign each document to a block.
        source_col: Column identifying each document's source.

    Returns:
        All columns of ``docs`` plus the following, which replace columns of the same name:
        ``n_tokens``, the source's ``weight``, the zero-based ``epoch``, and the ``position`` in the
        mix, from 0 to 1. When sorted by position, any contiguous range of rows contains the sources
        in proportion to their weights.
    """
    token_count = greatest(
        (word_count("text") if tokens is None else tokens).cast("long"), lit(0)
    )
    hash_key = coalesce(col(id_col).cast("string"), token_count.cast("string"))
    row_col = unique_column_name(docs, "row")
    sized_docs = docs.select(
        struct(col(source_col).cast("string").alias("name")).alias("source"),
        xxhash64(lit(config.seed), hash_key).alias("draw"),
        token_count.alias("n_tokens"),
        struct("*").alias(row_col),
    )
    with_blocks = _assign_blocks(sized_docs, config)
    blocks = materialize(
        with_blocks.groupBy("source", "block").agg(F.sum("n_tokens").alias("tokens"))
    )
    sources = materialize(blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")))
    schedule = _schedule_blocks(blocks, source_weights(sources, config), config)

    block_window = Window.partitionBy("source", "block").orderBy("draw", "n_tokens")
    running_tokens = F.sum("n_tokens").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = with_blocks.withColumn("offset", running_tokens - col("n_tokens"))
    sampled = with_offsets.join(schedule, ["source", "block"]).filter(
        "n_tokens > 0 AND start + offset + n_tokens / 2 <= quota"
    )
    sampled = sampled.withColumn("position", expr("(start + offset) / quota"))
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in MIX_COLUMNS
    ]
    return sampled.select(
        *(col(row_col)[name].alias(name) for name in passthrough_cols), *MIX_COLUMNS
    )


def source_weights(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``exponent``, ``weight`` and token ``quota`` columns for sources with ``tokens > 0``.

    Uses the largest exponent that meets ``min_entropy``, unless the smallest source would then
    exceed ``max_epochs``. Both entropy and epochs decrease as the exponent grows, so it is found by
    bisection. Only aggregates are collected to the driver, regardless of the number of sources.
    """
    sources = sources.filter("tokens > 0")
    num_sources, total_tokens, min_tokens = sources.selectExpr(
        "count(*)", "sum(tokens)", "min(tokens)"
    ).first()

    def is_high_enough(exponent: float, normaliser: float, entropy: float) -> bool:
        epochs = (
            config.budget * (min_tokens / total_tokens) ** (exponent - 1) / normaliser
        )
        within_epoch_limit = round(epochs, _ROUNDING_DIGITS) <= config.max_epochs
        return (
            within_epoch_limit
            and round(entropy, _ROUNDING_DIGITS) <= config.min_entropy
        )

    share = col("tokens") / (total_tokens or 1)
    exponent, normaliser = (
        _bisect_exponent(sources, share, is_high_enough)
        if num_sources > 1
        else (1.0, 1.0)
    )
    weight = F.pow(share, exponent) / float(f"{normaliser:.{_ROUNDING_DIGITS}e}")
    quota = F.round(weight * (config.budget * (total_tokens or 0))).cast("long")
    return sources.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": quota}
    )


def _bisect_exponent(
    sources: DataFrame,
    share: Column,
    is_high_enough: Callable[[float, float, float], bool],
) -> tuple[float, float]:
    """Return the lowest exponent satisfying ``is_high_enough`` (1 if none) and its normaliser.

    The normaliser is the sum of ``share ** exponent`` over all sources.
    """
    low, step = 0.0, 1.0
    for _ in range(_PASSES):
        step /= _STEPS_PER_PASS
        trials = sources.select(
            share.alias("share"),
            explode(sequence(lit(0), lit(_STEPS_PER_PASS))).alias("trial"),
        ).select("share", (low + step * col("trial")).alias("exponent"))
        powers = trials.withColumn("power", F.pow("share", "exponent")).groupBy(
            "exponent"
        )
        entropy_sql = (
            "(ln(sum(power)) - sum(power * ln(power)) / sum(power)) / ln(count(*))"
        )
        results = sorted(powers.agg(F.sum("power"), expr(entropy_sql)).collect())
        exponent, normaliser, _ = next(
            (row for row in results if is_high_enough(*row)), results[-1]
        )
        low = max(exponent - step, 0.0)
    return exponent, normaliser


def _assign_blocks(sized_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Assign each document to a block by hash. Blocks stay small regardless of source size."""
    num_blocks = ceil(count("*") / config.block_documents).alias("blocks")
    block_counts = materialize(sized_docs.groupBy("source").agg(num_blocks))
    return skew_safe_join(sized_docs, block_counts, "source").withColumn(
        "block", pmod("draw", "blocks")
    )


def _schedule_blocks(
    blocks: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return a row per scheduled block and epoch, with its ``start`` token offset in the source."""
    weights = weights.filter("quota > 0").withColumnRenamed("tokens", "source_tokens")
    block_epochs = skew_safe_join(blocks, weights, "source").withColumn(
        "epoch", expr("explode(sequence(0, int((quota - 1) DIV source_tokens)))")
    )
    block_epochs = block_epochs.withColumn(
        "turn", xxhash64(lit(config.seed), "source", "epoch", "block")
    )
    permutation = Ordering(
        ["source", "epoch"], ["turn", "block"], shiftright("turn", 54)
    )
    with_prefix_sums = permutation.sum_before(block_epochs, "tokens", col("tokens"))
    with_start = with_prefix_sums.withColumn(
        "start", expr("epoch * source_tokens + tokens_before")
    )
    return with_start.filter("start < quota").select(
        "source", "block", "epoch", "start", "quota", "weight"
    )
