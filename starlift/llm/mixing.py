"""Temperature mixing: drawing a training corpus in which no source dominates.

A source's weight is its share of the tokens raised to an exponent, normalized. Exponent 1 keeps the
corpus as it is, and 0 makes all sources equal. Each source is cut into blocks, and passes over them
in a new order in every epoch until its part of the budget is spent. Only built-in functions run,
and no text is shuffled unless there are too many sources to broadcast a row for each.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from starlift.llm.expressions import text_or_empty, split_words
from starlift.llm.rows import with_exclusive_prefix_sum
from starlift.operators.joins import coalesce_by_size, lookup_join
from starlift.workspace import materialize

# One aggregate over the sources tries the midpoints of eight halvings at once.
_SEARCH_STEPS = 256
_SEARCH_ROUNDS = 3
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BlockOrder:
    """The order in which a source is read, from `source`, `source_tokens`, `doc_id` and `epoch`."""

    block_tokens: int
    seed: int

    @property
    def draw(self) -> Column:
        """Decides a document's block and its place there."""
        return xxhash64(lit(self.seed), "source", "doc_id")

    @property
    def key(self) -> Column:
        """A document's `source` and `block`. As a struct, it joins even for a null source."""
        blocks = ceil(col("source_tokens") / self.block_tokens)
        return struct("source", pmod(self.draw, blocks).alias("block"))

    def turn(self, key: Column) -> Column:
        """Decides a block's place in an epoch."""
        return xxhash64(lit(self.seed), "epoch", key)

    @property
    def place(self) -> Column:
        """Sorts all uses of a source's documents as they are read."""
        block = self.turn(self.key).alias("turn"), self.key.alias("key")
        return struct("epoch", *block, self.draw.alias("draw"), "doc_id")


@dataclass(frozen=True)
class Mixture:
    """A planned mix.

    `weights` has each `source` with its `source_tokens`, `weight` and `quota` of tokens. `draws`
    has a row for each use of a document: `doc_id`, `source`, `weight`, `n_tokens`, `epoch` (from
    0), `block`, `token_offset` within its source, and `position`. Ordered by `position`, `source`
    and `token_offset`, the blocks interleave so that every long stretch keeps the weights.
    """

    exponent: float
    weights: DataFrame
    draws: DataFrame
    order: BlockOrder

    def documents(self, docs: DataFrame) -> DataFrame:
        """The rows that the mix was planned on, with all their columns, as often as they are drawn.

        A source is read in a fixed order up to its last draw. So that one draw tells how often
        each of its documents is used, and the texts can stay where they are.
        """
        sized = lookup_join(
            self.draws, self.weights.select("source", "source_tokens"), ["source"]
        )
        ends = sized.groupBy("source", "source_tokens").agg(
            F.max(self.order.place).alias("last")
        )
        boxed = docs.select(struct("*").alias("document"), "source", "doc_id")
        drawn = lookup_join(
            boxed, materialize(coalesce_by_size(ends), "ends"), ["source"], "inner"
        )
        drawn = drawn.withColumn("epoch", col("last.epoch"))
        uses = col("epoch") + (self.order.place <= col("last")).cast("int")
        repeated = drawn.select("document", explode(array_repeat(lit(0), uses)))
        return repeated.select("document.*")


def plan_mixture(
    docs: DataFrame,
    *,
    target_entropy: float = 0.98,
    max_epochs: float = 4.0,
    budget: int | None = None,
    tokens: Column | None = None,
    block_tokens: int = 1 << 16,
    seed: int = 0,
) -> Mixture:
    """Plan a mix of `budget` tokens, by default as many as `docs` hold.

    The exponent is lowered from 1 until the weights reach `target_entropy`, a fraction of the
    entropy of equal weights, or until a source would be used more than `max_epochs` times. Each
    source meets its quota to within half a document. A budget beyond `max_epochs` times the corpus
    raises a ValueError. `tokens` counts a row's tokens and defaults to the words of its whole text.

    A null `source` is a source of its own. Rows of a source that share a `doc_id`, null or not, are
    drawn together. Null and empty texts cost nothing and go with their block, but a source without
    any token is left out. Further columns are ignored.
    """
    if tokens is None:
        tokens = F.size(split_words(text_or_empty()))
    sizes = docs.groupBy("source", "doc_id").agg(
        zeroifnull(F.sum(tokens)).alias("n_tokens")
    )
    sizes = materialize(coalesce_by_size(sizes), "sizes")
    sources = sizes.groupBy("source").agg(F.sum("n_tokens").alias("source_tokens"))
    sources = materialize(
        coalesce_by_size(sources.filter(col("source_tokens") > 0)), "sources"
    )

    found = _bisect_exponent(sources, target_entropy, max_epochs, budget)
    weight = F.pow("source_tokens", found.exponent) / found.scale
    quota = F.round(weight * found.budget).cast("long")
    weights = sources.withColumns({"weight": weight, "quota": quota})
    order = BlockOrder(block_tokens, seed)
    return Mixture(
        found.exponent, weights, _sample_documents(sizes, weights, order), order
    )


def _bisect_exponent(
    sources: DataFrame, target_entropy: float, max_epochs: float, budget: int | None
) -> Row:
    """The least `exponent` that exceeds neither limit, with its `scale` and the `budget`.

    Both entropy and the epochs of the smallest source fall as the exponent rises.
    """
    size = col("source_tokens")
    exponent = col("exponent")
    raised = F.pow(size, exponent)
    scale = F.sum(raised)
    tokens = F.sum(size) if budget is None else lit(budget)
    entropy = log(scale) - F.sum(raised * log(raised)) / scale
    repeats_little = tokens * F.max(raised / size) / scale <= max_epochs + _TOLERANCE
    steep_enough = entropy <= target_entropy * log(count("*")) + _TOLERANCE
    measures = (
        scale.alias("scale"),
        tokens.alias("budget"),
        repeats_little.alias("feasible"),
        (repeats_little & steep_enough).alias("within_limits"),
    )

    low, width = 0.0, 1.0
    for _ in range(_SEARCH_ROUNDS):
        width /= _SEARCH_STEPS
        steps = sources.withColumn(
            "step", explode(sequence(lit(0), lit(_SEARCH_STEPS)))
        )
        tried = steps.withColumn("exponent", low + col("step") * width).groupBy(
            exponent
        )
        tried = sorted(tried.agg(*measures).collect())
        if not tried:
            return Row(exponent=1.0, scale=1.0, budget=0)
        first = bisect_left(tried, True, key=lambda row: row.within_limits)
        found = tried[min(first, _SEARCH_STEPS)]
        if not 0 < first <= _SEARCH_STEPS:
            break
        low = found.exponent - width
    if not found.feasible:
        raise ValueError(
            f"{found.budget} tokens are more than {max_epochs} times the corpus"
        )
    return found


def _sample_documents(
    sizes: DataFrame, weights: DataFrame, order: BlockOrder
) -> DataFrame:
    n_tokens = col("n_tokens")
    quota = col("quota")
    source_tokens = col("source_tokens")
    members = lookup_join(sizes, weights, ["source"], "inner").withColumn(
        "key", order.key
    )

    last_epoch = greatest(ceil(quota / source_tokens) - 1, lit(0)).cast("int")
    visits = (
        members.groupBy("key", "source", "source_tokens", "quota")
        .agg(F.sum(n_tokens).alias("size"))
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("turn", order.turn(col("key")))
    )
    visits = with_exclusive_prefix_sum(
        visits, ["source", "epoch"], ["turn", "key"], col("size")
    )
    start = col("epoch") * source_tokens + col("before")
    visits = visits.filter((start <= quota) & (quota > 0)).select(
        "key",
        "epoch",
        start.alias("start"),
        ((start + least(start + col("size"), quota)) / (2 * quota)).alias("position"),
    )

    so_far = F.sum(n_tokens).over(
        Window.partitionBy("key").orderBy(order.draw, "doc_id")
    )
    return (
        members.withColumn("within", so_far - n_tokens)
        .join(visits, "key")
        .withColumn("token_offset", col("start") + col("within"))
        .filter(col("token_offset") + n_tokens / 2 <= quota)
        .select(
            *("doc_id", "source", "weight", "n_tokens"),
            *("epoch", "key.block", "token_offset", "position"),
        )
    )
