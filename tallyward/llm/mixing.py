"""Mix sources to target weights, keeping the same proportions throughout the training stream.

Each source's documents are shuffled, concatenated, repeated for each additional epoch, and split into blocks with a
fixed word count. Stream slots are assigned to sources by mapping van der Corput points through the cumulative
weights, and a source's n-th slot gets its n-th block. Only DataFrame functions are used, and planning the
mix shuffles no text.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    isnull,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    shiftright,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tallyward.llm.corpus import (
    document_key,
    select_documents,
    text_or_empty,
    word_count,
)
from tallyward.operators.ordered import add_window_columns
from tallyward.operators.skew import KeySkewProfile, skew_join, ensure_skew_profile
from tallyward.session import get_shuffle_partitions
from tallyward.storage.workspace import materialize_with_count, materialize_with_metrics

BLOCK_WORDS = 2048
_RANGES_PER_TASK = 4
_MIN_CELLS = 1024

# Weights by source name, or a sequence that is cycled over the sources in name order.
Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. `sources` has each source's `weight`, number of `blocks`, and `source_size` and `target` in words."""

    sources: DataFrame
    block_words: int
    _sizes: DataFrame
    _by_source: KeySkewProfile
    _source_count: int
    _block_count: int

    def schedule(self) -> DataFrame:
        """Return the stream layout, with one row per document segment.

        Each row places `n_words` words of `doc_id`, starting from `first_word`, at `offset` in block number `slot`.
        Slots are numbered consecutively from 0. All blocks are full, except each source's last.
        """
        return self._pieces().select(
            "slot",
            "offset",
            "origin.source",
            "key.doc_id",
            "epoch",
            "first_word",
            "n_words",
        )

    def usage(self) -> DataFrame:
        """Return each row's `doc_id`, `size`, `source_size`, `target`, words `taken` across all epochs, and `source`."""
        words_used = self._pieces().groupBy("row").agg(F.sum("n_words").alias("taken"))
        doc_usage = (
            self._with_sources().join(words_used, "row", "left").fillna({"taken": 0})
        )
        return doc_usage.select(
            "key.doc_id", "size", "source_size", "target", "taken", "origin.source"
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the selected `docs` with all their columns, once for each epoch that includes them.

        Texts are never truncated: the one copy per source that crosses the target is kept if at least half of it is used.
        """
        epoch_usage = (
            self._pieces()
            .groupBy("row", "key", "size", "epoch")
            .agg(F.sum("n_words").alias("taken"))
        )
        copy_counts = (
            epoch_usage.filter("2 * taken >= size")
            .groupBy("key")
            .agg(F.count("*").alias("copies"))
        )
        return select_documents(docs, copy_counts)

    def _with_sources(self) -> DataFrame:
        return skew_join(
            self._sizes,
            self.sources.drop("source"),
            self._by_source,
            spread_by=["row"],
            how="inner",
        )

    def _pieces(self) -> DataFrame:
        return self._blocks().join(self._slots(), ["origin", "rank"])

    def _blocks(self) -> DataFrame:
        """Return the document segments in each block, where `rank` is the block's index within its source."""
        range_bits = (
            _RANGES_PER_TASK * get_shuffle_partitions(self._sizes.sparkSession)
        ).bit_length()
        range_id = shiftright("draw", 64 - range_bits)
        with_offsets = _with_prefix_sums(
            self._with_sources().filter("size > 0"),
            range_id,
            ["draw", "key", "row"],
            col("size"),
        )
        block_words = self.block_words
        return (
            with_offsets.filter("before < quota")
            .selectExpr(
                "*",
                "explode(sequence(0L, (quota - before - 1) DIV source_size)) AS epoch",
            )
            .selectExpr("*", "epoch * source_size + before AS start")
            .selectExpr("*", "least(start + size, quota) AS stop")
            .selectExpr(
                "*",
                f"explode(sequence(start DIV {block_words}, (stop - 1) DIV {block_words})) AS rank",
            )
            .selectExpr("*", f"greatest(start, rank * {block_words}) AS position")
            .selectExpr(
                *("origin", "rank", "row", "key", "size", "epoch"),
                f"position % {block_words} AS offset",
                "position - start AS first_word",
                f"least(stop, (rank + 1) * {block_words}) - position AS n_words",
            )
        )

    def _slots(self) -> DataFrame:
        """Assign each `slot` to a source and compute its `rank` among that source's slots."""
        spark = self.sources.sparkSession
        num_blocks = self._block_count
        # Binning turns the range join on cumulative weights into an equi-join with at most two comparisons per slot.
        cell_size = max(1, num_blocks // max(self._source_count, _MIN_CELLS))
        intervals = self.sources.filter("blocks > 0").selectExpr(
            *("origin", "blocks", "blocks_through"),
            f"explode(sequence((blocks_through - blocks) DIV {cell_size}, (blocks_through - 1) DIV {cell_size})) AS cell",
        )
        points = _van_der_corput(
            spark.range(1 << max(num_blocks - 1, 0).bit_length()), num_blocks
        )
        candidates = points.selectExpr("*", f"point DIV {cell_size} AS cell").join(
            intervals, "cell"
        )
        slots = candidates.filter(
            "point >= blocks_through - blocks AND point < blocks_through"
        ).select("origin", "slot")
        range_id = expr(
            f"slot DIV {1 + num_blocks // (_RANGES_PER_TASK * get_shuffle_partitions(spark))}"
        )
        return _with_prefix_sums(slots, range_id, ["slot"], lit(1)).withColumnRenamed(
            "before", "rank"
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_epochs: float = 3,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Plan a stream of `fraction` times the word count of (doc_id, text, source), split among the sources by weight.

    Each source is capped at `max_epochs` times its size; any shortfall is redistributed to the others by weight, up to
    their caps. Each contributes its target, rounded to whole words. A source missing from a mapping has weight 0.
    The result is deterministic for the same rows and `seed`, regardless of partitioning.

    Null counts as a source and sorts last. A null or blank text has size 0 and is never selected, and a long one spans
    multiple blocks. Every row counts, even with a null or duplicate doc_id. Empty input gives an empty mix, and other
    columns are ignored.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(*weight_values, fraction, max_epochs) < 0
        or block_words < 1
    ):
        raise ValueError(
            "a mix needs weights, a share and epochs that aren't negative, and blocks of a word or more"
        )
    word_counts = docs.select(
        document_key().alias("key"),
        # Wrap the source in a struct to make the join key null-safe.
        struct(col("source").cast("string").alias("source")).alias("origin"),
        word_count(text_or_empty()).alias("size"),
        monotonically_increasing_id().alias("row"),
    )
    doc_sizes, row_count = materialize_with_count(
        word_counts.withColumn("draw", xxhash64(lit(seed), "key"))
    )
    source_sizes, source_count = materialize_with_count(
        doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    )
    targets = _compute_source_targets(
        source_sizes, source_count, weights, fraction, max_epochs, block_words
    )
    sources, num_blocks = materialize_with_metrics(targets, F.sum("blocks"))
    return MixPlan(
        sources,
        block_words,
        doc_sizes,
        ensure_skew_profile(doc_sizes, ["origin"], row_count),
        source_count,
        num_blocks or 0,
    )


def _compute_source_targets(
    source_sizes: DataFrame,
    source_count: int,
    weights: Weights,
    fraction: float,
    max_epochs: float,
    block_words: int,
) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until the budget is met or all sources are capped.

    Sources reach their caps in order of cap / weight. Assuming that all sources before a given one are capped yields
    a lower bound on the water level, and the largest of these bounds is exact.
    """
    sources = source_sizes.selectExpr(
        "*", "origin.source", "origin.source IS NULL AS unnamed", "0 AS corpus"
    )
    corpus_profile = ensure_skew_profile(sources, ["corpus"], source_count)
    numbered = add_window_columns(
        sources, corpus_profile, ["unnamed", "source"], running={"number": lit(1)}
    )
    weighted = numbered.withColumns(
        {
            "weight": _source_weight(weights),
            "cap": col("source_size") * float(max_epochs),
        }
    )
    running_totals = add_window_columns(
        weighted.selectExpr(
            "*", "weight = 0 AS unused", "try_divide(cap, weight) AS full_at"
        ),
        corpus_profile,
        ["unused", "full_at", "number"],
        running={"caps_through": col("cap"), "weights_through": col("weight")},
        totals={"words": col("source_size"), "weights": col("weight")},
    )
    level = expr(
        f"try_divide({fraction}D * words - (caps_through - cap), weights - weights_through + weight)"
    )
    (max_level,) = running_totals.filter("weight > 0").agg(F.max(level)).first()
    targets = (
        weighted.withColumn("target", least("cap", col("weight") * (max_level or 0.0)))
        .withColumn("quota", least(F.round("target").cast("long"), floor("cap")))
        .withColumn("blocks", expr(f"(quota + {block_words - 1}) DIV {block_words}"))
    )
    cumulative = add_window_columns(
        targets, corpus_profile, ["number"], running={"blocks_through": col("blocks")}
    )
    return cumulative.select(
        "origin",
        "source",
        "source_size",
        "weight",
        "target",
        "quota",
        "blocks",
        "blocks_through",
    )


def _source_weight(weights: Weights) -> Column:
    if not isinstance(weights, Mapping):
        return lit([float(weight) for weight in weights])[
            ((col("number") - 1) % len(weights)).cast("int")
        ]
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = map_from_arrays(
        lit(list(named_weights)).cast("array<string>"),
        lit(list(named_weights.values())),
    )
    weight = when(isnull("source"), float(weights.get(None, 0))).otherwise(
        try_element_at(weight_map, "source")
    )
    return coalesce(weight, lit(0.0))


def _van_der_corput(indices: DataFrame, count: int) -> DataFrame:
    """Return each `point` below `count` with its position, `slot`, in van der Corput order.

    The point at index `id` is the bit reversal of `id`. The points below `count` form one run per set bit of
    `count`. The sequence visits each run at a fixed stride, so preceding points can be counted without a scan.
    """
    num_bits = max(count - 1, 0).bit_length()
    reversal_terms = (
        f"shiftleft(shiftright(id, {bit}) & 1, {num_bits - 1 - bit})"
        for bit in range(num_bits)
    )
    slot_terms = []
    for bit in (bit for bit in range(num_bits + 1) if count >> bit & 1):
        run_start = count >> (bit + 1) << (bit + 1)
        stride = 1 << (num_bits - bit)
        first_index = int(f"{run_start:0{num_bits}b}"[::-1], 2)
        slot_terms.append(f"(id + {stride - 1 - first_index}L) DIV {stride}L")
    points = indices.selectExpr(
        f"{' + '.join(['0L', *reversal_terms])} AS point",
        f"{' + '.join(['0L', *slot_terms])} AS slot",
    )
    return points.filter(col("point") < count)


def _with_prefix_sums(
    df: DataFrame, range_id: Column, order_cols: Sequence[str], amount: Column
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `amount` within each source.

    `range_id` must be non-decreasing in the sort order, and splits every source into a few ranges per task. Ranges are
    summed independently and offset by the totals of the preceding ones, so no task processes a whole source.
    """
    df = df.withColumns({"stretch": range_id, "amount": amount})
    range_totals = df.groupBy("origin", "stretch").agg(F.sum("amount").alias("amount"))

    def sum_preceding(*partition_cols: str, by: Sequence[str]) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("amount").over(window) - col("amount")

    range_offsets = range_totals.select(
        "origin", "stretch", sum_preceding("origin", by=["stretch"]).alias("carry")
    )
    prefix_sum = col("carry") + sum_preceding("origin", "stretch", by=order_cols)
    return (
        df.join(range_offsets, ["origin", "stretch"])
        .withColumn("before", prefix_sum)
        .drop("stretch", "amount", "carry")
    )
