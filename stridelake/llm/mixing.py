"""Mix sources to target weights using capped water-filling.

Planning uses only document sizes. The plan has one row per source, and a document's copy count is
derived from that row and a seeded hash of its id, so it is deterministic across reruns and task retries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.llm.ordering import exclusive_cumsum, with_exclusive_cumsum
from stridelake.llm.words import WORD_PATTERN
from stridelake.operators.joins import lookup, repeat_rows
from stridelake.storage.workspace import materialize

# The top 14 bits of the 63-bit sampling hash bucket each source into slots. Only one slot per source is sorted.
_SLOT_SHIFT = 49


@dataclass(frozen=True)
class MixPlan:
    """A data mixing plan. ``sources`` holds each source's ``source_size``, ``target`` and sampling parameters."""

    sources: DataFrame
    seed: int

    def allot(self, doc_sizes: DataFrame) -> DataFrame:
        """Add ``source_size``, ``target``, ``copies`` and words ``taken`` to :func:`compute_document_sizes` output."""
        planned = lookup(
            doc_sizes.withColumn("key", _source_key()), self.sources, "key"
        )
        copies = self._copies(F.col("doc_id"))
        sampled_words = (copies * F.col("size")).alias("taken")
        return planned.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "source",
            copies.alias("copies"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Repeat each row of ``docs``, unchanged, as many times as the plan specifies (possibly zero)."""
        keyed_docs = docs.select(
            _source_key().alias("key"), "doc_id", F.struct("*").alias("row")
        )
        # The sources table is small, so it is broadcast. Above the broadcast threshold, AQE splits skewed sources.
        planned = keyed_docs.join(self.sources, "key").select(
            "row", self._copies(F.col("doc_id")).alias("copies")
        )
        return repeat_rows(planned.filter("copies > 0")).select("row.*")

    def _copies(self, doc_id: Column) -> Column:
        return F.col("epochs") + (
            _sampling_hash(doc_id, self.seed) <= F.col("last_draw")
        ).cast("bigint")


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and ``size`` in words (0 for null text), materialized for reuse."""
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    return materialize(
        docs.select("doc_id", F.col("source").cast("string"), word_count.alias("size"))
    )


def assign_round_robin_weights(
    doc_sizes: DataFrame, weights: tuple[float, ...]
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    ranked = with_exclusive_cumsum(
        doc_sizes.select("source").distinct(),
        "rank",
        F.lit(1),
        F.col("source").asc_nulls_last(),
    )
    return ranked.select(
        "source",
        F.lit(list(weights))[(F.col("rank") % len(weights)).cast("int")].alias(
            "weight"
        ),
    )


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1,
    max_epochs: float = 3,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``budget`` times the corpus word count across sources by ``weights`` (``source``, ``weight``).

    Each target is capped at ``max_epochs`` times its source's size; if every source is capped, the mix
    falls short of its budget. Each document is included once per full epoch of its source. The remainder
    is sampled in seeded random order, meeting the target to within half a document.

    Null is treated as a regular source. Sources with no positive weight or no words get no allocation.
    Duplicate rows count separately; rows with the same id, including null, have the same sampling hash.
    """
    if budget < 0 or max_epochs < 0:
        raise ValueError("budget and max_epochs must not be negative")
    hashed_docs = doc_sizes.select(
        _source_key().alias("key"),
        "size",
        _sampling_hash(F.col("doc_id"), seed).alias("draw"),
    )
    hashed_docs = hashed_docs.withColumn("slot", F.shiftright("draw", _SLOT_SHIFT))
    slot_sizes = materialize(
        hashed_docs.groupBy("key", "slot").agg(F.sum("size").alias("slot_size"))
    )
    source_weights = weights.groupBy(_source_key().alias("key")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = (
        slot_sizes.groupBy("key")
        .agg(F.sum("slot_size").alias("source_size"))
        .join(source_weights, "key", "left")
    )
    sources = materialize(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )

    cap = F.col("source_size") * float(max_epochs)
    targets = (
        sources.withColumn(
            "target",
            F.least(cap, F.col("weight") * _solve_water_filling(sources, cap, budget)),
        )
        .withColumn(
            "epochs",
            F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)),
        )
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    )
    planned = targets.join(
        _compute_sampling_cutoffs(
            hashed_docs, slot_sizes, targets.select("key", "rest").filter("rest > 0")
        ),
        "key",
        "left",
    )
    return MixPlan(materialize(planned.drop("rest").fillna(-1, ["last_draw"])), seed)


def _solve_water_filling(sources: DataFrame, cap: Column, budget: float) -> float:
    """Solve for words per unit of weight. Each iteration clamps sources to their cap and redistributes the excess."""
    level = 0.0
    while True:
        is_capped = F.col("weight") * level > cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_level = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _compute_sampling_cutoffs(
    hashed_docs: DataFrame, slot_sizes: DataFrame, remainders: DataFrame
) -> DataFrame:
    """Return the maximum sampling hash included in each source's fractional epoch."""
    preceding_words = exclusive_cumsum(
        "slot_size", Window.partitionBy("key").orderBy("slot")
    )
    boundary_slots = slot_sizes.join(remainders, "key").withColumn(
        "rest", F.col("rest") - preceding_words
    )
    boundary_slots = materialize(
        boundary_slots.filter("rest >= 0 AND rest < slot_size")
    )
    candidates = lookup(hashed_docs, boundary_slots, ["key", "slot"]).groupBy(
        "key", "slot", "rest", "draw"
    )
    midpoint = (
        exclusive_cumsum("size", Window.partitionBy("key").orderBy("draw"))
        + F.col("size") / 2
    )
    cutoff = F.when(midpoint < F.col("rest"), F.col("draw")).otherwise(
        F.shiftleft("slot", _SLOT_SHIFT) - 1
    )
    candidate_cutoffs = candidates.agg(F.sum("size").alias("size")).select(
        "key", cutoff.alias("reach")
    )
    return candidate_cutoffs.groupBy("key").agg(F.max("reach").alias("last_draw"))


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source"))


def _sampling_hash(doc_id: Column, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id.cast("bigint")), 1)
