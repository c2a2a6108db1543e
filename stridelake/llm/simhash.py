"""SimHash fingerprints (Charikar, 2002) and near-duplicate search by Hamming distance (Manku et al., 2007).

Uses only built-in Spark functions, so no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.quoting import column
from stridelake.llm.batches import passthrough_columns, sanitize_text
from stridelake.llm.words import WORD_PATTERN
from stridelake.operators.joins import prefilter_by_key, repeat_rows
from stridelake.storage.workspace import materialize

BITS = 64

# Number of blocks in each hash table's key; at radius 3 they cover half of the bits.
_KEY_BLOCKS = 3

# Fingerprints that share a key are split into pages of roughly this size.
PAGE_SIZE = 256

_MAX_WEIGHTED_LENGTH = 12
_HALF_BITS = BITS // 2


def compute_fingerprints(
    docs: DataFrame, keep: Iterable[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and a 64-bit ``fingerprint`` for each row.

    Each distinct lowercased word casts a weighted vote on every bit: positive if the bit is set in its hash,
    negative otherwise. The weight increases with the word's log frequency and its length. Length is a proxy
    for rarity, so a fingerprint depends only on its own text and stays valid as the corpus grows.

    Ties resolve to 0, so a text with no words has fingerprint 0. Duplicate rows and null ids are preserved.
    """
    keep_cols = passthrough_columns(keep, ["fingerprint"])
    aliases = [f"_{i}" for i in range(len(keep_cols))]
    text_df = docs.select(
        *(column(old).alias(new) for old, new in zip(keep_cols, aliases)),
        sanitize_text().alias("text"),
    )
    words = F.sort_array(F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0))
    terms = _compute_term_weights(
        text_df.select(
            *aliases, F.xxhash64("text").alias("digest"), words.alias("words")
        )
    )

    # Each sum packs the votes for two bits, one per 32-bit half. A text's terms share a task and are summed map-side.
    positive_votes = [
        F.expr(f"sum((shiftright(hash, {bit}) & {1 << _HALF_BITS | 1}) * weight)")
        for bit in range(_HALF_BITS)
    ]
    votes_df = terms.groupBy(*aliases, "digest").agg(
        F.array(*positive_votes).alias("ayes"),
        F.sum("weight").alias("cast"),
        F.count_if("opens_text").alias("copies"),
    )
    fingerprint = F.aggregate(
        F.sequence(F.lit(BITS - 1), F.lit(0)),
        F.lit(0).cast("bigint"),
        lambda acc, bit: F.shiftleft(acc, 1).bitwiseOR(
            F.when(2 * _positive_votes_for_bit(bit) > F.col("cast"), 1).otherwise(0)
        ),
    )
    return repeat_rows(
        votes_df.select(*aliases, fingerprint.alias("fingerprint"), "copies")
    ).toDF(*keep_cols, "fingerprint")


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints. Unrelated texts score about 0.5."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / BITS


def summarize_neighbours(
    fingerprints: DataFrame, radius: int = 3, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Summarize the rows within Hamming distance ``radius`` of each distinct ``fingerprint``.

    ``n_near`` is the number of those rows, minus one for the fingerprint itself, and ``least_near_id`` is their
    minimum ``doc_id``. The output size stays linear regardless of how many neighbours there are.
    """
    groups = _group_by_fingerprint(fingerprints)
    neighbours_df = _find_near_groups(groups, radius, page_size).select(
        "fingerprint",
        F.array_min("close.doc_id").alias("doc_id"),
        F.aggregate(
            "close.copies",
            F.lit(0).cast("bigint"),
            lambda total, copies: total + copies,
        ).alias("copies"),
    )
    aggregations = (F.sum("copies") - 1).alias("n_near"), F.min("doc_id").alias(
        "least_near_id"
    )
    return groups.union(neighbours_df).groupBy("fingerprint").agg(*aggregations)


def find_near_fingerprint_pairs(
    fingerprints: DataFrame, radius: int = 3, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the distinct pairs with ``fingerprint < other`` and a Hamming ``distance`` of at most ``radius``."""
    neighbours_df = _find_near_groups(
        _group_by_fingerprint(fingerprints), radius, page_size
    )
    pairs = neighbours_df.select(
        "fingerprint", F.explode("close.fingerprint").alias("other")
    ).filter("fingerprint < other")
    return pairs.withColumn(
        "distance", F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    )


def _compute_term_weights(df: DataFrame) -> DataFrame:
    """Explode the sorted ``words`` into one weighted row per distinct word, or one zero-weight row if empty."""
    words = F.col("words")
    bounds = F.col("bounds")
    run = F.col("run")
    positions = F.sequence(F.lit(0), F.size(words))
    run_boundaries = F.filter(
        positions, lambda i: ~F.get(words, i).eqNullSafe(F.get(words, i - 1))
    )
    runs = F.transform(
        F.slice(bounds, 2, F.size(bounds)),
        lambda end, i: F.struct(
            words[end - 1].alias("word"), (end - bounds[i]).alias("count")
        ),
    )
    other_cols = [name for name in df.columns if name != "words"]
    weight = F.floor(F.log2(2 * run["count"] + 1)) * F.least(
        F.char_length(run["word"]), F.lit(_MAX_WEIGHTED_LENGTH)
    )
    return (
        df.withColumn("bounds", run_boundaries)
        .select(*other_cols, F.posexplode_outer(runs).alias("number", "run"))
        .select(
            *other_cols,
            (F.coalesce("number", F.lit(0)) == 0).alias("opens_text"),
            F.xxhash64(run["word"]).alias("hash"),
            F.when(run.isNotNull(), weight).otherwise(0).alias("weight"),
        )
    )


def _positive_votes_for_bit(bit: Column) -> Column:
    return F.call_function(
        "shiftright", F.col("ayes")[bit % _HALF_BITS], bit - bit % _HALF_BITS
    ).bitwiseAND((1 << _HALF_BITS) - 1)


def _group_by_fingerprint(fingerprints: DataFrame) -> DataFrame:
    """Aggregate to one row per distinct fingerprint, so duplicate texts do not skew the hash buckets."""
    grouped = fingerprints.filter("fingerprint IS NOT NULL").groupBy("fingerprint")
    return materialize(
        grouped.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )


def _table_masks(radius: int) -> list[int]:
    """Return a signed 64-bit key mask for each hash table, one per combination of ``_KEY_BLOCKS`` blocks.

    Fingerprints within ``radius`` bits match on at least ``_KEY_BLOCKS`` blocks, so they share a key in some table.
    """
    if not 0 <= radius <= BITS - _KEY_BLOCKS:
        raise ValueError(f"radius must be from 0 to {BITS - _KEY_BLOCKS}")
    num_blocks = radius + _KEY_BLOCKS
    block_masks = [
        (1 << BITS * (block + 1) // num_blocks) - (1 << BITS * block // num_blocks)
        for block in range(num_blocks)
    ]
    return [
        mask - (mask >> BITS - 1 << BITS)
        for mask in map(sum, combinations(block_masks, _KEY_BLOCKS))
    ]


def _find_near_groups(groups: DataFrame, radius: int, page_size: int) -> DataFrame:
    """Return rows with a ``fingerprint`` and a ``close`` array holding a subset of its neighbouring groups.

    Each neighbour is emitted from only one hash table.
    """
    masks = F.array(*(F.lit(mask).cast("bigint") for mask in _table_masks(radius)))
    entries = groups.withColumn("mask", F.explode(masks))
    entries = entries.withColumn(
        "key", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    )
    shared_keys = entries.groupBy("key").count().filter("count > 1")
    shared_keys = materialize(
        shared_keys.select("key", F.ceil(F.col("count") / page_size).alias("pages"))
    )
    candidates_df = prefilter_by_key(entries, "key", shared_keys, "key").join(
        shared_keys, "key"
    )
    pages = candidates_df.groupBy(
        "key", F.pmod(F.xxhash64("fingerprint"), F.col("pages")).alias("page")
    ).agg(F.collect_list(F.struct("fingerprint", "doc_id", "copies")).alias("listed"))

    def is_neighbour(candidate: Column) -> Column:
        diff_bits = candidate["fingerprint"].bitwiseXOR(F.col("fingerprint"))
        first_matching_mask = F.get(
            F.filter(masks, lambda mask: mask.bitwiseAND(diff_bits) == 0), 0
        )
        return F.bit_count(diff_bits).between(1, radius) & (
            first_matching_mask == F.col("mask")
        )

    probes = candidates_df.withColumn(
        "page", F.explode(F.sequence(F.lit(0), F.col("pages") - 1))
    )
    return probes.join(pages, ["key", "page"]).select(
        "fingerprint", F.filter("listed", is_neighbour).alias("close")
    )
