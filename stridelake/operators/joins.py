"""Skew-resistant joins for data in which one key has a large share of the rows.

Each returns exactly the same rows as the plain join; only the distribution of work differs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions.clock import time_bucket
from stridelake.functions.quoting import column, identifier
from stridelake.operators.frames import (
    get_broadcast_threshold,
    fits_broadcast,
    create_literal_df,
    is_parquet_scan,
    get_shuffle_partitions,
    union_all,
)
from stridelake.operators.lanes import (
    SENDER_STRETCH_BITS,
    STRETCH_BITS,
    join_in_buckets,
    estimate_num_partitions,
)

# Number of salt values per key in a lookup, which is also the replication factor of the lookup table.
SALTS, LARGE_TABLE_SALTS = 8, 2

# How much larger a table of timestamps and counts can be in memory than in Parquet.
_LARGE_TABLE_EXPANSION = 8

# Target rows per salt bucket of a hot key, so that joining a left and a right bucket yields about a million rows.
ROWS_PER_SALT_BUCKET = 1024

# The hot key list is broadcast. A key beyond this limit produces less than 1 / MAX_SALTED_KEYS of the output.
MAX_SALTED_KEYS = 10_000

# Rows with more copies than this are split into blocks of at most this size and spread across tasks.
COPIES_PER_TASK = 256

_SAMPLES_PER_SALT_BUCKET = 16
SAMPLE_FRACTION = _SAMPLES_PER_SALT_BUCKET / ROWS_PER_SALT_BUCKET

_REPEAT_BLOCK = 4096
_BITMAP_ROW_BYTES = 24


def lookup(
    rows: DataFrame, keys: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join skewed ``rows`` to a much smaller lookup table, ``keys``, which has one or a few rows per join key.

    ``keys`` is broadcast if it is small enough. Otherwise this is a :func:`salted_join`; inner and semi joins on a
    single string key first drop most unmatched rows, as in :func:`prefilter_by_key`. ``how`` is inner, left, semi
    or anti. For a single string key read directly from Parquet, all but anti joins salt only the hot keys. The
    result has the columns of ``rows`` in their original order, followed by those that ``keys`` adds.
    """
    if fits_broadcast(keys):
        return _restore_column_order(rows, rows.join(F.broadcast(keys), on, how))
    is_string_key = _is_single_string_key(on, rows, keys)
    join_fn = (
        _join_with_salted_hot_keys
        if is_string_key and how != "anti" and is_parquet_scan(rows)
        else salted_join
    )
    if is_string_key and how in ("inner", "semi") and _can_broadcast_bitmap(rows):
        rows = _join_bitmap(rows, on, keys, on, "semi")
    # A shuffle hash join avoids a sort, which would spill to disk and break session locality.
    return join_fn(rows, keys.hint("shuffle_hash"), on, how)


def lookup_large(
    rows: DataFrame, keys: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join like :func:`lookup` when ``keys`` is about as large as ``rows``, and so costly to replicate or broadcast."""
    if fits_broadcast(keys, _LARGE_TABLE_EXPANSION):
        return _restore_column_order(rows, rows.join(F.broadcast(keys), on, how))
    return salted_join(rows, keys.hint("merge"), on, how, LARGE_TABLE_SALTS)


def salted_join(
    rows: DataFrame,
    keys: DataFrame,
    on: str | list[str],
    how: str = "inner",
    salts: int = SALTS,
) -> DataFrame:
    """Join with ``keys`` replicated ``salts`` times, distributing each key's ``rows`` across the replicas.

    A few salts are enough on any cluster. Salting gives an aggregated ``keys`` its own exchange,
    which lets adaptive query execution (AQE) split any remaining skewed partitions as finely as needed.
    All rows of an input partition share one salt, so adjacent rows stay together and compress well.
    """
    salted_rows = rows.withColumn("_salt", F.spark_partition_id() % salts)
    replicated_keys = keys.withColumn("_salt", _explode_range(F.lit(salts)))
    joined = salted_rows.join(
        replicated_keys, [on, "_salt"] if isinstance(on, str) else [*on, "_salt"], how
    )
    return _restore_column_order(rows, joined.drop("_salt"))


def pair_on(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    stripe_rows: int = ROWS_PER_SALT_BUCKET,
    samples: Sequence[DataFrame] = (),
    time: str | None = None,
) -> DataFrame:
    """Run a many-to-many inner join of two large tables.

    AQE detects skew by input bytes, so it misses keys whose few megabytes fan out into billions of rows.
    The output per key is therefore estimated from a sample of both sides. If any key has a high fan-out,
    the join's partitions are not coalesced. The hottest keys are also split into salt buckets of about
    ``stripe_rows`` rows on each side, and every combination of a left and a right bucket is joined separately.

    ``samples`` may supply a ``SAMPLE_FRACTION`` sample of each side, if the caller has cheaper or better ones.
    If ``time`` names one of the join keys, rows are shuffled by its time bucket; see :mod:`stridelake.operators.lanes`.
    """
    left, right = left.dropna(subset=on), right.dropna(subset=on)
    num_partitions, fraction = get_shuffle_partitions(left.sparkSession), min(
        1.0, _SAMPLES_PER_SALT_BUCKET / stripe_rows
    )
    samples = samples or [
        side.sample(fraction, seed) for seed, side in enumerate((left, right))
    ]
    hot_keys_df = _find_hot_keys(
        *samples, on, fraction * stripe_rows, max_stripes=num_partitions
    )
    hot_keys = [row.asDict() for row in hot_keys_df.take(MAX_SALTED_KEYS)]
    partition_keys = _locality_keys(on, time, hot_keys)
    estimated_partitions = estimate_num_partitions(left, right)
    if not hot_keys:
        return (
            join_in_buckets(left, right, on, partition_keys, estimated_partitions)
            if time
            else left.join(right, on)
        )
    num_partitions = max(num_partitions, estimated_partitions)

    def repartition_and_join(
        left: DataFrame, right: DataFrame, *salt_cols: str
    ) -> DataFrame:
        if time:
            return join_in_buckets(
                left,
                right,
                [*on, *salt_cols],
                [*partition_keys, *salt_cols],
                num_partitions,
            )
        # An explicit partition count stops AQE from coalescing partitions by size.
        return left.repartition(num_partitions, *on, *salt_cols).join(
            right.repartition(num_partitions, *on, *salt_cols), [*on, *salt_cols]
        )

    keys_to_salt = [
        key for key in hot_keys if key["_left_stripes"] * key["_right_stripes"] > 1
    ]
    if not keys_to_salt:
        return repartition_and_join(left, right)

    salt_counts = create_literal_df(
        left.sparkSession, keys_to_salt, hot_keys_df.schema.toNullable().toDDL()
    )
    salt_cols = ["_left_stripe", "_right_stripe"]
    row_id_hash = F.xxhash64(F.monotonically_increasing_id())

    def salt_and_replicate(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            rows.join(F.broadcast(salt_counts), on, "left")
            .fillna(1, ["_left_stripes", "_right_stripes"])
            # Salting by row position spreads duplicates. Sorting keeps the salts deterministic across task retries.
            .sortWithinPartitions(
                F.when(F.col(f"_{side}_stripes") > 1, F.xxhash64(*rows.columns))
            )
            .withColumn(
                f"_{side}_stripe",
                F.pmod(row_id_hash, F.col(f"_{side}_stripes")).cast("int"),
            )
            .withColumn(
                f"_{other_side}_stripe", _explode_range(F.col(f"_{other_side}_stripes"))
            )
            .select(*rows.columns, *salt_cols)
        )

    return repartition_and_join(
        salt_and_replicate(left, "left", "right"),
        salt_and_replicate(right, "right", "left"),
        *salt_cols,
    ).drop(*salt_cols)


def prefilter_by_key(
    rows: DataFrame, key: str, lookup_df: DataFrame, lookup_key: str
) -> DataFrame:
    """Before a shuffle, drop most of the ``rows`` whose key is missing from the much smaller ``lookup_df``.

    Both key columns must have the same type. There are no false negatives, and null counts as a key.
    Each lookup key sets three bits in a Bloom filter sized to the broadcast threshold, so more keys
    make the filter less selective but no larger.
    """
    return (
        _join_bitmap(rows, key, lookup_df, lookup_key, "semi")
        if _should_use_bitmap(rows)
        else rows
    )


def lookup_sparse(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Left join wide ``rows`` to ``keys`` when few of the rows have a match.

    Only rows that pass :func:`prefilter_by_key` are shuffled; a second scan passes the rest through.
    """
    if not _should_use_bitmap(rows) or fits_broadcast(keys, _LARGE_TABLE_EXPANSION):
        return _restore_column_order(rows, rows.join(keys, on, "left"))
    unmatched, candidates = (
        _join_bitmap(rows, on, keys, on, how) for how in ("anti", "semi")
    )
    return union_all([unmatched, candidates.join(keys, on, "left")])


def find_new_rows(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct ``rows`` that are not in ``existing``, using null-safe equality.

    ``EXCEPT`` would join first, sending all duplicates of a row to one task; this aggregates first.
    """
    combined = union_all(
        [rows, existing.select(*rows.columns, F.lit(True).alias("_seen"))]
    )
    return (
        combined.groupBy(rows.columns)
        .agg(F.max("_seen").alias("_seen"))
        .filter("_seen IS NULL")
        .drop("_seen")
    )


def repeat_rows(rows: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times and drop that column, which must be at least 1.

    Copies are generated in blocks, so a huge count never builds one huge array.
    """
    explode_copies = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return (
        split_copies(rows, _REPEAT_BLOCK)
        .withColumn("_copy", explode_copies)
        .drop("copies", "_copy")
    )


def repeat_evenly(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Apply :func:`repeat_rows` after splitting high-count rows into blocks and repartitioning those.

    The other rows are not shuffled, preserving the locality that compresses well in downstream files and shuffles.
    ``counts`` must be cheap to read and contain every ``copies`` value that occurs in ``rows``.
    """
    is_large = F.col("copies") > COPIES_PER_TASK
    if counts.filter(is_large).isEmpty():
        return repeat_rows(rows)
    return repeat_rows(
        rows.filter(~is_large).union(_repartition_copy_blocks(rows.filter(is_large)))
    )


def repeat_matches(rows: DataFrame, counts: DataFrame, on: str) -> DataFrame:
    """Fetch each row's ``copies`` from ``counts`` with :func:`lookup`, then repeat as in :func:`repeat_evenly`.

    Large and small counts are joined separately, so each lookup shuffles only its own rows. Splitting the
    result of a single lookup would compute all of it twice. A null key never matches, whatever its count.
    """
    counts, is_large = counts.dropna(subset=on), F.col("copies") > COPIES_PER_TASK
    if counts.filter(is_large).isEmpty():
        return repeat_rows(lookup(rows, counts, on))
    low_count_rows, high_count_rows = (
        lookup(rows, counts.filter(condition), on)
        for condition in (~is_large, is_large)
    )
    return repeat_rows(low_count_rows.union(_repartition_copy_blocks(high_count_rows)))


def split_copies(rows: DataFrame, max_copies: int) -> DataFrame:
    """Split each row into rows whose ``copies`` is at most ``max_copies``, preserving the total."""
    return _split_into_copy_blocks(rows, max_copies).drop("_made")


def _split_into_copy_blocks(rows: DataFrame, max_copies: int) -> DataFrame:
    blocks = rows.withColumn(
        "_made", F.expr(f"explode(sequence(0, copies - 1, {max_copies}))")
    )
    return blocks.withColumn("copies", F.expr(f"least(copies - _made, {max_copies})"))


def _repartition_copy_blocks(rows: DataFrame) -> DataFrame:
    blocks = _split_into_copy_blocks(rows, COPIES_PER_TASK)
    return blocks.repartition(
        get_shuffle_partitions(rows.sparkSession), *map(column, blocks.columns)
    ).drop("_made")


def _join_with_salted_hot_keys(
    rows: DataFrame, keys: DataFrame, on: str, how: str
) -> DataFrame:
    """Join in N partitions, with N based on source size, salting the N hottest keys across all of them.

    Every other key goes to one partition and has at most about one partition's share of the rows. AQE would
    instead coalesce partitions by compressed size and load a single task with millions of narrow rows.
    """
    num_partitions = estimate_num_partitions(rows, keys)
    hash_sql = f"xxhash64({identifier(on)})"
    key_counts = rows.sample(SAMPLE_FRACTION, 0).groupBy(F.expr(hash_sql)).count()
    hot_hashes_sql = ", ".join(
        f"{key_hash}L"
        for key_hash, _ in key_counts.orderBy(F.desc("count")).take(num_partitions)
    )
    is_hot_key = F.expr(
        f"{hash_sql} IN ({hot_hashes_sql})" if hot_hashes_sql else "false"
    )
    base_partition = F.pmod(F.expr(hash_sql), F.lit(num_partitions)).cast("int")
    salted_rows = rows.withColumn(
        "_lane",
        F.when(
            is_hot_key, (base_partition + F.spark_partition_id()) % num_partitions
        ).otherwise(base_partition),
    )
    partition_ids = F.when(
        is_hot_key, F.sequence(F.lit(0), F.lit(num_partitions - 1))
    ).otherwise(F.array(base_partition))
    replicated_keys = keys.withColumn("_lane", F.explode(partition_ids))
    left, right = (
        side.repartitionById(num_partitions, "_lane")
        for side in (salted_rows, replicated_keys)
    )
    if how == "semi":
        # The optimizer would push a semi join below the partition assignment, shuffling the rows twice.
        right = right.select(on, "_lane").distinct()
        how = "inner"
    return _restore_column_order(
        rows, left.join(right, [on, "_lane"], how).drop("_lane")
    )


def _should_use_bitmap(rows: DataFrame) -> bool:
    return _can_broadcast_bitmap(rows) and not fits_broadcast(rows)


def _can_broadcast_bitmap(rows: DataFrame) -> bool:
    return get_broadcast_threshold(rows.sparkSession) >= _BITMAP_ROW_BYTES


def _is_single_string_key(on: str | list[str], *sides: DataFrame) -> bool:
    """Return whether ``on`` is one string column on every side. Equal keys of different types can hash differently."""
    return isinstance(on, str) and all((on, "string") in side.dtypes for side in sides)


def _join_bitmap(
    rows: DataFrame, key: str, lookup_df: DataFrame, lookup_key: str, how: str
) -> DataFrame:
    num_words = get_broadcast_threshold(rows.sparkSession) // _BITMAP_ROW_BYTES

    def word_index(col_name: str) -> Column:
        return F.pmod(F.shiftright(F.xxhash64(col_name), 18), num_words)

    def bit_mask(col_name: str) -> Column:
        hash_sql = f"xxhash64({identifier(col_name)})"
        return F.expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
                for shift in (0, 6, 12)
            )
        )

    bitmap = lookup_df.groupBy(word_index(lookup_key).alias("_word")).agg(
        F.bit_or(bit_mask(lookup_key)).alias("_bits")
    )
    might_match = (word_index(key) == F.col("_word")) & (
        bit_mask(key).bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return rows.join(F.broadcast(bitmap), might_match, how)


def _restore_column_order(rows: DataFrame, joined: DataFrame) -> DataFrame:
    """Restore the column order of ``rows`` after a join has moved the join keys to the front."""
    original_cols = rows.columns
    return joined.select(
        *map(
            column,
            [
                *original_cols,
                *(name for name in joined.columns if name not in original_cols),
            ],
        )
    )


def _locality_keys(
    on: list[str], time: str | None, hot_keys: list[dict[str, int]]
) -> list[Column | str]:
    """Return the join keys with ``time`` replaced by its time bucket, except in buckets that contain a hot key."""
    if time is None:
        return [*on]
    bits = SENDER_STRETCH_BITS if len(on) > 1 else STRETCH_BITS
    bucket = time_bucket(time, bits)
    if hot_buckets_sql := ", ".join(
        f"{bucket_id}L" for bucket_id in {key[time] >> bits for key in hot_keys}
    ):
        is_hot_bucket = F.expr(
            f"shiftright({identifier(time)}, {bits}) IN ({hot_buckets_sql})"
        )
        bucket = F.when(is_hot_bucket, F.col(time)).otherwise(bucket)
    return [bucket if key == time else key for key in on]


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))


def _find_hot_keys(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    samples_per_bucket: float,
    max_stripes: int,
) -> DataFrame:
    """Return the high fan-out keys in two samples, hottest first, with their number of salt buckets per side.

    ``samples_per_bucket`` sampled rows represent one salt bucket. The counts only affect partitioning,
    so estimates are enough.
    """
    combined = union_all(
        [
            left.select(*on, F.lit(1).alias("_left")),
            right.select(*on, F.lit(1).alias("_right")),
        ]
    )

    def salt_bucket_count(side: str) -> Column:
        return (
            F.least(F.floor(F.col(side) / samples_per_bucket) + 1, F.lit(max_stripes))
            .cast("int")
            .alias(f"{side}_stripes")
        )

    return (
        combined.dropna(subset=on)
        .groupBy(on)
        .agg(F.count("_left").alias("_left"), F.count("_right").alias("_right"))
        .filter(
            f"least(_left, _right) > 2 OR greatest(_left, _right) > {samples_per_bucket}"
        )
        .orderBy(F.expr("(_left + 1D) * (_right + 1D)").desc())
        .select(*on, salt_bucket_count("_left"), salt_bucket_count("_right"))
    )
