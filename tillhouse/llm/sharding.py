"""Seeded shuffle of any table into shards of equal row count, in pure Spark SQL.

This is a two-pass external shuffle. The first pass partitions records by a seeded hash into
buckets that fit in memory. The second applies a Fisher-Yates shuffle to each bucket. Concatenating
the buckets gives a uniformly random permutation of all records, which is split into shards.
Records cross the network once; buckets are planned using only record hashes and sizes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.frames import evaluate_once, checkpoint_with_size
from tillhouse.operators.sequences import with_running_totals
from tillhouse.session import materialize

BUCKET_BYTES = 32 * 2**20

# Fixed per-record overhead, which also bounds the number of rows in a bucket.
_RECORD_BYTES = 256
_MIN_BUCKETS = 256
_COPIES_PER_BLOCK = 2**16


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add ``shard`` and ``slot`` (the row's index in its shard), both zero-based and contiguous.

    Shard sizes differ by at most one row. The order depends on the data and the arguments, not on
    input partitioning, so task retries are deterministic. Nulls and long values are hashed like any
    other content. Duplicate rows are preserved and bucketed independently, so there is no skew even
    if one row makes up a third of the table. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    df = df.drop("shard", "slot")
    records = df.select(struct("*").alias("record"), *_hash_and_size(df, seed))
    hash_stats = materialize(
        records.groupBy("hash").agg(
            count("*").alias("copies"), F.sum("size").alias("size")
        )
    )
    num_rows, total_bytes = (
        total or 0 for total in hash_stats.agg(F.sum("copies"), F.sum("size")).first()
    )
    num_buckets = max(math.ceil(total_bytes / bucket_bytes), _MIN_BUCKETS)
    bucket = pmod(xxhash64("hash", "copy"), lit(num_buckets)).alias("bucket")

    bucket_counts = (
        _generate_copy_numbers(hash_stats)
        .groupBy(bucket)
        .agg(count("*").cast("int").alias("fill"))
    )
    bucket_counts = with_running_totals(
        bucket_counts, [], ["bucket"], {"filled": col("fill")}
    )
    permutations = with_fisher_yates(bucket_counts.repartition("bucket"), seed)

    index_in_bucket = (
        row_number().over(Window.partitionBy("bucket").orderBy("hash", "copy")) - 1
    )
    bucketed = _assign_copy_numbers(records, hash_stats).select(
        "record", "hash", "copy", bucket
    )
    indexed = bucketed.withColumn("arrival", index_in_bucket).join(
        permutations.hint("merge"), "bucket"
    )
    position = expr("filled - fill + places[arrival]")
    return indexed.select("record.*", *_shard_and_slot(position, num_rows, num_shards))


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write new ``shard=<n>`` partitions, each file sorted by slot, and read them back."""
    sorted_df = sharded.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path, compression="zstd")
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def with_fisher_yates(buckets: DataFrame, seed: int) -> DataFrame:
    """Add ``places``, the Fisher-Yates shuffled positions of each ``bucket``'s ``fill`` records.

    At step i, record i moves to a random index from 0 to i, and the record it displaces moves to
    index i. SQL cannot swap in place, but the result can be derived from ``draws``: a record only
    moves when a later step draws its index. Sorting finds those steps, and pointer doubling
    resolves each chain of moves, in O(n log n) per bucket.
    """
    stages = {
        "draws": f"""transform(
            sequence(0, fill - 1),
            step -> int(pmod(xxhash64({seed:d}L, bucket, step), step + 1)))""",
        # Each step writes two positions: the drawn one, and its own with the displaced record.
        "visits": """sort_array(flatten(transform(draws, (drawn, step) -> array(
            named_struct('place', drawn, 'step', step, 'made_way', false),
            named_struct('place', step, 'step', step, 'made_way', true)))))""",
        "stays": """sort_array(transform(visits, (visit, i) -> named_struct(
            'made_way', visit.made_way,
            'step', visit.step,
            'until', if(get(visits, i + 1).place = visit.place, visits[i + 1].step, -1)))).until""",
        "ends": """aggregate(
            sequence(0, int(log2(fill))),
            transform(draws, (drawn, step) -> greatest(step, stays[fill + step])),
            (moves, doubling) -> transform(moves, place -> moves[place]))""",
        "places": "transform(draws, (drawn, i) -> if(stays[i] < 0, drawn, ends[stays[i]]))",
    }
    for name, sql in stages.items():
        buckets = evaluate_once(buckets, name, expr(sql))
    return buckets.drop("visits", "stays", "ends")


def _hash_and_size(df: DataFrame, seed: int) -> list[Column]:
    hash_inputs = [lit(seed).cast("bigint")]
    size = lit(_RECORD_BYTES).cast("bigint")
    for name, dtype in df.dtypes:
        value = col(f"`{name.replace('`', '``')}`")
        # Spark cannot hash maps or variants, and it skips nulls when hashing.
        unhashable = "map<" in dtype or "variant" in dtype
        hash_inputs += [value.isNull(), value.cast("string") if unhashable else value]
        size += coalesce(octet_length(value.cast("string")), lit(0))
    return [xxhash64(*hash_inputs).alias("hash"), size.alias("size")]


def _generate_copy_numbers(hash_stats: DataFrame) -> DataFrame:
    """Generate ``copy`` numbers 1 to n for each hash, in blocks to limit array size."""
    block_start = explode(sequence(lit(1), "copies", lit(_COPIES_PER_BLOCK))).alias(
        "first"
    )
    block_end = least(col("first") + (_COPIES_PER_BLOCK - 1), "copies")
    blocks = hash_stats.select("hash", "copies", block_start)
    return blocks.select("hash", explode(sequence("first", block_end)).alias("copy"))


def _assign_copy_numbers(records: DataFrame, hash_stats: DataFrame) -> DataFrame:
    """Assign each record a ``copy`` number within its hash. Only duplicates need a shuffle."""
    one = lit(1).cast("bigint")
    duplicate_hashes = checkpoint_with_size(
        hash_stats.filter("copies > 1").select("hash")
    )
    if not duplicate_hashes.count:
        return records.withColumn("copy", one)
    unique = records.join(duplicate_hashes.for_join, "hash", "left_anti").withColumn(
        "copy", one
    )
    duplicates = records.join(duplicate_hashes.for_join, "hash", "left_semi")
    duplicates = materialize(
        duplicates.withColumn("serial", monotonically_increasing_id())
    )
    numbered = with_running_totals(duplicates, ["hash"], ["serial"], {"copy": one})
    return unique.unionByName(numbered.select(*unique.columns))


def _shard_and_slot(position: Column, num_rows: int, num_shards: int) -> list[Column]:
    """Split positions into contiguous shards, giving the first shards one remainder row each."""
    base_size, remainder = divmod(num_rows, num_shards)
    in_larger_shard = position < remainder * (base_size + 1)
    adjusted_position = when(in_larger_shard, position).otherwise(position - remainder)
    shard_size = when(in_larger_shard, base_size + 1).otherwise(base_size)
    shard = call_function("div", adjusted_position, shard_size.cast("bigint"))
    return [
        shard.cast("int").alias("shard"),
        (adjusted_position % shard_size).alias("slot"),
    ]
