"""Many-to-one joins that handle skewed join keys.

Adaptive query execution alone has two limitations here. It switches to a broadcast join only after
shuffling the large side, and it does not split a skewed key if a groupBy on that key follows.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from lanewise.storage import materialize

# Maximum number of rows to broadcast, assuming narrow rows.
MAX_BROADCAST_ROWS = 1_500_000

# Large enough to estimate a task's share of the rows to within a few percent.
_SAMPLED_ROWS_PER_TASK = 1000


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for the next join on ``df``, so that neither side is broadcast.

    Spark estimates size from compressed files and ignores the rows added by an explode.
    """
    return df.hint("merge")


def _find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys with more than one task's share of the rows, and ``n_salts`` for each.

    Counts are estimated from a sample to avoid shuffling rare keys just to count them. The result
    is materialized because both sides of the join must see the same estimate, even on task retries.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_rows = max(df.count(), 1)
    n_sampled = min(n_rows, _SAMPLED_ROWS_PER_TASK * n_partitions)
    sample = df.select(*keys).sample(n_sampled / n_rows, seed=0)
    n_salts = F.ceil(F.count("*") * n_partitions / n_sampled).alias("n_salts")
    return materialize(
        sample.groupBy(*keys).agg(n_salts).filter(F.col("n_salts") > 1), "hot-keys"
    )


def _hashable_parts(column: Column, data_type: DataType) -> Iterator[Column]:
    """Yield scalar leaf fields. Spark cannot hash maps or variants, and arrays may contain them."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _hashable_parts(column[field.name], field.dataType)
    elif not isinstance(data_type, ArrayType | MapType | VariantType):
        yield column


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    # Safe to broadcast: the number of hot keys is roughly bounded by the number of tasks.
    hot_keys = F.broadcast(_find_hot_keys(df, keys))
    if hot_keys.isEmpty():
        return df.join(hint_shuffle_join(lookup), keys, how)

    def with_n_salts(side_df: DataFrame) -> DataFrame:
        return side_df.join(hot_keys, keys, "left").fillna({"n_salts": 1})

    # The partition id spreads duplicate rows. Unlike row position, it is stable across retries.
    hash_cols = (
        part for f in df.schema for part in _hashable_parts(F.col(f.name), f.dataType)
    )
    hash_bucket = F.pmod(
        F.xxhash64(F.spark_partition_id(), *hash_cols), F.col("n_salts")
    )
    row_salt = F.when(F.col("n_salts") > 1, hash_bucket).otherwise(0)
    all_salts = F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1))
    salted_df = with_n_salts(df).select(*df.columns, row_salt.alias("salt"))
    replicated_lookup = with_n_salts(lookup).select(
        *lookup.columns, all_salts.alias("salt")
    )
    return salted_df.join(
        hint_shuffle_join(replicated_lookup), [*keys, "salt"], how
    ).drop("salt")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small, otherwise salt the hot keys of ``df`` and join.

    ``lookup`` is counted first, so cache or materialize it. ``how`` is ``inner`` or ``left``.
    """
    if lookup.count() <= max_broadcast_rows:
        return df.join(F.broadcast(lookup), list(keys), how)
    return _salted_join(df, lookup, list(keys), how)


def join_in_blocks(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_block: int = 1000
) -> DataFrame:
    """Join many-to-many, hashing a hot key's left rows into blocks that are joined separately."""
    keys = list(keys)
    block_counts = left.groupBy(*keys).agg(
        F.ceil(F.count("*") / rows_per_block).alias("n_blocks")
    )
    row_block = F.pmod(F.xxhash64(*left.columns), F.col("n_blocks"))
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    salted_left = left.join(hint_shuffle_join(block_counts), keys).select(
        *left.columns, row_block.alias("block")
    )
    replicated_right = right.join(hint_shuffle_join(block_counts), keys).select(
        *right.columns, all_blocks.alias("block")
    )
    return salted_left.join(hint_shuffle_join(replicated_right), [*keys, "block"]).drop(
        "block"
    )


def with_keys_of(
    batch: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    *,
    n_batch_rows: int | None = None,
    exact: bool = True,
) -> DataFrame:
    """Filter ``stored`` to rows whose ``keys`` occur in ``batch``, using a null-safe semi join.

    A small batch's keys are broadcast to avoid shuffling ``stored``. The batch is counted unless
    ``n_batch_rows`` is given. Callers that later join on the same keys can pass ``exact=False``,
    which returns ``stored`` unfiltered for a large batch and avoids a redundant shuffle join.
    """
    batch_keys = batch.select(F.struct(*keys).alias("wanted")).distinct()
    if n_batch_rows is None:
        n_batch_rows = batch.count()
    if n_batch_rows <= max_broadcast_rows:
        batch_keys = F.broadcast(batch_keys)
    elif not exact:
        return stored
    return stored.join(batch_keys, F.struct(*keys) == F.col("wanted"), "semi")
