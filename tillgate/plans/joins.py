"""Join helpers that tolerate skewed keys."""

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, using null-safe equality. Key types must match.

    There is no broadcast hint: Spark broadcasts the lookup table only if it is under the session's threshold,
    and otherwise shuffles and splits the skewed partitions of ``df`` across tasks. Adaptive query execution skips
    skew handling when a join shares its partitioning with an adjacent aggregation or join. A seeded hash of the
    key is therefore added to the join condition, which forces dedicated shuffles for this join.
    """
    aliases = {key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)}
    seed = zlib.crc32(repr((df.columns, lookup_df.columns, how)).encode())
    hash_condition = f"xxhash64({seed}L, {', '.join(aliases)}) = xxhash64({seed}L, {', '.join(aliases.values())})"
    join_condition = " AND ".join(
        [hash_condition, *[f"{key} <=> {alias}" for key, alias in aliases.items()]]
    )
    return df.join(
        lookup_df.withColumnsRenamed(aliases), expr(join_condition), how
    ).drop(*aliases.values())


def semi_join(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``df`` whose key exists in ``lookup_df``."""
    return lookup_join(df, lookup_df.select(*keys), keys, "left_semi")


def anti_join(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``df`` whose key does not exist in ``lookup_df``."""
    return lookup_join(df, lookup_df.select(*keys), keys, "left_anti")
