"""Stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr

from shoptrail.operators.joins import skewed_join
from shoptrail.operators.ranking import number_rows
from shoptrail.workspace import checkpoint_df

# For row numbering, each stratum is split into 2 ** 10 shards by the leading bits of the row hash.
SHARD_BITS = 10


def _prefilter_candidates(
    hashed_df: DataFrame, strata: Sequence[str], percent: int, sample_size_expr: str
) -> DataFrame:
    """Add `stratum_size` and filter out rows that cannot be in the sample.

    The hash threshold passes about twice the requested percentage. If a stratum has enough rows under the threshold
    to fill its sample, the rest are dropped. Otherwise it keeps all its rows.
    """
    is_below_threshold = (
        col("_lot") <= -(2**63) + (2**64 - 1) * min(2 * percent, 100) // 100
    )
    counts = hashed_df.groupBy(*strata).agg(
        expr("count(*) AS stratum_size"),
        count_if(is_below_threshold).alias("_low_lots"),
    )
    stratum_sizes = checkpoint_df(
        counts.selectExpr(
            *strata, "stratum_size", f"_low_lots < {sample_size_expr} AS _unfilled"
        )
    )
    return skewed_join(
        hashed_df, stratum_sizes, strata, lookup_rows=stratum_sizes.count()
    ).filter(is_below_threshold | col("_unfilled"))


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    key_col: str,
    percent: int,
    seed: int,
    shortlist: bool = False,
) -> DataFrame:
    """Sample `percent` of each stratum's rows, rounded up, adding `slot` (starting at 1) and `stratum_size`.

    Each row's unique `key_col` is hashed with the seed, and the lowest hashes are selected. The sample is therefore
    independent of row order and partitioning, and deterministic across task retries.

    Setting `shortlist` filters out most rows before the shuffle. It gives the same sample but reads `df` once more.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must lie between 0 and 100, got {percent}")
    hashed_df = df.selectExpr("*", f"xxhash64(bigint({seed}), {key_col}) AS _lot")
    hashed_df = hashed_df.selectExpr(
        "*", f"shiftright(_lot, {64 - SHARD_BITS}) AS _shard"
    )
    size_col = "stratum_size" if shortlist else "group_size"
    sample_size_expr = f"({size_col} * {percent} + 99) div 100"
    if shortlist:
        hashed_df = _prefilter_candidates(hashed_df, strata, percent, sample_size_expr)
    sampled_df = number_rows(hashed_df, strata, ["_shard"], ["_lot", key_col]).filter(
        f"number <= {sample_size_expr}"
    )
    return sampled_df.selectExpr(
        *df.columns, "number AS slot", f"{size_col} AS stratum_size"
    )
