"""Histogram aggregations."""

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import Column
from pyspark.sql.functions import expr


def session_shares(measure: str, bucket_edges: Sequence[int]) -> Column:
    """Aggregate sessions into a histogram: an array of `(bucket_from, sessions, share)` with one element per edge.

    Each bucket covers [edge, next edge), and the last is unbounded. Sessions with a null measure are excluded.
    """
    if not bucket_edges or list(bucket_edges) != sorted(set(bucket_edges)):
        raise ValueError(f"bucket edges must rise, got {bucket_edges}")
    buckets = []
    for lower, upper in zip_longest(bucket_edges, bucket_edges[1:]):
        in_bucket = (
            f"{measure} >= {lower}"
            if upper is None
            else f"{measure} >= {lower} AND {measure} < {upper}"
        )
        buckets.append(
            f"struct(bigint({lower}) AS bucket_from, count_if({in_bucket}) AS sessions,"
            f" try_divide(count_if({in_bucket}), count({measure})) AS share)"
        )
    return expr(f"array({', '.join(buckets)})")
