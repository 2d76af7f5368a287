"""Key-value serving store for dashboards and ad servers: a Parquet table, optionally mirrored to Redis.

Values are absolute totals rather than increments, so writes are idempotent.
"""

from collections.abc import Callable, Iterator
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from shoptrail.sinks.keyed_table import KeyedTable, TableSpec

# Key names that downstream consumers depend on.
TOTALS_KEY = "date:area:city:ads"
RANKING_KEY_PREFIX = "top3_ads_per_day:"
BLACKLIST_KEY = "blacklist"

SERVING_HASHES = TableSpec(
    "serving_store",
    "hash_key string, field string, value string",
    ("hash_key", "field"),
)
COMMANDS_PER_REQUEST = 1000
MAX_CONNECTIONS = 16

RedisConnector = Callable[[], Any]


def build_total_field() -> Column:
    """Build the hash field name for a daily total per city and ad."""
    return expr("concat_ws('_', string(date), area, city, ad_id) AS field")


def build_total_entries(city_totals: DataFrame) -> DataFrame:
    """Convert daily totals per city and ad into hash entries.

    Area and city names may contain underscores, so field names can collide. Colliding totals are summed.
    """
    totals = city_totals.groupBy(build_total_field()).agg(
        expr("string(sum(click_count)) AS value")
    )
    return totals.select(lit(TOTALS_KEY).alias("hash_key"), "field", "value")


def build_ranking_entries(top_ads: DataFrame) -> DataFrame:
    """Collect the top ads for each day and area into one hash entry, such as `[{"3":10},{"1":7}]`."""
    rankings = top_ads.groupBy("date", "area").agg(
        expr("sort_array(collect_list(struct(rank, ad_id, click_count))) AS ads")
    )
    return rankings.selectExpr(
        f"concat('{RANKING_KEY_PREFIX}', string(date)) AS hash_key",
        "area AS field",
        "to_json(transform(ads, ad -> map(string(ad.ad_id), ad.click_count))) AS value",
    )


def redis_connector(url: str | None) -> RedisConnector | None:
    """Return a Redis client factory, or None if no URL is given. Requires the `redis` package on the executors."""

    def connect() -> Any:
        import redis

        return redis.Redis.from_url(url)

    return connect if url else None


def _execute_redis_commands(
    args_df: DataFrame, command: str, connect: RedisConnector
) -> None:
    """Run `command` once per row with the row's values as arguments, using one connection per partition."""

    def send_partition(rows) -> None:
        with connect() as client:
            while chunk := list(islice(rows, COMMANDS_PER_REQUEST)):
                pipeline = client.pipeline(transaction=False)
                for row in chunk:
                    pipeline.execute_command(command, *row)
                pipeline.execute()

    args_df.repartition(MAX_CONNECTIONS).foreachPartition(send_partition)


def mirror_blacklist(users: DataFrame, connect: RedisConnector) -> None:
    """Add users to the blacklist set in Redis."""
    _execute_redis_commands(
        users.select(lit(BLACKLIST_KEY), col("user_id").cast("string")), "SADD", connect
    )


def read_mirrored_blacklist(spark: SparkSession, connect: RedisConnector) -> DataFrame:
    """Return each `user_id` in the Redis blacklist set, paginating with SSCAN in a single task."""

    def scan_members(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with connect() as client:
            members = client.sscan_iter(BLACKLIST_KEY, count=COMMANDS_PER_REQUEST)
            while chunk := list(islice(members, COMMANDS_PER_REQUEST)):
                yield pa.record_batch({"member": pa.array(chunk, pa.binary())})

    members = spark.range(1, numPartitions=1).mapInArrow(scan_members, "member binary")
    return members.selectExpr("try_cast(string(member) AS bigint) AS user_id").dropna()


class ServingStore:
    """Redis-style hashes of strings, stored as rows of `hash_key`, `field` and `value`."""

    def __init__(
        self, spark: SparkSession, folder: str, redis: RedisConnector | None = None
    ):
        self._table = KeyedTable(spark, folder, SERVING_HASHES)
        self._redis = redis

    def put(self, entries: DataFrame) -> None:
        """Upsert the given hash fields, leaving all others unchanged."""
        self._table.upsert(entries)
        if self._redis:
            _execute_redis_commands(
                entries.select("hash_key", "field", "value"), "HSET", self._redis
            )

    def read(self) -> DataFrame:
        """Return all current entries."""
        return self._table.read()
