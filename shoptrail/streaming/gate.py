"""Click stream filter shared by all live blacklist jobs.

A user is permanently banned from all ads once their accepted clicks on one ad in one day reach the threshold. The ban
takes effect at the end of the five-second arrival-time interval containing the triggering click. Using arrival time
rather than batch boundaries ensures that a replay of the log accepts exactly the same clicks as the live run.
"""

import uuid
from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from shoptrail.functions.ad_lines import parse_ad_records
from shoptrail.operators.joins import skewed_join
from shoptrail.plans.ads.bans import BAN_COUNTER_KEYS, find_bans
from shoptrail.plans.ads.counts import count_by_user
from shoptrail.session import run_concurrently
from shoptrail.sinks.blacklist import Blacklist
from shoptrail.sinks.keyed_table import TableSpec
from shoptrail.sinks.serving import mirror_blacklist, read_mirrored_blacklist
from shoptrail.sources.schemas import AD_CLICKS, BANNED_USERS, SCHEMAS
from shoptrail.sources.tables import read_table
from shoptrail.streaming.runtime import BatchHandler, StreamRun
from shoptrail.workspace import cached

CLICK_COUNTERS = TableSpec(
    "click_counters",
    "date date, user_id bigint, ad_id bigint, click_count bigint",
    BAN_COUNTER_KEYS,
    ("sum(click_count) AS click_count",),
)

_OUTCOME_EXPR = "CASE WHEN arrival_time >= banned_from THEN 'earned' WHEN listed THEN 'outside' ELSE 'passed' END"


class BlacklistFilter:
    """Labels each click's `outcome`: 'passed', or blocked by a threshold ('earned') or external ('outside') ban.

    External bans are reloaded for every batch from other writers' entries in the stored blacklist, the source's banned
    users table (unless `source_bans` is disabled), and the Redis set if configured. A stream cannot consume its own
    output, so bans are fed back per batch. Each batch reads and parses its records once.
    """

    def __init__(
        self,
        run: StreamRun,
        threshold: int,
        blacklist_folder: str | None = None,
        source_bans: bool = True,
    ):
        self.run = run
        self.threshold = threshold
        self.source_bans = source_bans
        self.blacklist = Blacklist(run.spark, blacklist_folder or run.folder)
        # Multiple runs of the same job may share a blacklist, and each needs its own table in it.
        instance_suffix = (
            f"-{uuid.uuid5(uuid.NAMESPACE_URL, run.folder).hex[:8]}"
            if blacklist_folder
            else ""
        )
        self._writer = run.job + instance_suffix
        self.earned_bans = self.blacklist.entries_of(self._writer)
        self._counters = run.table(CLICK_COUNTERS)
        self._rejects = run.event_log(
            f"{AD_CLICKS}_rejects",
            f"{SCHEMAS[AD_CLICKS]}, status string",
            "arrival_time",
        )

    def start(
        self, on_clicks: BatchHandler | None = None, keep: Sequence[str] = ()
    ) -> None:
        """Start the stream. `on_clicks` gets each batch's clicks with day, user, ad, outcome and the `keep` columns."""
        if self.run.redis and self.source_bans:
            mirror_blacklist(
                read_table(self.run.spark, self.run.source, BANNED_USERS),
                self.run.redis,
            )
        records = parse_ad_records(self.run.records(AD_CLICKS))
        unused_cols = (
            set() if self.run.preview_rows else {"ts", "area", "city"} - set(keep)
        )
        self.run.on_batch(
            "gate",
            records.drop(*unused_cols),
            partial(self._decide_batch, on_clicks),
            preview=False,
        )

    def outside_bans(self) -> DataFrame:
        """Return the `user_id` of every current external ban."""
        banned_users = self.blacklist.users(but_for=self._writer)
        if self.source_bans:
            banned_users = banned_users.union(
                read_table(self.run.spark, self.run.source, BANNED_USERS, refresh=True)
            )
        if self.run.redis:
            redis_bans = read_mirrored_blacklist(self.run.spark, self.run.redis)
            banned_users = banned_users.union(
                redis_bans.join(self.earned_bans.read(), "user_id", "left_anti")
            )
        return banned_users

    def _with_standing_bans(self, records: DataFrame, commit_id: str) -> DataFrame:
        entries = self.earned_bans.read(before=commit_id).unionByName(
            self.outside_bans(), allowMissingColumns=True
        )
        bans = entries.groupBy("user_id").agg(
            expr("min(banned_from) AS banned_from"),
            expr("bool_or(banned_from IS NULL) AS listed"),
        )
        return skewed_join(records, bans, ["user_id"], "left")

    def _store_bans(self, bans: DataFrame, commit_id: str) -> None:
        self.earned_bans.upsert(bans, commit_id=commit_id)
        if self.run.redis:
            mirror_blacklist(bans, self.run.redis)

    def _decide_batch(
        self, on_clicks: BatchHandler | None, records: DataFrame, commit_id: str
    ) -> None:
        """Process a batch, deriving all writes from pre-batch table snapshots so they can run in any order."""
        with ExitStack() as stack:
            records = stack.enter_context(
                cached(self._with_standing_bans(records, commit_id))
            )
            days, invalid_count = records.selectExpr(
                "collect_set(unix_date(date))", "count(status)"
            ).collect()[0]
            clicks = records.filter("status IS NULL").drop("line", "status")
            unbanned_clicks = clicks.filter("listed IS NULL")

            batch_counts = count_by_user(unbanned_clicks)
            previous_counts = self._counters.read(
                among=unbanned_clicks, days=days, before=commit_id
            )
            grouped_counts = previous_counts.unionByName(
                unbanned_clicks.selectExpr(*BAN_COUNTER_KEYS, "1L AS click_count")
            ).groupBy(*BAN_COUNTER_KEYS)
            violations = grouped_counts.agg(
                expr("sum(click_count) AS click_count")
            ).filter(f"click_count >= {self.threshold}")
            writes = [partial(self._counters.upsert, batch_counts, commit_id=commit_id)]
            if invalid_count:
                writes.append(
                    partial(
                        self._rejects.append,
                        records.filter("status IS NOT NULL"),
                        commit_id,
                    )
                )
            if violation_count := stack.enter_context(cached(violations)).count():
                bans = stack.enter_context(
                    cached(
                        find_bans(
                            unbanned_clicks, violations, self.threshold, violation_count
                        )
                    )
                )
                writes.append(partial(self._store_bans, bans, commit_id))
                new_ban_times = bans.selectExpr("user_id", "banned_from AS newly_from")
                clicks = skewed_join(
                    clicks, new_ban_times, ["user_id"], "left", violation_count
                )
                clicks = clicks.withColumn(
                    "banned_from", coalesce("banned_from", "newly_from")
                )

            labeled_clicks = clicks.withColumn("outcome", expr(_OUTCOME_EXPR)).drop(
                "banned_from", "newly_from", "listed"
            )
            self.run.preview(
                labeled_clicks.orderBy("arrival_time", "shard", "log_offset")
            )
            if on_clicks:
                writes.insert(0, partial(on_clicks, labeled_clicks, commit_id))
            run_concurrently(self.run.spark, *writes)
