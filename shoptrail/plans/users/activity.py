"""Active user counts and cohort retention, including unregistered users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shoptrail.functions.actions import filter_valid_dates
from shoptrail.functions.times import week_of
from shoptrail.sources.tables import read_actions

WEEK_DAYS = 7
MONTH_DAYS = 30


def rolling_active_users(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact daily, trailing 7-day and trailing 30-day active users (DAU, WAU, MAU), plus new users per day.

    Each active day starts an interval that ends before the user's next active day, so no user is counted twice on
    a date. Intervals with the same start and length are pre-aggregated before being exploded into calendar dates.
    """
    user_days = (
        filter_valid_dates(read_actions(spark, source))
        .select("user_id", "date")
        .distinct()
    )
    user_window = "OVER (PARTITION BY user_id ORDER BY date)"
    intervals = user_days.selectExpr(
        "date",
        f"least(datediff(lead(date) {user_window}, date), {MONTH_DAYS}) AS days",
        f"lag(date) {user_window} IS NULL AS is_new",
    )
    user_counts = (
        intervals.groupBy(intervals.columns)
        .count()
        .selectExpr("*", "explode(sequence(0, days - 1)) AS age")
        .groupBy(expr("date_add(date, age) AS date"))
        .agg(
            expr("sum(if(age = 0, count, 0)) AS daily_users"),
            expr(f"sum(if(age < {WEEK_DAYS}, count, 0)) AS weekly_users"),
            expr("sum(count) AS monthly_users"),
            expr("sum(if(age = 0 AND is_new, count, 0)) AS new_users"),
        )
    )
    return user_counts.filter("daily_users > 0").selectExpr(
        "*", "daily_users / monthly_users AS stickiness"
    )


def weekly_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week (Monday to Sunday)."""
    user_weeks = (
        filter_valid_dates(read_actions(spark, source))
        .select("user_id", week_of("date").alias("week"))
        .distinct()
    )
    return (
        user_weeks.selectExpr(
            "week", "min(week) OVER (PARTITION BY user_id) AS cohort_week"
        )
        .groupBy(
            "cohort_week",
            expr(f"datediff(week, cohort_week) div {WEEK_DAYS} AS week_offset"),
        )
        .agg(expr("count(*) AS active_users"))
        .selectExpr(
            "*", "max(active_users) OVER (PARTITION BY cohort_week) AS cohort_size"
        )
        .selectExpr("*", "active_users / cohort_size AS retention")
    )
