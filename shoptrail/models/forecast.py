"""Daily click forecast: each category's recent level multiplied by the shop-wide weekly seasonality."""

from statistics import median

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_add, datediff, expr

from shoptrail.functions.actions import get_category_clicks, filter_valid_dates
from shoptrail.functions.times import date_literal
from shoptrail.sources.tables import read_actions
from shoptrail.workspace import checkpoint_df

WEEK_DAYS = 7
# Exponential decay: a day's weight in the level halves every two weeks.
HALF_LIFE_DAYS = 14


def _compute_weekday_factors(daily_totals: dict[int, int]) -> list[float]:
    """Return, for each day of the next week, the factor that converts a category's weighted click sum to a forecast.

    `daily_totals` maps negative day offsets to shop-wide clicks. The median makes the seasonality robust to spikes
    such as sales. Days with no clicks shop-wide count as zero after the last click, but as missing data before it,
    so that a single outlier date far in the past does not distort the result.
    """
    by_weekday = [
        [clicks for day, clicks in daily_totals.items() if day % WEEK_DAYS == weekday]
        for weekday in range(WEEK_DAYS)
    ]
    seasonality = [
        1 + median(clicks or list(daily_totals.values()) or [0])
        for clicks in by_weekday
    ]
    observed_days = {*daily_totals, *range(max(daily_totals, default=-1), 0)}
    exposure = sum(
        seasonality[day % WEEK_DAYS] * 2 ** (day / HALF_LIFE_DAYS)
        for day in sorted(observed_days)
    )
    return [baseline / exposure for baseline in seasonality]


def category_click_forecast(
    spark: SparkSession, source: str, first_day: str = "2019-07-01"
) -> DataFrame:
    """Forecast each category's clicks for the seven days starting on `first_day`, using only earlier data.

    The output also includes the actual count and a naive baseline: the count from one week earlier.
    """
    start_date = date_literal(first_day)
    clicks = filter_valid_dates(get_category_clicks(read_actions(spark, source)))
    counts = checkpoint_df(
        clicks.groupBy("category_id", datediff("date", start_date).alias("day")).count()
    )
    factors = _compute_weekday_factors(
        dict(counts.filter("day < 0").groupBy("day").sum("count").collect())
    )

    weighted_sum = f"sum(if(day < 0, count * pow(2, day / {HALF_LIFE_DAYS}), 0))"
    day_structs = ", ".join(
        f"struct({day} AS day, sum(if(day = {day}, count, 0)) AS actual_clicks,"
        f" sum(if(day = {day - WEEK_DAYS}, count, 0)) AS naive_clicks, {weighted_sum} * {factor!r}D AS forecast)"
        for day, factor in enumerate(factors)
    )
    categories = counts.groupBy("category_id").agg(
        expr(f"array({day_structs}) AS week"), expr("min(day) < 0 AS known")
    )
    forecasts = categories.filter("known").selectExpr("category_id", "inline(week)")
    return forecasts.withColumn("day", date_add(start_date, "day")).withColumnRenamed(
        "day", "date"
    )
