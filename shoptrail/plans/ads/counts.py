"""Ad click aggregations shared by batch reports and streaming micro-batches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from shoptrail.operators.ranking import top_per_group

TOP_ADS = 3


def count_by_user(clicks: DataFrame) -> DataFrame:
    """Count clicks per day, user and ad. Bans are based on this count."""
    return clicks.groupBy("date", "user_id", "ad_id").agg(
        expr("count(*) AS click_count")
    )


def count_by_city(clicks: DataFrame) -> DataFrame:
    """Count clicks per day, area, city and ad."""
    return clicks.groupBy("date", "area", "city", "ad_id").agg(
        expr("count(*) AS click_count")
    )


def count_by_area(clicks: DataFrame) -> DataFrame:
    """Count clicks per day, area and ad."""
    return clicks.groupBy("date", "area", "ad_id").agg(expr("count(*) AS click_count"))


def roll_up_cities(city_totals: DataFrame) -> DataFrame:
    """Roll up city totals to area level, with the number of cities as `city_count`."""
    return city_totals.groupBy("date", "area", "ad_id").agg(
        expr("sum(click_count) AS click_count"), expr("count(*) AS city_count")
    )


def rank_ads(area_totals: DataFrame) -> DataFrame:
    """Return the most clicked ads per day and area, breaking ties by lowest ad ID."""
    return top_per_group(
        area_totals, ["date", "area"], [desc("click_count"), "ad_id"], TOP_ADS
    )
