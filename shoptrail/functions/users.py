"""Normalization of user-entered profile fields."""

from pyspark.sql import DataFrame


def assign_demographic_groups(users: DataFrame) -> DataFrame:
    """Assign each user a `gender` (F, M or unknown) and a ten-year `age_band` (-1 for an implausible age)."""
    return users.selectExpr(
        "user_id",
        "CASE WHEN gender IN ('F', 'f') THEN 'F' WHEN gender IN ('M', 'm') THEN 'M' ELSE 'unknown' END AS gender",
        "if(age BETWEEN 1 AND 99, age div 10 * 10, -1) AS age_band",
    )
