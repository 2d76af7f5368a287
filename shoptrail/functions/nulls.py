"""Filters on columns that are expensive to compute."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where the derived `column` is not null, evaluating it only once.

    Spark pushes a plain filter below the projection, which would parse every string twice. Producing the column with
    a generator (`explode`) blocks that predicate pushdown.
    """
    return df.withColumn(column, expr(f"explode(array({column}))")).filter(
        f"{column} IS NOT NULL"
    )
