"""Logistic regression shared by all binary classification jobs."""

import warnings
from collections.abc import Callable, Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from shoptrail.workspace import checkpoint_with_metrics, new_scratch_path

MAX_ITERATIONS = 1000
# L2 strength, as the precision of a normal prior on each weight: rare features stay near zero without enough data.
PRIOR_STRENGTH = 10


def fit_encoding(
    examples: DataFrame, feature_cols: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Fit the feature pipeline and return a function that adds the `_features` vector to a DataFrame.

    String and boolean features are one-hot encoded, with one dimension per value seen in `examples`, including null.
    Unseen values encode as all zeros. Numeric features are used as is, with nulls filled with 0.
    """
    categorical_cols = [
        name
        for name in feature_cols
        if dict(examples.dtypes)[name] in ("string", "boolean")
    ]
    string_cols, index_cols, vector_cols = (
        [f"_{stage}_{name}" for name in categorical_cols]
        for stage in ("name", "index", "vector")
    )
    # The prefix keeps the empty string, which is not a valid dimension name, distinct from null.
    string_exprs = {
        name: expr(f"coalesce(concat('=', {column}), 'null')")
        for name, column in zip(string_cols, categorical_cols)
    }
    numeric_exprs = {
        f"_number_{name}": expr(f"coalesce(double({name}), 0)")
        for name in feature_cols
        if name not in categorical_cols
    }
    stages = [
        VectorAssembler(inputCols=[*vector_cols, *numeric_exprs], outputCol="_features")
    ]
    if categorical_cols:
        stages[:0] = [
            StringIndexer(
                inputCols=string_cols,
                outputCols=index_cols,
                handleInvalid="keep",
                stringOrderType="alphabetAsc",
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=vector_cols),
        ]
    pipeline_model = Pipeline(stages=stages).fit(
        examples.withColumns(string_exprs | numeric_exprs)
    )
    return lambda df: pipeline_model.transform(
        df.withColumns(string_exprs | numeric_exprs)
    )


def predict_probability(
    train_df: DataFrame,
    scoring_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit a model of the boolean `label_col` on `train_df`, and add the predicted `probability` to `scoring_df`.

    Duplicate training rows are first aggregated into one weighted row. Training runs until the loss converges, and
    warns if it reaches `max_iterations` first.
    """
    examples, (total, positives) = checkpoint_with_metrics(
        train_df.groupBy(*feature_cols, expr(f"double({label_col}) AS _label")).agg(
            expr("count(*) AS _weight")
        ),
        "coalesce(sum(_weight), 0)",
        "coalesce(sum(if(_label > 0, _weight, 0)), 0)",
    )
    if positives in (0, total):
        return scoring_df.withColumn("probability", lit((positives + 1) / (total + 2)))

    encode = fit_encoding(examples, feature_cols)
    model = LogisticRegression(
        featuresCol="_features",
        labelCol="_label",
        weightCol="_weight",
        maxIter=max_iterations,
        regParam=PRIOR_STRENGTH / total,
        standardization=False,
    ).fit(encode(examples))
    if model.summary.totalIterations >= max_iterations:
        warnings.warn(
            f"the model of {label_col} had not converged after {max_iterations} iterations",
            stacklevel=2,
        )

    # A newly fitted model references the SparkSession through its training summary, so it cannot always be serialized
    # for executors. Saving and reloading it drops the summary.
    path = f"{new_scratch_path(scoring_df.sparkSession)}/model"
    model.save(path)
    scored = LogisticRegressionModel.load(path).transform(encode(scoring_df))
    return scored.select(
        *scoring_df.columns, vector_to_array(col("probability"))[1].alias("probability")
    )
