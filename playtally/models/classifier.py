"""Binary classifier shared by the churn and completion models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit

from playtally.sources.scratch import materialize


def with_predicted_probability(
    df: DataFrame, train_df: DataFrame, features: Sequence[Column], label_col: str
) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and add the predicted ``probability`` to ``df``.

    ``label_col`` is a boolean column. ``features`` must be non-null and valid for both DataFrames.
    If the training data does not contain both classes, no model is fitted and every row gets the
    Laplace-smoothed positive rate.
    """
    feature_vector = array_to_vector(
        array(*(feature.cast("double") for feature in features))
    )
    training_data = materialize(
        train_df.select(
            feature_vector.alias("_features"),
            col(label_col).cast("double").alias("label"),
        )
    )
    num_examples, num_positives = training_data.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if num_positives in (0, num_examples):
        return df.withColumn(
            "probability", lit((num_positives + 1) / (num_examples + 2))
        )
    estimator = LogisticRegression(
        featuresCol="_features", regParam=0.01, maxIter=50, tol=1e-5
    )
    predictions = estimator.fit(training_data).transform(
        df.withColumn("_features", feature_vector)
    )
    return predictions.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )
