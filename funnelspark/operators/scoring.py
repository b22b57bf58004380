"""Train a binary classifier and predict probabilities."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelspark.functions.columns import array_literal
from funnelspark.functions.measures import coalesce_zero
from funnelspark.session import materialize

NUM_HASH_FEATURES = 2**12
MAX_EXAMPLES = 5_000_000

# L2 regularization strength in pseudo-examples. Its effect shrinks as the training set grows.
PRIOR_STRENGTH = 20.0


def predict_probability(
    examples: DataFrame,
    scoring_df: DataFrame,
    output_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Fit a logistic regression on the boolean `label` of `examples` and score `scoring_df`.

    `numeric_cols` must be non-null, and each gets its own coefficient. Categorical features are
    hashed into a fixed-size vector, which bounds the model size and handles unseen values. Training
    data above `max_examples` rows is downsampled to about that size; all of `scoring_df` is scored.
    If either class is absent from the training data, every row gets the smoothed positive rate.
    """
    labelled = examples.select(
        F.col("label").cast("double"), *numeric_cols, *categorical_cols
    )
    sample_fraction = min(1.0, max_examples / max(labelled.count(), 1))
    train_df = materialize(labelled.sample(sample_fraction, seed=0).hint("rebalance"))
    total_count, positive_count = train_df.agg(
        F.count("*"), coalesce_zero(F.sum("label"))
    ).first()
    if positive_count in (0, total_count):
        return scoring_df.withColumn(
            output_col, F.lit((positive_count + 1) / (total_count + 2))
        )

    def hash_features(df: DataFrame) -> DataFrame:
        hasher = FeatureHasher(numFeatures=NUM_HASH_FEATURES, outputCol="_hashed")
        hasher = hasher.setInputCols(list(categorical_cols)).setCategoricalCols(
            list(categorical_cols)
        )
        return hasher.transform(df) if categorical_cols else df

    inputs = [*numeric_cols, "_hashed"] if categorical_cols else list(numeric_cols)
    features = VectorAssembler(inputCols=inputs, outputCol="features").transform(
        hash_features(train_df)
    )
    model = LogisticRegression(regParam=PRIOR_STRENGTH / total_count, tol=1e-3).fit(
        features
    )
    probability = 1 / (1 + F.exp(-_log_odds(model, numeric_cols)))
    return hash_features(scoring_df).select(
        *scoring_df.columns, probability.alias(output_col)
    )


def _log_odds(model: LogisticRegressionModel, numeric_cols: Sequence[str]) -> Column:
    """Build the log-odds expression from the numeric features and the sparse vector `_hashed`.

    The model itself references its SparkSession, which can't always be serialized to executors.
    """
    weights = model.coefficients.toArray().tolist()
    weighted = (
        F.col(name) * weight
        for name, weight in zip(numeric_cols, weights, strict=False)
    )
    numeric_log_odds = sum(weighted, F.lit(model.intercept))
    if len(weights) == len(numeric_cols):
        return numeric_log_odds
    hash_weights = array_literal(weights[len(numeric_cols) :], "double")
    hashed = F.unwrap_udt("_hashed")
    terms = F.zip_with(
        hashed["indices"], hashed["values"], lambda i, x: F.get(hash_weights, i) * x
    )
    return F.aggregate(terms, numeric_log_odds, lambda acc, term: acc + term)
