"""Feature selection: drop highly correlated features, then keep those selected by an L1-regularized model."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aislewise.models.inputs import INPUTS, TrainingSet
from aislewise.operators.correlation import correlate
from aislewise.operators.small_tables import create_small_table
from aislewise.schemas import LABEL

CORRELATION_THRESHOLD = 0.95
LOSS_WEIGHT = 0.05
COEFFICIENT_THRESHOLD = 1e-8


def find_correlated_features(
    train: DataFrame, features: Sequence[str], threshold: float = CORRELATION_THRESHOLD
) -> DataFrame:
    """Return each feature's maximum absolute correlation with any earlier feature, including dropped ones.

    Features above `threshold` are flagged as `dropped`.
    """
    correlations = correlate(train, features)
    rows = []
    for index, feature in enumerate(features):
        earlier_correlations = [
            correlations.between(feature, earlier) for earlier in features[:index]
        ]
        max_abs_corr = max(
            (abs(value) for value in earlier_correlations if value is not None),
            default=None,
        )
        rows.append(
            (
                feature,
                index + 1,
                max_abs_corr,
                max_abs_corr is not None and max_abs_corr > threshold,
            )
        )
    schema = "feature string, position int, max_abs_correlation double, dropped boolean"
    return create_small_table(train.sparkSession, rows, schema)


@dataclass(frozen=True)
class SparseFit:
    """The coefficients of an L1-regularized logistic regression on standardized features."""

    coefficients: dict[str, float]
    intercept: float

    @property
    def selected(self) -> tuple[str, ...]:
        """The features with non-zero coefficients."""
        return tuple(
            name
            for name, value in self.coefficients.items()
            if abs(value) > COEFFICIENT_THRESHOLD
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a table with one row per feature and one for the intercept."""
        rows = [
            (name, value, name in self.selected)
            for name, value in self.coefficients.items()
        ]
        rows.append(("intercept", self.intercept, False))
        return create_small_table(
            spark, rows, "feature string, coefficient double, selected boolean"
        )


def fit_sparse_logistic(
    training: TrainingSet, loss_weight: float = LOSS_WEIGHT
) -> SparseFit:
    """Minimize the L1 norm of the coefficients plus `loss_weight` times the class-balanced logistic loss."""
    train_df = training.rows.select(
        array_to_vector(col(INPUTS)).alias("features"),
        training.classes.balanced_weight().alias("weight"),
        LABEL,
    )
    # MLlib divides the loss by the total weight, which for balanced weights is the number of users.
    model = LogisticRegression(
        labelCol=LABEL,
        weightCol="weight",
        family="binomial",
        elasticNetParam=1.0,
        regParam=1 / (loss_weight * training.classes.users),
        standardization=False,
        maxIter=1000,
        tol=1e-5,
    ).fit(train_df)
    coefficients = dict(
        zip(training.preprocessor.scaler.columns, model.coefficients.toArray().tolist())
    )
    return SparseFit(coefficients, model.intercept)
