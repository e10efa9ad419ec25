"""Linear and logistic regression, fitted with MLlib, saved as JSON and scored as an expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrangle.sources.storage import StoragePath

# Negligible regularization that keeps the fit defined under collinearity or perfect separation.
RIDGE_PENALTY = 1e-6
TOLERANCE = 1e-4


@dataclass(frozen=True)
class LinearModel:
    """A linear model whose weights apply to features centred on their training means.

    Null features are imputed with that mean. ``intercept`` is None if there was no training data.
    """

    logistic: bool
    intercept: float | None
    means: dict[str, float]
    weights: dict[str, float]

    def predict(self) -> Column:
        score = F.lit(self.intercept).cast("double")
        for name, weight in self.weights.items():
            score += weight * _centre_feature(name, self.means[name])
        return 1 / (1 + F.exp(-score)) if self.logistic else score

    def save(self, path: StoragePath) -> None:
        path.write_json(asdict(self))

    @classmethod
    def load(cls, path: StoragePath) -> LinearModel:
        return cls(**path.read_json())


def _centre_feature(name: str, mean: float) -> Column:
    return F.coalesce(F.col(name).cast("double") - mean, F.lit(0.0))


def fit(
    training_df: DataFrame, features: Sequence[str], label: str, logistic: bool
) -> LinearModel:
    """Fit a linear regression for a numeric label or a logistic regression for a boolean label.

    Constant features are dropped. If the label or all features are constant, the model predicts
    the label's mean.
    """
    numeric_df = training_df.selectExpr(
        *(f"double({name}) AS {name}" for name in (*features, label))
    )
    stats = numeric_df.selectExpr(
        *(
            f"struct(avg({n}) AS mean, min({n}) < max({n}) AS varies) AS {n}"
            for n in numeric_df.columns
        )
    ).first()
    means = {name: stats[name].mean for name in features if stats[name].varies}
    if not means or not stats[label].varies:
        return LinearModel(False, stats[label].mean, {}, {})

    centred_df = numeric_df.withColumns(
        {name: _centre_feature(name, mean) for name, mean in means.items()}
    )
    assembled_df = VectorAssembler(
        inputCols=list(means), outputCol="features"
    ).transform(centred_df)
    estimator_cls = LogisticRegression if logistic else LinearRegression
    model = estimator_cls(labelCol=label, regParam=RIDGE_PENALTY, tol=TOLERANCE).fit(
        assembled_df
    )
    weights = dict(zip(means, model.coefficients.toArray().tolist()))
    return LinearModel(logistic, model.intercept, means, weights)
