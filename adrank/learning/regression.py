"""Generalised linear models with features defined as SQL expressions."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrank.runtime import cached, materialize

# The inverse of each family's link function.
_INVERSE_LINKS = {
    "gaussian": lambda eta: eta,
    "binomial": lambda eta: 1.0 / (1.0 + F.exp(-eta)),
    "poisson": F.exp,
}
# The linear predictor is clipped to this magnitude so that every prediction is finite and a
# probability is never exactly 0 or 1.
_LINEAR_PREDICTOR_LIMIT = 30.0
# Bin width for pre-aggregating training examples. Features are logarithms, flags or ratios.
_GRID_STEP = 0.25


@dataclass(frozen=True)
class RegressionSpec:
    """A GLM specification. ``features``, ``label`` and ``weight`` are SQL expressions."""

    name: str
    family: str
    features: Mapping[str, str]
    label: str
    weight: str = "1"

    def fit(self, examples: DataFrame, model_dir: str) -> None:
        """Fit the model to all examples and save it under its name in ``model_dir``.

        Two low-weight pseudo-observations act as a weak prior, so the fit is defined even when the
        input is empty or all labels are equal.
        """
        pseudo_observations = examples.sparkSession.range(
            2, numPartitions=1
        ).selectExpr(
            *(f"0D AS {name}" for name in self.features),
            "double(id) AS label",
            "1E-3 AS weight",
        )
        training_df = self._pooled(examples).unionByName(pseudo_observations)
        assembler = VectorAssembler(inputCols=list(self.features), outputCol="features")
        vectors = assembler.transform(training_df).select("features", "label", "weight")
        estimator = GeneralizedLinearRegression(
            family=self.family, weightCol="weight", regParam=1e-4, tol=1e-3
        )
        with cached(vectors):
            estimator.fit(vectors).write().overwrite().save(f"{model_dir}/{self.name}")

    def prediction(self, model_dir: str) -> Column:
        """Load the saved model as a column expression that scores rows without building vectors."""
        model = GeneralizedLinearRegressionModel.load(f"{model_dir}/{self.name}")
        terms = zip(model.coefficients, self.features.values(), strict=True)
        linear_predictor = (
            F.expr(" + ".join(f"{w}D * ({sql})" for w, sql in terms)) + model.intercept
        )
        clipped = F.greatest(
            F.least(linear_predictor, F.lit(_LINEAR_PREDICTOR_LIMIT)),
            F.lit(-_LINEAR_PREDICTOR_LIMIT),
        )
        return _INVERSE_LINKS[self.family](clipped)

    def _pooled(self, examples: DataFrame) -> DataFrame:
        """Bin examples by feature values and return each bin's weighted mean and total weight.

        The examples are scanned only once, and the solver iterates over the bins.
        """
        value_exprs = {**self.features, "label": self.label}
        column_exprs = {**value_exprs, "weight": self.weight}
        features_df = examples.selectExpr(
            *(f"double({sql}) AS {name}" for name, sql in column_exprs.items())
        )
        bin_keys = [F.expr(f"rint({name} / {_GRID_STEP}D)") for name in self.features]
        means = [
            F.expr(f"sum(weight * {name}) / sum(weight) AS {name}")
            for name in value_exprs
        ]
        binned_df = features_df.groupBy(*bin_keys).agg(
            *means, F.expr("sum(weight) AS weight")
        )
        return materialize(binned_df.select(*column_exprs))
