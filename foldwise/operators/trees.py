"""Random forests and gradient-boosted trees from Spark ML. The regressors minimise squared error."""

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)

from foldwise.operators.spark_ml import SparkClassifier, SparkRegressor

# Minimum number of training rows in a regression tree leaf.
MIN_ROWS_PER_LEAF = 5


@dataclass(frozen=True)
class RandomForest(SparkClassifier):
    """Random forest classifier that samples sqrt(n_features) candidate features at each split."""

    trees: int = 10
    depth: int = 7
    seed: int = 1

    def estimator(self):
        return RandomForestClassifier(
            numTrees=self.trees, maxDepth=self.depth, seed=self.seed, cacheNodeIds=True
        )


@dataclass(frozen=True)
class BoostedTrees(SparkClassifier):
    """Gradient-boosted binary classifier with logistic loss. Each round takes `depth` passes over the data."""

    rounds: int = 100
    depth: int = 3
    step: float = 0.1
    seed: int = 1

    def estimator(self):
        return GBTClassifier(
            maxIter=self.rounds, maxDepth=self.depth, stepSize=self.step, seed=self.seed
        )


@dataclass(frozen=True)
class RegressionTree(SparkRegressor):
    """Decision tree regressor."""

    depth: int = 7
    leaf_rows: int = MIN_ROWS_PER_LEAF
    seed: int = 1

    def estimator(self):
        return DecisionTreeRegressor(
            maxDepth=self.depth, minInstancesPerNode=self.leaf_rows, seed=self.seed
        )


@dataclass(frozen=True)
class RegressionForest(SparkRegressor):
    """Random forest regressor that samples half of the features at each split.

    With `bagged=False`, every tree trains on all rows and the trees differ only through feature sampling.
    """

    trees: int = 20
    depth: int = 7
    leaf_rows: int = MIN_ROWS_PER_LEAF
    bagged: bool = True
    seed: int = 1

    def estimator(self):
        return RandomForestRegressor(
            numTrees=self.trees,
            maxDepth=self.depth,
            minInstancesPerNode=self.leaf_rows,
            bootstrap=self.bagged,
            featureSubsetStrategy="0.5",
            seed=self.seed,
            cacheNodeIds=True,
        )


@dataclass(frozen=True)
class BoostedRegression(SparkRegressor):
    """Gradient-boosted tree regressor. Each round takes `depth` passes over the data."""

    rounds: int = 10
    depth: int = 4
    step: float = 0.5
    leaf_rows: int = MIN_ROWS_PER_LEAF
    seed: int = 1

    def estimator(self):
        booster = GBTRegressor(
            maxIter=self.rounds, maxDepth=self.depth, stepSize=self.step, seed=self.seed
        )
        return booster.setMinInstancesPerNode(self.leaf_rows)
