"""Regressors for rows with dense `features` followed by any number of one-hot indicators.

Inputs have a `levels` column, as produced by `MixedFeatures`: the index of the active indicator for each categorical
factor, or null. No learner here materialises a rows x indicators or indicators x indicators matrix.
"""

from dataclasses import dataclass
from itertools import product

from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.vectors import element_exprs, sum_sql
from foldwise.operators.learners import Learner, Model, feature_width, assemble_features
from foldwise.operators.neighbours import NeighbourJoin, Search
from foldwise.operators.spark_ml import SparkRegressor
from foldwise.operators.validation import union_all
from foldwise.runtime import map_concurrently

_MAX_ITERATIONS = 2000


class _ConvergenceChecked(SparkRegressor):
    """An iterative Spark ML learner that raises if it reaches the iteration limit."""

    def fit(self, df):
        model = super().fit(df)
        summary = model.fitted.summary
        if (
            summary.numIter if hasattr(summary, "numIter") else summary.totalIterations
        ) >= _MAX_ITERATIONS:
            raise ArithmeticError(
                f"{self} had not settled after {_MAX_ITERATIONS} passes"
            )
        return model


@dataclass(frozen=True)
class SparseElasticNet(_ConvergenceChecked):
    """Linear regression with equal lasso and ridge penalties on standardised features."""

    penalty: float = 1.0

    def estimator(self):
        return LinearRegression(
            regParam=self.penalty,
            elasticNetParam=0.5,
            solver="l-bfgs",
            maxIter=_MAX_ITERATIONS,
        )


@dataclass(frozen=True)
class SparseHuber(_ConvergenceChecked):
    """Linear regression with Huber loss and a ridge penalty to prevent overfitting on rare levels."""

    penalty: float = 1e-3

    def estimator(self):
        return LinearRegression(
            loss="huber", regParam=self.penalty, tol=1e-5, maxIter=_MAX_ITERATIONS
        )


@dataclass(frozen=True)
class SparseKMeans(_ConvergenceChecked):
    """K-means clustering that predicts each row's cluster id."""

    clusters: int = 2
    seed: int = 1

    def estimator(self):
        return KMeans(
            k=self.clusters, seed=self.seed, tol=0.01, maxIter=_MAX_ITERATIONS
        )


def _embed_for_neighbour_search(
    df: DataFrame, match_mask: tuple[bool, ...], is_query: bool
) -> DataFrame:
    """Embed each factor as a single coordinate, such that the one-hot distance is never underestimated.

    For factors set in `match_mask`, rows with the same level share a coordinate. For the others, all levels are
    assumed to differ: a reference row with a non-null level is at distance 1, and the query row's contribution
    to the squared distance is returned as `surcharge`.
    """
    levels = element_exprs("levels", len(match_mask))
    not_null_flags = [f"int({level} IS NOT NULL)" for level in levels]
    coordinates = [
        f"1.5D * coalesce({level}, -1)" if is_matched else "0" if is_query else flag
        for level, flag, is_matched in zip(levels, not_null_flags, match_mask)
    ]
    features = assemble_features(
        [*element_exprs("features", feature_width(df)), *coordinates]
    )
    distance_offset = sum_sql(
        [
            "0",
            *(
                flag
                for flag, is_matched in zip(not_null_flags, match_mask)
                if not is_matched
            ),
        ]
    )
    return df.select(
        "id",
        features,
        F.expr(f"{distance_offset} AS surcharge" if is_query else "label"),
    )


@dataclass(frozen=True)
class SparseNeighbourModel(Model):
    """A k-NN model with one search per subset of matched factors. The true distance is the minimum over searches."""

    searches: dict[tuple[bool, ...], NeighbourJoin]
    k: int
    decimals: int

    def transform(self, df, output):
        candidates_df = union_all(
            join.attach(_embed_for_neighbour_search(df, match_mask, True))
            for match_mask, join in self.searches.items()
        )
        adjusted_sql = f"transform(neighbours, one -> struct(round(one.distance + surcharge, {self.decimals}), one))"
        sorted_candidates = F.expr(f"sort_array(flatten(collect_list({adjusted_sql})))")
        nearest = F.array_distinct(
            F.transform(
                sorted_candidates,
                lambda candidate: candidate["one"].dropFields("distance"),
            )
        )
        labels_df = candidates_df.groupBy("id").agg(
            F.slice(nearest, 1, self.k)["label"].alias("labels")
        )
        mean_sql = "try_divide(aggregate(labels, 0D, (total, label) -> total + label), size(labels))"
        return df.join(labels_df.select("id", F.expr(mean_sql).alias(output)), "id")


@dataclass(frozen=True)
class SparseKNNRegressor(Learner):
    """Exact k-NN regression: predicts the mean label of the k nearest rows over features and indicators.

    Runs 2 ** `factors` searches, each low-dimensional regardless of the number of levels.
    """

    factors: int
    k: int = 5
    decimals: int = 6

    def fit(self, df):
        def build_search(match_mask: tuple[bool, ...]) -> NeighbourJoin:
            return NeighbourJoin(
                _embed_for_neighbour_search(df, match_mask, False),
                Search(self.k, self.decimals),
            )

        match_masks = list(product((False, True), repeat=self.factors))
        searches = dict(
            zip(
                match_masks,
                map_concurrently(df.sparkSession, build_search, match_masks),
            )
        )
        return SparseNeighbourModel(searches, self.k, self.decimals)
