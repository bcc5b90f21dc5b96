"""Jobs for multiclass classification of points with two features and string labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.losses import multiclass_log_loss
from foldwise.functions.numeric import all_finite, nested_literal, double_literal
from foldwise.functions.vectors import argmax, softmax
from foldwise.operators.bayes import GaussianBayes
from foldwise.operators.calibration import calibrate_across_folds
from foldwise.operators.learners import (
    ALL_ROWS,
    to_labelled_features,
    assemble_features,
    index_classes,
)
from foldwise.operators.linear import LinearModel, LinearSvc, Logistic
from foldwise.operators.lookups import lookup_join
from foldwise.operators.metrics import roc_curve, binary_classification_metrics
from foldwise.operators.moments import compute_summaries
from foldwise.operators.neighbours import NeighbourVote
from foldwise.operators.splits import with_alternating_split, with_stratified_folds
from foldwise.operators.stacking import Stack
from foldwise.operators.trees import RandomForest
from foldwise.operators.validation import (
    fit_learners,
    train_fold_filters,
    with_model_outputs,
)
from foldwise.operators.voting import VotingModel
from foldwise.runtime import (
    cached,
    map_concurrently,
    create_local_df,
    repartition_small_input,
    staged,
    run_concurrently,
)
from foldwise.sources.sinks import JobOutput
from foldwise.sources.tables import Source, read_table

COORDINATE_COLUMNS = ("x1", "x2")


def _read_valid_points(spark: SparkSession, source: Source) -> DataFrame:
    """Read the points that have finite coordinates and a non-null label."""
    points_df = read_table(spark, source, "class_points").filter(
        all_finite(COORDINATE_COLUMNS) & F.col("label").isNotNull()
    )
    return to_labelled_features(points_df, "point_id", COORDINATE_COLUMNS, "label")


def _class_name(class_names: Sequence[str], index: Column) -> Column:
    return nested_literal(list(class_names), "array<string>")[index]


def decision_regions(
    spark: SparkSession, source: Source, *, steps: int = 100
) -> DataFrame:
    """Predict classes on a grid covering the points, using three base models and their stacking ensemble."""
    base_learners = {
        "knn": NeighbourVote(1, decimals=None),
        "bayes": GaussianBayes(),
        "forest": RandomForest(10),
    }
    indexed_df, class_names = index_classes(_read_valid_points(spark, source))
    with cached(repartition_small_input(indexed_df)) as train_df:
        stack_model, (summary,) = run_concurrently(
            spark,
            lambda: Stack(base_learners).fit(train_df),
            lambda: compute_summaries(train_df),
        )
    coordinate_exprs = [
        f"{double_literal(low - 1)} + {index} * {double_literal(high - low + 2)} / {steps - 1} AS {axis}"
        for axis, index, low, high in zip(
            COORDINATE_COLUMNS, "ij", summary.low, summary.high
        )
    ]
    cells_df = spark.range(steps * steps).selectExpr(
        "id", f"int(id div {steps}) AS i", f"int(id % {steps}) AS j"
    )
    grid_df = cells_df.selectExpr("*", *coordinate_exprs).withColumn(
        "features", assemble_features(COORDINATE_COLUMNS)
    )
    predictions_df = stack_model.transform(grid_df, "stack").withColumn(
        "stack", argmax("stack")
    )
    return predictions_df.select(
        "i",
        "j",
        *COORDINATE_COLUMNS,
        *(
            _class_name(class_names, F.col(name)).alias(f"{name}_label")
            for name in (*base_learners, "stack")
        ),
    )


def linear_svc_margins(
    spark: SparkSession, source: Source, *, c: float = 1.0
) -> DataFrame:
    """Fit one-vs-rest linear SVCs on an alternating split and return the held-out margins and softmax values."""
    split_df = with_alternating_split(_read_valid_points(spark, source))
    indexed_df, class_names = index_classes(split_df.filter("NOT held_out"))
    with cached(indexed_df) as train_df:
        model = LinearSvc(c).fit(train_df)
    scored_df = model.scores(split_df.filter("held_out"), "margin").withColumns(
        {
            "softmax": softmax("margin", len(class_names)),
            "negated_softmax": softmax("margin", len(class_names), negate=True),
            "predicted": argmax("margin"),
        }
    )
    per_class_values = F.posexplode(
        F.arrays_zip("margin", "softmax", "negated_softmax")
    ).alias("index", "values")
    return scored_df.select("id", "predicted", per_class_values).select(
        F.col("id").alias("point_id"),
        _class_name(class_names, F.col("index")).alias("label"),
        "values.*",
        F.expr("index = predicted AS is_predicted"),
    )


def multiclass_vote(
    spark: SparkSession, source: Source, *, weights: tuple[float, ...] = (2.0, 1.0, 1.0)
) -> DataFrame:
    """Fit a voting ensemble of logistic regression, random forest and naive Bayes on an alternating split.

    Returns each held-out point's true label, each member's prediction, and the weighted hard and soft votes.
    """
    learners = {
        "logistic": Logistic(),
        "forest": RandomForest(10),
        "bayes": GaussianBayes(),
    }
    split_df = with_alternating_split(_read_valid_points(spark, source))
    indexed_df, class_names = index_classes(split_df.filter("NOT held_out"))
    with cached(indexed_df) as train_df:
        (members,) = fit_learners(train_df, learners, [ALL_ROWS])
    vote_cols = {
        voting: VotingModel(members, voting, weights, len(class_names)).shares()
        for voting in ("hard", "soft")
    }
    predictions_df = with_model_outputs(
        split_df.filter("held_out"), members
    ).withColumns(vote_cols)
    return predictions_df.select(
        F.col("id").alias("point_id"),
        "label",
        *(
            _class_name(class_names, argmax(name)).alias(f"{name}_label")
            for name in (*members, *vote_cols)
        ),
    )


def one_against_rest_report(
    spark: SparkSession, source: Source, *, decimals: int = 6
) -> DataFrame:
    """Fit naive Bayes on an alternating split and compute one-vs-rest metrics on the held-out points.

    Returns the ROC curve of each `pos_label` with its `auc` and `brier` score. Each curve has one row per
    distinct probability, rounded to `decimals`.
    """
    split_df = with_alternating_split(_read_valid_points(spark, source))
    train_df, class_names = index_classes(split_df.filter("NOT held_out"))
    scored_df = (
        GaussianBayes().fit(train_df).transform(split_df.filter("held_out"), "chances")
    )
    exploded_df = scored_df.select(
        "label",
        F.posexplode(F.slice("chances", 1, len(class_names))).alias("index", "chance"),
    )
    pos_label = _class_name(class_names, F.col("index")).alias("pos_label")
    class_scores_df = staged(
        exploded_df.select(
            pos_label, "label", F.round("chance", decimals).alias("score")
        )
    )
    roc_df, metrics_df = (
        metric_fn(class_scores_df, ["pos_label"], F.col("pos_label"))
        for metric_fn in (roc_curve, binary_classification_metrics)
    )
    return lookup_join(
        roc_df, metrics_df.select("pos_label", "auc", "brier"), "pos_label", "threshold"
    )


class _RawMarginModel(LinearModel):
    """A linear model that outputs raw margins, the input a calibrator expects."""

    def transform(self, df, output_col):
        return self.scores(df, output_col)


def _compute_log_losses(
    scored_df: DataFrame, methods: Sequence[str]
) -> dict[str, tuple[int, float]]:
    """Return the row count and log loss for each method's probability column. Probabilities must sum to 1."""
    unpivoted_df = scored_df.unpivot("label", list(methods), "method", "chances")
    max_sum_error = F.expr(
        "max(abs(aggregate(chances, -1D, (total, chance) -> total + chance)))"
    )
    metrics = (
        unpivoted_df.groupBy("method")
        .agg(F.count("*"), multiclass_log_loss("label", "chances"), max_sum_error)
        .collect()
    )
    for method, _, _, error in metrics:
        if not error < 1e-6:
            raise ArithmeticError(
                f"the chances of method {method!r} are off 1 by {error}"
            )
    return {method: (row_count, loss) for method, row_count, loss, _ in metrics}


def multiclass_calibration_check(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Check whether cross-validated calibration lowers the log loss of a linear SVC and of a random forest.

    Uncalibrated margins are converted to probabilities by normalising `exp(-margin)`. Calibration methods
    that do not lower the log loss are flagged in the result and in the report.
    """
    methods = ("isotonic", "sigmoid")
    base_configs = {"svc": (LinearSvc(), 2), "forest": (RandomForest(10), 3)}
    split_df = with_alternating_split(_read_valid_points(spark, source))
    indexed_df, class_names = index_classes(split_df.filter("NOT held_out"))
    label_index = (
        F.array_position(
            nested_literal(class_names, "array<string>"), F.col("label")
        ).cast("int")
        - 1
    )
    test_df = split_df.filter("held_out").withColumn("label", label_index)

    def evaluate_calibration(base_name: str) -> list[tuple]:
        learner, num_folds = base_configs[base_name]
        folds_df = train_df.withColumnRenamed(base_name, "fold")
        full_model, *fold_models = learner.fit_each(
            folds_df, [ALL_ROWS, *train_fold_filters(num_folds)]
        )
        if isinstance(full_model, LinearModel):
            uncalibrated_df = full_model.scores(test_df, "none").withColumn(
                "none", softmax("none", len(class_names), negate=True)
            )
            fold_models = [_RawMarginModel(model.coefficients) for model in fold_models]
        else:
            uncalibrated_df = full_model.transform(test_df, "none")
        baseline_losses, calibrated_losses = run_concurrently(
            spark,
            lambda: _compute_log_losses(uncalibrated_df, ["none"]),
            lambda: _compute_log_losses(
                calibrate_across_folds(
                    folds_df, fold_models, test_df, methods, keep=["label"]
                ),
                methods,
            ),
        )
        _, baseline_loss = baseline_losses["none"]
        return [
            (base_name, method, row_count, loss, loss < baseline_loss)
            for method, (row_count, loss) in (
                baseline_losses | calibrated_losses
            ).items()
        ]

    with cached(
        with_stratified_folds(
            indexed_df,
            {
                base_name: num_folds
                for base_name, (_, num_folds) in base_configs.items()
            },
        )
    ) as train_df:
        records = [
            record
            for base_records in map_concurrently(
                spark, evaluate_calibration, base_configs
            )
            for record in base_records
        ]
    report_lines = [
        f"{base_name}, {method}: log loss {loss:.4f}"
        + ("" if improved or method == "none" else "  NOT IMPROVED")
        for base_name, method, _, loss, improved in records
    ]
    JobOutput(spark, output).report("calibration_check", report_lines)
    return create_local_df(
        spark,
        records,
        "base string, method string, n_test bigint, log_loss double, improved boolean",
    )
