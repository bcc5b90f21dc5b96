"""Numeric encoders for categorical columns, tag sets and timestamps.

Category levels are learned from the training data and matched exactly.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.numeric import nested_literal, quote_identifier
from foldwise.functions.vectors import norm_sql
from foldwise.operators.learners import assemble_features
from foldwise.operators.lookups import lookup_join
from foldwise.operators.ranking import add_row_numbers
from foldwise.runtime import prepare_lookup_table, run_concurrently


def _unpivot_factors(
    df: DataFrame, factor_cols: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot to one row per input row and `factor`, with its `level` cast to string."""
    string_df = df.select(
        *id_cols, *(F.col(name).cast("string") for name in factor_cols)
    )
    return string_df.unpivot(list(id_cols), list(factor_cols), "factor", "level")


def one_hot_encode(
    train_df: DataFrame, df: DataFrame, key: str, factor_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key, `factor` and training `level`, with its `level_index` and a 0/1 `indicator`.

    Each row is exploded over its factor's level indexes and joined to the level names. This keeps the
    join key evenly distributed even when the levels are skewed, and supports any cardinality.
    """
    levels_df, n_levels = add_row_numbers(
        _unpivot_factors(train_df, factor_cols).dropna().distinct(), "factor", "level"
    )
    spans = dict(
        levels_df.groupBy("factor")
        .agg(F.array(F.min("position"), F.max("position")))
        .collect()
    )
    span = nested_literal(spans, "map<string, array<bigint>>")[F.col("factor")]
    values_df = _unpivot_factors(df, factor_cols, key).select(
        key, F.col("level").alias("value"), span.alias("span")
    )
    exploded_df = values_df.withColumn(
        "position", F.expr("explode(sequence(span[0], span[1]))")
    )
    return exploded_df.join(
        prepare_lookup_table(levels_df, n_levels), "position"
    ).selectExpr(
        key,
        "factor",
        "level",
        "int(position - span[0]) AS level_index",
        "int(value <=> level) AS indicator",
    )


def multi_hot_encode(
    train_df: DataFrame, df: DataFrame, key: str, tags_col: str
) -> DataFrame:
    """Return one row per key and in-vocabulary `tag`, with its `tag_index` and the vocabulary size, `n_tags`."""
    vocab_df, n_tags = add_row_numbers(
        train_df.select(F.explode(tags_col).alias("tag")).dropna().distinct(), "tag"
    )
    exploded_df = df.select(key, F.explode(F.array_distinct(tags_col)).alias("tag"))
    matched_df = lookup_join(exploded_df, vocab_df, "tag", key, n_tags).filter(
        "position IS NOT NULL"
    )
    return matched_df.selectExpr(
        key, "tag", "int(position) AS tag_index", f"int({n_tags}) AS n_tags"
    )


@dataclass(frozen=True)
class Trend:
    """Least-squares trend of a target over time, stored as slope and means. Fields are None for empty input."""

    slope: float | None
    mean_time: float | None
    mean_target: float | None

    @classmethod
    def fit(cls, df: DataFrame, time: Column, target_col: str) -> "Trend":
        """Fit the trend. Expects non-null time and target values; the slope is 0 if time is constant."""
        slope = F.when(F.min(time) < F.max(time), F.regr_slope(target_col, time)).when(
            F.count("*") > 0, 0.0
        )
        return cls(*df.agg(slope, F.avg(time), F.avg(target_col)).first())

    def at(self, time: Column) -> Column:
        """Evaluate the trend at `time`."""
        return (
            F.lit(self.mean_target) + F.lit(self.slope) * (time - F.lit(self.mean_time))
        ).cast("double")


def with_calendar_features(df: DataFrame, timestamp: str) -> DataFrame:
    """Add `weekday` (Monday is 0), `month` and `hour`."""
    return df.withColumns(
        {
            "weekday": F.weekday(timestamp),
            "month": F.month(timestamp),
            "hour": F.hour(timestamp),
        }
    )


@dataclass(frozen=True)
class MixedFeatures:
    """Feature encoder for continuous, categorical and timestamp columns.

    The dense features are the L2-normalised continuous columns, one-hot weekday and month, the hour, and the
    target's trend over time as `growth`. Each categorical factor adds one indicator per level. The `levels` stay
    in a DataFrame, indexed by `position` in descending order of frequency, so any cardinality is supported.
    """

    continuous: Sequence[str]
    factors: Sequence[str]
    timestamp: str
    time: Column
    calendar: Mapping[str, Sequence[int]]
    trend: Trend
    levels: DataFrame
    n_levels: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        continuous: Sequence[str],
        factors: Sequence[str],
        timestamp: str,
        time: Column,
        target_col: str,
    ) -> "MixedFeatures":
        """Learn the levels and the trend from training data; `time` is the timestamp as a number."""
        counts_df = (
            _unpivot_factors(df, factors).dropna().groupBy("factor", "level").count()
        )
        calendar_aggs = (
            F.sort_array(F.collect_set(part)).alias(part)
            for part in ("weekday", "month")
        )
        calendar, trend, (levels_df, n_levels) = run_concurrently(
            df.sparkSession,
            with_calendar_features(df, timestamp).agg(*calendar_aggs).first,
            lambda: Trend.fit(df, time, target_col),
            lambda: add_row_numbers(
                counts_df.withColumn("rarity", -F.col("count")),
                "rarity",
                "factor",
                "level",
            ),
        )
        if trend.slope is None:
            raise ValueError("there are no rows to fit on")
        return cls(
            continuous,
            factors,
            timestamp,
            time,
            calendar.asDict(),
            trend,
            levels_df.drop("rarity"),
            n_levels,
        )

    def _dense_terms(self) -> dict[str, str]:
        continuous_exprs = {
            name: f"{quote_identifier(name)} / _length" for name in self.continuous
        }
        calendar_exprs = {
            f"{part}={value}": f"{part} = {value}"
            for part, values in self.calendar.items()
            for value in values
        }
        return continuous_exprs | calendar_exprs | {"hour": "hour", "growth": "_growth"}

    def _with_dense_part(self, df: DataFrame) -> DataFrame:
        l2_norm = F.expr(
            norm_sql([quote_identifier(name) for name in self.continuous], "l2")
        )
        calendar_df = with_calendar_features(df, self.timestamp)
        enriched_df = calendar_df.withColumns(
            {"_length": l2_norm, "_growth": self.trend.at(self.time)}
        )
        return enriched_df.select(
            *df.columns, assemble_features(list(self._dense_terms().values()))
        )

    def listed(self, df: DataFrame, key: str) -> DataFrame:
        """Encode in long format: one row per key and `feature` name with its `feature_value`, including zeros."""
        feature_names = nested_literal(list(self._dense_terms()), "array<string>")
        dense_df = self._with_dense_part(df).select(
            key, F.inline(F.arrays_zip(feature_names, "features"))
        )
        dense_df = dense_df.toDF(key, "feature", "feature_value")
        level_map = F.create_map(
            *(
                expr
                for name in self.factors
                for expr in (F.lit(name), F.col(name).cast("string"))
            )
        )
        exploded_df = df.select(
            key,
            level_map.alias("own"),
            F.expr(f"explode(sequence(0L, {self.n_levels - 1})) AS position"),
        )
        joined_df = exploded_df.join(
            prepare_lookup_table(self.levels, self.n_levels), "position"
        )
        return dense_df.union(
            joined_df.selectExpr(
                key, "factor || '=' || level", "double(own[factor] <=> level)"
            )
        )

    def transform(self, df: DataFrame, key: str) -> DataFrame:
        """Add the dense `features` and a `levels` array with each factor's level position, or null if unseen."""
        encoded_df = self._with_dense_part(df)
        for name in self.factors:
            lookup_df = self.levels.filter(F.col("factor") == name).select(
                "level", F.col("position").alias(f"_at_{name}")
            )
            encoded_df = lookup_join(
                encoded_df.withColumn("level", F.col(name).cast("string")),
                lookup_df,
                "level",
                key,
                self.n_levels,
            )
        positions = F.array(
            *(F.col(f"_at_{name}").cast("int") for name in self.factors)
        )
        return encoded_df.select(
            *df.columns,
            "features",
            positions.alias("levels", metadata={"count": self.n_levels}),
        )
