"""Scalar column expressions on numbers and probabilities."""

import json
import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quote_identifier(name: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """Format a double as a SQL literal that round-trips exactly."""
    value = float(value)
    return f"({value!r}D)" if math.isfinite(value) else f"double('{value}')"


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal in one call; Catalyst constant-folds it."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a generator so that Catalyst does not inline it into downstream expressions."""
    return F.explode(F.array(value))


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is null, NaN or infinite. The result is never null."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def all_finite(column_names: Iterable[str]) -> Column:
    """Return true if all the given columns are finite. The result is never null."""
    condition = " AND ".join(
        f"abs({quote_identifier(name)}) < double('inf')" for name in column_names
    )
    return F.expr(f"coalesce({condition}, false)")


def clip(value: Column | str, low: Column | float, high: Column | float) -> Column:
    """Clip a value to [low, high], preserving nulls."""
    value = to_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning zero if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sigmoid(margin: Column) -> Column:
    """Apply the logistic function."""
    return 1.0 / (1.0 + F.exp(-margin))


def predicted_label(probability: Column | str) -> Column:
    """Return 1 if the probability exceeds 0.5, otherwise 0; null for a null or NaN probability."""
    return (F.nanvl(probability, F.lit(None)) > 0.5).cast("int")


def shuffle_key(seed: int | str, *keys: Column | str) -> Column:
    """Return a sort key for a deterministic pseudo-random order: the hex MD5 of `seed:key`."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *keys))


def uniform_draw(seed: int | str, *keys: Column | str) -> Column:
    """Return a deterministic uniform sample from [0, 1) that depends only on the seed and keys."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(str(seed)), *keys), 11) / float(2**53)


def days_since_origin(origin: str, timestamp_col: str) -> Column:
    """Return fractional days from `origin` to a TIMESTAMP_NTZ column, independent of the session time zone."""
    elapsed = f"({quote_identifier(timestamp_col)} - TIMESTAMP_NTZ '{origin}')"
    return F.expr(f"double(cast({elapsed} AS decimal(18, 6))) / 86400")
