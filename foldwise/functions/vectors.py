"""Expressions on `array<double>` columns.

When the array length is known, arithmetic is unrolled into per-element SQL expressions. This keeps
it in whole-stage code generation, which higher-order functions do not support. Per-class arrays can
be arbitrarily long, so long ones fall back to higher-order functions, with the same result.
"""

import json
from collections.abc import Callable, Iterable, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwise.functions.numeric import to_column, double_literal, quote_identifier

NORMS = ("l1", "l2", "max")
MAX_UNROLLED_CLASSES = 4


def element_exprs(name: str, size: int) -> list[str]:
    """Return a SQL expression for each element of an array column."""
    return [f"{quote_identifier(name)}[{index}]" for index in range(size)]


def array_from_exprs(exprs: Iterable[str]) -> Column:
    """Build an array column from one SQL expression per element."""
    return F.expr(f"array({', '.join(exprs)})")


def weighted_sum_sql(
    terms: Sequence[str], weights: Iterable[float], offset: float = 0.0
) -> str:
    """Return a SQL expression for `offset + sum(weight * term)`."""
    return sum_sql(
        [
            double_literal(offset),
            *(
                f"{double_literal(w)} * ({term})"
                for w, term in zip(weights, terms, strict=True)
            ),
        ]
    )


def _tree_reduce_sql(terms: Sequence[str], template: str) -> str:
    """Reduce terms with a binary operator template, using a balanced tree to limit expression depth on wide vectors."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return template.format(
        _tree_reduce_sql(terms[:middle], template),
        _tree_reduce_sql(terms[middle:], template),
    )


def sum_sql(terms: Sequence[str]) -> str:
    """Return a SQL expression for the sum of the terms."""
    return _tree_reduce_sql(terms, "({} + {})")


def norm_sql(terms: Sequence[str], norm_type: str) -> str:
    """Return a SQL expression for the `l1`, `l2` or `max` norm. A zero norm becomes 1, so it is safe to divide by."""
    if norm_type == "l1":
        norm = sum_sql([f"abs({term})" for term in terms])
    elif norm_type == "l2":
        norm = f"abs({_tree_reduce_sql(terms, 'hypot({}, {})')})"
    elif norm_type == "max":
        norm = f"greatest(0D, {', '.join(f'abs({term})' for term in terms)})"
    else:
        raise ValueError(f"unknown norm {norm_type!r}; choose from {NORMS}")
    return f"if({norm} = 0, 1D, {norm})"


def map_classes(
    class_params: np.ndarray,
    terms: Sequence[str],
    build_expr: Callable[[str, Sequence[str], Sequence[str]], str],
) -> Column:
    """Build an array column with one element per row of `class_params`, whose values must be finite.

    `build_expr` takes SQL expressions for the class index, its parameters and `terms`, and returns the element's SQL.
    """
    if len(class_params) <= MAX_UNROLLED_CLASSES:
        return array_from_exprs(
            build_expr(str(index), list(map(double_literal, row)), terms)
            for index, row in enumerate(class_params)
        )
    params_sql = (
        f"from_json('{json.dumps(class_params.tolist())}', 'array<array<double>>')"
    )
    element_sql = build_expr(
        "_class",
        element_exprs("_own", class_params.shape[1]),
        element_exprs("_terms", len(terms)),
    )
    # Bind the terms to a lambda variable so that they are evaluated once rather than once per class.
    lambda_sql = f"_terms -> transform({params_sql}, (_own, _class) -> {element_sql})"
    return F.expr(f"transform(array(array({', '.join(terms)})), {lambda_sql})[0]")


def normalize_to_proportions(weights: Column) -> Column:
    """Normalise an array of non-negative weights to sum to 1. Return a uniform distribution if the sum is zero."""

    def normalize(values: Column) -> Column:
        def divide_by_total(total: Column) -> Column:
            return F.transform(
                values, lambda x: F.coalesce(F.try_divide(x, total), 1 / F.size(values))
            )

        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x, divide_by_total)

    return F.transform(F.array(weights), normalize)[0]


def softmax(scores_col: str, n_classes: int, negate: bool = False) -> Column:
    """Compute the softmax of an array of scores, negating them first if `negate` is set.

    Only score differences are exponentiated, so the result is finite for any finite scores.
    """
    if n_classes > MAX_UNROLLED_CLASSES:
        extremum_fn, shifted_score = (
            ("array_min", "_top - _score") if negate else ("array_max", "_score - _top")
        )
        exp_scores = (
            f"transform({quote_identifier(scores_col)}, _score -> exp({shifted_score}))"
        )
        return normalize_to_proportions(
            F.expr(
                f"transform(array({extremum_fn}({quote_identifier(scores_col)})), _top -> {exp_scores})[0]"
            )
        )
    terms = [
        f"(-{term})" if negate else term
        for term in element_exprs(scores_col, n_classes)
    ]
    denominator_terms = (
        ["1D" if other == current else f"exp({other} - {current})" for other in terms]
        for current in terms
    )
    return array_from_exprs(
        f"1 / {sum_sql(exp_diffs)}" for exp_diffs in denominator_terms
    )


def argmax(values: Column | str) -> Column:
    """Return the index of the largest element, breaking ties by lowest index."""
    return (F.array_position(to_column(values), F.array_max(values)) - 1).cast("int")


def squared_distance_sql(terms: Sequence[str], point: Iterable[float]) -> str:
    """Return a SQL expression for the squared Euclidean distance to a fixed point."""
    diffs = [
        f"({term} - {double_literal(value)})"
        for term, value in zip(terms, point, strict=True)
    ]
    return sum_sql([f"{diff} * {diff}" for diff in diffs])
