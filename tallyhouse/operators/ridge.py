"""Sparse ridge regression with the coefficients distributed as a DataFrame.

MLlib sends one dense coefficient vector to every task, which does not scale when the number of features
grows with the data. This module solves the normal equations by preconditioned conjugate gradients: each
matrix-vector product is a join and two aggregations, and only a few sums per iteration reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence

from tallyhouse.functions.totals import total
from tallyhouse.operators.frames import estimate_num_partitions, union_all
from tallyhouse.operators.skew import HotKeys, with_group_aggregates, with_salt
from tallyhouse.scratch import materialize

# These give the plain and preconditioned norms of the next residual, r - step * q, before it is computed.
_INNER_PRODUCTS = [
    "direction * product",
    "residual * residual",
    "residual * product",
    "product * product",
    "residual * residual / scale",
    "residual * product / scale",
    "product * product / scale",
]


def fit_ridge(design: DataFrame, penalty: float, tolerance: float = 0.04) -> DataFrame:
    """Fit a ``coefficient`` per ``feature``, with a loss provably within relative ``tolerance`` of the minimum.

    ``design`` is a materialized table with one ``value`` per ``example`` and ``feature``, each row repeating its
    example's ``weight`` and ``target``. Values must be positive. The loss is the weighted sum of squared
    errors plus ``penalty`` times the sum of squared coefficients; there is no intercept. If rounding error
    prevents reaching that bound, fitting stops when an iteration no longer reduces the loss.
    """
    example_losses = design.groupBy("example").agg(
        expr("max(weight * target * target) AS loss")
    )
    loss = example_losses.agg(total("loss")).first()[0]
    initial_state = design.groupBy("feature").agg(
        expr("sum(weight * value * target) AS residual")
    )
    initial_state = initial_state.withColumns(
        {"scale": lit(1.0), "coefficient": lit(0.0), "direction": lit(1.0)}
    )

    coefficient = col("coefficient")
    residual = col("residual")
    direction = col("direction")
    product, scale = col("product"), col("scale")
    inner_products = [total(expr(term)) for term in _INNER_PRODUCTS]
    with _normal_matrix_operator(design, penalty) as multiply:
        # The matrix's row sums are a good preconditioner; compute them by multiplying by a vector of ones.
        state = multiply(initial_state).withColumns(
            {"scale": product, "direction": residual / product}
        )
        while True:
            state = multiply(state)
            curvature, rr, rq, qq, scaled_rr, scaled_rq, scaled_qq = state.agg(
                *inner_products
            ).first()
            step = scaled_rr / curvature if curvature else 0.0
            previous_loss, loss = loss, loss - step * scaled_rr
            state = state.withColumns(
                {
                    "coefficient": coefficient + step * direction,
                    "residual": residual - step * product,
                }
            )
            # Every eigenvalue is at least the penalty, which gives this upper bound on the optimality gap.
            gap = (rr - 2 * step * rq + step**2 * qq) / penalty
            if gap <= tolerance * (loss - gap) or not loss < previous_loss:
                return state.select("feature", "coefficient")
            beta = (scaled_rr - 2 * step * scaled_rq + step**2 * scaled_qq) / scaled_rr
            state = state.withColumn("direction", residual / scale + beta * direction)


@contextmanager
def _normal_matrix_operator(
    design: DataFrame, penalty: float
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes the solver state with the ``product`` of the normal matrix and its direction.

    The design matrix is cached sorted by feature, with hot features salted, and sort-merge joined to the direction
    on each iteration. A broadcast join would send the whole vector through the driver every time.
    """
    hot_features = HotKeys(design, "feature")
    hot_examples = HotKeys(design, "example")
    num_buckets = hot_features.piece_count() if hot_features else lit(1)
    join_keys = ["feature", "piece"]
    all_salts = explode(sequence(lit(0), num_buckets - 1)).alias("piece")
    entries = with_salt(
        design.select("example", "feature", "value", "weight"), "piece", num_buckets
    )
    num_partitions = estimate_num_partitions(entries, bytes_per_task=2 << 20)
    entries = (
        entries.repartition(num_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    prediction = expr("sum(weight * value * direction)")
    vector_columns = ("scale", "coefficient", "residual", "direction")
    sums = [F.sum(name).alias(name) for name in (*vector_columns, "product")]

    def multiply(state: DataFrame) -> DataFrame:
        directions = state.select("feature", all_salts, "direction").repartition(
            num_partitions, *join_keys
        )
        joined_df = entries.join(directions.hint("merge"), join_keys).drop("piece")
        predictions = with_group_aggregates(
            joined_df, hot_examples, prediction=prediction
        )
        terms = [
            predictions.selectExpr("feature", "value * prediction AS product"),
            state.select(
                "feature",
                *vector_columns,
                (col("direction") * penalty).alias("product"),
            ),
        ]
        return materialize(union_all(terms).groupBy("feature").agg(*sums), "ridge")

    try:
        yield multiply
    finally:
        entries.unpersist()
