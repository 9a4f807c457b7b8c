"""The effect of displays and mailers on units sold, controlling for product, store and week.

The model is a least-squares fit with fixed effects for product, store, week and promotion cell. Product effects have by
far the highest cardinality and are partialled out on the executors (Frisch-Waugh-Lovell), leaving one equation per level
(store, week or cell). The solver is matrix-free: the system is stored as a table of weighted outer products, which the
executors multiply by a block of search directions in each pass until the residual is within tolerance.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    create_map,
    explode,
    length,
    lit,
    struct,
    when,
)

from tillwise.frames.scratch import materialize, materialize_with_aggregates
from tillwise.operators.promotions import is_unpromoted

# Bounds the per-level vectors that are collected and broadcast. No retail chain has this many stores and weeks.
MAX_LEVELS = 200_000

_DIRECTIONS_PER_PASS = 64
_MAX_DIRECTIONS = 512
_TOLERANCE = 1e-12


class ConvergenceError(ArithmeticError):
    """Raised when the solver does not converge to the least-squares optimum."""


def promo_adjusted_effects(
    tracked_sales: DataFrame, most_passes: int = 200
) -> DataFrame:
    """Return `lines` and per-line `extra_units` by display and mailer, relative to no promotion (null if no baseline)."""
    labels = array(_label("store_id"), _label("week_no"), _cell_label()).alias("levels")
    sales = materialize(
        tracked_sales.select(
            "product_id", "display", "mailer", "lines", "units", labels
        )
    )
    sales_by_level = sales.withColumn("level", explode("levels"))
    level_totals, level_count = materialize_with_aggregates(
        sales_by_level.groupBy("level").agg(*_totals()), count("*")
    )
    if level_count > MAX_LEVELS:
        raise ValueError(
            f"There are more than {MAX_LEVELS} stores, weeks and promotion cells"
        )
    level_names, lines, units = (
        column.to_numpy() for column in level_totals.toArrow().sort_by("level").columns
    )

    terms = materialize(_outer_products(sales, sales_by_level))
    scale = 1 / np.sqrt(lines)[:, None]
    rhs = scale * _multiply(
        terms, level_names, np.zeros((level_count, 1)), with_units=True
    )
    tolerance = _TOLERANCE * np.linalg.norm(scale[:, 0] * units)
    solution = _solve_krylov(
        lambda block: scale * _multiply(terms, level_names, scale * block),
        rhs,
        tolerance,
        most_passes,
    )

    effects = [
        pair
        for pair in zip(level_names, (scale * solution)[:, 0].tolist())
        if pair[0].startswith("cell")
    ]
    effect_by_cell = create_map(*(lit(item) for pair in effects for item in pair)).cast(
        "map<string, double>"
    )
    baseline = F.max(when(is_unpromoted(), effect_by_cell[_cell_label()])).over(
        Window.partitionBy()
    )
    cells = sales.groupBy("display", "mailer").agg(F.sum("lines").alias("lines"))
    return cells.withColumn("extra_units", effect_by_cell[_cell_label()] - baseline)


def _outer_products(sales: DataFrame, sales_by_level: DataFrame) -> DataFrame:
    """Return the sparse vectors v (`values` indexed by `levels`) of the system sum(weight v v') effects = sum(v units).

    There is one vector per observed (store, week, cell) combination, and one per product to partial out its fixed effect.
    """
    combinations = sales.groupBy("levels").agg(*_totals())
    products = (
        sales_by_level.groupBy("product_id", "level")
        .agg(*_totals())
        .groupBy("product_id")
        .agg(collect_list(struct("level", "lines")).alias("profile"), *_totals())
    )
    # Every line has three levels, so it is counted three times in a product's profile.
    return combinations.selectExpr(
        "levels",
        "array(1, 1, 1) AS values",
        "lines * 1d AS weight",
        "units * 1d AS units",
    ).union(
        products.selectExpr(
            "profile.level", "profile.lines", "-3 / lines", "-units / lines"
        )
    )


def _multiply(
    terms: DataFrame,
    level_names: np.ndarray,
    block: np.ndarray,
    with_units: bool = False,
) -> np.ndarray:
    """Multiply the system matrix by `block` in one pass over `terms`, adding the right-hand side if `with_units` is set."""
    broadcast_inputs = terms.sparkSession.sparkContext.broadcast(
        (pa.array(level_names, pa.string()), block)
    )

    def multiply_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        all_levels, vectors = broadcast_inputs.value
        partial_sums = np.zeros_like(vectors)
        for batch in batches:
            term_idx = batch["levels"].value_parent_indices().to_numpy()
            level_idx = pc.index_in(batch["levels"].flatten(), all_levels).to_numpy()
            values = batch["values"].flatten().to_numpy()
            weight = batch["weight"].to_numpy()
            units = batch["units"].to_numpy() * with_units
            for i, vector in enumerate(vectors.T):
                factors = (
                    weight * np.bincount(term_idx, values * vector[level_idx]) + units
                )
                partial_sums[:, i] += np.bincount(
                    level_idx, values * factors[term_idx], len(all_levels)
                )
        nonzero_idx = np.flatnonzero(partial_sums)
        yield pa.record_batch(
            {"place": nonzero_idx, "value": partial_sums.ravel()[nonzero_idx]}
        )

    sums = (
        terms.mapInArrow(multiply_partition, "place long, value double")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    broadcast_inputs.destroy()
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), block.size).reshape(
        block.shape
    )


def _solve_krylov(
    multiply: Callable, rhs: np.ndarray, tolerance: float, most_passes: int
) -> np.ndarray:
    """Solve by enlarged Krylov iteration: split the residual into search directions and optimize over the retained basis."""
    split_mask = np.arange(len(rhs))[:, None] % _DIRECTIONS_PER_PASS == np.arange(
        _DIRECTIONS_PER_PASS
    )
    basis = images = np.zeros((len(rhs), 0))
    solution, residual = np.zeros_like(rhs), rhs
    for _ in range(most_passes):
        if np.linalg.norm(residual) <= tolerance:
            break
        basis = basis[:, -_MAX_DIRECTIONS:]
        images = images[:, -_MAX_DIRECTIONS:]
        directions = residual * split_mask
        for _ in range(2):
            directions, singular_values, _ = np.linalg.svd(
                directions - basis @ (basis.T @ directions), full_matrices=False
            )
            directions = directions[
                :, singular_values > 1e-8 * singular_values.max(initial=0)
            ][:, : len(rhs) - basis.shape[1]]
        basis = np.hstack([basis, directions])
        images = np.hstack([images, multiply(directions)])
        # Fixed effects are only identified up to additive constants, so the projected system can be singular.
        step = np.linalg.pinv(basis.T @ images, 1e-11, hermitian=True) @ (
            basis.T @ residual
        )
        solution = solution + basis @ step
        residual = residual - images @ step
    if np.linalg.norm(residual) > tolerance:
        raise ConvergenceError(
            f"After {most_passes} passes the residual is still {np.linalg.norm(residual):.3g}"
        )
    return solution


def _totals() -> list[Column]:
    return [F.sum("lines").alias("lines"), F.sum("units").alias("units")]


def _label(column: str) -> Column:
    return concat(lit(f"{column} "), col(column).cast("string"))


def _cell_label() -> Column:
    # The length prefix prevents key collisions such as ('1', '0A') and ('10', 'A').
    return concat(
        lit("cell "), length("display").cast("string"), lit(" "), "display", "mailer"
    )
