"""Fit a single ridge model on all rows using tall-and-skinny QR (Demmel et al. 2012).

The means of pooled series may differ by far more than their standard deviations. Forming the Gram
matrix would square that ratio and lose the variation to rounding error. Instead, each task reduces
its rows to a small triangular factor, and the factors are merged in two stages.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from shelfcast.functions.sql import quoted

# Maximum number of factors merged by the final task.
MERGE_GROUPS = 256
MODEL_SCHEMA = "alpha DOUBLE, n_train BIGINT, intercept DOUBLE, coef ARRAY<DOUBLE>"


def fit_pooled_ridge(
    df: DataFrame, features: Sequence[str], alphas: Sequence[float]
) -> DataFrame:
    """Return `alpha`, `n_train`, `intercept` and `coef` per penalty, or no rows for empty input."""
    terms = ["1", *map(quoted, features), "demand"]
    design_df = df.selectExpr(
        "1L AS n", *(f"double({term}) AS x{i}" for i, term in enumerate(terms))
    )
    schema = design_df.schema.toNullable()

    def reduce_to_factor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_rows, factor = _compute_triangular_factor(batches, len(terms))
        counts = n_rows * (np.arange(len(factor)) == 0)
        yield pa.record_batch([counts, *factor.T], names=schema.names)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_rows, factor = _compute_triangular_factor(batches, len(terms))
        yield pa.RecordBatch.from_pylist(
            [_model(n_rows, factor, alpha) for alpha in alphas]
        )

    factors_df = design_df.mapInArrow(reduce_to_factor, schema)
    grouped = factors_df.withColumn(
        "group", spark_partition_id() % MERGE_GROUPS
    ).groupBy("group")
    return (
        grouped.applyInArrow(reduce_to_factor, schema)
        .groupBy()
        .applyInArrow(solve, MODEL_SCHEMA)
    )


def _compute_triangular_factor(
    batches: Iterable[pa.RecordBatch], n_cols: int
) -> tuple[int, np.ndarray]:
    """Return the source row count and a triangular factor with the batches' Gram matrix."""
    n_rows, factor = 0, np.empty((0, n_cols))
    for batch in batches:
        n_rows += int(batch["n"].to_numpy().sum())
        columns = [batch[f"x{i}"].to_numpy(zero_copy_only=False) for i in range(n_cols)]
        stacked = np.vstack([factor, np.column_stack(columns)])
        # Center on a reference row for numerical stability, then add the offset back after the QR.
        offset = np.append(0, _get_reference_point(stacked)[1:])
        factor = np.linalg.qr(stacked - np.outer(stacked[:, 0], offset), mode="r")
        factor += np.outer(factor[:, 0], offset)
    return n_rows, factor


def _get_reference_point(stacked: np.ndarray) -> np.ndarray:
    pivot_row = stacked[np.abs(stacked[:, 0]).argmax()]
    return pivot_row / pivot_row[0] if pivot_row[0] else np.zeros_like(pivot_row)


def _model(n_rows: int, factor: np.ndarray, alpha: float) -> dict:
    """Solve for one penalty. The factor's first row encodes the means, the rest the scatter."""
    means = factor[0, 1:] / factor[0, 0]
    n_features = factor.shape[1] - 2
    augmented = np.vstack(
        [factor[1:, 1:], np.sqrt(alpha) * np.eye(n_features, n_features + 1)]
    )
    r_factor = np.linalg.qr(augmented, mode="r")[:n_features]
    coef = np.linalg.solve(r_factor[:, :-1], r_factor[:, -1])
    return {
        "alpha": alpha,
        "n_train": n_rows,
        "intercept": means[-1] - coef @ means[:-1],
        "coef": coef,
    }
