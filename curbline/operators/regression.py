"""Per-segment median regression, fitted in a single scan.

Spark aggregates the rows into a grid of logarithmic bins, keeping each cell's count and exact
means. The bin range is unbounded, so every row contributes, yet the grid stays small regardless of
the row count. Minimizing absolute rather than squared error makes the fit robust to outliers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    floor,
    get,
    greatest,
    lit,
    log2,
    rint,
    sqrt,
)

# Values are quantized to integer steps within their bin, so sums do not depend on row order.
_QUANTIZATION_STEPS = 2**20
# Larger magnitudes, including infinity, are clipped to this value so that no product overflows.
_MAX_MAGNITUDE = 1e100
_ITERATIONS = 40

# Each segment is regularized toward the pooled fit. The prior has the weight of a few rows,
# distributed over representative grid points.
_PRIOR_ROWS = 5
_PRIOR_POINTS = 64


@dataclass(frozen=True)
class BinnedVariable:
    """A positive variable binned on a log scale, with ``bands`` bins per doubling."""

    value: Column
    bands: int

    @property
    def finite(self) -> Column:
        return F.least(
            greatest(self.value, lit(1 / _MAX_MAGNITUDE)), lit(_MAX_MAGNITUDE)
        )

    @property
    def band(self) -> Column:
        return floor(log2(self.finite) * self.bands)

    @property
    def steps(self) -> Column:
        return rint(
            self.finite / F.pow(2.0, self.band / self.bands) * _QUANTIZATION_STEPS
        ).cast("bigint")


@dataclass(frozen=True)
class MedianRegression:
    """Per-segment linear model of ``target`` on the features and their square roots.

    ``segment`` is an integer index below ``segments``. All rows with a positive target are used for
    training, regardless of units, and every row gets a finite prediction no lower than ``least``.
    """

    segment: Column
    segments: int
    features: Sequence[BinnedVariable]
    target: BinnedVariable
    least: float

    def fit(self, df: DataFrame) -> np.ndarray:
        """Return one row of coefficients per segment, all zero if there is no training data."""
        segment_ids, counts, means = self._grid(df)
        data = np.column_stack([_build_design_matrix(means[:, :-1]), means[:, -1]])
        if not len(counts):
            return np.zeros((self.segments, data.shape[1] - 1))
        scales = np.array([_weighted_median(column, counts) for column in data.T])
        data = data / scales
        # Normalize each row so that high-leverage cells with extreme features cannot skew the fit.
        data /= np.linalg.norm(data[:, :-1], axis=1, keepdims=True)
        design = data[:, :-1]
        target = data[:, -1]
        weights = counts
        min_residual = 0.005 * _weighted_median(target, counts)
        pooled_coef = _fit_least_absolute_deviations(
            design, target, weights, min_residual
        )
        prior_ranks = (np.arange(_PRIOR_POINTS) + 0.5) / _PRIOR_POINTS * counts.sum()
        prior_indices = np.searchsorted(np.cumsum(counts), prior_ranks)
        prior_weights = np.full(_PRIOR_POINTS, _PRIOR_ROWS / _PRIOR_POINTS)

        def fit_segment(mask: np.ndarray) -> np.ndarray:
            """Fit an offset and scale of the pooled model, then refine it on the segment's data.

            Using the unscaled model as the prior would give a flat segment spurious slopes, which
            its own rows cannot correct when two features are collinear.
            """
            x = np.vstack([design[mask], design[prior_indices]])
            sample_weights = np.concatenate([weights[mask], prior_weights])
            coef = pooled_coef
            for basis in (
                np.column_stack([np.eye(len(pooled_coef))[0], pooled_coef]),
                np.eye(len(pooled_coef)),
            ):
                y = np.concatenate([target[mask], design[prior_indices] @ coef])
                coef = basis @ _fit_least_absolute_deviations(
                    x @ basis, y, sample_weights, min_residual
                )
            return coef

        coefficients = np.array(
            [fit_segment(segment_ids == i) for i in range(self.segments)]
        )
        return coefficients * scales[-1] / scales[:-1]

    def predict(self, coefficients: np.ndarray) -> Column:
        feature_cols = [feature.finite for feature in self.features]
        terms = [lit(1.0), *feature_cols, *map(sqrt, feature_cols)]
        prediction = lit(0.0)
        for term, segment_coefs in zip(terms, coefficients.T):
            literals = ", ".join(f"{float(coef)!r}D" for coef in segment_coefs)
            prediction = prediction + term * get(
                expr(f"array({literals})"), self.segment.cast("int")
            )
        return greatest(prediction, lit(self.least))

    def _grid(self, df: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        variables = [*self.features, self.target]
        df = df.filter(self.target.value > 0)
        keys = [self.segment, *(variable.band for variable in variables)]
        cells_df = df.groupBy(
            *(key.alias(f"key_{i}") for i, key in enumerate(keys))
        ).agg(
            count("*").alias("size"), *(F.sum(variable.steps) for variable in variables)
        )
        grid = np.column_stack(
            [column.to_numpy() for column in cells_df.toArrow().columns]
        )
        grid = grid[np.lexsort(grid.T)].astype(float)
        counts = grid[:, len(keys)]
        step_sums = grid[:, len(keys) + 1 :]
        step_sizes = (
            2 ** (grid[:, 1 : len(keys)] / [variable.bands for variable in variables])
            / _QUANTIZATION_STEPS
        )
        return grid[:, 0], counts, step_sums * step_sizes / counts[:, None]


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    return values[order[np.searchsorted(np.cumsum(weights[order]), weights.sum() / 2)]]


def _build_design_matrix(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features, np.sqrt(features)])


def _fit_least_absolute_deviations(
    design: np.ndarray, target: np.ndarray, weights: np.ndarray, min_residual: float
) -> np.ndarray:
    """Fit by iteratively reweighted least squares, flooring residuals at ``min_residual``."""
    coefficients = np.zeros(design.shape[1])
    for _ in range(_ITERATIONS):
        weighted = design.T * (
            weights / np.maximum(np.abs(target - design @ coefficients), min_residual)
        )
        coefficients = np.linalg.lstsq(
            weighted @ design, weighted @ target, rcond=1e-12
        )[0]
    return coefficients
