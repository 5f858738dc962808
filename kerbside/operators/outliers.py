"""Outlier scoring by Mahalanobis distance from the inlier distribution."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    covar_samp,
    expr,
    from_json,
    get,
    lit,
    shiftleft,
    sqrt,
    when,
)

# The initial fit excludes rows with a value more than this many IQRs outside the quartiles (Tukey's fences).
# Each refit uses the rows within `MAX_INLIER_DISTANCE` of the previous fit.
FENCE_MULTIPLIER = 3.0
MAX_INLIER_DISTANCE = 5.0
REFITS = 2

# Added to the diagonal to keep the covariance matrix invertible when columns are constant or collinear.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Cloud:
    """An outlier model holding the mean and covariance of the feature columns, estimated from inliers."""

    columns: Sequence[str]
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Cloud":
        """Fit the model in a few aggregation passes, excluding outliers so they don't inflate the covariance."""
        inliers = df
        for name, quartiles in zip(
            columns, df.approxQuantile(list(columns), [0.25, 0.75], 0.001)
        ):
            q1, q3 = quartiles or (0, 0)
            margin = FENCE_MULTIPLIER * (q3 - q1)
            inliers = inliers.filter(col(name).between(q1 - margin, q3 + margin))
        model = cls._of(inliers, columns)
        for _ in range(REFITS):
            model = cls._of(
                df.filter(model._squared_distance() < MAX_INLIER_DISTANCE**2), columns
            )
        return model

    def score(self, df: DataFrame) -> DataFrame:
        """Add each row's Mahalanobis `distance` and the index of its most anomalous column (`misfit`).

        Rows with nulls are scored on their non-null columns.
        """
        axes = range(len(self.columns))
        is_present = [col(name).isNotNull() for name in self.columns]
        subset_mask = sum(
            shiftleft(is_present[axis].cast("int"), axis) for axis in axes
        )
        precision_matrices = from_json(
            lit(json.dumps(self._inverses_by_subset())), "array<array<array<double>>>"
        )
        offsets = col("_offsets")
        precision = col("_inverse")
        weighted_offsets = col("_pulls")
        # This scaling gives each column's standardised residual against the value predicted by the other columns.
        residuals = [
            when(
                is_present[axis],
                F.abs(weighted_offsets[axis]) / sqrt(precision[axis][axis]),
            )
            for axis in axes
        ]
        return (
            df.withColumn(
                "_offsets",
                array(*(coalesce(offset, lit(0.0)) for offset in self._offsets())),
            )
            .withColumn("_inverse", get(precision_matrices, subset_mask))
            .withColumn(
                "_pulls",
                array(*(_dot(precision[axis], offsets, axes) for axis in axes)),
            )
            .withColumn("_misfits", array(*residuals))
            .withColumn("distance", sqrt(F.abs(_dot(offsets, weighted_offsets, axes))))
            .withColumn(
                "misfit", expr("int(array_position(_misfits, array_max(_misfits))) - 1")
            )
            .drop("_offsets", "_inverse", "_pulls", "_misfits")
        )

    @classmethod
    def _of(cls, df: DataFrame, columns: Sequence[str]) -> "Cloud":
        means = [coalesce(avg(name), lit(0)) for name in columns]
        covariances = [
            coalesce(covar_samp(a, b), lit(int(a == b)))
            for a in columns
            for b in columns
        ]
        mean, covariance = df.select(array(means), array(covariances)).first()
        ridge = _MIN_VARIANCE * np.eye(len(columns))
        return cls(columns, np.array(mean), np.reshape(covariance, ridge.shape) + ridge)

    def _offsets(self) -> list[Column]:
        return [
            col(name) - mean for name, mean in zip(self.columns, self.mean.tolist())
        ]

    def _squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance for rows without nulls, in a form cheap enough to filter on."""
        whitening = np.linalg.inv(np.linalg.cholesky(self.covariance)).tolist()
        offsets = self._offsets()
        return sum(
            _dot(offsets, row, range(axis + 1)) ** 2
            for axis, row in enumerate(whitening)
        )

    def _inverses_by_subset(self) -> list:
        """Return the precision (inverse covariance) matrix for every column subset, indexed by bitmask."""
        precision_matrices = np.zeros((1 << len(self.columns), *self.covariance.shape))
        for subset_mask in range(1, len(precision_matrices)):
            axes = [
                axis for axis in range(len(self.columns)) if subset_mask >> axis & 1
            ]
            precision_matrices[subset_mask][np.ix_(axes, axes)] = np.linalg.inv(
                self.covariance[np.ix_(axes, axes)]
            )
        return precision_matrices.tolist()


def _dot(
    left: Column | Sequence, right: Column | Sequence, axes: Iterable[int]
) -> Column:
    return sum(left[axis] * right[axis] for axis in axes)
