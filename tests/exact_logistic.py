"""Reference preprocessing and logistic regression in pandas and NumPy, to validate Spark models."""

from __future__ import annotations

import numpy as np
import pandas as pd

from roadrisk.plans.inputs_sql import SPLITS
from roadrisk.schema import FEATURES, KEY, LABEL
from tests.support import run_sql


def split_crashes(data_dir: str) -> pd.DataFrame:
    columns, rows = run_sql(f"WITH {SPLITS} FROM splits", data_dir)
    return pd.DataFrame(rows, columns=columns).set_index(KEY)


class ExactLogistic:
    def __init__(self, train_df: pd.DataFrame, c: float = 1.0):
        self._fitting = train_df
        self._inputs = self.encode(train_df)
        self._labels = train_df[LABEL].to_numpy()
        self._row_weights = (
            c * len(train_df) / (2 * np.bincount(self._labels)[self._labels])
        )
        self._penalised = np.r_[0.0, np.ones(self._inputs.shape[1] - 1)]
        self.weights = self._solve()

    def encode(self, crashes: pd.DataFrame) -> np.ndarray:
        """Build the design matrix: an intercept column followed by the encoded features."""
        columns = [np.ones(len(crashes))]
        for name in FEATURES.numeric:
            median = self._fitting[name].median()
            train_col = self._fitting[name].fillna(median)
            columns.append(
                (crashes[name].fillna(median) - train_col.mean())
                / (train_col.std(ddof=0) or 1)
            )
        for name in FEATURES.categorical:
            train_col = self._fitting[name].dropna()
            imputed = crashes[name].fillna(min(train_col.mode(), default=""))
            columns += [imputed == level for level in sorted(set(train_col))]
        return np.column_stack(columns).astype(float)

    def objective(self, weights: np.ndarray) -> float:
        losses = np.logaddexp(0, (1 - 2 * self._labels) * (self._inputs @ weights))
        return self._penalised @ weights**2 / 2 + self._row_weights @ losses

    def probabilities(self, crashes: pd.DataFrame) -> np.ndarray:
        return _sigmoid(self.encode(crashes) @ self.weights)

    def _solve(self) -> np.ndarray:
        x = self._inputs
        weights = np.zeros(self._inputs.shape[1])
        for _ in range(100):
            p = _sigmoid(x @ weights)
            gradient = (
                x.T @ (self._row_weights * (p - self._labels))
                + self._penalised * weights
            )
            hessian = (x.T * self._row_weights * p * (1 - p)) @ x + np.diag(
                self._penalised
            )
            step = np.linalg.solve(hessian, gradient)
            while self.objective(weights - step) > self.objective(weights):
                step /= 2
            weights = weights - step
            if np.abs(step).max() < 1e-8:
                break
        return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
