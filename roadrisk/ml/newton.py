"""L2-regularized logistic regression using Newton's method, which needs few passes over the data.

Each step is solved by preconditioned conjugate gradients. The preconditioner uses the exact Hessian
for numeric and low-cardinality categorical features, and the Hessian diagonal for the remaining
slots. If the exact Hessian covers every slot, a step takes a single pass.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial
from itertools import combinations

import numpy as np
from pyspark import RDD

from roadrisk.ml.blocks import Block, SlotShape

_JOINT_SLOTS = 512
_STEP_TOLERANCE = 1e-4


class LogLoss:
    """Weighted log loss and its derivatives, summed per block. Coefficient 0 is the intercept."""

    def __init__(self, shape: SlotShape, class_weights: tuple[float, float]):
        self.class_weights = class_weights
        self.dense = 1 + shape.numeric
        self.size = 1 + shape.slots
        self.sizes = np.array(shape.sizes, int)
        self.places = np.split(np.arange(self.dense, self.size), self.sizes.cumsum())[
            :-1
        ]
        order = np.argsort(self.sizes, kind="stable")
        self.paired = np.sort(order[self.sizes[order].cumsum() <= _JOINT_SLOTS])
        self.joint = np.hstack(
            [np.arange(self.dense), *(self.places[f] for f in self.paired)]
        )

    def _margins(self, block: Block, coefficients: np.ndarray) -> np.ndarray:
        margins = coefficients[0] + np.einsum(
            "f,fr", coefficients[1 : self.dense], block.numbers
        )
        for slot_indices, levels in zip(self.places, block.levels):
            margins += np.append(coefficients[slot_indices], 0).take(levels)
        return margins

    def _per_slot(self, block: Block, row_values: np.ndarray) -> np.ndarray:
        category_sums = (
            np.bincount(levels, row_values, n + 1)[:n]
            for levels, n in zip(block.levels, self.sizes)
        )
        return np.hstack(
            [
                row_values.sum(),
                np.einsum("fr,r", block.numbers, row_values),
                *category_sums,
            ]
        )

    def _per_row(
        self, block: Block, coefficients: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each row's weighted loss and its first two derivatives with respect to the margin."""
        signs = np.where(block.labels, -1.0, 1.0)
        weights = np.where(block.labels, self.class_weights[1], self.class_weights[0])
        losses = np.logaddexp(0, signs * self._margins(block, coefficients))
        errors = -np.expm1(-losses)
        return (
            weights * losses,
            weights * signs * errors,
            weights * errors * (1 - errors),
        )

    def expansion(self, coefficients: np.ndarray, block: Block) -> np.ndarray:
        """Concatenate the loss, gradient, Hessian diagonal and ``joint`` Hessian upper triangle."""
        block = replace(block, levels=block.levels.astype(np.intp))
        losses, gradients, hessians = self._per_row(block, coefficients)
        diagonal = self._per_slot(block, hessians)
        upper = np.diag(diagonal[self.joint])
        upper[0] = diagonal[self.joint]
        for slot_index, values in enumerate(block.numbers, 1):
            upper[slot_index] = self._per_slot(block, hessians * values)[self.joint]
        for a, b in combinations(self.paired, 2):
            num_rows, num_cols = self.sizes[[a, b]] + 1
            flat_indices = block.levels[a] * num_cols + block.levels[b]
            submatrix_index = np.ix_(
                *(self.joint.searchsorted(self.places[f]) for f in (a, b))
            )
            upper[submatrix_index] = np.bincount(
                flat_indices, hessians, num_rows * num_cols
            ).reshape(num_rows, num_cols)[:-1, :-1]
        packed_upper = upper[np.triu_indices_from(upper)]
        return np.hstack(
            [losses.sum(), self._per_slot(block, gradients), diagonal, packed_upper]
        )

    def bent(
        self, coefficients: np.ndarray, direction: np.ndarray, block: Block
    ) -> np.ndarray:
        """Return the Hessian-vector product with ``direction``."""
        hessians = self._per_row(block, coefficients)[2]
        return self._per_slot(block, hessians * self._margins(block, direction))


def _conjugate_gradients(
    rhs: np.ndarray, matvec: Callable, precondition: Callable
) -> np.ndarray:
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = precondition(rhs)
    initial_error = error = residual @ direction
    for _ in rhs:
        if error <= _STEP_TOLERANCE * initial_error:
            break
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned = precondition(residual)
        previous_error = error
        error = residual @ preconditioned
        direction = preconditioned + error / previous_error * direction
    return solution


def minimise(
    blocks: RDD[Block], loss: LogLoss, tolerance: float, max_iterations: int
) -> tuple[np.ndarray, int]:
    """Minimize ``loss`` plus an L2 penalty, returning the coefficients and iteration count.

    The penalty is half the sum of squared coefficients, excluding the intercept.
    """
    penalty_mask = np.append(0.0, np.ones(loss.size - 1))
    joint_indices = loss.joint

    def evaluate_objective(
        point: np.ndarray,
    ) -> tuple[float, np.ndarray, Callable, Callable]:
        sums = blocks.map(partial(loss.expansion, point)).reduce(np.add)
        (loss_value,), gradient, diagonal, packed_upper = np.split(
            sums, 1 + loss.size * np.arange(3)
        )
        upper = np.diag(penalty_mask[joint_indices])
        upper[np.triu_indices_from(upper)] += packed_upper
        hessian = upper + np.triu(upper, 1).T

        def hessian_matvec(vector: np.ndarray) -> np.ndarray:
            if len(joint_indices) == loss.size:
                return hessian @ vector
            return (
                blocks.map(partial(loss.bent, point, vector)).reduce(np.add)
                + penalty_mask * vector
            )

        def precondition(vector: np.ndarray) -> np.ndarray:
            preconditioned = vector / (diagonal + penalty_mask)
            preconditioned[joint_indices] = np.linalg.solve(
                hessian, vector[joint_indices]
            )
            return preconditioned

        return (
            loss_value + penalty_mask @ point**2 / 2,
            gradient + penalty_mask * point,
            hessian_matvec,
            precondition,
        )

    coefficients = np.zeros(loss.size)
    objective, gradient, *hessian_ops = evaluate_objective(coefficients)
    for iteration in range(1, max_iterations + 1):
        step = _conjugate_gradients(gradient, *hessian_ops)
        if gradient @ step <= tolerance * objective:
            return coefficients - step, iteration
        while (trial := evaluate_objective(coefficients - step))[0] > objective * (
            1 + tolerance / 4
        ):
            step = step / 2
        coefficients, (objective, gradient, *hessian_ops) = coefficients - step, trial
    return coefficients, max_iterations
