"""Logistic regression, multinomial or one class against the rest, and naive Bayes on sparse rows."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np

from siftworks.models.stripes import StripeState, Stripes, Sums
from siftworks.models.training import Blocks
from siftworks.models.weights import split_by_class, weights_from_matrix
from siftworks.operators.shared_tables import SharedTable

# A fit has converged when the expected decrease from a full step is below this fraction of the objective.
_TOLERANCE = 1e-8
# The L-BFGS history size, and the memory budget for fitting independent classes in one batch. Both
# affect the number of passes but not the optimum.
_HISTORY = 6
_BATCH_BYTES = 64 << 20
_MAX_REJECTED_STEPS = 20
# The log-loss flattens near its minimum, so each step scales the current curvature by this factor.
_FLATTENING = 0.3


class FitResult(NamedTuple):
    """One row of ``weights`` and one intercept per class, plus the pass count and convergence status."""

    weights: SharedTable
    intercepts: np.ndarray
    passes: int
    converged: bool

    @property
    def coefficients(self) -> np.ndarray:
        """The (class, column) coefficient matrix, loaded into local memory for inspection."""
        return np.array(split_by_class(self.weights))


class SparseRows(NamedTuple):
    """A CSR-style sparse matrix: row ``lengths``, and each entry's ``column`` and ``value`` in row-major order.

    Products are computed one class at a time to keep that class's coefficients in the CPU cache.
    """

    lengths: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def scores(self, coefficients: np.ndarray | Sequence[np.ndarray]) -> np.ndarray:
        """Return each row's dot product with each class's coefficients. Identical rows get identical scores."""
        non_empty = self.lengths > 0
        column = self.column.astype(np.intp)
        starts = (np.cumsum(self.lengths) - self.lengths)[non_empty]
        scores = np.zeros((len(coefficients), len(self.lengths)), self.value.dtype)
        for class_scores, weights in zip(scores, coefficients):
            class_scores[non_empty] = np.add.reduceat(
                weights.take(column) * self.value, starts
            )
        return scores.T

    def add_to(self, sums: np.ndarray, shares: np.ndarray) -> None:
        """Accumulate the rows into the per-class ``sums``, weighted by the (row, class) matrix ``shares``."""
        column = self.column.astype(np.intp)
        for class_sums, row_weights in zip(sums, shares.T):
            # Summing each block separately keeps single precision accurate over millions of rows.
            block_sums = np.zeros_like(class_sums)
            np.add.at(
                block_sums, column, np.repeat(row_weights, self.lengths) * self.value
            )
            class_sums += block_sums


class LabelledRows(NamedTuple):
    """A training block: sparse ``rows`` and the class index of each row."""

    rows: SparseRows
    labels: np.ndarray


def fit_naive_bayes(
    blocks: Blocks, n_columns: int, class_counts: np.ndarray, smoothing: float
) -> FitResult:
    """Fit complement naive Bayes (Rennie et al. 2003) in a single pass.

    A row is assigned to the class whose complement it matches least. On unit-norm rows, standard
    naive Bayes lets the priors dominate the word features and never predicts a rare class.
    """

    def accumulate(block: LabelledRows, _: None, sums: np.ndarray) -> None:
        lengths, column, value = block.rows
        sums += np.bincount(
            np.repeat(block.labels.astype(np.intp), lengths) * n_columns + column,
            value,
            len(sums),
        )

    totals = (
        blocks.total(accumulate, None, len(class_counts) * n_columns, np.float32)[0]
        .reshape(-1, n_columns)
        .astype(float)
    )
    complement = totals.sum(axis=0) - totals + smoothing
    coefficients = -np.log(complement / complement.sum(axis=1, keepdims=True))
    classes = np.arange(len(class_counts))
    return FitResult(
        weights_from_matrix(blocks.spark, coefficients, classes),
        np.zeros(len(classes)),
        1,
        True,
    )


def fit_logistic(
    blocks: Blocks,
    n_columns: int,
    class_counts: np.ndarray,
    class_weights: np.ndarray,
    penalty: float,
    max_iterations: int,
    one_against_rest: bool = False,
) -> FitResult:
    """Minimize the weighted mean log-loss plus ``penalty`` times half the squared L2 norm of the coefficients.

    In one-vs-rest mode, each class is an independent problem. Classes are then fitted in batches, so neither a
    task nor the optimizer holds more than one batch of coefficients, regardless of the number of classes.
    """
    n_classes = len(class_counts)
    if n_classes == 1:
        return FitResult(
            weights_from_matrix(blocks.spark, np.zeros((1, n_columns)), np.arange(1)),
            np.zeros(1),
            0,
            True,
        )
    row_weights = class_weights / (class_weights @ class_counts)
    priors = row_weights * class_counts
    initial_intercepts = np.log(
        priors / (1 - priors) if one_against_rest else priors
    ).astype(np.float32)
    batch_size = (
        max(_BATCH_BYTES // (4 * n_columns), 1) if one_against_rest else n_classes
    )
    tables, intercepts = [], np.zeros(n_classes)
    passes, converged = 0, True
    for classes in np.array_split(np.arange(n_classes), -(-n_classes // batch_size)):
        loss = _LogLoss(
            n_columns,
            classes,
            initial_intercepts[classes],
            row_weights,
            penalty,
            one_against_rest,
        )
        with Stripes(blocks, n_columns + 1, 4 * len(classes)) as stripes:
            final_step, batch_converged = _minimize(loss, stripes, max_iterations)
            passes, converged = (
                passes + stripes.last_pass,
                converged and batch_converged,
            )
            intercepts[classes] = sum(
                stripes.fetch(partial(loss.intercepts, final_step))
            )
            tables.append(
                stripes.weights(
                    partial(loss.coefficients, final_step), classes, n_columns
                )
            )
    return FitResult(
        reduce(SharedTable.followed_by, tables), intercepts, passes, converged
    )


class _Step(NamedTuple):
    """The next update for each class, expressed in terms of the state stored in the stripes.

    ``trails`` holds the pass ids of each class's recently accepted iterates. The update adds to the latest iterate
    a linear combination of the iterate differences (``along_moves``), the preconditioned gradient terms
    (``along_slopes``) and the offset to the iterate of ``last_pass`` (``towards_last``). Only the ``active``
    classes are evaluated at the new iterate.
    """

    active: np.ndarray
    trails: np.ndarray
    along_moves: np.ndarray
    along_slopes: np.ndarray
    towards_last: np.ndarray
    last_pass: int


@dataclass(frozen=True, eq=False)
class _LogLoss:
    """The objective for a batch of classes, evaluated in tasks. The intercept is an unregularized last column.

    Each stripe stores its column moments from pass 0, and each class's iterate, gradient and curvature from later
    passes. The optimizer centers the features and preconditions with a curvature estimate for each coefficient.
    Neither changes the optimum, but together they eliminate most of the passes.
    """

    n_columns: int
    classes: np.ndarray
    start: np.ndarray
    row_weights: np.ndarray
    penalty: float
    one_against_rest: bool

    def add_moments(self, _: list, blocks: Iterator[LabelledRows]) -> Sums:
        """Return each column's weighted sum, weighted sum of squares, and a marker nonzero only for the intercept."""
        sums = np.zeros((3, self.n_columns + 1), np.float32)
        for (lengths, column, value), labels in blocks:
            weights = np.repeat(self.row_weights[labels], lengths)
            sums[:2, :-1] += [
                np.bincount(column, weights * value**power, self.n_columns)
                for power in (1, 2)
            ]
            sums[1:, -1] += self.row_weights[labels].sum()
        return sums, np.zeros(0)

    def parameters(
        self, step: _Step, state: StripeState
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a stripe's coefficients and partial intercepts after ``step``, for the active classes."""
        (mean, _, intercept), params = state[0], self._points(step, state)[step.active]
        return params[:, : (intercept == 0).sum()], np.einsum(
            "ct,t->c", params, (intercept > 0) - mean, dtype=float
        )

    def coefficients(self, step: _Step, state: StripeState) -> np.ndarray:
        """Return the coefficients from :meth:`parameters`."""
        return self.parameters(step, state)[0]

    def intercepts(self, step: _Step, state: StripeState) -> np.ndarray:
        """Return the partial intercepts from :meth:`parameters`."""
        return self.parameters(step, state)[1]

    def add_losses(
        self, step: _Step, parameters: list, blocks: Iterator[LabelledRows]
    ) -> Sums:
        """Sum the per-column gradient, loss, intercept gradient and curvature for the active classes."""
        coefficients, intercepts = zip(*parameters)
        coefficients = np.hstack(coefficients)
        intercepts = sum(intercepts)
        classes = self.classes[step.active]
        gradient = np.zeros((len(classes), self.n_columns + 1), np.float32)
        totals = np.zeros((3, len(classes)))
        for rows, labels in blocks:
            weights, is_target = (
                self.row_weights[labels, None],
                labels[:, None] == classes,
            )
            logits = rows.scores(coefficients) + intercepts
            if self.one_against_rest:
                log_normalizers = np.logaddexp(0, logits)
            else:
                log_normalizers = np.logaddexp.reduce(logits, axis=1, keepdims=True)
            probabilities = np.exp(logits - log_normalizers)
            errors = weights * (probabilities - is_target)
            rows.add_to(gradient[:, :-1], errors.astype(np.float32))
            losses = weights * (
                log_normalizers * (self.one_against_rest | is_target)
                - logits * is_target
            )
            totals += [
                term.sum(axis=0)
                for term in (
                    losses,
                    errors,
                    weights * probabilities * (1 - probabilities),
                )
            ]
        gradient[:, -1] = totals[1]
        return gradient, totals

    def visit(self, step: _Step, state: StripeState, sums: Sums) -> tuple[tuple, tuple]:
        """Return a stripe's state for this pass, and its partial objective and inner products for each class.

        The inner products assume the step is accepted. With ``s`` and ``y`` from :meth:`_history`, ``sy`` holds
        the products of ``s`` with ``y``, and ``yy`` those of ``y`` with the preconditioned ``y``.
        """
        (mean, _, intercept), (loss_gradients, (losses, errors, curvatures)) = (
            state[0],
            sums,
        )
        params = self._points(step, state)
        pass_id = step.last_pass + 1
        gradients, scaled_curvatures = {}, {}
        state = {**state, pass_id: (params, gradients, scaled_curvatures)}
        history = _extend_history(step.trails, pass_id)
        n, length = history.shape
        objectives = np.zeros(n)
        sy = np.zeros((n, length - 1, length))
        yy = np.zeros((n, length, length))
        for i, row in enumerate(np.flatnonzero(step.active)):
            coefficients = params[row] * (intercept == 0)
            gradients[row] = (
                loss_gradients[i]
                + self.penalty * coefficients
                - float(errors[i]) * mean
            )
            scaled_curvatures[row] = _FLATTENING * max(
                float(curvatures[i]), self.penalty
            )
            objectives[row] = losses[
                i
            ] * intercept.any() + self.penalty / 2 * np.square(coefficients).sum(
                dtype=float
            )
            s, y, preconditioner = self._history(state, row, history[row])
            sy[row], yy[row] = np.vecdot(s[:, None], y), np.vecdot(
                y[:, None], preconditioner * y
            )
        return state[pass_id], (objectives, sy, yy)

    def _history(
        self, state: StripeState, row: int, pass_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return one class's L-BFGS history ``s`` and ``y``, and its diagonal preconditioner.

        ``s`` holds the iterate differences. ``y`` holds the gradient differences, followed by the latest gradient.
        """
        _, second_moments, intercept = state[0]
        params, y, curvatures = (
            np.array([state[pass_id][field][row] for pass_id in pass_ids])
            for field in range(3)
        )
        y[:-1] = np.diff(y, axis=0)
        penalties = np.float32(self.penalty) * (intercept == 0)
        return (
            np.diff(params, axis=0),
            y,
            1 / (penalties + float(curvatures[-1]) * second_moments),
        )

    def _points(self, step: _Step, state: StripeState) -> np.ndarray:
        if not step.last_pass:
            return np.outer(self.start, state[0][2] > 0)
        params = np.array(
            [state[pass_ids[-1]][0][row] for row, pass_ids in enumerate(step.trails)]
        )
        for row in np.flatnonzero(step.towards_last):
            params[row] += step.towards_last[row] * (
                state[step.last_pass][0][row] - params[row]
            )
        for row in np.flatnonzero(step.along_slopes.any(axis=1)):
            s, y, preconditioner = self._history(state, row, step.trails[row])
            params[row] += step.along_moves[row] @ s + preconditioner * (
                step.along_slopes[row] @ y
            )
        return params


def _minimize(
    loss: _LogLoss, stripes: Stripes, max_iterations: int
) -> tuple[_Step, bool]:
    """Run L-BFGS (Nocedal 1980) in vector-free form, using only inner products (Chen, Wang and Zhou 2014).

    Iterates and gradients stay in the stripes. Returns a zero step at the final iterates, and whether all
    classes converged. Only accepted steps count as iterations.
    """

    def evaluate_step(step: _Step) -> list[np.ndarray]:
        summaries = stripes.run(
            *[
                partial(fn, step)
                for fn in (loss.parameters, loss.add_losses, loss.visit)
            ]
        )
        totals = [sum(partial_sums) for partial_sums in zip(*summaries)]
        # A multinomial model is one joint problem, so all classes get the same totals and make the same decisions.
        return (
            totals
            if loss.one_against_rest
            else [np.repeat([total.sum(axis=0)], n, axis=0) for total in totals]
        )

    def make_zero_step(history: np.ndarray) -> _Step:
        return _Step(
            np.ones(n, bool),
            history,
            *np.zeros((2, n, 0)),
            np.zeros(n),
            stripes.last_pass,
        )

    n = len(loss.classes)
    stripes.run(lambda _: None, loss.add_moments, lambda _, sums: (sums[0], None))
    objectives, sy, yy = evaluate_step(make_zero_step(np.zeros((n, 0), int)))
    history, hessian_scale = np.full((n, 1), stripes.last_pass), np.ones(n)
    (iterations, rejections), (expected_drop, backtrack) = np.zeros(
        (2, n), int
    ), np.zeros((2, n))
    accepted = np.ones(n, bool)
    converged = np.zeros(n, bool)
    while True:
        s_weights, y_weights, full_step_drop = _search_direction(sy, yy, hessian_scale)
        expected_drop = np.where(accepted, full_step_drop, backtrack * expected_drop)
        converged |= accepted & (expected_drop <= _TOLERANCE * objectives)
        active = (
            ~converged
            & (iterations < max_iterations)
            & (rejections < _MAX_REJECTED_STEPS)
        )
        if not active.any():
            return make_zero_step(history), bool(converged.all())
        is_full_step = (active & accepted)[:, None]
        weights = (
            is_full_step * s_weights,
            is_full_step * y_weights,
            (active & ~accepted) * backtrack,
        )
        stripes.keep_only([0, stripes.last_pass, *history.flat])
        new_objectives, sy, yy = evaluate_step(
            _Step(active, history, *map(np.float32, weights), stripes.last_pass)
        )
        curvatures = sy[:, -1, -2]
        directional_derivatives = sy[:, -1, -1]
        # The objective is convex, so a nonpositive directional derivative implies a decrease even if rounding hides it.
        accepted = active & (
            (new_objectives <= objectives - 1e-4 * expected_drop)
            | (directional_derivatives <= 0)
        )
        # Backtrack a rejected step to the minimum of the quadratic interpolant along the search direction.
        backtrack = np.clip(
            expected_drop
            / np.maximum(2 * (new_objectives - objectives + expected_drop), 1e-300),
            0.1,
            0.5,
        )

        if accepted.any():
            history = _extend_history(
                history, np.where(accepted, stripes.last_pass, history[:, -1])
            )
        # Carry a finished class's iterate forward on each pass, so the state of earlier passes can be dropped.
        history[~active] = stripes.last_pass
        np.copyto(objectives, new_objectives, where=accepted)
        np.divide(
            curvatures,
            yy[:, -2, -2],
            out=hessian_scale,
            where=accepted & (curvatures > 0),
        )
        iterations = iterations + accepted
        rejections = (rejections + 1) * ~accepted


def _extend_history(history: np.ndarray, pass_ids: np.ndarray | int) -> np.ndarray:
    return np.column_stack(
        [history[:, -_HISTORY:], np.broadcast_to(pass_ids, len(history))]
    )


def _search_direction(
    sy: np.ndarray, yy: np.ndarray, hessian_scale: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run the two-loop recursion; return the weights of ``s`` and preconditioned ``y``, and the expected decrease."""
    curvatures = np.diagonal(sy, axis1=1, axis2=2)
    rho = np.divide(1, curvatures, out=np.zeros(curvatures.shape), where=curvatures > 0)
    s_weights = np.zeros(curvatures.shape)
    y_weights = np.zeros(yy.shape[:2])
    y_weights[:, -1] = -1

    def dot_with_y(i: int) -> np.ndarray:
        return hessian_scale * np.vecdot(yy[:, i], y_weights) + np.vecdot(
            sy[:, :, i], s_weights
        )

    for i in reversed(range(curvatures.shape[1])):
        y_weights[:, i] = -np.vecdot(sy[:, i], y_weights) * rho[:, i]
    for i in range(curvatures.shape[1]):
        s_weights[:, i] = -y_weights[:, i] - dot_with_y(i) * rho[:, i]
    return s_weights, hessian_scale[:, None] * y_weights, -dot_with_y(-1)
