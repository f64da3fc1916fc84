"""L-BFGS with an ask-and-tell interface, so a Spark job can run between loss evaluations."""

import sys
from collections import deque

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOLERANCE = 1e-6
_MIN_GRADIENT = 1e-8
_STEP_HISTORY_SIZE = 10
_LOSS_HISTORY_SIZE = 20
_MAX_LINE_SEARCH_TRIALS = 10
_SUFFICIENT_DECREASE = 1e-4
_SUFFICIENT_FLATNESS = 0.9


class LbfgsOptimizer:
    """Pass `advance` the loss and gradient at `trial` until `is_done`; `trial` is then the result.

    Steps satisfy the strong Wolfe conditions (Nocedal and Wright, algorithms 3.5, 3.6 and 7.4).
    """

    def __init__(self, start: np.ndarray, max_iterations: int):
        self.trial, self.is_done = start, False
        self._iteration = 0
        self._max_iterations = max_iterations
        self._point = self._gradient = None
        self._history = deque(maxlen=_STEP_HISTORY_SIZE)
        self._values = deque([np.inf], _LOSS_HISTORY_SIZE)

    def advance(self, loss: float, gradient: np.ndarray) -> None:
        if self._point is None:
            self._least_gain = _TOLERANCE * abs(loss)
        else:
            if not self._accepts(loss, np.vdot(gradient, self._direction)):
                return self._try_another_length()
            self._history.append((self.trial - self._point, gradient - self._gradient))
            self._values.append(loss)
            self._iteration += 1
        self._point, self._value, self._gradient = self.trial, loss, gradient
        gradient_converged = np.linalg.norm(gradient) <= max(
            _TOLERANCE * abs(loss), _MIN_GRADIENT
        )
        loss_converged = max(self._values) - loss <= self._least_gain
        if (
            gradient_converged
            or loss_converged
            or self._iteration >= self._max_iterations
        ):
            return self._finish()
        self._start_line()

    def _start_line(self) -> None:
        direction, alphas = -self._gradient, []
        for step, grad_diff in reversed(self._history):
            alphas.append(np.vdot(step, direction) / np.vdot(step, grad_diff))
            direction -= alphas[-1] * grad_diff
        if self._history:
            step, grad_diff = self._history[-1]
            direction *= np.vdot(step, grad_diff) / np.vdot(grad_diff, grad_diff)
        for step, grad_diff in self._history:
            direction += (
                alphas.pop() - np.vdot(grad_diff, direction) / np.vdot(step, grad_diff)
            ) * step
        self._direction, self._slope = direction, np.vdot(self._gradient, direction)
        # Endpoints of the line search bracket, each as (step length, loss, slope).
        self._low, self._high, self._n_trials = (0.0, self._value, self._slope), None, 0
        self._try(1.0 if self._iteration else 1 / np.linalg.norm(direction))

    def _accepts(self, loss: float, slope: float) -> bool:
        """Check the strong Wolfe conditions. A rejected trial becomes a bracket endpoint."""
        endpoint = (self._length, loss, slope)
        was_unbracketed = self._high is None
        armijo_bound = self._value + _SUFFICIENT_DECREASE * self._length * self._slope
        if loss > armijo_bound or loss >= self._low[1]:
            self._high = endpoint
        elif abs(slope) <= _SUFFICIENT_FLATNESS * abs(self._slope):
            return True
        else:
            if slope * (1 if was_unbracketed else self._high[0] - self._low[0]) >= 0:
                self._high = self._low
            self._low = endpoint
        self._n_trials = 0 if was_unbracketed and self._high else self._n_trials + 1
        return False

    def _try_another_length(self) -> None:
        if self._n_trials < _MAX_LINE_SEARCH_TRIALS:
            self._try(
                _cubic_minimum(self._low, self._high)
                if self._high
                else 1.5 * self._length
            )
        elif self._history:
            self._history.clear()
            self._start_line()
        else:
            self._finish()

    def _try(self, step_length: float) -> None:
        self._length, self.trial = (
            step_length,
            self._point + step_length * self._direction,
        )

    def _finish(self) -> None:
        self.trial, self.is_done = self._point, True
        self._history = self._gradient = self._direction = None


def _cubic_minimum(*endpoints: tuple[float, float, float]) -> float:
    """Return the minimiser of the cubic interpolant, clipped to the middle 80% of the bracket."""
    (left, left_loss, left_slope), (right, right_loss, right_slope) = sorted(endpoints)
    d1 = left_slope + right_slope - 3 * (right_loss - left_loss) / (right - left)
    d2 = np.sqrt(max(d1**2 - left_slope * right_slope, 0))
    fraction = (right_slope + d2 - d1) / (right_slope - left_slope + 2 * d2)
    return right - (right - left) * np.clip(np.nan_to_num(fraction, nan=0.5), 0.1, 0.9)
