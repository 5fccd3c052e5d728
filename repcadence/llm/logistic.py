"""The logistic function and an L-BFGS optimiser for fitting logistic models."""

from collections import deque
from collections.abc import Callable

import numpy as np

_LBFGS_HISTORY_SIZE = 10


def probability(logits: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    passes: int,
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search.

    ``objective`` returns the loss and its gradient. Stops after ``passes`` evaluations, or once the
    history is full and the relative improvement of a step is at most 1e-4.
    """
    (loss, grad), history, step_size = (
        objective(params),
        deque(maxlen=_LBFGS_HISTORY_SIZE),
        1.0,
    )
    for _ in range(passes - 1):
        step = step_size * _lbfgs_direction(grad, history)
        new_loss, new_grad = objective(params + step)
        if new_loss > loss + 1e-4 * (grad @ step):
            step_size /= 2
            continue
        if step @ (new_grad - grad) > 0:
            history.append((step, new_grad - grad))
        improvement = loss - new_loss
        params = params + step
        loss = new_loss
        grad = new_grad
        step_size = 1.0
        if improvement <= 1e-4 * loss and len(history) == history.maxlen:
            break
    return params


def _lbfgs_direction(grad: np.ndarray, history: deque) -> np.ndarray:
    """Compute the quasi-Newton search direction using the L-BFGS two-loop recursion."""
    if not history:
        return -grad / max(np.linalg.norm(grad), 1)
    direction, alphas = -grad, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction
