"""L-BFGS minimisation of convex objectives that are expensive: each evaluation is a Spark job.

See Liu and Nocedal, "On the limited memory BFGS method for large scale optimization", 1989.
"""

import math
from collections.abc import Callable

Vector = list[float]

dot = math.sumprod

_HISTORY_SIZE = 10

# Armijo condition: a step must achieve this fraction of the decrease the gradient predicts.
_SUFFICIENT_DECREASE = 1e-4


def add_scaled(point: Vector, factor: float, direction: Vector) -> Vector:
    """Return ``point + factor * direction``, element-wise."""
    return [x + factor * d for x, d in zip(point, direction, strict=True)]


def minimise(
    objective: Callable[[Vector], tuple[float, Vector]], start: Vector, evaluations: int
) -> Vector:
    """Return the best point found in ``evaluations`` calls of a value-and-gradient function."""
    point, (value, grad), history, step_size = start, objective(start), [], 1.0
    for _ in range(evaluations - 1):
        trial = add_scaled(point, -step_size, _newton_step(grad, history))
        (trial_value, trial_grad), delta_x = objective(trial), add_scaled(
            trial, -1, point
        )
        if trial_value > value + _SUFFICIENT_DECREASE * dot(grad, delta_x):
            step_size /= 3
            continue
        if dot(delta_x, delta_grad := add_scaled(trial_grad, -1, grad)) > 0:
            history = [*history, (delta_x, delta_grad)][-_HISTORY_SIZE:]
        point = trial
        value = trial_value
        grad = trial_grad
        step_size = 1.0
    return point


def _newton_step(grad: Vector, history: list[tuple[Vector, Vector]]) -> Vector:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion."""
    step, alphas = grad, []
    for delta_x, delta_grad in reversed(history):
        alphas.append(dot(delta_x, step) / dot(delta_x, delta_grad))
        step = add_scaled(step, -alphas[-1], delta_grad)
    if history:
        delta_x, delta_grad = history[-1]
        scale = dot(delta_x, delta_grad) / dot(delta_grad, delta_grad)
    else:
        scale = 1 / max(math.sqrt(dot(grad, grad)), 1)
    step = [scale * component for component in step]
    for delta_x, delta_grad in history:
        step = add_scaled(
            step,
            alphas.pop() - dot(delta_grad, step) / dot(delta_x, delta_grad),
            delta_x,
        )
    return step
