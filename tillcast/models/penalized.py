"""Solver for the small L1-penalised problem that remains after Spark aggregates rows into sufficient statistics."""

import numpy as np

_MAX_STEPS = 5000
_TOLERANCE = 1e-11

# Keeps the system nonsingular when columns are collinear, as weekday indicators are if a weekday never occurs.
_JITTER = 1e-12


def minimize_l1(
    gram: np.ndarray,
    target: np.ndarray,
    penalty: np.ndarray,
    initial_weights: np.ndarray | None = None,
) -> np.ndarray:
    """Return the ``w`` that minimises ``w @ gram @ w / 2 - target @ w + penalty @ abs(w)``.

    Uses an active-set method (Osborne, Presnell and Turlach, 2000). It produces exact zeros and, unlike
    coordinate descent, does not slow down on nearly collinear columns.
    """
    weights = (
        np.zeros(len(target)) if initial_weights is None else initial_weights.copy()
    )
    signs = np.sign(weights)
    unpenalized = penalty == 0
    regularized_gram = gram + np.diag(_JITTER * np.diag(gram) + np.finfo(float).tiny)
    tolerance = _TOLERANCE * np.abs(target).max()
    entering_idx = None
    for _ in range(_MAX_STEPS):
        active = np.flatnonzero(unpenalized | (signs != 0))
        active_gram = regularized_gram[active][:, active]
        candidate = np.zeros_like(weights)
        candidate[active] = np.linalg.solve(
            active_gram, (target - penalty * signs)[active]
        )

        sign_flips = np.flatnonzero(~unpenalized & (candidate * signs < 0))
        if sign_flips.size:
            # Step towards the candidate until the first weight reaches zero, then remove it from the active set.
            step_sizes = weights[sign_flips] / (
                weights[sign_flips] - candidate[sign_flips]
            )
            leaving_idx = sign_flips[step_sizes.argmin()]
            if leaving_idx == entering_idx and weights[leaving_idx] == 0:
                return weights  # Only rounding error can make a weight enter and immediately leave the active set.
            weights += step_sizes.min() * (candidate - weights)
            weights[leaving_idx] = signs[leaving_idx] = 0.0
            continue

        weights = candidate
        neg_gradient = target - regularized_gram @ weights
        kkt_violations = np.abs(neg_gradient) - penalty
        kkt_violations[active] = 0.0
        if kkt_violations.max() <= tolerance:
            # One step of iterative refinement removes the bias introduced by the jitter.
            weights[active] += np.linalg.solve(
                active_gram, (target - penalty * signs - gram @ weights)[active]
            )
            return weights
        entering_idx = kkt_violations.argmax()
        signs[entering_idx] = np.sign(neg_gradient[entering_idx])
    raise ArithmeticError(f"The penalised fit did not converge in {_MAX_STEPS} steps")
