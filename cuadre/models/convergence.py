"""Convergence check for iterative model fitting.

Fits are expected to stop on convergence. The iteration limit only guards against an endless run.
"""

SAFETY_LIMIT = 2_000


def require_convergence(method: str, iterations: int) -> None:
    if iterations >= SAFETY_LIMIT:
        raise RuntimeError(f"{method} did not converge in {SAFETY_LIMIT} iterations")
