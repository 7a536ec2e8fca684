"""Logistic regression for campaign success, using MLlib's distributed L-BFGS solver."""

from pyspark.ml.classification import LogisticRegression

from pledgecast.schema import LABEL

# The decision threshold matches the base rate: about 30% of campaigns succeed.
SUCCESS_THRESHOLD = 0.3

# Default minimum document frequency and L2 penalty when no grid search is run.
STANDARD_MIN_DF = 55
STANDARD_PENALTY = 1e-7

_NO_ITERATION_LIMIT = 2**31 - 1

# For smaller gradients, the change in the objective per step is below double precision.
_TIGHTEST_TOLERANCE = 1e-7


def logistic_regression(
    penalty: float = 0.0,
    max_iterations: int = 20,
    tolerance: float = 1e-6,
    threshold: float = SUCCESS_THRESHOLD,
) -> LogisticRegression:
    """Build a classifier with an intercept and an L2 ``penalty`` on the standardised weights."""
    return LogisticRegression(
        labelCol=LABEL,
        family="binomial",
        regParam=penalty,
        maxIter=max_iterations,
        tol=tolerance,
        threshold=threshold,
    )


def converged_logistic_regression(penalty: float = 0.1) -> LogisticRegression:
    """Build a classifier that trains to convergence.

    A positive ``penalty`` makes the optimum unique, so scores do not depend on row order or on the
    optimisation path, and downstream reports are reproducible.
    """
    if penalty <= 0:
        raise ValueError("without a positive penalty the optimum may not exist")
    return logistic_regression(penalty, _NO_ITERATION_LIMIT, _TIGHTEST_TOLERANCE)
