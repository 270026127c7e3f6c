"""Models built on sales data: duplicate detection, effects, segmentation and prediction."""

# Iterations are effectively unlimited, so optimizers run until the loss converges.
CONVERGENCE_PARAMS = {"tol": 1e-6, "maxIter": 2**31 - 1}
