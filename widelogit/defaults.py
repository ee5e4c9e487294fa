"""Default training hyperparameters."""

# Weight of each feature before its first update.
INITIAL_WEIGHT = 0.001
# Multiplicative step size decay per iteration.
STEP_DECAY = 0.95
# L2 penalty, applied once per stored entry rather than once per weight.
REGULARIZATION = 0.01
# Lower bound on probabilities before taking the log; caps the per-sample loss at about 34.54.
PROBABILITY_FLOOR = 1e-15
