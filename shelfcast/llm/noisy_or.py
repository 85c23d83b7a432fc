"""Multiple-instance logistic regression: a bag is positive if any of its instances is positive.

An instance has probability `p = sigmoid(bias + sum of its feature weights)`, and its bag `1 - product(1 - p)`. Only
bags have labels; the gradient of the bag likelihood is distributed across instances in proportion to their `p`.
"""

from typing import NamedTuple

import numpy as np

TRAINING_STEPS = 400
LEARNING_RATE = 0.1
MOMENTUM, SCALE_MEMORY = 0.9, 0.9
# Cap the bias so that tens of thousands of featureless instances do not add up to a positive prediction.
MAX_BIAS = -12.0
LABEL_NOISE_RATE = 3e-3


class Bags(NamedTuple):
    """Labelled bags in a sparse format that stores only instances with features.

    Stored instance `i` belongs to bag `bag_of[i]`. Entry `e` means instance `instances[e]` has feature `features[e]`.
    """

    labels: np.ndarray
    sizes: np.ndarray
    bag_of: np.ndarray
    instances: np.ndarray
    features: np.ndarray


def logit_to_hazard(logits: np.ndarray | float) -> np.ndarray:
    """Convert logits to hazards, `-log(1 - p)`. Summing hazards is equivalent to a noisy-OR of the probabilities."""
    return np.logaddexp(0, logits)


def hazard_to_probability(hazards: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazards) + 0.0


def fit_noisy_or(
    bags: Bags, initial_weights: np.ndarray, prior: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by maximizing the L1-regularized log-likelihood with projected Adam.

    Weights are regularized towards `prior`. A single instance can fully explain a positive bag, so shrinking towards
    zero would eliminate features that only ever co-occur with others in the labelled bags.
    """
    n_featureless = bags.sizes - np.bincount(bags.bag_of, minlength=len(bags.labels))
    params = np.append(initial_weights, MAX_BIAS)
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(TRAINING_STEPS):
        weights, bias = params[:-1], params[-1]
        hazards = logit_to_hazard(
            bias + np.bincount(bags.instances, weights[bags.features], len(bags.bag_of))
        )
        bag_hazards = (
            np.bincount(bags.bag_of, hazards, len(bags.labels))
            + n_featureless * logit_to_hazard(bias)
            + LABEL_NOISE_RATE
        )
        hazard_grad = np.where(
            bags.labels, -np.exp(-bag_hazards) / hazard_to_probability(bag_hazards), 1.0
        )
        logit_grad = hazard_grad[bags.bag_of] * hazard_to_probability(hazards)
        gradient = np.append(
            np.bincount(bags.features, logit_grad[bags.instances], len(weights))
            + penalties * np.sign(weights - prior),
            logit_grad.sum()
            + hazard_grad
            @ n_featureless
            * hazard_to_probability(logit_to_hazard(bias)),
        )
        first_moment = MOMENTUM * first_moment + (1 - MOMENTUM) * gradient
        second_moment = SCALE_MEMORY * second_moment + (1 - SCALE_MEMORY) * gradient**2
        updated = params - LEARNING_RATE * (
            1 - step / TRAINING_STEPS
        ) * first_moment / np.sqrt(second_moment + 1e-12)
        params = np.append(np.maximum(updated[:-1], 0), min(updated[-1], MAX_BIAS))
    return params[:-1], float(params[-1])
