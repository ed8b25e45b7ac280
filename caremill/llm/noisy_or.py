"""Noisy-OR multiple-instance learning: fit instance scores from bag-level labels.

An instance is positive with probability ``sigmoid(bias + sum of its feature weights)``. A bag is
positive if any of its instances is, or through a leak term that models unobserved causes. The leak
stops unexplained positive bags from inflating the bias, which would make every large bag positive.
"""

from typing import NamedTuple

import numpy as np

TRAINING_STEPS = 300
LEARNING_RATE = 0.2

# Pseudo-count of featureless instances in negative bags. Without this prior, the bias and the
# leak are not identifiable when all bags have the same size.
PRIOR_FEATURELESS_INSTANCES = 1_000_000

# Dropout makes every predictive feature gain weight, rather than just a sufficient subset.
DROPOUT_RATE = 0.3

# L1 penalty for a certainly spurious feature, and initial weight for a certainly genuine one.
FALSE_DISCOVERY_PENALTY = 1.2
CONFIDENT_WEIGHT = 8.0


class Bags(NamedTuple):
    """Training data as arrays indexed by bag, by instance with features, or by feature occurrence."""

    label: np.ndarray
    importance: np.ndarray
    plain_instances: np.ndarray
    bag_of: np.ndarray
    instance_of: np.ndarray
    feature: np.ndarray


def hazard(logit: np.ndarray | float) -> np.ndarray:
    """Return ``-log(1 - sigmoid(logit))``, which is additive under noisy-OR."""
    return np.logaddexp(0, logit)


def hazard_to_probability(total_hazard: np.ndarray) -> np.ndarray:
    return -np.expm1(-total_hazard)


def fit(
    bags: Bags, false_discovery_rates: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Fit non-negative weights and the bias and leak logits with Adam on the bag likelihood.

    ``false_discovery_rates`` gives the probability, from 0 to 1, that each feature's association
    with positive bags is due to chance. A likely spurious feature gains weight only from bags that
    nothing else explains. A high-confidence feature starts with a high weight that only negative
    bags reduce, so it is learned even if it always co-occurs with other features.
    """
    rng = np.random.default_rng(0)
    params = np.concatenate(
        [
            np.interp(false_discovery_rates, [0, 1], [CONFIDENT_WEIGHT, 1.0]),
            [-9.0, -4.0],
        ]
    )
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, TRAINING_STEPS + 1):
        keep_mask = (rng.random(len(bags.bag_of)) >= DROPOUT_RATE) | (
            bags.label[bags.bag_of] == 0
        )
        gradient = _gradient(bags, params, keep_mask)
        gradient[:-2] += FALSE_DISCOVERY_PENALTY * false_discovery_rates
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        learning_rate = LEARNING_RATE * min(1, 2 * (1 - step / TRAINING_STEPS))
        params -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
        np.maximum(params[:-2], 0, out=params[:-2])
    return params[:-2], float(params[-2]), float(params[-1])


def _gradient(bags: Bags, params: np.ndarray, keep_mask: np.ndarray) -> np.ndarray:
    weights, (bias, leak) = params[:-2], params[-2:]
    hazards = keep_mask * hazard(
        bias + np.bincount(bags.instance_of, weights[bags.feature], len(keep_mask))
    )
    bag_hazards = np.bincount(bags.bag_of, hazards, len(bags.label))
    bag_hazards = bag_hazards + bags.plain_instances * hazard(bias) + hazard(leak)
    grad_bag = bags.importance * np.where(
        bags.label, 1 - 1 / hazard_to_probability(bag_hazards), 1
    )
    grad_logit = grad_bag[bags.bag_of] * hazard_to_probability(hazards)
    grad_weights = np.bincount(bags.feature, grad_logit[bags.instance_of], len(weights))
    grad_featureless = grad_bag @ bags.plain_instances + PRIOR_FEATURELESS_INSTANCES
    grad_bias = grad_logit.sum() + grad_featureless * hazard_to_probability(
        hazard(bias)
    )
    return np.concatenate(
        [
            grad_weights,
            [grad_bias, grad_bag.sum() * hazard_to_probability(hazard(leak))],
        ]
    )
