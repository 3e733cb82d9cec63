"""A two-layer neural network for binary classification, with temperature scaling (Guo et al., 2017)."""

from dataclasses import dataclass, replace

import numpy as np

BATCH_SIZE = 256
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.002
# Adam's decay rates for the first and second moment estimates (beta1 and beta2).
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.999
CALIBRATION_FOLDS = 4
TEMPERATURES = np.geomspace(0.1, 10, 81)


@dataclass(frozen=True)
class Network:
    """A binary classifier with one ReLU hidden layer and a temperature-scaled output logit."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, inputs: np.ndarray, labels: np.ndarray, units: int, steps: int, seed: int
    ) -> "Network":
        """Train on all rows and calibrate the temperature on out-of-fold logits.

        If either class has fewer than two rows, the model always predicts the smoothed positive rate.
        """
        n_positive = labels.sum()
        n_negative = len(labels) - labels.sum()
        if min(n_positive, n_negative) < 2:
            log_odds = np.log([(n_positive + 1) / (n_negative + 1)])
            return cls(
                np.zeros((inputs.shape[1], 0)), np.zeros(0), np.zeros(0), log_odds
            )
        folds = np.argsort(np.argsort(labels, kind="stable")) % CALIBRATION_FOLDS
        logits = np.empty(len(labels))
        for holdout_mask in (folds == fold for fold in range(CALIBRATION_FOLDS)):
            fold_model = _train(
                inputs[~holdout_mask], labels[~holdout_mask], units, steps, seed
            )
            logits[holdout_mask] = fold_model.logits(inputs[holdout_mask])
        temperature = fit_temperature(logits, labels)
        return replace(
            _train(inputs, labels, units, steps, seed), temperature=temperature
        )

    def activations(self, inputs: np.ndarray) -> np.ndarray:
        return np.maximum(inputs @ self.hidden + self.hidden_bias, 0)

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return self.activations(inputs) @ self.output + self.output_bias

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -self.logits(inputs) / self.temperature))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimises log loss.

    Targets are smoothed (Platt, 1999) so that perfect accuracy does not drive the temperature to 0.
    """
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )

    def log_loss(temperature: float) -> float:
        return np.sum(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(TEMPERATURES, key=log_loss))


def _train(
    inputs: np.ndarray, labels: np.ndarray, units: int, steps: int, seed: int
) -> Network:
    rng = np.random.default_rng(seed)
    hidden = rng.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], units))
    weights = [hidden, np.zeros(units), rng.normal(0, units**-0.5, units), np.zeros(1)]
    network = Network(*weights)
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(labels), size=BATCH_SIZE)
        activations = network.activations(inputs[batch_indices])
        output_grad = (
            network.probabilities(inputs[batch_indices]) - labels[batch_indices]
        ) / BATCH_SIZE
        hidden_grad = np.outer(output_grad, network.output) * (activations > 0)
        gradients = [
            inputs[batch_indices].T @ hidden_grad + WEIGHT_DECAY * network.hidden,
            hidden_grad.sum(axis=0),
            activations.T @ output_grad + WEIGHT_DECAY * network.output,
            output_grad.sum(keepdims=True),
        ]
        bias_correction = np.sqrt(1 - SQUARE_DECAY**step) / (1 - MEAN_DECAY**step)
        step_size = LEARNING_RATE * bias_correction * (1 - (step - 1) / steps)
        for weight, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments
        ):
            m += (1 - MEAN_DECAY) * (gradient - m)
            v += (1 - SQUARE_DECAY) * (gradient**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
    return network
