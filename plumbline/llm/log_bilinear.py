"""A log-bilinear language model trained with noise-contrastive estimation (NCE; Mnih and Teh, 2012)."""

import numpy as np

NOISE_SAMPLES = 16
# Number of examples that share one set of noise samples, so noise scoring reduces to small matrix multiplications.
NOISE_GROUP_SIZE = 64
LEARNING_RATE = 0.1
# Number of examples scored against the full vocabulary at once; larger batches would not fit in the CPU cache.
_SCORING_BATCH_SIZE = 256
# exp(x) neither overflows nor underflows in float32 while abs(x) is below this limit.
_MAX_SAFE_EXPONENT = 60


class LogBilinear:
    """Predicts the next token from the preceding tokens.

    Each context embedding is multiplied by its position matrix, and the results are summed into a predicted embedding.
    A token's logit is the dot product of that with its output embedding, plus its bias. All parameters are views of
    ``weights``.
    """

    def __init__(
        self, vocab_size: int, context_size: int, dimensions: int, weights: np.ndarray
    ):
        self.symbols = vocab_size
        self.context = context_size
        self.dimensions = dimensions
        self.weights = weights.astype(np.float32)

    @classmethod
    def untrained(
        cls, unigram_probs: np.ndarray, context_size: int, dimensions: int, seed: int
    ) -> "LogBilinear":
        """Initialise a model that predicts ``unigram_probs`` in every context."""
        n_weights = (
            2 * len(unigram_probs) + context_size * dimensions
        ) * dimensions + len(unigram_probs)
        model = cls(
            len(unigram_probs),
            context_size,
            dimensions,
            np.random.default_rng(seed).normal(0, 0.2, n_weights),
        )
        _, _, output_embeddings, biases = model.parameters()
        output_embeddings[:], biases[:] = 0, np.log(unigram_probs)
        return model

    def with_weights(self, weights: np.ndarray) -> "LogBilinear":
        """Return a model of the same shape with a copy of ``weights``."""
        return LogBilinear(self.symbols, self.context, self.dimensions, weights)

    def parameters(self) -> tuple[np.ndarray, ...]:
        """Return the input embeddings, stacked position matrices, output embeddings and biases."""
        matrix_weights, biases = np.split(self.weights, [-self.symbols])
        return (
            *np.split(
                matrix_weights.reshape(-1, self.dimensions),
                [self.symbols, -self.symbols],
            ),
            biases,
        )

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target, normalised over the full vocabulary."""
        input_embeddings, position_matrices, output_embeddings, biases = (
            self.parameters()
        )
        # Pad the predictions with a column of ones so that one matrix multiplication also adds the biases.
        output_embeddings = np.column_stack([output_embeddings, biases])
        ones = np.ones(self.symbols, np.float32)
        padded = np.ones((_SCORING_BATCH_SIZE, self.dimensions + 1), np.float32)
        log_probs = np.empty(len(targets))
        for start in range(0, len(targets), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            predicted = padded[: len(targets[batch])]
            predicted[:, :-1] = (
                input_embeddings.take(contexts[batch], axis=0).reshape(
                    -1, len(position_matrices)
                )
                @ position_matrices
            )
            logits = output_embeddings @ predicted.T
            target_logits = logits[targets[batch], np.arange(len(predicted))]
            # NCE leaves the logits nearly self-normalised, so the stable log-sum-exp fallback is rarely needed.
            with np.errstate(all="ignore"):
                log_normalisers = np.log(ones @ np.exp(logits, out=logits))
            if not np.abs(log_normalisers).max() < _MAX_SAFE_EXPONENT:
                log_normalisers = np.logaddexp.reduce(
                    output_embeddings @ predicted.T, dtype=float
                )
            log_probs[batch] = target_logits - log_normalisers
        return log_probs

    def contrastive_gradient(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        noise_samples: np.ndarray,
        log_noise_counts: np.ndarray,
    ) -> np.ndarray:
        """Return the gradient of the NCE objective: the mean log-likelihood of distinguishing targets from noise.

        ``noise_samples`` has one row per equal-sized group of consecutive examples. ``log_noise_counts`` is the log of
        each token's expected count in such a row.
        """
        input_embeddings, position_matrices, output_embeddings, biases = (
            self.parameters()
        )
        logit_offsets = biases - log_noise_counts
        context_vectors = input_embeddings.take(contexts, axis=0).reshape(
            len(targets), -1
        )
        predicted = context_vectors @ position_matrices
        grouped = predicted.reshape(len(noise_samples), -1, self.dimensions)
        target_vectors = output_embeddings.take(targets, axis=0)
        noise_vectors = output_embeddings.take(noise_samples, axis=0)

        target_grad = _sigmoid(
            -np.einsum("ij,ij->i", predicted, target_vectors) - logit_offsets[targets]
        )
        noise_grad = -_sigmoid(
            grouped @ noise_vectors.transpose(0, 2, 1)
            + logit_offsets[noise_samples][:, None, :]
        )
        predicted_grad = target_grad[:, None] * target_vectors + (
            noise_grad @ noise_vectors
        ).reshape(predicted.shape)
        gradients = (
            self._per_symbol(contexts, predicted_grad @ position_matrices.T),
            (context_vectors.T @ predicted_grad).ravel(),
            self._per_symbol(targets, target_grad[:, None] * predicted)
            + self._per_symbol(noise_samples, noise_grad.transpose(0, 2, 1) @ grouped),
            self._per_symbol(targets, target_grad)
            + self._per_symbol(noise_samples, noise_grad.sum(axis=1)),
        )
        return np.concatenate(gradients, dtype=np.float32) / len(targets)

    def _per_symbol(self, token_ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Sum ``rows``, one per element of ``token_ids``, by token id (scatter-add) and return the flattened sums."""
        sums = np.zeros(self.symbols * (rows.size // token_ids.size), rows.dtype)
        np.add.at(
            sums,
            np.arange(len(sums))
            .reshape(self.symbols, -1)
            .take(token_ids, axis=0)
            .ravel(),
            rows.ravel(),
        )
        return sums


class Trainer:
    """Trains a copy of a model with AdaGrad, sampling noise from the unigram distribution."""

    def __init__(
        self,
        model: LogBilinear,
        unigram_probs: np.ndarray,
        learning_rate: float,
        seed: list[int],
    ):
        self.model = model.with_weights(model.weights)
        self.examples = 0
        self._rate = learning_rate
        self._thresholds = np.cumsum(unigram_probs)[:-1]
        self._log_noise = np.log(NOISE_SAMPLES * unigram_probs).astype(np.float32)
        self._squares = np.full_like(model.weights, 1e-4)
        self._random = np.random.default_rng(seed)

    def learn(
        self, contexts: np.ndarray, targets: np.ndarray, n_steps: int = 256
    ) -> None:
        """Train for one epoch over the shuffled examples, in about ``n_steps`` updates."""
        n_groups = -(-len(targets) // NOISE_GROUP_SIZE)
        # Pad the last group with examples from the first.
        shuffled_indices = np.resize(
            self._random.permutation(len(targets)), (n_groups, NOISE_GROUP_SIZE)
        )
        noise_samples = np.searchsorted(
            self._thresholds, self._random.random((n_groups, NOISE_SAMPLES))
        )
        groups_per_step = max(2, n_groups // n_steps)
        for start in range(0, n_groups, groups_per_step):
            batch = shuffled_indices[start : start + groups_per_step].ravel()
            gradient = self.model.contrastive_gradient(
                contexts.take(batch, axis=0),
                targets[batch],
                noise_samples[start : start + groups_per_step],
                self._log_noise,
            )
            self._squares += gradient * gradient
            self.model.weights += self._rate * gradient / np.sqrt(self._squares)
        self.examples += len(targets)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
