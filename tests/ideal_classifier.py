"""Reference classifier: logistic regression on dense TF-IDF vectors, fitted with Newton's method."""

import re
from collections import Counter

import numpy as np


def terms(text: str | None) -> list[str]:
    return re.findall(r"\w\w+", (text or "").lower())


class ReferenceClassifier:
    def __init__(self, examples: list[tuple[str | None, str | None]]):
        texts, labels = zip(*[example for example in examples if None not in example])
        doc_freq = Counter(term for text in texts for term in set(terms(text)))
        self.rows = len(texts)
        self.labels = sorted(set(labels))
        self.terms = {term: n for n, term in enumerate(doc_freq)}
        self.idf = 1 + np.log(
            (1 + len(texts)) / (1 + np.array(list(doc_freq.values())))
        )
        self.coefficients = self._optimum(
            self._vectors(texts), np.array(labels)[:, None] == np.array(self.labels)
        )
        self.accuracy = np.mean(np.array(self.predict(texts)) == labels)

    def _vectors(self, texts) -> np.ndarray:
        """Return one L2-normalised TF-IDF row per text, with a trailing column of ones for the intercepts."""
        counts = np.zeros((len(texts), len(self.terms)))
        for row, text in zip(counts, texts):
            np.add.at(
                row, [self.terms[term] for term in terms(text) if term in self.terms], 1
            )
        counts *= self.idf
        norms = np.linalg.norm(counts, axis=1, keepdims=True)
        return np.hstack([counts / np.where(norms, norms, 1), np.ones_like(norms)])

    def _optimum(self, features: np.ndarray, targets: np.ndarray) -> np.ndarray:
        l2_mask = np.append(np.ones(len(self.terms)), 0)[:, None]
        trainable_mask = np.array([0, 1]) if len(self.labels) == 2 else 1
        coefficients = np.zeros((features.shape[1], len(self.labels)))
        for _ in range(50):
            exp_logits = np.exp(features @ coefficients)
            probs = exp_logits / exp_logits.sum(axis=1, keepdims=True)
            residual = (
                -(features.T @ (probs - targets) + l2_mask * coefficients)
                * trainable_mask
            )
            if np.abs(residual).max() < 1e-6:
                return coefficients
            step = 0
            direction = residual
            tolerance = 1e-4 * (residual**2).sum()
            while (residual_norm_sq := (residual**2).sum()) > tolerance:
                weighted_delta = probs * (features @ direction)
                hessian_product = (
                    features.T
                    @ (
                        weighted_delta
                        - probs * weighted_delta.sum(axis=1, keepdims=True)
                    )
                    + l2_mask * direction
                ) * trainable_mask
                step_size = residual_norm_sq / (direction * hessian_product).sum()
                step = step + step_size * direction
                residual = residual - step_size * hessian_product
                direction = (
                    residual + (residual**2).sum() / residual_norm_sq * direction
                )
            # A full Newton step can overshoot far from the optimum, so cap the change in any logit at 2.
            coefficients += step / max(np.abs(features @ step).max() / 2, 1)
        raise AssertionError("Newton's method did not converge")

    def predict(self, texts) -> list[str]:
        return [
            self.labels[index]
            for index in (self._vectors(texts) @ self.coefficients).argmax(axis=1)
        ]
