"""Sparse logistic regression that predicts a paragraph's license family from its word n-grams."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from tillstone.llm import license_notices as notices

UNKNOWN = "unknown"
MAX_NGRAM_LENGTH = 3


def extract_words(paragraph: str) -> list[str]:
    return re.findall(r"[^\W_]+", paragraph.lower().replace("licenc", "licens"))


def extract_ngrams(words: Sequence[str], length: int) -> set[str]:
    return {
        " ".join(words[start : start + length])
        for start in range(len(words) - length + 1)
    }


@dataclass(frozen=True)
class LicenseModel:
    """Linear classifier whose per-class logits are `bias` plus the `weights` of a paragraph's distinct n-grams."""

    classes: list[str]
    bias: list[float]
    weights: dict[str, list[float]]


def fit_license_model(
    examples: Sequence[tuple[str, str]], sparsity: float = 4e-4, steps: int = 250
) -> LicenseModel:
    """Train on (paragraph, label) pairs, where the label is a family or `UNKNOWN`. A few thousand take seconds.

    A group-lasso penalty of strength `sparsity` removes most n-grams from the model. Every fifth example is held out
    to calibrate the probabilities, using temperature scaling and a bias shift for the unknown class.
    """
    classes = [UNKNOWN, *sorted({family for _, family in examples} - {UNKNOWN})]
    labels = np.array([classes.index(family) for _, family in examples])
    ngram_sets = [
        set().union(
            *(
                extract_ngrams(extract_words(text), n + 1)
                for n in range(MAX_NGRAM_LENGTH)
            )
        )
        for text, _ in examples
    ]
    doc_freq = Counter(ngram for ngrams in ngram_sets for ngram in ngrams)
    vocabulary = {
        ngram: index
        for index, ngram in enumerate(
            sorted(ngram for ngram in doc_freq if doc_freq[ngram] >= 3)
        )
    }
    features = np.zeros((len(examples), len(vocabulary) + 1), np.float32)
    for row, ngrams in zip(features, ngram_sets):
        row[[-1, *(vocabulary[ngram] for ngram in ngrams if ngram in vocabulary)]] = 1

    is_holdout = np.arange(len(examples)) % 5 == 0
    weights = _group_lasso(
        features[~is_holdout],
        np.eye(len(classes))[labels[~is_holdout]],
        sparsity,
        steps,
    )
    scale, shift = _fit_calibration(features[is_holdout] @ weights, labels[is_holdout])
    weights *= scale
    weights[-1, 0] += shift
    nonzero_weights = {
        ngram: weights[index].tolist()
        for ngram, index in vocabulary.items()
        if weights[index].any()
    }
    return LicenseModel(classes, weights[-1].tolist(), nonzero_weights)


@cache
def standard_model() -> LicenseModel:
    """Return the default model, trained on the families in `license_notices`."""
    return fit_license_model(list(generate_training_notices(per_family=80, seed=0)))


def generate_training_notices(per_family: int, seed: int) -> Iterator[tuple[str, str]]:
    """Yield labeled paragraphs: each family's templates with filler text, plus half as many negative examples."""
    rng = random.Random(seed)
    filler_sentences = notices.OTHER_PROSE + notices.COMMON_CLAUSES

    def sample_filler() -> str:
        words = rng.choice(filler_sentences).split()
        return (
            " ".join(words[rng.randrange(len(words)) :]) if rng.random() < 0.4 else ""
        )

    names = [
        name for family in notices.LICENSE_FAMILIES.values() for name in family.names
    ]
    for label, family in notices.LICENSE_FAMILIES.items():
        templates = notices.build_templates(family) + list(family.sentences) * 6
        for i in range(per_family):
            # "All rights reserved" often precedes an open license, in which case the text is not proprietary.
            reservation = (
                "All rights reserved." if family.names and rng.random() < 0.15 else ""
            )
            yield f"{sample_filler()} {reservation} {templates[i * len(templates) // per_family]} {sample_filler()}", label
            if i % 2:
                mention = rng.choice(notices.MENTION_TEMPLATES).format(
                    rng.choice(names)
                )
                other_grant = rng.choice(notices.GRANT_TEMPLATES).format(
                    rng.choice(notices.OTHER_LICENSES)
                )
                yield f"{sample_filler()} {rng.choice([mention, other_grant, rng.choice(filler_sentences), ''])}", UNKNOWN


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _group_lasso(
    features: np.ndarray, targets: np.ndarray, sparsity: float, steps: int
) -> np.ndarray:
    """Fit weights by accelerated proximal gradient descent. The last feature is the intercept and is not penalized."""
    learning_rate = 4.0
    weights = lookahead = np.zeros((features.shape[1], targets.shape[1]), np.float32)
    for step in range(steps):
        errors = (_softmax(features @ lookahead) - targets).astype(np.float32)
        new_weights = lookahead - learning_rate / len(features) * (features.T @ errors)
        norms = np.linalg.norm(new_weights[:-1], axis=1, keepdims=True)
        new_weights[:-1] *= np.maximum(
            1 - learning_rate * sparsity / np.maximum(norms, 1e-12), 0
        )
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return weights


def _fit_calibration(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Grid-search the logit scale and unknown-class shift that minimize cross-entropy on Platt-smoothed targets.

    All families share one scale, so their examples are pooled when smoothing the targets.
    """
    one_hot = np.eye(logits.shape[1])
    is_known = np.sign(labels)
    smoothing = 1 / (np.bincount(is_known)[is_known, None] + 2)
    targets = one_hot[labels] * (1 - smoothing) + smoothing / len(one_hot)

    def loss(params: tuple[float, float]) -> float:
        scale, shift = params
        return -(
            targets * np.log(_softmax(scale * logits + shift * one_hot[0]) + 1e-30)
        ).sum()

    return min(
        (
            (scale, shift)
            for scale in np.geomspace(0.5, 2, 13)
            for shift in np.linspace(-2, 2, 9)
        ),
        key=loss,
    )
