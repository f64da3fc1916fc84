"""Brute-force reference implementations used to verify the library's results."""

import re
from collections import Counter

import numpy as np

from threadlens.functions.text import PUNCTUATION, SYMBOLS


def clean_tokens(text: str) -> list[str]:
    text = re.sub(r"\[([^\]]*)\]\([^)]*\)", r"\1", text)
    tokens = []
    for token in text.split():
        prefix, http, suffix = token.partition("http")
        if http and "." in suffix[1:-1]:
            token = prefix
        word = token.strip(PUNCTUATION + SYMBOLS)
        start = len(token) - len(token.lstrip(PUNCTUATION + SYMBOLS))
        tokens += [char for char in token[:start] if char in PUNCTUATION]
        tokens += [word.lower()] if word else []
        tokens += [char for char in token[start + len(word) :] if char in PUNCTUATION]
    return tokens


def extract_ngram_lists(text: str, max_gram: int = 3) -> list[list[str]]:
    tokens = clean_tokens(text)
    ngram_lists = []
    for size in range(1, max_gram + 1):
        windows = [
            tokens[start : start + size] for start in range(len(tokens) - size + 1)
        ]
        ngram_lists.append(
            [
                "_".join(window)
                for window in windows
                if set(window).isdisjoint(PUNCTUATION)
            ]
        )
    return ngram_lists


def feature_tokens(text: str, max_gram: int = 3) -> list[str]:
    return [
        token
        for ngrams in extract_ngram_lists(text, max_gram)
        for token in ngrams or [""]
    ]


def vocabulary(documents: list[list[str]], min_doc_freq: int = 5) -> list[str]:
    doc_freq = Counter(term for tokens in documents for term in set(tokens))
    return sorted(term for term, count in doc_freq.items() if count >= min_doc_freq)


def build_count_matrix(documents: list[list[str]], terms: list[str]) -> np.ndarray:
    term_index = {term: i for i, term in enumerate(terms)}
    counts = np.zeros((len(documents), len(terms)))
    for row, tokens in enumerate(documents):
        np.add.at(
            counts[row],
            [term_index[token] for token in tokens if token in term_index],
            1,
        )
    return counts


def logistic(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def objective(counts, labels, weights, intercept, strength=1.0) -> float:
    """Return mean log loss plus an L2 penalty on weights scaled by per-term standard deviation."""
    margins = counts @ weights + intercept
    penalty = strength / 2 * np.sum((weights * counts.std(axis=0, ddof=1)) ** 2)
    return np.mean(np.logaddexp(0, margins) - labels * margins) + penalty


def fit_newton(counts, labels, strength=1.0) -> tuple[np.ndarray, float]:
    """Return the weights and intercept that minimize `objective`, using Newton's method."""
    design = np.column_stack([counts, np.ones(len(counts))])
    variance = counts.var(axis=0, ddof=1)
    # Constant features are collinear with the unregularized intercept, so any positive penalty
    # forces their weights to 0.
    penalty = np.append(np.where(variance > 0, strength * variance, 1), 0)
    coefficients = np.zeros(design.shape[1])
    for _ in range(50):
        probabilities = logistic(design @ coefficients)
        gradient = (
            design.T @ (probabilities - labels) / len(labels) + penalty * coefficients
        )
        if np.abs(gradient).max() < 1e-9:
            return coefficients[:-1], coefficients[-1]
        hessian = (
            (design.T * (probabilities * (1 - probabilities))) @ design / len(labels)
        )
        coefficients -= np.linalg.solve(hessian + np.diag(penalty), gradient)
    raise AssertionError("Newton's method did not converge")


def pairwise_auc(labels, margins) -> float | None:
    labels = np.asarray(labels)
    margins = np.asarray(margins)
    positive = margins[labels == 1, None]
    negative = margins[None, labels == 0]
    if not positive.size or not negative.size:
        return None
    return float(np.mean((positive > negative) + (positive == negative) / 2))
