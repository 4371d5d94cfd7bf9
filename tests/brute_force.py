"""Single-machine reference implementations used to verify the library's results."""

from __future__ import annotations

import re
import string
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd

from mailtide.functions.text import StopWords

N_BUCKETS = 4096


@cache
def murmur3(term: str) -> int:
    def mix(block: bytes) -> int:
        value = int.from_bytes(block, "little") * 0xCC9E2D51 % 2**32
        return (value << 15 | value >> 17) * 0x1B873593 % 2**32

    data, state = term.encode(), 0
    tail_start = len(data) // 4 * 4
    for offset in range(0, tail_start, 4):
        state ^= mix(data[offset : offset + 4])
        state = ((state << 13 | state >> 19) * 5 + 0xE6546B64) % 2**32
    state ^= mix(data[tail_start:]) ^ len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return state - 2**32 * (state >> 31)


def terms(text: str, stop_words: StopWords) -> list[str]:
    tokens = text.translate(dict.fromkeys(map(ord, string.punctuation))).lower().split()
    words = re.findall(
        r"\w{2,}", " ".join(t for t in tokens if t not in stop_words.token)
    )
    return [word for word in words if word not in stop_words.term]


def features(texts: list[str], stop_words: StopWords) -> np.ndarray:
    matrix = np.zeros((len(texts), N_BUCKETS))
    for row, text in zip(matrix, texts):
        for term in terms(text, stop_words):
            row[abs(murmur3(term)) % N_BUCKETS] += 1
    return matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)


def stop_words(folder: Path) -> StopWords:
    pdf = pd.read_parquet(folder / "stop_words.parquet")
    return StopWords(
        *(tuple(pdf.word[pdf.list_name == name]) for name in ("token", "term"))
    )


def load_mails(
    folder: Path, name: str = "train_mails", examples_only: bool = False
) -> pd.DataFrame:
    pdf = pd.read_parquet(folder / f"{name}.parquet").dropna()
    pdf["label"] = pdf.label_raw.replace({"spam": "1", "ham": "0"})
    return (pdf[pdf.label.isin(["0", "1"])] if examples_only else pdf).reset_index(
        drop=True
    )


def load_saved_centres(folder: Path) -> tuple[np.ndarray, np.ndarray]:
    pdf = pd.read_parquet(folder / "saved_models.parquet")
    row = (
        pdf[pdf.is_complete & (pdf.kind == "kmeans")].nlargest(1, "version_no").iloc[0]
    )
    return np.stack(row.weights), row.counts


def naive_bayes_predict(
    x_train: np.ndarray, y_train: pd.Series, x_test: np.ndarray
) -> np.ndarray:
    classes, counts = np.unique(y_train, return_counts=True)
    sums = np.array([x_train[y_train == label].sum(axis=0) + 1 for label in classes])
    scores = x_test @ np.log(sums / sums.sum(axis=1, keepdims=True)).T + np.log(counts)
    return classes[scores.argmax(axis=1)]


def assign(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    squared_distances = np.array(
        [((points - centre) ** 2).sum(axis=1) for centre in centres]
    )
    return squared_distances.argmin(axis=0), squared_distances.min(axis=0)


def kmeans_step(
    points: np.ndarray, centres: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    clusters, _ = assign(points, centres)
    centres, counts = centres.copy(), counts.copy()
    for point, cluster in zip(points, clusters):
        counts[cluster] += 1
        centres[cluster] += (point - centres[cluster]) / counts[cluster]
    return centres, counts


def svm_descent(
    points: np.ndarray,
    targets: np.ndarray,
    initial_weight: float = 0.0,
    rows_seen: int = 0,
) -> tuple[np.ndarray, float]:
    weights = np.full(points.shape[1], initial_weight)
    intercept = initial_weight
    for step, (point, target) in enumerate(zip(points, targets), rows_seen):
        lr = 10_000 / (1000 + step)
        is_inside_margin = target * (weights @ point + intercept) <= 1
        weights = weights * (1 - lr * 0.0001) + is_inside_margin * lr * target * point
        intercept += is_inside_margin * lr * target
    return weights, intercept


def forward(
    params: list[np.ndarray], points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run a forward pass and return the hidden activations and spam probabilities."""
    hidden = np.maximum(points @ params[0] + params[1], 0)
    return hidden, 1 / (1 + np.exp(-(hidden @ params[2] + params[3])))


def adam_descent(initial_params: tuple, mini_batches: list[tuple]) -> list[np.ndarray]:
    params = list(initial_params)
    first_moments = [0] * 4
    second_moments = [0] * 4
    for step, (points, is_spam) in enumerate(mini_batches, 1):
        hidden, probabilities = forward(params, points)
        errors = probabilities - np.asarray(is_spam)
        hidden_errors = errors[:, np.newaxis] * params[2] * (hidden > 0)
        grad_sums = [
            points.T @ hidden_errors + 0.0001 * params[0],
            hidden_errors.sum(axis=0),
        ]
        grad_sums += [hidden.T @ errors + 0.0001 * params[2], errors.sum()]
        lr = 0.001 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for i, grad_sum in enumerate(grad_sums):
            first_moments[i] = 0.9 * first_moments[i] + 0.1 * grad_sum / len(points)
            second_moments[i] = (
                0.999 * second_moments[i] + 0.001 * (grad_sum / len(points)) ** 2
            )
            params[i] = params[i] - lr * first_moments[i] / (
                np.sqrt(second_moments[i]) + 1e-8
            )
    return params
