"""Language identification with a byte-level convolutional network, using NumPy for training and inference.

The network embeds a fixed-length window of bytes, applies convolution filters of several widths, max-pools each
filter's activations, and classifies with a softmax. Each text is split into windows that cover its full length.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    greatest,
    lit,
    octet_length,
    pmod,
    substring,
    try_element_at,
    when,
    xxhash64,
)

from tidings.llm.common import map_blocks, text_or_empty, tune_for_text
from tidings.llm.descent import Adam, softmax

UNDETERMINED = "und"
WINDOW_BYTES = 128
_FILTER_WIDTHS = (2, 3, 4, 5)
_FILTERS_PER_WIDTH = 12
_EMBEDDING_SIZE = 8
_MAX_FILTER_WIDTH = max(_FILTER_WIDTHS)
# This byte never occurs in UTF-8.
_PADDING = b"\xff"
_BATCH_WINDOWS = 64
_MIN_SAMPLES_PER_LANGUAGE = 20
_PREDICTION_ARROW_TYPE = pa.struct({"lang": pa.string(), "score": pa.float64()})


class ByteNetwork:
    """Byte-level CNN classifier. All filters share one matrix, with narrower filters zero-padded to the maximum width."""

    def __init__(self, num_classes: int, rng: np.random.Generator):
        widths = np.repeat(_FILTER_WIDTHS, _FILTERS_PER_WIDTH)
        self._taps = (
            np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_SIZE)[:, None]
            < widths * _EMBEDDING_SIZE
        ).astype(np.float32)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.2, shape).astype(np.float32)

        self.embedding, self.filters = (
            init_weights(256, _EMBEDDING_SIZE),
            init_weights(*self._taps.shape) * self._taps,
        )
        self.filter_bias = init_weights(len(widths))
        self.output = init_weights(len(widths), num_classes)
        self.output_bias = init_weights(num_classes)
        self.parameters = [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        """Return the convolution outputs with shape ``(positions, windows, filters)``."""
        patches = self.embedding.take(
            sliding_window_view(windows.T, _MAX_FILTER_WIDTH, axis=0), axis=0
        )
        return (patches.reshape(-1, len(self.filters)) @ self.filters).reshape(
            *patches.shape[:2], -1
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.maximum(self._responses(windows).max(axis=0) + self.filter_bias, 0)
        return softmax(pooled @ self.output + self.output_bias)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the mean cross-entropy gradients in ``parameters`` order. Only max-pooled positions contribute."""
        activations = self._responses(windows)
        max_positions = activations.argmax(axis=0)
        pooled = np.maximum(
            np.take_along_axis(activations, max_positions[None], axis=0)[0]
            + self.filter_bias,
            0,
        )
        grad_logits = softmax(pooled @ self.output + self.output_bias)
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)

        grad_pooled = (grad_logits @ self.output.T) * (pooled > 0)
        patch_bytes = windows[
            np.arange(len(labels))[:, None, None],
            max_positions[:, :, None] + np.arange(_MAX_FILTER_WIDTH),
        ]
        patches = self.embedding[patch_bytes].reshape(*max_positions.shape, -1)
        grad_patches = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        grad_embedding = np.stack(
            [np.bincount(patch_bytes.ravel(), grad, 256) for grad in grad_patches.T],
            axis=1,
        )
        grad_filters = np.einsum("wfi,wf->if", patches, grad_pooled) * self._taps
        return [
            grad_embedding,
            grad_filters,
            grad_pooled.sum(axis=0),
            pooled.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]


def _to_window_matrix(windows: list[bytes]) -> np.ndarray:
    """Stack windows into a matrix, padding each row to ``WINDOW_BYTES`` plus the overlap the widest filter needs."""
    length = WINDOW_BYTES + _MAX_FILTER_WIDTH - 1
    return np.frombuffer(
        b"".join(window.ljust(length, _PADDING) for window in windows), np.uint8
    ).reshape(-1, length)


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: ByteNetwork

    def predict(self, text: Column | str = "text") -> Column:
        """Predict a ``(lang, score)`` struct, where the score is the length-weighted mean probability over windows.

        Returns ``("und", 0)`` if the text is null or has no letters, or if the model has no languages.
        Ties go to the language that sorts first. The prediction uses only the text column.
        """
        text = text_or_empty(text)
        valid_text = when(
            _has_letter(text) & lit(bool(self.languages)), text
        ).otherwise("")
        return map_blocks(
            valid_text.cast("binary"), self._predict_block, "lang string, score double"
        )

    def _predict_block(self, texts: list[bytes]) -> pa.Array:
        window_offsets = [
            (row, start)
            for row, text in enumerate(texts)
            for start in range(0, len(text), WINDOW_BYTES)
        ]
        totals = np.zeros((len(texts), len(self.network.output_bias)))
        for batch_start in range(0, len(window_offsets), _BATCH_WINDOWS):
            batch = window_offsets[batch_start : batch_start + _BATCH_WINDOWS]
            windows = [
                texts[row][start : start + WINDOW_BYTES + _MAX_FILTER_WIDTH - 1]
                for row, start in batch
            ]
            weights = np.minimum([len(window) for window in windows], WINDOW_BYTES)[
                :, None
            ]
            np.add.at(
                totals,
                [row for row, _ in batch],
                weights * self.network.probabilities(_to_window_matrix(windows)),
            )
        predictions = [
            (
                (self.languages[total.argmax()], total.max() / total.sum())
                if text
                else (UNDETERMINED, 0.0)
            )
            for text, total in zip(texts, totals)
        ]
        return pa.array(predictions, _PREDICTION_ARROW_TYPE)


def train_language_model(
    docs: DataFrame, sample_size: int = 20_000, steps: int = 600, seed: int = 0
) -> LanguageModel:
    """Train the network on up to ``sample_size`` rows of ``(text, lang)``, using one window per row.

    The sample is stratified evenly by language, and a ``sample_size`` below 20 rows per language raises ValueError.
    Sampling uses a hash of the text, so it is independent of partitioning and ids. Rows with a null language or no
    letters are ignored, and duplicate rows count once.
    """
    samples = _sample_training_windows(docs, sample_size, seed)
    languages = tuple(sorted(samples))
    rng = np.random.default_rng(seed)
    network = ByteNetwork(max(len(languages), 1), rng)
    optimizer = Adam(network.parameters, rate=0.02, steps=steps)
    for _ in range(steps if len(languages) > 1 else 0):
        labels = rng.integers(len(languages), size=_BATCH_WINDOWS)
        windows = [samples[languages[label]] for label in labels]
        # Randomly truncate windows to mimic short texts and the final window of longer ones.
        lengths = rng.integers(8, 2 * WINDOW_BYTES, size=len(labels)).clip(
            max=WINDOW_BYTES + _MAX_FILTER_WIDTH - 1
        )
        windows = [
            candidates[rng.integers(len(candidates))][:length]
            for candidates, length in zip(windows, lengths)
        ]
        optimizer.step(network.gradients(_to_window_matrix(windows), labels))
    return LanguageModel(languages, network)


def _sample_training_windows(
    docs: DataFrame, sample_size: int, seed: int
) -> dict[str, list[bytes]]:
    tune_for_text(docs.sparkSession)
    labelled = docs.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).filter("lang IS NOT NULL")
    max_languages = sample_size // _MIN_SAMPLES_PER_LANGUAGE
    counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(counts) > max_languages:
        raise ValueError(
            f"a sample of {sample_size} rows is too small for over {max_languages} languages"
        )
    if not counts:
        return {}
    quota = math.ceil(sample_size / len(counts))
    fractions = create_map(
        *(lit(item) for lang, count in counts for item in (lang, quota / count))
    )
    text_hash = xxhash64("text", lit(seed))
    # Scale by the sampling fraction so that about ``quota`` rows per language have a rank below 1.
    rank = pmod(text_hash, lit(1 << 40)) / (1 << 40) / try_element_at(fractions, "lang")
    num_offsets = greatest(octet_length("text") - WINDOW_BYTES + 1, lit(1))
    window = substring(
        col("text").cast("binary"),
        pmod(F.hash(text_hash), num_offsets) + 1,
        WINDOW_BYTES + _MAX_FILTER_WIDTH - 1,
    )
    sampled_docs = labelled.filter((rank < 1) & _has_letter(col("text")))
    sampled_windows = sampled_docs.select(
        rank.alias("rank"), "lang", window.alias("bytes")
    )

    samples: dict[str, list[bytes]] = {}
    for _, lang, window_bytes in (
        sampled_windows.distinct()
        .orderBy("rank", "lang", "bytes")
        .limit(sample_size)
        .collect()
    ):
        samples.setdefault(lang, []).append(bytes(window_bytes))
    return samples
