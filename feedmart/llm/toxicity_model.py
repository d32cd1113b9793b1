"""A toxicity classifier that scores overlapping word windows and is trained on document-level labels.

Each word is represented as the sum of its word embedding and its character n-gram embeddings, so unseen inflections
of a known stem are still recognised. A text's score is the maximum over its windows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedmart.llm import recurrent
from feedmart.llm.batches import (
    SLICE_BYTES,
    expand_runs,
    lengths_to_offsets,
    is_run_start,
)
from feedmart.llm.words import (
    hash_words,
    dictionary_encode_words,
    split_on_punctuation,
    iter_window_chunks,
)

_NEUTRAL_ID = 0
_SHORTEST_GRAM, _LONGEST_GRAM = 3, 7
_WINDOW_BATCH_SIZE = 1024


class TrainingSettings(NamedTuple):
    """Network architecture and training hyperparameters.

    A word or n-gram gets an embedding if it is over `least_lift` times as frequent in toxic texts, by a margin of at
    least `least_evidence` standard deviations. Words that occur in at least `common_share` of all texts also get one,
    to provide context. All other features are neutral.
    """

    window: int = 128
    stride: int = 96
    dimensions: int = 16
    hidden: int = 16
    least_lift: float = 2.0
    least_evidence: float = 3.5
    common_share: float = 0.1
    passes: int = 3
    steps: int = 60
    batch: int = 64
    toxic_share: float = 0.25
    rate: float = 0.01
    decay: float = 0.05
    dropout: float = 0.2
    seed: int = 0


class _Numbered(NamedTuple):
    """Dictionary-encoded texts. `numbers` indexes into `vocabulary`; text `i` is `numbers[first[i]:first[i + 1]]`."""

    numbers: np.ndarray
    vocabulary: pa.Array
    first: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "_Numbered":
        words = split_on_punctuation(texts)
        return cls(*dictionary_encode_words(words.values), words.first)

    def texts_per_word(self, text_mask: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(self.vocabulary), np.int32)
        for text_idx in np.flatnonzero(text_mask):
            # NumPy increments a repeated index only once, so each word is counted once per text.
            counts[self.numbers[self.first[text_idx] : self.first[text_idx + 1]]] += 1
        return counts


class _EncodedTexts(NamedTuple):
    """Texts encoded as windows of word ids. Word `w` has `features[feature_starts[w]:feature_starts[w + 1]]`."""

    windows: np.ndarray
    first_window: np.ndarray
    feature_starts: np.ndarray
    features: np.ndarray

    def features_of(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        word_idx, positions = expand_runs(
            self.feature_starts[word_ids],
            self.feature_starts[word_ids + 1] - self.feature_starts[word_ids],
        )
        return word_idx, self.features[positions]

    def sum_by_word(self, feature_values: np.ndarray) -> np.ndarray:
        sums = np.add.reduceat(feature_values[self.features], self.feature_starts[1:-1])
        return np.concatenate([np.zeros((1, *sums.shape[1:]), sums.dtype), sums])

    def worst_windows(self, scores: np.ndarray) -> np.ndarray:
        text_idx = np.repeat(
            np.arange(len(self.first_window) - 1), np.diff(self.first_window)
        )
        return np.lexsort((scores, text_idx))[self.first_window[1:] - 1]


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. `known` holds word and n-gram codes; `weights` holds their `embedding` and the network."""

    known: np.ndarray
    weights: recurrent.Weights
    training: TrainingSettings

    def score(
        self, texts: Sequence[bytes], piece_bytes: int = SLICE_BYTES
    ) -> np.ndarray:
        """Return the probability that each text is toxic. A text without words is scored as one neutral window.

        Long texts are processed in chunks of `piece_bytes` to limit memory use. Chunking does not change the windows.
        """
        chunk_iters = [
            iter_window_chunks(
                text, self.training.window, self.training.stride, piece_bytes
            )
            for text in texts
        ]
        max_logits = self._worst_logits([next(chunks) for chunks in chunk_iters])
        for text_idx, remaining_chunks in enumerate(chunk_iters):
            for chunk in remaining_chunks:
                max_logits[text_idx] = max(
                    max_logits[text_idx], *self._worst_logits([chunk])
                )
        return recurrent.sigmoid(max_logits.astype(np.float64))

    def _worst_logits(self, texts: Sequence[bytes]) -> np.ndarray:
        encoded = _read(_Numbered.of(texts), self.known, self.training)
        return np.maximum.reduceat(
            self._window_logits(encoded), encoded.first_window[:-1]
        )

    def _window_logits(self, encoded: _EncodedTexts) -> np.ndarray:
        inputs = recurrent.compute_gate_inputs(
            self.weights, encoded.sum_by_word(self.weights["embedding"])
        )
        batches = np.split(
            encoded.windows,
            range(_WINDOW_BATCH_SIZE, len(encoded.windows), _WINDOW_BATCH_SIZE),
        )
        return np.concatenate(
            [
                recurrent.compute_logits(
                    self.weights, inputs, batch.T.astype(np.intp, "C")
                )
                for batch in batches
            ]
        )

    @classmethod
    def fit(
        cls,
        texts: Sequence[bytes],
        is_toxic: Sequence[bool],
        training: TrainingSettings = TrainingSettings(),
    ) -> "ToxicityModel":
        """Train on document-level labels. An empty text is always added as a clean example, so empty input is valid.

        Labels do not identify which window is toxic, so each pass trains on the top-scoring window of every toxic text
        against the hard negatives collected so far (the top-scoring windows of clean texts). The first pass ranks
        windows by their features' z-scores.
        """
        words = _Numbered.of([*texts, b""])
        is_toxic = np.array([*is_toxic, False])
        known_codes, z_scores = _select_features(words, is_toxic, training)
        encoded = _read(words, known_codes, training)
        rng = np.random.default_rng(training.seed)
        embedding = rng.normal(0, 0.02, (len(known_codes), training.dimensions))
        embedding[:, 0] += z_scores / z_scores.max(initial=1.0)
        weights = recurrent.init_weights(training.dimensions, training.hidden, rng)
        model = cls(
            known_codes, weights | {"embedding": embedding.astype(np.float32)}, training
        )

        optimiser = recurrent.Adam(model.weights, training.decay)
        hard_negatives = np.empty(0, np.int64)
        toxic_count = (
            round(training.batch * training.toxic_share) if is_toxic.any() else 0
        )
        labels = (np.arange(training.batch) < toxic_count).astype(np.float32)
        learning_rates = np.linspace(
            training.rate, training.rate / 10, training.passes * training.steps
        )
        for pass_idx, pass_rates in enumerate(
            learning_rates.reshape(training.passes, -1)
        ):
            scores = (
                model._window_logits(encoded)
                if pass_idx
                else encoded.sum_by_word(z_scores)[encoded.windows].sum(1)
            )
            top_windows = encoded.worst_windows(scores)
            hard_negatives = np.append(hard_negatives, top_windows[~is_toxic])
            for learning_rate in pass_rates:
                sampled_windows = [
                    rng.choice(top_windows[is_toxic], toxic_count),
                    rng.choice(hard_negatives, training.batch - toxic_count),
                ]
                optimiser.step(
                    model._gradients(
                        encoded, np.concatenate(sampled_windows), labels, rng
                    ),
                    learning_rate,
                )
        return model

    def _gradients(
        self,
        encoded: _EncodedTexts,
        window_idx: np.ndarray,
        labels: np.ndarray,
        rng: np.random.Generator,
    ) -> recurrent.Weights:
        word_ids, windows = np.unique(
            encoded.windows[window_idx].T, return_inverse=True
        )
        word_idx, feature_ids = encoded.features_of(word_ids)
        keep_mask = rng.random(len(feature_ids)) >= self.training.dropout
        word_idx = word_idx[keep_mask]
        feature_ids = feature_ids[keep_mask]
        scale = 1 / (1 - self.training.dropout)
        vectors = np.zeros((len(word_ids), self.training.dimensions), np.float32)
        np.add.at(vectors, word_idx, scale * self.weights["embedding"][feature_ids])
        grads, vector_grads = recurrent.compute_gradients(
            self.weights, vectors, windows.reshape(-1, len(window_idx)), labels
        )
        grads["embedding"] = np.zeros_like(self.weights["embedding"])
        np.add.at(grads["embedding"], feature_ids, scale * vector_grads[word_idx])
        return grads


def _extract_features(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word ids, feature codes): first word hashes, then the packed byte n-grams of each space-padded word."""
    yield np.arange(len(words)), hash_words(words)
    padded = b"  ".join([b"", *words.to_numpy(zero_copy_only=False), b""])[1:-1]
    word_ids = np.repeat(
        np.arange(len(words), dtype=np.int32), pc.binary_length(words).to_numpy() + 2
    )
    byte_values = np.frombuffer(padded, np.uint8)
    ngrams = byte_values.astype(np.uint64)
    for size in range(2, _LONGEST_GRAM + 1):
        ngrams = ngrams[:-1] << np.uint64(8) | byte_values[size - 1 :]
        if size >= _SHORTEST_GRAM:
            in_one_word = word_ids[: len(ngrams)] == word_ids[size - 1 :]
            yield word_ids[size - 1 :][in_one_word], ngrams[in_one_word]


def _select_features(
    words: _Numbered, is_toxic: np.ndarray, training: TrainingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature codes to embed and their z-scores (square root of the lift's likelihood ratio statistic)."""
    toxic_doc_freq = words.texts_per_word(is_toxic)
    clean_doc_freq = words.texts_per_word(~is_toxic)
    scaled_toxic_total = training.least_lift * (toxic_doc_freq.sum() + 1)
    expected_share = scaled_toxic_total / (
        scaled_toxic_total + clean_doc_freq.sum() + 1
    )

    selected_codes, selected_z_scores = [], []
    for feature_type, (word_ids, codes) in enumerate(
        _extract_features(words.vocabulary)
    ):
        word_ids, codes = word_ids[np.argsort(codes)], np.sort(codes)
        starts = np.flatnonzero(is_run_start(codes))
        toxic_counts, clean_counts = (
            np.add.reduceat(counts[word_ids], starts)
            for counts in (toxic_doc_freq, clean_doc_freq)
        )
        toxic_share = np.clip(
            toxic_counts / (toxic_counts + clean_counts), expected_share, 1 - 1e-12
        )
        log_ratio = toxic_counts * np.log(
            toxic_share / expected_share
        ) + clean_counts * np.log((1 - toxic_share) / (1 - expected_share))
        z_scores = np.sqrt(2 * np.maximum(log_ratio, 0))
        is_significant = z_scores >= training.least_evidence
        is_selected = is_significant | (feature_type == 0) & (
            toxic_counts + clean_counts >= training.common_share * len(is_toxic)
        )
        selected_codes.append(codes[starts[is_selected]])
        selected_z_scores.append((z_scores * is_significant)[is_selected])
    return np.concatenate(selected_codes), np.concatenate(selected_z_scores)


def _read(
    words: _Numbered, known_codes: np.ndarray, training: TrainingSettings
) -> _EncodedTexts:
    (token_ids, vocabulary, _), matches = words, []
    for word_ids, codes in _extract_features(vocabulary):
        feature_ids = pc.index_in(codes, pa.array(known_codes)).fill_null(-1).to_numpy()
        matches.append(
            np.stack([word_ids[feature_ids >= 0], feature_ids[feature_ids >= 0]])
        )
    word_ids, feature_ids = np.concatenate(matches, axis=1)
    counts = np.bincount(word_ids, minlength=len(vocabulary))
    id_mapping = np.where(counts > 0, np.cumsum(counts > 0), _NEUTRAL_ID).astype(
        np.int32
    )
    tokens = np.append(id_mapping[token_ids], np.int32(_NEUTRAL_ID))

    windows_per_text = 1 + -(
        -np.maximum(np.diff(words.first) - training.window, 0) // training.stride
    )
    text_idx, window_idx = expand_runs(
        np.zeros_like(windows_per_text), windows_per_text
    )
    positions = (words.first[text_idx] + window_idx * training.stride)[
        :, None
    ] + np.arange(training.window)
    positions[positions >= words.first[text_idx + 1, None]] = -1
    feature_starts = np.append(0, lengths_to_offsets(counts[counts > 0]))
    return _EncodedTexts(
        tokens[positions],
        lengths_to_offsets(windows_per_text),
        feature_starts,
        feature_ids[np.argsort(word_ids, kind="stable")],
    )
