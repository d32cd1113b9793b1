"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) for extracting labelled spans from lines of text.

A segmentation's score is the sum of its span feature weights and the transition scores between adjacent labels. Tokens
outside any span are segments of length one with score zero. Boundaries and labels are predicted jointly.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from feedmart.llm.batches import lengths_to_offsets
from feedmart.llm.span_features import (
    MAX_SEGMENT_LENGTH,
    ScoreUpperBound,
    Tokens,
    compute_inside_upper_bounds,
)

OUTSIDE_LABEL = -1
_LINES_PER_STEP = 32
_MIN_FEATURE_COUNT = 20
_NEGLIGIBLE = 1e-4
# Upper bounds and scores sum the weights in different orders, so pad the bounds to cover floating-point error.
_ROUNDING_TOLERANCE = 1e-2


class Span(NamedTuple):
    """A text span of type `kind` at code point offsets [`start`, `end`)."""

    kind: str
    start: int
    end: int


class Segment(NamedTuple):
    """A scored run of tokens from offset `start` up to the token at offset `stop`, with label index `label`."""

    start: int
    stop: int
    label: int
    score: float


class _Path(NamedTuple):
    total: float
    last: Segment | None
    earlier: "_Path | None"


Example = tuple[str, Sequence[Span]]


@dataclass(frozen=True)
class SpanModel:
    """Semi-Markov CRF. `weights` has a row per feature ID in `known`, a final row of zeros, and a column per kind.

    `transitions[a, b]` is the score of moving from label `a` to label `b`; the last label is `OUTSIDE_LABEL`.
    """

    kinds: tuple[str, ...]
    known: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def find(self, text: str, window_size: int = 2**15) -> list[Span]:
        """Return the spans in the highest-scoring segmentation of each line of `text`.

        Candidates are scored `window_size` tokens at a time, which limits memory use without affecting the result.
        """
        segments = (
            segment
            for tokens in Tokens.in_windows(text, window_size)
            for segment in sorted(self._contenders(tokens))
        )
        return [
            Span(self.kinds[label], start, start + len(text[start:stop].rstrip()))
            for start, stop, label, _ in viterbi_decode(segments, self.transitions)
        ]

    @classmethod
    def fit(
        cls, examples: Sequence[Example], epochs: int = 2, learning_rate: float = 0.3
    ) -> "SpanModel":
        """Train on single-line examples, maximizing the likelihood of their spans with AdaGrad.

        Lines are concatenated, so a line's last word is context for the next; insert an empty line to separate them.
        Raises ValueError if an annotated span is not a candidate, since the model could never predict it.
        """
        kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
        if not kinds or any("\n" in line for line, _ in examples):
            raise ValueError("examples must be single lines, and some must have spans")
        line_ids, starts, lengths, features, gold_labels = _build_training_candidates(
            examples, kinds
        )
        feature_counts = map(np.unique_counts, features)
        frequent_features = np.concatenate(
            [
                feature_ids[counts >= _MIN_FEATURE_COUNT]
                for feature_ids, counts in feature_counts
            ]
        )
        feature_vocab = np.union1d(
            frequent_features, features[:, gold_labels != OUTSIDE_LABEL]
        )
        model = cls(
            kinds,
            feature_vocab,
            np.zeros((len(feature_vocab) + 1, len(kinds)), np.float32),
            np.zeros((len(kinds) + 1,) * 2),
        )

        for template_features in features:
            template_features[:] = model._rows_of(template_features) % len(
                model.weights
            )
        line_order = np.argsort(line_ids, kind="stable")
        batches = np.split(
            line_order,
            np.searchsorted(
                line_ids[line_order], range(0, len(examples), _LINES_PER_STEP)
            ),
        )
        grad_sq_sums = np.full_like(model.weights, 1.0), np.full_like(
            model.transitions, 100.0
        )
        for batch in [batch for batch in batches if len(batch)] * epochs:
            positions = (
                line_ids[batch] % _LINES_PER_STEP,
                starts[batch],
                lengths[batch],
            )
            grads = model._slopes(positions, features[:, batch], gold_labels[batch])
            for params, grad_sq_sum, grad in zip(
                (model.weights, model.transitions), grad_sq_sums, grads
            ):
                nonzero = np.flatnonzero(grad)
                grad_sq_sum.flat[nonzero] += grad.flat[nonzero] ** 2
                params.flat[nonzero] -= (
                    learning_rate
                    * grad.flat[nonzero]
                    / np.sqrt(grad_sq_sum.flat[nonzero])
                )
        return cls(kinds, feature_vocab, model.weights, model.transitions)

    @cached_property
    def _floor(self) -> np.ndarray:
        """Pruning threshold per kind. At or below it, a span never beats `OUTSIDE_LABEL`, whatever its neighbours."""
        max_incoming_gain = (
            self.transitions - self.transitions[:, OUTSIDE_LABEL, None]
        ).max(axis=0)
        max_outgoing_gain = (self.transitions - self.transitions[OUTSIDE_LABEL]).max(
            axis=1
        )
        return -(max_incoming_gain + max_outgoing_gain)[:OUTSIDE_LABEL]

    @cached_property
    def _most_inside(self) -> np.ndarray:
        return (
            compute_inside_upper_bounds(self.known, self.weights[:-1])
            - self._floor
            + _ROUNDING_TOLERANCE
        ).astype(np.float32)

    def _contenders(self, tokens: Tokens) -> Iterator[Segment]:
        """Yield labelled candidates scoring above `_floor`, pruning by upper bound before full feature extraction."""
        start_scores, end_scores = (
            self._scores(self._rows_of(features)) for features in tokens.edges()
        )
        for starts, length, features in tokens.insides(
            ScoreUpperBound(start_scores, end_scores, self._most_inside)
        ):
            scores = self._scores(self._rows_of(features))
            scores += start_scores.take(starts, axis=0) + end_scores.take(
                starts + length - 1, axis=0
            )
            candidate_idx, label_idx = np.divmod(
                np.flatnonzero(scores > self._floor), len(self.kinds)
            )
            columns = (
                tokens.starts[starts[candidate_idx]],
                tokens.starts[starts[candidate_idx] + length],
                label_idx,
                scores[candidate_idx, label_idx],
            )
            yield from map(Segment, *(column.tolist() for column in columns))

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.known)

    def _rows_of(self, features: np.ndarray) -> np.ndarray:
        """Map features to row indices in `weights`. Unknown features map to -1, the last row."""
        return self._index.get_indexer(features.ravel()).reshape(features.shape)

    def _scores(self, weight_rows: np.ndarray) -> np.ndarray:
        scores = self.weights.take(weight_rows[0], axis=0)
        for template_rows in weight_rows[1:]:
            scores += self.weights.take(template_rows, axis=0)
        return scores

    def _slopes(
        self,
        positions: tuple[np.ndarray, ...],
        weight_rows: np.ndarray,
        gold_labels: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Compute the gradient of the negative log-likelihood: expected counts minus observed counts."""
        grad_scores, grad_transitions = compute_marginals(
            *positions, self._scores(weight_rows), self.transitions
        )
        line_ids, starts, lengths = (
            values[gold_labels != OUTSIDE_LABEL].tolist() for values in positions
        )
        span_labels = gold_labels[gold_labels != OUTSIDE_LABEL].tolist()
        grad_scores[gold_labels != OUTSIDE_LABEL, span_labels] -= 1
        label_by_start = dict(zip(zip(line_ids, starts), span_labels))
        label_by_end = dict(
            zip(zip(line_ids, np.add(starts, lengths).tolist()), span_labels)
        )
        for boundary in label_by_start.keys() | label_by_end.keys():
            grad_transitions[
                label_by_end.get(boundary, OUTSIDE_LABEL),
                label_by_start.get(boundary, OUTSIDE_LABEL),
            ] -= 1
        grad_transitions[OUTSIDE_LABEL, OUTSIDE_LABEL] = 0

        candidate_idx, label_idx = np.nonzero(np.abs(grad_scores) > _NEGLIGIBLE)
        flat_indices = weight_rows[:, candidate_idx] * len(self.kinds) + label_idx
        grad_values = np.tile(grad_scores[candidate_idx, label_idx], len(weight_rows))
        grad_weights = np.bincount(
            flat_indices.ravel(), grad_values, self.weights.size
        ).reshape(self.weights.shape)
        grad_weights[-1] = 0
        return grad_weights, grad_transitions


def viterbi_decode(
    segments: Iterable[Segment], transitions: np.ndarray
) -> list[Segment]:
    """Return the non-overlapping segments maximizing segment plus transition scores. Input must be sorted by start."""
    transition_scores, outside_path = transitions.tolist(), _Path(0.0, None, None)
    paths_by_end: dict[int, list[_Path]] = {}

    def find_best_predecessor(
        label: int, adjacent_paths: Iterable[_Path]
    ) -> tuple[float, _Path]:
        """Return the best score and path for a transition to `label`, from the outside path or an adjacent one."""
        best_score = outside_path.total + transition_scores[OUTSIDE_LABEL][label]
        best_path = outside_path
        for path in adjacent_paths:
            if (
                score := path.total + transition_scores[path.last.label][label]
            ) > best_score:
                best_score, best_path = score, path
        return best_score, best_path

    def advance_outside_path(position: float) -> _Path:
        best_score, best_path = find_best_predecessor(
            OUTSIDE_LABEL,
            [
                path
                for stop in sorted(paths_by_end)
                if stop < position
                for path in paths_by_end.pop(stop)
            ],
        )
        return _Path(best_score, best_path.last, best_path.earlier)

    for start, segments_at_start in groupby(segments, attrgetter("start")):
        outside_path = advance_outside_path(start)
        for segment in segments_at_start:
            best_score, best_path = find_best_predecessor(
                segment.label, paths_by_end.get(start, ())
            )
            paths_by_end.setdefault(segment.stop, []).append(
                _Path(best_score + segment.score, segment, best_path)
            )
    path, best_segments = advance_outside_path(math.inf), []
    while path.last:
        best_segments.append(path.last)
        path = path.earlier
    return best_segments[::-1]


def compute_marginals(
    line_ids: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    scores: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward to get each candidate's marginal probability per label and expected transition counts."""
    num_steps = (starts + lengths).max() + 1
    num_lines = line_ids.max() + 1
    num_labels = len(transitions)
    potentials = np.zeros((num_steps, MAX_SEGMENT_LENGTH, num_lines, num_labels))
    transition_potentials = np.exp(transitions)
    potentials[:, 0, :, OUTSIDE_LABEL] = 1
    potentials[starts, lengths - 1, line_ids, :OUTSIDE_LABEL] = span_potentials = (
        np.exp(scores, dtype=np.float64)
    )

    alpha, beta = np.zeros((2, num_steps + MAX_SEGMENT_LENGTH, num_lines, num_labels))
    beta_start = np.zeros((num_steps, num_lines, num_labels))
    alpha[0, :, OUTSIDE_LABEL] = beta[num_steps, :, OUTSIDE_LABEL] = 1
    for step in range(num_steps):
        alpha[step + 1 : step + 1 + MAX_SEGMENT_LENGTH] += (
            alpha[step] @ transition_potentials
        ) * potentials[step]
    for step in reversed(range(num_steps)):
        beta_start[step] = (
            potentials[step] * beta[step + 1 : step + 1 + MAX_SEGMENT_LENGTH]
        ).sum(axis=0)
        beta[step] = beta_start[step] @ transition_potentials.T
    alpha = alpha[:num_steps] / alpha[num_steps, :, OUTSIDE_LABEL, None]
    span_marginals = (
        (alpha @ transition_potentials)[starts, line_ids, :OUTSIDE_LABEL]
        * span_potentials
        * beta[starts + lengths, line_ids, :OUTSIDE_LABEL]
    )
    return span_marginals, transition_potentials * np.tensordot(
        alpha, beta_start, axes=([0, 1], [0, 1])
    )


def _build_training_candidates(
    examples: Sequence[Example], kinds: Sequence[str]
) -> tuple[np.ndarray, ...]:
    """Return each candidate's line index, start token within the line, length, features and gold label."""
    tokens = Tokens.of("\n".join(line for line, _ in examples))
    candidate_groups = list(tokens.candidates())
    starts = np.concatenate([group.starts for group in candidate_groups])
    lengths = np.concatenate(
        [np.full(len(group.starts), group.length) for group in candidate_groups]
    )
    line_ids = np.searchsorted(tokens.line_breaks, starts) - 1

    offsets = lengths_to_offsets(len(text) + 1 for text, _ in examples).tolist()
    gold_spans = [
        (span, offset)
        for (_, spans), offset in zip(examples, offsets)
        for span in spans
    ]
    gold_keys = pa.array(
        [(span.start + offset) << 32 | span.end + offset for span, offset in gold_spans]
    )
    gold_indices = pc.index_in(
        tokens.starts[starts].astype(np.int64) << 32
        | tokens.ends[starts + lengths - 1],
        gold_keys,
    )
    if unmatched_keys := set(gold_keys.to_pylist()) - set(
        gold_keys.take(gold_indices.drop_null()).to_pylist()
    ):
        span, offset = gold_spans[gold_keys.index(min(unmatched_keys)).as_py()]
        raise ValueError(
            f"{span} of example {offsets.index(offset)} is not 1 to {MAX_SEGMENT_LENGTH} whole tokens"
        )
    gold_labels = np.array(
        [*(kinds.index(span.kind) for span, _ in gold_spans), OUTSIDE_LABEL]
    )[gold_indices.fill_null(-1).to_numpy()]
    features = np.concatenate([group.features for group in candidate_groups], axis=1)
    return (
        line_ids,
        starts - tokens.line_breaks[line_ids] - 1,
        lengths,
        features,
        gold_labels,
    )
