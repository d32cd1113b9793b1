"""N-gram trie for one block of texts, and the weighted backoff automaton built from it using corpus-wide counts."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from feedmart.llm.batches import expand_runs, stable_argsort, is_run_start
from feedmart.llm.words import (
    combine_hashes,
    hash_words,
    dictionary_encode_words,
    split_on_spaces,
)

ROOT, END = 0, 1
# Only unigrams have odd keys, which lets the shards that aggregate counts compute the vocabulary size.
_UNIGRAM_FLAG = np.uint64(1)
_LANE_TOKENS = 128
_SPACE = re.compile(rb"\s")


class WittenBellSmoothing(NamedTuple):
    """Witten-Bell interpolation, with the number of distinct tokens after a context estimated by Heaps' law.

    A context seen `c` times assigns `c / (c + scale * c ** growth)` of the probability mass to its observed
    continuations and the rest to the next shorter context. Unlike exact distinct counts, the estimate needs only sums,
    so one count exchange is enough.
    """

    scale: float = 8.0
    growth: float = 0.8

    def handed_down(self, context_counts: np.ndarray) -> np.ndarray:
        estimated_distinct = self.scale * np.maximum(context_counts, 1) ** self.growth
        return estimated_distinct / (context_counts + estimated_distinct)


class TextChunk(NamedTuple):
    """A chunk of text. The first `lead` words overlap the previous chunk, and `closes` marks the final chunk."""

    lead: int
    closes: bool
    text: bytes


def chunk_text(text: bytes, chunk_bytes: int, order: int) -> Iterator[TextChunk]:
    """Yield chunks of up to roughly `chunk_bytes` bytes, overlapping just enough to keep every n-gram intact."""
    start, overlap = 0, []
    while space := _SPACE.search(text, start + chunk_bytes):
        chunk = b" ".join([*overlap, text[start : space.start()]])
        yield TextChunk(len(overlap), False, chunk)
        start = space.start()
        overlap = chunk.rsplit(maxsplit=order)[1 - order :] if order > 1 else []
    yield TextChunk(len(overlap), True, b" ".join([*overlap, text[start:]]))


class Trie(NamedTuple):
    """Array-backed trie of distinct n-grams. Nodes are numbered by level: the root, unigrams, bigrams, and so on.

    `tokens` holds the concatenated texts as unigram node ids. Each text is followed by `END`, which is also the initial
    context of the next text, and text `i` is `tokens[bounds[i]:bounds[i + 1]]`. A node extends its `parent` by the
    token `label`, `suffix` links to the same n-gram without its first token, and `key` is its corpus-wide hash.
    N-grams of length `n` have node ids in `range(levels[n], levels[n + 1])`. The `own` mask is false for context-only
    tokens: a chunk's leading overlap and the `END` after a non-final chunk.
    """

    tokens: np.ndarray
    own: np.ndarray
    bounds: np.ndarray
    levels: list[int]
    parent: np.ndarray
    label: np.ndarray
    suffix: np.ndarray
    key: np.ndarray
    training_count: np.ndarray


def build_trie(
    texts: Sequence[bytes],
    is_training: np.ndarray,
    overlap: np.ndarray,
    is_final: np.ndarray,
    order: int,
) -> Trie:
    """Build a trie of the chunks' n-grams up to length `order`, counting occurrences in `is_training` chunks only."""
    words = split_on_spaces(texts)
    word_ids, vocabulary = dictionary_encode_words(words.values)
    tokens = np.insert(word_ids + END + 1, words.first, END)
    offsets = words.first + np.arange(len(words.first)) + 1
    is_target = np.ones(len(tokens), bool)
    is_target[expand_runs(offsets[:-1], overlap)[1]], is_target[offsets[1:] - 1] = (
        False,
        is_final,
    )
    is_counted = is_target & np.concatenate(
        [[False], np.repeat(is_training, np.diff(offsets))]
    )

    num_labels = len(vocabulary) + END + 1
    keys = (
        np.concatenate([np.zeros(END + 1, np.uint64), hash_words(vocabulary)])
        | _UNIGRAM_FLAG
    )
    levels = [ROOT, END, num_labels]
    counts = [np.bincount(tokens[is_counted], minlength=num_labels)]
    links = [
        np.stack(
            [
                np.full(num_labels, ROOT),
                np.arange(num_labels),
                np.full(num_labels, ROOT),
            ],
            dtype=np.int32,
        )
    ]
    node_ending_at = tokens
    can_extend = np.ones(len(tokens), bool)
    for _ in range(1, order):
        positions = np.flatnonzero(can_extend[:-1]) + 1
        codes = (
            node_ending_at[positions - 1].astype(np.int64) * num_labels
            + tokens[positions]
        )
        sort_indices = stable_argsort(codes)
        positions = positions[sort_indices]
        is_new = is_run_start(codes[sort_indices])
        first_positions = positions[is_new]
        local_ids = np.cumsum(is_new, dtype=np.int32) - 1
        links.append(
            np.stack(
                [
                    node_ending_at[first_positions - 1],
                    tokens[first_positions],
                    node_ending_at[first_positions],
                ]
            )
        )
        counts.append(
            np.bincount(
                local_ids[is_counted[positions]], minlength=len(first_positions)
            )
        )
        keys = np.concatenate(
            [
                keys,
                combine_hashes(keys[links[-1][0]], keys[links[-1][1]]) & ~_UNIGRAM_FLAG,
            ]
        )
        node_ending_at = np.full(len(tokens), ROOT, np.int32)
        node_ending_at[positions] = local_ids + levels[-1]
        can_extend = (node_ending_at != ROOT) & (tokens != END)
        levels.append(len(keys))
    return Trie(
        tokens,
        is_target,
        offsets,
        levels,
        *np.concatenate(links, axis=1),
        keys,
        np.concatenate(counts),
    )


class BackoffAutomaton:
    """The subset of the corpus language model that is reachable from a trie's texts.

    States are contexts. Each token observed after a context in training has an arc weighted by its smoothed log10
    probability. Any other token follows the failure arc to the next shorter context and is retried there. The root has
    an arc for every token, with probability `(count + 0.5) / (total_tokens + 0.5 * (vocab_size + 1))`.
    """

    def __init__(
        self,
        trie: Trie,
        count: np.ndarray,
        total_tokens: int,
        vocab_size: int,
        smoothing: WittenBellSmoothing,
    ):
        self._width = trie.levels[2]
        self._memory = len(trie.levels) - 3
        backoff_weights = smoothing.handed_down(count[: trie.levels[-2]])
        probability = (count + 0.5) / (total_tokens + 0.5 * (vocab_size + 1))
        for level in map(slice, trie.levels[2:], trie.levels[3:]):
            context = trie.parent[level]
            relative_freq = count[level] / np.maximum(count[context], 1)
            backoff = backoff_weights[context]
            probability[level] = (1 - backoff) * relative_freq + backoff * probability[
                trie.suffix[level]
            ]
        self.root_weight = np.log10(probability[: self._width])
        self._failure_target = trie.suffix
        self._failure_weight = np.log10(backoff_weights)

        arcs = np.flatnonzero((count > 0) | (trie.parent == ROOT))[1:]
        self._arc_code = (
            trie.parent[arcs].astype(np.int64) * self._width + trie.label[arcs]
        )
        self._arc_weight = np.log10(probability[arcs])
        out_degree = np.bincount(trie.parent[arcs], minlength=len(backoff_weights))
        self._last_arc = np.cumsum(out_degree, dtype=np.int32) - 1
        self._branches = out_degree > 1
        targets = np.where(trie.label[arcs] == END, END, arcs)
        self._arc_target = np.where(
            targets < trie.levels[-2], targets, trie.suffix[targets]
        )

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Compute each token's log10 probability in a single left-to-right pass.

        The stream is split into lanes that are processed in lockstep. A state depends only on the last few tokens, so
        starting a lane that many tokens early exactly reproduces the final state of the previous lane.
        """
        padded = np.pad(
            tokens, (self._memory, -len(tokens) % _LANE_TOKENS), constant_values=END
        )
        steps = sliding_window_view(padded, self._memory + _LANE_TOKENS)[
            ::_LANE_TOKENS
        ].T
        states = np.full(steps.shape[1], ROOT, np.int64)
        weights = np.zeros(steps.shape)
        for step_tokens, step_weights in zip(steps, weights):
            pending = np.arange(len(states))
            while len(pending):
                current_states = states[pending]
                arcs, has_arc = self._arcs_from(current_states, step_tokens[pending])
                step_weights[pending] += np.where(
                    has_arc,
                    self._arc_weight[arcs],
                    self._failure_weight[current_states],
                )
                states[pending] = np.where(
                    has_arc,
                    self._arc_target[arcs],
                    self._failure_target[current_states],
                )
                pending = pending[~has_arc]
        return weights[self._memory :].T.ravel()[: len(tokens)]

    def _arcs_from(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the arc for each (state, token) and whether it exists. Root and single-arc states skip the search."""
        codes = states * self._width + tokens
        is_root = states == ROOT
        arcs = np.where(is_root, tokens - END, self._last_arc[states])
        search_indices = np.flatnonzero(self._branches[states] & ~is_root)
        arcs[search_indices] = (
            np.searchsorted(self._arc_code, codes[search_indices], side="right") - 1
        )
        return arcs, self._arc_code[arcs] == codes
