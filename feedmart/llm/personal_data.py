"""Detect and mask personally identifiable information (PII) in text.

Four regexes with validators detect fixed-format PII: email addresses, IPv4 addresses, card numbers and international
phone numbers. Their matches are always kept. A semi-Markov model adds context-dependent PII: other formats of those
four, names, street addresses, birth dates, account and identity numbers, and secrets.
"""

from bisect import bisect_right
from collections.abc import Callable, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from feedmart.llm.batches import to_utf8_bytes, map_rows, map_texts, lengths_to_offsets
from feedmart.llm.personal_data_examples import generate_synthetic_examples
from feedmart.llm.semi_markov import Span, SpanModel
from feedmart.llm.span_features import PADDING, luhn_sum

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


def _extract_digits(match: str) -> str:
    return regex.sub("[^0-9]", "", match)


def _is_ip(match: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in match.split(".")
    )


def _is_card(match: str) -> bool:
    return (
        14 <= len(digits := _extract_digits(match)) <= 19 and luhn_sum(digits) % 10 == 0
    )


def _is_phone(match: str) -> bool:
    return 10 <= len(_extract_digits(match)) <= 15


# Regex and match validator for each PII kind. (*SKIP) does not affect the results: it only prevents a long failed
# match from being retried at each of its characters.
PATTERNS: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]+(*SKIP)(?:\.[0-9]+){3}"), _is_ip),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9]++)++"), _is_card),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}


@cache
def default_model(num_examples: int = 5000) -> SpanModel:
    """Return a model trained on synthetic lines. For a custom model, pass annotated lines to `SpanModel.fit`."""
    return SpanModel.fit(generate_synthetic_examples(num_examples))


def find_personal_data(
    docs_df: DataFrame, model: SpanModel, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return `keep_cols`, `pattern_spans` (regex matches) and `spans` (those plus model spans they don't fully cover).

    Each span has a `kind` and code point offsets [`start`, `end`). Spans are sorted by start, then by kind in
    `PATTERNS` order, then by kind name. Spans of different kinds may overlap. Null or empty text has no spans.
    """
    return map_texts(
        docs_df,
        lambda texts: find_spans(texts, model),
        f"pattern_spans {_SPANS_TYPE}, spans {_SPANS_TYPE}",
        keep_cols,
    )


def mask_personal_data(docs_df: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, e.g. `[EMAIL]`, merging overlapping spans.

    Null texts, texts without spans and all other columns are unchanged. Does not trigger a shuffle.
    """

    def mask_batch(batch: pa.RecordBatch, text_idx: int) -> pa.RecordBatch:
        texts = to_utf8_bytes(batch.column(text_idx))
        field = batch.schema.field(text_idx)
        masked = [
            _mask_spans(text, spans) if spans else None
            for text, spans in zip(texts, find_spans(texts, model)[1])
        ]
        return batch.set_column(
            text_idx,
            field,
            pc.coalesce(pa.array(masked, field.type), batch.column(text_idx)),
        )

    return map_rows(docs_df, mask_batch)


def find_spans(
    texts: Sequence[bytes], model: SpanModel
) -> tuple[list[list[Span]], list[list[Span]]]:
    """Return (regex spans per text, all spans per text). The model runs on every line."""
    decoded = [text.decode(errors="replace") for text in texts]
    joined_text = PADDING.join(decoded)
    offsets = lengths_to_offsets(len(text) + len(PADDING) for text in decoded).tolist()

    def group_by_text(spans: list[Span]) -> list[list[Span]]:
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        for kind, start, end in sorted(spans, key=_span_sort_key):
            text_idx = bisect_right(offsets, start) - 1
            spans_by_text[text_idx].append(
                Span(kind, start - offsets[text_idx], end - offsets[text_idx])
            )
        return spans_by_text

    pattern_spans = _find_pattern_spans(joined_text)
    is_covered = np.zeros(len(joined_text), bool)
    for span in pattern_spans:
        is_covered[span.start : span.end] = True
    model_spans = [
        span
        for span in model.find(joined_text)
        if not is_covered[span.start : span.end].all()
    ]
    return group_by_text(pattern_spans), group_by_text(pattern_spans + model_spans)


def _find_pattern_spans(text: str) -> list[Span]:
    """Return validated regex matches. Each needs a digit or `@` and is single-line, so other lines are skipped."""
    lines = pc.split_pattern(pa.array([text], pa.large_string()), "\n").flatten()
    line_offsets = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    candidate_indices = (
        pc.indices_nonzero(pc.match_substring_regex(lines, "[0-9@]"))
        .to_numpy()
        .astype(np.int64)
    )
    filtered_text = "\n".join(lines.take(candidate_indices).to_pylist())
    filtered_offsets = lengths_to_offsets(np.diff(line_offsets)[candidate_indices])
    shifts = (line_offsets[candidate_indices] - filtered_offsets[:-1]).tolist()

    def to_source_span(kind: str, start: int, end: int) -> Span:
        shift = shifts[filtered_offsets.searchsorted(start, side="right") - 1]
        return Span(kind, start + shift, end + shift)

    return [
        to_source_span(kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in pattern.finditer(filtered_text)
        if is_valid(match[0])
    ]


def _span_sort_key(span: Span) -> tuple[int, int, str, int]:
    return span.start, [*PATTERNS, span.kind].index(span.kind), span.kind, span.end


def _mask_spans(text_bytes: bytes, spans: Sequence[Span]) -> str:
    text = text_bytes.decode(errors="replace")
    parts = []
    cursor = 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
