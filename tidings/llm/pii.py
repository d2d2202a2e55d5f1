"""PII detection and redaction using a skip-chain conditional random field (CRF) on top of regex patterns.

Pattern matches are always reported. They also become fixed-label nodes in each document's graph, alongside the
candidate tokens. Edges connect adjacent tokens, repeated tokens at any distance, and similar tokens. Belief
propagation runs over all edges until convergence, so evidence from one mention propagates to the others.

Each text is processed independently and in full. A null text is treated as empty and has no spans; redaction
preserves the null. Duplicate rows get identical results, other columns are ignored, and empty input gives empty output.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8

from tidings.llm.common import map_blocks, text_or_empty, tune_for_text
from tidings.llm.crf import UNLABELLED, NO_FEATURE, RandomField, fit_random_field
from tidings.llm.pii_examples import (
    CUE_WORDS,
    UNSURE,
    sample_passages,
    build_training_examples,
)
from tidings.llm.pii_graph import (
    TOKEN_JOINERS,
    PII_KINDS,
    LABELS,
    REPEAT,
    FEATURE_TEMPLATES,
    MentionGraph,
)
from tidings.llm.pii_patterns import Span

_SPANS_DDL = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)


@dataclass(frozen=True)
class PiiTagger:
    vocabularies: list[dict[str, int]]
    field: RandomField

    def spans(self, text: Column | str = "text") -> Column:
        """Return an array column of ``(kind, start, end, by_pattern)``, sorted by start, then ``PII_KINDS`` order."""
        return map_blocks(
            text_or_empty(text),
            lambda texts: pa.array(self.tag(texts), pa.list_(_SPAN_ARROW_TYPE)),
            _SPANS_DDL,
        )

    def redacted(self, text: Column | str = "text") -> Column:
        """Replace each span with a placeholder such as ``[EMAIL]``. Overlapping spans are merged into the first."""

        def redact(original: str | None, spans: list[tuple]) -> str | None:
            parts, offset = [], 0
            for kind, start, end, _ in spans:
                if start >= offset:
                    parts += original[offset:start], f"[{kind.upper()}]"
                offset = max(offset, end)
            return original and "".join(parts) + original[offset:]

        def redact_batch(texts: list[str | None]) -> pa.Array:
            return pa.array(
                map(redact, texts, self.tag([value or "" for value in texts])),
                pa.string(),
            )

        return map_blocks(make_valid_utf8(text), redact_batch, "string")

    def tag(self, texts: Sequence[str]) -> list[list[tuple[str, int, int, bool]]]:
        """Return the PII spans for each text in a batch, merging adjacent tokens that have the same label."""
        mentions = MentionGraph(texts, self._numbered)
        labels = self.field.decode(mentions.graph)
        predicted: list[list[Span]] = [[] for _ in texts]
        for node in np.flatnonzero(
            (labels != LABELS["other"]) & (mentions.graph.known == UNLABELLED)
        ):
            (row, start, end), kind = (
                mentions.places[node].tolist(),
                PII_KINDS[labels[node] - 1],
            )
            if (
                predicted[row]
                and (prev := predicted[row][-1]).kind == kind
                and texts[row][prev.end : start] in TOKEN_JOINERS
            ):
                start = predicted[row].pop().start
            predicted[row].append(Span(kind, start, end))
        return [
            sorted(
                [(*span, True) for span in matches]
                + [(*span, False) for span in crf_spans],
                key=lambda span: span[1],
            )
            for matches, crf_spans in zip(mentions.matches, predicted)
        ]

    def _numbered(self, values: Sequence[str], first_template: int) -> Iterable[int]:
        """Map feature values to ids. An out-of-vocabulary value falls back to the index of its template."""
        return map(
            dict.get,
            self.vocabularies[first_template:],
            values,
            range(first_template, len(FEATURE_TEMPLATES)),
        )


def fit_tagger(
    examples: Sequence[tuple[str, Sequence[Span]]],
    cue_words: Collection[str] | None = None,
    min_doc_freq: int = 12,
) -> PiiTagger:
    """Fit a tagger on fully annotated texts. Spans of kind ``UNSURE`` are treated as unlabelled.

    Features that occur in fewer than ``min_doc_freq`` texts are out of vocabulary. If ``cue_words`` is given, a
    preceding word outside that set contributes only through its word class.
    """
    feature_ids: dict[tuple[int, str], int] = {}

    def encode_features(values: Sequence[str], first_template: int) -> list[int]:
        return [
            feature_ids.setdefault(feature, len(feature_ids))
            for feature in enumerate(values, first_template)
        ]

    def get_label(row: int, start: int, end: int) -> int:
        kind = next(
            (
                span.kind
                for span in examples[row][1]
                if span.start < end and start < span.end
            ),
            "other",
        )
        return UNLABELLED if kind == UNSURE else LABELS[kind]

    mentions = MentionGraph([text for text, _ in examples], encode_features)
    graph = mentions.graph
    rows = mentions.places[:, 0].astype(np.int64)
    occurrences = np.unique(
        (rows * len(feature_ids) + graph.features)[graph.features != NO_FEATURE]
    )
    doc_freqs = np.bincount(occurrences % len(feature_ids), minlength=len(feature_ids))
    vocabularies: list[dict[str, int]] = [{} for _ in FEATURE_TEMPLATES]
    n_features = len(FEATURE_TEMPLATES)
    for (template, value), count in zip(feature_ids, doc_freqs):
        if count >= min_doc_freq and (
            cue_words is None
            or FEATURE_TEMPLATES[template] != "word before"
            or value in cue_words
        ):
            vocabularies[template][value] = n_features
            n_features += 1

    remapped_ids = np.array(
        [vocabularies[template].get(value, template) for template, value in feature_ids]
        + [NO_FEATURE]
    )
    annotated_labels = np.array(
        [get_label(*position) for position in mentions.places.tolist()], int
    )
    labels = np.where(graph.known == UNLABELLED, annotated_labels, graph.known)
    crf = fit_random_field(
        graph._replace(features=remapped_ids[graph.features]),
        labels,
        len(LABELS),
        n_features,
        [REPEAT],
    )
    return PiiTagger(vocabularies, crf)


def train_tagger(
    docs: DataFrame,
    sample_size: int = 1000,
    passage_chars: int = 400,
    n_synthetic: int = 2400,
) -> PiiTagger:
    """Train a tagger without annotations on up to ``sample_size`` passages of ``passage_chars`` characters.

    The training set combines passages from ``docs``, weakly labelled by rules, with ``n_synthetic`` generated texts
    that mix synthetic PII into lines from those passages.
    """
    tune_for_text(docs.sparkSession)
    return fit_tagger(
        build_training_examples(
            sample_passages(docs, sample_size, passage_chars), n_synthetic
        ),
        CUE_WORDS,
    )


def redact_documents(docs: DataFrame, tagger: PiiTagger | None = None) -> DataFrame:
    """Return all rows of ``docs`` with PII in the ``text`` column replaced by placeholders such as ``[EMAIL]``."""
    return docs.withColumn("text", (tagger or train_tagger(docs)).redacted())
