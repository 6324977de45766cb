"""Paragraph-level detection of license notices in documents."""

import re
from collections.abc import Iterator
from itertools import zip_longest
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.arrays import sizes_to_offsets
from ledgerlens.llm.frames import bounded_sample, sanitized_text, with_struct_fields
from ledgerlens.llm.license_comparison import (
    MIN_SIMILARITY,
    strip_non_granting_clauses,
    find_full_license_spans,
    grants_license,
    template_similarities,
    words_of,
)
from ledgerlens.llm.license_model import (
    FAMILIES,
    UNKNOWN,
    LicenseModel,
    extract_prose_features,
    template_index,
    train_license_model,
)
from ledgerlens.llm.license_templates import (
    LINE_CONTINUATION_WORDS,
    ALL_RIGHTS_RESERVED,
)
from ledgerlens.llm.tasks import (
    Columns,
    WorkerSingleton,
    apply_batch_udf,
    map_batches,
    slices_by_bytes,
)

NO_LICENSE = "none"

# A newline ends a paragraph unless the line ends in a continuation word,
# or the next line starts in lowercase after any comment markers.
_PARAGRAPH_BREAK = re.compile(
    r"\n(?![ \t#*/]*[a-z])"
    + "".join(rf"(?<! {word}\n)" for word in LINE_CONTINUATION_WORDS)
)
_FINDINGS_SCHEMA = (
    "license string, families array<string>,"
    " notices array<struct<start int, end int, family string, predicted string, probability double, similarity double>>"
)


class _Notice(NamedTuple):
    start: int
    end: int
    family: str
    predicted: str
    probability: float
    similarity: float


def learn_licenses(
    docs: DataFrame, max_paragraphs: int = 2000, seed: int = 0
) -> LicenseModel:
    """Train the license classifier, using paragraphs sampled from ``docs`` as negative examples.

    One paragraph is taken from each of up to ``max_paragraphs`` random documents. Paragraph length is
    not capped, because only sparse features are collected to the driver.
    """
    shared_index = WorkerSingleton(docs.sparkSession, template_index)

    def sample_paragraph(text: str) -> str:
        paragraphs = _PARAGRAPH_BREAK.split(text)
        return paragraphs[crc32(text.encode()) % len(paragraphs)]

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for texts in (
            batch[0][row_slice]
            for batch in batches
            for row_slice in slices_by_bytes(batch[0])
        ):
            yield [
                extract_prose_features(
                    list(map(sample_paragraph, texts.to_pylist())), shared_index.get()
                )
            ]

    sample_df = bounded_sample(
        docs.select(sanitized_text().alias("text")), max_paragraphs, seed
    )
    features = (
        map_batches(sample_df, extract_features, "ngrams array<long>")
        .toArrow()[0]
        .to_pylist()
    )
    return train_license_model(
        [np.array(ngrams, np.int64) for ngrams in sorted(features)], seed
    )


def scan_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Classify each paragraph and add the ``license``, ``families`` and ``notices`` columns.

    ``notices`` has one element per license in each paragraph whose notice probability is at least 0.5. It holds
    the paragraph's ``[start, end)`` span in code points, the ``predicted`` family and its ``probability``, the
    ``similarity`` to that family's closest template, and the final ``family``. The final family is the
    prediction if it meets the probability threshold and a template match anywhere in the document confirms it,
    and ``unknown`` otherwise. Each confirmed family gets its own notice. Ties between unconfirmed families
    go to the first by name.

    Clauses that negate a license or only compare against it are ignored. "All rights reserved" directly above
    a license is treated as its copyright line. A full license text counts as one notice, even if it mentions
    other licenses. ``families`` is the sorted list of distinct notice families. ``license`` is the family if
    there is exactly one, ``multiple`` if there are several, and ``none`` otherwise, including for null or
    empty text.

    Each row is scanned independently and in full, including duplicates. Existing columns with the output
    names are overwritten, all others pass through, and empty input returns an empty DataFrame.
    """
    shared_model = WorkerSingleton(docs.sparkSession, lambda: model)
    return with_struct_fields(
        docs,
        apply_batch_udf(
            lambda texts: _scan(texts, shared_model.get()),
            _FINDINGS_SCHEMA,
            sanitized_text(),
        ),
    )


def _scan(texts: pa.Array, model: LicenseModel) -> Columns:
    texts = texts.to_pylist()
    paragraphs_by_doc = list(map(_PARAGRAPH_BREAK.split, texts))
    paragraphs = [
        paragraph
        for doc_paragraphs in paragraphs_by_doc
        for paragraph in doc_paragraphs
    ]
    doc_offsets = sizes_to_offsets(list(map(len, paragraphs_by_doc)))
    char_offsets = sizes_to_offsets([len(paragraph) + 1 for paragraph in paragraphs])
    # Stripping clauses is slow, so only do it for paragraphs whose raw text already scores as a notice.
    candidate_indices = np.flatnonzero(
        model.probabilities(pa.array(paragraphs, pa.large_string()))[:, 0] >= 0.5
    )
    statements = [
        strip_non_granting_clauses(paragraphs[paragraph_idx])
        for paragraph_idx in candidate_indices
    ]
    probabilities = model.probabilities(
        pa.array(statements, pa.large_string())
    ).tolist()
    notices = [[] for _ in paragraphs_by_doc]
    for paragraph_idx, statement, statement_probs in zip(
        candidate_indices, statements, probabilities
    ):
        doc_idx = np.searchsorted(doc_offsets, paragraph_idx, "right") - 1
        start = char_offsets[paragraph_idx] - char_offsets[doc_offsets[doc_idx]]
        findings = _classify_statement(
            statement, statement_probs, model.min_probability
        )
        notices[doc_idx] += [
            _Notice(start, start + len(paragraphs[paragraph_idx]), *finding)
            for finding in findings
        ]
    notices = [
        _reconcile_notices(text, doc_notices) if doc_notices else doc_notices
        for text, doc_notices in zip(texts, notices)
    ]
    families = [
        sorted({notice.family for notice in doc_notices}) for doc_notices in notices
    ]
    return (
        [
            (
                "multiple"
                if len(doc_families) > 1
                else doc_families[0] if doc_families else NO_LICENSE
            )
            for doc_families in families
        ],
        families,
        notices,
    )


def _classify_statement(
    statement: str, probabilities: list[float], min_probability: float
) -> list[tuple]:
    if probabilities[0] < 0.5:
        return []
    family_probs = dict(zip(FAMILIES, probabilities[1:]))
    similarities = template_similarities(statement)
    confirmed_families = [
        family
        for family in FAMILIES
        if family_probs[family] >= min_probability
        and similarities[family] >= MIN_SIMILARITY
    ]
    if confirmed_families or not grants_license(statement):
        return [
            (family, family, family_probs[family], similarities[family])
            for family in confirmed_families
        ]
    top_family = max(sorted(family_probs), key=family_probs.get)
    return [(UNKNOWN, top_family, family_probs[top_family], similarities[top_family])]


def _reconcile_notices(text: str, notices: list[_Notice]) -> list[_Notice]:
    """Merge a document's notices within full license texts, propagate confirmed families, and drop copyright lines."""
    for start, end, family in find_full_license_spans(text):
        overlapping = {
            notice for notice in notices if notice.start < end and notice.end > start
        }
        probability = max(
            (
                notice.probability
                for notice in overlapping
                if notice.predicted == family
            ),
            default=0.0,
        )
        notices = sorted(
            {*notices, _Notice(start, end, family, family, probability, 1.0)}
            - overlapping
        )
    confirmed_families = {notice.family for notice in notices}
    notices = [
        (
            notice._replace(family=notice.predicted)
            if notice.predicted in confirmed_families and notice.probability >= 0.5
            else notice
        )
        for notice in notices
    ]
    return [
        notice
        for notice, below in zip_longest(notices, notices[1:])
        if not _is_copyright_line(text, notice, below)
    ]


def _is_copyright_line(text: str, notice: _Notice, below: _Notice | None) -> bool:
    if (
        not below
        or notice.family != "proprietary"
        or below.family in ("proprietary", UNKNOWN)
    ):
        return False
    suffix_words = words_of(ALL_RIGHTS_RESERVED)
    return (
        words_of(text[notice.start : below.start])[-len(suffix_words) :] == suffix_words
    )
