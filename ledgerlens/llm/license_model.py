"""Calibrated logistic regressions on word n-grams that classify paragraphs by license family.

The first output predicts whether the paragraph is a license notice. Conditional on that, each family is
scored one-vs-rest, so a notice can declare several families or no known family.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice
from random import Random
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlens.llm.arrays import binary_array, flatten_bytes, is_run_start
from ledgerlens.llm.license_comparison import (
    MIN_SIMILARITY,
    CANONICAL_WORDS,
    WORD_TRANSLATION_TABLE,
    template_similarities,
    words_of,
)
from ledgerlens.llm.license_templates import (
    HARD_NEGATIVES,
    MENTION_TEMPLATES,
    VERSION_SUFFIXES,
    NAMES,
    NAMED_NOTICE_TEMPLATES,
    OTHER_NOTICES,
    TEMPLATES,
)

FAMILIES = tuple(TEMPLATES)
UNKNOWN = "unknown"
MAX_NGRAM_LENGTH = 3

_CLASS_EXAMPLES = 100
_NAME_EXAMPLES = 10
_TRAINING_STEPS = 60
_WEIGHT_DECAY = 4e-6


class Features(NamedTuple):
    """A sparse binary matrix with ``height`` rows, in coordinate (COO) format sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    height: int

    def times(self, matrix: np.ndarray) -> np.ndarray:
        product = np.zeros((self.height, matrix.shape[1]), matrix.dtype)
        row_starts = np.flatnonzero(is_run_start(self.rows))
        product[self.rows[row_starts]] = np.add.reduceat(
            matrix.take(self.columns, axis=0), row_starts
        )
        return product

    def transposed(self, n_columns: int) -> "Features":
        order = np.argsort(self.columns, kind="stable")
        return Features(self.columns[order], self.rows[order], n_columns)

    def per_row(self) -> list[np.ndarray]:
        return np.split(
            self.columns, np.searchsorted(self.rows, np.arange(self.height))
        )[1:]

    @classmethod
    def of(cls, per_row: Sequence[np.ndarray]) -> "Features":
        return cls(
            np.repeat(np.arange(len(per_row)), list(map(len, per_row))),
            np.concatenate(per_row),
            len(per_row),
        )


class NgramIndex:
    """A word n-gram vocabulary, built from sentences and used to vectorize paragraphs."""

    def __init__(self, sentences: Sequence[str]):
        vocabulary = sorted(
            {word for sentence in sentences for word in words_of(sentence)}
            | {*CANONICAL_WORDS.values()}
        )
        word_ids = {word: word_id for word_id, word in enumerate(vocabulary, 1)}
        word_ids |= {
            word: word_ids[canonical] for word, canonical in CANONICAL_WORDS.items()
        }
        self._words = pa.array(word_ids.keys(), pa.large_string())
        self._numbers = np.array([*word_ids.values()])
        self._ngrams = pd.Index(np.unique(self._ngrams_in(pa.array(sentences))[1]))

    def __len__(self) -> int:
        return len(self._ngrams)

    def features(self, paragraphs: pa.Array) -> Features:
        """Return binary n-gram features per paragraph. Presence indicators aren't diluted by the prose around a notice."""
        rows, ngrams = self._ngrams_in(paragraphs)
        columns = self._ngrams.get_indexer(ngrams)
        flat_indices = np.sort((rows * len(self) + columns)[columns >= 0])
        return Features(
            *np.divmod(flat_indices[is_run_start(flat_indices)], len(self)),
            len(paragraphs),
        )

    def _ngrams_in(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the paragraph index and integer id of each n-gram of in-vocabulary words."""
        data, offsets = flatten_bytes(paragraphs)
        normalized = binary_array(
            np.frombuffer(data.tobytes().translate(WORD_TRANSLATION_TABLE), np.uint8),
            offsets,
        )
        tokens = pc.ascii_split_whitespace(normalized.view(pa.large_string()))
        vocab_indices = (
            pc.index_in(tokens.flatten(), self._words).fill_null(-1).to_numpy()
        )
        positions = np.flatnonzero(vocab_indices >= 0)
        rows = tokens.value_parent_indices().to_numpy()[positions].astype(np.int64)
        word_ids = self._numbers[vocab_indices[positions]]
        has_next = np.append((np.diff(positions) == 1) & (np.diff(rows) == 0), False)
        ends = [np.arange(len(positions))]
        ngrams = [word_ids]
        for _ in range(MAX_NGRAM_LENGTH - 1):
            can_extend = has_next[ends[-1]]
            ends.append(ends[-1][can_extend] + 1)
            ngrams.append(
                ngrams[-1][can_extend] * (len(self._words) + 1) + word_ids[ends[-1]]
            )
        return rows[np.concatenate(ends)], np.concatenate(ngrams)


@dataclass(frozen=True)
class LicenseModel:
    index: NgramIndex
    weights: np.ndarray
    bias: np.ndarray
    # Minimum probability required to report a family instead of unknown.
    min_probability: float

    def probabilities(self, paragraphs: pa.Array) -> np.ndarray:
        """Return one row per paragraph: P(notice), followed by P(family | notice) for each of ``FAMILIES``."""
        return _sigmoid(self.index.features(paragraphs).times(self.weights) + self.bias)


def template_index() -> NgramIndex:
    """Build the n-gram index from all training templates. Its size doesn't depend on the corpus."""
    rendered = (
        template.format(name, name)
        for template in NAMED_NOTICE_TEMPLATES + MENTION_TEMPLATES
        for aliases in NAMES.values()
        for name in aliases
    )
    return NgramIndex(
        [*sum(TEMPLATES.values(), ()), *OTHER_NOTICES, *HARD_NEGATIVES, *rendered]
    )


def extract_prose_features(
    paragraphs: Sequence[str], index: NgramIndex
) -> list[np.ndarray]:
    """Extract n-gram features from paragraphs that are clearly not license notices.

    The number of features per paragraph is bounded by the index size, regardless of paragraph length.
    """
    prose = [paragraph for paragraph in paragraphs if not _may_be_notice(paragraph)]
    return index.features(pa.array(prose, pa.large_string())).per_row()


def train_license_model(prose: Sequence[np.ndarray], seed: int = 0) -> LicenseModel:
    """Train on augmented templates, standalone and embedded in prose, with plain prose as negatives.

    ``prose`` is the output of ``extract_prose_features``. A fifth of the examples is held out for calibration.
    Their likelihood determines the temperature scaling, and those with no known family set ``min_probability``.
    """
    index, rng = template_index(), Random(seed)
    texts, labels = zip(*_generate_training_sentences(rng))
    prose = [*prose, *index.features(pa.array(HARD_NEGATIVES)).per_row()]
    standalone = index.features(pa.array(texts)).per_row()
    embedded = [
        np.union1d(features, rng.choice(prose)) if rng.random() < 0.3 else features
        for features in standalone
    ]
    examples = [
        *zip(embedded, map(_encode_targets, labels)),
        *((features, _encode_targets(())) for features in prose),
    ]
    # A notice is still positive when it appears next to a hard negative or a license mention.
    negatives = [features for features, label in zip(standalone, labels) if not label]
    notices = [
        features
        for features, label in zip(standalone, labels)
        if label and rng.random() < 0.5
    ]
    examples += [
        (np.union1d(features, rng.choice(negatives)), -_encode_targets(()))
        for features in notices
    ]
    rows, targets = zip(*rng.sample(examples, len(examples)))
    targets = np.array(targets)
    n_holdout = len(rows) // 5
    weights, bias = _fit(Features.of(rows[n_holdout:]), targets[n_holdout:], len(index))

    logits = Features.of(rows[:n_holdout]).times(weights) + bias
    y_true = targets[:n_holdout]
    margins = (logits * y_true)[y_true != 0]
    scales = np.geomspace(0.5, 2, 21)
    best_scale = scales[
        np.argmin([np.logaddexp(0, -margins * scale).sum() for scale in scales])
    ]
    unknown_scores = _sigmoid(logits * best_scale)[
        (y_true == _encode_targets([UNKNOWN])).all(axis=1), 1:
    ].max(axis=1)
    return LicenseModel(
        index,
        weights * best_scale,
        bias * best_scale,
        max(0.5, np.quantile(unknown_scores, 0.95).item()),
    )


def _encode_targets(families: Sequence[str]) -> np.ndarray:
    """Encode each output as 1 (positive), -1 (negative) or 0 (masked). Family outputs are masked for non-notices."""
    if not families:
        return np.array([-1, *[0] * len(FAMILIES)], np.float32)
    return np.array(
        [1, *(1 if family in families else -1 for family in FAMILIES)], np.float32
    )


def _may_be_notice(paragraph: str) -> bool:
    return (
        "license" in words_of(paragraph)
        or max(template_similarities(paragraph).values()) >= MIN_SIMILARITY
    )


def _generate_training_sentences(rng: Random) -> list[tuple[str, Sequence[str]]]:
    """Generate training sentences, each labelled with the families it declares."""

    def augment(sentence: str, *names: str) -> str:
        words = sentence.format(
            *names, "".join(rng.choices(string.ascii_lowercase, k=7))
        ).split()
        if len(words) > 6:
            words = [
                word
                for word in words
                if len(word) > 3 or not word.islower() or rng.random() > 0.15
            ]
        return " ".join(words)

    texts_by_label = {
        (): HARD_NEGATIVES,
        (UNKNOWN,): OTHER_NOTICES,
        **{(family,): texts for family, texts in TEMPLATES.items()},
    }
    examples = [
        (augment(text), label)
        for label, texts in texts_by_label.items()
        for text in islice(cycle(texts), _CLASS_EXAMPLES)
    ]
    names = [
        (name, family)
        for family, aliases in NAMES.items()
        for name in islice(cycle(aliases), _NAME_EXAMPLES)
    ]
    for name, family in names:
        for notice in NAMED_NOTICE_TEMPLATES:
            selected = [(name, family), *rng.sample(names, notice.count("{}") - 1)]
            versioned_names = (
                alias + rng.choice(VERSION_SUFFIXES) for alias, _ in selected
            )
            examples.append(
                (
                    augment(notice, *versioned_names),
                    [selected_family for _, selected_family in selected],
                )
            )
        # Oversample titles: they have the fewest n-grams of all notices, and each also appears in a mention.
        examples += [(f"{name} License", [family])] * len(MENTION_TEMPLATES)
        examples += [(augment(mention, name), ()) for mention in MENTION_TEMPLATES]
    # Use random sequences of template words as negatives, so single words don't predict a notice.
    words = " ".join(sum(texts_by_label.values(), ())).split()
    random_texts = [
        " ".join(rng.choices(words, k=rng.randrange(16)))
        for _ in range(6 * _CLASS_EXAMPLES)
    ]
    # Generic template phrases that name no license are also negatives.
    ngrams = (
        " ".join(words[start : start + MAX_NGRAM_LENGTH]) for start in range(len(words))
    )
    phrases = sorted(
        {ngram for ngram in ngrams if ngram.islower() and "licens" not in ngram}
    )
    return examples + [(text, ()) for text in [*random_texts, *phrases]]


def _fit(
    features: Features, targets: np.ndarray, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one logistic regression per output, using AdaGrad with momentum and weight decay."""
    transposed = features.transposed(n_features)
    parameters, velocity, grad_sq_sum = np.zeros(
        (3, n_features + 1, targets.shape[1]), np.float32
    )
    parameters[-1] = -6
    for _ in range(_TRAINING_STEPS):
        errors = (
            -targets
            * _sigmoid(-targets * (features.times(parameters) + parameters[-1]))
            / len(targets)
        )
        gradient = np.vstack(
            [
                transposed.times(errors) + _WEIGHT_DECAY * parameters[:-1],
                errors.sum(axis=0),
            ]
        )
        grad_sq_sum += gradient**2
        velocity = 0.85 * velocity - 0.3 * gradient / (np.sqrt(grad_sq_sum) + 1e-3)
        parameters += velocity
    return parameters[:-1], parameters[-1]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
