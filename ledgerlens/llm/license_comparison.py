"""License template matching, used to confirm the classifier's predictions.

Paragraphs are matched against each family's templates by bigram overlap, and against phrases that apply a license
by name. Whole texts are matched against the full licenses, which mention other licenses without applying them.
"""

import re
from itertools import groupby, pairwise

from ledgerlens.llm.license_templates import (
    APPLYING_PHRASES,
    COMPARISON_PHRASES,
    NEGATIONS,
    FILLER_WORDS,
    FULL_TEXT_BOUNDARIES,
    GRANTING_PHRASES,
    GRANTING_WORDS,
    NAMES,
    SYNONYMS,
    TEMPLATES,
)

# Minimum fraction of a template's bigrams that a paragraph must contain to match it.
MIN_SIMILARITY = 0.6
WORD_TRANSLATION_TABLE = bytes(
    byte if bytes([byte]).isalnum() or byte > 127 else 32
    for byte in bytes(range(256)).lower()
)
CANONICAL_WORDS = {word: group[0] for group in SYNONYMS for word in group}


def _build_alternation(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(phrases)})".replace(" ", r"\s+")


_EXCLUDED_CLAUSE_PATTERN = re.compile(
    rf"\b(?:{_build_alternation(NEGATIONS)}(?:\s+\w+){{0,2}}?\s+{_build_alternation(GRANTING_WORDS)}|{_build_alternation(COMPARISON_PHRASES)})\b"
    r".*?(?=[,;:)]|\.(?!\d)|\b(?:but|now)\b|\Z)",
    re.IGNORECASE | re.DOTALL,
)


def words_of(text: str) -> list[str]:
    """Tokenize text, lowercasing ASCII letters, dropping ASCII punctuation and canonicalizing synonyms."""
    return [
        CANONICAL_WORDS.get(word, word)
        for word in text.encode().translate(WORD_TRANSLATION_TABLE).decode().split()
    ]


def strip_non_granting_clauses(paragraph: str) -> str:
    """Remove clauses that negate a license or mention one only for comparison."""
    return _EXCLUDED_CLAUSE_PATTERN.sub(" ", paragraph)


def grants_license(paragraph: str) -> bool:
    """Return whether the paragraph contains a granting phrase for any license."""
    normalized = " ".join(["", *words_of(paragraph), ""])
    return " licens" in normalized and any(
        f" {phrase} " in normalized for phrase in GRANTING_PHRASES
    )


def template_similarity(paragraph: str, family: str) -> float:
    return template_similarities(paragraph).get(family, 0.0)


def template_similarities(paragraph: str) -> dict[str, float]:
    """Score each family: 1 if the paragraph applies it by name, else the highest fraction of a template's bigrams found.

    A template that names its family is considered only if the paragraph names it too.
    """
    words = words_of(paragraph)
    bigrams, (named, applied) = set(pairwise(words)), _find_named_and_applied_families(
        words
    )
    overlaps = {
        family: [
            len(template & bigrams) / len(template)
            for template, has_name in templates
            if family in named or not has_name
        ]
        for family, templates in _TEMPLATE_BIGRAMS.items()
    }
    return {
        family: max([float(family in applied), *scores])
        for family, scores in overlaps.items()
    }


def find_full_license_spans(text: str) -> list[tuple[int, int, str]]:
    """Return ``(start, end, family)`` per full license, from its opening to its last closing phrase before the next license."""
    openings = sorted(
        (match.start(), family)
        for family, (opening_pattern, _) in _BOUNDARY_PATTERNS.items()
        for match in opening_pattern.finditer(text)
    )
    spans = []
    for (start, family), (next_start, _) in pairwise([*openings, (len(text), None)]):
        if closings := list(
            _BOUNDARY_PATTERNS[family][1].finditer(text, start, next_start)
        ):
            spans.append((start, closings[-1].end(), family))
    return spans


def _find_named_and_applied_families(words: list[str]) -> tuple[set[str], set[str]]:
    """Return the license families that are named, and the subset that are applied.

    Uses the longest match, so the Lesser GPL isn't mistaken for the GPL. Names in a list share its context.
    """
    segments = _NAME_PATTERN.split(" ".join(["^", *words, "$"]))
    tokens = [
        token
        for i, segment in enumerate(segments)
        for token in ([_FAMILY_BY_NAME[segment]] if i % 2 else segment.split())
        if token not in FILLER_WORDS and not _VERSION_PATTERN.fullmatch(token)
    ]
    runs = [list(run) for _, run in groupby(tokens, NAMES.__contains__)]
    applied = set()
    for before, families, after in zip(runs[::2], runs[1::2], runs[2::2]):
        context = " ".join(["", *before[-3:], "{}", *after[:2], ""])
        if len(words) > 1 and any(
            f" {phrase} " in context for phrase in APPLYING_PHRASES
        ):
            applied.update(families)
    return NAMES.keys() & tokens, applied


def _build_template_bigrams(family: str) -> list[tuple[set, bool]]:
    """Return each template's bigrams and whether it names the family, skipping templates that apply it by name."""
    parsed = (
        (words, *_find_named_and_applied_families(words))
        for words in map(words_of, TEMPLATES[family])
    )
    return [
        (set(pairwise(words)), family in named)
        for words, named, applied in parsed
        if family not in applied
    ]


def _compile_loose_pattern(phrases: tuple[str, ...]) -> re.Pattern:
    return re.compile(
        "|".join(r"[\W_]+".join(re.findall(r"\w+", phrase)) for phrase in phrases),
        re.IGNORECASE,
    )


_FAMILY_BY_NAME = {
    " ".join(words_of(name)): family
    for family, names in NAMES.items()
    for name in names
}
_NAME_PATTERN = re.compile(
    f"(?<= )({'|'.join(sorted(_FAMILY_BY_NAME, key=len, reverse=True))})(?= )"
)
_VERSION_PATTERN = re.compile(r"v?\d+")
_TEMPLATE_BIGRAMS = {family: _build_template_bigrams(family) for family in TEMPLATES}
_BOUNDARY_PATTERNS = {
    family: tuple(map(_compile_loose_pattern, bounds))
    for family, bounds in FULL_TEXT_BOUNDARIES.items()
}
