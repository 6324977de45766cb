"""Weighted lexicon matching on text that is normalized to undo obfuscation."""

import re
import unicodedata
from collections.abc import Mapping, Sequence
from itertools import accumulate

import ahocorasick

STEM_WILDCARD = "*"

# Lowercase Cyrillic, Greek and other homoglyphs, keyed by the Latin letter they resemble.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε",
    "g": "ɡ",
    "h": "һн",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "l": "ӏ",
    "m": "мμ",
    "n": "ηп",
    "o": "оο",
    "p": "рρ",
    "q": "ԛ",
    "r": "г",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
    "z": "ζ",
}
# Uppercase homoglyphs that resemble a different letter than their lowercase form does.
UPPERCASE_HOMOGLYPHS = {"h": "Η", "i": "İ", "n": "Ν", "y": "Υ"}
# Digits and symbols that stand in for letters within a word.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
}
# The soft hyphen and the zero-width characters.
INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# Unicode ranges of script-independent combining marks (strokes, rings and accents).
COMBINING_BLOCKS = (
    (0x0300, 0x036F),
    (0x0483, 0x0489),
    (0x1AB0, 0x1AFF),
    (0x1DC0, 0x1DFF),
    (0x20D0, 0x20FF),
)
# Treated as the same letter when matching, since "1", "I" and "l" can stand for either.
CONFUSABLE_LETTERS = ("l", "i")

_COMBINING_MARKS = "".join(
    chr(codepoint)
    for first, last in COMBINING_BLOCKS
    for codepoint in range(first, last + 1)
)
_HOMOGLYPHS_BOTH_CASES = [
    (letter, glyphs + glyphs.upper()) for letter, glyphs in HOMOGLYPHS.items()
]
_GLYPH_TO_ASCII = {
    glyph: letter
    for letter, glyphs in [
        *_HOMOGLYPHS_BOTH_CASES,
        *UPPERCASE_HOMOGLYPHS.items(),
        ("", INVISIBLE_CHARS + _COMBINING_MARKS),
    ]
    for glyph in glyphs
    if not glyph.isascii()
}
_NORMALIZATION_TABLE = str.maketrans(_GLYPH_TO_ASCII | LEET_SUBSTITUTIONS)
_OBFUSCATED_RUN = re.compile(f"[{''.join(_GLYPH_TO_ASCII)}]+")
_LEET_RUN = re.compile(f"[{''.join(LEET_SUBSTITUTIONS)}]+")
_WORD = re.compile(r"[^\W_]+")


def normalize_words(text: str) -> list[str]:
    """Tokenize text into NFKC-normalized, case-folded words, mapping homoglyphs to Latin letters.

    Leetspeak digits are decoded only next to a letter, so numbers are preserved. Symbols are decoded only
    before a letter, so ``$tup!d!!`` becomes ``stupid``. Accented letters are kept because they distinguish
    words, but combining marks that don't compose into such a letter are removed.
    """
    text = _OBFUSCATED_RUN.sub(
        lambda run: run[0].translate(_NORMALIZATION_TABLE),
        unicodedata.normalize("NFKC", text),
    ).casefold()
    return _WORD.findall(_LEET_RUN.sub(_decode_leet, text))


class LexiconMatcher:
    """Matches all terms and exceptions with a single Aho-Corasick automaton.

    A term is a word or phrase, or a stem if it ends in ``*``. It matches from the start of a word,
    unless it lies within an exception phrase. If several terms start at the same position, the one
    with the highest weight is used. The ``CONFUSABLE_LETTERS`` match each other.
    """

    def __init__(self, weights: Mapping[str, float], exceptions: Sequence[str] = ()):
        self._automaton = ahocorasick.Automaton()
        sorted_terms = sorted(weights.items(), key=lambda item: item[1])
        for term, weight in [*sorted_terms, *((phrase, None) for phrase in exceptions)]:
            if words := normalize_words(term):
                pattern = " ".join(["", *words]) + (
                    "" if term.endswith(STEM_WILDCARD) else " "
                )
                self._automaton.add_word(
                    pattern.replace(*CONFUSABLE_LETTERS), (len(pattern), weight, term)
                )
        self._automaton.make_automaton()

    def occurrences(self, words: list[str]) -> list[tuple[int, float, str]]:
        """Return ``(start, weight, term)`` for each match in the normalized words that no exception covers."""
        matches, exception_ends = self._scan(words)
        return [
            (start, weight, term)
            for start, end, weight, term in matches
            if exception_ends.get(start, -1) < end
        ]

    def unexcused(self, words: list[str]) -> list[str]:
        """Return the normalized words that are not part of an exception phrase."""
        _, exception_ends = self._scan(words)
        starts = accumulate((len(word) + 1 for word in words), initial=-1)
        return [
            word
            for word, start in zip(words, starts)
            if exception_ends.get(start, -1) < start + len(word) + 2
        ]

    def heaviest(self, words: list[str]) -> list[tuple[float, str]]:
        """Return ``(weight, term)`` for the highest-weighted match at each start position."""
        return list(
            {
                start: (weight, term)
                for start, weight, term in sorted(self.occurrences(words))
            }.values()
        )

    def _scan(
        self, words: list[str]
    ) -> tuple[list[tuple[int, int, float, str]], dict[int, int]]:
        """Return all matches, and a mapping from each offset within an exception phrase to that phrase's end."""
        text = " ".join(["", *words, ""]).replace(*CONFUSABLE_LETTERS)
        matches = []
        exception_ends = {}
        for end, (length, weight, term) in (
            self._automaton.iter(text) if len(self._automaton) else ()
        ):
            if weight is None:
                exception_ends.update(
                    dict.fromkeys(range(end - length, end), text.index(" ", end))
                )
            else:
                matches.append((end - length, end, weight, term))
        return matches, exception_ends


def _decode_leet(run: re.Match) -> str:
    text, (start, end) = run.string, run.span()
    follows_letter = text[max(start - 1, 0) : start].isalpha()
    precedes_letter = text[end : end + 1].isalpha()
    if not (follows_letter or precedes_letter):
        return run[0]
    trimmed = run[0] if precedes_letter else run[0].rstrip("@$!")
    return (trimmed if follows_letter else trimmed.lstrip("!")).translate(
        _NORMALIZATION_TABLE
    )
