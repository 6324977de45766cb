"""Text encoding with a ``tokenizers`` file, with deduplication and caching of pre-tokens.

A BPE tokenizer encodes each pre-token independently, and pre-tokens repeat heavily in a corpus.
Texts are split only at guaranteed pre-token boundaries, regardless of the tokenizer's Unicode version.
Each chunk is nearly always a single pre-token. If it contains several, or a special token,
the tokenizer splits it just as it would in the full text.
"""

import os
import re
import string
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ledgerlens.llm.arrays import Chunks, split_into_chunks, flatten_bytes

ID_BYTES = 4

_ASCII_LETTERS = string.ascii_letters.encode()
_WHITESPACE = b" \t\n\r"
_PUNCTUATION = b'!"#$%&()*+,-./:;=?'
# Latin, Greek and Cyrillic letters that no normalization combines with their neighbours.
_PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(
        str.isalpha,
        map(chr, [*range(0xC0, 0x100), *range(0x391, 0x3CF), *range(0x400, 0x460)]),
    )
)
_PLAIN_WORD = re.compile(f" ?[{_PLAIN_LETTERS}]+")
_ENCODE_BATCH_SIZE = 256
_MAX_CACHED_LENGTH = 40
_PROBE_TEXTS = [
    "It's a  trial, isn't it?\n\n  Ünïcödé  ΟΔΟΣ 中文 3.14 (x);\ty-z ",
    " a\r\nb",
    f" {_PLAIN_LETTERS} ΟΔΟΣ",
]


def split_pre_tokens(texts: pa.Array) -> Chunks:
    """Split before each whitespace run, before punctuation that follows a letter, and after a lone line feed."""
    data, offsets = flatten_bytes(texts)
    positions = np.flatnonzero(data <= max(_PUNCTUATION))
    current, prev1, prev2, prev3 = (
        data[np.maximum(positions - lag, 0)] for lag in range(4)
    )
    # In UTF-8, every non-ASCII whitespace character has the lead byte C2, E1, E2 or E3.
    may_follow_space = (
        (prev1 <= 0x20) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    # Match ASCII, Cyrillic and Latin-1 letters, excluding Latin-1's multiplication and division signs.
    follows_letter = _is_in_byte_set(prev1, _ASCII_LETTERS) | _is_in_byte_set(
        prev2, b"\xd0\xd1"
    )
    follows_letter |= (prev2 == 0xC3) & ~_is_in_byte_set(prev1, b"\x97\xb7")
    is_boundary = np.zeros(len(data), bool)
    is_boundary[positions] = (
        _is_in_byte_set(current, _WHITESPACE) & ~may_follow_space
    ) | (_is_in_byte_set(current, _PUNCTUATION) & follows_letter)
    line_starts = np.flatnonzero(is_boundary[:-1] & (data[:-1] == ord("\n"))) + 1
    is_boundary[line_starts] = _is_in_byte_set(data[line_starts], _ASCII_LETTERS)
    return split_into_chunks(data, offsets, is_boundary)


class CachedEncoder:
    """A tokenizer wrapper that caches recently used pre-tokens. It doesn't truncate, pad or add special tokens.

    The cache has two generations of ``cache_size`` entries. When the young one fills up, it replaces the
    old one, evicting entries that weren't reused. Long pre-tokens aren't cached, which also bounds memory use.
    """

    def __init__(self, tokenizer_json: bytes, cache_size: int = 330_000):
        # A task has one core, so the tokenizer's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = {
            ord(letter): self._as_the_model_sees(letter) for letter in _PLAIN_LETTERS
        }
        self._spelling[ord(" ")] = self._as_the_model_sees(" a").removesuffix("a")
        self._cache_size = cache_size
        self._young: dict[bytes, bytes] = {}
        self._old: dict[bytes, bytes] = {}
        probe_texts = _PROBE_TEXTS + [
            f"a {token} b"
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if self.encode_texts(pa.array(probe_texts))[0].tolist() != sum(
            self._encode_any(probe_texts), []
        ):
            raise ValueError(
                "this tokenizer's tokens depend on the neighbouring words, which isn't supported"
            )

    @property
    def vocabulary_size(self) -> int:
        return max(self._tokenizer.get_vocab().values()) + 1

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        chunks = split_pre_tokens(texts)
        packed = pa.array(self.encode_pre_tokens(chunks.distinct), pa.large_binary())
        data, offsets = flatten_bytes(packed.take(chunks.codes))
        return data.view(np.uint32), offsets[chunks.offsets] // ID_BYTES

    def encode_pre_tokens(self, pre_tokens: pa.Array) -> list[bytes]:
        """Return each pre-token's ids, packed as unsigned 32-bit integers. Expects distinct pre-tokens."""
        if len(self._young) + len(pre_tokens) > self._cache_size:
            self._old, self._young = self._young, {}
        young_gen = self._young
        old_gen = self._old
        keys = pre_tokens.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(young_gen.get, keys))
        plain_misses = {}
        other_misses = {}
        for idx in [idx for idx, ids in enumerate(encoded) if ids is None]:
            if (ids := old_gen.pop(key := keys[idx], None)) is None:
                text = key.decode()
                (plain_misses if _PLAIN_WORD.fullmatch(text) else other_misses)[
                    idx
                ] = text
            else:
                encoded[idx] = young_gen[key] = ids
        for misses, encode in (
            (plain_misses, self._encode_plain),
            (other_misses, self._encode_any),
        ):
            for idx, ids in zip(misses, encode(list(misses.values()))):
                encoded[idx] = packed = array("I", ids).tobytes()
                if len(key := keys[idx]) <= _MAX_CACHED_LENGTH:
                    young_gen[key] = packed
        return encoded

    def _encode_any(self, texts: list[str]) -> Iterator[list[int]]:
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts[start : start + _ENCODE_BATCH_SIZE]
            yield from (
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            )

    def _encode_plain(self, words: list[str]) -> Iterator[list[int]]:
        """Encode plain words directly with the model, at a third of the cost. Safe because each is one pre-token."""
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._spelling
        return (
            [token.id for token in tokenize(word.translate(translation_table))]
            for word in words
        )

    def _as_the_model_sees(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
        )


def _is_in_byte_set(values: np.ndarray, choices: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(choices)).take(values)
