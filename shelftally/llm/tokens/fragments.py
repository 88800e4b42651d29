"""Split texts into fragments that can be tokenized independently.

A small set of fragments makes up much of a corpus, so caching lets each worker tokenize them only
once. Concatenating the tokens of a text's fragments gives exactly the tokens of the whole text.
"""

import json
import os
import re
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers

from shelftally.llm.common.text import NOT_SPACE, Texts, byte_class

DEFAULT_TOKENIZER = "word_bpe_49k.json"
BLOCK_BYTES = 4 * 2**20
CACHE_BYTES = 80 * 2**20
_ENTRY_OVERHEAD_BYTES = 110

# The split pattern of word-level BPE tokenizers, which drops whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
# Normalizers that never depend on context across fragment boundaries.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_PRINTABLE = byte_class(range(0x21, 0x7F))
# UTF-8 lead bytes of U+00C0 to U+07FF, a range that contains no whitespace.
_TWO_BYTE_LEAD = byte_class(range(0xC3, 0xE0))
_LETTER = byte_class(string.ascii_letters.encode())
_PUNCTUATION_CHARS = ".,;:!?"
_PUNCTUATION = byte_class(_PUNCTUATION_CHARS.encode())
# A single word of Latin-1 letters. The normalizers above can only change its case.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level tokenizers map non-printable Latin-1 bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_LEVEL_MAP = {byte: 0x100 + i for i, byte in enumerate(_NON_PRINTABLE_BYTES)}


class FragmentTokenizer:
    """A tokenizer loaded from a ``tokenizers`` JSON file, with a bounded fragment cache.

    Broadcast a separate instance for each converter; every worker then fills its own cache.
    Truncation and padding are disabled. If the tokenizer's splitting rules are not recognized,
    each text is treated as a single fragment.
    """

    def __init__(self, path: str | None = None) -> None:
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        config_json = Path(path).read_text(encoding="utf-8")
        self.library = tokenizers.Tokenizer.from_str(config_json)
        self.library.no_truncation()
        self.library.no_padding()
        config = json.loads(config_json)
        self.cuts_words = _can_split_at_word_boundaries(config)
        self.special = {token["content"] for token in config["added_tokens"]}
        special_pattern = "|".join(
            map(re.escape, sorted(self.special, key=len, reverse=True))
        )
        self._special = re.compile(f"({special_pattern or '(?!)'})")
        options = [
            "lstrip",
            "rstrip",
            "single_word",
            *["normalized"] * bool(config["normalizer"]),
        ]
        self._literal_special = not any(
            t[name] for t in config["added_tokens"] for name in options
        )
        self._lowers = {"type": "Lowercase"} in _get_pipeline_steps(
            config["normalizer"], "normalizers"
        )
        self._strips = _WORD_SPLIT in _get_pipeline_steps(
            config["pre_tokenizer"], "pretokenizers"
        )
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def pre_tokens(self, fragment: str) -> list[str]:
        """Normalize a fragment and split it into pre-tokens, keeping special tokens intact."""
        if word := self._plain_word(fragment):
            return [word]
        if not self._literal_special:
            raise ValueError(
                "Pre-tokens need a tokenizer whose added tokens match as written"
            )
        normalizer = self.library.normalizer
        splitter = self.library.pre_tokenizer
        result = []
        for i, part in enumerate(self._special.split(fragment)):
            if i % 2:
                result.append(part)
            elif part := normalizer.normalize_str(part) if normalizer else part:
                result += (
                    [w for w, _ in splitter.pre_tokenize_str(part)]
                    if splitter
                    else [part]
                )
        return result

    def ids(self, fragment: str) -> list[int]:
        """Encode a fragment as token ids without adding special tokens."""
        if word := self._plain_word(fragment):
            return [token.id for token in self.library.model.tokenize(word)]
        return self.library.encode(fragment, add_special_tokens=False).ids

    def convert(
        self, texts: Texts, converter: Callable[[str], bytes]
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Split texts into fragments and apply ``converter`` to each distinct fragment.

        Returns the converted values, each fragment's index into them, and each text's bounds.
        """
        is_boundary = (
            _find_word_boundaries(texts)
            if self.cuts_words
            else np.zeros(len(texts.data) + 1, bool)
        )
        is_boundary[texts.bounds] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(texts.data)]
        fragments = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        encoded = fragments.dictionary_encode()
        distinct_fragments = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        converted = pa.array(
            self._recall(distinct_fragments, converter), pa.large_binary()
        )
        return (
            converted,
            encoded.indices.to_numpy(),
            np.searchsorted(offsets, texts.bounds),
        )

    def _recall(
        self, fragments: list[bytes], converter: Callable[[str], bytes]
    ) -> list[bytes]:
        if self._known_bytes > CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        values = list(map(self._known.get, fragments))
        for i in [i for i, value in enumerate(values) if value is None]:
            fragment = fragments[i]
            values[i] = self._known[fragment] = converter(
                fragment.decode(errors="replace")
            )
            self._known_bytes += _ENTRY_OVERHEAD_BYTES + len(fragment) + len(values[i])
        return values

    def _plain_word(self, fragment: str) -> str | None:
        """Return the single pre-token of a plain word, or None if this fast path does not apply.

        This is about ten times faster than calling the library.
        """
        if not (self.cuts_words and _PLAIN_WORD.fullmatch(fragment)):
            return None
        word = fragment.lstrip(" ") if self._strips else fragment
        word = word.lower() if self._lowers else word
        if word.isascii() and self._strips:
            return word
        return word.encode().decode("latin-1").translate(_BYTE_LEVEL_MAP)


def _find_word_boundaries(texts: Texts) -> np.ndarray:
    """Mark where whitespace follows a visible character or punctuation follows an ASCII letter."""
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[1:] = texts.mask(_PRINTABLE)
    is_boundary[2:] |= texts.mask(_TWO_BYTE_LEAD)[:-1]
    is_boundary[:-1] &= ~texts.mask(NOT_SPACE)
    is_boundary[1:-1] |= texts.mask(_LETTER)[:-1] & texts.mask(_PUNCTUATION)[1:]
    return is_boundary


def _get_pipeline_steps(component: dict | None, sequence_key: str) -> list[dict]:
    return component.get(sequence_key, [component]) if component else []


def _can_split_at_word_boundaries(config: dict) -> bool:
    """Return True if no token can span a boundary from :func:`_find_word_boundaries`."""
    match _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False} as step]:
            is_supported = step.get("use_regex", True)
        case [
            first,
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            is_supported = first == _WORD_SPLIT
        case _:
            is_supported = False
    normalizers = _get_pipeline_steps(config["normalizer"], "normalizers")
    spanning_tokens = [
        token
        for token in config["added_tokens"]
        if token["lstrip"]
        or token["rstrip"]
        or {*token["content"]} & {*_PUNCTUATION_CHARS, *string.whitespace}
    ]
    return (
        is_supported
        and not spanning_tokens
        and all(step in _LOCAL_NORMALIZERS for step in normalizers)
    )
