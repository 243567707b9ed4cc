"""Encode text to token ids using byte-level BPE definitions (``.json``) from ``tokenizers``.

Most words in a corpus repeat, so text is split into chunks at known pre-token boundaries, and each
distinct chunk's encoding is cached per worker. Unicode normalisation and character classes are
delegated to the library, whose Unicode tables differ from Python's.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import cached_property
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from logtally.llm.tasks import BoundedCache

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(0x100) if byte not in _PRINTABLE]
BYTE_ALPHABET = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(0x100)
)

# Normalizer and pre-tokenizer config of tokenizers that lowercase words and drop whitespace.
_LOWER_CASE_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

_STOP_AFTER_LETTER = re.compile(rb"\.(?<=[a-z]\.)")
_COMMA_AFTER_LETTER = re.compile(rb",(?<=[a-z],)")
_BEFORE_SPACES = re.compile(rb"(?<=[!-~])(?= )")
# A plain lowercase word is already a single pre-token for both supported tokenizer types.
_PLAIN_WORD = re.compile(" ?[a-zß-öø-ÿ]+(?P<signs>[!-@]*)")

Merge = Callable[[str], Iterable[int]]


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"pass the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(directory, filename)


class Vocabulary:
    """A parsed tokenizer definition. The file only needs to exist on the driver."""

    def __init__(self, path: str) -> None:
        self.definition = Path(path).read_text(encoding="utf-8")
        spec = json.loads(self.definition)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
        unsupported += [
            name for name in _UNSUPPORTED_TOKEN_OPTIONS for t in added_tokens if t[name]
        ]
        if model["type"] != "BPE" or unsupported:
            raise ValueError(
                f"{path} is not plain BPE: {model['type']} with {unsupported}"
            )
        self.keeps_spaces = _preserves_whitespace(spec)
        self.decoder: str | None = (spec["decoder"] or {}).get("type")
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.ids: dict[str, int] = model["vocab"]
        self.special_ids: dict[str, int] = {
            token["content"]: token["id"] for token in added_tokens
        }
        self.merges = [
            m.split(" ") if isinstance(m, str) else m for m in model["merges"]
        ]

    def tokens(self) -> list[str | None]:
        """Return the token strings indexed by id, with None for unused ids."""
        by_id = {
            token_id: token for token, token_id in (self.ids | self.special_ids).items()
        }
        return [by_id.get(token_id) for token_id in range(max(by_id) + 1)]


class TextEncoder:
    """Encodes like the library's ``encode(text, add_special_tokens=False)``, without truncation.

    ``merge`` maps one pre-token to ids and defaults to the library's model. Special tokens in the
    text are mapped to their ids, and invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def __init__(self, vocabulary: Vocabulary, merge: Merge | None = None) -> None:
        self._definition = vocabulary.definition
        self._chunks = (
            _BEFORE_SPACES.split if vocabulary.keeps_spaces else _lower_case_chunks
        )
        self._merge = merge or self._merge_by_library
        self._specials = {
            token.encode(): _pack_ids([token_id])
            for token, token_id in vocabulary.special_ids.items()
        }
        longest_first = map(re.escape, sorted(self._specials, key=len, reverse=True))
        self._special = re.compile(b"(%b)" % (b"|".join(longest_first) or b"(?!)"))
        self._known = BoundedCache(self._encode_chunk)

    def encode(self, text: bytes) -> np.ndarray:
        """Return the token ids of UTF-8 encoded ``text`` as a uint32 array."""
        parts = self._special.split(text)
        parts[::2] = (
            b"".join(map(self._known.__getitem__, self._chunks(p))) for p in parts[::2]
        )
        parts[1::2] = map(self._specials.get, parts[1::2])
        return np.frombuffer(b"".join(parts), np.uint32)

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def _encode_chunk(self, chunk: bytes) -> bytes:
        text = chunk.decode(errors="replace")
        if word_match := _PLAIN_WORD.fullmatch(text):
            if suffix_len := len(word_match["signs"]):
                return (
                    self._known[chunk[:-suffix_len]] + self._known[chunk[-suffix_len:]]
                )
            mapped = (
                text
                if chunk.isalpha()
                else chunk.decode("latin-1").translate(BYTE_ALPHABET)
            )
            return _pack_ids(self._merge(mapped))
        if normalizer := self._library.normalizer:
            text = normalizer.normalize_str(text)
        pre_tokens = self._library.pre_tokenizer.pre_tokenize_str(text)
        return b"".join(
            _pack_ids(self._merge(pre_token)) for pre_token, _ in pre_tokens
        )

    def _merge_by_library(self, pre_token: str) -> list[int]:
        return [token.id for token in self._library.model.tokenize(pre_token)]


def _preserves_whitespace(spec: dict) -> bool:
    """Return whether the tokenizer preserves whitespace; raise ``ValueError`` if unsupported."""
    normalizers = _get_component_steps(spec["normalizer"], "normalizers")
    *splits, last_step = _get_component_steps(
        spec["pre_tokenizer"], "pretokenizers"
    ) or [{}]
    if last_step.get("type") == "ByteLevel" and not last_step["add_prefix_space"]:
        config = normalizers, splits, last_step.get("use_regex", True)
        if config == ([], [], True):
            return True
        if config == (_LOWER_CASE_STEPS, [_WORD_SPLIT], False):
            return False
    raise ValueError(
        "the tokenizer must be byte-level, on plain text or on lower-cased words"
    )


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])


def _lower_case_chunks(text: bytes) -> list[bytes]:
    """Split into words, lowercasing and separating trailing punctuation if ids are unaffected."""
    # These are the UTF-8 lead bytes of combining marks, whose composition can be case-sensitive.
    if b"\xcc" not in text and b"\xcd" not in text:
        text = text.lower()
    return _COMMA_AFTER_LETTER.sub(b" ,", _STOP_AFTER_LETTER.sub(b" .", text)).split()


def _pack_ids(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()
