"""Encode texts with a ``tokenizers`` file, caching token ids per word when that cannot change the result."""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path

from tokenizers import Tokenizer

# Preprocessing steps of a lowercasing BPE with end-of-word suffixes. They drop whitespace and never look
# across it, so a text's token ids are the concatenated token ids of its words.
_PER_WORD_TOKENIZER_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# Latin-1 letters followed by punctuation: the steps above only lowercase such a word and split the two parts.
_SIMPLE_WORD_PATTERN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;?]*)")
# The byte-level alphabet maps bytes that are not printable in Latin-1 to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = {
    code: 0x100 + index for index, code in enumerate(_UNPRINTABLE_BYTES)
}
_MOST_WORDS, _LONGEST_WORD = 1 << 20, 64


def _pack_ids(ids: Sequence[int], id_bytes: int) -> bytes:
    return struct.pack(f"<{len(ids)}{'H' if id_bytes == 2 else 'I'}", *ids)


class _WordTokenCache(dict):
    """Cache of packed token ids per word, populated on a miss and cleared when full."""

    def __init__(self, tokenizer: Tokenizer, id_bytes: int) -> None:
        self._encode = tokenizer.encode
        self._tokenize = tokenizer.model.tokenize
        self._id_bytes = id_bytes

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if not (match := _SIMPLE_WORD_PATTERN.fullmatch(text)):
            ids = _pack_ids(
                self._encode(text, add_special_tokens=False).ids, self._id_bytes
            )
        elif (letters := match[1].lower()) != text:
            ids = self[letters.encode()] + self[match[2].encode()]
        else:
            pre_token = (
                text
                if text.isascii()
                else word.decode("latin-1").translate(_BYTE_TO_UNICODE)
            )
            ids = _pack_ids(
                [token.id for token in self._tokenize(pre_token)], self._id_bytes
            )
        if len(self) >= _MOST_WORDS:
            self.clear()
        if len(word) <= _LONGEST_WORD:
            self[word] = ids
        return ids


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialized with the tasks so that executors do not need the file."""

    definition: str
    size: int
    is_word_wise: bool

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        is_word_wise = (
            all(
                config.get(name) == step
                for name, step in _PER_WORD_TOKENIZER_STEPS.items()
            )
            and not config["model"].get("dropout")
            and all(
                re.fullmatch(r"<\S+>", token["content"])
                for token in config["added_tokens"]
            )
        )
        return cls(
            definition,
            max(Tokenizer.from_str(definition).get_vocab().values()) + 1,
            is_word_wise,
        )

    def encoder(self, id_bytes: int) -> Callable[[bytes], bytes]:
        """Return a function that encodes a full UTF-8 text as little-endian ids, adding no special tokens."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_text(data: bytes) -> bytes:
            encoding = tokenizer.encode(
                data.decode(errors="replace"), add_special_tokens=False
            )
            return _pack_ids(encoding.ids, id_bytes)

        if not self.is_word_wise:
            return encode_text
        encode_word = _WordTokenCache(tokenizer, id_bytes).__getitem__
        return lambda data: b"".join(map(encode_word, data.split()))
