"""A size-bounded cache of token ids for individual words."""

import re
import struct

from tokenizers import Tokenizer

WORD_CACHE_SIZE = 600_000
MAX_CACHED_BYTES = 48

_LETTERS = "".join(filter(re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]").match, map(chr, range(256))))
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]*)")


class WordIdCache(dict):
    """Map each word to its packed token ids, tokenizing it on a cache miss.

    Normalization and pre-tokenization cost more than merging. Words of Latin letters skip both
    steps if probes show that the tokenizer normalizes them letter by letter without splitting them.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.merge = tokenizer.model.tokenize
        self.spelling = {
            ord(letter): "".join(self._pieces(letter)) for letter in _LETTERS
        }
        probes = [
            (_LETTERS + _LETTERS[::-1], suffix)
            for suffix in ("", _PUNCTUATION, *_PUNCTUATION)
        ]
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self.has_shortcut = all(
            content.strip(_LETTERS + _PUNCTUATION) for content in added_tokens
        ) and all(
            self._pieces(letters + suffix)
            == [letters.translate(self.spelling), *self._pieces(suffix)]
            for letters, suffix in probes
        )

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if word_match := self.has_shortcut and _PLAIN_WORD.fullmatch(text):
            tokens = self.merge(word_match[1].translate(self.spelling))
            ids = _pack([token.id for token in tokens]) + self[word_match[2].encode()]
        else:
            ids = _pack(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self) >= WORD_CACHE_SIZE:
            self.clear()
        if len(word) <= MAX_CACHED_BYTES:
            self[word] = ids
        return ids

    def _pieces(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer is not None else text
        if pre_tokenizer is None:
            return [text]
        return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
