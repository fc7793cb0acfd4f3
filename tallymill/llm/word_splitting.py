"""Split text into the words that a byte-level tokenizer encodes independently.

The tokenizer's normaliser and pre-tokeniser define the result, but are slow because they track
offsets. For common characters, lowercasing and a single regex search produce the same words. This
fast path is enabled only if it matches the tokenizer's output on all of those characters.
"""

import re
from collections.abc import Iterable
from itertools import chain

import regex
from tokenizers import Tokenizer

# Latin and Cyrillic letters and common punctuation. They never compose under normalisation, and
# their category and case are the same in every Unicode version in use.
_COMMON_CODE_POINTS = [*range(0x250), *range(0x400, 0x483), *range(0x2010, 0x2028)]
_UNCOMMON_CHAR_PATTERN = re.compile(
    f"[^{re.escape(''.join(map(chr, _COMMON_CODE_POINTS)))}]"
)
_PROBE_TEXT = "".join(
    "{0}It's{0}  {0}12{0}!{0}{0}\n".format(chr(code_point))
    for code_point in _COMMON_CODE_POINTS
)

# Unicode whitespace. Words never cross from non-whitespace to whitespace, so it is safe to split there.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNK_PATTERN = re.compile(
    rf"[{_WHITESPACE_CHARS}]*[^{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+"
)

# Default byte-level pre-tokeniser pattern, used if the tokenizer file does not specify one.
_GPT2_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Vocabularies map printable bytes to themselves and the rest to code points starting at 256.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_SYMBOL = [
    256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b
    for b in range(256)
]
_SYMBOL_TO_BYTE = {symbol: byte for byte, symbol in enumerate(_BYTE_TO_SYMBOL)}


def to_byte_symbols(word: str) -> str:
    """Map a word's UTF-8 bytes to byte-level vocabulary symbols."""
    return word.encode().decode("latin-1").translate(_BYTE_TO_SYMBOL)


class WordSplitter:
    """Split text into normalised words using a tokenizer and its pre-tokeniser config."""

    def __init__(self, tokenizer: Tokenizer, pre_tokenizer_config: dict) -> None:
        self._normaliser = tokenizer.normalizer
        self._pre_tokeniser = tokenizer.pre_tokenizer
        steps = pre_tokenizer_config.get("pretokenizers", [{}])
        self._pattern = regex.compile(
            steps[0].get("pattern", {}).get("Regex", _GPT2_SPLIT_PATTERN)
        )
        self._lowers = self._by_tokenizer("A") == ["a"]
        self._has_shortcut = self._by_shortcut(_PROBE_TEXT) == self._by_tokenizer(
            _PROBE_TEXT
        )

    def words(self, text: str) -> Iterable[str]:
        """Return the words in `text`, in order."""
        if not self._has_shortcut:
            return self._by_tokenizer(text)
        if text.isascii() or not _UNCOMMON_CHAR_PATTERN.search(text):
            return self._by_shortcut(text)
        return chain.from_iterable(
            (
                self._by_tokenizer(chunk)
                if _UNCOMMON_CHAR_PATTERN.search(chunk)
                else self._by_shortcut(chunk)
            )
            for chunk in _CHUNK_PATTERN.findall(text)
        )

    def _by_shortcut(self, text: str) -> list[str]:
        return self._pattern.findall(
            text.lower() if self._lowers else text, concurrent=False
        )

    def _by_tokenizer(self, text: str) -> list[str]:
        if self._normaliser is not None:
            text = self._normaliser.normalize_str(text)
        words = self._pre_tokeniser.pre_tokenize_str(text)
        return [
            word.translate(_SYMBOL_TO_BYTE).encode("latin-1").decode()
            for word, _ in words
        ]
