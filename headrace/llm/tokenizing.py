"""Encode text as token ids with a ``tokenizers`` vocabulary, caching so that each distinct word is tokenized once."""

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from headrace.llm.documents import build_binary_array, lengths_to_offsets

TOKEN_DTYPE = np.dtype("<u4")
DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_MAX_CACHED_WORDS = 400_000
# Latin and Cyrillic letters with an optional leading space form a single pre-token, so they can skip pre-tokenization.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+")
_PLAIN_CODE_POINTS = 0x500
_ALPHANUMERIC, _SYMBOL, _SPACE, _CONTROL, _NOT_ASCII = range(5)


def read_vocabulary(path: str | None = None) -> str:
    """Read a tokenizer definition from a local file, defaulting to the byte-level tokenizer in ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Give the path of a tokenizer file, or set TOKENIZER_DIR")
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text(encoding="utf-8")


class Encoder:
    """A caching encoder that exactly matches the tokenizer's ids. Special tokens in the input are treated as text."""

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._byte_spellings = [
            self._split(chr(code))[0][0] for code in range(_PLAIN_CODE_POINTS)
        ]
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        if not _uses_byte_level_splitting(self._tokenizer):
            encodings = (
                self._tokenizer.encode(
                    text.decode(errors="replace"), add_special_tokens=False
                )
                for text in texts
            )
            return [np.array(encoding.ids, TOKEN_DTYPE) for encoding in encodings]
        data = b"".join(texts)
        text_starts = lengths_to_offsets(map(len, texts))
        word_starts = _find_safe_split_points(data, text_starts)
        _, offsets, ids = self._look_up(
            build_binary_array(np.frombuffer(data, np.uint8), word_starts)
        ).buffers()
        bounds = (
            np.frombuffer(offsets, np.int64)[np.searchsorted(word_starts, text_starts)]
            // TOKEN_DTYPE.itemsize
        )
        return np.split(np.frombuffer(ids, TOKEN_DTYPE, bounds[-1]), bounds[1:-1])

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes. The first words seen are cached, as they tend to be the most common."""
        num_cached = len(self._known_words)
        dict_encoded = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        ids, offsets = [], [0]
        for word in dict_encoded.dictionary[num_cached:].to_numpy(zero_copy_only=False):
            ids += [
                token.id
                for pre_token in self._runs(word.decode(errors="replace"))
                for token in self._merge(pre_token)
            ]
            offsets.append(len(ids) * TOKEN_DTYPE.itemsize)
        ids_by_word = pa.concat_arrays(
            [
                self._known_ids,
                build_binary_array(np.array(ids, TOKEN_DTYPE), np.array(offsets)),
            ]
        )
        self._known_words, self._known_ids = (
            dict_encoded.dictionary[:_MAX_CACHED_WORDS],
            ids_by_word[:_MAX_CACHED_WORDS],
        )
        return ids_by_word.take(dict_encoded.indices[num_cached:])

    def _runs(self, word: str) -> list[str]:
        if _PLAIN_WORD.fullmatch(word):
            return [word.translate(self._byte_spellings)]
        return [pre_token for pre_token, _ in self._split(word)]


def _uses_byte_level_splitting(tokenizer: Tokenizer) -> bool:
    """Return whether the only preprocessing is byte-level BPE's split into letters, digits, symbols and whitespace."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _classify_byte(byte: int) -> int:
    if byte > 0x7F:
        return _NOT_ASCII
    if 0x20 < byte < 0x7F:
        return _ALPHANUMERIC if chr(byte).isalnum() else _SYMBOL
    return _SPACE if byte == 0x20 else _CONTROL


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


def _find_safe_split_points(data: bytes, text_starts: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token or pre-tokenization rule crosses, based only on ASCII bytes."""
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    left, right = byte_classes[:-1], byte_classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (left == _ALPHANUMERIC) & (right != _ALPHANUMERIC) & (right != _NOT_ASCII)
    )
    is_boundary[1:-1] |= (left == _SYMBOL) & (right == _SPACE)
    is_boundary[:-2] |= (left == _SPACE) & (right <= _SYMBOL)
    is_boundary[text_starts] = True
    return np.flatnonzero(is_boundary)
