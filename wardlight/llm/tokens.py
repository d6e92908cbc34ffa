"""Batch text tokenization using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import string
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wardlight.llm.batches import from_byte_buffer, to_byte_buffer

# The word cache is cleared once it exceeds this size, which is about a million words.
MAX_CACHE_BYTES = 2**24

# In UTF-8, non-ASCII whitespace starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_IS_NON_SPACE_START = np.array(
    [byte > 0x20 and byte not in _UNICODE_SPACE_LEAD_BYTES for byte in range(256)]
)
_IS_ASCII_LETTER = np.array([chr(byte) in string.ascii_letters for byte in range(256)])
# A byte-level vocabulary maps unprintable bytes, in order, to code points starting at 256.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_CODE_POINT = [
    256 + _UNPRINTABLE.index(n) if n in _UNPRINTABLE else n for n in range(256)
]
# Recent Unicode versions agree on which code points are letters up to this one, which covers
# Latin, Greek and Cyrillic.
_LAST_STABLE_LETTER = "\u052f"


class TextEncoder:
    """Batch encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges across words, and words repeat throughout a corpus. Texts
    are therefore split at boundaries that the pre-tokenizer regex guarantees, and each distinct
    word is tokenized once and cached. Other kinds of tokenizer receive the texts unsplit.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        self._added = list(tokenizer.get_added_tokens_decoder().values())
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(token.content.strip().isalpha() for token in self._added)
        )
        self._merge = tokenizer.model.tokenize
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of non-null UTF-8 ``texts``, and per-text offsets."""
        data, offsets = to_byte_buffer(texts)
        boundaries = self._cuts(texts)
        words = from_byte_buffer(data, boundaries).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        word_offsets = ids.offsets.to_numpy().astype(np.int64)
        return ids.values.to_numpy(), word_offsets[np.searchsorted(boundaries, offsets)]

    def _cuts(self, texts: pa.Array) -> np.ndarray:
        """Return word boundaries: text starts, ends of letter runs, and the last space of a run."""
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word and len(data):
            is_non_space = np.append(_IS_NON_SPACE_START[data], False)
            is_non_space[offsets] = False
            is_line_end = (data == ord("\n")) & is_non_space[1:]
            is_boundary[:-1] = is_line_end | (data == ord(" ")) & is_non_space[1:]
            is_boundary[1:] |= is_line_end
            is_letter = _IS_ASCII_LETTER[data]
            is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
            # Added tokens are matched before the regex applies, so don't split texts with one.
            for token in self._added:
                for row in pc.indices_nonzero(
                    pc.match_substring(texts, token.content)
                ).to_pylist():
                    is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the cached token ids of distinct ``words``, tokenizing any cache misses first."""
        if self._words.nbytes > MAX_CACHE_BYTES:
            self._words, self._word_ids = self._words[:0], self._word_ids[:0]
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        ids, offsets = array("I"), array("i", [0])
        for word in new_words.to_numpy(zero_copy_only=False):
            ids.extend(self._tokenize(word))
            offsets.append(len(ids))
        new_word_ids = pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))
        self._words = pa.concat_arrays([self._words, new_words])
        self._word_ids = pa.concat_arrays([self._word_ids, new_word_ids])
        return self._word_ids.take(cache_indices)

    def _tokenize(self, word: bytes) -> list[int]:
        """Tokenize a word. Runs of letters bypass the pre-tokenizer, which would not split them."""
        text = word.decode(errors="replace")
        in_stable_range = text.isascii() or max(text) <= _LAST_STABLE_LETTER
        if self._by_word and in_stable_range and text.removeprefix(" ").isalpha():
            return [
                token.id
                for token in self._merge(
                    word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                )
            ]
        return self._tokenizer.encode(text, add_special_tokens=False).ids
