"""Pre-tokenisation for the public byte-level BPE vocabularies. Merges never cross pre-token boundaries."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from roomair.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    concat_lists,
    to_list_array,
    sizes_to_offsets,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and digits that the regex module recognises but tiktoken's older Unicode tables leave unassigned.
_NEWER_CODE_POINTS = """558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191
    191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2
    1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F""".split()
_NEWER = (
    "["
    + "".join(regex.sub(r"\w+", r"\\x{\g<0>}", span) for span in _NEWER_CODE_POINTS)
    + "]"
)
_WORD_CACHE_BYTES = 16 << 20


def split_pre_tokens(texts: pa.Array, pattern: regex.Pattern) -> pa.Array:
    """Return the list of pattern matches in each text. Letters and digits unknown to tiktoken count as symbols."""

    def split(text: str, masked: str) -> list[str]:
        if text == masked:
            return pattern.findall(text)
        return [text[match.start() : match.end()] for match in pattern.finditer(masked)]

    masked_texts = pc.replace_substring_regex(texts, _NEWER, "\ufffd")
    return pa.array(
        map(split, texts.to_pylist(), masked_texts.to_pylist()), pa.list_(pa.string())
    )


class CachedWordEncoder:
    """Encode texts word by word with caching. This is exact for any byte-level BPE that splits by ``SPLIT_PATTERN``.

    ``encode_parts`` returns the concatenated token ids of an array of strings, and is called only on cache misses.
    ``token_sizes`` holds the byte length of each token, indexed by id. The cache size is bounded.
    """

    def __init__(
        self, encode_parts: Callable[[pa.Array], np.ndarray], token_sizes: np.ndarray
    ):
        self._encode_parts = encode_parts
        self._token_sizes = token_sizes
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        data, offsets = flatten_bytes(texts)
        boundaries = _word_boundary_mask(data, offsets)
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        words = to_binary_array(data, boundaries).dictionary_encode()
        return concat_lists(
            self._encode_words(words.dictionary).take(words.indices),
            np.searchsorted(boundaries, offsets),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        # The cache quickly outgrows a single batch, so build the hash table from the batch's words.
        batch_indexes = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indexes = np.full(len(words), -1)
        cache_hits = np.flatnonzero(batch_indexes >= 0)
        cache_indexes[batch_indexes[cache_hits]] = cache_hits
        new_words = words.filter(cache_indexes < 0)
        if not len(new_words):
            return self._word_ids.take(cache_indexes)
        cache_indexes[cache_indexes < 0] = len(self._words) + np.arange(len(new_words))
        word_ids = pa.concat_arrays([self._word_ids, self._encode_new_words(new_words)])
        if self._words.nbytes < _WORD_CACHE_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                word_ids,
            )
        return word_ids.take(cache_indexes)

    def _encode_new_words(self, words: pa.Array) -> pa.Array:
        # Concatenate words wherever the pattern will split them again, to reduce per-string overhead.
        data, offsets = flatten_bytes(words)
        ids = self._encode_parts(
            to_binary_array(
                data, offsets[~_word_boundary_mask(data, offsets)[offsets]]
            ).cast(pa.string())
        )
        return to_list_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_sizes[ids]), offsets)
        )


def _word_boundary_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed pre-token boundaries, where both sides can be encoded independently.

    These occur where an ASCII letter is followed by an ASCII non-letter, and at a space before non-whitespace.
    ``offsets`` delimits the texts in ``data``; the lookahead after a space never crosses into the next text.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # Every non-ASCII whitespace character starts with the byte C2, E1, E2 or E3.
    is_visible = (data > 0x20) & (data != 0xC2) & ((data < 0xE1) | (data > 0xE3))
    is_visible[offsets[offsets < len(data)]] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[1:-2] |= (data[1:-1] == 0x20) & is_visible[2:]
    return is_boundary
