"""Vectorized word tokenization, script detection and character n-gram hashing."""

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from faultline.llm.batches import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
)

# The Unicode blocks of each script, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF), (0x2D00, 0x2D2F)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# Script ID 0 is for word separators, and ID 1 is for letters outside the ranges above.
NUM_SCRIPTS = len(SCRIPT_RANGES) + 2
NGRAM_ORDERS = 4
NGRAM_BITS = 17

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Alphabet(NamedTuple):
    """Lookup tables from code point to script ID and lowercase code point."""

    scripts: np.ndarray
    lower: np.ndarray


class Words(NamedTuple):
    """Dictionary-encoded words in text order. Word ``i`` is ``distinct[numbers[i]]``."""

    distinct: pa.Array
    distinct_scripts: np.ndarray
    numbers: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray


@cache
def unicode_alphabet() -> Alphabet:
    code_points = range(sys.maxunicode + 1)
    scripts = np.ones(len(code_points), np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 2):
        for first, last in ranges:
            scripts[first : last + 1] = script_id
    scripts *= np.fromiter(
        (unicodedata.category(chr(cp))[0] in "LM" for cp in code_points), bool
    )
    return Alphabet(
        scripts, np.fromiter((ord(chr(cp).lower()[0]) for cp in code_points), "<u4")
    )


def split_words(texts: pa.Array, alphabet: Alphabet) -> Words:
    """Tokenize non-null texts into lowercase runs of letters and marks from a single script.

    ``starts`` and ``lengths`` are in characters, relative to each text. Texts without letters
    produce no words.
    """
    texts = pc.if_else(pc.match_substring_regex(texts, r"\pL"), texts, "")
    text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    code_points = np.frombuffer(
        str(to_bytes_and_offsets(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    code_points = alphabet.lower[code_points]
    scripts = alphabet.scripts[code_points]

    is_boundary = np.ones(len(code_points) + 1, bool)
    is_boundary[1:-1] = scripts[1:] != scripts[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = scripts[boundaries[:-1]] > 0
    starts = boundaries[:-1][is_word]
    lengths = np.diff(boundaries)[is_word]

    encoded = (
        to_binary_array(code_points, boundaries).filter(is_word).dictionary_encode()
    )
    word_ids = encoded.indices.to_numpy()
    distinct_scripts = np.zeros(len(encoded.dictionary), np.uint8)
    distinct_scripts[word_ids] = scripts[starts]
    words_per_text = np.diff(np.searchsorted(starts, text_offsets))
    starts -= np.repeat(text_offsets[:-1], words_per_text)
    return Words(
        encoded.dictionary, distinct_scripts, word_ids, starts, lengths, words_per_text
    )


def hash_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word IDs and hashes for each n-gram order, treating word boundaries as characters."""
    data, offsets = to_bytes_and_offsets(vocabulary)
    offsets = offsets // 4
    padded = np.pad(np.insert(data.view("<u4"), offsets[:-1], 0), (0, NGRAM_ORDERS))
    sizes = np.diff(offsets) + 1
    word_ids = np.repeat(np.arange(len(sizes)), sizes)
    remaining_chars = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(word_ids))
    hashes = np.ones(len(word_ids), np.uint64)
    for char_offset in range(NGRAM_ORDERS):
        hashes += padded[char_offset : char_offset + len(word_ids)]
        hashes *= _HASH_MULTIPLIER
        in_bounds = remaining_chars >= char_offset
        yield word_ids[in_bounds], (hashes[in_bounds] >> (64 - NGRAM_BITS)).view(
            np.int64
        )
