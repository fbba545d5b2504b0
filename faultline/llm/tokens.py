"""Encode text as token ids with the ``tokenizers`` library.

Most words in a batch are duplicates. For a byte-level BPE, texts are therefore split at guaranteed
pre-tokenizer boundaries, and each distinct segment is encoded once. The resulting ids are identical
to those from encoding each text in full, which is the fallback for all other tokenizers.
"""

import json
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain
from pathlib import Path
from string import ascii_letters
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from faultline.llm.batches import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    iter_text_batch_slices,
)

_BATCH_BYTES = 32 << 20
_SCAN_BYTES = 1 << 20
_CALL_BYTES = 64 << 10
_PIECES_PER_LINE = 256

# Byte flags for finding split points. No two-byte UTF-8 character from U+00C0 up is whitespace.
_LETTER, _OPENS_WORD, _ENDS_WORD = 1, 2, 4
_BYTE_KINDS = np.zeros(256, np.uint8)
_BYTE_KINDS[list(ascii_letters.encode())] = _LETTER | _OPENS_WORD
_BYTE_KINDS[0xC3:0xE0] = _OPENS_WORD
_BYTE_KINDS[list(b".,;:!?\n")] = _ENDS_WORD


class EncodedDocuments(NamedTuple):
    """A batch of tokenized documents. Document ``i`` is ``ids[offsets[i]:offsets[i + 1]]``."""

    doc_ids: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer definition that is shipped to tasks, plus the end-of-document id."""

    definition: str = field(repr=False)
    end_id: int
    size: int
    cuts_at_words: bool

    @classmethod
    def load(cls, filename: str, end_id: int, folder: str | None = None) -> Self:
        """Load a tokenizer JSON file from ``folder``, which defaults to ``$TOKENIZER_DIR``.

        Truncation and padding are disabled.
        """
        tokenizer = Tokenizer.from_file(
            str(Path(folder or os.environ["TOKENIZER_DIR"], filename))
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        size = max(end_id, *tokenizer.get_vocab().values()) + 1
        definition = tokenizer.to_str()
        return cls(
            definition, end_id, size, _supports_word_splitting(json.loads(definition))
        )

    @property
    def dtype(self) -> np.dtype:
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")


def encode_documents(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[EncodedDocuments]:
    """Tokenize a partition's documents in order, appending the end token to each.

    Each batch must have a ``doc_id`` column and a non-null ``text`` column.
    """
    encoder = None
    for batch in batches:
        encoder = encoder or _Encoder(vocabulary)
        for batch_slice in iter_text_batch_slices(batch["text"], _BATCH_BYTES):
            doc_ids = batch["doc_id"][batch_slice]
            for token_ids, offsets in encoder.encode(batch["text"][batch_slice]):
                n_docs = len(offsets) - 1
                terminated_ids = np.insert(token_ids, offsets[1:], vocabulary.end_id)
                yield EncodedDocuments(
                    doc_ids[:n_docs], terminated_ids, offsets + np.arange(n_docs + 1)
                )
                doc_ids = doc_ids[n_docs:]


def _supports_word_splitting(definition: dict) -> bool:
    """Return whether this is a plain byte-level BPE, whose tokens never span a safe split point."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens_are_safe = all(
        re.fullmatch(r"<[\w|/]+>", token["content"], re.ASCII)
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in definition["added_tokens"]
    )
    return (
        added_tokens_are_safe
        and definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not (model["dropout"] or model["continuing_subword_prefix"])
        and not model["end_of_word_suffix"]
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the byte offsets where it is safe to split.

    These are before a word's leading space, and between a letter and punctuation or a newline.
    """
    byte_flags = _BYTE_KINDS[data]
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[:-2] = (data[:-1] == ord(" ")) & (byte_flags[1:] & _OPENS_WORD > 0)
    split_mask[1:-1] |= (byte_flags[:-1] & _LETTER > 0) & (byte_flags[1:] == _ENDS_WORD)
    return split_mask


class _Encoder:
    """Per-task tokenizer that encodes texts as a flat array of token ids plus offsets."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Disable tokenizer parallelism by default because each Spark task gets one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        token_to_id = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(vocabulary.size, np.int32)
        self._token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Encode ``texts`` in consecutive chunks, deduplicating segments across chunks."""
        chunks = [
            texts[batch_slice]
            for batch_slice in iter_text_batch_slices(texts, _SCAN_BYTES)
        ]
        if not (self._vocabulary.cuts_at_words and to_bytes_and_offsets(texts)[0].size):
            yield from map(self._encode_whole, chunks)
            return
        segments, text_offsets_by_chunk = zip(*map(self._cut, chunks))
        segments = pa.chunked_array(segments).dictionary_encode().combine_chunks()
        encoded_dictionary = self._encode_pieces(segments.dictionary)
        indices = segments.indices
        for text_offsets in text_offsets_by_chunk:
            encoded = encoded_dictionary.take(indices[: text_offsets[-1]])
            yield encoded.values.to_numpy(), encoded.offsets.to_numpy()[text_offsets]
            indices = indices[text_offsets[-1] :]

    @staticmethod
    def _cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split ``texts`` and return all segments with the index of each text's first segment."""
        data, offsets = to_bytes_and_offsets(texts)
        split_mask = _find_safe_split_points(data)
        split_mask[offsets] = True
        split_offsets = np.flatnonzero(split_mask)
        return to_binary_array(data, split_offsets), np.searchsorted(
            split_offsets, offsets
        )

    def _encode_pieces(self, segments: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each segment.

        Adjacent segments that meet at a safe split point are tokenized as one string.
        """
        data, offsets = to_bytes_and_offsets(segments)
        break_mask = ~_find_safe_split_points(data)[offsets]
        break_mask[::_PIECES_PER_LINE] = True
        token_ids, _ = self._encode_whole(
            to_binary_array(data, offsets[break_mask]).cast(pa.large_string())
        )
        token_offsets = lengths_to_offsets(self._token_bytes[token_ids])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_offsets, offsets), token_ids
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_arrays = [np.empty(0, self._vocabulary.dtype)]
        lengths = []
        for batch_slice in iter_text_batch_slices(texts, _CALL_BYTES):
            text_batch = texts[batch_slice].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                text_batch, add_special_tokens=False
            )
            lengths += map(len, encodings)
            flat_ids = chain.from_iterable(encoding.ids for encoding in encodings)
            id_arrays.append(np.fromiter(flat_ids, self._vocabulary.dtype))
        return np.concatenate(id_arrays), lengths_to_offsets(lengths)
