"""Binary shard format that packs token ids at the minimum bit width for their vocabulary.

All numbers are little-endian, and ids are packed least significant bit first. The layout is:

- blocks of ``block_tokens`` ids (the last may be shorter), each padded to a byte boundary;
- the byte offset of each block, followed by the end offset of the last block (int64);
- the CRC-32 of each block (int64);
- the token offset of each document, followed by the end offset of the last document (int64);
- each document's id (int64), then a null mask with one byte per document (1 if the id is null);
- a trailer: ``bits``, ``block_tokens``, the block and document counts, and a file signature.
"""

import struct
import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from faultline.llm.batches import lengths_to_offsets
from faultline.llm.tokens import EncodedDocuments

_SIGNATURE = b"TOKBITS1"
_TRAILER_FORMAT = "<IIQQ8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)
# 64 ids of any bit width fill whole 64-bit words, so the bit shift repeats every 64 ids.
_LANES = 64


def bits_per_token(vocabulary_size: int) -> int:
    return max(1, (vocabulary_size - 1).bit_length())


def pack_bits(token_ids: np.ndarray, bits: int) -> bytes:
    """Pack ``token_ids`` contiguously, using ``bits`` bits per id."""
    lanes = (
        np.pad(token_ids, (0, -len(token_ids) % _LANES))
        .reshape(-1, _LANES)
        .T.astype("<u8", order="C")
    )
    words = np.zeros((bits, lanes.shape[1]), "<u8")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * bits, 64)
        words[word] |= values << shift
        if shift + bits > 64:
            words[word + 1] |= values >> (64 - shift)
    return words.T.tobytes()[: (len(token_ids) * bits + 7) // 8]


def unpack_bits(packed: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack ``count`` token ids from the output of :func:`pack_bits`."""
    padded = packed + bytes(-len(packed) % (8 * bits))
    words = np.frombuffer(padded, "<u8").reshape(-1, bits).T.copy()
    lanes = np.empty((_LANES, words.shape[1]), "<u4")
    for lane in range(_LANES):
        word, shift = divmod(lane * bits, 64)
        values = words[word] >> shift
        if shift + bits > 64:
            values |= words[word + 1] << (64 - shift)
        lanes[lane] = values & ((1 << bits) - 1)
    return lanes.T.ravel()[:count]


def write_shard(
    file: pa.NativeFile,
    documents: Iterable[EncodedDocuments],
    bits: int,
    block_tokens: int,
) -> tuple[pa.Array, int]:
    """Stream one or more documents to ``file`` and return their ids and total token count."""
    doc_ids = []
    doc_lengths = []
    block_sizes = []
    checksums = []

    def write_blocks(token_ids: np.ndarray) -> None:
        for start in range(0, len(token_ids), block_tokens):
            block = pack_bits(token_ids[start : start + block_tokens], bits)
            block_sizes.append(file.write(block))
            checksums.append(zlib.crc32(block))

    buffer = np.empty(0, np.uint8)
    for batch in documents:
        doc_ids.append(
            pa.concat_arrays([batch.doc_ids])
        )  # Copy so the text buffers can be freed.
        doc_lengths.append(np.diff(batch.offsets))
        buffer = np.concatenate([buffer, batch.ids])
        full_blocks, buffer = np.split(
            buffer, [len(buffer) - len(buffer) % block_tokens]
        )
        write_blocks(full_blocks)
    write_blocks(buffer)

    doc_ids = pa.concat_arrays(doc_ids)
    doc_offsets = lengths_to_offsets(np.concatenate(doc_lengths))
    for section in (
        lengths_to_offsets(block_sizes),
        checksums,
        doc_offsets,
        doc_ids.fill_null(0),
    ):
        file.write(np.asarray(section, "<i8").tobytes())
    file.write(np.asarray(doc_ids.is_null()).tobytes())
    trailer_fields = bits, block_tokens, len(block_sizes), len(doc_ids)
    file.write(struct.pack(_TRAILER_FORMAT, *trailer_fields, _SIGNATURE))
    return doc_ids, int(doc_offsets[-1])


class ShardReader:
    """Random-access reader for an open shard. Loads the index up front and tokens on demand."""

    def __init__(self, file: pa.NativeFile) -> None:
        index_end = file.size() - _TRAILER_BYTES
        trailer = file.read_at(_TRAILER_BYTES, index_end) if index_end >= 0 else b""
        if not trailer.endswith(_SIGNATURE):
            raise ValueError("Not a complete token shard")
        self.bits, self._block_tokens, n_blocks, n_docs, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        section_ends = np.cumsum([n_blocks + 1, n_blocks, n_docs + 1, n_docs])
        index = file.read_at(
            8 * section_ends[-1] + n_docs, index_end - 8 * section_ends[-1] - n_docs
        )
        sections = np.split(
            np.frombuffer(index, "<i8", section_ends[-1]), section_ends[:-1]
        )
        self._block_offsets, self._checksums, self.doc_offsets, doc_ids = sections
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(index, bool, offset=8 * section_ends[-1])
        )
        self._file = file

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start < stop <= self.doc_offsets[-1]:
            raise IndexError(f"Tokens {start} to {stop} of {self.doc_offsets[-1]}")
        first_block, offset_in_block = divmod(start, self._block_tokens)
        blocks = map(
            self._block, range(first_block, (stop - 1) // self._block_tokens + 1)
        )
        return np.concatenate(list(blocks))[
            offset_in_block : offset_in_block + stop - start
        ]

    def _block(self, block_index: int) -> np.ndarray:
        start, stop = self._block_offsets[block_index : block_index + 2]
        packed = self._file.read_at(stop - start, start)
        if zlib.crc32(packed) != self._checksums[block_index]:
            raise ValueError(f"Block {block_index} of the token shard is damaged")
        return unpack_bits(packed, self.bits, self._block_tokens)
