"""Single-machine reference implementations of the corpus operators."""

import os
import re
import struct
import zlib
from fractions import Fraction
from functools import cache
from itertools import cycle
from string import ascii_lowercase, ascii_uppercase

from tokenizers import Tokenizer
from xxhash import xxh64_intdigest


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")


@cache
def token_ids(
    text: str | None, end_id: int, name: str = "byte_bpe_50k.json"
) -> list[int]:
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def id_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def checksum(ids: list[int]) -> int:
    return zlib.crc32(id_bytes(ids))


def lower(text: str) -> str:
    return text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash(text: str | None, shingle_size: int = 3) -> int:
    words = split_words(lower(text or ""))
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    shingles = (" ".join(words[start : start + shingle_size]) for start in starts)
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    bits = (
        "1" if 2 * column.count("1") > len(hashes) else "0" for column in zip(*hashes)
    )
    return int("".join(bits) or "0", 2)


def components(fingerprints: dict[int, int], max_distance: int) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, by comparing all pairs."""
    component_ids = {}
    for root in sorted(fingerprints):
        frontier = [] if root in component_ids else [root]
        component_ids.setdefault(root, root)
        while frontier:
            current_hash = fingerprints[frontier.pop()]
            for node, node_hash in fingerprints.items():
                if (
                    node not in component_ids
                    and (current_hash ^ node_hash).bit_count() <= max_distance
                ):
                    component_ids[node] = root
                    frontier.append(node)
    return component_ids


def mix_targets(sizes: dict, weights: tuple = (1, 2, 3), max_copies: int = 3) -> dict:
    """Compute each source's target size by repeatedly capping and redistributing the excess."""
    active_weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle(weights))
    )
    targets = {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        shares = {
            name: Fraction(remaining * w, sum(active_weights.values()))
            for name, w in active_weights.items()
        }
        capped = [
            name for name, share in shares.items() if share > max_copies * sizes[name]
        ]
        if not capped:
            return {name: float(target) for name, target in (targets | shares).items()}
        for name in capped:
            targets[name] = max_copies * sizes[name]
            del active_weights[name]
