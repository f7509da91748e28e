"""Token ids of many texts by a byte-level BPE vocabulary file.

Under the vocabulary's split pattern, no token reaches across a space that
comes before a visible character. So each such space starts a unit that has
the same tokens wherever it comes, and each different unit of a chunk of texts
is encoded once.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import numpy as np
import tiktoken

from souk.llm.text_arrays import Texts, byte_class, run_hashes, spread

#: The split pattern of byte-level BPE vocabularies with contractions, words, numbers and signs.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes that only visible characters begin with: ASCII signs, and Latin to Arabic letters.
_VISIBLE = byte_class([*range(0x21, 0x7F), *range(0xC3, 0xE0)])


def _bytes_of_signs() -> dict[str, int]:
    """The printable signs by which vocabulary files write bytes."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder:
    """Encodes texts by the contents of a ``tokenizers`` file that holds such a vocabulary."""

    def __init__(self, file: str):
        described = json.loads(file)
        if described["model"]["type"] != "BPE" or described["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("only byte-level BPE vocabularies can be read")
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        signs = _bytes_of_signs()
        ranks = {bytes(signs[c] for c in token): rank for token, rank in described["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self._size = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for token, rank in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
            self._size[rank] = len(token)

    def _ids(self, text: str) -> np.ndarray:
        ids = self._encoding.encode(text, allowed_special="all") if self._special.search(text) else self._encoding.encode_ordinary(text)
        return np.frombuffer(array("I", ids), np.uint32)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts on end, and where each text's begin."""
        data = texts.data
        begins = np.zeros(len(data) + 1, bool)
        begins[:-2] = (data[:-1] == 0x20) & _VISIBLE[data[1:]]
        apart = np.unique(texts.offset[:-1][np.diff(texts.offset) > 0])
        apart = apart[~begins[apart]]  # these have no space before them, and so are encoded alone
        begins[apart] = True
        start = np.flatnonzero(begins[:-1])
        end = np.append(start[1:], len(data))[: len(start)]
        code = run_hashes(data, start, end)
        _, first, unit = np.unique(code, return_index=True, return_inverse=True)
        alone = np.isin(start[first], apart)
        order = np.argsort(alone, kind="stable")
        joined, size = first[order[: int((~alone).sum())]], (end - start)[first[order]]
        ids = [self._ids(data[spread(start[joined], end[joined])].tobytes().decode())]
        ids += [self._ids(data[start[k] : end[k]].tobytes().decode()) for k in first[order[len(joined) :]]]
        ids = np.concatenate(ids)
        edges = np.searchsorted(np.concatenate(([0], np.cumsum(self._size[ids]))), np.concatenate(([0], np.cumsum(size))))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        at = place[unit]
        tokens = np.concatenate(([0], np.cumsum((edges[1:] - edges[:-1])[at])))
        return ids[spread(edges[at], edges[at + 1])], tokens[np.searchsorted(start, texts.offset)]


@lru_cache(2)
def encoder(file: str) -> Encoder:
    """One encoder for each file's contents and process."""
    return Encoder(file)
