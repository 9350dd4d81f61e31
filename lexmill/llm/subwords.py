"""Subword tokenization with a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from lexmill.llm.texts import TokenizedTexts, join_strings, lengths_to_offsets, ranges

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
ID_TYPE = np.dtype("<u2")

# BPE merging is quadratic in pre-token length, so very long words are split into several chunks.
_PRETOKENIZE_PATTERN = " ?[^ ]{1,64}"


def read_vocabulary(path: str | None = None) -> dict[bytes, int]:
    """Read token ids from a tiktoken rank file.

    Defaults to the multilingual vocabulary in ``TOKENIZER_DIR``. Only the driver needs the file.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("pass the path of a rank file or set TOKENIZER_DIR")
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    entries = (line.rpartition(b" ") for line in file.read_bytes().splitlines() if line)
    vocabulary = {base64.b64decode(token): int(rank) for token, _, rank in entries}
    if max(vocabulary.values()) >= np.iinfo(ID_TYPE).max:
        raise ValueError(f"{file} has more ids than fit two bytes")
    return vocabulary


def word_start_mask(vocabulary: dict[bytes, int]) -> np.ndarray:
    """Return a mask of the token ids that start a word, with an extra entry for end-of-text."""
    mask = np.zeros(max(vocabulary.values()) + 2, bool)
    mask[[i for token, i in vocabulary.items() if token.startswith(b" ")]] = True
    return mask


class SubwordEncoder:
    """BPE encoder that prefixes each word with a space and encodes each distinct word only once."""

    def __init__(self, vocabulary: dict[bytes, int]) -> None:
        self._bpe = tiktoken.Encoding(
            "words",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=vocabulary,
            special_tokens={},
        )
        self._starts_word = word_start_mask(vocabulary)

    def encode(self, words: TokenizedTexts) -> pa.BinaryArray:
        """Return the token ids of each text, packed into bytes."""
        joined_words = " " + join_strings(words.distinct, b" ").decode(errors="replace")
        subword_ids = self._bpe.encode_to_numpy(
            joined_words, disallowed_special=()
        ).astype(ID_TYPE)
        starts = np.flatnonzero(self._starts_word[subword_ids])
        lengths = np.diff(starts, append=len(subword_ids))
        ids = subword_ids[ranges(starts[words.codes], lengths[words.codes])]
        offsets = (
            lengths_to_offsets(words.per_text(lengths).astype(np.int64))
            * ID_TYPE.itemsize
        )
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.binary(), words.n_texts, buffers)


def unpack(packed: pa.BinaryArray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each text and return the concatenated token ids and per-text lengths."""
    lengths = pc.binary_length(packed).to_numpy() // ID_TYPE.itemsize
    ids = np.frombuffer(join_strings(packed), ID_TYPE)
    return np.insert(ids, np.cumsum(lengths), end_id), lengths + 1
