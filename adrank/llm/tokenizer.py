"""Batch tokenization with a cache of token ids for each distinct word.

A byte-level BPE tokenizer first splits text into pre-tokens and never merges across them. No
pre-token spans a transition from a visible character to whitespace or from a letter to a
non-letter, and none depends on the text beyond such a boundary. Splitting text into *words* at
these boundaries therefore preserves its token ids. Most words repeat, so cache lookups are
several times faster than encoding whole texts.
"""

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adrank.llm.text import null_to_empty

_MEMO_BYTES = 64 << 20
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
_WORDS_PER_CALL = 8192


def get_tokenizer_path(
    name: str = "byte_bpe_50k.json", folder: str | None = None
) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encodable_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(null_to_empty("text")).alias("text")


def serialize_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize the ids between consecutive offsets as binary values of little-endian uint32."""
    arrays = [(4 * offsets).astype(np.int64), ids.astype("<u4", copy=False)]
    buffers = [None, *map(pa.py_buffer, arrays)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each item's start offset, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def split_into_chunks(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Split spans into chunks of at most ``size``; return chunk offsets and counts per span."""
    counts = -(-np.diff(offsets) // size)
    starts = np.repeat(offsets[:-1] - size * sizes_to_offsets(counts)[:-1], counts)
    return np.append(starts + size * np.arange(len(starts)), offsets[-1]), counts


class Encoder:
    """A caching encoder for a ``tokenizers`` file. Special tokens are encoded as plain text.

    Text is split into words only for plain byte-level tokenizers; otherwise each text is one word.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._can_cut = _is_plain_byte_level(json.loads(self._tokenizer.to_str()))
        self._forget()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` after each text, and per-text offsets."""
        words, word_offsets = self.split(texts)
        ids = self.word_ids(words)
        offsets = ids.offsets.to_numpy()[word_offsets]
        terminated_ids = np.insert(ids.flatten().to_numpy(), offsets[1:], end_id)
        return terminated_ids, offsets + np.arange(len(offsets))

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of words and each text's offset into that array."""
        _, offset_buffer, data_buffer = (
            texts := texts.cast(pa.large_string())
        ).buffers()
        bounds = np.frombuffer(
            offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        data = np.frombuffer(data_buffer, np.uint8)[bounds[0] : bounds[-1]]
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._can_cut:
            is_boundary[1:-1] = _find_word_boundaries(data)
        is_boundary[bounds - bounds[0]] = True
        splits = np.flatnonzero(is_boundary) + bounds[0]
        words = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), data_buffer
        )
        return words, np.searchsorted(splits, bounds)

    def word_ids(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token ids for each word, encoding only the cache misses."""
        if self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._forget()
        dict_array = words.dictionary_encode()
        # Build the hash table from the batch because it is smaller than the cache.
        matches = (
            pc.index_in(self._words, value_set=dict_array.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[matches[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._remember(dict_array.dictionary.take(misses))
        return self._ids.take(cache_indices).take(dict_array.indices)

    def _remember(self, words: pa.Array) -> None:
        ids = [self._ids]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words.slice(start, _WORDS_PER_CALL).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        self._words, self._ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays(ids)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> Encoder:
    """Return this worker process's encoder, whose word cache is reused across tasks."""
    # Disable tokenizer parallelism by default because Spark allocates one core to the task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of word boundaries between adjacent UTF-8 bytes."""
    # Mark the last byte of each character that cannot be whitespace. All non-ASCII whitespace
    # starts with the lead byte C2, E1, E2 or E3.
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] > 0xC2) & (data[:-1] < 0xE0)
    is_visible[2:] |= (data[:-2] == 0xE0) | (data[:-2] > 0xE3)
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    return (is_visible[:-1] & is_space[1:]) | (
        is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and config["normalizer"] is None
        and all(token["special"] for token in config["added_tokens"])
    )
