"""Encode text with the ``tokenizers`` library, caching the token ids of each distinct word."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from mailtide.llm.arrays import HashGroups, sizes_to_offsets, concat_ranges
from mailtide.llm.corpus import slice_texts
from mailtide.llm.words import Words, text_bytes

_SLOT_BITS = 22
_MAX_REMEMBERED_IDS = 8 << 20
_WORDS_PER_CALL = 128
# Uncached words are encoded in batches, joined by this separator.
_SEPARATOR = "\x01"
_PROBE_TEXT = " It's  a\tTest,\n\nof 12 wörds.\r\n WHY?! one; two: more#$%&* x "

# The concatenated token ids of a batch of texts, and the offsets of the text boundaries.
_Encoded = tuple[np.ndarray, np.ndarray]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts without special tokens and appends ``end_id`` to each.

    The tokenizer definition is embedded, so executors do not need the file. If the tokenizer
    lowercases, drops whitespace and splits letters from punctuation, a text's ids are the
    concatenation of its words' ids. Each worker then caches words in a fixed-size table keyed by
    64-bit hash. A probe text checks for this behavior; other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_path: str, end_id: int):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._end_id = end_id

    def encode(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        ids = [np.zeros(0, np.uint32)]
        sizes = [np.zeros(0, np.int64)]
        for batch in slice_texts(texts):
            if self._goes_by_word:
                self._memory.make_room()
                batch_ids, offsets = self._recall(texts[batch], self._new_forms)
            else:
                batch_ids, offsets = self._whole(_decode_texts(texts[batch]))
            ids.append(np.insert(batch_ids, offsets[1:], self._end_id))
            sizes.append(np.diff(offsets) + 1)
        return np.concatenate(ids), np.concatenate(sizes)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def _memory(self) -> _WordCache:
        return _WordCache()

    @cached_property
    def _divider(self) -> np.ndarray:
        return self._whole([_SEPARATOR])[0]

    @cached_property
    def _goes_by_word(self) -> bool:
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        if len(self._divider) != 1 or any(
            token[0].isalpha() or " " in token for token in added_tokens
        ):
            return False
        per_word_ids, _ = self._recall(pa.array([_PROBE_TEXT]), self._new_forms)
        return np.array_equal(per_word_ids, self._whole([_PROBE_TEXT])[0])

    def _whole(self, texts: list[str]) -> _Encoded:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return _flatten_ids([encoding.ids for encoding in encodings])

    def _recall(
        self, texts: pa.Array, encode_misses: Callable[[pa.Array], _Encoded]
    ) -> _Encoded:
        """Encode word by word from the cache, passing distinct uncached words to ``encode_misses``."""
        words = Words(texts)
        starts, sizes, misses = self._memory.look_up(words.hashes)
        miss_groups = HashGroups(words.hashes[misses])
        ids, offsets = encode_misses(
            words.take(misses[miss_groups.first]).view(pa.large_string())
        )
        starts[misses] = miss_groups.spread(
            self._memory.add(miss_groups.hashes, ids, offsets)
        )
        sizes[misses] = miss_groups.spread(np.diff(offsets))
        return (
            self._memory.ids[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes)[words.offsets],
        )

    def _new_forms(self, words: pa.Array) -> _Encoded:
        """Normalize words and retry the cache lookup.

        Many misses differ from a cached word only in case or trailing punctuation.
        """
        separated = pc.replace_substring_regex(
            words, r"([A-Za-z])([.,!?;:#$%&*]+)$", r"\1 \2"
        )
        is_ascii = pc.match_substring_regex(separated, "^[A-Za-z]+( |$)")
        return self._recall(
            pc.if_else(is_ascii, pc.ascii_lower(separated), separated), self._new_words
        )

    def _new_words(self, words: pa.Array) -> _Encoded:
        """Encode uncached words.

        Words made of lowercase ASCII letters need no normalization or pre-tokenization, so they are
        passed directly to the model.
        """
        is_plain = pc.match_substring_regex(words, "^[a-z]+$").to_numpy(
            zero_copy_only=False
        )
        tokenized = map(
            self._tokenizer.model.tokenize, _decode_words(words.filter(is_plain))
        )
        plain_ids, plain_offsets = _flatten_ids(
            [[token.id for token in tokens] for tokens in tokenized]
        )
        other_ids, other_offsets = self._many_at_once(
            _decode_words(words.filter(~is_plain))
        )
        offsets = np.append(plain_offsets[:-1], other_offsets + len(plain_ids))
        inverse_order = np.argsort(np.argsort(~is_plain, kind="stable"))
        sizes = np.diff(offsets)[inverse_order]
        return np.append(plain_ids, other_ids)[
            concat_ranges(offsets[inverse_order], sizes)
        ], sizes_to_offsets(sizes)

    def _many_at_once(self, words: list[str]) -> _Encoded:
        batches = (
            words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        ids, _ = self._whole(
            [f" {_SEPARATOR} ".join([*batch, ""]) for batch in batches]
        )
        separator_positions = np.flatnonzero(ids == self._divider[0])
        if len(separator_positions) != len(words):
            return self._whole(words)
        return np.delete(ids, separator_positions), np.append(
            0, separator_positions - np.arange(len(separator_positions))
        )


class _WordCache:
    """Maps hashes of recent words to their token ranges in ``ids``. The cache is reset when full."""

    def __init__(self) -> None:
        self._slots = np.zeros((1 << _SLOT_BITS, 2), np.uint64)
        self.ids = np.empty(_MAX_REMEMBERED_IDS, np.uint32)
        self._used = 0

    def make_room(self) -> None:
        if self._used > _MAX_REMEMBERED_IDS:
            self._slots[:], self._used = 0, 0

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's start offset and token count, and the indices of the cache misses."""
        entries = self._slots.take((hashes >> (64 - _SLOT_BITS)).view(np.int64), axis=0)
        packed_ranges = entries[:, 1].view(np.int64)
        return (
            packed_ranges >> 32,
            packed_ranges & 0xFFFFFFFF,
            np.flatnonzero(entries[:, 0] != hashes),
        )

    def add(
        self, hashes: np.ndarray, ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Cache new words and return the start offset of each word's token ids."""
        starts = offsets[:-1] + self._used
        new_size = self._used + len(ids)
        if new_size > len(self.ids):
            self.ids = np.resize(self.ids, new_size)
        self.ids[self._used : new_size], self._used = ids, new_size
        packed_ranges = (starts << 32 | np.diff(offsets)).view(np.uint64)
        self._slots[hashes >> (64 - _SLOT_BITS)] = np.column_stack(
            [hashes, packed_ranges]
        )
        return starts


def _decode_texts(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.binary()).to_pylist()
    ]


def _decode_words(words: pa.Array) -> list[str]:
    return text_bytes(words, end=b" ")[0].decode(errors="replace").split(" ")[:-1]


def _flatten_ids(ids: list[list[int]]) -> _Encoded:
    offsets = sizes_to_offsets(list(map(len, ids)))
    return np.fromiter(chain.from_iterable(ids), np.uint32, offsets[-1]), offsets
