"""Token ids of whole texts, computed batch by batch inside Spark tasks.

A byte-level BPE tokenizer first cuts a text into words with their leading
space and then encodes each word by itself. Corpora repeat their words, so
`Encoder` cuts a batch of texts at single spaces, encodes every distinct word
once with the tokenizers library and puts the ids together again. Texts in
which a cut could fall inside a run of white space are encoded directly. The
ids equal those of `Tokenizer.encode(text, add_special_tokens=False)`.
"""

from __future__ import annotations

import os
import sys
from itertools import chain, repeat
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
#: A space that has white space before it and white space or nothing behind it.
_UNSAFE = f"{_SPACE} (?:{_SPACE}|$)".replace("(?:", "(")


class Encoder:
    """Encodes Arrow string arrays with one tokenizer file.

    `cache_words` bounds the number of remembered words, and so the memory of
    a task. A full memory keeps the words that came up in several batches;
    what it forgets costs time but no results.
    """

    def __init__(self, tokenizer_file: str, cache_words: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        space = self._tokenizer.encode(" ", add_special_tokens=False).tokens[0]
        self._opens = np.zeros(self._tokenizer.get_vocab_size(), dtype=bool)
        self._opens[[k for name, k in self._tokenizer.get_vocab().items() if name.startswith(space)]] = True
        self._cache_words = cache_words
        self._start()

    def _start(self, room: int = 1 << 16) -> None:
        self._slots: dict[str, int] = {}
        self._ids = np.zeros(room, dtype=np.uint32)
        self._starts = np.zeros(room, dtype=np.int64)
        self._sizes = np.zeros(room, dtype=np.int64)
        self._batches = np.zeros(room, dtype=np.int32)
        self._used = 0

    def _forget(self) -> None:
        """Keep only words seen in several batches, or none if those fill half the memory by themselves."""
        again = np.flatnonzero(self._batches[: len(self._slots)] > 1)
        if len(again) > self._cache_words // 2:
            again = again[:0]
        chosen, sizes = set(again.tolist()), self._sizes[again]
        words = [w for w, slot in self._slots.items() if slot in chosen]  # in the order of their slots
        ends = np.cumsum(sizes)
        ids = self._ids[np.repeat(self._starts[again] - ends + sizes, sizes) + np.arange(sizes.sum())]
        self._start(max(1 << 16, len(ids)))
        self._slots.update(zip(words, range(len(words))))
        self._ids[: len(ids)], self._used = ids, len(ids)
        self._starts[: len(words)], self._sizes[: len(words)] = ends - sizes, sizes

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of `words`, one behind the other, and the number of ids of each."""
        found = [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        return np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=int(sizes.sum())), sizes

    def _encoded_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As `_encoded`, for words that start with their only space and have no other white space at their ends: they are encoded as one text."""
        ids = np.array(self._tokenizer.encode_batch_fast(["".join(words)], add_special_tokens=False)[0].ids, dtype=np.uint32)
        starts = np.flatnonzero(self._opens[ids])
        if len(starts) != len(words):
            return self._encoded(words)
        return ids, np.diff(np.append(starts, len(ids)))

    def _remember(self, words: list[str]) -> None:
        alone = {w for w in words if w[:1] != " " or w[1:2].isspace() or w[-1].isspace()}
        together = [w for w in words if w not in alone]
        for kind, encoded in ((together, self._encoded_together), (list(alone), self._encoded)):
            for k in range(0, len(kind), 4_000):
                part = kind[k : k + 4_000]
                flat, sizes = encoded(part)
                first, end = len(self._slots), self._used + len(flat)
                if end > len(self._ids):
                    self._ids = np.resize(self._ids, max(end, 2 * len(self._ids)))
                if first + len(part) > len(self._starts):
                    room = max(first + len(part), 2 * len(self._starts))
                    self._starts, self._sizes, self._batches = (np.resize(x, room) for x in (self._starts, self._sizes, self._batches))
                self._ids[self._used : end] = flat
                self._starts[first : first + len(part)] = self._used + np.cumsum(sizes) - sizes
                self._sizes[first : first + len(part)] = sizes
                self._batches[first : first + len(part)] = 0
                self._slots.update(zip(part, range(first, first + len(part))))
                self._used = end

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of `texts` in one array, and the number of ids of each text. A null text has none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        unsafe = pc.match_substring_regex(texts, _UNSAFE).to_numpy(zero_copy_only=False)
        pieces = pc.split_pattern(pc.if_else(pa.array(unsafe), "", texts), " ")
        bounds = pieces.offsets.to_numpy()
        # Behind the first piece of a text, each piece keeps the space before it.
        flat = pieces.flatten().dictionary_encode()
        codes = flat.indices.to_numpy().astype(np.int64)
        leads = np.ones(len(codes), dtype=np.int64)
        leads[bounds[:-1] - bounds[0]] = 0
        codes = codes * 2 + leads
        names = flat.dictionary.to_numpy(zero_copy_only=False).tolist()
        seen = np.zeros(2 * len(names), dtype=bool)
        seen[codes] = True
        kinds = np.flatnonzero(seen)
        words = [" " + names[k >> 1] if k & 1 else names[k >> 1] for k in kinds.tolist()]
        if len(self._slots) + len(words) > self._cache_words:
            self._forget()
        found = np.fromiter(map(self._slots.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        missing = np.flatnonzero(found < 0)
        new = [words[k] for k in missing.tolist()]
        self._remember(new)
        found[missing] = np.fromiter(map(self._slots.__getitem__, new), dtype=np.int64, count=len(new))
        slot_of = np.zeros(2 * len(names), dtype=np.int64)
        slot_of[kinds] = found
        self._batches[slot_of[kinds]] += 1
        slots = slot_of[codes]
        sizes = self._sizes[slots]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._ids[np.repeat(self._starts[slots] - ends[:-1], sizes) + np.arange(ends[-1])]
        counts = np.diff(ends[bounds - bounds[0]])
        if not unsafe.any():
            return ids, counts
        parts, cuts = np.split(ids, np.cumsum(counts)[:-1]), np.flatnonzero(unsafe)
        for k in cuts.tolist():  # one at a time: the library keeps much memory for each id
            parts[k] = np.asarray(self._tokenizer.encode(texts[k].as_py(), add_special_tokens=False).ids, dtype=np.uint32)
        counts[cuts] = [len(parts[k]) for k in cuts]
        return np.concatenate(parts), counts


def encoder(tokenizer_file: str) -> Encoder:
    """The encoder of this worker process; its tasks share the remembered words.

    This function reaches each task by value, with global names of its own, so
    what tasks share lies in a module that only this process knows.
    """
    shared = sys.modules.setdefault("corpus encoders", ModuleType("corpus encoders")).__dict__
    if tokenizer_file not in shared:
        shared[tokenizer_file] = Encoder(tokenizer_file)
    return shared[tokenizer_file]


def small_batches(batches, column: str = "text", max_bytes: int = 2_000_000):
    """Cut Arrow batches so that each holds about `max_bytes` of text at most, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        chunk = np.cumsum(sizes) // max_bytes
        starts = np.concatenate([[0], np.flatnonzero(np.diff(chunk)) + 1, [batch.num_rows]])
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
            yield batch.slice(a, b - a)
