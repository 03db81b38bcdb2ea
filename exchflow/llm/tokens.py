"""Token ids of whole texts, as little-endian unsigned 32-bit integers.

The vocabulary's split pattern never matches across white space, so a text's ids are the ids
of its space-separated words put together.  Natural text repeats its words, so each worker keeps
the ids of the words it has met; only new words go through the tokenizer.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterable
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

VOCABULARY = "word_bpe_49k.json"
TEXTS_BYTES = 2_000_000  # texts split at once
WORDS_AT_ONCE = 2_000
MEMO_WORDS = 350_000  # about 100 MB in each worker, twice
WESTERN = re.compile("[a-zß-öø-ÿ]+")  # lower-case letters that normalising and splitting leave as they are


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def bounds(values: pa.Array) -> np.ndarray:
    """Where each of the strings starts in their common buffer, and where the last one ends."""
    kind = "<i8" if pa.types.is_large_binary(values.type) else "<i4"
    return np.frombuffer(values.buffers()[1], kind)[values.offset : values.offset + len(values) + 1]


class WordTokenizer:
    """Encode texts with a vocabulary file whose tokens never span white space."""

    def __init__(self, path: str, memo_words: int = MEMO_WORDS):
        self._memo_words = memo_words
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        # How the model spells the letters beyond ASCII: by their bytes.
        self._spelling = {code: spell(chr(code))[0][0] for code in range(0xDF, 0x100)}
        self._ids: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}  # words met before those; the ones met again are kept

    def encode(self, texts: pa.Array | Iterable[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        column = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        group = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(), dtype=np.int64) // TEXTS_BYTES
        ends = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(column)]
        return [ids for at, end in pairwise(ends) for ids in self._join(column.slice(at, end - at))]

    def _join(self, texts: pa.Array) -> list[bytes]:
        split = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = split.flatten().dictionary_encode()
        joined = self._word_ids(words.dictionary).take(words.indices)
        counts = pc.fill_null(pc.list_value_length(split), 0).to_numpy()
        ids = memoryview(joined.buffers()[2])
        return [bytes(ids[at:end]) for at, end in pairwise(bounds(joined)[np.cumsum([0, *counts])].tolist())]

    def _word_ids(self, words: pa.StringArray) -> pa.LargeBinaryArray:
        """The ids of different words.  "Word..." is the ids of "word" and of "..."; case is dropped anyway."""
        stems = pc.ascii_rtrim(words, string.punctuation)
        # The small İ ends in a mark that would join the punctuation.
        letters = pc.and_not(pc.utf8_is_alpha(stems), pc.match_substring(stems, "İ")).to_numpy(zero_copy_only=False)
        # Each word in two parts, the second one mostly empty, over the same characters.
        cuts = np.repeat(bounds(words), 2)[:-1]
        cuts[1::2] = np.where(letters, cuts[:-1:2] + pc.binary_length(stems).to_numpy(), cuts[2::2])
        parts = pa.Array.from_buffers(pa.string(), 2 * len(words), [None, pa.py_buffer(cuts), words.buffers()[2]])
        parts = pc.if_else(pa.array(np.repeat(letters, 2)), pc.ascii_lower(parts), parts).dictionary_encode()
        ids = pa.array(self._remembered(parts.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(parts.indices)
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(bounds(ids)[::2].copy()), ids.buffers()[2]])

    def _remembered(self, words: list[str]) -> list[bytes]:
        """The ids of different words, learned where they are new."""
        if len(self._ids) > self._memo_words:
            self._older, self._ids = self._ids, {}
        known, older = self._ids, self._older
        missing = [word for word, ids in zip(words, map(known.get, words), strict=True) if ids is None]
        known.update((word, older[word]) for word in missing if word in older)
        self._learn([word for word in missing if word not in older])
        return list(map(known.__getitem__, words))

    def _learn(self, new: list[str]) -> None:
        model, plain, others, found, ends = self._tokenizer.model, [], [], [], []
        for word in new:
            small = word.lower()
            if not WESTERN.fullmatch(small):
                others.append(word)
                continue
            found += [token.id for token in model.tokenize(small if small.isascii() else small.translate(self._spelling))]
            plain.append(word)
            ends.append(len(found))
        self._keep(plain, found, ends)
        for at in range(0, len(others), WORDS_AT_ONCE):
            words = others[at : at + WORDS_AT_ONCE]
            encoded = self._tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
            ends = np.searchsorted(np.array(encoded.word_ids, dtype=np.int64), np.arange(len(words)), "right").tolist()
            self._keep(words, encoded.ids, ends)

    def _keep(self, words: list[str], found: list[int], ends: list[int]) -> None:
        """Remember each word's ids: those of ``found`` from the end of the word before to its own."""
        ids, start = np.array(found, dtype="<u4").tobytes(), 0
        for word, end in zip(words, ends, strict=True):
            self._ids[word] = ids[4 * start : 4 * end]
            start = end


@lru_cache(maxsize=2)
def tokenizer(path: str, memo_words: int = MEMO_WORDS) -> WordTokenizer:
    """This worker's tokenizer for ``path``, with the words it has met so far."""
    return WordTokenizer(path, memo_words)
