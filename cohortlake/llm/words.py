"""Splitting texts into words, as a column expression and for whole Arrow batches."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import repeat
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, translate

# Both kinds of word end only at ASCII characters, so they can be found in undecoded UTF-8.
WHITESPACE_DELIMITED_WORD = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column | str) -> Column:
    """Lower-case A to Z and nothing else, which is the same under every locale."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_words(text: Column | str, pattern: str) -> Column:
    """The words of a text as an array, which is empty for null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, end to end.

    Word `i` is `vocabulary[codes[i]]`. It takes the bytes from `starts[i]` to `ends[i]` of the
    batch. Text `t` begins at byte `offsets[t]` and has the words from `bounds[t]` to
    `bounds[t + 1]`.
    """

    vocabulary: np.ndarray
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, places, side="right") - 1

    def look_up(self, numbers: Mapping[bytes, int]) -> np.ndarray:
        """The number of every word; 0 for those without one."""
        known = np.fromiter(map(numbers.get, self.vocabulary, repeat(0)), np.int64)
        return known[self.codes]


def split_words(texts: pa.Array, pattern: str, lower: bool = True) -> WordBatch:
    """Find the words of a binary array by one of the patterns above, with A to Z in lower case."""
    data = b"".join(texts.to_numpy(zero_copy_only=False))
    data = data.lower() if lower else data
    offsets = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
    separators = re.sub(pattern.encode(), b"", bytes(range(256)))
    flags = bytes(byte not in separators for byte in range(256))
    inside = np.frombuffer(data.translate(flags), bool)
    starts, ends = find_true_runs(inside, offsets)

    word_offsets = pa.py_buffer(np.append(0, np.cumsum(ends - starts)))
    letters = pa.py_buffer(data.translate(None, separators))
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), [None, word_offsets, letters]
    )
    coded = words.dictionary_encode()
    vocabulary = coded.dictionary.to_numpy(zero_copy_only=False)
    bounds = np.searchsorted(starts, offsets)
    return WordBatch(
        vocabulary, coded.indices.to_numpy(), starts, ends, offsets, bounds
    )


def find_true_runs(
    flags: np.ndarray, breaks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and the exclusive ends of the runs of true flags. No run spans a break."""
    continued = np.zeros(len(flags) + 1, bool)
    continued[1:-1] = flags[1:] & flags[:-1]
    continued[breaks] = False
    return (
        np.flatnonzero(flags & ~continued[:-1]),
        np.flatnonzero(flags & ~continued[1:]) + 1,
    )


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values evenly and one to one, by the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def extend_hashes(hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """The hashes of word sequences after one more word each."""
    return hashes * np.uint64(0x9E3779B97F4A7C15) + word_hashes
