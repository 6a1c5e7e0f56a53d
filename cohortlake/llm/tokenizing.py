"""Public tokenizers inside tasks, and the places where a text can be cut without harm."""

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from cohortlake.llm.batches import balanced_ranges
from cohortlake.llm.words import WHITESPACE_DELIMITED_WORD, split_words

# One call to a tokenizer gets about this much text, which bounds the memory for its results.
CALL_BYTES = 1 << 16
# Merging is faster in short strings, so texts are cut into parts of about this size.
PART_BYTES = 256
# A Python worker remembers the ids of so many words of at most so many tokens.
MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_IDS = 16

# A single space between ASCII letters: no normaliser or special token reaches across it.
_PLAIN_SPACE = re.compile(rb"(?<=[A-Za-z]) (?=[A-Za-z])")
_PROBE_TEXT = b"It is  a test,\nof cuts between Words"
_SEPARATOR = b" ~ "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Tokenizer:
    """A `tokenizers` (.json) or `sentencepiece` (.model) vocabulary, made to be broadcast.

    It adds no begin, end or padding tokens and never truncates. Special strings inside a text
    are handled as the library does by default. Texts are UTF-8 bytes.
    """

    def __init__(self, path: str):
        if not path.endswith((".json", ".model")):
            raise ValueError(f"{path} is neither a .json nor a .model vocabulary")
        self._is_json = path.endswith(".json")
        self._content = Path(path).read_bytes()
        self._word_ids: dict[bytes, bytes] = {}

    @cached_property
    def _library(self) -> tokenizers.Tokenizer | sentencepiece.SentencePieceProcessor:
        if not self._is_json:
            return sentencepiece.SentencePieceProcessor(model_proto=self._content)
        # A task owns one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        library = tokenizers.Tokenizer.from_buffer(self._content)
        library.no_truncation()
        library.no_padding()
        return library

    def encode(self, texts: Sequence[bytes]) -> Iterator[list[int]]:
        """The ids of each text, from calls of about equal size in bytes."""
        for start, end in balanced_ranges(
            [len(text) + 64 for text in texts], CALL_BYTES
        ):
            call = [text.decode(errors="replace") for text in texts[start:end]]
            if self._is_json:
                encodings = self._library.encode_batch_fast(
                    call, add_special_tokens=False
                )
                yield from (encoding.ids for encoding in encodings)
            else:
                yield from self._library.encode(call, num_threads=1)

    def split(self, text: bytes, part_bytes: int) -> list[bytes]:
        """Cut a text into parts of about `part_bytes` whose ids, end to end, are the text's.

        A stretch without a safe place stays whole, and so does every text if the vocabulary has
        tokens that join words.
        """
        if self._dropped_at_cut is None:
            return [text]
        return _split_text(text, part_bytes, self._dropped_at_cut)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the places where each text's begin and end.

        If white space means nothing to the tokenizer, a word is encoded when this worker first
        meets it and looked up afterwards.
        """
        if self._divider is None:
            parts = (self.split(text, PART_BYTES) for text in texts.to_pylist())
            return _unpack_ids(
                pa.array([_pack_ids(chain(*self.encode(own))) for own in parts])
            )

        words = split_words(texts, WHITESPACE_DELIMITED_WORD, lower=False)
        known = self._word_ids
        packed = list(map(known.get, words.vocabulary))
        new = [code for code, ids in enumerate(packed) if ids is None]
        for code, ids in zip(
            new, self._encode_words(words.vocabulary[new]), strict=True
        ):
            packed[code] = ids
            if len(known) < MAX_CACHED_WORDS and len(ids) <= 4 * MAX_CACHED_IDS:
                known[words.vocabulary[code]] = ids
        ids, word_bounds = _unpack_ids(pa.array(packed, pa.binary()).take(words.codes))
        return ids, word_bounds[words.bounds]

    def _encode_words(self, words: Sequence[bytes]) -> Iterator[bytes]:
        """Words go to the library in strings of many, divided by a sign: that halves the time."""
        groups = [words[start : start + 32] for start in range(0, len(words), 32)]
        for group, ids in zip(
            groups, self.encode([_SEPARATOR.join(own) for own in groups])
        ):
            packed = _pack_ids(ids).split(self._divider)
            unambiguous = len(packed) == len(group) and not any(
                len(own) % 4 for own in packed
            )
            yield from packed if unambiguous else map(_pack_ids, self.encode(group))

    @cached_property
    def _dropped_at_cut(self) -> int | None:
        """1 if the tokenizer puts the space at a cut back itself, 0 if not; None if cuts harm."""
        if self._joins_words():
            return None
        return next(
            (
                n
                for n in (1, 0)
                if self._encodes_like(_PROBE_TEXT, _split_text(_PROBE_TEXT, 1, n))
            ),
            None,
        )

    @cached_property
    def _divider(self) -> bytes | None:
        """The packed ids of the dividing sign; None if words cannot be encoded one by one."""
        spaced = b" a\tb\n\nc,\x0b(d\x0c1\r\n2 " + _SEPARATOR + _PROBE_TEXT
        if self._joins_words() or not self._encodes_like(spaced, spaced.split()):
            return None
        return _pack_ids(next(self.encode([_SEPARATOR]))) or None

    def _joins_words(self) -> bool:
        if self._is_json:
            added = [
                token["content"] for token in json.loads(self._content)["added_tokens"]
            ]
            tokens = chain(self._library.get_vocab(), added)
        else:
            tokens = map(self._library.id_to_piece, range(self._library.vocab_size()))
        # The two signs stand for a space in sentencepiece and in byte-level vocabularies.
        return any(map(re.compile("[A-Za-z][ ▁Ġ]").search, tokens))

    def _encodes_like(self, text: bytes, parts: Sequence[bytes]) -> bool:
        return next(self.encode([text])) == list(
            chain.from_iterable(self.encode(parts))
        )


def _split_text(text: bytes, part_bytes: int, dropped: int) -> list[bytes]:
    parts, start = [], 0
    while space := _PLAIN_SPACE.search(text, start + part_bytes):
        parts.append(text[start : space.start()])
        start = space.start() + dropped
    return [*parts, text[start:]]


def _pack_ids(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()


def _unpack_ids(packed: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.append(0, np.cumsum(pc.binary_length(packed).to_numpy())) // 4
    return np.frombuffer(packed.buffers()[2], np.uint32, bounds[-1]), bounds
