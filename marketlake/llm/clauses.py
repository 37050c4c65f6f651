"""Tokenization of texts into words and clauses for phrase mining and counting."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlake.llm.arrays import Ragged, sizes_to_offsets, slice_by_size, run_offsets
from marketlake.llm.frames import Batches

# Clause delimiters end both a clause and a word; spaces only end a word.
_CLAUSE_DELIMITERS = b".,;:!?\n\v\f\r"
_SPACES = b" \t"

_WORD, _SPACE, _BREAK = range(3)
_BYTE_CLASSES = bytes(
    _BREAK if b in _CLAUSE_DELIMITERS else _SPACE if b in _SPACES else _WORD
    for b in range(256)
)
_LOWERCASE_TABLE = bytes(range(256)).lower()
_BLOCK_BYTES = 2 << 20


class Clauses(NamedTuple):
    """Dictionary-encoded words from texts in one `language`, with ASCII letters lowercased.

    Word i is `vocabulary[codes[i]]`, and `goes_on[i]` is true if the next word is in the same clause.
    """

    language: bytes
    vocabulary: pa.Array
    codes: np.ndarray
    goes_on: np.ndarray

    @classmethod
    def of(cls, language: bytes, texts: pa.Array) -> "Clauses":
        """Tokenize UTF-8 texts. The end of a text also ends a clause."""
        data, offsets = Ragged.of_bytes(texts)
        joined = np.insert(data, offsets, ord("\n")).tobytes()
        byte_classes = np.frombuffer(joined.translate(_BYTE_CLASSES), np.uint8)
        delimiter_positions = np.flatnonzero(byte_classes != _WORD)
        lengths = np.diff(delimiter_positions) - 1
        nonempty_idx = np.flatnonzero(lengths > 0)
        word_bytes = np.frombuffer(
            joined.translate(_LOWERCASE_TABLE, _CLAUSE_DELIMITERS + _SPACES), np.uint8
        )
        words = (
            Ragged(word_bytes, sizes_to_offsets(lengths[nonempty_idx]))
            .to_binary()
            .dictionary_encode()
        )
        clause_ids = np.cumsum(byte_classes[delimiter_positions] == _BREAK)[
            nonempty_idx
        ]
        has_next_word = np.diff(clause_ids, append=-1) == 0
        return cls(language, words.dictionary, words.indices.to_numpy(), has_next_word)

    def spell(self, starts: np.ndarray, length: int) -> pa.Array:
        """Return the distinct space-joined phrases of `length` words that begin at `starts`."""
        words = (
            self.vocabulary.take(self.codes[starts + offset])
            for offset in range(length)
        )
        return pc.binary_join_element_wise(
            *words, pa.scalar(b" ", pa.large_binary())
        ).unique()


def read_clauses(batches: Batches) -> Iterator[Clauses]:
    """Tokenize batches of binary `lang` and `text` into size-bounded, single-language blocks."""
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        sizes = pc.binary_length(batch["text"])
        codes = languages.indices.to_numpy()
        order = codes.argsort(kind="stable")
        for rows in np.split(order, run_offsets(codes[order])[1:-1]):
            language = languages.dictionary[codes[rows[0]]].as_py()
            for part in slice_by_size(sizes.to_numpy()[rows] + 1, _BLOCK_BYTES):
                yield Clauses.of(language, batch["text"].take(rows[part]))
