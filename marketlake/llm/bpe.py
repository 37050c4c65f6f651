"""Byte-pair encoding (BPE) by backtracking instead of replaying the merges.

A token sequence is the encoding of its text if and only if every adjacent pair is *compatible*:
encoding the pair's text on its own gives the same two tokens. The encoder therefore takes the
longest token that an Aho-Corasick automaton matches at each position, falls back to shorter ones
while the pair is incompatible, and backtracks when none is compatible. Dead-end positions are
never retried, so the running time is linear in the word length.

Token ids are stored as binary, packed as little-endian unsigned 32-bit integers, which is the
format training data loaders read.
"""

import json
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from marketlake.llm.arrays import (
    Ragged,
    as_binary,
    run_start_mask,
    sizes_to_offsets,
    slice_by_size,
    ranges,
)
from marketlake.llm.frames import build_and_broadcast, add_batch_columns

DEFAULT_VOCABULARY = "word_bpe_49k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")

# Added to the last symbol of a word to give it a distinct end-of-word symbol.
_WORD_END_OFFSET = 0x100

# The normalizers and pre-tokenizer pattern that supported vocabularies must use.
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Matches the UTF-8 bytes of the apostrophe, two Latin-1 spaces, and everything from U+0180 up. In
# any Unicode version, text without them is already normalized and splits at character class changes.
_SLOW_PATH_BYTES_PATTERN = r"'|\xC2[\x85\xA0]|[\xC6-\xFF]"
_OTHER, _LETTER, _ALONE = range(3)

_SYMBOLS_AT_ONCE = 1 << 15
_CACHED_WORDS = 600_000
_MAX_CACHE_BYTES = 32 << 20
_MAX_CACHED_LENGTH = 40
_CACHED_PAIRS = 300_000
_CHUNK_WORDS = 20_000
_OFFSET_BYTES = 8


def encode(
    docs: DataFrame, vocabulary: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Add a `token_ids` column matching the tokenizers library without added special tokens.

    `vocabulary` is the path to a tokenizer JSON file; see `load_codec`. Null and blank texts
    produce no ids.
    """
    codec = load_codec(docs.sparkSession, vocabulary)

    def encode_batch(texts: pa.Array) -> list:
        return [codec.value.encode(texts).to_binary()]

    return add_batch_columns(docs, [text_col], encode_batch, "token_ids binary")


def decode(
    docs: DataFrame, vocabulary: str | None = None, ids_col: str = "token_ids"
) -> DataFrame:
    """Add a `decoded_text` column with the tokens, including special tokens, joined by spaces.

    Out-of-vocabulary ids are skipped, and null ids decode to an empty string.
    """
    codec = load_codec(docs.sparkSession, vocabulary)

    def decode_batch(packed_ids: pa.Array) -> list:
        data, offsets = Ragged.of_bytes(packed_ids)
        return [
            codec.value.decode(
                Ragged(data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize)
            )
        ]

    return add_batch_columns(docs, [ids_col], decode_batch, "decoded_text string")


def encode_and_decode(
    docs: DataFrame, vocabulary: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Run `encode` and `decode` in a single pass to show each text as a model will see it."""
    codec = load_codec(docs.sparkSession, vocabulary)

    def round_trip_batch(texts: pa.Array) -> list:
        ids = codec.value.encode(texts)
        return [ids.to_binary(), codec.value.decode(ids)]

    return add_batch_columns(
        docs, [text_col], round_trip_batch, "token_ids binary, decoded_text string"
    )


def load_codec(spark: SparkSession, vocabulary: str | None = None) -> Broadcast:
    """Broadcast the `Codec` for a vocabulary file, by default the one in `$TOKENIZER_DIR`.

    The broadcast size depends only on the vocabulary, and executors do not need access to the file.
    """
    path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    tokenizer_json = path.read_bytes()
    _validate_vocabulary(json.loads(tokenizer_json))
    return build_and_broadcast(spark, lambda: Codec(tokenizer_json.decode()))


def byte_alphabet() -> str:
    """Return the printable characters that byte-level vocabularies use for the 256 byte values."""
    fallback_code_points = iter(range(256, 512))
    printable_mask = (
        chr(byte).isprintable() and byte != ord(" ") for byte in range(256)
    )
    return "".join(
        chr(byte if printable else next(fallback_code_points))
        for byte, printable in enumerate(printable_mask)
    )


def _token_id_to_bytes(token_id: int) -> bytes:
    return token_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")


class BacktrackingEncoder:
    """Word-level BPE encoder. Tokens are indexed by rank: the 512 base symbols, then the merges."""

    def __init__(
        self, token_to_id: dict[str, int], merges: list[list[str]], suffix: str
    ):
        alphabet = byte_alphabet()
        tokens = [*alphabet, *(symbol + suffix for symbol in alphabet)]
        symbol_strings = [chr(symbol) for symbol in range(len(tokens))]
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self._halves = [None] * len(tokens)
        self._merged = {}
        self._size = len(tokens) + len(merges)
        for first, second in merges:
            left, right = ranks.get(first), ranks.get(second)
            # Skip unreachable merges, whose two parts can never be adjacent.
            if left is not None and right is not None and self._stay_apart(left, right):
                ranks[first + second] = self._merged[left * self._size + right] = len(
                    tokens
                )
                tokens.append(first + second)
                symbol_strings.append(symbol_strings[left] + symbol_strings[right])
                self._halves.append((left, right))
        self._ids = np.array([token_to_id[token] for token in tokens], TOKEN_ID_DTYPE)
        self._ends_word = np.array(
            [ord(string[-1]) >= _WORD_END_OFFSET for string in symbol_strings]
        )
        self._lengths = [len(string) for string in symbol_strings]
        self._shorter = _longest_proper_prefixes(symbol_strings)
        self._matcher = _TokenMatcher(symbol_strings)
        self._compatible = defaultdict(dict)
        self._pairs_known = 0

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each pre-tokenized word. Words must be non-empty.

        Tokens never cross a word boundary, so many words are encoded together as one string.
        """
        data, offsets = Ragged.of_bytes(words)
        symbols, token_ranks = data.astype(np.uint16), []
        symbols[offsets[1:] - 1] += _WORD_END_OFFSET
        for part in slice_by_size(np.diff(offsets), _SYMBOLS_AT_ONCE):
            longest_matches = self._matcher.longest(
                symbols[offsets[part.start] : offsets[part.stop]]
            )
            token_ranks += self._backtrack(longest_matches.tolist())
        tokens = np.fromiter(token_ranks, np.int64, len(token_ranks))
        word_ends = np.flatnonzero(self._ends_word[tokens]) + 1
        return Ragged(self._ids[tokens], np.append(0, word_ends)).to_binary()

    def _backtrack(self, longest_matches: list[int]) -> list[int]:
        """Tokenize a string, given the longest token that starts at each position."""
        if self._pairs_known > _CACHED_PAIRS:
            self._compatible, self._pairs_known = defaultdict(dict), 0
        lengths = self._lengths
        longest_prefix = self._shorter
        pair_cache = self._compatible
        end = len(longest_matches)
        is_dead_end = bytearray(len(longest_matches) + 1)
        # Start with an end-of-word sentinel, as if a word had just ended.
        tokens = [_WORD_END_OFFSET]
        position = 0
        token = longest_matches[0]
        successors = pair_cache[_WORD_END_OFFSET]
        while True:
            if token is None:
                is_dead_end[position] = True
                token = tokens.pop()
                position -= lengths[token]
                successors = pair_cache[tokens[-1]]
            else:
                if (is_compatible := successors.get(token)) is None:
                    is_compatible = successors[token] = self._stay_apart(
                        tokens[-1], token
                    )
                    self._pairs_known += 1
                if (
                    is_compatible
                    and not is_dead_end[token_end := position + lengths[token]]
                ):
                    tokens.append(token)
                    if token_end == end:
                        return tokens[1:]
                    successors = pair_cache[token]
                    position = token_end
                    token = longest_matches[token_end]
                    continue
            token = longest_prefix[token]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two tokens are compatible, meaning no merge would cross their boundary.

        Undoes their merges in reverse order and checks the pair at the boundary after each step.
        Among merges of equal rank, the leftmost is applied first.
        """
        rank_limit = self._size
        while self._merged.get(left * self._size + right, rank_limit) >= rank_limit:
            if left > right and self._halves[left]:
                rank_limit, left = left, self._halves[left][1]
            elif self._halves[right]:
                rank_limit = right + 1
                right = self._halves[right][0]
            else:
                return True
        return False


def _longest_proper_prefixes(symbol_strings: list[str]) -> list[int | None]:
    """For each token, return the rank of the longest token that is a proper prefix of it."""
    ranks = {string: rank for rank, string in enumerate(symbol_strings)}

    def find_longest_prefix(string: str) -> int | None:
        prefixes = (string[:end] for end in range(len(string) - 1, 0, -1))
        return next((ranks[prefix] for prefix in prefixes if prefix in ranks), None)

    return [find_longest_prefix(string) for string in symbol_strings]


class _TokenMatcher:
    """Matches tokens with an Aho-Corasick automaton.

    Tokens of one or two symbols match almost everywhere, so they use a lookup table instead.
    """

    def __init__(self, symbol_strings: list[str]):
        symbols = np.arange(2 * _WORD_END_OFFSET, dtype=np.int32)
        self._short = np.repeat(symbols[:, None], len(symbols), axis=1)
        self._lengths = np.array([len(string) for string in symbol_strings], np.int32)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for rank, string in enumerate(symbol_strings):
            if len(string) == 2:
                self._short[tuple(map(ord, string))] = rank
            elif len(string) > 2:
                self._automaton.add_word(string, rank)
        self._automaton.make_automaton()

    def longest(self, symbols: np.ndarray) -> np.ndarray:
        """Return the longest token that starts at each position."""
        longest_matches = np.append(self._short[symbols[:-1], symbols[1:]], symbols[-1])
        text = symbols.tobytes().decode("utf-16-le")
        matches = self._automaton.iter(text) if self._automaton else ()
        end_positions, tokens = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        # Matches are ordered by end position, so the longest for each start is assigned last.
        longest_matches[end_positions + 1 - self._lengths[tokens]] = tokens
        return longest_matches


class _EncodingCache:
    """Deduplicates strings before encoding, and caches short ones until the cache is full.

    Frequent strings appear early, so they will be cached. Entries are stored contiguously in Arrow
    arrays, because a dict of Python objects would use several times the memory in every worker.
    """

    def __init__(
        self, encode_fn: Callable[[pa.Array], pa.Array], room: int = _MAX_CACHE_BYTES
    ):
        self._encode, self._room = encode_fn, room
        self._strings = self._ids = pa.chunked_array([[]], pa.large_binary())

    def encode(self, strings: pa.Array) -> pa.Array:
        """Return the packed token ids of each string."""
        dict_array = strings.dictionary_encode()
        # Look up the cached strings in the batch, so the hash table is built on the batch only.
        batch_indices = pc.index_in(self._strings, dict_array.dictionary)
        hits = batch_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(dict_array.dictionary)), hits)
        uncached = dict_array.dictionary.take(misses)
        ids = self._ids.filter(batch_indices.is_valid()).combine_chunks()
        if len(uncached):
            encoded = self._encode(uncached)
            self._remember(uncached, encoded)
            ids = pa.concat_arrays([ids, encoded])
        return ids.take(np.argsort(np.append(hits, misses))).take(dict_array.indices)

    def _remember(self, strings: pa.Array, ids: pa.Array) -> None:
        lengths = pc.binary_length(strings).to_numpy()
        eligible = np.flatnonzero(lengths <= _MAX_CACHED_LENGTH)[
            : _CACHED_WORDS - len(self._strings)
        ]
        entry_sizes = (
            lengths[eligible]
            + pc.binary_length(ids).to_numpy()[eligible]
            + 2 * _OFFSET_BYTES
        )
        to_cache = eligible[np.cumsum(entry_sizes) <= self._room]
        if len(to_cache):
            self._room -= entry_sizes[: len(to_cache)].sum()
            self._strings = _append_chunked(self._strings, strings.take(to_cache))
            self._ids = _append_chunked(self._ids, ids.take(to_cache))


def _append_chunked(values: pa.ChunkedArray, new_values: pa.Array) -> pa.ChunkedArray:
    """Append to a chunked array, merging into the last chunk only if that chunk is small.

    This keeps the chunk count low without holding a second copy of `values` in memory.
    """
    *full_chunks, last_chunk = values.chunks
    tail = (
        [pa.concat_arrays([last_chunk, new_values])]
        if len(last_chunk) < _CHUNK_WORDS
        else [last_chunk, new_values]
    )
    return pa.chunked_array([*full_chunks, *tail])


class _RunEncoder:
    """Slow-path encoder for arbitrary text, using the tokenizer's special tokens and Unicode tables."""

    def __init__(
        self,
        tokenizer: Tokenizer,
        special_tokens: dict[str, int],
        word_cache: _EncodingCache,
    ):
        self.special_pattern = (
            "|".join(map(re.escape, sorted(special_tokens, reverse=True))) or " "
        )
        self._specials = {
            token: _token_id_to_bytes(token_id)
            for token, token_id in special_tokens.items()
        }
        self._words = word_cache
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._to_bytes = {
            ord(symbol): byte for byte, symbol in enumerate(byte_alphabet())
        }

    def encode(self, runs: pa.Array) -> pa.Array:
        """Return the packed token ids of each run of UTF-8 text."""
        split_runs = [list(self._split(run)) for run in runs.to_pylist()]
        words = [
            part for part in chain.from_iterable(split_runs) if isinstance(part, bytes)
        ]
        encoded = self._words.encode(pa.array(words, pa.large_binary())).to_numpy(False)
        ids_by_part = dict(zip(words, encoded)) | self._specials
        return pa.array(
            [b"".join(map(ids_by_part.get, parts)) for parts in split_runs],
            pa.large_binary(),
        )

    def _split(self, run: bytes) -> Iterator[str | bytes]:
        """Yield a run's special tokens as `str` and its normalized words as `bytes`."""
        for segment in re.split(
            f"({self.special_pattern})", run.decode(errors="replace")
        ):
            if segment in self._specials:
                yield segment
                continue
            normalized = self._normalizer.normalize_str(segment)
            for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized):
                yield word.translate(self._to_bytes).encode("latin-1")


class Codec:
    """Encodes and decodes texts with a lowercasing, byte-level vocabulary with end-of-word markers."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _validate_vocabulary(config)
        model = config["model"]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        word_encoder = BacktrackingEncoder(
            model["vocab"], model["merges"], model["end_of_word_suffix"]
        )
        self._words = _EncodingCache(word_encoder.encode)
        # Only the library's normalizer and pre-tokenizer are used, so skip loading the vocabulary.
        stripped_json = json.dumps(
            config | {"model": model | {"vocab": {}, "merges": []}}
        )
        run_encoder = _RunEncoder(
            Tokenizer.from_str(stripped_json), special_tokens, self._words
        )
        self._unusual = f"{_SLOW_PATH_BYTES_PATTERN}|{run_encoder.special_pattern}"
        self._unusual_runs = _EncodingCache(run_encoder.encode)

        characters = np.arange(1 << 16, dtype=np.uint32).view("U1")
        self._kinds = np.where(np.char.isalpha(characters), _LETTER, _OTHER).astype(
            np.uint8
        )
        self._kinds[np.char.isnumeric(characters) | (characters == " ")] = _ALONE

        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | special_tokens).items()
        }
        prefixed_tokens = [
            f" {id_to_token[i]}" if i in id_to_token else ""
            for i in range(max(id_to_token) + 2)
        ]
        self._spellings = Ragged.of_bytes(pa.array(prefixed_tokens))

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text.

        Tokens never span whitespace, so each distinct run of non-whitespace is encoded only once.
        """
        runs = pc.ascii_split_whitespace(as_binary(texts).view(pa.large_string()))
        dict_array = runs.flatten().view(pa.large_binary()).dictionary_encode()
        data, offsets = Ragged.of_bytes(
            self._encode_runs(dict_array.dictionary).take(dict_array.indices)
        )
        text_offsets = offsets[sizes_to_offsets(runs.value_lengths().to_numpy())]
        return Ragged(
            data.view(TOKEN_ID_DTYPE), text_offsets // TOKEN_ID_DTYPE.itemsize
        )

    def decode(self, ids: Ragged) -> pa.Array:
        """Return each sequence's tokens joined by spaces, gathered using the token offset table."""
        token_bytes, starts = self._spellings
        clipped_ids = np.minimum(ids.values, len(starts) - 2)
        sizes = starts[clipped_ids + 1] - starts[clipped_ids]
        joined = Ragged(
            token_bytes[ranges(starts[clipped_ids], sizes)],
            sizes_to_offsets(sizes)[ids.offsets],
        )
        return pc.binary_replace_slice(joined.to_binary(), 0, 1, b"").cast(pa.string())

    def _encode_runs(self, runs: pa.Array) -> pa.Array:
        """Return each run's packed token ids. Latin-only runs are split in one vectorized pass."""
        is_slow_path = pc.match_substring_regex(runs, self._unusual)
        latin_ids = self._encode_latin(pc.if_else(is_slow_path, b"", runs))
        return pc.replace_with_mask(
            latin_ids,
            is_slow_path,
            self._unusual_runs.encode(runs.filter(is_slow_path)),
        )

    def _encode_latin(self, runs: pa.Array) -> pa.Array:
        data, offsets = Ragged.of_bytes(runs)
        joined = (
            np.insert(data, offsets[1:], ord(" "))
            .tobytes()
            .decode(errors="replace")
            .lower()
        )
        code_points = np.frombuffer(joined.encode("utf-16-le"), np.uint16)
        classes = self._kinds.take(code_points)
        lowered = np.frombuffer(joined.encode(), np.uint8)
        starts = np.flatnonzero(lowered & 0xC0 != 0x80).compress(
            run_start_mask(classes) | (classes == _ALONE)
        )
        is_word = lowered[starts] != ord(" ")
        words = (
            Ragged(lowered, np.append(starts, len(lowered))).to_binary().filter(is_word)
        )
        ids, word_offsets = Ragged.of_bytes(self._words.encode(words))
        cumulative_word_counts = np.flatnonzero(~is_word) - np.arange(len(runs))
        return Ragged(
            ids, word_offsets[np.append(0, cumulative_word_counts)]
        ).to_binary()


def _validate_vocabulary(vocabulary: dict) -> None:
    normalizers = [
        step["type"] for step in (vocabulary["normalizer"] or {}).get("normalizers", [])
    ]
    split_pattern = (
        (vocabulary["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0].get("pattern")
    )
    word_suffix = vocabulary["model"].get("end_of_word_suffix")
    if not (
        word_suffix
        and normalizers == _NORMALIZERS
        and split_pattern == {"Regex": _WORD_PATTERN}
    ):
        raise ValueError(
            "expected a lower-casing BPE vocabulary that marks the ends of words"
        )
