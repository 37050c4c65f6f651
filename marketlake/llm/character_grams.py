"""Character 4-gram extraction over lowercased letters, with a single space after each word.

Each n-gram is packed into one integer at 16 bits per character, with the last character in the
lowest bits. Letters above U+FFFF (historic scripts and rare ideographs) share 2,048 symbols.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from marketlake.llm.arrays import as_binary, sizes_to_offsets

NGRAM_ORDER = 4
SYMBOL_BITS = 16

_SPACE = ord(" ")


def iter_char_ngrams(
    texts: pa.Array, batch_chars: int = 1 << 20
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (indices of rows with 4-grams, 4-gram count per row, 4-grams).

    Each batch covers `batch_chars` characters. A text may span batches without losing its context.
    """
    lowered = [
        data.decode(errors="replace").lower() + " "
        for data in as_binary(texts).to_pylist()
    ]
    joined = "".join(lowered)
    offsets = sizes_to_offsets([len(text) for text in lowered])
    context = np.full(NGRAM_ORDER - 1, _SPACE, np.uint16)
    num_emitted = np.zeros(len(texts), np.int64)
    for start in range(0, len(joined), batch_chars):
        code_points = np.frombuffer(
            joined[start : start + batch_chars].encode("utf-32-le"), np.uint32
        )
        symbols = _text_to_symbols(code_points)
        keep_mask = (symbols != _SPACE) | (
            np.append(context[-1], symbols[:-1]) != _SPACE
        )
        rows = np.flatnonzero(
            (offsets[1:] > start) & (offsets[:-1] < start + batch_chars)
        )
        sizes = np.add.reduceat(
            keep_mask, np.maximum(offsets[rows] - start, 0), dtype=np.int64
        )
        rows, sizes = rows[sizes > 0], sizes[sizes > 0]
        if not len(rows):
            continue
        padded = np.concatenate([context, symbols[keep_mask]])
        ngrams = np.ndarray(
            sizes.sum(), ">u8", padded.astype(">u2"), strides=(2,)
        ).astype(np.uint64)
        # Truncate each text's first n-grams at its leading space to exclude the previous text.
        for position in range(NGRAM_ORDER - 2):
            local_pos = position - num_emitted[rows]
            indices = (sizes_to_offsets(sizes)[:-1] + local_pos)[
                (local_pos >= 0) & (local_pos < sizes)
            ]
            ngrams[indices] = last(ngrams[indices], position + 2)
        context, num_emitted[rows] = (
            padded[1 - NGRAM_ORDER :],
            num_emitted[rows] + sizes,
        )
        yield rows, sizes, ngrams


def last(ngrams: np.ndarray, num_chars: int) -> np.ndarray:
    """Return the last `num_chars` characters of each packed n-gram."""
    return ngrams & np.uint64((1 << (SYMBOL_BITS * num_chars)) - 1)


def _text_to_symbols(text: np.ndarray) -> np.ndarray:
    """Map code points to 16-bit symbols, folding letters above U+FFFF into the surrogate range."""
    code_points = np.arange(text.max() + 1, dtype=np.uint32)
    folded = np.where(code_points > 0xFFFF, 0xD800 + code_points % 0x800, code_points)
    return np.where(np.char.isalpha(code_points.view("U1")), folded, _SPACE).astype(
        np.uint16
    )[text]
