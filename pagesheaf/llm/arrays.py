"""Array helpers for tasks: the words of a batch of texts, and 64-bit hashes of words and of word sequences."""

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\x0b\x0c\r"

CHUNK_BYTES = 4 * 2**20

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into parts of about ``chunk_bytes`` of ``text``, which bounds a task's memory."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in pairwise(
            find_run_bounds((np.cumsum(sizes) - sizes) // chunk_bytes)
        ):
            yield batch.slice(start, end - start)


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, followed by the number of values."""
    changes = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        np.concatenate(([0], changes, [len(values)]))
        if len(values)
        else np.zeros(1, np.int64)
    )


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ... for each run in turn: lengths 2 and 3 give 0, 1, 0, 1, 2."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def bytes_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The UTF-8 of all ``texts`` in a row, and where each begins, followed by the total length."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each stretch of ``values`` between two neighbouring ``bounds``."""
    offsets = (bounds * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a bijection after which every bit depends on every bit of the input."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_ngrams(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """One hash for the ``width`` consecutive ``hashes`` from each of ``starts``."""
    count = max(len(hashes) - width + 1, 0)
    rolled = hashes[:count].copy()
    for step in range(1, width):
        rolled *= _GOLDEN_RATIO
        rolled += hashes[step : step + count]
    return splitmix64_finalize(rolled[starts])


class TokenizedTexts:
    """The words of some texts in flat arrays. Those of text ``i`` have the indexes ``first[i]:first[i + 1]``.

    ``separators`` are ASCII characters and include the space. ``fold_case`` lower-cases A to Z.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = False
    ):
        # A space after every text keeps words from running on into the next one.
        spaced = pc.binary_join_element_wise(
            texts.fill_null(""), *pa.array(["", " "], texts.type)
        )
        data, self.text_offsets = bytes_and_offsets(spaced)
        self.data = data.lower() if fold_case else data
        in_word = np.frombuffer(
            self.data.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = edges[0::2].copy()
        self.ends = edges[1::2].copy()
        self.first = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.first)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A hash of all bytes of each word, which are read eight at a time."""
        eight_bytes = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = splitmix64_finalize(
            eight_bytes[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long = np.flatnonzero(lengths > 8)
        n_further = (lengths[long] - 1) // 8
        word = np.repeat(long, n_further)
        skipped = 8 * (positions_within_runs(n_further) + 1)
        further = (
            eight_bytes[self.starts[word] + skipped]
            & _LOW_BYTES[np.minimum(lengths[word] - skipped, 8)]
        )
        np.add.at(
            hashes,
            word,
            splitmix64_finalize(
                splitmix64_finalize(further) + skipped.view(np.uint64) * _GOLDEN_RATIO
            ),
        )
        return splitmix64_finalize(hashes)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The text, and the start within that text, of every run of ``width`` words."""
        counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), positions_within_runs(counts)

    def between(self, start: int, end: int) -> list[bytes]:
        """The words with the indexes ``start:end``."""
        return [
            self.data[a:b]
            for a, b in zip(
                self.starts[start:end].tolist(), self.ends[start:end].tolist()
            )
        ]


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all ``texts`` in a row, and the bounds of each text's stretch."""
    words = TokenizedTexts(texts, fold_case=True)
    # Short texts are padded to one whole shingle.
    padded_counts = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    first = np.cumsum(padded_counts) - padded_counts
    padded = np.zeros(padded_counts.sum(), np.uint64)
    padded[np.repeat(first, words.counts) + positions_within_runs(words.counts)] = (
        words.hashes
    )
    counts = np.maximum(padded_counts - width + 1, 0)
    places = positions_within_runs(counts)
    shingles = hash_ngrams(padded, np.repeat(first, counts) + places, width)
    bounds = np.concatenate(([0], np.cumsum(counts)))
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        shingles[start:end].sort()
    distinct = np.flatnonzero((places == 0) | (shingles != np.roll(shingles, 1)))
    return shingles[distinct], np.searchsorted(distinct, bounds)
