"""Text batches stored as flat byte arrays, so that NumPy operations are vectorized across documents."""

import re
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col

from shoptrail.llm.arrays import group_offsets, group_indices
from shoptrail.llm.workers import prepare_workers

# Target size of a text batch. A document larger than this is never split.
SLICE_BYTES = 3 << 20

# Terminates each text in a batch. This byte never occurs in UTF-8.
TEXT_END = 0xFF


def byte_set(pattern: bytes) -> bytes:
    """Return a 256-entry lookup table of which bytes match a single-byte pattern. `TEXT_END` never matches."""
    return bytes(
        byte != TEXT_END and re.fullmatch(pattern, bytes([byte])) is not None
        for byte in range(256)
    )


NOT_WHITE_SPACE = byte_set(rb"[^\x20\x09-\x0D]")
LETTERS_AND_DIGITS = byte_set(rb"[0-9A-Za-z\x80-\xFF]")


class Texts:
    """A batch of texts as concatenated UTF-8 bytes, each terminated by `TEXT_END`. Nulls are treated as empty."""

    def __init__(self, texts: pa.Array):
        empty, terminator = (
            pa.scalar(value, pa.large_binary()) for value in (b"", bytes([TEXT_END]))
        )
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, terminator
        )
        self.offsets = group_offsets(pc.binary_length(terminated).to_numpy())
        self.data: bytes = (
            terminated.buffers()[2][: self.offsets[-1]].to_pybytes()
            if len(texts)
            else b""
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def mapped(self, table: bytes) -> np.ndarray:
        """Map each byte through a 256-entry lookup table."""
        return np.frombuffer(self.data.translate(table), np.uint8)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def code_points(self, positions: np.ndarray) -> np.ndarray:
        """Convert byte offsets in the batch to character offsets within each text."""
        starts = self.offsets[self.owners(positions)]
        continuations = self._trailing_bytes
        return (
            positions
            - starts
            - (
                np.searchsorted(continuations, positions)
                - np.searchsorted(continuations, starts)
            )
        )

    @cached_property
    def _trailing_bytes(self) -> np.ndarray:
        return np.flatnonzero(np.frombuffer(self.data, np.uint8) & 0xC0 == 0x80)


class Words:
    """The words of a batch, as maximal runs of bytes in `alphabet`. Text i has words `offsets[i]:offsets[i + 1]`."""

    def __init__(self, texts: Texts, alphabet: bytes):
        self.texts = texts
        self._edges = np.flatnonzero(
            np.diff(texts.mapped(alphabet).view(bool), prepend=False)
        )
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return group_indices(self.counts)

    def coded(self, lower: bool = True) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return `(indices, dictionary)`. If `lower` is set, lowercase A-Z first."""
        if not len(self):
            return np.zeros(0, np.int32), pa.array([], pa.large_binary())
        data = self.texts.data.lower() if lower else self.texts.data
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges) - 1, buffers
        )
        encoded = words_and_separators.take(
            np.arange(0, len(self._edges), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def numbers_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each lowercased word's one-based index in `vocabulary`, or 0 if it is out of vocabulary."""
        indices, dictionary = self.coded()
        return (pc.index_in(dictionary, vocabulary).fill_null(-1).to_numpy() + 1)[
            indices
        ]


def iter_text_batches(texts: pa.Array) -> Iterator[Texts]:
    """Split an array of texts into batches of about `SLICE_BYTES`."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = np.flatnonzero(np.diff(group_offsets(sizes)[:-1] // SLICE_BYTES)) + 1
    for start, stop in pairwise([0, *boundaries, len(texts)]):
        yield Texts(texts[start:stop])
        pa.default_memory_pool().release_unused()


def map_text_batches(
    spark: SparkSession, func: Callable[[Texts], pa.Array], return_type: str
) -> Column:
    """Apply `func` to batches of the `text` column as an Arrow UDF, returning a column of `return_type`."""

    def apply_to_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(batch) for batch in iter_text_batches(texts)])

    prepare_workers(spark)
    # Mark the UDF as nondeterministic so that the optimizer does not inline it into filters and evaluate it twice.
    return arrow_udf(apply_to_batches, return_type).asNondeterministic()(
        col("text").cast("string")
    )
