"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

import os
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shoptrail.llm.texts import NOT_WHITE_SPACE, TEXT_END, Texts, Words

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Each Python process clears its cache of words and their token ids once it exceeds this size.
REMEMBERED_BYTES = 64 << 20

_STRINGS_PER_CALL = 4096
_ID_LISTS = pa.large_list(pa.int32())

# Letters whose category and case are stable across Unicode versions, and punctuation that never merges with a word.
_STEM, _TAIL = "[A-Za-zÀ-ÖØ-öø-ÿА-я]+", r"[.,;:!?*#$%&)]*"
_PROBE_TEXT = " It's  a\tTEST, too.\n\nOf 12 3\r\n's Ünï!?\x0bcode*#$%&);:\x0c中 文 ! ? \u0301e Язык. "

Encode = Callable[[Texts], tuple[np.ndarray, np.ndarray]]


def default_tokenizer_file() -> str:
    """Return the path of the default tokenizer in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class Encoder:
    """Produces the same token ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    Some tokenizers ignore case and whitespace, and encode each word and its trailing punctuation independently. For
    those, encoded pieces are cached and only cache misses go to the library, which is many times faster. A probe text
    detects whether a tokenizer qualifies; otherwise the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                idx
                for token, idx in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._forget()

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = Texts(pa.array([_PROBE_TEXT, *added_tokens]))
        self.by_word = all(
            map(np.array_equal, self._word_by_word(probe), self._text_by_text(probe))
        )

    def encode(self, texts: Texts, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `eos_id` appended to each text, and the per-text offsets."""
        ids, offsets = (
            self._word_by_word(texts) if self.by_word else self._text_by_text(texts)
        )
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def _text_by_text(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._ask(texts.data.split(bytes([TEXT_END]))[:-1])
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()

    def _word_by_word(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts, NOT_WHITE_SPACE)
        indices, dictionary = words.coded(lower=False)
        dictionary = dictionary.view(pa.large_string())
        stems, punctuation = pc.extract_regex(
            dictionary, f"^(?P<stem>{_STEM})(?P<tail>{_TAIL})$"
        ).flatten()
        word_parts = [
            pc.coalesce(pc.ascii_lower(stems), dictionary),
            punctuation.fill_null(""),
        ]
        pieces = pa.concat_arrays(word_parts).dictionary_encode()
        interleaved = self._recall(pieces.dictionary).take(
            pieces.indices.to_numpy().reshape(2, -1).T.ravel()
        )
        encoded = pa.LargeListArray.from_arrays(
            interleaved.offsets.to_numpy()[::2], interleaved.values
        ).take(indices)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[words.offsets]

    def _ask(self, strings: Sequence[bytes]) -> pa.LargeListArray:
        ids = [pa.array([], _ID_LISTS)]
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            batch = [
                string.decode(errors="replace")
                for string in strings[start : start + _STRINGS_PER_CALL]
            ]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids.append(pa.array([encoding.ids for encoding in encodings], _ID_LISTS))
        return pa.concat_arrays(ids)

    def _ask_stems(self, stems: Sequence[bytes]) -> Iterator[pa.LargeListArray]:
        """Encode each batch of stems as one string for speed, or separately if end-of-word tokens cannot split it."""
        for start in range(0, len(stems), _STRINGS_PER_CALL):
            batch = stems[start : start + _STRINGS_PER_CALL]
            ids = self._ask([b" ".join(batch)]).values
            ends = np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1
            yield (
                pa.LargeListArray.from_arrays(np.append(0, ends), ids)
                if len(ends) == len(batch)
                else self._ask(batch)
            )

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.large_string()), pa.array(
            [], _ID_LISTS
        )

    def _recall(self, pieces: pa.Array) -> pa.LargeListArray:
        if self._pieces.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        # This argument order makes Arrow build its hash table on the smaller side.
        piece_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        hits = np.flatnonzero(piece_indices >= 0)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        is_stem = pc.match_substring_regex(pieces.take(misses), f"^{_STEM}$").to_numpy(
            zero_copy_only=False
        )
        misses = np.concatenate([misses[is_stem], misses[~is_stem]])
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        new_pieces = pieces.take(misses)
        stems, non_stems = np.split(
            new_pieces.view(pa.large_binary()).to_numpy(zero_copy_only=False),
            [is_stem.sum()],
        )
        ids = pa.concat_arrays(
            [self._ids, *self._ask_stems(stems), self._ask(non_stems)]
        )
        self._pieces, self._ids = pa.concat_arrays([self._pieces, new_pieces]), ids
        return ids.take(cache_indices)


@lru_cache(maxsize=1)
def _get_process_encoder(definition: str) -> Encoder:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | None, eos_id: int
) -> Encode:
    """Wrap `Encoder.encode` for use in tasks. The tokenizer file is broadcast, so executors need no local copy."""
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file or default_tokenizer_file()).read_text("utf-8")
    )
    return lambda texts: _get_process_encoder(definition.value).encode(texts, eos_id)
