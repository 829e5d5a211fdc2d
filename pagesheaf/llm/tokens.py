"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pagesheaf.files import SharedPath
from pagesheaf.llm.arrays import to_binary_array, bytes_and_offsets, iter_text_chunks
from pagesheaf.scratch import ship_library

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_BYTES = 4

_CACHED_BYTES = 16 * 2**20
_CHUNK_BYTES = 8 * 2**20
_BYTES_PER_CALL = 2**14
_IS_DELIMITER = bytes(byte in b" \n,." for byte in range(256))


class TokenizerFile:
    """A tokenizer loaded from ``path``, a local file or URI. Defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``.

    The file is read once and broadcast, so executors do not need access to it. Its size is independent of the corpus.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        definition = SharedPath(
            spark, path if ":/" in path else f"file:{os.path.abspath(path)}"
        ).read_text()
        name = os.path.basename(path).removesuffix(".json")
        self.version = f"{name}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"
        self._definition = spark.sparkContext.broadcast(definition)
        ship_library(spark)

    def ids(self, text: Column | str) -> Column:
        """Return the token ids packed as little-endian unsigned 32-bit integers. No special tokens are added."""
        definition = self._definition

        @arrow_udf("binary")
        def token_ids(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    pa.array([], pa.binary()),
                    *_get_encoder(definition.value).encode(texts),
                ]
            )

        return token_ids(text)


class _Encoder:
    """Encodes texts. For byte-level BPE it caches ids per distinct word, which gives the same result much faster."""

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.post_processor = None
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip or token.rstrip or set(token.content) & set(" \n,.")
                for token in added_tokens
            )
        )
        self._forget_words()

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        for chunk in iter_text_chunks(
            [pa.record_batch({"text": texts.fill_null("")})], _CHUNK_BYTES
        ):
            if self._by_word:
                words, first_word_indices = _pretokenize(chunk["text"])
                ids = self._cached_ids(words)
                offsets = ids.offsets.to_numpy()[first_word_indices]
            else:
                ids = self._ids(chunk["text"])
                offsets = ids.offsets.to_numpy()
            yield to_binary_array(ids.values.to_numpy(), offsets.astype(np.int64))
        # Workers are reused, so release Arrow's pooled memory to make it available to other operators.
        pa.default_memory_pool().release_unused()

    def _cached_ids(self, words: pa.Array) -> pa.ListArray:
        if self._known_words.nbytes > _CACHED_BYTES:
            self._forget_words()
        words = words.dictionary_encode()
        cache_indices = (
            pc.index_in(words.dictionary, self._known_words)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._known_words) + np.arange(
            len(cache_misses)
        )
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._ids(words.dictionary.take(cache_misses))]
        )
        self._known_words = pa.concat_arrays(
            [self._known_words, words.dictionary.take(cache_misses)]
        )
        return self._known_ids.take(cache_indices).take(words.indices)

    def _ids(self, texts: pa.Array) -> pa.ListArray:
        ids = [pa.array([], pa.list_(pa.uint32()))]
        for chunk in iter_text_chunks(
            [pa.record_batch({"text": texts})], _BYTES_PER_CALL
        ):
            encodings = self._tokenizer.encode_batch_fast(
                chunk["text"].to_pylist(), add_special_tokens=False
            )
            ids.append(pa.array([encoding.ids for encoding in encodings], ids[0].type))
        return pa.concat_arrays(ids)

    def _forget_words(self) -> None:
        self._known_words = pa.array([], pa.string())
        self._known_ids = self._ids(self._known_words)


@lru_cache(maxsize=2)
def _get_encoder(definition: str) -> _Encoder:
    """Return this worker process's encoder, whose word cache is reused across tasks."""
    return _Encoder(definition)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries no byte-level token can span. Return the words and each text's first word index.

    Splits occur before a space or line feed that follows a guaranteed non-whitespace character (printable ASCII or a
    two-byte character from U+00C0 up), and before a comma or period that follows a lowercase ASCII letter.
    """
    data, offsets = bytes_and_offsets(texts)
    delimiter_positions = (
        np.flatnonzero(np.frombuffer(data.translate(_IS_DELIMITER), bool)[2:]) + 2
    )
    data = np.frombuffer(data, np.uint8)
    prev_byte = data[delimiter_positions - 1]
    lead_byte = data[delimiter_positions - 2]
    after_non_space = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    after_lowercase = (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[delimiter_positions] = np.where(
        data[delimiter_positions] <= 0x20, after_non_space, after_lowercase
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )
