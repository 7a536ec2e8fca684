"""Encoders that tokenize a task's text batches using the ``tokenizers`` library."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pledgecast.llm.arrays import batch_by_weight, release_memory, slice_by_weight

_IDS = pa.list_(pa.uint32())
_ENCODED_WORDS = pa.schema({"word": pa.string(), "ids": _IDS})
_STEP_BYTES = 6 << 20
_WORD_BYTES_PER_CALL = 1 << 12


class TextEncoder:
    """Encodes each text as a whole. Works with any tokenizer."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)

    def encode(
        self, texts: pa.Array, slices: Iterable[slice]
    ) -> Iterator[pa.ListArray]:
        """Yield token IDs for each slice of non-null texts, without adding special tokens."""
        for rows in slices:
            encodings = (
                self._tokenizer.encode(text, add_special_tokens=False)
                for text in texts[rows].to_pylist()
            )
            yield pa.array([encoding.ids for encoding in encodings], _IDS)


class WordwiseEncoder(TextEncoder):
    """Encodes each distinct word once, for tokenizers that split on and discard whitespace.

    Words and their token IDs are cached across batches, up to ``memory_bytes``.
    """

    def __init__(self, tokenizer_json: str, memory_bytes: int = 64 << 20):
        super().__init__(tokenizer_json)
        self._free_bytes = memory_bytes
        self._remembered: list[pa.RecordBatch] = []

    def encode(
        self, texts: pa.Array, slices: Iterable[slice]
    ) -> Iterator[pa.ListArray]:
        for batch in batch_by_weight(
            (texts[rows] for rows in slices), _STEP_BYTES, lambda chunk: chunk.nbytes
        ):
            word_lists = [pc.ascii_split_whitespace(chunk) for chunk in batch]
            encoded = pa.chunked_array(
                [words.values for words in word_lists]
            ).dictionary_encode()
            ids_by_word = self._ids_of(encoded.chunks[-1].dictionary.cast(pa.string()))
            for words, encoded_chunk in zip(word_lists, encoded.chunks, strict=True):
                ids = ids_by_word.take(encoded_chunk.indices)
                yield pa.ListArray.from_arrays(
                    ids.offsets.take(words.offsets), ids.values
                )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Look up token IDs for distinct ``words``, encoding any cache misses.

        The hash table is built on ``words`` only; the much larger cache is scanned against it.
        """
        cache = pa.Table.from_batches(self._remembered, _ENCODED_WORDS)
        hits = cache.filter(pc.is_in(cache["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, hits["word"])))
        ids = pa.chunked_array(self._encode_words(misses), _IDS).combine_chunks()
        new_entries = pa.record_batch([misses, ids], schema=_ENCODED_WORDS)
        if len(new_entries) and new_entries.nbytes <= self._free_bytes:
            self._remembered.append(new_entries)
            self._free_bytes -= new_entries.nbytes
        lookup = pa.Table.from_batches([*hits.to_batches(), new_entries])
        release_memory()
        return lookup["ids"].take(pc.index_in(words, lookup["word"])).combine_chunks()

    def _encode_words(self, words: pa.Array) -> Iterator[pa.ListArray]:
        for rows in slice_by_weight(
            pc.binary_length(words).to_numpy(), _WORD_BYTES_PER_CALL
        ):
            batch = words[rows].to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            yield pa.ListArray.from_arrays(
                offsets.astype(np.int32), np.uint32(encoding.ids)
            )
