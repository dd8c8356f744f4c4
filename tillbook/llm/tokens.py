"""Tokenize texts using a Hugging Face `tokenizers` definition file."""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillbook.llm.workers import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
    slice_text_batches,
)
from tillbook.shipping import ship_library

ID_BYTES = 4

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 40
_LEADING_LETTERS = r"^[^[:punct:]]+"
_END_OF_LATIN = 0x250


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition, serialized to the executors with each task.

    Set `by_word` if the tokenizer lowercases, drops whitespace and passes each run of letters to
    its model as one pre-token. A text's token ids are then the concatenation of its words' ids, so
    each distinct word is encoded only once, which is several times faster.
    """

    definition: str
    by_word: bool = False

    @classmethod
    def load(
        cls, filename: str, directory: str | None = None, by_word: bool = False
    ) -> Vocabulary:
        """Load a local file. `directory` defaults to the `TOKENIZER_DIR` environment variable."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], filename)
        return cls(path.read_text(encoding="utf-8"), by_word)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, eos_id: int, packed: bool = False
) -> DataFrame:
    """Tokenize each text in full and append `eos_id`.

    Returns `doc_id`, `n_tokens`, `offset` and `ids`. `ids` is an array or, if `packed` is set,
    little-endian uint32 bytes that trainers can memory-map. Null or empty text produces only the
    EOS token. Row order and partitioning are preserved, and `offset` is the row's token offset
    within its partition.
    """
    ship_library(docs.sparkSession)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(vocabulary)
        batch_offset = 0
        for batch in slice_text_batches(batches, "text"):
            ids, offsets = encoder.encode(batch["text"].fill_null(""))
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            if packed:
                ids_col = to_binary_array(
                    ids.astype("<u4").view(np.uint8), offsets * ID_BYTES
                )
            else:
                ids_col = to_list_array(ids, offsets)
            columns = [
                batch["doc_id"],
                np.diff(offsets),
                batch_offset + offsets[:-1],
                ids_col,
            ]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "offset", "ids"])
            batch_offset += len(ids)

    schema = f"doc_id long, n_tokens long, offset long, ids {'binary' if packed else 'array<int>'}"
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(encode_batches, schema)


class _Encoder:
    """Per-worker tokenizer. Caches the first words it sees, which tend to cover the common ones."""

    def __init__(self, vocabulary: Vocabulary):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = vocabulary.by_word
        if self._by_word:
            self._model = self._tokenizer.model
            self._known: dict[str, bytes] = {}
            self._spellings = _build_latin_normalization_map(self._tokenizer)
            self._latin_word = re.compile(f"[{''.join(map(chr, self._spellings))}]+")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if self._by_word:
            words = pc.ascii_split_whitespace(texts.cast(pa.string()))
            dict_array = words.flatten().dictionary_encode()
            data, offsets = flatten_bytes(
                self._word_ids(dict_array.dictionary).take(dict_array.indices)
            )
            offsets = offsets[sizes_to_offsets(pc.list_value_length(words).to_numpy())]
        else:
            encoded = [self._ids(text.as_py()) for text in texts]
            data, offsets = flatten_bytes(pa.array(encoded, pa.large_binary()))
        return data.view(np.int32), offsets // ID_BYTES

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word.

        Latin words are looked up separately from their trailing punctuation, so `The,` hits the
        cache entry for `the`.
        """
        stems = pc.ascii_rtrim(words, string.punctuation)
        is_latin = pc.match_substring_regex(stems, f"^{self._latin_word.pattern}$")
        suffixes = pc.replace_substring_regex(
            words, _LEADING_LETTERS, "", max_replacements=1
        )
        prefixes = pc.if_else(is_latin, pc.ascii_lower(stems), words)
        parts = pa.concat_arrays(
            [prefixes, pc.if_else(is_latin, suffixes, "")]
        ).dictionary_encode()
        ids = self._remembered_ids(parts.dictionary).take(parts.indices)
        separator = pa.scalar(b"", pa.large_binary())
        return pc.binary_join_element_wise(
            ids[: len(words)], ids[len(words) :], separator
        )

    def _remembered_ids(self, words: pa.Array) -> pa.Array:
        keys = words.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._known.get, keys))
        for i in [i for i, cached in enumerate(ids) if cached is None]:
            ids[i] = self._new_word_ids(keys[i])
            if (
                len(self._known) < _MAX_CACHED_WORDS
                and len(keys[i]) <= _MAX_CACHED_WORD_LENGTH
            ):
                self._known[keys[i]] = ids[i]
        return pa.array(ids, pa.large_binary())

    def _new_word_ids(self, word: str) -> bytes:
        """Encode an uncached word. Latin words are normalized and passed directly to the model."""
        if not self._latin_word.fullmatch(word):
            return self._ids(word)
        tokens = self._model.tokenize(word.translate(self._spellings))
        return array("i", [token.id for token in tokens]).tobytes()

    def _ids(self, text: str) -> bytes:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return array("i", encoding.ids).tobytes()


def _build_latin_normalization_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each Latin letter that stays alphabetic after normalization to its pre-tokenized form."""
    letters = filter(str.isalpha, map(chr, range(_END_OF_LATIN)))
    normalized = {
        ord(letter): tokenizer.normalizer.normalize_str(letter) for letter in letters
    }
    return {
        code_point: tokenizer.pre_tokenizer.pre_tokenize_str(form)[0][0]
        for code_point, form in normalized.items()
        if form.isalpha()
    }


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> _Encoder:
    return _Encoder(vocabulary)
