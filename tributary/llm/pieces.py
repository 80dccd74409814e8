"""Tokenize documents and split them into pieces that fit in a training sequence."""

from __future__ import annotations

import re
import string
import struct
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.models import Model

from tributary.llm.workers import Batches, map_batches, split_text_batches, encode_utf8

TOKEN_ID_BYTES = 4
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

# Cache limit per Python worker; enough for about 700,000 words.
_MAX_CACHE_BYTES = 24 * 2**20

# Keep batches small: the word and id arrays use many times the memory of the source text.
_BYTES_PER_BATCH = 2**20

# A plain word has Latin, Greek or Cyrillic letters. Any punctuation but the apostrophe may follow.
_LETTERS = "".join(
    letter for letter in map(chr, range(0x500)) if letter.lower().isalpha()
)
_PUNCTUATION = string.punctuation.replace("'", "")
_PLAIN_WORD = re.compile(f"[{_LETTERS}]+")
_PUNCTUATED_WORD = f"^([{_LETTERS}]+)([{re.escape(_PUNCTUATION)}]+)$"

# The fast path is enabled only if it produces the same ids as the full tokenizer for this text.
_PROBE_TEXT = f" It's 12 o'clock .\t{_LETTERS}\n\nSo  ,\r\nthen?!\v-\fgo{' go'.join(_PUNCTUATION)} ".encode()


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize ``text``, append ``end_id`` and split into pieces of ``capacity`` plus a remainder.

    A null or empty text yields one piece with only ``end_id``. Duplicate rows yield duplicate pieces.

    Args:
        tokenizer_path: Path to a ``tokenizers`` file; it only needs to be readable on the driver.

    Returns:
        ``doc_id``, the zero-based ``piece`` index, ``start`` and ``length`` in tokens, and ``ids``
        as little-endian unsigned 32-bit integers.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = docs.sparkSession.sparkContext.broadcast(TokenEncoder(definition))
    schema = to_arrow_schema(StructType.fromDDL(PIECE_SCHEMA))
    end_token = _serialize_token_ids([end_id])
    piece_bytes = capacity * TOKEN_ID_BYTES

    def tokenize_batches(batches: Batches) -> Batches:
        for block in split_text_batches(batches, _BYTES_PER_BATCH):
            pieces = []
            encoded = encoder.value.encode(block["text"])
            for doc_id, text_ids in zip(block["doc_id"].to_pylist(), encoded):
                ids = text_ids.as_py() + end_token
                for index, offset in enumerate(range(0, len(ids), piece_bytes)):
                    chunk = ids[offset : offset + piece_bytes]
                    pieces.append(
                        (
                            doc_id,
                            index,
                            index * capacity,
                            len(chunk) // TOKEN_ID_BYTES,
                            chunk,
                        )
                    )
            yield pa.record_batch([*zip(*pieces)], schema=schema)

    texts = docs.select(
        F.col("doc_id").cast("bigint"), encode_utf8("text").alias("text")
    )
    return map_batches(texts, tokenize_batches, PIECE_SCHEMA)


class TokenEncoder:
    """Encodes UTF-8 text as token ids.

    If the tokenizer ignores whitespace, a text's ids are the concatenated ids of its words. Each
    distinct word is then tokenized once and cached, and plain words are passed directly to the
    tokenizer's model, which is many times faster. Otherwise, texts are tokenized whole.
    """

    def __init__(self, definition: str, remembered_bytes: int = _MAX_CACHE_BYTES):
        self._definition = definition
        self._remembered_bytes = remembered_bytes
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text in full, without adding special tokens. Input and output are binary."""
        if self._goes_by_words:
            return self._by_words(texts)
        return pa.array(map(self._tokenize, texts.to_pylist()), pa.binary())

    def _by_words(self, texts: pa.Array) -> pa.Array:
        def split_punctuation_and_encode(words: pa.Array) -> pa.Array:
            separated = pc.replace_substring_regex(words, _PUNCTUATED_WORD, r"\1 \2")
            return _encode_by_word(separated, self._recall)

        return _encode_by_word(
            texts.cast(pa.binary()).view(pa.string()), split_punctuation_and_encode
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, tokenizing only the cache misses."""
        # Build the hash table from the input words, not the much larger cache, to keep it small.
        indices = pc.index_in(self._known["word"], value_set=words)
        cached_ids = self._known["ids"].filter(indices.is_valid())
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        ids = pa.concat_arrays(
            [*cached_ids.chunks, self._learn(words.take(miss_indices))]
        )
        return ids.take(np.argsort(np.append(hit_indices, miss_indices)))

    def _learn(self, words: pa.Array) -> pa.Array:
        ids = pa.array(
            map(self._tokenize_word, words.view(pa.binary()).to_pylist()), pa.binary()
        )
        if len(words):
            self._known = pa.concat_tables(
                [self._known, pa.table({"word": words, "ids": ids})]
            )
        while self._known.nbytes > self._remembered_bytes:
            # Frequent words are cached early, so evict the newer half.
            self._known = self._known.slice(length=len(self._known) // 2)
        return ids

    def _tokenize_word(self, word: bytes) -> bytes:
        decoded = word.decode(errors="replace")
        if not _PLAIN_WORD.fullmatch(decoded):
            return self._tokenize(word)
        tokens = self._model.tokenize(decoded.translate(self._spellings))
        return _serialize_token_ids([token.id for token in tokens])

    def _tokenize(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return _serialize_token_ids(encoding.ids)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _model(self) -> Model:
        return self._tokenizer.model

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """A translation table from each letter to its normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def normalize_letter(letter: str) -> str:
            normalized = normalizer.normalize_str(letter) if normalizer else letter
            parts = (
                pre_tokenizer.pre_tokenize_str(normalized)
                if pre_tokenizer
                else [(normalized, None)]
            )
            return "".join(part for part, _ in parts)

        return {ord(letter): normalize_letter(letter) for letter in _LETTERS}

    @cached_property
    def _goes_by_words(self) -> bool:
        return self._by_words(pa.array([_PROBE_TEXT])).to_pylist() == [
            self._tokenize(_PROBE_TEXT)
        ]


def _encode_by_word(
    texts: pa.Array, encode_words: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Concatenate the ids of each text's words. ``encode_words`` receives the distinct words."""
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.flatten().dictionary_encode()
    ids = encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
    return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")


def _serialize_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
