"""Test sequence packing against uncached tokenization and best-fit decreasing bin packing."""

import os
import random
import zlib
from bisect import bisect_left, insort
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.samples import make_df, values
from tributary.llm.packing import assemble_sequences, pack_pieces
from tributary.llm.pieces import TokenEncoder, tokenize_and_split
from tributary.llm.queries import TOKENIZER_FILE, packing_layout


def vocabulary(filename: str = TOKENIZER_FILE) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / filename


def count_best_fit_bins(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        best = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(best) if best < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_valid_sequences(rows: list, capacity: int) -> int:
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def assert_token_ids_equal(
    encoder: TokenEncoder, tokenizer: Tokenizer, texts: list[bytes]
) -> None:
    actual = encoder.encode(pa.array(texts, pa.binary())).to_pylist()
    decoded_texts = [text.decode(errors="replace") for text in texts]
    expected = tokenizer.encode_batch(decoded_texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == [
        enc.ids for enc in expected
    ]


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = vocabulary(request.param).read_text()
    return TokenEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None)
@given(st.text("aZ1'sΣİé.<|> \t\n\x0b\x0c\r\x1c\x85\xa0\u0301\u2003𝔸") | st.text())
@example("T\u0308 ΟΔΟΣ İs ǅß. a<|endoftext|> <|ENDOFTEXT|> it'S Привет!?")
def test_word_cache_preserves_token_ids(encoders, text):
    assert_token_ids_equal(*encoders, [text.encode(), b"", text[::-1].encode()])


def test_malformed_bytes_are_tokenized_as_replacement_characters(encoders):
    # Intentionally invalid UTF-8.
    assert_token_ids_equal(
        *encoders, [b"caf\xc3 caf\xc3\xa9. \xff, x\xe2\x82", b"\x80"]
    )


def test_cache_eviction_preserves_token_ids():
    tokenizer_json = vocabulary().read_text()
    encoder = TokenEncoder(tokenizer_json, remembered_bytes=1000)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for seed in range(20):
        assert_token_ids_equal(
            encoder, tokenizer, [prose(seed).encode(), prose(seed // 2, 5).encode()]
        )


def test_job_splits_only_long_documents_and_preserves_all_tokens(spark, folder):
    texts = [*EDGE_CASE_TEXTS, "a " * 2047, "a " * 2048, prose(0, 5000)]
    (folder / "documents.parquet").write(documents(spark, texts))
    tokenizer = Tokenizer.from_file(str(vocabulary()))
    expected = []
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, piece in enumerate(np.split(ids, range(2048, len(ids), 2048))):
            expected.append(
                (doc_id, piece_index, 2048 * piece_index, len(piece), zlib.crc32(piece))
            )
    rows = packing_layout(spark, folder.path).collect()
    assert sorted(row[:5] for row in rows) == expected
    assert count_valid_sequences(rows, 2048) == count_best_fit_bins(
        [r.length for r in rows], 2048
    )


def test_sequence_count_is_close_to_best_fit_with_skewed_lengths(spark):
    rng = random.Random(0)
    lengths = [min(int(rng.lognormvariate(3, 1)) + 1, 128) for _ in range(1400)] + [
        5
    ] * 700
    pieces = with_conflicting_columns(
        make_df(spark, "length int", [{"length": length} for length in lengths])
    )
    rows = pack_pieces(pieces, 128).collect()
    assert Counter((row.length, row.id) for row in rows) == Counter(
        (n, "extra") for n in lengths
    )
    assert count_valid_sequences(rows, 128) <= 1.01 * count_best_fit_bins(lengths, 128)


def test_assembled_sequences_keep_duplicate_rows_at_separate_offsets(spark):
    docs = documents(spark, ["a a", "a a"], doc_id=[None, None])
    packed_df = pack_pieces(
        tokenize_and_split(docs, vocabulary(), capacity=6, end_id=7), capacity=6
    )
    [(ids, offsets)] = values(assemble_sequences(packed_df), "ids", "offsets")
    token_id = Tokenizer.from_file(str(vocabulary())).token_to_id("a</w>")
    assert (np.frombuffer(ids, "<u4").tolist(), offsets) == (
        [token_id, token_id, 7] * 2,
        [0, 3],
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(make_df(spark, "length int", [{"length": length}]), 8)
