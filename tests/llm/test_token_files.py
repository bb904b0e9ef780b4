"""Check that token files round-trip the exact IDs produced by tokenizing each full text."""

from __future__ import annotations

import os
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import make_edge_case_rows, normalize_rows
from walletlake.llm.elias_fano import EliasFano
from walletlake.llm.token_files import Shard, read_token_files, write_token_files
from walletlake.llm.tokenizing import Vocabulary

CHARACTERS = [*map(chr, range(0x100)), *"  \n\u0301\u2003İΣ😀"]
FRAGMENTS = [*CHARACTERS, "The", "ñu", "'s", "'ll", "...", "<|endoftext|>"]


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def both_encoders():
    vocabulary = Vocabulary.load(get_tokenizer_path())
    assert vocabulary.is_word_wise
    return vocabulary.encoder(2), Tokenizer.from_file(get_tokenizer_path())


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map("".join)
)
@example(
    " ".join(
        f"{left}{right} a{left}{right}" for left in FRAGMENTS for right in FRAGMENTS
    )
)
def test_per_word_encoding_matches_full_text_encoding(both_encoders, text):
    encode, tokenizer = both_encoders
    expected_ids = tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encode(text.encode()), "<u2").tolist() == expected_ids


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)),
    st.integers(1, 200),
    st.data(),
)
def test_elias_fano_select_returns_requested_range(base_values, repeats, data):
    numbers = sorted(base_values * repeats)
    serialized = EliasFano.encode(numbers).to_bytes()
    sequence, end_offset = EliasFano.from_bytes(b"head" + serialized, 4)
    start, stop = sorted(data.draw(st.integers(0, len(numbers))) for _ in range(2))
    assert sequence.select(start, stop).tolist() == numbers[
        start:stop
    ] and end_offset == 4 + len(serialized)


def test_encoded_offsets_use_near_minimal_space():
    offsets = np.cumsum(np.random.default_rng(1).integers(1, 2048, 100_000))
    assert (
        8 * len(EliasFano.encode(offsets).to_bytes()) / len(offsets)
        < np.log2(1024) + 2.25
    )


@pytest.mark.parametrize(
    ("name", "end_id"), [("word_bpe_49k.json", 2), ("byte_bpe_50k.json", 70_000)]
)
def test_edge_case_rows_round_trip_in_order(spark, odd_docs, tmp_path, name, end_id):
    folder = tmp_path / "token files"
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    write_token_files(
        odd_docs, str(folder), get_tokenizer_path(name), end_id, shard_tokens=2000
    )
    # Simulate a partial file left by a task whose executor was lost.
    (folder / "unlisted.idx").write_bytes(b"half")
    rows = read_token_files(spark, str(folder)).orderBy("start").collect()
    token_ids = [np.frombuffer(row.ids, "<u4").tolist() for row in rows]
    assert normalize_rows(
        zip((row.doc_id for row in rows), token_ids)
    ) == normalize_rows(
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text, *_ in make_edge_case_rows()
    )
    assert rows == sorted(rows, key=lambda row: (row.doc_id is None, row.doc_id or 0))
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(map(len, token_ids))
    )
    dtype = "<u2" if end_id == 2 else "<u4"
    arrays = [np.fromfile(path, dtype) for path in sorted(folder.glob("*.bin"))]
    assert len(arrays) > 3 and np.concatenate(arrays).tolist() == [
        token_id for row in token_ids for token_id in row
    ]
    shard = Shard.open(rows[-1].shard)
    assert (
        next(shard.documents(len(shard) - 1, len(shard)))[2].tolist() == token_ids[-1]
    )


def test_handles_empty_input_and_rejects_overwrite(spark, no_docs, tmp_path):
    folder = str(tmp_path / "tokens")
    write_token_files(no_docs, folder, get_tokenizer_path(), 2)
    assert read_token_files(spark, folder).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(no_docs, folder, get_tokenizer_path(), 2)
