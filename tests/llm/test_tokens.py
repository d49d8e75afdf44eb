"""Token files and power-of-two sequences against the tokenizer itself."""

from __future__ import annotations

import functools
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rxlens.llm.packing import binary_sequences, piece_lengths
from rxlens.llm.token_files import read_token_files, write_token_files
from rxlens.llm.token_ids import encoder
from rxlens.llm.word_packing import pack, unpack

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]

# Made-up texts with unusual spaces, marks and special-token names.
TEXTS = [None, "", " ", "\n\n", "a", "The end.", "It's  two   spaces\t\ttabs \n x", "don't!!stop ***now*** 3.14,15", "a<|endoftext|>b c",
         " \n\nx  y\x1cz\x85w", "Größe été año ΣΑΣ. İstanbul", "é ,́ x", "日本語 テキスト。 مرحبا", "word " * 3000, ".a,b;c", "<|startoftext|>"]


@pytest.mark.parametrize("name", FILES)
@given(text=st.lists(st.sampled_from([*" \n\t\r  \x1c\x85.,'!&%#|aZé1²ß́_-", "'s", "the", " Ab"]), max_size=12).map("".join))
@settings(max_examples=400, deadline=None)
def test_pieces_encode_like_the_whole(name, text):
    path = f"{FOLDER}/{name}"
    tokenizer = load(path)
    got = np.frombuffer(encoder(path).encode([text, "x " + text])[0], "<u4").tolist()
    assert got == tokenizer.encode(text, add_special_tokens=False).ids


@given(st.lists(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 40) | st.just(0), min_size=1, max_size=600), min_size=1, max_size=5))
@settings(max_examples=200, deadline=None)
def test_words_round_trip(lists):
    ids, bounds = np.concatenate([np.array(x, np.uint32) for x in lists]), np.cumsum([0, *map(len, lists)])
    words, blocks, starts = pack(ids, bounds)
    sizes = np.concatenate([np.diff([*range(0, len(x), 256), len(x)]) for x in lists])
    assert blocks[-1] == len(sizes) and starts[-1] == len(words)
    assert unpack(words, starts[:-1], sizes).tolist() == ids.tolist()


load = functools.cache(Tokenizer.from_file)


def expected(path, end_id):
    tokenizer = load(path)
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, end_id] for t in TEXTS]


def test_files_hold_documents_in_order(spark, documents, tmp_path):
    path = f"{FOLDER}/{FILES[0]}"
    rows = [(97 - 3 * k, t) for k, t in enumerate(TEXTS)]
    write_token_files(documents(rows), path, 2, f"{tmp_path}/ids")
    got = read_token_files(spark, f"{tmp_path}/ids").orderBy("doc_id").collect()
    start = 0
    for row, (doc_id, ids) in zip(got, reversed([(r[0], x) for r, x in zip(rows, expected(path, 2))]), strict=True):
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    write_token_files(documents([]), path, 2, f"{tmp_path}/none")
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_sequences_cover_each_document_once(documents):
    path = f"{FOLDER}/{FILES[1]}"
    got = binary_sequences(documents(enumerate(TEXTS)), path, 1).collect()
    assert len({r.sequence_id for r in got}) == len(got)
    for doc_id, ids in enumerate(expected(path, 1)):
        mine = sorted((r.start, r) for r in got if r.doc_id == doc_id)
        assert [r.length for _, r in mine] == piece_lengths(len(ids), 2048)
        assert np.frombuffer(b"".join(r.ids for _, r in mine), "<u4").tolist() == ids
        assert {r.doc_tokens for _, r in mine} == {len(ids)} and all(r.length & (r.length - 1) == 0 and r.offset == 0 for _, r in mine)
    assert binary_sequences(documents([]), path, 1).count() == 0
