"""Token encoding, searchable token files and packing."""

import os
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spendscope.llm.packing import LENGTHS, best_fit, pack_documents
from spendscope.llm.token_shards import WaveletMatrix, read_token_shards, write_token_shards
from spendscope.llm.tokens import encoder, tokenizer_path
from tests.llm.conftest import odd_texts


def plain_ids(text):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_cached_encoding_equals_the_tokenizer():
    letters = random.Random(1)
    texts = odd_texts() + ["".join(letters.choices("ab. ,\n\t'!1\r é<|>", k=letters.randrange(15))) for _ in range(500)]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    wanted = [x.ids for x in tokenizer.encode_batch([x or "" for x in texts], add_special_tokens=False)]
    assert [np.frombuffer(x, "<u2").tolist() for x in encoder(tokenizer_path()).encode(texts)] == wanted


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 40), max_size=1500), st.data())
def test_wavelet_matrix_answers(ids, data):
    matrix = WaveletMatrix.build(np.array(ids, "<u2"))
    assert matrix.ids().tolist() == ids
    if ids:
        at, token = data.draw(st.integers(0, len(ids) - 1)), data.draw(st.sampled_from(ids))
        end = data.draw(st.integers(at, len(ids)))
        places = [i for i, x in enumerate(ids) if x == token]
        occurrence = data.draw(st.integers(0, len(places) - 1))
        assert matrix[at] == ids[at]
        assert matrix.count(token, at, end) == ids[at:end].count(token)
        assert matrix.find(token, occurrence) == places[occurrence]


def test_token_files_round_trip(spark, odd_docs, no_docs, tmp_path):
    write_token_shards(odd_docs, str(tmp_path / "a"), shard_tokens=500)
    assert len([x for x in os.listdir(tmp_path / "a") if x.endswith(".parquet")]) > 2
    start = 0
    for row, text in zip(read_token_shards(spark, str(tmp_path / "a")).orderBy("doc_id").collect(), odd_texts(), strict=True):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.start, row.n_tokens, ids) == (start, len(ids), [*plain_ids(text), 0])
        start += len(ids)
    write_token_shards(no_docs, str(tmp_path / "b"))
    assert read_token_shards(spark, str(tmp_path / "b")).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 8192), max_size=300))
def test_pieces_fit_without_overlap(sizes):
    sequence, offset, length = best_fit(np.array(sizes, np.int64))
    held = {}
    for size, to, at in sorted(zip(sizes, sequence, offset), key=lambda x: (x[1], x[2])):
        assert at == held.get(to, 0)
        held[to] = at + size
    for to, used in held.items():
        assert length[to] == min(x for x in LENGTHS if x >= used)


def test_every_token_is_packed_once(odd_docs, no_docs):
    found = {}
    for r in sorted(pack_documents(odd_docs).collect(), key=lambda r: (r.doc_id, r.piece)):
        assert r.start == found.get(r.doc_id, 0) and r.position + r.n_tokens <= r.sequence_length
        found[r.doc_id] = r.start + r.n_tokens
    assert found == {i * 3: len(plain_ids(text)) + 1 for i, text in enumerate(odd_texts())}
    assert pack_documents(no_docs).count() == 0
