"""Byte-level BPE against the tokenizers library, and exact round trips."""

import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spokewise.llm import bpe

# Made-up texts: white space of every kind, a special token's string, letters outside Latin, long pieces.
ODD = ["", " ", "  a  b\n\n c\t\t", "it's we'll '' 's", "x<|endoftext|> y", "!\x1c!\x85   a", "Größe ½ 日本語 \U0001f600‍", "=" * 500, "ab" * 4000]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    out = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    out.no_padding(), out.no_truncation()
    return out


@pytest.fixture(scope="module")
def encoder() -> bpe.Encoder:
    return bpe.Encoder(bpe.default_vocabulary())


def test_odd_texts_get_the_library_s_ids(library, encoder):
    for text in ODD:
        assert encoder.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids, text[:20]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.characters(codec="utf-8"), st.sampled_from(" \n'!aest1"))))
def test_any_text_gets_the_library_s_ids(library, encoder, text):
    assert encoder.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_tables_keep_rows_and_restore_texts(spark):
    rows = [(k, t, "x") for k, t in enumerate(ODD)] + [(1, ODD[3], "x"), (None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    vocabulary = bpe.default_vocabulary()
    out = bpe.decode(bpe.encode(df, vocabulary), vocabulary).collect()
    assert sorted((r.doc_id or -1, r.decoded) for r in out) == sorted((k or -1, t or "") for k, t, _ in rows)
    assert bpe.encode(df.limit(0), vocabulary).count() == 0


def test_broken_characters_and_null_lists_decode(spark):
    df = spark.createDataFrame([(1, [bpe.default_vocabulary().byte_ids[0xC3]]), (2, None)], "k long, token_ids array<int>")
    assert {r.k: r.decoded for r in bpe.decode(df, bpe.default_vocabulary()).collect()} == {1: "�", 2: ""}


def test_digests_are_those_of_the_library(spark, small_dir, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = bpe.token_digests(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
