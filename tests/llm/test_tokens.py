"""Token ids, files, packing and counts against the tokenizers library."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from lineagebook.llm import packing, token_counts, token_files
from lineagebook.llm.tokenizing import WordEncoder, vocabulary_path, word_encoder

PARTS = ["a", "B", "é", "é", " ", "\n", "\t", "\xa0", "1", "'s", "'ll", "...", ",", "<|endoftext|>", "<|", "Σ", "İ", "ß",
         "中", "👍", "ing", "the", "_", "\x00", "thereabouts"]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return lambda t: tokenizer.encode(t or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def texts():
    r = random.Random(1)
    return ["".join(r.choices(PARTS, k=r.randint(0, 15))) for _ in range(3000)] + ["", "thereabouts" * 90]


def test_word_encoder_gives_the_librarys_ids(library, texts):
    ids, bounds = word_encoder(vocabulary_path()).encode(pa.array([*texts, None]))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [library(t) for t in [*texts, None]]


def test_transducer_counts_as_the_library_does(library, texts):
    assert token_counts.compiled(vocabulary_path()).count(texts).tolist() == [len(library(t)) for t in texts]


def test_a_small_transducer_table_that_restarts_still_counts_right(library, texts):
    small = token_counts.Transducer(vocabulary_path(), max_states=50)
    found = np.concatenate([small.count(texts[i:i + 500]) for i in range(0, len(texts), 500)])
    assert found.tolist() == [len(library(t)) for t in texts]


def test_re_pair_round_trip_and_random_access():
    r = np.random.default_rng(2)
    ids = np.tile(r.integers(0, 49408, 400), 20).astype(np.uint32)
    ids[1000:1100] = 7  # a run of one id overlaps itself
    ends = np.array([0, 99, 4000, len(ids) - 1])
    symbols, rules, at = token_files.re_pair(ids, ends)
    assert len(symbols) < len(ids) / 2 and (symbols[at] == ids[ends]).all()
    assert (token_files.decode(symbols, rules) == ids).all()
    lengths = token_files.rule_lengths(rules)
    for a, b in [(0, 1), (17, 5000), (1001, 1003), (len(ids) - 1, len(ids))]:
        assert (token_files.decode_span(symbols, rules, lengths, a, b) == ids[a:b]).all()


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_of_odd_rows(spark, odd_docs, no_docs, library, tmp_path):
    token_files.write_token_files(odd_docs, str(tmp_path / "files"), vocabulary_path())
    rows = token_files.documents_in(spark.read.parquet(str(tmp_path / "files"))).orderBy("start").collect()
    want = {(r.doc_id, len(ids), crc(ids)) for r in odd_docs.collect() for ids in [library(r.text) + [2]]}
    assert {(r.doc_id, r.n_tokens, r.ids_crc32) for r in rows} == want and len(rows) == odd_docs.count()
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    assert [r.doc_id or 0 for r in rows] == sorted(r.doc_id or 0 for r in rows)
    assert token_files.documents_in(token_files.token_shards(no_docs, vocabulary_path())).isEmpty()


def test_packing_places_every_id_once():
    lengths = np.random.default_rng(3).integers(1, 5000, 700)
    pieces = packing.pack(lengths)
    used = np.zeros((len(lengths), 5000), int)
    filled = np.zeros((pieces[:, 3].max() + 1, packing.WINDOW), int)
    for d, start, n, sequence, offset in pieces:
        used[d, start:start + n] += 1
        filled[sequence, offset:offset + n] += 1
    assert (used == (np.arange(5000) < lengths[:, None])).all() and filled.max() == 1
    assert len(filled) == -(-lengths.sum() // packing.WINDOW)


def test_packing_and_counts_of_odd_rows(odd_docs, no_docs, library):
    pieces = packing.packed_pieces(odd_docs, vocabulary_path()).collect()
    want = [len(library(r.text)) + 1 for r in odd_docs.collect()]
    assert sum(p.length for p in pieces) == sum(want)
    counts = token_counts.count_tokens(odd_docs, vocabulary_path()).collect()
    assert sorted(c.n_tokens for c in counts) == sorted(n - 1 for n in want)
    assert packing.packed_pieces(no_docs, vocabulary_path()).isEmpty()
    assert token_counts.count_tokens(no_docs, vocabulary_path()).isEmpty()


def test_words_in_parts_equal_the_library_also_after_forgetting():
    encoder = WordEncoder(vocabulary_path(), max_words=200)
    pieces = ["ab", "École", "STRASSE", "straße", "×", "µ", "'s", "don't", "...", ",", "'", "“", "3", "½", "中文", "<|endoftext|>", "é", "_", "\t", "\n", " ", " "]
    draw = random.Random(3)
    for _ in range(40):
        texts = ["".join(draw.choices(pieces, k=draw.randrange(12))) for _ in range(40)] + [None]
        ids, bounds = encoder.encode(pa.array(texts))
        library = encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [e.ids for e in library]
