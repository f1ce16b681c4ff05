"""Byte-level BPE against the tiktoken library, and back to the text."""

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import byte_bpe
from millrace.llm.queries import bpe_digests, vocabulary

RANKS = vocabulary("byte_bpe_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MERGES = byte_bpe.vocabulary(RANKS)[0]
LIBRARY = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=MERGES.rank, special_tokens={})
#: Made up to meet every kind of white space, contraction, digit and script.
ODD = ["", " ", "\n", " \n\n x", "a\n", "don't  stop\t\tit's 12 34", "x  \n　y  ", "ü  é\r\n", "aaaa" * 200, "\x1c a\x1d", "日本 語", "a" * 129 + "!?" * 90, " 's", "\n b"]


def encoded(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return byte_bpe.decode_ids(byte_bpe.encode_texts(rows, RANKS), RANKS).orderBy("doc_id").collect()


def test_same_ids_as_library_and_exact_round_trip(spark):
    for text, row in zip(ODD + [None], encoded(spark, ODD + [None]), strict=True):
        assert row.ids == LIBRARY.encode_ordinary(text or ""), repr(text)
        assert bytes(row.decoded).decode() == (text or "")


def test_empty_table(spark):
    assert encoded(spark, []) == []


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab '\n\t.s1é  \x1cL"), max_size=30), min_size=1, max_size=4))
def test_cut_texts_encode_like_whole_texts(texts):
    data = [t.encode() for t in texts]
    offsets = np.concatenate([[0], np.cumsum([len(d) for d in data])])
    joined = np.frombuffer(b"".join(data), np.uint8)
    start, end = byte_bpe.cut_at_spaces(joined, offsets)
    for i, text in enumerate(texts):
        own = (start >= offsets[i]) & (start < offsets[i + 1])
        ids = MERGES.encode([joined[a:b].tobytes() for a, b in zip(start[own], end[own], strict=True)])
        assert [x for one in ids for x in one] == LIBRARY.encode_ordinary(text)


def test_long_pieces_merge_like_short_ones():
    piece = b"thequickbrownfoxjumpsoverthelazydog" * 3
    short = MERGES.fold(MERGES.byte[np.frombuffer(piece, np.uint8)][None, :])[0]
    assert MERGES.merge_long(piece) == short


def test_encoding_and_decoding_run_apart(spark):
    """One plan with both would keep two Python workers a task."""
    rows = spark.createDataFrame([(1, "made up for the test"), (2, None)], "doc_id long, text string")
    digests = bpe_digests(rows)
    assert digests._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert {r.doc_id: r.n_tokens for r in digests.collect()} == {1: len(LIBRARY.encode_ordinary("made up for the test")), 2: 0}
