"""Token files against the tokenizers library, and the code on its own."""

import tracemalloc

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millrace.llm.huffman import Codes, code_lengths
from millrace.llm.queries import vocabulary
from millrace.llm.segment_ids import SegmentIds
from millrace.llm.token_files import read_tokens, write_tokens

TOKENIZER = vocabulary("word_bpe_49k.json")
#: Made up to meet odd spaces, punctuation, scripts and a special token's name.
ODD = ["Hello, world. It's", None, "", " \n ", "é,è. ﬁ́,x", "<|endoftext|> a", "Á. ΑΣ, ΣΑ", "x, y..z " * 400, "Hello, world. It's"]


def test_files_hold_the_library_ids_in_order(spark, scratch):
    rows = [(3 * (7 - i), text) for i, text in enumerate(ODD)]
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string"), f"{scratch}/t", TOKENIZER, 1)
    library, start = Tokenizer.from_str(TOKENIZER), 0
    read = sorted(read_tokens(spark, f"{scratch}/t").collect())
    for (doc_id, text), row in zip(sorted(rows), read, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_empty_table(spark, scratch):
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/t", TOKENIZER, 1)
    assert read_tokens(spark, f"{scratch}/t").collect() == []


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 10**9), min_size=1, max_size=40), st.integers(6, 12))
def test_code_lengths_form_a_whole_code_and_beat_equal_lengths(counts, longest):
    counts = np.array(counts)
    lengths = code_lengths(counts, longest).astype(int)
    used = counts > 0
    assert (lengths[used] > 0).all() and (lengths[~used] == 0).all() and lengths.max(initial=0) <= longest
    if used.sum() > 1:
        assert (2.0 ** -lengths[used]).sum() == 1
        assert (lengths * counts).sum() <= np.ceil(np.log2(used.sum())) * counts.sum()


@settings(max_examples=100, deadline=None)
@given(st.lists(st.lists(st.integers(0, 30), max_size=20), min_size=1, max_size=6))
def test_bits_round_trip(texts):
    ids, sizes = np.array([i for t in texts for i in t], np.int64), np.array([len(t) for t in texts])
    codes = Codes(code_lengths(2 ** np.minimum(np.bincount(ids, minlength=31), 1) * np.arange(1, 32) ** 4))
    data, offsets, _ = codes.encode(ids, sizes)
    assert codes.decode(data, 8 * offsets[:-1], sizes).tolist() == ids.tolist()


def test_remembered_pieces_take_little_memory():
    """A worker keeps them after its task, so they must not crowd out what it runs next."""
    words = [b"%06d" % i for i in range(100_000)]
    data, at = np.frombuffer(b"".join(words), np.uint8), np.arange(len(words)) * 6
    codes = np.arange(len(words), dtype=np.uint64)[::-1] * np.uint64(3)
    tracemalloc.start()
    ids_of = SegmentIds(lambda pieces: [[int(p), 7] for p in pieces])
    for part in (slice(0, None, 2), slice(None)):
        ids, sizes = ids_of(data, at[part], at[part] + 6, codes[part])
        assert ids[::2].tolist() == list(range(len(words)))[part] and set(ids[1::2].tolist()) == {7} and set(sizes.tolist()) == {2}
    del ids, sizes
    assert tracemalloc.get_traced_memory()[0] < 80 * len(words)
    tracemalloc.stop()
