import os
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paperlake.llm import jobs
from paperlake.llm.id_files import BLOCK_IDS, TextEncoder, pack_ids, read_ids, unpack_ids, write_ids
from paperlake.sources.tables import fresh_dir

NAME = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], NAME).read_text()


@cache
def library(definition):
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer


def library_ids(definition, text):
    tokenizer = library(definition)
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 2**16), st.integers(0, 2**60 - 1)), max_size=80), st.data())
def test_packed_ids_round_trip(ids, data):
    ids = np.array(ids * 40, np.uint64)
    words, blocks = pack_ids(ids)
    assert len(blocks) == -(-len(ids) // BLOCK_IDS)
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert (unpack_ids(words, blocks, start, stop) == ids[start:stop]).all()


def test_small_ids_share_words():
    words, _ = pack_ids(np.ones(BLOCK_IDS, np.uint64))
    assert len(words) == -(-BLOCK_IDS // 60)


# Made-up texts with odd white space, marks, control characters and the tokenizer's own special strings.
ODD = [
    "", " ", "Two  words,\n\tand more .", "it's WE'LL o'Reilly ...,., 12345", "́a é ẛ̣",
    "J̌ İstanbul ΣΣ ﬁ", "a\x1cb\x1fc\x85d e", "<|endoftext|>x <|startoftext|>", "\U0001f600\U0001f3fd!? 中文",
    "x" * 3000 + " " + "ab1" * 2000, "word. word, word; (word)",
]


def test_encoder_equals_library(definition):
    encoder = TextEncoder(definition, remembered=20)
    letters = ["".join(map(chr, range(at, at + 7))) + "," for at in range(0x41, 0x300, 7)]
    for text in (*ODD, *ODD[::-1], *letters):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library_ids(definition, text)


def test_documents_are_read_back_in_order(spark, definition):
    rows = [(i * 7 % 100, text, i) for i, text in enumerate(ODD)] + [(500, None, 0), (500, "b", 0), (500, "b", 0), (None, "n", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, length int")
    path = fresh_dir(spark, "ids")
    write_ids(docs, path, definition, end_id=9)
    found = sorted(read_ids(spark, path).collect(), key=lambda r: r.start)
    assert [r.id for r in found] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    assert [r.start for r in found] == np.cumsum([0, *(r.length for r in found)])[:-1].tolist()
    got = sorted((-1 if r.id is None else r.id, np.frombuffer(r.ids, "<u4").tolist()) for r in found)
    assert got == sorted((-1 if i is None else i, library_ids(definition, text) + [9]) for i, text, _ in rows)


def test_empty_table(spark, definition):
    path = fresh_dir(spark, "ids")
    write_ids(spark.createDataFrame([], "doc_id bigint, text string"), path, definition, end_id=1)
    assert read_ids(spark, path).count() == 0


def test_job_describes_every_document(spark, odd_dir, definition):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    start, want = 0, []
    for doc_id, text in docs:
        ids = [*library_ids(definition, text), 1]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, jobs.stored_token_ids(spark, odd_dir).collect())) == want
