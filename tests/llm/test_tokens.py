import os
import random
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from paperlake.llm.packing import best_two_fit, pack_documents
from paperlake.llm.piece_codec import PieceCodec, encode_texts

FOLDER = Path(os.environ["TOKENIZER_DIR"])
# Made-up texts with control strings, odd spaces, rare characters and long runs.
ODD = [None, "", " ", "  a  b ", "a▁b", "<s></s> <|endoftext|>\x00", "日本語 😀\t\r\n　x", "ab" * 40_000, "=" * 999 + " " * 77]


def texts():
    draw = random.Random(5)
    return ODD + ["".join(draw.choices("abdeinst  .,\n0129éßЖ日😀{}AT", k=draw.randint(1, 200))) for _ in range(400)]


def test_pieces_equal_the_library(spark):
    model = (FOLDER / "piece_bpe_32k.model").read_bytes()
    library = SentencePieceProcessor(model_proto=model)
    rows = list(enumerate(texts()))
    found = {r.id: r for r in encode_texts(spark.createDataFrame(rows, "doc_id int, text string"), model).collect()}
    for i, text in rows:
        ids = library.encode(text or "", add_eos=True)
        assert found[i].ids == ids and found[i].decoded == library.decode(ids)


def test_broken_bytes_decode_as_in_the_library():
    model = (FOLDER / "piece_bpe_32k.model").read_bytes()
    library, codec, draw = SentencePieceProcessor(model_proto=model), PieceCodec(model), random.Random(1)
    for _ in range(500):
        ids = [draw.randrange(3, 400) for _ in range(12)]
        assert codec.decode(ids) == library.decode(ids)


def test_packing_keeps_every_token_and_wastes_little(spark):
    definition = (FOLDER / "byte_bpe_50k.json").read_text()
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    rows = list(enumerate(texts()))
    found = pack_documents(spark.createDataFrame(rows, "doc_id int, text string").repartition(3), definition, 256).collect()
    whole, sequences = {}, {}
    for r in sorted(found, key=lambda r: (r.id, r.piece)):
        assert r.start == len(whole.get(r.id, b"")) // 4 and (r.piece == 0 or r.length == 256)
        whole[r.id] = whole.get(r.id, b"") + bytes(r.tokens)
        sequences.setdefault(r.sequence, []).append((r.offset, r.length))
    for i, text in rows:
        assert np.frombuffer(whole[i], "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids + [0]
    for places in map(sorted, sequences.values()):
        assert [a for a, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 256
    assert len(sequences) <= 1.02 * sum(r.length for r in found) / 256 + 1


def test_smallest_piece_gives_way_to_two():
    lengths = [6, 3, 2, 2]  # greedy alone would fill 6 + 3 of 10
    assert sorted(sorted(lengths[i] for i in s) for s in best_two_fit(lengths, 10)) == [[2, 2, 6], [3]]
