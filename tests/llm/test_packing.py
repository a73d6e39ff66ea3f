import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barflow.llm.packing import byte_bpe, pack, piece_lengths, write_buckets

FOLDER = os.environ["TOKENIZER_DIR"]
FULL = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
ODD = ["", None, "a", "It's 3.5 km\n\n  away <|endoftext|> now", "  x\x1c\x1dy \x85z", "word " * 5000, "x" * 9000]


def test_pieces_rebuild_every_document(spark, scratch):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(ODD)] + [(0, "again", 1), (None, "no id", 1)],
                                 "doc_id long, text string, length int")
    pieces = pack(docs, FOLDER)
    rows = pieces.collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert all(r.length == r.bucket and r.length & (r.length - 1) == 0 and r.length <= 2048 for r in rows)
    for i, text in list(enumerate(ODD))[1:]:
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own])
        assert ids.tolist() == FULL.encode(text or "", add_special_tokens=False).ids + [1]
        assert {r.doc_tokens for r in own} == {len(ids)}
    assert sum(r.length for r in rows if r.doc_id is None) > 1
    write_buckets(pieces, f"{scratch}/packed")
    assert spark.read.parquet(f"{scratch}/packed").count() == len(rows)
    assert pack(docs.limit(0), FOLDER).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60))
def test_both_vocabulary_files_agree(text):
    assert byte_bpe(FOLDER)(text).tolist() == FULL.encode(text, add_special_tokens=False).ids


def test_piece_lengths():
    assert piece_lengths(2048 * 2 + 5) == [2048, 2048, 4, 1]
    assert all(sum(piece_lengths(n, 64)) == n for n in range(1, 300))
