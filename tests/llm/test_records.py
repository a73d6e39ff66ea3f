import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barflow.llm.records import frame, masked_crc32c, read_sequences, unframe, word_encoder, write_sequences

FOLDER = os.environ["TOKENIZER_DIR"]
FULL = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
ODD = ["", None, "  ", "It's 3.5 km\n\n  away<|endoftext|>Now", "Á e ́x\x1cy \x85z\x0b　w", "word " * 5000, "X" * 9000]


def crc32c(data: bytes) -> int:
    """Bit by bit, as the checksum is defined."""
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def masked(data: bytes) -> int:
    crc = crc32c(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def test_checksum_of_known_bytes():
    assert crc32c(b"123456789") == 0xE3069283


@settings(max_examples=100, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**16 - 1), max_size=9), max_size=6))
def test_records_are_framed_as_stated(sequences):
    sizes = np.array([len(s) for s in sequences], np.int64)
    ids = np.array([x for s in sequences for x in s], np.uint16)
    assert masked_crc32c(ids, sizes).tolist() == [masked(np.array(s, "<u2").tobytes()) for s in sequences]
    expected = b""
    for s in sequences:
        length, payload = (2 * len(s)).to_bytes(8, "little"), np.array(s, "<u2").tobytes()
        expected += length + masked(length).to_bytes(4, "little") + payload + masked(payload).to_bytes(4, "little")
    assert frame(ids, sizes).tobytes() == expected
    assert unframe(np.frombuffer(expected, "<u2"), sizes).tolist() == ids.tolist()


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(max_size=40) | st.text("aZ'sŚ\u0308 \n\t\x0b\x1f\x85é.,!<|1", max_size=40), max_size=4))
def test_words_give_the_ids_of_whole_texts(texts):
    ids, sizes = word_encoder(FOLDER)(pa.array(texts, pa.string()))
    found = [x.tolist() for x in np.split(ids, np.cumsum(sizes))[: len(texts)]]
    assert found == [FULL.encode(t, add_special_tokens=False).ids for t in texts]


def test_files_give_back_every_document_in_any_order(spark, scratch):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(ODD)] + [(3, "again", 1), (None, "no id", 1), (None, None, 1)],
                                 "doc_id long, text string, offset int").repartition(3)
    index = write_sequences(docs, f"file://{scratch}/tokens", FOLDER)
    expected = sorted((i is not None, i or 0, FULL.encode(t or "", add_special_tokens=False).ids + [2])
                      for i, t in [*enumerate(ODD), (3, "again"), (None, "no id"), (None, None)])
    for seed in (None, 1, 2):
        rows = read_sequences(index, seed).collect()
        found = [(r.doc_id is not None, r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in rows]
        assert sorted(found) == expected
        by_start = sorted(rows, key=lambda r: r.start)
        assert [r.start for r in by_start] == (np.cumsum([r.n_tokens for r in by_start]) - [r.n_tokens for r in by_start]).tolist()
        assert [r.doc_id for r in by_start] == [None, None, 0, 1, 2, 3, 3, 4, 5, 6]
    assert [r.doc_id for r in read_sequences(index.filter("doc_id = 5")).collect()] == [5]
    assert read_sequences(write_sequences(docs.limit(0), f"file://{scratch}/none", FOLDER)).count() == 0


def test_damaged_records_are_noticed(spark, scratch):
    docs = spark.range(4).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text")).coalesce(1)
    index = write_sequences(docs, f"file://{scratch}/tokens", FOLDER)
    path = index.first()["path"].removeprefix("file://")
    with open(path, "r+b") as f:  # one byte of a payload, changed for the test
        f.seek(13)
        f.write(b"\xff")
    with pytest.raises(Exception, match="length or checksum is wrong"):
        read_sequences(index).collect()
