import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from barflow.llm.alignment import align, digest_groups, score_links, tokenizers
from barflow.session import materialize

FOLDER = os.environ["TOKENIZER_DIR"]
A = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
A.encode_special_tokens = True
B = SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
TEXTS = ["The cat sat on the unbelievable mat.", "The cat sat, again", "", None, " ", "  two  spaces \n\ttab", "漢字 und Straße 🙂🙂",
         "<|endoftext|> </s> <s>x", "a\x00b\x85c", "é ﬁ", "▁marked", "▁", "word " * 3000, "x" * 5000, "The cat sat, again"]


def plain(text):
    """Tokens of one text with where they end, by both vocabularies."""
    if not text:
        return [], []
    a = [(i, tokenizers(FOLDER).a_bytes[i]) for i in A.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(B.id_to_piece(i)[3:5], 16)]) if B.is_byte(i) else B.id_to_piece(i).replace("▁", " ").encode()) for i in B.encode(text)]
    if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
        return [], []
    ends = lambda tokens: [(i, e - len(t), e) for (i, t), e in zip(tokens, np.cumsum([len(t) for _, t in tokens]).tolist(), strict=True)]
    return ends(a), ends(b)


def restated(texts):
    links, rows = {}, {}
    for n, text in enumerate(texts):
        a, b = plain(text)
        by_start = sorted(b, key=lambda t: t[1])
        links[n], j = [], 0
        for i, start, end in a:
            while j and by_start[j - 1][2] > start:
                j -= 1
            while j < len(by_start) and by_start[j][2] <= start:
                j += 1
            k = j
            while k < len(by_start) and by_start[k][1] < end:
                links[n].append((i, by_start[k][0]))
                k += 1
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups, begin = [], 0
        for cut in cuts:
            inside = lambda tokens: ",".join(str(i) for i, s, e in tokens if begin <= s and e <= cut) if len(tokens) < 100 else None
            groups.append((inside(a), inside(b)))
            begin = cut
        text_of = ";".join(f"{x}|{y}" for x, y in groups) if groups and groups[0][0] else ""
        rows[n] = (len(a), len(b), len(groups), len(links[n]), text_of)
    count = Counter(pair for n in links for pair in set(links[n]))
    most = defaultdict(int)
    for (i, _), c in count.items():
        most[i] = max(most[i], c)
    return {n: (*rows[n], sum(count[p] == most[p[0]] for p in links[n]), sum(count[p] for p in links[n])) for n in rows}


def test_alignment_equals_a_plain_restatement(spark):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, slice int").repartition(3)
    aligned = materialize(align(docs, FOLDER, slice_bytes=60), "aligned")
    groups = {r.doc_id: bytes(r.groups).decode() for r in aligned.collect()}
    rows = {r.doc_id: r for r in score_links(materialize(digest_groups(aligned), "aligned")).collect()}
    assert len(rows) == len(TEXTS)
    assert sum(r.n_a > 0 for r in rows.values()) >= 8
    for n, (n_a, n_b, n_groups, n_links, text, n_best, count_sum) in restated(TEXTS).items():
        r = rows[n]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum) == (n_a, n_b, n_groups, n_links, n_best, count_sum), TEXTS[n]
        if text or not n_a:
            assert groups[n] == text
        assert r.groups_sha256 == (hashlib.sha256(groups[n].encode()).hexdigest() if n_a else "")


def test_tokens_have_the_bytes_that_decoding_gives():
    decode = decoders.ByteLevel()
    for i in range(0, 50256, 997):
        text = decode.decode([A.id_to_token(i)])
        assert "�" in text or text.encode() == tokenizers(FOLDER).a_bytes[i]


def test_no_rows_and_rows_without_ids(spark):
    docs = spark.createDataFrame([(None, "same text"), (None, "same text"), (1, "same text")], "doc_id long, text string")
    rows = score_links(materialize(digest_groups(align(docs, FOLDER)), "aligned")).collect()
    assert [(r.n_best, r.count_sum) for r in rows] == [(r.n_links, 3 * r.n_links) for r in rows] and len(rows) == 3
    assert score_links(materialize(digest_groups(align(docs.limit(0), FOLDER)), "aligned")).count() == 0
