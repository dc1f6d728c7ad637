"""Aligned tokens against a plain version that tokenises each whole text (made-up texts)."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rsvpflow.llm.token_alignment import align_tokenizers

TEXTS = ["The quick brown fox can't jump.", "The quick brown fox can't jump.", None, "", "  two  spaces \n and\ta tab ", "naïve café 😀😀 中文字",
         "<|endoftext|> and <s> are text", "a▁b is changed", "   ", "qzxv" * 3000, "unbelievably " * 500, "0x1F 3.14159 {\r\n}", "The fox", "x"]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plainly(texts, a_path, b_path):
    a, b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
    a.encode_special_tokens = True
    aligned = []
    for text in texts:
        whole = " " + (text or "")
        encoding = a.encode(whole, add_special_tokens=False)
        ids_b = b.encode(text or "")
        bytes_b = b"".join(bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                           for i in ids_b for p in [b.id_to_piece(i)])
        if not text or bytes_b != whole.encode():
            aligned.append(None)
            continue
        ends_a = _running(len(a.id_to_token(i)) for i in encoding.ids)  # the vocabulary shows each byte as one character
        ends_b = _running(1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode()) for i in ids_b)
        both = sorted(set(ends_a) & set(ends_b))
        groups = [([], []) for _ in both]
        for side, (ids, ends) in enumerate([(encoding.ids, ends_a), (ids_b, ends_b)]):
            at = 0
            for token, end in zip(ids, ends):
                while end > both[at]:
                    at += 1
                groups[at][side].append(token)
        aligned.append((encoding.ids, ids_b, groups))
    links = [Counter((x, y) for own_a, own_b in item[2] for x in own_a for y in own_b) if item else Counter() for item in aligned]
    docs = Counter(pair for own in links for pair in own)
    best = defaultdict(int)
    for (x, _), count in docs.items():
        best[x] = max(best[x], count)
    rows = []
    for item, own in zip(aligned, links):
        if not item:
            rows.append((0, 0, 0, 0, 0, 0, ""))
            continue
        shown = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in item[2])
        rows.append((len(item[0]), len(item[1]), len(item[2]), sum(own.values()),
                     sum(n for pair, n in own.items() if docs[pair] == best[pair[0]]),
                     sum(n * docs[pair] for pair, n in own.items()), hashlib.sha256(shown.encode()).hexdigest()))
    return rows


def _running(sizes):
    total, out = 0, []
    for size in sizes:
        total += size
        out.append(total)
    return out


@pytest.mark.parametrize("pairs_at_once", [500, 1_000_000])
def test_alignment_equals_the_plain_version(spark, paths, pairs_at_once):
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)], "doc_id long, text string, digest string")
    got = sorted(map(tuple, align_tokenizers(docs, *paths, pairs_at_once).collect()))
    assert got == [(i, *row) for i, row in enumerate(plainly(TEXTS, *paths))]


def test_empty_table_and_missing_ids(spark, paths):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, None)], "doc_id long, text string")
    rows = align_tokenizers(docs, *paths).collect()
    assert len(rows) == 3 and sorted(r.n_a for r in rows) == [0, 2, 2]
    assert align_tokenizers(docs.where("doc_id = 9"), *paths).count() == 0
