"""SentencePiece ids against the sentencepiece library. All texts are made up."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from logbrook.llm import pieces

ODD = [
    None, "", " ", "  a", "a ", "\n\n\t x", "▁", "a▁b", "-" * 1000, " " * 500 + "x", "日本語のテキスト", "\0a", "😀é" * 90,
    "abc" * 400, "<s> </s> <unk> <0x41>", "word " * 3000,
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    return sentencepiece.SentencePieceProcessor(model_file=path)


def random_texts(library, count):
    rng = random.Random(3)
    parts = [library.id_to_piece(i) for i in range(259, 32000)]
    spaces = [" ", "", "  ", "\n"]
    return ["".join(rng.choice(parts).replace("▁", rng.choice(spaces)) for _ in range(rng.randrange(60))) for _ in range(count)]


def test_ids_and_texts_equal_the_library(spark, path, library):
    texts = ODD + random_texts(library, 500)
    docs = spark.createDataFrame([(i % 400, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, id string, ids string")
    rows = pieces.decode_ids(pieces.encode_texts(docs, path), path).collect()
    want = [(i % 400, library.encode(t or ""), library.decode(library.encode(t or ""))) for i, t in enumerate(texts)]
    assert sorted((r.id, r.ids, r.text) for r in rows) == sorted(want)
    assert pieces.encode_texts(docs.limit(0), path).count() == 0


def test_small_blocks_and_forgotten_words(path, library, monkeypatch):
    monkeypatch.setattr(pieces, "BLOCK", 50)
    monkeypatch.setattr(pieces, "REMEMBERED", 1000)
    encoder = pieces._Encoder(pieces.PieceModel(path))
    for text in [t or "" for t in ODD] + random_texts(library, 200):
        assert encoder.encode([text])[0].tolist() == library.encode(text)


def test_any_ids_decode_like_the_library(path, library):
    model, rng = pieces.PieceModel(path), random.Random(4)
    for _ in range(3000):
        ids = [rng.choice((rng.randrange(32000), rng.randrange(3, 259), rng.randrange(4), 259, 29871)) for _ in range(rng.randrange(12))]
        assert model.decode(np.array(ids, np.int64)) == library.decode(ids), ids
