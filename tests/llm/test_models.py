"""Quality classifier, secret tagger and token counts. All texts and credentials are made up."""

import math
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa

from logbrook.llm.quality import held_out, train_quality
from logbrook.llm.secrets import (
    Tagger, TokenCodes, _chunks, find_secrets, fit, pattern_spans, tagged_spans, token_code, train_tagger,
)
from logbrook.llm.tokens import SPACE, TrieCounter, count_tokens

GOOD = "the river carried small boats past quiet gardens while people talked about the harvest and old letters".split()
POOR = "click buy win free prize now deal offer zzz xqj wvv 0000 !!!! $$$$ subscribe".split()


def labelled(spark, count, seed=1):
    rng = random.Random(seed)
    rows = [(i, i % 2, " ".join(rng.choices(GOOD if i % 2 else POOR, k=rng.randrange(5, 80)))) for i in range(count)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, _, t in rows], "doc_id long, text string, score string, label int")
    return docs, spark.createDataFrame([(i, q) for i, q, _ in rows], "doc_id long, quality int")


def test_quality_on_held_out_rows(spark):
    docs, labels = labelled(spark, 600)
    model = train_quality(docs, labels)
    found = model.score(docs).join(labels.withColumnRenamed("doc_id", "id"), "id").where(held_out("id")).collect()
    assert len(found) > 80 and all(0 <= r.score <= 1 for r in found)
    assert sum((r.score >= 0.3) == r.quality for r in found) > 0.95 * len(found)
    kept = model.keep_good(docs)
    assert kept.columns == docs.columns
    assert 0.45 * 600 < kept.count() < 0.55 * 600


def test_quality_of_odd_rows(spark):
    docs, labels = labelled(spark, 60)
    odd = spark.createDataFrame([(1, None), (None, ""), (2, " "), (2, "the " * 400_000)], "doc_id long, text string")
    none = train_quality(docs, labels.limit(0))
    assert [r.score for r in none.score(odd).collect()] == [0.5] * 4
    model = train_quality(docs, labels.unionByName(spark.createDataFrame([(1, None), (None, 1), (3, 7)], labels.schema)))
    assert all(0 <= r.score <= 1 for r in model.score(odd).collect())
    assert model.score(odd.limit(0)).count() == model.keep_good(odd.limit(0)).count() == 0


def test_pattern_spans():
    key = "AKIA" + "Z9" * 8
    text = f"Passwd = 'abcdefghijkl' api_key:short token=\"tok-{'x' * 20}\" {key} AKIAZ {'0af3' * 5} {'ab' * 7} apikey={'0f' * 12}"
    kinds = [(0, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12)]
    kinds += [(1, "AKIA[A-Z0-9]+", 0, 18), (2, "[0-9a-f]+", 0, 16)]
    want = [
        (m.start(), kind, m.end()) for kind, pattern, group, size in kinds for m in re.finditer(pattern, text)
        if len(m[group]) >= size
    ]
    assert pattern_spans(text) == sorted(want) and len(want) == 6
    assert pattern_spans("") == pattern_spans("paſsword=abcdefghijklmnop") == []


def test_best_tags_match_all_sequences():
    """The decoder against a trial of every tag sequence."""
    rng = np.random.default_rng(1)
    for _ in range(40):
        model = Tagger(np.zeros((4, 1, 3)), np.zeros((1, 3)), rng.normal(size=(3, 3)))
        scores = rng.normal(size=(6, 3)) * 4
        scores[:, 0] += 2

        def total(tags):
            return sum(scores[i, t] for i, t in enumerate(tags)) + sum(model.moves[a, b] for a, b in zip(tags, tags[1:]))

        best = max(product(range(3), repeat=6), key=total)
        assert sorted(model.tag(scores)) == [(i, t) for i, t in enumerate(best) if t]


def test_only_likely_stretches_are_searched(monkeypatch):
    """Tokens that are never secrets alone, though the search must look at them beside a likely one."""
    model = Tagger(np.zeros((4, 1, 3)), np.zeros((1, 3)), np.array([[4.0, 3, -5], [3, -1, 2], [3, -5, 2]]))
    scores = np.tile([9.0, 0, 0], (1000, 1))
    scores[::2, 0] = 30
    scores[501] = scores[503] = (0, 9, 0)
    searched, search = [], Tagger._viterbi
    monkeypatch.setattr(Tagger, "_viterbi", lambda self, s, offset, *ends: searched.append(offset) or search(self, s, offset, *ends))
    assert model.tag(scores) == [(501, 1), (503, 1)] and searched == [501, 503]
    searched.clear()
    assert model.tag(scores[:500]) == model.tag(scores[:1]) == [] and not searched


def test_secrets_that_no_pattern_covers(spark):
    rng = random.Random(2)

    def secret():
        return "".join(rng.choices("abcXYZ0123456789", k=28))

    def prose(n):
        return " ".join(rng.choices(GOOD, k=n))

    rows = [(i, f"{prose(30)} password = {secret()} {prose(30)}" if i % 2 else prose(70)) for i in range(400)]
    rows += [(900, None), (901, ""), (None, "x")]
    docs = spark.createDataFrame([(i, t, "y", 1) for i, t in rows], "doc_id long, text string, spans string, id int")
    model = train_tagger(docs)
    hidden = secret()
    text = f"{prose(40)} password is = {hidden} {prose(40)}"
    assert pattern_spans(text) == []
    assert [text[s:e] for s, e in tagged_spans(text, model, TokenCodes())] == [hidden]
    assert tagged_spans(prose(5000), model, TokenCodes()) == []
    found = {r.id: r.spans for r in find_secrets(docs, model).collect()}
    for i, row in rows:
        base = [(s.start, s.kind, s.end) for s in found[i] if s.kind != "tagged"]
        assert base == [(s, ("assign", "access", "hex")[k], e) for s, k, e in pattern_spans(row or "")]
    assert find_secrets(docs.limit(0), train_tagger(docs.limit(0))).count() == 0


def test_secrets_that_reach_beyond_a_pattern_match(spark):
    """Made-up keys; a tagger that takes every long mixed token for a secret."""
    key = "Zk9QpXwZ" + "0123456789abcdef" + "TrVbNm42"
    model = Tagger(np.zeros((4, 1 << 12, 3)), np.zeros((4, 3)), np.zeros((3, 3)))
    model.files[:, 0] = 1
    model.tables[0][token_code(key) >> 12, 1] = 9
    texts = [f"use {key} here", f"password={key}", f"use {'0123456789abcdef' * 2} here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_secrets(docs, model).collect()}
    assert found == {0: [("tagged", 4, 36), ("hex", 12, 28)], 1: [("assign", 0, 41), ("hex", 17, 33)], 2: [("hex", 4, 36)]}


def test_unannounced_keys_are_found_and_addresses_are_not(spark):
    """Made-up keys in plain prose, beside addresses, links and versions; the patterns cover none of them."""
    rng = random.Random(9)

    def prose(n):
        return " ".join(rng.choices(GOOD, k=n))

    def other():
        numbers = [str(rng.randrange(256)) for _ in range(4)]
        return rng.choice([".".join(numbers), f"https://site{numbers[0]}.example/page/{numbers[1]}", "v" + ".".join(numbers[:3])])

    rows = [(i, f"{prose(20)} {other()} {prose(20)} token = {'%040x' % rng.getrandbits(160)} {prose(20)} {other()}") for i in range(400)]
    model = train_tagger(spark.createDataFrame(rows, "doc_id long, text string"))
    right = wrong = 0
    for _ in range(200):
        key = "".join(rng.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=rng.choice((20, 24, 32, 40))))
        text = f"{prose(15)} {other()} {prose(15)} {key} {prose(15)} {other()} {prose(5)}"
        found = [text[s:e] for s, e in tagged_spans(text, model, TokenCodes())]
        right += key in found
        wrong += len([f for f in found if f != key])
    assert right >= 160 and right / max(right + wrong, 1) >= 0.8


def test_training_sees_short_texts_and_the_ends_of_long_ones():
    """Made-up settings files with made-up passwords."""
    short, late = "password = Zk9QpXwZTrVbNm42", "plain words " * 100_000 + "password = Zk9QpXwZTrVbNm42"
    for text, chunks in ((short, 2), (late, 6), ("", 0), (" ", 0)):  # each text with a secret comes twice
        (found,) = _chunks([pa.record_batch([pa.array([text])], ["text"])])
        assert found.num_rows == chunks
        assert sum(np.frombuffer(t, np.int8).tolist().count(1) for t in found.column(2).to_pylist()) == 2 * bool(chunks)


def test_filled_up_chunks_train_the_same_tagger():
    rng = np.random.default_rng(3)
    rows, files, tags = rng.integers(0, 50, (40, 9, 4)), rng.integers(0, 4, 40), rng.integers(0, 3, (40, 9))
    want = fit(rows, files, tags)
    got = fit(np.pad(rows, ((0, 0), (0, 5), (0, 0)), constant_values=-1), files, np.pad(tags, ((0, 0), (0, 5))))
    for name in ("tables", "files", "moves"):
        assert np.allclose(getattr(got, name), getattr(want, name))


def plain_count(word, pieces, byte_score):
    """Tokens of the best segmentation, found anew for each word."""
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        ways = [
            (best[s][0] + pieces[word[s:end]], best[s][1] + 1) for s in range(end) if word[s:end] in pieces
        ]
        size = len(word[end - 1].encode())
        best.append(max(ways) if ways else (best[-1][0] + size * byte_score, best[-1][1] + size))
    return best[-1][1]


def test_token_counts(spark):
    rng = random.Random(3)
    pieces = {"".join(rng.choices("abc" + SPACE, k=rng.randrange(1, 5))): -rng.uniform(1, 9) for _ in range(80)}
    texts = ["".join(rng.choices("abcdé ", k=rng.randrange(60))) for _ in range(200)] + ["", None, " ", "a" * 3000]
    byte_score = TrieCounter(pieces).byte_score
    want = {
        i: sum(plain_count(SPACE + w, pieces, byte_score) for w in t.split(" ")) if t else 0 for i, t in enumerate(texts)
    }
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    found = count_tokens(docs, pieces)
    assert {r.id: r.n_tokens for r in found.collect()} == want
    assert count_tokens(docs.limit(0), pieces).count() == 0
    assert math.isfinite(byte_score) and count_tokens(docs.where("doc_id = 0"), {}).count() == 1
