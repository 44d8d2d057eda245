"""Exact and near duplicates against plain-Python versions. All texts are made up."""

import hashlib
import random
from itertools import combinations

import xxhash

from logbrook.llm import components, simhash
from logbrook.llm.components import connected_components
from logbrook.llm.exact import DigestIndex, drop_repeats
from logbrook.llm.simhash import fingerprint, fingerprint_links, keep_one, near_duplicates
from tests.conftest import plan_text

SCHEMA = "doc_id long, text string, id string, fp string, digest string"


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x", None, "y") for i, t in rows], SCHEMA)


def plain_fingerprint(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = lower.encode().split()
    if not words:
        return 0
    pieces = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64(p, seed=42).intdigest() for p in pieces]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, links):
    """The smallest node that each node can reach."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_fingerprints_of_odd_texts():
    long = " ".join(f"W{i % 5000}é" for i in range(250_000))
    for text in (None, "", " \t", "One", "one TWO", "a b c", "a b c a b c a b c", "x y z  ÀB", long):
        assert fingerprint(text) == plain_fingerprint(text)


def test_all_links_of_at_most_two_bits(spark):
    """Fingerprints one to four bits apart, in chains and stars."""
    rng = random.Random(1)
    fps = {0, (1 << 64) - 1}
    for _ in range(150):
        fp = rng.getrandbits(64)
        fps.add(fp)
        for _ in range(rng.randrange(4)):
            for bit in rng.sample(range(64), rng.randrange(1, 5)):
                fp ^= 1 << bit
            fps.add(fp)
    near = [(a, b) for a, b in combinations(sorted(fps), 2) if (a ^ b).bit_count() <= 2]
    signed = {fp: fp - (fp >> 63 << 64) for fp in fps}
    links = fingerprint_links(spark.createDataFrame([(s,) for s in signed.values()], "fp long")).collect()
    assert near and groups(signed.values(), links) == groups(
        signed.values(), [(signed[a], signed[b]) for a, b in near]
    )


def test_near_duplicate_groups(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(["red", "Blue", "tea", "oak", "fig", "ivy"], k=300))) for i in range(20)]
    for i in range(20, 60):
        words = rng.choice(rows)[1].split()
        words[rng.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words)))
    rows += [(70, None), (71, ""), (72, " \n"), (73, "one"), (74, "ONE"), (None, "one")]
    docs = table(spark, rows)
    fps = {i: plain_fingerprint(t) for i, t in rows if i is not None}
    links = [(a, b) for a, b in combinations(fps, 2) if (fps[a] ^ fps[b]).bit_count() <= 2]
    want = groups(fps, links)
    got = near_duplicates(docs).collect()
    assert {r.id: r.component for r in got if r.id is not None} == want and len(got) == len(rows)
    assert {r.id: r.fp % (1 << 64) for r in got if r.id is not None} == fps
    kept = keep_one(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None, *want.values()}
    assert near_duplicates(docs.limit(0)).count() == keep_one(docs.limit(0)).count() == 0


def test_other_texts_of_a_dropped_id_stay(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(1, text), (2, text + " end"), (2, "something else entirely"), (None, text), (3, None), (3, "third")]
    kept = keep_one(table(spark, rows))
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [
        (0, text), (1, text), (2, "something else entirely"), (3, ""), (3, "third"),
    ]


def test_components_of_long_paths_and_stars(spark):
    rng = random.Random(3)
    names = rng.sample(range(10_000), 400)
    links = list(zip(names[:200], names[1:200])) + [(names[200], n) for n in names[201:300]] + [(5, 5)]
    links += [(b, a) for a, b in links[:50]]
    want = {n: r for n, r in groups({n for link in links for n in link}, links).items() if n != r}
    found = connected_components(spark.createDataFrame([*links, (None, 1)], "a long, b long"))
    assert dict(map(tuple, found.collect())) == want


def test_exact_groups_over_two_batches(spark):
    first = [(1, "a"), (2, "a"), (3, None), (4, ""), (5, "A"), (6, "a "), (7, "é"), (8, "é"), (8, "é")]
    index = DigestIndex(spark, buckets=4)
    got = {(r.id, bytes(r.digest).hex(), r.keep_id, r.group_size, r.kept) for r in index.add(table(spark, first)).collect()}
    want = set()
    for i, text in first:
        equal = [j for j, other in first if (other or "") == (text or "")]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        want.add((i, digest, max(equal), len(equal), i == max(equal)))
    assert got == want
    later = index.add(table(spark, [(20, "a"), (21, "new"), (22, "new")])).collect()
    assert sorted((r.id, r.keep_id, r.group_size, r.kept) for r in later) == [
        (20, 2, 2, False), (21, 22, 2, False), (22, 22, 2, True),
    ]
    assert index.add(table(spark, [])).count() == 0


def test_first_batch_meets_the_texts_in_the_folder_of_an_index(spark):
    """An index outlives the catalog that named its table; every batch is compared with it."""
    old = DigestIndex(spark, buckets=4)
    assert old.add(table(spark, [(1, "a"), (2, "b")])).where("kept").count() == 2
    again = DigestIndex(spark, path=old.path, buckets=4)
    found = again.add(table(spark, [(8, "a"), (9, "c")])).collect()
    assert sorted((r.id, r.keep_id, r.kept) for r in found) == [(8, 1, False), (9, 9, True)]


def test_drop_repeats_leaves_one_row_of_each_text(spark):
    """Repeated rows, ids shared by different texts, and rows without an id."""
    rows = [(1, "a"), (4, "a"), (None, "a"), (3, "b"), (4, "c"), (4, "c"), (4, "d"), (None, "e"), (None, "e"), (5, None), (6, "")]
    docs = table(spark, rows)
    kept = drop_repeats(docs, DigestIndex(spark, buckets=4))
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [
        ("", 6), ("a", 4), ("b", 3), ("c", 4), ("d", 4), ("e", None),
    ]
    assert drop_repeats(docs.limit(0), DigestIndex(spark, buckets=4)).count() == 0


def test_grouping_broadcasts_no_table(spark, plans_of):
    """Fingerprints and links grow with the corpus, so none may pass through the driver."""
    plans = plans_of(simhash, components)
    roots = connected_components(fingerprint_links(spark.range(8).withColumnRenamed("id", "fp")))
    near = near_duplicates(table(spark, [(i, f"alpha beta {i % 7}") for i in range(40)]))
    assert roots.count() == 7 and near.count() == 40
    assert len(plans) > 5 and "Broadcast" not in "".join([*plans, plan_text(near)])
