"""Leak search against a full edit-distance table. All texts are made up."""

import random

from logbrook.llm.leaks import PassageIndex, drop_leaks, find_leaks


def fewest_edits(text, passage):
    """Edits that turn the passage into some part of the text."""
    row = [0] * (len(text) + 1)
    for i, code in enumerate(passage, 1):
        above, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(above[j] + 1, row[j - 1] + 1, above[j - 1] + (code != other)))
    return min(row)


def edited(rng, text, edits):
    for _ in range(edits):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "q", text[at] + "z"]) + text[at + 1 :]
    return text


def test_every_occurrence_within_the_budget(spark):
    rng = random.Random(1)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(1, 8))) for _ in range(n))

    passages = [(i, prose(rng.randrange(3, 25))) for i in range(25)] + [(90, None), (91, "short"), (92, ""), (None, prose(9))]
    docs = [(1000, None), (1001, ""), (1002, "Short")]
    for i in range(120):
        passage = rng.choice(passages[:25])[1]
        leaked = edited(rng, passage, rng.randrange(len(passage) // 7 + 1))
        docs.append((i, f"{prose(rng.randrange(12))} {leaked.upper()}\n\t {prose(rng.randrange(12))}"))
    want = {}
    for doc, text in docs:
        plain = " ".join((text or "").lower().split())
        for item, passage in passages:
            if item is not None and passage:
                edits = fewest_edits(plain, passage)
                if edits <= len(passage) // 10:
                    want[doc, item] = edits
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, id string, item int")
    benchmark = spark.createDataFrame(passages, "item_id long, text string")
    for block_chars in (4_000_000, 500):
        found = find_leaks(table, benchmark, block_chars=block_chars).where("item IS NOT NULL").collect()
        assert len(found) == len(want) > 50 and {(r.id, r.item): r.edits for r in found} == want
    kept = drop_leaks(table, benchmark.where("item_id IS NOT NULL"))
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in docs} - {doc for doc, _ in want}


def test_full_budget_at_every_length_and_rate():
    rng = random.Random(2)
    for percent in (0, 10, 13, 29, 45):
        for size in range(3, 45):
            passage = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=size))
            edits = size * percent // 100
            text = list(passage)
            for i in range(edits):  # spread evenly, so that the pieces left between them are shortest
                text[(i + 1) * size // (edits + 1)] = "#"
            found = PassageIndex([(1, passage)], percent / 100).find("0" * 5000 + "".join(text) + "0" * 50)
            assert found == {1: edits}, (percent, size)
    assert PassageIndex([(1, "a          b")], 0.1).find("a b") == {1: 0}


def test_long_rows_of_one_character():
    """Every place of the text shares pieces with the passage; it is aligned once."""
    row = "-" * 60
    index = PassageIndex([(1, f"see the table {row} end of it"), (2, "other words " * 100)], 0.1)
    assert index.find("-" * 300_000) == {}
    assert index.find("-" * 200_000 + f" see the tabel {row} end of it " + "-" * 100_000) == {1: 2}


def test_shortest_passage_is_a_choice(spark):
    docs = spark.createDataFrame([(1, "a tiny fox")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "tiny"), (2, "a tiny fox")], "item_id long, text string")
    assert {r.item for r in find_leaks(docs, benchmark).collect()} == {1, 2}
    assert {r.item for r in find_leaks(docs, benchmark, shortest=8).collect()} == {2}


def test_rows_are_dropped_by_their_own_text(spark):
    passages = ["which of the seven lighthouses came first", "the harbour wall was built by hand"]
    rows = [(1, f"so {passages[0]}?"), (1, "no leak here"), (None, f"then {passages[1]}."), (None, None), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    for block_chars in (4_000_000, 20):
        kept = drop_leaks(docs, benchmark, block_chars=block_chars).collect()
        assert sorted(map(str, kept)) == sorted(map(str, docs.where("text IS NULL OR text IN ('', 'no leak here')").collect()))
    assert drop_leaks(docs, benchmark.limit(0)).count() == len(rows)


def test_passage_deep_in_a_long_text_and_empty_tables(spark):
    passage = "the quick grey heron waits beside the cold river until dawn"
    text = "filler words here. " * 60_000 + passage[:30] + "x" + passage[30:] + " more" * 9
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, passage)], "item_id long, text string")
    assert [tuple(r) for r in find_leaks(docs, benchmark).collect()] == [(1, 5, 1)]
    assert find_leaks(docs, benchmark.limit(0)).count() == find_leaks(docs.limit(0), benchmark).count() == 0
