"""Near-duplicate documents by SimHash fingerprints.

Every document gets a 64-bit fingerprint; documents whose fingerprints differ
in at most two bits are linked, and linked documents form groups. Links are
found without comparing all pairs:

1. A fingerprint is cut into three segments. Two differing bits leave one
   segment untouched and the next one (in cyclic order) with at most one
   error, for one of the three choices of the untouched segment.
2. The segment with the possible error is read as a word of the binary Golay
   code. Its nearest codeword lies within three bits, so it lies within four
   bits of any word one error away. Each fingerprint is filed under all
   codewords within four bits of that segment, together with the untouched
   segment. Linked fingerprints meet under at least one key.
3. Fingerprints that meet another one are verified exactly: two words differ
   in at most two bits if and only if some word lies within one bit of both.
   Grouping by that middle word links each member to the smallest one, so
   a group of thousands of near copies costs rows in proportion to its size.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbrook.llm.components import connected_components
from logbrook.llm.store import stored
from logbrook.llm.words import word_blocks

#: (lowest bit, bits) of the three segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the (23, 12) Golay code: x^11+x^9+x^7+x^6+x^5+x+1.
GENERATOR = 0b101011100011


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a whole text, as an unsigned 64-bit number.

    A-Z are lower-cased; words are runs without ASCII white space. A bit is 1
    if it is set in more than half of the XXH64 hashes (seed 42) of all
    ``shingle``-word sequences, repeats included. A text with fewer words is
    one sequence; a text without words has fingerprint 0.
    """
    ones, total, carry = np.zeros(64, np.int64), 0, []
    for block in word_blocks((text or "").encode("utf-8", "replace").lower()):
        words = carry + block
        if len(words) < shingle:
            carry = words
            continue
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        pieces = zip(starts[: len(words) - shingle + 1].tolist(), ends[shingle - 1 :].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], 42) for s, e in pieces], np.uint64)
        ones += _bit_counts(hashes)
        total += len(hashes)
        carry = words[len(words) - shingle + 1 :]
    if not total and carry:
        return xxhash.xxh64_intdigest(b" ".join(carry), 42)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How often each of the 64 bits is set."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return bits.sum(axis=0, dtype=np.int64)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """(id, content, fp): a hash of every text and its fingerprint, both as signed 64-bit numbers."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(2)], np.uint64)
            columns = [batch.column(0), batch.column(1), pa.array(fps.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "content", "fp"])

    text = F.col(text_col).cast("string")
    picked = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("content"), text.alias("text"))
    return picked.mapInArrow(scan, "id long, content long, fp long")


def syndrome(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator: 0 for codewords only."""
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


@functools.cache
def nearby_errors() -> np.ndarray:
    """For each syndrome, the error patterns of up to four bits that explain it (-1: none)."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)])
    found = syndrome(patterns)
    order = np.argsort(found, kind="stable")
    counts = np.bincount(found, minlength=2048)
    rank = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
    table = np.full((2048, counts.max()), -1)
    table[found[order], rank] = patterns[order]
    return table


def segment_keys(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position in ``fps``, key) for all keys of unsigned fingerprints."""
    parts = [(fps >> np.uint64(low)).astype(np.int64) & ((1 << bits) - 1) for low, bits in SEGMENTS]
    rows, keys = [], []
    for i in range(3):
        same, near = parts[i], parts[(i + 1) % 3]
        errors = nearby_errors()[syndrome(near)]
        at, which = np.nonzero(errors >= 0)
        codeword = (near[at] ^ errors[at, which]) >> 11
        rows.append(at)
        keys.append(((same[at] << 12 | codeword) << 2) | i)
    return np.concatenate(rows), np.concatenate(keys)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fps = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
        rows, keys = segment_keys(fps.view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(fps[rows])], ["key", "fp"])


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Links (fp, hub) that connect all distinct fingerprints at most two bits apart.

    The joins are merged, not broadcast: a fingerprint has 65 middle words, which
    Spark's estimate from the size of the stored file leaves out.
    """
    keys = distinct.select("fp").mapInArrow(_keyed, "key long, fp long")
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    meeting = stored(keys.join(shared.hint("merge"), "key", "left_semi").select("fp").distinct(), "simhash")
    flips = F.expr("transform(sequence(0, 63), i -> fp ^ shiftleft(1L, i))")
    spokes = meeting.select("fp", F.explode(F.array_append(flips, F.col("fp"))).alias("middle"))
    hubs = spokes.groupBy("middle").agg(F.min("fp").alias("hub"), F.count("*").alias("n")).where("n > 1")
    return spokes.join(hubs.hint("merge"), "middle").where("fp != hub").select("fp", "hub").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most two bits.

    Returns (id, content, fp, component) with one row per input row; ``content``
    is a hash of the text, which tells rows of the same id apart, and ``component``
    is the smallest id of the group, the document's own included. Equal
    fingerprints, those of empty and null texts among them, share a group. Ids
    should be unique integers; a row with a null id joins its group but never
    names it, and a group without any id has a null component.
    """
    marked = stored(fingerprints(docs, id_col, text_col, shingle), "simhash")
    distinct = marked.groupBy("fp").agg(F.min("id").alias("first"))
    roots = connected_components(fingerprint_links(distinct)).withColumnRenamed("node", "fp")
    rooted = distinct.join(roots.hint("merge"), "fp", "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first").alias("component"))
    labels = rooted.join(named.hint("merge"), "root").select("fp", "component")
    return marked.join(labels.hint("merge"), "fp").select(
        "id", "content", "fp", "component"
    )


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """The input without near duplicates: the smallest id of each group stays.

    Rows keep all their columns. Rows are told apart by id and text, so other
    texts that share the id of a dropped one stay. Rows with a null id always stay.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle)
    dropped = groups.where("id != component").select(F.struct("id", "content").alias("key"))
    key = F.struct(F.col(id_col).cast("long").alias("id"), F.xxhash64(F.col(text_col).cast("string")).alias("content"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    return rows.join(dropped, "key", "left_anti").select("row.*")
