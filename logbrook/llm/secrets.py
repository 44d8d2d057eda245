"""Secrets in documents: fixed patterns, extended by a linear-chain tagger.

Fixed patterns find credentials that are assigned to a telling name, access
keys and long hexadecimal strings. A conditional random field then tags every
token of every text as the beginning, the inside or the outside of a secret,
from its shape, the neighbouring words and features of the file, and adds what
the patterns don't cover. It learns from the patterns' own matches in a bounded
sample of documents, and from copies of these in which random keys stand in
their place without a name. So it also knows secrets that nothing announces.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "tagged")

OUTSIDE, BEGIN, INSIDE = 0, 1, 2
SHAPES, WORDS, FILES = 1 << 12, 1 << 12, 4
CHUNK, BLOCK = 32, 1 << 20
_CORE = re.compile(r"[A-Za-z0-9+/_.=-]+")
_CLASSES = str.maketrans(
    {**{c: "a" for c in "abcdefghijklmnopqrstuvwxyz"}, **{c: "A" for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}, **{c: "0" for c in "0123456789"}}
)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all matches of the fixed patterns, in order."""
    spans = []
    low = text.lower()
    if any(name in low for name in ("passw", "secret", "token", "key")):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def token_code(token: str) -> int:
    """Hashes of a token's shape and of its word, in one number.

    The shape is its length in steps, which kinds of characters it has, how
    often letters and digits alternate, the marks in it, and its last character
    if that is a mark. Marks tell addresses, links and versions from secrets.
    """
    plain = token.strip("\"'`,;()[]{}<>")
    classes = plain.translate(_CLASSES)
    turns = classes.count("a0") + classes.count("0a") + classes.count("A0") + classes.count("0A")
    kinds = "".join(k for k in "aA0" if k in classes)
    marks = "".join(m for m in ".:/@-" if m in plain)
    shape = f"{min(len(plain), 40) // 4} {kinds} {min(turns, 4)} {marks} {token[-1] if token[-1] in '=:' else ''}"
    word = plain.lower().rstrip("=:")
    return zlib.crc32(shape.encode()) % SHAPES << 12 | zlib.crc32(word.encode("utf-8", "replace")) % WORDS


def file_feature(text: str) -> int:
    """Whether a text looks like code or settings: two flags."""
    return 2 * ("{" in text or ";" in text) + (" = " in text)


class TokenCodes(dict):
    """Codes of the tokens seen by a task; starts afresh when it has grown large."""

    def __missing__(self, token: str) -> int:
        if len(self) > 500_000:
            self.clear()
        self[token] = code = token_code(token)
        return code

    def of(self, tokens: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))


def context(codes: np.ndarray) -> np.ndarray:
    """Rows of (own shape, previous word, word before that, next shape), 0 beyond the ends."""
    shape, word = codes >> 12, codes & (WORDS - 1)
    edge = np.concatenate((np.zeros(2, np.int64), word))
    return np.stack((shape, edge[1:-1], edge[:-2], np.append(shape[1:], 0)), axis=-1)


@dataclass
class Tagger:
    """Weights of a linear-chain conditional random field with three tags."""

    tables: np.ndarray  # by context column, hash and tag
    files: np.ndarray  # by file feature and tag
    moves: np.ndarray  # from tag to tag

    def scores(self, rows: np.ndarray, file: np.ndarray | int) -> np.ndarray:
        return sum(self.tables[i][rows[..., i]] for i in range(4)) + self.files[file]

    def tag(self, scores: np.ndarray) -> list[tuple[int, int]]:
        """(position, tag) of all tokens that the best tag sequence puts in a secret.

        Where ``outside`` leads by more than all transitions can make up for,
        it is part of every best sequence; the search runs between such tokens,
        and only where one of them is likely enough to be a secret.
        """
        lead = scores[:, OUTSIDE] - np.maximum(scores[:, BEGIN], scores[:, INSIDE])
        open_ = np.flatnonzero(lead <= 2 * np.ptp(self.moves))
        most = self._most_lead()
        if not (lead[open_] <= most).any():
            return []
        found = []
        for run in np.split(open_, np.flatnonzero(np.diff(open_) > 1) + 1):
            if lead[run].min() <= most:
                found += self._viterbi(scores[run], int(run[0]), run[0] > 0, run[-1] + 1 < len(scores))
        return found

    def _most_lead(self) -> float:
        """Every secret has a token where ``outside`` leads by this much at most.

        Transitions add at most ``ends`` to a secret for its two ends and
        ``between`` for each further token, compared with staying outside. If
        ``outside`` leads by more than both at all its tokens, it wins there.
        """
        gain = self.moves - self.moves[OUTSIDE, OUTSIDE]
        ends = max(gain[OUTSIDE, 1:].max(), 0) + max(gain[1:, OUTSIDE].max(), 0)  # 0 at the ends of a text
        between = gain[1:, 1:].max()
        return max(ends, between)

    def _viterbi(self, scores: np.ndarray, offset: int, after: bool, before: bool) -> list[tuple[int, int]]:
        best = scores[0] + (self.moves[OUTSIDE] if after else 0)
        back = []
        for row in scores[1:]:
            options = best[:, None] + self.moves
            back.append(options.argmax(axis=0))
            best = options.max(axis=0) + row
        tag = int((best + (self.moves[:, OUTSIDE] if before else 0)).argmax())
        tags = [tag]
        for step in reversed(back):
            tag = int(step[tag])
            tags.append(tag)
        return [(offset + i, t) for i, t in enumerate(reversed(tags)) if t != OUTSIDE]


def fit(rows: np.ndarray, files: np.ndarray, tags: np.ndarray, epochs: int = 10, rate: float = 2.0) -> Tagger:
    """Maximise the likelihood of tagged chunks of equal length by stochastic gradient steps.

    Shorter chunks are filled up with rows of -1, tagged as outside, which have no effect.
    """
    model = Tagger(np.zeros((4, SHAPES, 3)), np.zeros((FILES, 3)), np.zeros((3, 3)))
    model.files[:, OUTSIDE] = 2.0
    rng = np.random.default_rng(1)
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(len(rows)), max(len(rows) // 128, 1)):
            if len(part):
                _step(model, rows[part], files[part], tags[part], rate)
    return model


def _step(model: Tagger, rows: np.ndarray, files: np.ndarray, tags: np.ndarray, rate: float) -> None:
    """One gradient step: what was seen minus what the model expects, by forward and backward sums."""
    real = rows[:, :, 0] >= 0
    scores = np.where(real[:, :, None], model.scores(rows, files[:, None]), (0, -1e9, -1e9))
    follows = real[:, 1:, None, None]
    moves = follows * model.moves
    length = rows.shape[1]

    def total(x: np.ndarray, axis: int) -> np.ndarray:
        top = x.max(axis=axis, keepdims=True)
        return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)

    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[:, 0] = scores[:, 0]
    for i in range(1, length):
        ahead[:, i] = total(ahead[:, i - 1, :, None] + moves[:, i - 1], 1) + scores[:, i]
    for i in range(length - 2, -1, -1):
        behind[:, i] = total(moves[:, i] + (scores[:, i + 1] + behind[:, i + 1])[:, None, :], 2)
    norm = total(ahead[:, -1], 1)
    error = np.eye(3)[tags] - np.exp(ahead + behind - norm[:, None, None])
    pairs = follows * np.exp(
        ahead[:, :-1, :, None] + moves + (scores[:, 1:] + behind[:, 1:])[:, :, None, :] - norm[:, None, None, None]
    )
    seen = np.zeros((3, 3))
    np.add.at(seen, (tags[:, :-1], tags[:, 1:]), real[:, 1:].astype(float))
    pace = rate / len(rows)
    model.moves += pace * (seen - pairs.sum(axis=(0, 1)))
    np.add.at(model.files, files, pace * error.sum(axis=1))
    for i in range(4):
        np.add.at(model.tables[i], rows[..., i], pace * 8 * error)


def _value_spans(text: str) -> list[tuple[int, int]]:
    """The secret parts of pattern matches, without the name they are assigned to."""
    return [
        (ASSIGN.match(text, start).start(2) if kind == 0 else start, end) for start, kind, end in pattern_spans(text)
    ]


def _random_key(seed: str) -> str:
    """16 to 48 letters of both cases and digits, always the same for a seed."""
    digest = hashlib.sha512(seed.encode("utf-8", "replace")).digest()
    return base64.b64encode(digest, b"xY").decode()[: 16 + digest[0] % 33]


def _with_keys(text: str) -> tuple[str, list[tuple[int, int]]]:
    """The text with a random key in place of each pattern match and its name, and where the keys are."""
    parts, places, at, size = [], [], 0, 0
    for start, _, end in pattern_spans(text):
        if start >= at:
            key = _random_key(text[start:end])
            parts += [text[at:start], key]
            size += start - at
            places.append((size, size + len(key)))
            size, at = size + len(key), end
    return "".join([*parts, text[at:]]), places


def _blocks(text: str) -> Iterator[tuple[int, str]]:
    """A text in blocks of about a million characters that end at white space, with their starts."""
    low = 0
    while low < len(text):
        high = low + BLOCK
        if high < len(text):
            gap = re.compile(r"\s").search(text, high)
            high = gap.start() if gap else len(text)
        yield low, text[low:high]
        low = high


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tagged chunks for training: one around each secret of a text and of its copy with random keys, and middle ones."""
    codes = TokenCodes()
    for batch in batches:
        found = []
        for value in batch.column(0):
            whole = value.as_py() or ""
            file, versions = file_feature(whole), [(whole, _value_spans(whole))]
            if versions[0][1]:
                versions.append(_with_keys(whole))
            for text, secrets, low, block in ((t, s, *b) for t, s in versions for b in _blocks(t)):
                places = [(low + m.start(), low + m.end()) for m in re.finditer(r"\S+", block)]
                if not places:
                    continue
                tags = np.zeros(len(places), np.int8)
                starts = np.array([s for s, _ in places])
                ends = np.array([e for _, e in places])
                for start, end in secrets:
                    if start < low + len(block) and end > low:
                        inside = np.flatnonzero((ends > start) & (starts < end))
                        tags[inside] = INSIDE
                        tags[inside[:1]] = BEGIN
                rows = context(codes.of([text[s:e] for s, e in places]))
                if (missing := CHUNK - len(places)) > 0:
                    rows = np.pad(rows, ((0, missing), (0, 0)), constant_values=-1)
                    tags = np.pad(tags, (0, missing))
                near = np.clip(np.flatnonzero(tags == BEGIN) - CHUNK // 2, 0, len(tags) - CHUNK)
                for at in {(len(tags) - CHUNK) // 2, *near.tolist()}:
                    part = slice(at, at + CHUNK)
                    found.append((rows[part].astype(np.int16).tobytes(), file, tags[part].tobytes()))
        kinds = (pa.binary(), pa.int32(), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)], ["rows", "file", "tags"]
        )


def train_tagger(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_size: int = 8000, chunks: int = 20_000
) -> Tagger:
    """Train on at most ``sample_size`` documents, those whose ids have the smallest hashes.

    The driver receives at most ``chunks`` chunks of 32 hashed tokens, again
    those with the smallest hashes, wherever in a text they are.
    """
    ids = docs.select(F.col(id_col).alias("sample_id")).where("sample_id IS NOT NULL")
    sample = ids.orderBy(F.xxhash64("sample_id")).limit(sample_size)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = texts.join(F.broadcast(sample), F.col("id") == F.col("sample_id")).select("text")
    found = rows.mapInArrow(_chunks, "rows binary, file int, tags binary")
    found = found.orderBy(F.xxhash64("rows", "tags")).limit(chunks).toArrow().sort_by([("rows", "ascending"), ("tags", "ascending")])
    rows = [np.frombuffer(r, np.int16).reshape(CHUNK, 4).astype(np.int64) for r in found.column(0).to_pylist()]
    tags = [np.frombuffer(t, np.int8).astype(np.int64) for t in found.column(2).to_pylist()]
    return fit(
        np.array(rows, np.int64).reshape(-1, CHUNK, 4),
        np.array(found.column(1).to_pylist(), np.int64),
        np.array(tags, np.int64).reshape(-1, CHUNK),
    )


def tagged_spans(text: str, model: Tagger, codes: TokenCodes, shortest: int = 1) -> list[tuple[int, int]]:
    """(start, end) of the secrets that the tagger sees in a whole text.

    Texts of more than a million characters are tagged in blocks that end at white space.
    """
    spans, file = [], file_feature(text)
    for low, block in _blocks(text):
        tokens = block.split()
        if tokens:
            tags = dict(model.tag(model.scores(context(codes.of(tokens)), file)))
            if tags:
                begun = -2
                for i, place in enumerate(re.finditer(r"\S+", block)):
                    if i in tags and (core := max(_CORE.finditer(place[0]), key=lambda m: len(m[0]), default=None)):
                        start, end = (low + place.start() + x for x in core.span())
                        if end - start < shortest or not any(map(str.isalnum, text[start:end])):
                            continue
                        if tags[i] == INSIDE and begun == i - 1:
                            spans[-1] = (spans[-1][0], end)
                        else:
                            spans.append((start, end))
                        begun = i
    return spans


def _covered(text: str, start: int, end: int, spans: list[tuple[int, int, int]]) -> bool:
    """Whether pattern spans, in order, hold all characters of a tagged span that a secret can have."""
    for s, _, e in spans:
        if s < end and start < e:
            if _CORE.search(text, start, max(s, start)):
                return False
            start = e
    return start >= end or not _CORE.search(text, start, end)


def _uncovered(text: str, tagged: list[tuple[int, int]], spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Tagged spans that pattern spans don't cover, in one pass over both lists."""
    low = 0
    for start, end in tagged:
        while low < len(spans) and spans[low][2] <= start:
            low += 1
        high = low
        while high < len(spans) and spans[high][0] < end:
            high += 1
        if not _covered(text, start, end, spans[low:high]):
            yield start, end


def find_secrets(
    docs: DataFrame, model: Tagger, id_col: str = "doc_id", text_col: str = "text", shortest: int = 1
) -> DataFrame:
    """All secrets of every document: (id, spans).

    ``spans`` lists (kind, start, end) in code points, the end exclusive, by
    start and then by kind: assign, access, hex, tagged. Pattern matches are
    always kept; a tagged span of at least ``shortest`` characters is added unless
    they cover all of it. A null text counts as empty, and a text without secrets has an empty list.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = TokenCodes()
        for batch in batches:
            found = []
            for value in batch.column(1):
                text = value.as_py() or ""
                spans = pattern_spans(text)
                tagged = tagged_spans(text, model, codes, shortest)
                extra = [(start, 3, end) for start, end in _uncovered(text, tagged, spans)]
                found.append([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in sorted(spans + extra)])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["id", "spans"])

    picked = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return picked.mapInArrow(scan, "id long, spans array<struct<kind: string, start: long, end: long>>")
