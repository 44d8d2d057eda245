"""SentencePiece encoding and decoding with a BPE model, vectorised.

A text is cut into words before each run of spaces, as no piece goes on across
such a place. All new words of a batch are encoded together: their characters
are one flat array of symbols, and in each round every word merges its leftmost
pair of the best rank, until no word has a pair left that is a piece. Finished
words leave the arrays. Ids equal those of the sentencepiece library.
"""

from __future__ import annotations

import codecs
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Longer words, such as rows of dashes, need too many rounds and are merged on a heap.
LONG_WORD = 128
#: Characters encoded at a time, and bytes that the words remembered by a task may take, about.
BLOCK, REMEMBERED = 1 << 20, 1 << 26
_NONE = np.iinfo(np.int64).max


def _each_invalid_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("each-invalid-byte", _each_invalid_byte)


class PieceModel:
    """The tables of a sentencepiece BPE model with byte fallback and no text normalisation."""

    def __init__(self, model_path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        count = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(count)]
        odd = {i for i in range(count) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        ids = {p: i for i, p in enumerate(pieces) if i not in odd}
        if any(SPACE in p.lstrip(SPACE) for p in ids) or model.normalize(" a  ﬁ ") != f"{SPACE * 2}a{SPACE * 2}ﬁ{SPACE}":
            raise ValueError(f"{model_path}: pieces across words and text normalisation are not supported")
        if not model.is_byte(model.piece_to_id("<0x00>")):
            raise ValueError(f"{model_path}: the model has no pieces for single bytes")
        self.first_byte = model.piece_to_id("<0x00>")
        order = sorted({-model.get_score(i) for i in ids.values()})
        ranks = {score: rank for rank, score in enumerate(order)}
        #: Pairs of pieces that make a piece: left * count + right, in order, with rank and id of the whole.
        pairs = sorted(
            (ids[p[:k]] * count + ids[p[k:]], ranks[-model.get_score(i)], i)
            for p, i in ids.items()
            for k in range(1, len(p))
            if p[:k] in ids and p[k:] in ids
        )
        self.count = count
        self.pair, self.rank, self.whole = (np.array(column, np.int64) for column in zip(*pairs))
        self.by_pair = {pair: (rank, whole) for pair, rank, whole in pairs}
        #: The id of each character that is a piece, else -1.
        self.character = np.full(0x110000, -1, np.int64)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.character[ord(piece)] = i
        #: What each id stands for in a decoded text.
        self.spaced = np.array([i in odd or not p.startswith(SPACE) for i, p in enumerate(pieces)]) == 0
        self.control = np.array([model.is_control(i) for i in range(count)])
        surface = [
            b"" if model.is_control(i) else bytes([i - self.first_byte]) if model.is_byte(i)
            else " ⁇ ".encode() if model.is_unknown(i) else p.replace(SPACE, " ").encode()
            for i, p in enumerate(pieces)
        ]
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.surface_size = np.array([len(s) for s in surface])
        self.surface_start = np.cumsum(self.surface_size) - self.surface_size

    def ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and id of the piece that each pair makes; the rank is _NONE if there is none."""
        wanted = left * self.count + right
        at = np.minimum(np.searchsorted(self.pair, wanted), len(self.pair) - 1)
        return np.where(self.pair[at] == wanted, self.rank[at], _NONE), self.whole[at]

    def symbols(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all characters of the words, those without a piece as UTF-8 bytes, and the number in each word."""
        text = "".join(words)
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        ids, sizes = self.character[codes], np.fromiter(map(len, words), np.int64, len(words))
        if (ids >= 0).all():
            return ids, sizes
        width = np.where(ids < 0, 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF), 1)
        spelled = np.frombuffer("".join(map(chr, codes[ids < 0].tolist())).encode(), np.uint8)
        out = np.repeat(ids, width)
        out[out < 0] = spelled.astype(np.int64) + self.first_byte
        ends = np.cumsum(width)[np.cumsum(sizes) - 1]
        return out, np.diff(ends, prepend=0)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and their number in each; no word is empty."""
        symbols, sizes = self.symbols(words)
        starts = np.cumsum(sizes) - sizes
        word = np.repeat(np.arange(len(words)), sizes)
        alive = np.ones(len(symbols), bool)
        for long in np.flatnonzero(sizes > LONG_WORD).tolist():
            part = slice(starts[long], starts[long] + sizes[long])
            merged = self._merge_on_heap(symbols[part].tolist())
            symbols[part] = merged
            alive[part] = np.array(merged) >= 0
        place = np.flatnonzero(sizes[word] <= LONG_WORD)
        while len(place):
            held, owner = symbols[place], word[place]
            rank = np.full(len(place), _NONE)
            rank[:-1], whole = self.ranks(held[:-1], held[1:])
            rank[:-1][owner[1:] != owner[:-1]] = _NONE
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.minimum.reduceat(rank, first)
            count = np.diff(first, append=len(place))
            hits = np.flatnonzero((rank == np.repeat(best, count)) & (rank != _NONE))
            if not len(hits):
                break
            hits = hits[np.diff(owner[hits], prepend=-1) != 0]  # the leftmost of each word
            symbols[place[hits]] = whole[hits]
            alive[place[hits + 1]] = False
            place = place[np.repeat(best != _NONE, count) & alive[place]]
        return symbols[alive], np.bincount(word[alive], minlength=len(words))

    def _merge_on_heap(self, symbols: list[int]) -> list[int]:
        """Merge one word; a symbol that has become part of the one before it is -1."""
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < len(symbols):
                pair = symbols[left] * self.count + symbols[after[left]]
                if found := self.by_pair.get(pair):
                    heapq.heappush(heap, (found[0], left, pair, found[1]))

        for at in range(len(symbols)):
            offer(at)
        while heap:
            _, left, pair, whole = heapq.heappop(heap)
            right = after[left]
            if symbols[left] < 0 or right >= len(symbols) or symbols[left] * self.count + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = whole, -1
            after[left] = after[right]
            if after[left] < len(symbols):
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return symbols

    def decode(self, ids: np.ndarray) -> str:
        """The text of a list of ids; a byte that is not part of valid UTF-8 becomes U+FFFD."""
        shown = np.flatnonzero(~self.control[ids])
        skipped = len(shown) > 0 and bool(self.spaced[ids[shown[0]]])  # the space that encoding puts before a text
        text = ""
        for part in np.split(ids, np.flatnonzero(self.control[ids])):  # no character goes on after a control id
            text += self.surface[spans(self.surface_start[part], self.surface_size[part])].tobytes().decode("utf-8", "each-invalid-byte")
        return text[skipped:]


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of each span, end to end."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _blocks(text: str) -> Iterator[str]:
    """A text with its spaces marked, in parts of about BLOCK characters that no word crosses."""
    marked, start = SPACE + text.replace(" ", SPACE), 0
    while text and start < len(marked):
        end = marked.find(SPACE, start + BLOCK)
        while end > 0 and marked[end - 1] == SPACE:
            end = marked.find(SPACE, end + 1)
        end = end if end > 0 else len(marked)
        yield marked[start:end]
        start = end


def _words(marked: str) -> list[str]:
    """The words of a marked text, each with the spaces before it; spaces at the end are a word too."""
    parts = marked.split(SPACE)
    if "" not in parts[1:]:
        return [SPACE + p for p in parts[1:]]
    words, spaces = [], 0
    for part in parts[1:]:
        spaces += 1
        if part:
            words.append(SPACE * spaces + part)
            spaces = 0
    return words + [SPACE * spaces] if spaces else words


class _Encoder:
    """Encodes texts and remembers the ids of words."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.empty(0, np.int64)
        self.sizes = self.starts = np.empty(0, np.int64)
        self.held = 0

    def learn(self, words: list[str]) -> None:
        ids, sizes = self.model.encode_words(words)
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.ids = np.concatenate([self.ids, ids])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.held += sum(map(len, words)) + 100 * len(words)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        if len(texts) == 1:
            return [np.concatenate([self._encode([b])[0] for b in _blocks(texts[0])] or [self.ids[:0]])]
        return self._encode(["".join(_blocks(t)) for t in texts])

    def _encode(self, marked: list[str]) -> list[np.ndarray]:
        cut = [_words(m) for m in marked]
        if self.held > REMEMBERED:
            self.forget()
        if fresh := list(set().union(*cut).difference(self.known)):
            self.learn(fresh)
        found = []
        for words in cut:
            at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
            found.append(self.ids[spans(self.starts[at], self.sizes[at])])
        return found


def _groups(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in lists of at most BLOCK characters; a longer text is alone."""
    held, size = [], 0
    for value in texts:
        text = value.as_py() or ""
        if held and size + len(text) > BLOCK:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids) for every row: the ids of its whole text, without begin and end ids.

    A null or empty text has no ids. Repeated rows and ids are kept as they are,
    other columns are ignored. ``model_path`` names a model file on the machine
    that calls this function; its tables travel to the executors.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(PieceModel(model_path))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = _Encoder(encoder.value)
        for batch in batches:
            done = 0
            for texts in _groups(batch.column(1)):
                found = state.encode(texts)
                ends = np.cumsum([0] + [len(f) for f in found], dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, np.concatenate(found).astype(np.int32))
                yield pa.RecordBatch.from_arrays([batch.column(0)[done : done + len(texts)], lists], ["id", "ids"])
                done += len(texts)

    picked = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return picked.mapInArrow(scan, "id long, ids array<int>")


def decode_ids(rows: DataFrame, model_path: str) -> DataFrame:
    """Adds the column ``text``, decoded from the array ``ids``, to (id, ids); null ids give an empty text."""
    decoder = rows.sparkSession.sparkContext.broadcast(PieceModel(model_path))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(1)
            texts = [decoder.value.decode(np.asarray(i.values or [], np.int64)) for i in ids]
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, pa.array(texts, pa.string())], ["id", "ids", "text"])

    return rows.select("id", "ids").mapInArrow(scan, "id long, ids array<int>, text string")
