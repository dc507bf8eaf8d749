"""SentencePiece BPE encoding and decoding of whole texts through a suffix array.

A text is cut where no piece can reach across (before a run of spaces, around
line ends), and every distinct unit is encoded once.  The new units of a batch
are joined into one string and its suffixes are sorted; a binary search for
every piece then gives all places where it occurs.  Each occurrence is an edge
from its start to its end.  The edges are sorted by position and relaxed from
left to right: of the pieces that end at a position, the one that belongs
there is the longest that byte-pair merging would not have joined with, or
taken from, the piece before it.  The result equals the merge procedure's.

Characters outside the vocabulary become their UTF-8 byte pieces.  Null and
empty texts have no pieces.  Extra columns are ignored.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rebatewise.llm.memory import tidy
from rebatewise.llm.tables import read, tokenizer_path
from rebatewise.llm.token_counts import chunks

SPACE = "▁"
INDEX_CHARS = 600_000
CHUNK_CHARS = 4_000_000
REMEMBERED = 400_000
_UNITS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+")
NEVER = 1 << 40


class PieceModel:
    """The pieces of a SentencePiece BPE model, and which of them may stand side by side."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in ids]
        self.strings = [model.id_to_piece(i) for i in ids]
        self.size = len(self.strings)
        self.bytes = {int(self.strings[i][3:5], 16): i for i in ids if model.is_byte(i)}
        self.ids = {s: i for i, s in enumerate(self.strings) if not special[i]}
        if any(SPACE in s.lstrip(SPACE) or ("\n" in s and s.strip("\n")) for s in self.ids):
            raise ValueError("the model has pieces that reach across words or lines")
        self.rank = [int(-model.get_score(i)) for i in ids]
        # The piece that two neighbours merge into, as its rank.
        self.merged: dict[tuple[int, int], int] = {}
        # The symbols that stood at the left and right edge of a piece while it was merged, ending with the piece.
        self.left: dict[int, list[int]] = {}
        self.right: dict[int, list[int]] = {}
        for string in sorted(self.ids, key=len):
            self._add(string, self.ids[string])
        self.usable = sorted(self.left, key=lambda i: -len(self.strings[i]))

    def _add(self, string: str, piece: int) -> None:
        if len(string) == 1:
            self.left[piece] = self.right[piece] = [piece]
            return
        halves = [(self.ids.get(string[:k]), self.ids.get(string[k:])) for k in range(1, len(string))]
        halves = [(a, b) for a, b in halves if a in self.left and b in self.left]
        last = next(((a, b) for a, b in halves if self.apart(a, b)), None)
        for pair in halves:
            self.merged[pair] = self.rank[piece]
        if last:
            self.left[piece] = [*self.left[last[0]], piece]
            self.right[piece] = [*self.right[last[1]], piece]

    def apart(self, a: int, b: int) -> bool:
        """Whether merging ``a`` and ``b`` side by side leaves both whole.

        Merges run by rank, and the left one first among equals.  Until both pieces are whole, the symbols
        at their border change merge by merge; the border holds if at no time its own merge comes first.
        """
        if a >= self.size or b >= self.size:
            return True
        ours, theirs, i, j = self.right[a], self.left[b], 0, 0
        while True:
            next_a = self.rank[ours[i + 1]] if i + 1 < len(ours) else NEVER
            next_b = self.rank[theirs[j + 1]] if j + 1 < len(theirs) else NEVER
            border = self.merged.get((ours[i], theirs[j]), NEVER)
            if border < next_a and border <= next_b and border < NEVER:
                return False
            if next_a == next_b == NEVER:
                return True
            if next_a <= next_b:
                i += 1
            else:
                j += 1


def suffix_order(codes: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``codes`` sorted by the ``depth`` or more codes that follow them (prefix doubling)."""
    letters = np.unique(codes)
    rank = np.searchsorted(letters, codes) + 1
    bits = int(len(letters)).bit_length()
    # As many codes as fit in one integer are compared at once to begin with.
    width = min(62 // bits, depth)
    key = np.zeros(len(codes), np.int64)
    for k in range(min(width, len(codes))):
        key[: len(codes) - k] |= rank[k:] << (bits * (width - 1 - k))
    while True:
        order = np.argsort(key)
        if width >= depth:
            return order
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty(len(codes), np.int64)
        rank[order] = new + 1
        key = rank * (len(codes) + 2)
        key[:-width] += rank[width:]
        width *= 2


def stable_order(values: np.ndarray) -> np.ndarray:
    """Stable order of integers under 2**32, in two passes over 16-bit halves, which numpy sorts by radix."""
    order = np.argsort((values & 0xFFFF).astype(np.uint16), kind="stable")
    return order[np.argsort((values[order] >> 16).astype(np.uint16), kind="stable")]


class PieceEncoder:
    """Encodes and decodes texts with the SentencePiece BPE model at ``path``."""

    def __init__(self, path: str):
        self.model = PieceModel(path)
        strings = [self.model.strings[i] for i in self.model.usable]
        self.pieces = np.array(self.model.usable, np.int64)
        self.lengths = np.array([len(s) for s in strings], np.int64)
        self.codes = np.zeros((len(strings), self.lengths.max()), np.uint32)
        for k, s in enumerate(strings):
            self.codes[k, : len(s)] = [ord(c) for c in s]
        self.length_of = np.ones(self.model.size + 0x110000, np.int8)
        self.length_of[self.pieces] = self.lengths
        # Remembered answers of ``apart``, each pair in the slot its hash gives.
        self.pair_keys, self.pair_apart = np.full(1 << 20, -1, np.int64), np.zeros(1 << 20, bool)
        self.known: dict[str, bytes] = {}

    def _occurrences(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, piece) of every place in ``codes`` where a piece occurs."""
        order = suffix_order(codes, self.codes.shape[1])
        padded = np.concatenate([codes, np.zeros(self.codes.shape[1], np.uint32)])
        low, high = np.zeros(len(self.pieces), np.int64), np.full(len(self.pieces), len(order), np.int64)
        for depth in range(self.codes.shape[1]):
            # Within its range every suffix agrees with the piece so far and is sorted by the next code.
            active = np.flatnonzero((self.lengths > depth) & (low < high))
            wanted = self.codes[active, depth]
            bounds = []
            for side in (np.less, np.less_equal):
                a, b = low[active], high[active]
                while (a < b).any():
                    middle = (a + b) >> 1
                    right = side(padded[order[np.minimum(middle, len(order) - 1)] + depth], wanted) & (a < b)
                    a, b = np.where(right, middle + 1, a), np.where(right, b, np.minimum(b, middle))
                bounds.append(a)
            low[active], high[active] = bounds
        many = high - low
        inside = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        return order[np.repeat(low, many) + inside], np.repeat(self.pieces, many)

    def _apart(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        keys = before * (self.model.size + 0x110000) + after
        slots = (keys * 0x9E3779B97F4A7C1 >> 24) & (len(self.pair_keys) - 1)
        result = self.pair_apart[slots]
        missed = np.flatnonzero(self.pair_keys[slots] != keys)
        if len(missed):
            new, index, back = np.unique(keys[missed], return_index=True, return_inverse=True)
            pairs = zip(before[missed[index]].tolist(), after[missed[index]].tolist())
            answers = np.array([self.model.apart(a, b) for a, b in pairs])
            result[missed] = answers[back]
            self.pair_keys[slots[missed[index]]], self.pair_apart[slots[missed[index]]] = new, answers
        return result

    def _encode_units(self, units: list[str]) -> dict[str, bytes]:
        """The piece ids of each unit, as 32-bit integers."""
        units = sorted(units, key=len, reverse=True)
        codes = np.frombuffer("\0".join(["", *units]).encode("utf-32-le", "surrogatepass"), np.uint32)
        length = np.array([len(u) for u in units])
        begin = np.cumsum(length + 1) - length
        start, piece = self._occurrences(codes)
        # Every character is an edge of its own as well: the only one where the vocabulary lacks it.
        alone = np.flatnonzero(~np.isin(codes, self.codes[self.lengths == 1, 0]))
        start, piece = np.concatenate([start, alone]), np.concatenate([piece, self.model.size + codes[alone].astype(np.int64)])
        end = start + self.length_of[piece]
        # The longest pieces come first already, and stay first at each end.
        order = stable_order(end)
        end, piece = end[order], piece[order]
        first = np.searchsorted(end, np.arange(len(codes) + 2))
        last, count = np.zeros(len(codes) + 1, np.int64), np.zeros(len(codes) + 1, np.int64)
        waiting = len(units)
        for place in range(1, length[0] + 1):
            while waiting and length[waiting - 1] < place:
                waiting -= 1
            stop, opening = begin[:waiting] + place, begin[:waiting]
            edge = first[stop]
            while len(stop):
                candidate = piece[edge]
                source = stop - self.length_of[candidate]
                fits = source == opening
                inner = np.flatnonzero(~fits)
                fits[inner] = self._apart(last[source[inner]], candidate[inner])
                last[stop[fits]], count[stop[fits]] = candidate[fits], count[source[fits]] + 1
                stop, opening, edge = stop[~fits], opening[~fits], edge[~fits] + 1
        return self._walk_back(units, begin + length, begin, last, count)

    def _walk_back(self, units: list[str], at: np.ndarray, begin: np.ndarray, last: np.ndarray, count: np.ndarray) -> dict[str, bytes]:
        sizes = count[at]
        offset = np.concatenate([[0], np.cumsum(sizes)])
        ids = np.zeros(offset[-1], np.int32)
        unit = np.arange(len(units))
        while len(unit):
            ids[offset[unit] + count[at] - 1] = last[at]
            at = at - self.length_of[last[at]]
            more = at > begin[unit]
            unit, at = unit[more], at[more]
        raw, found = ids.tobytes(), {}
        unknown = set(np.searchsorted(offset, np.flatnonzero(ids >= self.model.size), "right") - 1)
        for k, text in enumerate(units):
            found[text] = raw[4 * offset[k] : 4 * offset[k + 1]]
            if k in unknown:
                found[text] = self._with_bytes(ids[offset[k] : offset[k + 1]].tolist())
        return found

    def _with_bytes(self, ids: list[int]) -> bytes:
        """``ids`` with the byte pieces of characters that the vocabulary lacks."""
        size, parts = self.model.size, []
        for i in ids:
            parts += [i] if i < size else [self.model.bytes[b] for b in chr(i - size).encode()]
        return np.array(parts, np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The piece ids of each text."""
        units = [_UNITS.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        new = list(set().union(*units) - self.known.keys())
        ends = np.cumsum([len(unit) + 1 for unit in new])
        cuts = np.searchsorted(ends, np.arange(INDEX_CHARS, ends[-1] if new else 0, INDEX_CHARS)).tolist()
        for low, high in zip([0, *cuts], [*cuts, len(new)]):
            if low < high:
                self.known.update(self._encode_units(new[low:high]))
        ids = [np.frombuffer(b"".join(map(self.known.__getitem__, of_text)), np.int32) for of_text in units]
        # The units met first are mostly the frequent ones; later ones are encoded again when they return.
        for unit in new[max(0, REMEMBERED - len(self.known) + len(new)) :]:
            del self.known[unit]
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` stand for."""
        return decoder(self.model)(ids)


def decoder(model: PieceModel):
    """A function that turns piece ids back into text."""
    byte_of = {i: bytes([b]) for b, i in model.bytes.items()}
    raw = [byte_of.get(i, s.encode()) for i, s in enumerate(model.strings)]

    def decode(ids: np.ndarray) -> str:
        text = b"".join(map(raw.__getitem__, ids.tolist())).decode(errors="replace")
        return text.replace(SPACE, " ").removeprefix(" ")

    return decode


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> tuple[PieceEncoder, object]:
    """The encoder for ``path`` and its decoding function, kept for the life of a Python worker."""
    found = PieceEncoder(path)
    return found, decoder(found.model)


def encoded(docs: DataFrame, path: str | None = None) -> DataFrame:
    """(doc_id, n_pieces, piece_ids, round_trip) of every row; ``round_trip`` says that decoding gives the text again."""
    path = tokenizer_path("piece_bpe_32k.model", path)

    @tidy
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, decode = encoder(path)
        for batch in batches:
            row = 0
            for texts in chunks(batch.column(1).to_pylist(), CHUNK_CHARS):
                ids = pieces.encode(texts)
                sizes = np.array([len(i) for i in ids], np.int32)
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), np.concatenate(ids))
                same = [decode(i) == text for i, text in zip(ids, texts)]
                keys = batch.column(0).slice(row, len(texts)).cast(pa.int64())
                row += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(sizes), lists, pa.array(same)], ["doc_id", "n_pieces", "piece_ids", "round_trip"]
                )
        # The worker lives on, and the remembered units would take more memory than the model.
        pieces.known.clear()

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_pieces int, piece_ids array<int>, round_trip boolean")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids."""
    return encoded(read(spark, tables_dir, "documents"))
