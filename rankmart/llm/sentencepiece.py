"""Encoding and decoding with SentencePiece models, as shortest paths through finite-state transducers.

The normaliser puts a space in front of a text and then keeps it. The pieces span a lattice over the
characters of the text: every piece is an arc, and a character without a piece is an arc of its bytes.
A pair model joins its pieces by ranked merges, so a path is only right if no merge would have crossed
the border between two neighbouring pieces. That rule is a transducer over pairs of pieces, with cost
0 for a possible neighbourhood and infinite cost otherwise. Composed with the lattice it leaves one
path of finite cost, which is the encoding.

No piece holds a space after another character, so texts fall apart into spaces and the word behind
them. Many words are solved at once, position by position, and each distinct one only once.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmart.llm.textscan import Slice, WordCache, slices
from rankmart.sources.tables import read_table

_SPACE = "▁"
_NEVER = np.float64(np.inf)
#: Ids decoded at a time.
_DECODED_IDS = 500_000


def merge_pieces(text: str, ranks: dict[str, float]) -> tuple[list[str], tuple[str, str] | None]:
    """Join characters by the lowest-ranked merge, leftmost first; returns the pieces and the last merge."""
    parts, last = list(text), None
    while True:
        rank, at = min(((ranks.get(a + b, _NEVER), n) for n, (a, b) in enumerate(zip(parts, parts[1:]))), default=(_NEVER, 0))
        if rank == _NEVER:
            return parts, last
        last = parts[at], parts[at + 1]
        parts[at : at + 2] = [parts[at] + parts[at + 1]]


def _hash(texts: list[bytes]) -> np.ndarray:
    part = Slice(0, np.frombuffer(b"".join(texts), np.uint8), np.concatenate(([0], np.cumsum([len(t) for t in texts]))))
    return part.span_hash(part.running_hash(), part.offsets[:-1], part.offsets[1:])


@dataclass
class Transducer:
    """A compiled model. Ids from ``size`` up are states outside the vocabulary: a bare character, the start."""

    checksum: int
    size: int
    first_byte: int
    hashes: np.ndarray
    ids: np.ndarray
    right_edge: np.ndarray
    left_edge: np.ndarray
    edge_rank: np.ndarray
    merges: np.ndarray
    merge_rank: np.ndarray
    pieces: list[bytes]

    def __post_init__(self):
        sizes = np.array([len(p) for p in self.pieces])
        self.piece_bytes = sizes, np.concatenate(([0], np.cumsum(sizes)))[:-1]
        self.surface = np.frombuffer(b"".join(self.pieces), np.uint8)


def compile_model(path: str) -> Transducer:
    """Compile a pair model with byte fallback and without a normalisation table."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        data = file.read()
    model.ParseFromString(data)
    rules = model.normalizer_spec
    if model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
        raise ValueError("only pair models with byte fallback, a leading space and no other normalisation are supported")
    size = len(model.pieces)
    number = {p.piece: n for n, p in enumerate(model.pieces) if p.type == 1}
    ranks = {text: -model.pieces[n].score for text, n in number.items() if len(text) > 1}
    halves: dict[int, tuple[int, int]] = {}
    for text, n in number.items():
        if len(text) > 1:
            parts, last = merge_pieces(text, ranks)
            if len(parts) == 1 and all(x in number for x in last):
                halves[n] = number[last[0]], number[last[1]]
    usable = {text: n for text, n in number.items() if len(text) == 1 or n in halves}

    def edge(n: int, side: int) -> list[tuple[int, float]]:
        """The pieces that stood at one end of a piece while it grew, each with the rank that ended it."""
        out, until = [], _NEVER
        while True:
            out.append((n, until))
            if n not in halves:
                return out
            until, n = -model.pieces[n].score, halves[n][side]

    edges = [[edge(n, side) if n in halves or n < size else [(n, _NEVER)] for n in range(size + 2)] for side in (1, 0)]
    depth = max(len(e) for side in edges for e in side)
    table = np.full((2, size + 2, depth), -1, np.int64)
    rank = np.full((2, size + 2, depth), -_NEVER)
    for side in (0, 1):
        for n, e in enumerate(edges[side]):
            table[side, n, : len(e)] = [x for x, _ in e]
            rank[side, n, : len(e)] = [x for _, x in e]
    merges = {number[t[:k]] * (size + 2) + number[t[k:]]: r for t, r in ranks.items() for k in range(1, len(t)) if t[:k] in number and t[k:] in number}
    keys = np.array(sorted(merges))
    texts = [t.replace(_SPACE, " ").encode() for t in usable]
    hashes = _hash(texts)
    order = np.argsort(hashes)
    surface = [bytes([int(p.piece[3:5], 16)]) if p.type == 6 else p.piece.replace(_SPACE, " ").encode() if p.type == 1 else b"" for p in model.pieces]
    first_byte = next(n for n, p in enumerate(model.pieces) if p.type == 6)
    return Transducer(zlib.crc32(data), size, first_byte, hashes[order], np.array(list(usable.values()))[order], table[0], table[1], rank, keys, np.array([merges[k] for k in keys]), surface)


class PieceEncoder(WordCache):
    """Encodes spaces and the word behind them."""

    limit = 500_000

    def __init__(self, model: Transducer):
        super().__init__()
        self.model = model
        self.longest = max(len(p.decode("utf-8", "ignore")) for p in model.pieces)
        self.pairs, self.allowed = np.zeros(0, np.int64), np.zeros(0, bool)

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether two pieces can be neighbours: no merge across their border comes before those
        that take its two sides away from the border. Answers are remembered."""
        m, width = self.model, self.model.size + 2
        keys, inverse = np.unique(left * width + right, return_inverse=True)
        if len(self.pairs) + len(keys) > 4 * self.limit:
            self.pairs, self.allowed = np.zeros(0, np.int64), np.zeros(0, bool)
        at = np.minimum(np.searchsorted(self.pairs, keys), max(0, len(self.pairs) - 1))
        new = keys[self.pairs[at] != keys] if len(self.pairs) else keys
        if len(new):
            a, b = new // width, new % width
            good = np.ones(len(new), bool)
            for i in range(m.right_edge.shape[1]):
                x, x_until = m.right_edge[a, i], m.edge_rank[0, a, i]
                if (x < 0).all():
                    break
                for j in range(m.left_edge.shape[1]):
                    y, y_until = m.left_edge[b, j], m.edge_rank[1, b, j]
                    some = np.flatnonzero((x >= 0) & (y >= 0) & good)
                    if not len(some):
                        break
                    pair = x[some] * width + y[some]
                    place = np.minimum(np.searchsorted(m.merges, pair), len(m.merges) - 1)
                    rank = np.where(m.merges[place] == pair, m.merge_rank[place], _NEVER)
                    good[some] &= ~((rank < x_until[some]) & (rank <= y_until[some]) & (rank < _NEVER))
            into = np.searchsorted(self.pairs, new)
            self.pairs, self.allowed = np.insert(self.pairs, into, new), np.insert(self.allowed, into, good)
        return self.allowed[np.searchsorted(self.pairs, keys)][inverse]

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        m = self.model
        order = sorted(range(len(words)), key=lambda n: len(words[n]), reverse=True)
        data = np.frombuffer(b"".join(words[n] for n in order), np.uint8)
        bounds = np.concatenate(([0], np.cumsum([len(words[n]) for n in order])))
        part = Slice(0, data, bounds)
        sums = part.running_hash()
        # One state per border between characters; a word has one more than characters.
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        chars = np.searchsorted(lead, bounds[1:]) - np.searchsorted(lead, bounds[:-1])
        first = np.concatenate(([0], np.cumsum(chars + 1)))[:-1]
        border = np.insert(lead, np.cumsum(chars), bounds[1:])
        state, back = np.full(len(border), -1, np.int64), np.zeros(len(border), np.int64)
        state[first] = m.size + 1
        for stop in range(1, int(chars.max(initial=0)) + 1):
            rows = first[chars >= stop] + stop
            for length in range(1, min(stop, self.longest) + 1):
                if not len(rows):
                    break
                spans = part.span_hash(sums, border[rows - length], border[rows])
                at = np.minimum(np.searchsorted(m.hashes, spans), len(m.hashes) - 1)
                piece = np.where(m.hashes[at] == spans, m.ids[at], m.size if length == 1 else -1)
                some = np.flatnonzero(piece >= 0)
                some = some[self._may_follow(state[rows[some] - length], piece[some])]
                state[rows[some]], back[rows[some]] = piece[some], length
                rows = np.delete(rows, some)
        # Walk back from the ends of all words at once.
        on_path, at = np.zeros(len(border), bool), first + chars
        at = at[chars > 0]
        while len(at):
            on_path[at] = True
            at = at - back[at]
            at = at[back[at] > 0]
        stops = np.flatnonzero(on_path)
        piece, begin, end = state[stops], border[stops - back[stops]], border[stops]
        bare = piece == m.size
        sizes = np.where(bare, end - begin, 1)
        total = np.concatenate(([0], np.cumsum(sizes)))
        ids = np.repeat(piece, sizes)
        inside = np.repeat(bare, sizes)
        byte = np.repeat(begin - total[:-1], sizes) + np.arange(total[-1])
        ids[inside] = data[byte[inside]] + np.int64(m.first_byte)
        # Back to the given order of words.
        word = np.searchsorted(first, stops, side="right") - 1
        counts = np.bincount(word, weights=sizes, minlength=len(words)).astype(np.int64)
        starts = np.concatenate(([0], np.cumsum(counts)))[:-1]
        place = np.empty(len(words), np.int64)
        place[order] = np.arange(len(words))
        lengths = counts[place]
        into = np.concatenate(([0], np.cumsum(lengths)))
        return ids[np.repeat(starts[place] - into[:-1], lengths) + np.arange(into[-1])].astype(np.uint32), lengths

    def __call__(self, part: Slice) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice, and the bounds of each text in them."""
        full = part.offsets[:-1][np.diff(part.offsets) > 0]
        data = np.insert(part.data, full, 32)
        offsets = part.offsets + np.searchsorted(full, part.offsets)
        spaced = Slice(part.first, data, offsets)
        begins = np.zeros(len(data) + 1, bool)
        begins[offsets] = True
        space = data == 32
        start = np.flatnonzero((space & ~np.concatenate(([False], space[:-1]))) | begins[:-1])
        ids, total = self.look_up(spaced, start, np.append(start[1:], len(data)).astype(np.int64) if len(start) else start)
        return ids, total[np.searchsorted(start, offsets)]


_encoders: dict[int, PieceEncoder] = {}


def worker_encoder(model: Transducer) -> PieceEncoder:
    """One encoder for all tasks that a worker process runs, so later tasks find known words."""
    if model.checksum not in _encoders:
        _encoders.clear()
        _encoders[model.checksum] = PieceEncoder(model)
    return _encoders[model.checksum]


def decode_ids(model: Transducer, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
    """The text of each run of ids between two bounds."""
    sizes, begin = model.piece_bytes[0], model.piece_bytes[1]
    texts, row = [], 0
    while row < len(bounds) - 1:  # a bounded number of ids at a time, or one row
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + _DECODED_IDS, side="right")) - 1)
        some = ids[bounds[row] : bounds[stop]]
        total = np.concatenate(([0], np.cumsum(sizes[some])))
        data = model.surface[np.repeat(begin[some] - total[:-1], sizes[some]) + np.arange(total[-1])].tobytes()
        cuts = total[bounds[row : stop + 1] - bounds[row]].tolist()
        texts += [data[a:b].removeprefix(b" ").decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]
        row = stop
    return texts


def encode(model: Transducer, text: Column | str) -> Column:
    """A text column as a struct of its ``ids`` and whether they decode to the same text
    (``round_trip``). NULL and empty texts have no ids."""
    kind = pa.struct([("ids", pa.list_(pa.int32())), ("round_trip", pa.bool_())])

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = worker_encoder(model)
        for texts in batches:
            parts = [pa.array([], kind)]
            for part in slices(texts):
                ids, bounds = encoder(part)
                given = texts.slice(part.first, part.size).fill_null("").to_pylist()
                same = [a == b for a, b in zip(decode_ids(model, ids, bounds), given)]
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
                parts.append(pa.StructArray.from_arrays([lists, pa.array(same, pa.bool_())], fields=list(kind)))
            yield pa.concat_arrays(parts)

    return F.arrow_udf(run, "struct<ids:array<int>,round_trip:boolean>")(text)


def decode(model: Transducer, ids: Column | str) -> Column:
    """The text of an array of ids, without the leading space; control ids have no text."""

    def run(rows: pa.Array) -> pa.Array:
        sizes = [n or 0 for n in pa.compute.list_value_length(rows).to_pylist()]
        bounds = np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)
        return pa.array(decode_ids(model, rows.flatten().to_numpy(zero_copy_only=False), bounds), pa.string())

    return F.arrow_udf(run, "string")(ids)


def default_model() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, and tell whether decoding gives its text back."""
    model = compile_model(default_model())
    docs = read_table(spark, data_dir, "documents").select("doc_id", encode(model, "text").alias("e"))
    return docs.select("doc_id", F.size("e.ids").alias("n_ids"), "e.ids", "e.round_trip")
