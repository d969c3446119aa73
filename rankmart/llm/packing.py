"""Packing tokenized documents into training sequences of a fixed length, with as few as possible.

Documents are tokenized once. Those longer than a sequence are cut, all others stay whole. Pieces are
dealt evenly to tasks, each of which packs its own: a best-fit start, then a local search that moves
documents out of the emptiest sequence by exchanges. Every exchange makes the fuller of two sequences
fuller, so the sum of squared fills grows until a sequence runs empty and is dropped. A task loses
at most a fraction of one sequence against packing everything together.
"""

from __future__ import annotations

import bisect
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmart.llm.textscan import Slice, WordCache, slices
from rankmart.sources.tables import read_table

SEQUENCE_TOKENS = 4096
#: Id put after each document.
END_ID = 1
#: Documents packed together by one task.
GROUP = 30_000


class WordTokenizer(WordCache):
    """Token ids of whole texts from those of their words.

    For tokenizers that treat white space as a break and drop it: a text's ids are then those of its
    words in a row, and each distinct word is tokenized once. Words of letters only skip the
    normaliser and the split rules, which leave them as they are once lower-cased.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.full, self.letters = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.letters.normalizer = None
        self.letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        super().__init__()

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        words = [w.decode("utf-8", "replace") for w in words]
        plain = [w.isalpha() and (w.isascii() or (unicodedata.is_normalized("NFC", w) and "Σ" not in w and w.lower().isalpha())) for w in words]
        fast = iter(self.letters.encode_batch_fast([w.lower() for w, p in zip(words, plain) if p], add_special_tokens=False))
        slow = iter(self.full.encode_batch_fast([w for w, p in zip(words, plain) if not p], add_special_tokens=False))
        found = [next(fast if p else slow).ids for p in plain]
        return np.array([i for x in found for i in x], np.uint32), np.array([len(x) for x in found], np.int64)

    def __call__(self, part: Slice, end_id: int = END_ID) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice, each followed by ``end_id``, and the bounds of each text."""
        start, end, text = part.words()
        ids, total = self.look_up(part, start, end)
        cuts = total[np.searchsorted(text, np.arange(1, part.size + 1))]
        return np.insert(ids, cuts, end_id), np.concatenate(([0], cuts + np.arange(1, part.size + 1)))


@lru_cache(maxsize=1)
def worker_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks that a worker process runs, so later tasks find known words."""
    return WordTokenizer(path)


def tokenize(docs: DataFrame, tokenizer_path: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize whole texts and cut those of more than ``limit`` ids.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length`` and ``tokens`` (little-endian unsigned 32-bit ids). A NULL text counts as empty and
    still has its end id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = worker_tokenizer(tokenizer_path)
        for batch in batches:
            for part in slices(batch.column(1)):
                ids, bounds = tokenizer(part)
                pieces = -(-np.diff(bounds) // limit)
                owner = np.repeat(np.arange(part.size), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                begin = bounds[owner] + piece * limit
                stop = np.minimum(begin + limit, bounds[owner + 1])
                data = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(owner + part.first)),
                        pa.array(piece.astype(np.int32)),
                        pa.array(piece * limit),
                        pa.array(stop - begin),
                        pa.array([data[4 * a : 4 * b] for a, b in zip(begin.tolist(), stop.tolist())], pa.binary()),
                    ],
                    names=["doc_id", "piece", "start", "length", "tokens"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, piece int, start long, length long, tokens binary")


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Put items, longest first, each into the fullest bin that still has room."""
    bins: list[list[int]] = []
    free: list[tuple[int, int]] = []  # (room, bin), sorted
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        at = bisect.bisect_left(free, (lengths[item], -1))
        if at == len(free):
            bins.append([item])
            room, to = capacity - lengths[item], len(bins) - 1
        else:
            room, to = free.pop(at)
            bins[to].append(item)
            room -= lengths[item]
        if room:
            bisect.insort(free, (room, to))
    return bins


def fewest_bins(lengths: list[int], capacity: int) -> int:
    """A number of bins that no packing can go below.

    For every length up to half a bin: longer items than half need a bin each, and what shorter ones, down to that
    length, leave over after filling the bins that could take them needs more.
    """
    counts = np.bincount(np.array(lengths, np.int64), minlength=capacity + 1)
    number, total = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(counts * np.arange(capacity + 1)))
    least = np.arange(capacity // 2 + 1)
    half, beyond = capacity // 2 + 1, capacity - least + 1
    # Bins of items from half a bin on that have room for the given length, and what is left for the shorter ones.
    partly = number[beyond] - number[half]
    room = partly * capacity - (total[beyond] - total[half])
    rest = total[half] - total[least]
    return int((number[-1] - number[half] + np.maximum(0, -(-(rest - room) // capacity))).max())


def _offers(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest sum of one or two of the sizes that is at most n, for each n up to the capacity; and one of the
    sizes that make up each sum. A bin has few different sizes, so all of their pairs are tried."""
    kinds, counts = np.unique(sizes, return_counts=True)
    one, two = np.triu_indices(len(kinds))
    pairs = (one < two) | (counts[one] > 1)
    part = np.zeros(capacity + 1, np.int64)
    sums = kinds[one[pairs]] + kinds[two[pairs]]
    part[sums[sums <= capacity]] = kinds[one[pairs]][sums <= capacity]
    part[kinds] = kinds
    return np.maximum.accumulate(np.where(part > 0, np.arange(capacity + 1), 0)), part


def empty_bins(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Empty underfull bins by exchanges with fuller ones, until no exchange helps.

    An exchange gives a fuller bin one item, or two, for one shorter item of its own or for none. Bins take
    turns, the emptiest first, and each makes the largest exchanges it can. The fewest bins that can hold everything
    end the search early.
    """
    size = np.array(lengths, dtype=np.int64)
    least = fewest_bins(lengths, capacity)
    if len(bins) <= least:
        return bins
    home = np.zeros(len(size), np.int64)
    for number, items in enumerate(bins):
        home[items] = number
    fill = np.bincount(home, size, len(bins)).astype(np.int64)
    alive, changed = len(bins), True
    while changed and alive > least:
        changed = False
        for source in np.argsort(fill, kind="stable"):
            if alive == least or fill[source] == capacity:
                break
            while fill[source]:
                own = np.flatnonzero(home == source)
                best, part = _offers(size[own], capacity)
                fuller = fill >= fill[source]
                fuller[source] = False
                room = np.where(fuller, capacity - fill, 0)
                moved = best[room]
                # What a bin could take in place of one of its items.
                swapped = np.where(room[home] > 0, best[np.minimum(size + room[home], capacity)] - size, 0)
                to, back = int(moved.argmax()), int(swapped.argmax())
                gain = int(max(moved[to], swapped[back]))
                if gain <= 0:
                    break
                total = gain
                if moved[to] < gain:
                    to, total = int(home[back]), gain + int(size[back])
                    home[back] = source
                for length in (int(part[total]), total - int(part[total])):
                    if length:
                        given = own[(size[own] == length) & (home[own] == source)][0]
                        home[given] = to
                fill[source] -= gain
                fill[to] += gain
                changed = True
            alive -= int(fill[source] == 0 and changed)
    order = np.argsort(home, kind="stable")
    return [x.tolist() for x in np.split(order, np.flatnonzero(np.diff(home[order])) + 1)]


def pack(pieces: DataFrame, documents: int, capacity: int = SEQUENCE_TOKENS, group: int = GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (its place there) to rows with a ``length`` of 1 to ``capacity``.

    ``documents`` is about how many rows there are; it sets how many tasks pack. Rows are dealt
    evenly, whatever their keys, and repeated rows are packed each on their own. Keep other columns
    narrow, as all rows are shuffled once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        lengths = table.column("length").to_pylist()
        bins = empty_bins(best_fit(lengths, capacity), lengths, capacity)
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        base = TaskContext.get().partitionId() << 40
        for number, items in enumerate(bins):
            at = 0
            for i in items:
                sequence[i], offset[i] = base + number, at
                at += lengths[i]
        yield from table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset)).to_batches()

    schema = ", ".join([*(f"`{k}` {v}" for k, v in pieces.dtypes), "sequence_id long, offset long"])
    return pieces.repartition(max(1, -(-documents // group))).mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its ids."""
    pieces = tokenize(docs, tokenizer_path).select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"))
    return pack(pieces, docs.count())


def default_tokenizer() -> str:
    """The word-based vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer())


def pack_kept_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the given documents into sequences."""
    return pack_documents(docs, default_tokenizer())
