"""Passages in which a stretch of words repeats over and over, found in a grammar of the texts.

A run is a maximal stretch of words with a smallest period of q words and at least 4 q words. Texts that
repeat themselves compress well, so the words are first folded into a grammar by pair replacement: the
most frequent pairs of neighbours become new symbols, until every passage is one symbol. A run lies
around the seam of some symbol's two halves, and is found there once however often the symbol occurs. It
is then copied to all places where the symbol was put in, and pieces of longer runs are merged into them.

Only words that can belong to a run enter the grammar: inside a run, every window of five words has a
copy one period away.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rankmart.llm.textscan import mix, slices, windows

MIN_LENGTH = 6
MIN_REPEATS = 4
#: Words in a window that every run of the above size repeats.
WINDOW = 5
#: Candidate periods compared at a time.
CHUNK = 2_000_000

_BASE = 0xD1342543DE82EF95
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class Passages:
    """Words of several passages in a row, whose stretches can be compared through prefix sums of hashes."""

    def __init__(self, codes: np.ndarray, passage: np.ndarray):
        n = len(codes)
        self.codes, self.passage = codes, passage
        with np.errstate(over="ignore"):
            powers = np.full(n + 1, _BASE, np.uint64)
            powers[0] = 1
            self.powers = np.multiply.accumulate(powers)
            self.sums = np.concatenate(([np.uint64(0)], np.cumsum(mix(codes) * self.powers[:n], dtype=np.uint64)))

    def same(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the stretches from a and from b, where a <= b, are equal."""
        return (self.sums[a + length] - self.sums[a]) * self.powers[b - a] == self.sums[b + length] - self.sums[b]

    def reach(self, a: np.ndarray, b: np.ndarray, room: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words, ``room`` at most, are equal from a and b on, or before them."""
        low, high = np.zeros_like(room), room.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            shift = middle if back else 0
            equal = self.same(a - shift, b - shift, middle)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item its number repeated ``counts`` times, and beside it 0, 1, 2 and so on."""
    item = np.repeat(np.arange(len(counts)), counts)
    return item, np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts)


def seam_runs(text: Passages, first: np.ndarray, left: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Runs around the seams of symbols, given one place, the left half's and the whole length of each.

    Rows: symbol number, start within the symbol, end, period. A run of four periods has two of them on
    one side of the seam, so both neighbouring blocks of a period's length there are equal.
    """
    found, at = [np.zeros((0, 4), np.int64)], 0
    most = size // MIN_REPEATS
    total = np.cumsum(most)
    while at < len(size):
        to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + CHUNK, side="right")))
        symbol, period = _spread(most[at:to])
        symbol, period = symbol + at, period + 1
        seam, begin = first[symbol] + left[symbol], first[symbol]
        end = begin + size[symbol]
        for anchor in (seam, seam - 2 * period):
            fits = np.flatnonzero((anchor >= begin) & (anchor + 2 * period <= end))
            fits = fits[text.same(anchor[fits], anchor[fits] + period[fits], period[fits])]
            a, p = anchor[fits], period[fits]
            start = a - text.reach(a, a + p, a - begin[fits], back=True)
            stop = a + p + text.reach(a, a + p, end[fits] - a - p)
            long = stop - start >= np.maximum(MIN_LENGTH, MIN_REPEATS * p)
            found.append(np.stack([symbol[fits], start - begin[fits], stop - begin[fits], p], axis=1)[long])
        at = to
    runs = np.concatenate(found)
    # The same stretch also has every multiple of its period; the smallest comes first.
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.concatenate(([True], (runs[1:, :3] != runs[:-1, :3]).any(axis=1)))] if len(runs) else runs


def find_runs(codes: np.ndarray, passage: np.ndarray) -> np.ndarray:
    """All runs of the passages, as rows of start, end and period, by start and then period."""
    text, found = Passages(codes, passage), [np.zeros((0, 3), np.int64)]
    symbol = np.unique(codes, return_inverse=True)[1]
    place, size = np.arange(len(codes)), np.ones(len(codes), np.int64)
    while True:
        joined = passage[place[1:]] == passage[place[:-1]]
        if not joined.any():
            break
        # Weight of each pair of neighbours: its frequency in powers of two, then chance.
        pair = symbol[:-1] * (symbol.max() + 1) + symbol[1:]
        _, kind, times = np.unique(np.where(joined, pair, -1), return_inverse=True, return_counts=True)
        order = np.lexsort((mix(np.arange(len(times), dtype=np.uint64)), np.frexp(times)[1]))
        weight = np.empty(len(times), np.int64)
        weight[order] = np.arange(len(times))
        weight = np.where(joined, weight[kind], -1)
        # Replace the pairs that outweigh both neighbours; in a row of equal ones, every other.
        new = np.flatnonzero(np.concatenate(([True], weight[1:] != weight[:-1])))
        row = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(weight))))
        of = np.concatenate(([-1], weight[new], [-1]))
        chosen = (of[1:-1] > of[:-2]) & (of[1:-1] > of[2:])
        chosen = np.flatnonzero(chosen[row] & ((np.arange(len(weight)) - new[row]) % 2 == 0))
        # Every symbol made now is looked at in one of its places, and its runs are copied to all.
        _, one, made = np.unique(pair[chosen], return_index=True, return_inverse=True)
        one = chosen[one]
        runs = seam_runs(text, place[one], size[one], size[one] + size[one + 1])
        if len(runs):
            begin, stop = np.searchsorted(runs[:, 0], made), np.searchsorted(runs[:, 0], made, side="right")
            item, k = _spread(stop - begin)
            copy = runs[begin[item] + k]
            at = place[chosen][item]
            found.append(np.stack([at + copy[:, 1], at + copy[:, 2], copy[:, 3]], axis=1))
        # New symbols follow the old ones in number; unused numbers are given up.
        symbol[chosen] = symbol.max() + 1 + made
        size[chosen] += size[chosen + 1]
        keep = np.ones(len(symbol), bool)
        keep[chosen + 1] = False
        symbol, place, size = np.unique(symbol[keep], return_inverse=True)[1], place[keep], size[keep]
    runs = np.concatenate(found)
    # A piece cut off by a symbol's edge lies within the whole run, which has the same period.
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    reach = np.maximum.accumulate(runs[:, 1] + runs[:, 2] * (len(codes) + 1)) if len(runs) else runs[:, 1]
    runs = runs[np.concatenate(([True], runs[1:, 1] + runs[1:, 2] * (len(codes) + 1) > reach[:-1]))] if len(runs) else runs
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _candidates(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words inside windows that their text repeats, and the number of the unbroken passage of each."""
    window, at = windows(hashes, text, WINDOW)
    _, kind, times = np.unique(window + mix(text[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    again = at[times[kind] > 1]
    inside = np.zeros(len(hashes) + WINDOW, np.int64)
    np.add.at(inside, again, 1)
    np.add.at(inside, again + WINDOW, -1)
    words = np.flatnonzero(np.cumsum(inside)[: len(hashes)])
    new = np.concatenate(([0], (np.diff(words) > 1) | (np.diff(text[words]) > 0))) if len(words) else words
    return words, np.cumsum(new)


def periodic_runs(text: Column | str) -> Column:
    """A struct ``(runs, collapsed)`` for each text.

    ``runs`` lists start (word number from 0), length and period of every run, by start, then period.
    ``collapsed`` is the text's words with single spaces between them, but of each run only the first
    period. Words end at ASCII white space. NULL and empty texts have no runs and collapse to ''.
    """

    def scan(texts: pa.Array) -> pa.Array:
        lists, short = [], []
        for part in slices(texts):
            start, end, owner = part.words()
            hashes = part.span_hash(part.running_hash(), start, end)
            words, passage = _candidates(hashes, owner)
            runs = find_runs(hashes[words], passage)
            length, period = runs[:, 1] - runs[:, 0], runs[:, 2]
            first = words[runs[:, 0]]
            # Words after the first period of a run go; runs are added up as steps up and down.
            step = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(step, first + period, 1)
            np.add.at(step, first + length, -1)
            kept = np.cumsum(step)[:-1] == 0
            before = np.searchsorted(owner, np.arange(part.size + 1))
            ends = np.searchsorted(first, before)
            rows = pa.StructArray.from_arrays([pa.array(x) for x in (first - before[owner[first]], length, period)], fields=list(_RUNS.value_type))
            lists.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows))
            data = part.data.tobytes()
            for k in range(part.size):
                own = data[part.offsets[k] : part.offsets[k + 1]].split()
                if ends[k] < ends[k + 1]:
                    own = [own[i] for i in np.flatnonzero(kept[before[k] : before[k + 1]])]
                short.append(b" ".join(own).decode())
        return pa.StructArray.from_arrays([pa.concat_arrays([pa.array([], _RUNS), *lists]), pa.array(short, pa.string())], ["runs", "collapsed"])

    return F.arrow_udf(scan, "runs array<struct<start:long,length:long,period:long>>, collapsed string")(text)
