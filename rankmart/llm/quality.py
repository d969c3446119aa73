"""Quality rules: counting rules per document, and how far its characters and common words diverge
from its language.

The first pass sums character-class and word histograms of every language over all documents. A
word histogram has a fixed number of hashed cells, of which the fullest of a language are its common
words. The second pass takes the Jensen-Shannon distance (0 to 1) between each document's
histograms and those of its language, and rejects the document where a distance is above its bound.
A document without a language is held against the language it is nearest to.
Short documents have noisy histograms, so a rule only speaks above a minimum length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankmart.llm.textscan import WHITESPACE, Slice, byte_table, mix, slices, windows
from rankmart.sources.tables import read_table

#: Cells of the hashed word histogram of a language.
WORD_CELLS = 1 << 14
#: Character classes: letters a-z, letters A-Z, digits, white space, sentence marks, other ASCII, other scripts.
_CLASSES = 7
_CLASS = np.full(256, 5, dtype=np.int64)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:] = 0, 1, 2, 6
_CLASS[WHITESPACE] = 3
_CLASS[byte_table(b".,;:'\"()-!?")] = 4
_SYMBOL = byte_table(b"#*$%&|<>")
#: Stands for a missing language.
_NONE = ""

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_VERDICT = pa.schema(
    [(k, pa.int64()) for k in COUNTS]
    + [("base_failed", pa.bool_()), ("kept", pa.bool_()), ("character_distance", pa.float64()), ("word_distance", pa.float64())]
)


@dataclass(frozen=True)
class Rules:
    """Bounds of the rules. Distances run from 0 (same histogram) to 1 (nothing in common)."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.22
    min_characters: int = 500
    max_word_distance: float = 0.48
    min_common_words_length: int = 50
    common_words: int = 64


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flagged bytes each text has."""
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])


def _classes(part: Slice) -> np.ndarray:
    """Characters of each class by text; a character counts at its first byte."""
    lead = (part.data & 0xC0) != 0x80
    text = np.repeat(np.arange(part.size), np.diff(part.offsets))[lead]
    return np.bincount(text * _CLASSES + _CLASS[part.data[lead]], minlength=part.size * _CLASSES).reshape(-1, _CLASSES)


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(50)).astype(np.int64)


def _language_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array([x or _NONE for x in batch.column(0).to_pylist()], dtype=object)
        for part in slices(batch.column(1)):
            own = langs[part.first : part.first + part.size]
            start, end, text = part.words()
            cells, classes = _cells(part.span_hash(part.running_hash(), start, end)), _classes(part)
            for lang in set(own):
                mine = own == lang
                total = sums.setdefault(lang, np.zeros(_CLASSES + WORD_CELLS, dtype=np.int64))
                total[:_CLASSES] += classes[mine].sum(0)
                total[_CLASSES:] += np.bincount(cells[mine[text]], minlength=WORD_CELLS)
        if len(sums) > 64:
            yield _histogram_rows(sums)
            sums = {}
    yield _histogram_rows(sums)


def _histogram_rows(sums: dict[str, np.ndarray]) -> pa.RecordBatch:
    filled = {lang: np.flatnonzero(total) for lang, total in sums.items()}
    return pa.RecordBatch.from_arrays(
        [
            pa.array([lang for lang, at in filled.items() for _ in at], pa.string()),
            pa.array(np.concatenate([*filled.values(), np.zeros(0, np.int64)]).astype(np.int32)),
            pa.array(np.concatenate([*(sums[lang][at] for lang, at in filled.items()), np.zeros(0, np.int64)]).astype(np.int64)),
        ],
        names=["lang", "cell", "n"],
    )


@dataclass(frozen=True)
class References:
    """What is usual in each language: a row each of character-class shares, common word cells, and the
    shares of these and of all other words. Languages with fewer common words are filled up with an
    extra cell that no word has."""

    row: dict[str, int]
    classes: np.ndarray
    common: np.ndarray
    words: np.ndarray

    def nearest(self, classes: np.ndarray, cells: np.ndarray) -> tuple[float, float]:
        """Character and word distance of one document to the language where their sum is least."""
        counts = np.bincount(cells, minlength=WORD_CELLS + 1)[self.common]
        counts = np.column_stack([counts, len(cells) - counts.sum(1)])
        character, word = jensen_shannon(_shares(classes[None, :]), self.classes), jensen_shannon(_shares(counts), self.words)
        best = np.argmin(character + word)
        return character[best], word[best]


def language_references(docs: DataFrame, rules: Rules = Rules()) -> References:
    """The references of all languages of the documents; of all documents together if none has a language.

    The driver receives one row for each language, with ``common_words`` cells at most.
    """
    sums = (
        docs.select("lang", "text")
        .mapInArrow(_language_histograms, "lang string, cell int, n long")
        .groupBy("lang", "cell")
        .agg(F.sum("n").alias("n"))
    )
    word = F.col("cell") >= _CLASSES
    fullest = Window.partitionBy("lang", word).orderBy(F.desc("n"), "cell")
    rows = (
        sums.withColumn("words", F.sum(F.when(word, F.col("n"))).over(Window.partitionBy("lang")))
        .withColumn("place", F.row_number().over(fullest))
        .where(~word | (F.col("place") <= rules.common_words))
        .groupBy("lang").agg(F.max("words").alias("words"), F.sort_array(F.collect_list(F.struct("cell", "n"))).alias("top"))
        .select("lang", "words", "top.cell", "top.n").orderBy("lang").collect()
    )
    rows = [r for r in rows if r["lang"] != _NONE] or rows
    classes, common = np.zeros((len(rows), _CLASSES)), np.full((len(rows), rules.common_words), WORD_CELLS)
    words = np.zeros((len(rows), rules.common_words + 1))
    for k, r in enumerate(rows):
        cell, n = np.array(r["cell"]), np.array(r["n"])
        own = cell >= _CLASSES
        classes[k, cell[~own]] = n[~own]
        common[k, : own.sum()] = cell[own] - _CLASSES
        words[k, : own.sum()] = n[own] / max(1, r["words"] or 0)
    words[:, -1] = np.maximum(0, 1 - words.sum(1))
    return References({r["lang"]: k for k, r in enumerate(rows)}, _shares(classes), common, words)


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance with base-2 logarithms between each row of p and the histogram q, or its row of q."""
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / m), 0).sum(1)
        right = np.where(q > 0, q * np.log2(q / m), 0).sum(1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(1, counts.sum(1, keepdims=True))


def measure(part: Slice) -> dict[str, np.ndarray]:
    """The counts of each text that the base rules and reports use."""
    start, end, text = part.words()
    sums = part.running_hash()
    hashes = part.span_hash(sums, start, end)
    characters = np.zeros(len(part.data) + 1, dtype=np.int64)
    np.cumsum((part.data & 0xC0) != 0x80, out=characters[1:])
    out = {
        "n_words": np.bincount(text, minlength=part.size),
        "word_chars": np.bincount(text, weights=characters[end] - characters[start], minlength=part.size).astype(np.int64),
        "n_symbols": _per_text(_SYMBOL[part.data], part.offsets),
    }
    # A line ends at a newline or at its text's end; only lines with a word count.
    feeds = np.flatnonzero(part.data == 10)
    begin = np.union1d(part.offsets[:-1], feeds + 1)
    begin = begin[begin < len(part.data)]
    stop = np.minimum(np.append(feeds, len(part.data))[np.searchsorted(feeds, begin)], part.offsets[np.searchsorted(part.offsets, begin, side="right")])
    full = np.searchsorted(start, stop) > np.searchsorted(start, begin)
    begin, stop = begin[full], stop[full]
    owner = np.searchsorted(part.offsets, begin, side="right") - 1
    keys = part.span_hash(sums, begin, stop) + mix(owner.astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    out["n_dup_lines"] = np.bincount(owner, minlength=part.size) - np.bincount(owner[first], minlength=part.size)
    # Words covered by a three-word window that its text repeats.
    triples, at = windows(hashes, text, 3)
    _, inverse, times = np.unique(triples + mix(text[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    repeated = at[times[inverse] > 1]
    covered = np.zeros(len(text), dtype=bool)
    for shift in range(3):
        covered[repeated + shift] = True
    out["n_repeat_words"] = np.bincount(text[covered], minlength=part.size)
    return out | {"hashes": hashes, "text": text}


def quality(docs: DataFrame, rules: Rules = Rules()) -> Column:
    """A struct column over ``docs`` (``lang``, ``text``): each document's counts, distances and verdict.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` percent of
    them in repeated three-word windows. ``kept``: neither that nor a distance above its bound. A
    NULL text counts as empty and fails; repeated rows are judged each on its own; without a ``lang``,
    the nearest language counts.
    """
    references = language_references(docs, rules)

    def judge(langs: pa.Array, texts: pa.Array) -> pa.Array:
        langs, out = langs.to_pylist(), [_VERDICT.empty_table()]
        for part in slices(texts):
            m = measure(part)
            own = np.array([references.row.get(x or _NONE, -1) for x in langs[part.first : part.first + part.size]])
            classes, words, cells, text = _classes(part), m["n_words"], _cells(m["hashes"]), m["text"]
            character, word = np.zeros(part.size), np.zeros(part.size)
            for lang in set(own[own >= 0]):
                mine, common = np.flatnonzero(own == lang), references.common[lang]
                character[mine] = jensen_shannon(_shares(classes[mine]), references.classes[lang])
                place = np.full(WORD_CELLS + 1, len(common))
                place[common] = np.arange(len(common))
                row = np.full(part.size, -1)
                row[mine] = np.arange(len(mine))
                inside, width = row[text] >= 0, len(common) + 1
                counts = np.bincount(row[text[inside]] * width + place[cells[inside]], minlength=len(mine) * width)
                word[mine] = jensen_shannon(_shares(counts.reshape(-1, width)), references.words[lang])
            for k in np.flatnonzero(own < 0) if references.row else ():
                begin, end = np.searchsorted(text, [k, k + 1])
                character[k], word[k] = references.nearest(classes[k], cells[begin:end])
            failed = (words < rules.min_words) | (100 * m["n_repeat_words"] > rules.max_repeat_percent * words)
            far = (character > rules.max_character_distance) & (classes.sum(1) >= rules.min_characters)
            far |= (word > rules.max_word_distance) & (words >= rules.min_common_words_length)
            columns = [*(m[k] for k in COUNTS), failed, ~failed & ~far, character, word]
            out.append(pa.Table.from_arrays([pa.array(c) for c in columns], schema=_VERDICT))
        return pa.concat_tables(out).to_struct_array().combine_chunks()

    return F.arrow_udf(judge, ", ".join([*(f"{k} long" for k in COUNTS), "base_failed boolean", "kept boolean", "character_distance double", "word_distance double"]))(
        docs["lang"], docs["text"]
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the quality of every document."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", quality(docs).alias("q")).select("doc_id", "q.*")


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that pass the quality rules, with their columns."""
    return docs.where(quality(docs)["kept"])
