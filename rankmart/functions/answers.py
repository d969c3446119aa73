"""Parsing free-text assistant answers into summary, numbered target lines and notes.

Everything happens inside the row with array functions (split, transform, filter), so answers
are parsed where they are read, with no shuffle, and line order is kept by construction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankmart.functions.scalar import strip_unicode

_WS = r"[\s\x1c-\x1f]"
#: A numbered target line: number, '.' or ')', whitespace, a word (the gene), an optional
#: Ensembl ID (optionally parenthesised) right after it, then the first decimal score.
#: Unicode-aware: \d is any decimal digit, and a word character is a letter, number or '_'.
TARGET_LINE = rf"(?sU)^\d+[.)]{_WS}+([\p{{L}}\p{{N}}_]+){_WS}*\(?(ENSG\d+)?\)?.*?(\d+\.\d+)"

#: Lines longer than this (before the first target) are summary candidates.
SUMMARY_MIN_LENGTH = 20

TARGET_TYPE = "struct<gene:string,ensembl_id:string,score:double>"


def answer_lines(answer: Column | str) -> Column:
    """Non-empty lines of the text, each stripped of surrounding (Unicode) whitespace; NULL as ''."""
    text = F.col(answer) if isinstance(answer, str) else answer
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), strip_unicode)
    return F.filter(lines, lambda x: x != F.lit(""))


def is_target_line(line: Column) -> Column:
    return line.rlike(TARGET_LINE)


def target_of(line: Column) -> Column:
    """(gene, ensembl_id or '', score) of a target line."""
    return F.struct(
        F.regexp_extract(line, TARGET_LINE, 1).alias("gene"),
        F.regexp_extract(line, TARGET_LINE, 2).alias("ensembl_id"),
        F.regexp_extract(line, TARGET_LINE, 3).try_cast("double").alias("score"),
    )


def targets(lines: Column) -> Column:
    """The target lines of ``answer_lines(...)``, parsed, in line order."""
    return F.transform(F.filter(lines, is_target_line), target_of)


def parse_answers(df: DataFrame, answer: str, out: str = "parsed") -> DataFrame:
    """Add ``out`` = struct<summary, targets, notes> parsed from the text column ``answer``.

    summary is the last non-target line longer than 20 characters before the first target line
    ('' if none); notes are the other non-target lines: short lines before the first target and
    every non-target line after it (earlier long lines are superseded and dropped).

    Each line is matched once, and the tagged lines and the first target position are columns of
    their own, so the per-line filters read them instead of recomputing them for every line.
    """
    tagged = df.withColumn(
        "_tagged", F.transform(answer_lines(answer), lambda x: F.struct(x.alias("line"), is_target_line(x).alias("hit")))
    )
    tagged = tagged.withColumn("_first", F.array_position(F.transform("_tagged", lambda e: e["hit"]), True))
    first = F.col("_first")

    def before_first(i: Column) -> Column:
        return (first == 0) | (i < first - 1)

    def other(keep):
        return F.transform(F.filter("_tagged", lambda e, i: ~e["hit"] & keep(e["line"], i)), lambda e: e["line"])

    candidates = other(lambda x, i: before_first(i) & (F.length(x) > SUMMARY_MIN_LENGTH))
    summary = F.coalesce(F.try_element_at(candidates, F.lit(-1)), F.lit(""))
    notes = other(lambda x, i: ~before_first(i) | (F.length(x) <= SUMMARY_MIN_LENGTH))
    found = F.transform(F.filter("_tagged", lambda e: e["hit"]), lambda e: target_of(e["line"]))
    parsed = F.struct(summary.alias("summary"), found.alias("targets"), notes.alias("notes"))
    return tagged.withColumn(out, parsed).drop("_tagged", "_first")
