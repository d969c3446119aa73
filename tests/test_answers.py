"""Answer parsing: each case states what an answer holds and what has to come out of it."""

import pytest

from rankmart.functions.answers import parse_answers

LONG = "These genes stand out for marsh fever:"

# The answers are made up for the test: text, then summary, targets and notes.
CASES = {
    "list": (f"{LONG}\n1. KEL3 (ENSG00000000031) scores 0.64\n2. OBO1 (ENSG8) 0.5", (LONG, [("KEL3", "ENSG00000000031", 0.64), ("OBO1", "ENSG8", 0.5)], [])),
    "no identifier": ("7) ZIM: 0.125", ("", [("ZIM", "", 0.125)], [])),
    "prose": ("Nothing is known about glass lung so far.", ("Nothing is known about glass lung so far.", [], [])),
    "whole number": ("1. ZIM scores 1", ("", [], ["1. ZIM scores 1"])),
    "markup": ("1. __ZIM__ 0.4\n2. *ZIM* 0.4", ("", [("__ZIM__", "", 0.4)], ["2. *ZIM* 0.4"])),
    "hyphen ends the word": ("3. ZIM-2 (ENSG12) 0.75", ("", [("ZIM", "", 0.75)], [])),
    "last long line wins": (f"An earlier heading, replaced later\nshort\n{LONG}\n1. ZIM 0.3\nA remark that follows the list", (LONG, [("ZIM", "", 0.3)], ["short", "A remark that follows the list"])),
    "odd spaces": ("\r\n\t 4.\u00a0Ωmega \t 0.25 \r\n\r\n\u3000", ("", [("Ωmega", "", 0.25)], [])),
    "empty": ("", ("", [], [])),
    "null": (None, ("", [], [])),
}


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(name, case[0]) for name, case in CASES.items()], "name string, answer string")
    rows = parse_answers(df, "answer", "p").select("name", "p").collect()
    return {r.name: (r.p.summary, [tuple(t) for t in r.p.targets], list(r.p.notes)) for r in rows}


@pytest.mark.parametrize("name", CASES)
def test_answer(parsed, name):
    assert parsed[name] == CASES[name][1]
