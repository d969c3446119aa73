"""Phrase matching against a search of every phrase in every text, and the questions that use it."""

import random
import re

from rankmart.operators import phrases
from rankmart.plans import answers


def _plain(texts, names):
    def split(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    found = {}
    for text in set(texts):
        have = split(text)
        hits = [(-len(w), k) for k, name in names for w in [split(name)] if w and any(have[i : i + len(w)] == w for i in range(len(have)))]
        if hits:
            found[text] = min(hits)[1]
    return found


def test_longest_phrase_equals_a_full_search(spark):
    rng = random.Random(6)
    vocabulary = ["type", "1", "12", "fever", "of", "the", "bone", "Ärger", "disease"]
    names = [(n, rng.choice(["-", " ", ", "]).join(rng.choices(vocabulary, k=rng.randint(1, 4)))) for n in range(60)] + [(99, "--"), (98, ""), (97, None)]
    texts = [" ".join(rng.choices([*vocabulary, "what", "is", "?"], k=rng.randint(0, 12))).upper() for _ in range(200)] + [None, ""]
    got = phrases.longest_phrase(
        spark.createDataFrame([(t,) for t in texts], "text string"), spark.createDataFrame(names, "id int, phrase string")
    ).collect()
    assert {r.text: r.id for r in got} == _plain(texts, names) and len(got) == len({r.text for r in got})


def test_questions_find_their_disease(spark):
    # Questions and names are made up for the test.
    mart = spark.createDataFrame(
        [("D1", "Bone fever", "T1", "AAA", 0.91239, 3, 1), ("D1", "Bone fever", "T2", "BBB", 0.5, 4, 2), ("D2", "bone fever, type 1", "T1", "AAA", 0.7, 9, 1), ("D0", "Fever", "T3", "CCC", 0.6, 5, 1)],
        "disease_id string, disease_name string, target_id string, gene_symbol string, association_score double, evidence_count long, rank_within_disease long",
    )
    asked = [
        (1, "What drives BONE-FEVER?", None), (2, "Bone fever type 1, please", None), (3, "bone fever type 12", None), (4, "bones and fevers", None),
        (5, "fever", "D1"), (6, "fever", "unknown"), (7, "", None), (8, "What drives BONE-FEVER?", None),
    ]
    got = {r.answer_id: (r.disease_id, [t.target_id for t in r.targets]) for r in answers.answer_questions(spark.createDataFrame(asked, "answer_id long, question string, disease_id string"), mart, top_n=1).collect()}
    assert got == {
        1: ("D1", ["T1"]), 2: ("D2", ["T1"]), 3: ("D1", ["T1"]), 4: (None, []), 5: ("D1", ["T1"]), 6: ("unknown", []), 7: (None, []), 8: ("D1", ["T1"]),
    }
