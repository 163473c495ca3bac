"""Language identification: marks against a plain count, held-out accuracy, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from creditpanel.llm import language_kernel as lk

#: Made-up languages: syllables that words are built from.
SYLLABLES = {"aa": ["ka", "to", "mi", "ra"], "bb": ["schen", "ver", "ung", "ß"], "cc": ["eau", "oi", "ç", "ment"]}


def text(language: str, words: int, seed: int) -> str:
    draw = random.Random(f"{language}{seed}")
    return " ".join("".join(draw.choices(SYLLABLES[language], k=3)) for _ in range(words))


def test_marks_equal_a_plain_reading():
    texts = ["Abc abc", "", None, "é", "x", "ab" * 500_000, "Z"]
    marks = np.concatenate(list(lk.presence(pa.array(texts))))
    for row, content in zip(marks, texts):
        data = (content or "").encode()
        cells = set()
        for size in range(1, lk.LONGEST + 1):
            for at in range(min(len(data), 3000) - size + 1):
                cell = 0
                for k in range(size):
                    cell ^= int(lk._VALUES[size - 1, k, data[at + k]])
                cells.add(cell)
        assert set(np.flatnonzero(row)) == cells


def test_held_out_texts_and_odd_rows(spark):
    known = [(text(name, 1 + seed % 40, seed), name) for name in SYLLABLES for seed in range(80)]
    known += [(known[0][0], "aa")] * 300 + [(None, "aa"), ("kato", None), ("123", "bb")]
    model = lk.fit_languages(spark.createDataFrame(known, "text string, lang string"))
    assert model.languages == ("aa", "bb", "cc")
    asked = [(i, text(name, 1 + i % 60, 1000 + i), name) for i, name in enumerate(list(SYLLABLES) * 60)]
    odd = [(900, None, "und"), (901, "", "und"), (902, "12 -- 7!", "und"), (None, text("bb", 9, 5), "bb"),
           (903, text("cc", 100_000, 1), "cc")]
    documents = spark.createDataFrame(asked + odd + odd[:1], "doc_id long, text string, score string")
    found = lk.predicted_languages(documents, model).collect()
    wanted = {i: name for i, _, name in asked + odd}
    assert len(found) == len(asked) + 6
    assert all(r.lang_pred == wanted[r.doc_id] and 0 <= r.score <= 1 for r in found)


def test_one_language_and_none(spark):
    documents = spark.createDataFrame([(1, "kato")], "doc_id long, text string")
    one = lk.fit_languages(spark.createDataFrame([("mira", "aa")], "text string, lang string"))
    assert lk.predicted_languages(documents, one).first()[1] == "aa"
    assert lk.fit_languages(spark.createDataFrame([], "text string, lang string")) is None
    assert lk.predicted_languages(documents, None).first()[1] == "und"
    assert lk.predicted_languages(documents.limit(0), one).count() == 0
