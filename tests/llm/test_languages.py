"""Cross-parsing against plain string search, and the size of its automata.  All texts are made up."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from starlog.llm import languages
from starlog.llm.languages import Detector, language_of, sample_languages


def plain_phrases(text: str, sample: str) -> int:
    count, phrase = 0, ""
    for letter in text:
        if not phrase or phrase + letter not in sample:
            count, phrase = count + 1, ""
            if letter not in sample:
                continue
        phrase += letter
    return count


def test_phrases_equal_a_plain_search():
    draw = np.random.default_rng(1)
    make = lambda letters, size: "".join(draw.choice(list(letters), size))
    samples = (("x", make("abc", 300)), ("y", make("bcd", 400)), ("z", "a"))
    texts = ["", "a", "q", *(make("abcdq", n) for n in (5, 50, 500)), make("ab", 80)]
    found = Detector(samples).phrases(texts)
    assert found.tolist() == [[plain_phrases(t, sample) for _, sample in samples] for t in texts]


def test_a_script_with_thousands_of_letters_stays_small():
    draw = np.random.default_rng(2)
    text = "".join(chr(0x4E00 + i) for i in draw.integers(0, 3000, languages.SAMPLE_CHARS))
    detector = Detector((("en", "the cat sat on the mat " * 100), ("zh", text)))
    assert all(a.cells.nbytes + a.base.nbytes < 20_000_000 for a in detector.automata)
    assert detector.detect([text[700:760], "the mat"])[0].tolist() == ["zh", "en"]


def test_samples_are_whole_texts_within_their_bound(spark):
    rows = [(None, "en", f"text number {i} " * 50) for i in range(2000)] + [(1, "fr", "un deux"), (1, "fr", "un deux"), (2, None, "x"), (3, "fr", "x" * 70_000)]
    docs = spark.createDataFrame(rows, "doc_id int, lang string, text string")
    samples = dict(sample_languages(docs, F.col("lang"), F.col("text"), F.col("doc_id")))
    assert samples["fr"] == "un deux"
    texts = samples["en"].split("\n")
    assert 10 < len(texts) and set(texts) <= {text for _, _, text in rows} and len(samples["en"]) < languages.SAMPLE_CHARS + 300


def test_a_filter_on_the_language_parses_each_text_once(spark):
    docs = spark.createDataFrame([("the cat",)], "text string")
    found = docs.select("text", language_of((("en", "the cat sat"),))(F.col("text")).alias("found")).where("found.lang != 'und'")
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
