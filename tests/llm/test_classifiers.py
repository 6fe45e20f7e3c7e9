"""Language and toxicity models: held-out accuracy, and defined results for odd rows."""

from __future__ import annotations

import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from tickertape.llm import language_id, toxicity


@pytest.fixture(scope="module")
def tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_held_out_languages(spark, tables):
    found = language_id.document_languages(spark, tables).where("held_out").join(
        spark.read.parquet(f"{tables}/documents.parquet"), "doc_id")
    right, rows = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("lang")).first()
    assert rows > 100 and right >= 0.98 * rows


def test_languages_of_odd_rows(spark):
    # Made-up texts of two invented languages.
    rows = [("kala mika tola " * n, "xx") for n in range(1, 9)] + [("brost grunf stirk " * n, "yy") for n in range(1, 9)]
    model = language_id.fit_language_model(spark.createDataFrame([*rows, (None, "xx"), ("abc", None)], "text string, lang string"))
    odd = spark.createDataFrame([("MIKA, kala!", "a"), ("12 %% ", "b"), (None, "c"), ("", "d"), ("grunf " * 50_000, "e"),
                                 ("MIKA, kala!", "a")], "text string, score string").withColumn("_language", F.lit(1)).withColumn("row", F.lit(2))
    found = language_id.identify_languages(odd, model).collect()
    assert [r.lang_pred for r in found] == ["xx", "und", "und", "und", "yy", "xx"]
    assert all(0 <= r.score <= 1 and (r["_language"], r["row"]) == (1, 2) for r in found)
    none = spark.createDataFrame([], "text string, lang string")
    assert language_id.identify_languages(odd, language_id.fit_language_model(none)).first().lang_pred == "und"
    assert language_id.identify_languages(none, model).count() == 0


def test_held_out_toxicity(spark, tables):
    found = toxicity.document_toxicity(spark, tables).where("held_out").join(
        spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in found.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] >= 0.75 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts.get((0, 1), 0) <= 0.02 * counts[0, 0]


def test_one_edit_is_found_anywhere():
    trie = toxicity.FuzzyTrie(["idiot", "stupid", "trash"])
    words = ["idiot", "idiott", "idot", "idiat", "xdiot", "sttupid", "trahs", "tras", "id", "", "idoit", "id1ot", "diiot", "diot", "xidiot", "diito"]
    assert [trie.find(w) for w in words] == ["idiot"] * 5 + ["stupid", "trash", "trash", None, None] + ["idiot"] * 5 + [None]


def test_quotations_equal_a_search_around_every_use():
    closing = {'"': '"', "“": "”", "„": "“", "«": "»", "‘": "’"}

    def quoted(text: str, word: str, reach: int) -> bool:
        for use in re.finditer(rf"(?<![a-z]){word}(?![a-z])", text):
            before, after = text[max(0, use.start() - reach) : use.start()], text[use.end() :][:reach]
            at, mark = max((before.rfind(mark), mark) for mark in closing)
            if at < 0 or closing[mark] in before[at + 1 :] or closing[mark] not in after:
                return False
            if mark == '"' and text.count('"', 0, use.start()) % 2 == 0:
                return False
        return True

    draw = random.Random(2)
    found = 0
    for _ in range(5_000):
        text = "".join(draw.choices(["aa", "bb", "cc", " ", " ", ", ", "7", *'""“”„«»‘’'], k=draw.randint(1, 25)))
        words = {word for word in ("aa", "bb", "cc") if re.search(rf"(?<![a-z]){word}(?![a-z])", text)}
        expected = {word for word in words if quoted(text, word, 8)}
        assert toxicity.quoted_words(text, words, 8) == expected, text
        found += len(expected)
    assert found > 500


def test_time_grows_with_the_text_alone():
    model = toxicity.ToxicityModel({"blorgen": (500, 0)}, 1_000, 1_000)
    started = time.process_time()
    assert model.findings('"blorgen" ' * 1_000_000)[1] == model.findings('"blorgen"')[1] < model.findings("blorgen")[1]
    assert time.process_time() - started < 30


def test_misspelled_and_quoted_terms(spark):
    # Made-up texts that differ in one made-up insult.
    rows = [(i, f"some {'blorgen' * (i % 4 == 0)} text about item{i} and more") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity_model(docs, labels)
    plain, quoted = model.score("what a blorgen he is"), model.score('they wrote "what a blorgen" in a letter')
    assert plain >= 0.7 > quoted and model.findings("a bloxgen")[-1] > 0
    assert all(model.findings(f"a {word}")[-1] > 0 for word in ("bl0rgen", "vlorgen", "lborgen"))
    odd = spark.createDataFrame([(None, 1), ("", 2), ("calm " * 100_000, 3), ("BLORGEN!", 4)], "text string, score int")
    found = toxicity.score_toxicity(odd, model).collect()
    assert [r.predicted for r in found] == [0, 0, 0, 1] and all(0 <= r.score <= 1 for r in found)
    nothing = toxicity.fit_toxicity_model(docs, labels.limit(0))
    assert toxicity.score_toxicity(odd, nothing).where("predicted = 1").count() == 0
