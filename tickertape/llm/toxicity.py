"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon holds words and word stems that labelled toxic documents use far more than clean ones.
Exact terms are looked up. Misspelled ones are found by a Levenshtein automaton that is intersected with a
trie of the strongest words. Terms in a short quotation count less than terms in the author's own voice. A
logistic regression turns a document's strongest findings into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.llm.language_id import held_out
from tickertape.llm.storage import stored
from tickertape.sources.tables import read_table

_LETTERS = re.compile(r"[^\W\d_]+")
_WORD = re.compile(r"[^\W_]+")
_STEMS = range(4, 9)
# Quotation marks by what closes them.
_QUOTES = {'"': '"', "“": "”", "„": "“", "«": "»", "‘": "’"}
_MARKS = re.compile(f"[{''.join({*_QUOTES, *_QUOTES.values()})}]")


def quoted_words(text: str, words: set[str], reach: int) -> set[str]:
    """Those of `words` that the text only uses in quotations.

    The mark last before a use must open a quotation, at most `reach` characters away, and its closing mark must
    follow within as many. The text is read twice, whatever the number of words and of their uses.
    """
    if not words:
        return words
    marks = [(mark.start(), mark.group()) for mark in _MARKS.finditer(text)]
    if not marks:
        return set()
    openings: list[tuple[int, int]] = []  # places of opening marks and of what closes them, in reverse
    next_at = dict.fromkeys(_QUOTES.values(), len(text) + reach)
    straight = sum(mark == '"' for _, mark in marks)
    for at, mark in reversed(marks):
        if mark in _QUOTES:
            straight -= mark == '"'
            closes = mark == '"' and straight % 2 == 1
            openings.append((at, -1 if closes else next_at[_QUOTES[mark]]))
        if mark in next_at:
            next_at[mark] = at
    free: set[str] = set()
    opened, closed = -reach - 1, -1
    for token in _WORD.finditer(text):
        while openings and openings[-1][0] < token.start():
            opened, closed = openings.pop()
        parts = [token] if token.group().isalpha() else [token, *_LETTERS.finditer(text, *token.span())]
        for use in parts:
            if use.group() in words and not (
                    use.start() - opened <= reach and use.end() <= closed < use.end() + reach):
                free.add(use.group())
    return words - free


class FuzzyTrie:
    """A trie of words walked with a Levenshtein automaton that allows one edit.

    An edit is a letter more, less or changed, or two neighbours swapped. The states of both together are worked out once, when a text first reaches them.
    """

    def __init__(self, words: list[str]):
        self._children: list[dict[str, int]] = [{}]
        self._word: dict[int, str] = {}
        for word in words:
            node = 0
            for letter in word:
                if letter not in self._children[node]:
                    self._children[node][letter] = len(self._children)
                    self._children.append({})
                node = self._children[node][letter]
            self._word[node] = word
        self._states: dict[frozenset, dict] = {}
        self._start = self._state({(0, 0)})

    def _state(self, places: set[tuple[int, int | str]]) -> dict:
        """The transitions of a set of (trie node, edits); `None` leads to the word that it accepts.

        Amid a swap, a letter stands for the edits: the one that must follow to reach the node.
        """
        places |= {(child, 1) for node, edits in places if edits == 0
                   for child in self._children[node].values()}
        key = frozenset(places)
        if key not in self._states:
            ends = sorted((edits, self._word[node]) for node, edits in key if node in self._word and edits in (0, 1))
            self._states[key] = {None: ends[0][1] if ends else None, "places": key}
        return self._states[key]

    def _step(self, state: dict, letter: str) -> dict | None:
        after = set()
        for node, edits in state["places"]:
            if isinstance(edits, str):
                if edits == letter:
                    after.add((node, 1))
                continue
            child = self._children[node].get(letter)
            if child is not None:
                after.add((child, edits))
            if not edits:
                after.add((node, 1))
                for first, other in self._children[node].items():
                    after.add((other, 1))
                    if letter in self._children[other]:
                        after.add((self._children[other][letter], first))
        state[letter] = self._state(after) if after else None
        return state[letter]

    def find(self, word: str) -> str | None:
        """A word of the trie within one edit, the closest first."""
        state = self._start
        for letter in word:
            state = state[letter] if letter in state else self._step(state, letter)
            if state is None:
                return None
        return state[None]


@dataclass
class ToxicityModel:
    """Terms with their toxic and clean document counts, and the regression on what they find."""

    counts: dict[str, tuple[int, int]]  # stems end with an asterisk
    toxic: int
    clean: int
    coefficients: np.ndarray = field(default_factory=lambda: np.zeros(5))
    quoted_share: float = 0.5
    quote_chars: int = 80
    fuzzy_from: float = 4.5

    def __post_init__(self) -> None:
        self._known: dict[str, tuple] = {}
        self._strong = [term for term in self.counts if len(term) >= 5 and term[-1] != "*"
                        and self.weight(term) >= self.fuzzy_from
                        and not any(self.counts.get(term[:k] + "*", (0, 0))[0] > 2 * self.counts[term][0]
                                    for k in _STEMS)]  # one of many forms: the stem speaks for it
        self._trie = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": {}, "_trie": None}

    def weight(self, term: str, toxic: int = 0, clean: int = 0) -> float:
        """A cautious log-odds ratio of the term, without so many toxic and clean documents."""
        t, c = self.counts[term][0] - toxic + 0.5, self.counts[term][1] - clean + 0.5
        t, c = max(t, 0.5), max(c, 0.5)
        ratio = math.log(t / (self.toxic + 1)) - math.log(c / (self.clean + 1))
        return max(0.0, ratio - math.sqrt(1 / t + 1 / c))

    def _terms(self, word: str) -> tuple[tuple[str, ...], str | None]:
        """The word's exact terms, and the term that it misspells if there are none."""
        if word not in self._known:
            if len(self._known) >= 300_000:
                self._known.clear()
            exact = [term for term in (word, *(word[:k] + "*" for k in _STEMS if k <= len(word)))
                     if term in self.counts]
            if self._trie is None:
                self._trie = FuzzyTrie(self._strong)
            fuzzy = self._trie.find(word) if not exact and len(word) >= 4 else None
            self._known[word] = (tuple(exact), fuzzy) if exact or fuzzy else ()
        return self._known[word]

    def findings(self, text: str | None, label: int | None = None) -> np.ndarray:
        """A constant, the weights of the three strongest words, and that of the strongest misspelling.

        With the document's own label, its share in the counts is left out, as if it were unseen.
        """
        text = (text or "").lower()
        own = {} if label is None else {"toxic": int(label), "clean": 1 - int(label)}
        weights: dict[str, tuple[float, float]] = {}
        words = set(_WORD.findall(text))
        for word in [word for word in words if not word.isalpha()]:  # digits may stand for letters or beside a word
            words.update(_LETTERS.findall(word))
        for word in words:
            found = self._terms(word)
            if not found:
                continue
            terms, near = found
            weights[word] = (max((self.weight(term, **own) for term in terms), default=0.0),
                             self.weight(near, **own) if near else 0.0)
        telling = {word for word, found in weights.items() if max(found) >= 2}
        exact, fuzzy = [0.0, 0.0, 0.0], 0.0
        for word in quoted_words(text, telling, self.quote_chars):
            weights[word] = tuple(weight * self.quoted_share for weight in weights[word])
        for weight, guess in weights.values():
            exact.append(weight)
            fuzzy = max(fuzzy, guess)
        return np.array([1.0, *sorted(exact, reverse=True)[:3], fuzzy])

    def score(self, text: str | None) -> float:
        """The probability that the document is toxic."""
        return float(1 / (1 + np.exp(-np.clip(self.findings(text) @ self.coefficients, -30, 30))))


def fit_logistic(inputs: np.ndarray, labels: np.ndarray, penalty: float = 0.05, steps: int = 50) -> np.ndarray:
    """Coefficients of an L2-penalised logistic regression by Newton's method; column 0 is the constant."""
    weights = np.zeros(inputs.shape[1])
    ridge = np.diag([1e-3] + [penalty] * (inputs.shape[1] - 1))
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (chance - labels) + ridge @ weights
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + ridge
        change = np.linalg.solve(bend, slope)
        weights -= change
        if np.abs(change).max() < 1e-6:
            break
    return weights


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, toxic_texts: int = 6_000,
                       clean_texts: int = 12_000) -> ToxicityModel:
    """Learn from about so many `docs` (doc_id, text) that `labels` (doc_id, toxic) marks 1 and 0.

    The documents are drawn by a hash of doc_id. Rows without a label take no part.
    """
    labels = labels.select("doc_id", "toxic").where("toxic in (0, 1)").dropDuplicates(["doc_id"])
    sizes = dict(labels.groupBy("toxic").count().collect())
    share = F.when(F.col("toxic") == 1, toxic_texts / sizes.get(1, 1)).otherwise(clean_texts / sizes.get(0, 1))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003 < share)
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), "toxicity-sample")

    size = sample.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).first()
    words = (sample.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("term"))
             .where("length(term) >= 4").groupBy("term")
             .agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")))
    words = stored(words, "toxicity-words")
    stems = words.select(F.explode(F.array(*[F.when(F.length("term") >= k, F.concat(F.substring("term", 1, k), F.lit("*")))
                                             for k in _STEMS])).alias("term"), "t", "c")
    stems = stems.where("term is not null").groupBy("term").agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
    toxic, clean = size["toxic"] or 0, size["clean"] or 0
    telling = F.expr(f"t >= 3 and t * {clean + 1} > 8 * c * {toxic + 1}")
    counts = {r["term"]: (r["t"], r["c"]) for r in words.union(stems).where(telling).toLocalIterator()}
    model = ToxicityModel(counts, toxic, clean)
    if not toxic or not clean:
        model.coefficients = np.array([-5.0 if not toxic else 5.0, 0, 0, 0, 0])
        return model

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model.findings(text, label) for text, label in zip(batch["text"], batch["toxic"], strict=True)]
            yield pd.DataFrame({"label": batch["toxic"], "findings": found})

    found = sample.select("text", "toxic").mapInPandas(find, "label int, findings array<double>").toPandas()
    model.coefficients = fit_logistic(np.stack(found["findings"]), found["label"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """`docs` with score (0 to 1) and predicted (1 from `threshold` on) for each whole text.

    Null and empty texts get the score of a text without findings. Every row and column stays; columns
    of `docs` that are named score or predicted are replaced.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(text) for text in texts], dtype="float64")

    return (docs.withColumn("score", score("text"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document with a model of the labelled ones that are not held out."""
    docs = read_table(spark, base_dir, "documents")
    model = fit_toxicity_model(docs, read_table(spark, base_dir, "labels").where(~held_out()))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted")
