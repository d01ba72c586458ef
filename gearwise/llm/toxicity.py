"""Toxicity by misspelling-tolerant lexicon matching and the context of each match.

The lexicon is learned from labelled texts and kept as a trie.  Words are read by a
Levenshtein automaton that walks the trie, so one pass over a word finds the terms
within a few edits of it.  A match counts for less where its context quotes it or
speaks about it.  A logistic regression turns the matches of a text into a score.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearwise.llm.samples import labelled_sample
from gearwise.llm.words import filter_of, may_hold

#: Words around a match that decide how it is meant, and what a match that is only quoted counts.
CONTEXT, QUOTED = 6, 0.25
#: How many times as often toxic texts have to use a word as others do.
RATIO = 25.0
QUOTES = "\"“”„«»‹›"
#: Words that announce a quotation or speak about a word, in English, German, French and Spanish.
REPORTING = frozenset(
    "said says quote quoted quotes wrote word term called slur insult "
    "sagte schrieb zitat wort begriff beleidigung "
    "dit écrit citation mot terme insulte "
    "dijo escribió cita palabra término insulto".split())
_QUOTE = re.compile(f"[{QUOTES}]")
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def edits_allowed(term: str) -> int:
    return 0 if len(term) < 5 else 1 if len(term) < 12 else 2


class FuzzyTrie:
    """Terms within their allowed number of edits of a word.

    A state is the set of trie nodes that the letters read so far can have reached,
    each with its fewest edits.  States and steps are made when they first occur.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.allowed = [0]
        self.ends: dict[int, str] = {}
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.allowed.append(0)
                node = self.children[node][letter]
                self.allowed[node] = max(self.allowed[node], edits_allowed(term))
            self.ends[node] = term
            self.allowed[0] = max(self.allowed[0], edits_allowed(term))
        self.states: dict[tuple, int] = {}
        self.members: list[tuple] = []
        self.steps: list[dict[str, int]] = []
        self.first = self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> int:
        waiting = list(nodes)
        while waiting:  # letters of a term that the word leaves out
            node = waiting.pop()
            for child in self.children[node].values():
                edits = nodes[node] + 1
                if edits <= self.allowed[child] and edits < nodes.get(child, 99):
                    nodes[child] = edits
                    waiting.append(child)
        key = tuple(sorted(nodes.items()))
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.steps.append({})
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}
        for node, edits in self.members[state]:
            moves = [(child, edits + (letter != own)) for own, child in self.children[node].items()]
            for to, cost in [*moves, (node, edits + 1)]:
                if cost <= self.allowed[to] and cost < reached.get(to, 99):
                    reached[to] = cost
        return self._state(reached)

    def match(self, word: str) -> tuple[str, int] | None:
        """The closest term and its edits, ties to the smaller term; None if no term is close enough."""
        state = self.first
        for letter in word:
            steps = self.steps[state]
            if letter not in steps:
                steps[letter] = self._step(state, letter)
            state = steps[letter]
            if not self.members[state]:
                return None
        found = [(edits, self.ends[node]) for node, edits in self.members[state]
                 if node in self.ends and edits <= edits_allowed(self.ends[node])]
        return min(found)[::-1] if found else None


@dataclass
class ToxicityModel:
    """Terms, the ordinary words that look like one of them, and the weights of a text's matches."""

    terms: list[str]
    ordinary: frozenset[str]
    weights: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features * self.weights[1] + self.weights[0], -40, 40)))


class Matcher:
    """Finds terms in texts; remembers which of the words that it has seen are matches.

    Words in ``ordinary`` never match; every other near spelling of a term does.
    """

    def __init__(self, terms: list[str], ordinary: frozenset[str] = frozenset()):
        self.trie = FuzzyTrie(terms)
        self.ordinary = ordinary
        self.seen: set[str] = set()
        self.matches: dict[str, tuple[str, int]] = {}

    def read(self, text: str | None) -> list[str]:
        """The words of a text, each of them looked up."""
        words = (text or "").casefold().split()
        if len(self.seen) > 200_000:
            self.seen.clear()
        for word in set(words) - self.seen:
            bare = word if word.isalpha() else _EDGES.sub("", word)
            found = self.trie.match(bare)
            if found and bare not in self.ordinary:
                self.matches[word] = found
            self.seen.add(word)
        return words

    def look_alikes(self, text: str | None) -> set[str]:
        """The words of letters alone in a text that are a few edits from a term."""
        words = self.matches.keys() & set(self.read(text))
        return {bare for word in words if self.matches[word][1] and (bare := _EDGES.sub("", word)).isalpha()}

    def feature(self, text: str | None) -> float:
        """Logarithm of how much the matches in a text count, each by its context."""
        words = self.read(text)
        if self.matches.keys().isdisjoint(words):
            return 0.0
        marks = [sum(map(word.count, QUOTES)) for word in words] if _QUOTE.search(text) else [0] * len(words)
        before = np.cumsum([0, *marks])
        total = 0.0
        for i, word in enumerate(words):
            if word in self.matches:
                around = words[max(0, i - CONTEXT):i + CONTEXT + 1]
                opened = before[i] % 2 == 1 or word[0] in QUOTES
                quoted = (opened and any(marks[i:i + CONTEXT + 1])) or not REPORTING.isdisjoint(_EDGES.sub("", w) for w in around)
                total += QUOTED if quoted else 1.0
        return math.log1p(total)


def learn_terms(texts: list[tuple[str, int]], least: int = 5, ratio: float = RATIO) -> list[str]:
    """Words that toxic texts use at least ``ratio`` times as often as others.

    A word counts once for each pair of neighbours that it has, so that copies of one
    text lend their words no support.  It takes ``least`` texts and pairs to be a term,
    so that one long text makes no term of its own odd words.
    """
    sides: tuple = (defaultdict(set), defaultdict(set))
    users: dict[str, set[int]] = defaultdict(set)
    sizes = [1, 1]
    for number, (text, toxic) in enumerate(texts):
        words = [_EDGES.sub("", word) for word in text.casefold().split()]
        sizes[toxic] += len(words)
        for before, word, after in zip(["", *words], words, [*words[1:], ""]):
            if len(word) > 2 and word.isalpha():
                sides[toxic][word].add(hash((before, after)))
                if toxic:
                    users[word].add(number)
    least = max(least, 0.01 * sum(toxic for _, toxic in texts))
    terms = []
    for word, places in sides[1].items():
        elsewhere = (len(sides[0].get(word, ())) + 0.5) / sizes[0]
        if min(len(places), len(users[word])) >= least and len(places) / sizes[1] >= ratio * elsewhere:
            terms.append(word)
    return sorted(terms)


def ordinary_look_alikes(texts: DataFrame, labels: DataFrame | None, sizes: dict[int, int], terms: list[str]) -> frozenset[str]:
    """Near spellings of the terms that toxic texts have less than ``RATIO`` times as often as clean ones.

    ``texts`` has the columns id and text, and label unless ``labels`` has it by id;
    ``sizes`` are the numbers of labelled texts.  Texts are read where they lie, and
    only their near spellings are joined with labels.  There are only so many words
    within two edits of a term, so the result is small however many texts there are.
    """
    key = F.xxhash64(F.col("id").cast("string"))
    labelled = None if labels is None else filter_of(labels.select(key.alias("key")), "key")

    @F.pandas_udf("array<string>")
    def found(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        matcher = Matcher(terms)
        for keys, texts in batches:
            use = np.ones(len(keys), bool) if labelled is None else may_hold(labelled, keys.to_numpy())
            yield pd.Series([sorted(matcher.look_alikes(text)) if read else [] for text, read in zip(texts, use)])

    words = texts.select("id" if labels is not None else "label", F.explode(found(key, "text")).alias("word"))
    uses = (words if labels is None else words.join(labels, "id")).groupBy("word").agg(
        *(F.count_if(F.col("label") == label).alias(name) for label, name in enumerate(("clean", "toxic"))))
    ordinary = uses.where(F.col("clean") * sizes.get(1, 0) * RATIO > F.col("toxic") * sizes.get(0, 0))
    return frozenset(row.word for row in ordinary.select("word").collect())


def train_toxicity(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", rows: int = 1500,
                   longest: int = 20_000, labels: DataFrame | None = None) -> ToxicityModel:
    """Learn terms and weights from at most ``rows`` texts of each label (0 or 1), ``longest`` characters of each.

    Labels are a column of the texts, or of a table of their own with the same ids.
    Ordinary words that look like a term are learned from all labelled texts.

    Without labelled texts there are no terms, and every text scores one half or less.
    """
    label = F.col(label_col).cast("int").alias("label")
    texts = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *([label] if labels is None else []))
    if labels is None:
        table = texts = texts.where("label in (0, 1)")
    else:
        labels = labels.select(F.col(id_col).alias("id"), label).where("label in (0, 1)")
        table = texts.join(labels, "id")
    sample = labelled_sample(table, rows, longest)
    terms = learn_terms(sample)
    if not terms:
        return ToxicityModel([], frozenset(), np.array([-1.0, 0.0]))
    sizes = {row.label: row["count"] for row in table.groupBy("label").count().collect()}
    ordinary = ordinary_look_alikes(texts, labels, sizes, terms)
    matcher = Matcher(terms, ordinary)
    x = np.array([[1.0, matcher.feature(text)] for text, _ in sample])
    y = np.array([label for _, label in sample])
    weights, ridge = np.zeros(2), np.diag([1e-6, 0.1])
    for _ in range(30):  # Newton steps; the ridge keeps the weights finite where the labels are separable
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -40, 40)))
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ weights)
    return ToxicityModel(terms, ordinary, weights)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Score of a text from 0 to 1, by its whole length; nulls score as empty texts do."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(model.terms, model.ordinary)
        for texts in batches:
            yield pd.Series(model.score(np.array([matcher.feature(t) for t in texts], float)))

    return score(text)
