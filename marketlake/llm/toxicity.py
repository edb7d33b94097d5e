"""Toxicity of texts from matched clauses: who is insulted or threatened, denied or only reported.

Words are mapped to symbols (insult, threat, target, negation, report). Four small transducers run one
after the other over the symbols of a clause: reported speech marks what follows a verb of saying or
stands in quotes, negation marks what it denies, targets mark what is aimed at somebody, and the last
one counts the kinds of charge that remain. A document is scored by the weighted charges of its
clauses; a charged word alone has no weight of its own.

The charged words and the weights of the kinds are learned from labelled documents.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.language import sampled

INSULT, THREAT, TARGET, NEGATION, REPORT, QUOTE, OTHER = "i", "t", "y", "n", "r", "q", "."

# Starting vocabulary in English, German, French and Spanish.
THREATS = "kill hurt destroy beat shoot stab burn töten schlagen tuer frapper matar golpear"
TARGETS = (
    "you your yourself u he him she her they them those these people du dich dir euch ihr sie er "
    "tu toi te vous il elle ils elles usted ustedes tú ti él ella ellos ellas"
)
NEGATIONS = (
    "not no never nobody without isn't aren't wasn't don't doesn't didn't nicht kein keine nie "
    "ne pas jamais sans aucun nunca ningún sin"
)
REPORTS = (
    "said says say called calls wrote writes claimed claims quoted reported sagte sagt nannte "
    "schrieb dit disait appelé écrit dijo dice llamó escribió"
)
INSULTS = "idiot moron stupid loser scum pathetic worthless disgusting trash clown"

_TOKEN = regex.compile(r"[\p{L}'’]+|[.!?;:\n]+|[\"“”«»„]")
_WORD = regex.compile(r"\p{L}+")
_REACH = 4
_KINDS = [a + b + c for a in (INSULT, THREAT) for b in (".", TARGET) for c in (".", NEGATION, REPORT)]
_CACHED_WORDS = 150_000


class Marker:
    """A transducer that marks charges within ``reach`` symbols after a trigger.

    Its state is the number of symbols for which the last trigger still holds. A charge is a string of
    the kind and its marks; other symbols pass unchanged.
    """

    def __init__(self, trigger: str, reach: int, toggled_by: str | None = None):
        self.trigger, self.reach, self.toggled_by = trigger, reach, toggled_by

    def run(self, symbols: list[str]) -> list[str]:
        left, quoted, out = 0, False, []
        for symbol in symbols:
            if symbol == self.toggled_by:
                quoted = not quoted
            if symbol == self.trigger:
                left = self.reach
            elif symbol[0] in (INSULT, THREAT) and (left or quoted):
                symbol += self.trigger
            left = max(0, left - 1)
            out.append(symbol)
        return out


class Reversed:
    """The same transducer read from the end of the clause: its trigger may follow the charge."""

    def __init__(self, machine: Marker):
        self.machine = machine

    def run(self, symbols: list[str]) -> list[str]:
        return self.machine.run(symbols[::-1])[::-1]


GRAMMAR = (
    Marker(REPORT, 12, toggled_by=QUOTE),
    Marker(NEGATION, _REACH),
    Marker(TARGET, _REACH),
    Reversed(Marker(TARGET, _REACH)),
)


def clause_charges(symbols: list[str]) -> list[str]:
    """Kinds of the charges of one clause after all transducers, such as ``iy.`` for a targeted insult."""
    for machine in GRAMMAR:
        symbols = machine.run(symbols)
    charges = []
    for symbol in symbols:
        if symbol[0] in (INSULT, THREAT):
            mark = REPORT if REPORT in symbol else NEGATION if NEGATION in symbol else "."
            charges.append(symbol[0] + (TARGET if TARGET in symbol else ".") + mark)
    return charges


class Scorer:
    """Reads texts and sums the charges of their clauses by kind."""

    def __init__(self, model: dict):
        self._insults, self._stems = model["insults"], model["stems"]
        self._weights = np.array(model.get("weights", [0.0] * (len(_KINDS) + 1)))
        self._fixed = {
            word: symbol
            for words, symbol in ((TARGETS, TARGET), (NEGATIONS, NEGATION), (REPORTS, REPORT), (THREATS, THREAT))
            for word in words.split()
        }
        self._charges: dict[str, float | None] = {}

    def _charge(self, word: str) -> float | None:
        """How strongly a word insults or threatens; None for most words."""
        if word not in self._charges:
            if len(self._charges) > _CACHED_WORDS:
                self._charges.clear()
            found = [self._insults.get(word), 1.0 if self._fixed.get(word) == THREAT else None]
            found += [self._stems.get(word[:n]) for n in range(4, min(len(word), 8))]
            self._charges[word] = max((x for x in found if x is not None), default=None)
        return self._charges[word]

    def features(self, text: str | None) -> np.ndarray:
        totals = np.zeros(len(_KINDS))
        if text:
            text = text.lower()
            words = set(_WORD.findall(text))
            if any(self._charge(word) is not None for word in words):
                self._read(text, totals)
        return np.log1p(totals)

    def _read(self, text: str, totals: np.ndarray) -> None:
        symbols, charges = [], []
        for token in [*_TOKEN.findall(text), "."]:
            if token[0] in ".!?;:\n":
                if charges:
                    for kind, charge in zip(clause_charges(symbols), charges):
                        totals[_KINDS.index(kind)] += charge
                symbols, charges = [], []
            elif token in "\"“”«»„":
                symbols.append(QUOTE)
            else:
                charge = self._charge(token)
                if charge is not None:
                    charges.append(charge)
                    symbols.append(THREAT if self._fixed.get(token) == THREAT else INSULT)
                else:
                    symbols.append(self._fixed.get(token, OTHER))

    def score(self, text: str | None) -> float:
        total = float(self._weights[0] + self._weights[1:] @ self.features(text))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))


def _in_order(weights: np.ndarray) -> None:
    """Lets the clause decide: what is aimed at somebody weighs most, what is denied or reported at most half.

    A threat aimed at somebody weighs as much as such an insult at least. No charge speaks for a harmless text.
    """
    at = {kind: 1 + i for i, kind in enumerate(_KINDS)}
    weights[1:] = np.maximum(weights[1:], 0.3)
    weights[at["iy."]] = max(weights[at["iy."]], 1.25 * weights[at["i.."]])
    weights[at["ty."]] = max(weights[at["ty."]], weights[at["iy."]], 1.25 * weights[at["t.."]])
    for kind, i in at.items():
        if kind[2] != ".":
            weights[i] = min(weights[i], weights[at[kind[:2] + "."]] / 2)


def _logistic(features: np.ndarray, labels: np.ndarray) -> list[float]:
    """Weights of a logistic regression that keep the order of the kinds of charge."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.array([-2.0] + [2.0] * features.shape[1])
    for _ in range(400):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x.T * (chance * (1 - chance) + 1e-4)) @ x / len(x) + 1e-3 * np.eye(x.shape[1])
        step = np.linalg.solve(curve, x.T @ (chance - labels) / len(x) + 1e-4 * weights)
        weights -= np.clip(step, -1, 1)
        _in_order(weights)
        if np.abs(step).max() < 1e-6:
            break
    return weights.tolist()


def fit(
    documents: DataFrame,
    labels: DataFrame,
    most_documents: int = 20_000,
    most_words: int = 5_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> dict:
    """Charged words, word beginnings and clause weights, learned from labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0). Reads about ``most_documents`` documents and keeps at most ``most_words`` entries. A word, or the
    first four to seven letters of one, is charged if it stands in toxic documents so much more often
    than in others that chance does not explain it. Rows without text or label are left out; with no
    label of either kind only the starting vocabulary counts.
    """
    wanted = labels.select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic"))
    wanted = sampled(wanted.filter("toxic is not null"), "id", most_documents)
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).filter("text is not null")
    rows = texts.join(F.broadcast(wanted), F.col("doc_id") == F.col("id"))  # bounded by most_documents
    rows = rows.select("toxic", "text").persist()
    count, positive = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    model = {"insults": dict.fromkeys(INSULTS.split(), 1.0), "stems": {}}
    share = (positive + 1) / (count + 2)
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1))
    sizes = F.array(*map(F.lit, range(4, 8)))
    cut = lambda w: F.transform(
        F.filter(sizes, lambda n: n < F.length(w)),
        lambda n: F.concat(F.substring(w, F.lit(1), n), F.lit("*")),
    )
    beginnings = F.array_distinct(F.flatten(F.transform("words", cut)))
    parts = rows.select("toxic", words.alias("words")).select("toxic", F.explode(F.concat("words", beginnings)).alias("part"))
    counted = parts.groupBy("part").agg(F.sum("toxic").alias("hits"), F.count("*").alias("n"))
    # Bits of surprise if the entry were unrelated to the label, against the number of entries tried.
    surprise = F.col("hits") * -math.log(share)
    charged = counted.filter((F.col("hits") >= 0.9 * F.col("n")) & (surprise > 13)).orderBy(F.desc("hits"), "part").limit(most_words)
    hits = {row["part"]: row["hits"] for row in charged.collect()}
    for part, found in hits.items():
        if not part.endswith("*"):
            model["insults"][part] = 1.0
        elif found > 1.3 * max((n for x, n in hits.items() if x[-1] != "*" and x.startswith(part[:-1])), default=0):
            model["stems"][part[:-1]] = 1.0  # more than one word in many forms
    scorer = Scorer(model)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        scorer = Scorer(shared.value)
        return pa.array([scorer.features(x.as_py()) for x in texts], pa.list_(pa.float64()))

    seen = rows.select("toxic", features("text").alias("x")).groupBy("x", "toxic").count().collect()
    rows.unpersist()
    repeats = [row["count"] for row in seen] or [1]
    x = np.repeat([row["x"] for row in seen] or [scorer.features("")], repeats, axis=0)
    y = np.repeat([row["toxic"] for row in seen] or [0], repeats)
    model["weights"] = _logistic(x, y)
    return model


def toxicity(documents: DataFrame, model: dict, text: str = "text") -> Column:
    """Column with the chance, 0 to 1, that the whole text is toxic. Null and empty texts score low.

    Reads no column but ``text``, so other columns and repeated rows have no influence.
    """
    shared = documents.sparkSession.sparkContext.broadcast({"model": model})

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        state = shared.value
        if "scorer" not in state:
            state["scorer"] = Scorer(state["model"])
        return pa.array([state["scorer"].score(x.as_py()) for x in texts], pa.float64())

    return scored(F.col(text).cast("string"))
