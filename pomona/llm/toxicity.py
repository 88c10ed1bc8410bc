"""Toxicity scores from a weighted finite-state grammar over clauses.

A lexical automaton finds insults and threats: a short list of known words and
the word stems that labelled toxic documents have and others lack. Only the
clauses around these are read further. There, small transducers for targets,
negation and reported speech run side by side as one composed transducer and
tell in which context each insult or threat stands. The contexts' weights are
learned from labelled documents, and a document's score follows from the
contexts of all its clauses.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from pomona.llm.frames import blocks, read_table, stored

#: Most labelled documents, toxic and not, that a model is fitted on. They bound what the driver gathers.
TOXIC_SAMPLE, CLEAN_SAMPLE = 4000, 12000
#: From this score on a document counts as toxic.
THRESHOLD = 0.3

INSULTS = "idiot moron scum trash loser stupid pathetic worthless disgusting clown imbecile dumbass bastard".split()
THREATS = "kill murder hurt destroy stab shoot strangle töten umbringen tuer matar".split()
TARGETS = "you your you're he she they them him her people du dich ihr euch sie tu toi vous te usted ustedes vosotros".split()
NEGATIONS = "not no never isn't aren't don't nicht kein keine nie pas jamais nunca jamás".split()
REPORTS = "said says called wrote quoted reported claims sagte nannte schrieb dit écrit dijo llamó escribió".split()

_WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)*")
_CLAUSE = re.compile(r"[^.!?;:\n]+")


class Transducer:
    """A finite-state transducer: ``arcs`` map (state, symbol) to (next state, output); others stay and give 0."""

    def __init__(self, states: int, arcs: dict[tuple[int, str], tuple[int, int]]):
        self.states, self.arcs = states, arcs

    def step(self, state: int, symbol: str) -> tuple[int, int]:
        return self.arcs.get((state, symbol), (state, 0))

    def beside(self, other: Transducer) -> Transducer:
        """Both at once: the states are pairs, and the outputs are the bits of both."""
        arcs = {}
        for (s, t), symbol in product(product(range(self.states), range(other.states)), SYMBOLS):
            (s2, x), (t2, y) = self.step(s, symbol), other.step(t, symbol)
            arcs[s * other.states + t, symbol] = (s2 * other.states + t2, x | y)
        return Transducer(self.states * other.states, arcs)


# Symbols: insult, mild insult, threat, target, negation, report, any other word.
SYMBOLS = "imhtnr."
FOUND = "imh"
# Output bits: 1 a threat, 2 aimed at a target, 4 negated, 8 reported, 16 mild.
KIND = Transducer(1, {(0, "h"): (0, 1), (0, "m"): (0, 16)})
TARGETED = Transducer(2, {(0, "t"): (1, 0)} | {(1, x): (1, 2) for x in FOUND})
NEGATED = Transducer(  # for three words
    4,
    {(s, "n"): (3, 0) for s in range(4)} | {(s, x): (s - 1, 4 if x in FOUND else 0) for s in (1, 2, 3) for x in f"{FOUND}tr."},
)
REPORTED = Transducer(2, {(0, "r"): (1, 0)} | {(1, x): (1, 8) for x in FOUND})
GRAMMAR = KIND.beside(TARGETED).beside(NEGATED).beside(REPORTED)
CONTEXTS = 32


def prior_weight(context: int) -> float:
    """A context's weight before anything is learned.

    An insult counts, more so at a target; a threat counts at a target;
    negation and reported speech take away.
    """
    targeted = context & 2
    if context & 1:
        weight = 1.5 if targeted else 0.3
    else:
        weight = (3.0 if targeted else 2.5) * (0.3 if context & 16 else 1)
    return weight * (0.4 if context & 4 else 1) * (0.5 if context & 8 else 1)


PRIOR = np.array([prior_weight(c) for c in range(CONTEXTS)])


@dataclass(frozen=True)
class Model:
    """Insult stems with their symbol (whole words end in a space), the contexts' weights and the score of no finding."""

    stems: tuple[tuple[str, str], ...]
    weights: tuple[float, ...]
    bias: float


class Grammar:
    """The lexical automaton of a model's stems, and the clause transducer behind it."""

    def __init__(self, stems: tuple[tuple[str, str], ...]):
        self.symbols = {w: s for s, words in (("r", REPORTS), ("n", NEGATIONS), ("t", TARGETS)) for w in words}
        self.found = ahocorasick.Automaton()
        for stem, symbol in (*((f"{w} ", "h") for w in THREATS), *stems):
            self.found.add_word(stem.strip(), (len(stem.strip()), stem.endswith(" "), symbol))
        self.found.make_automaton()

    def contexts(self, text: str) -> list[int]:
        """How often an insult or threat stands in each context."""
        text, counts, hits = text.lower(), [0] * CONTEXTS, {}
        n = len(text)
        for end, (size, whole, symbol) in self.found.iter(text):
            start = end - size + 1
            if (start and text[start - 1].isalnum()) or (whole and end + 1 < n and text[end + 1].isalnum()):
                continue
            hits[start] = symbol
        if hits:
            places = sorted(hits)
            at = 0
            for clause in _CLAUSE.finditer(text, places[0] and max(text.rfind(c, 0, places[0]) for c in ".!?;:\n") + 1):
                if at == len(places):
                    break
                if clause.end() <= places[at]:
                    continue
                state = 0
                for word in _WORD.finditer(text, clause.start(), clause.end()):
                    # An elided article stands before its noun: d'idiot.
                    noun = word.start() + word[0].rfind("'") + 1
                    symbol = hits.get(word.start()) or hits.get(noun) or self.symbols.get(word[0], ".")
                    state, context = GRAMMAR.step(state, symbol)
                    if symbol in FOUND:
                        counts[context] += 1
                while at < len(places) and places[at] < clause.end():
                    at += 1
        return counts


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other documents each word, and each beginning of a word, occurs."""
    counts = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            words = set(_WORD.findall((text or "").lower()))
            counts[toxic].update({w[:k] for w in words for k in range(3, min(len(w), 8))} | {f"{w} " for w in words if len(w) > 2})
    stems = list(counts[0].keys() | counts[1].keys())
    columns = [pa.array(stems, pa.string()), *(pa.array([counts[y][s] for s in stems], pa.int64()) for y in (1, 0))]
    yield pa.RecordBatch.from_arrays(columns, names=["stem", "toxic", "clean"])


def learn_stems(sample: DataFrame, toxic: int, clean: int) -> list[tuple[str, str]]:
    """Stems that toxic documents have far more often than chance allows, with their symbol.

    A stem counts if its share of toxic documents is at least five times that
    of others, and if chance would bring forth less than one such stem in a
    hundred fits (Chernoff's bound over all stems). Below fifty times it is a
    mild insult.
    """
    counts = (
        sample.mapInArrow(_stem_counts, "stem string, toxic long, clean long")
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    likely = counts.where((F.col("toxic") >= 4) & (F.col("toxic") * clean >= 5 * toxic * F.col("clean")))
    rate, found = toxic / (toxic + clean), []
    for stem, a, b in likely.collect():  # at most the stems of the bounded sample
        share = a / (a + b)
        surprise = a * math.log(share / rate) + (b * math.log((1 - share) / (1 - rate)) if b else 0)
        if surprise > math.log(1e7):
            found.append((-round(surprise, 6), -len(stem), stem, "i" if a * clean >= 50 * toxic * b else "m"))
    chosen: list[tuple[str, str]] = []
    for _, _, stem, symbol in sorted(found):
        if not any(stem.startswith(c) or c.startswith(stem) for c, _ in chosen):
            chosen.append((stem, symbol))
    return chosen


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The least hash of a text's five-word shingles, which copies mostly share."""
    for batch in batches:
        found = []
        for text in batch.column("text").to_pylist():
            words = (text or "").lower().split()
            found.append(min((zlib.crc32(" ".join(words[i : i + 5]).encode()) for i in range(max(1, len(words) - 4))), default=0))
        yield batch.append_column("signature", pa.array(found, pa.int64()))


def _fit_weights(counts: np.ndarray, toxic: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression on the contexts, drawn towards PRIOR; Newton's method."""
    x = np.hstack([np.log1p(counts), np.ones((len(counts), 1))])
    start = np.append(PRIOR, -3.0)
    weight, ridge = start.copy(), np.append(np.full(CONTEXTS, 1.0), 0.01)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weight, -30, 30)))
        slope = x.T @ (documents * (p - toxic)) + ridge * (weight - start)
        curve = (x * (documents * p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        weight -= np.clip(np.linalg.solve(curve, slope), -2, 2)
    return np.maximum(weight[:-1], 0), float(weight[-1])


def _context_rows(stems: tuple[tuple[str, str], ...], text: str):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(stems)
        for batch in batches:
            found = [grammar.contexts(t or "") for t in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int64())), batch.column("toxic")], names=["contexts", "toxic"])

    return find


def fit(documents: DataFrame, labels: DataFrame) -> Model:
    """Learn stems and weights from documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    At most TOXIC_SAMPLE and CLEAN_SAMPLE labelled documents are read, chosen
    by a hash of their id. Without labels the model has its known words and
    prior weights.
    """
    labelled = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    pick = lambda y, n: labelled.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    chosen = pick(1, TOXIC_SAMPLE).union(pick(0, CLEAN_SAMPLE))
    # The sample's ids are bounded by the two parameters above.
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    # Copies of one text would make its rare words look telling.
    signed = sample.mapInArrow(_signatures, "text string, toxic int, signature long")
    sample = stored(signed.dropDuplicates(["signature", "toxic"]).select("text", "toxic"), "toxicity-sample")
    sizes = dict(sample.groupBy("toxic").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    learned = learn_stems(sample, toxic, clean) if toxic and clean else []
    known = [(f"{w} ", "i") for w in INSULTS]
    stems = (*learned, *(k for k in known if not any(k[0].startswith(s) or s.startswith(k[0]) for s, _ in learned)))
    rows = sample.mapInArrow(_context_rows(stems, "text"), "contexts array<long>, toxic int").groupBy("contexts", "toxic").count().collect()
    if not toxic or not clean or not rows:
        return Model(stems, tuple(PRIOR.tolist()), -4.0)
    weights, bias = _fit_weights(*(np.array([r[k] for r in rows], float) for k in range(3)))
    return Model(stems, tuple(weights.tolist()), min(bias, -2.0))


def score(documents: DataFrame, model: Model, text: str = "text", out: str = "toxicity") -> DataFrame:
    """``documents`` with a score from 0 to 1 in a new column ``out``; null and empty texts score as texts without findings."""
    weights = np.array(model.weights)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(model.stems)
        for batch in blocks(batches, text, 16_000_000):
            found = np.array([grammar.contexts(t or "") for t in batch.column(text).to_pylist()], float).reshape(-1, CONTEXTS)
            value = 1 / (1 + np.exp(-(np.log1p(found) @ weights + model.bias)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(value)], names=[*batch.schema.names, out])

    return documents.mapInArrow(rate, StructType([*documents.schema.fields, StructField(out, DoubleType())]))


def without_toxic(documents: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` without those that score ``threshold`` or more; columns stay as they are."""
    scored = score(documents.select("*"), model, out="_toxicity")
    return scored.where(F.col("_toxicity") < threshold).drop("_toxicity")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, from a model that has not seen the labels of the held-out quarter."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = fit(documents, labels.where(~held_out))
    scored = score(documents.select("doc_id", "text"), model, out="score")
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
