"""Language of every word, and of whole texts, by a linear-chain conditional random field.

A word's features are its beginnings and endings, the character runs inside
it and the word itself as a lexicon entry. The field adds learned weights for
staying in a language or switching to another, and forward-backward sums give
each word's probabilities in view of its neighbours. So a foreign sentence, or
a single borrowed word, is told apart within a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from pomona.llm.frames import BASE, INVERSE, gathered, mixed, powers, read_table, text_bytes

#: Distinct labelled texts to learn from for each language, and their characters in all. They bound what the driver gathers.
TEXTS_PER_LANGUAGE, CHARS_PER_LANGUAGE = 500, 1_000_000
#: Rows of the weight table that features are hashed to.
FEATURES = 1 << 18
#: Text whose words are labelled together. It bounds a task's memory.
BLOCK_BYTES = 6_000_000
#: Words in a row from one text when training texts are mixed, so that switches can be learned.
RUN_WORDS = 40
UNKNOWN = "und"

_LETTER = np.zeros(256, np.uint8)
_LETTER[0x61:0x7B] = range(0x61, 0x7B)
_LETTER[0x80:] = range(0x80, 0x100)


@dataclass(frozen=True)
class Model:
    """Languages, feature weights (FEATURES x languages) and switching weights between languages."""

    languages: tuple[str, ...]
    weights: np.ndarray
    switches: np.ndarray


def word_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of all words, where each word's features begin, and the n + 1 word offsets of the texts.

    A word is a run of ASCII letters and non-ASCII characters. Runs of two to
    four bytes that reach over its edge are its beginnings and endings.
    """
    column = pa.array([(t or "").lower() + " " for t in column.to_pylist()], pa.string())
    data, offsets = text_bytes(column)
    value = _LETTER[data].astype(np.uint64)
    inside = value > 0
    n = len(value)
    before = np.concatenate(([False], inside[:-1])) if n else inside
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(~inside & before)  # each text ends in a space
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((value + np.uint64(0x51ED27)) * powers(BASE, n), out=total[1:])
    words = mixed((total[ends] - total[starts]) * powers(INVERSE, n + 1)[starts])
    run = np.concatenate((np.zeros(3, np.uint64), value))
    pair = run[2:-1] << np.uint64(8) | value
    triple = run[1:-2] << np.uint64(16) | pair
    quad = run[:-3] << np.uint64(24) | triple
    sizes = ends - starts + 1
    at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    features = np.empty((len(at), 3), np.uint32)
    for k, runs in enumerate((pair, triple, quad)):
        features[:, k] = ((runs[at] + np.uint64(k + 1)) * np.uint64(BASE)) >> np.uint64(46)
    # The word itself stands in for the pair at its end, which says least.
    last = np.cumsum(sizes) - 1
    features[last, 0] = words >> np.uint64(46)
    return features, np.cumsum(sizes) - sizes, np.searchsorted(starts, offsets)


def _evidence(features: np.ndarray, begins: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each word's summed weight for each language."""
    if not len(begins):
        return np.zeros((0, weights.shape[1]))
    summed = weights[features[:, 0]] + weights[features[:, 1]] + weights[features[:, 2]]
    return np.add.reduceat(summed, begins, axis=0, dtype=np.float64)


def forward_backward(evidence: np.ndarray, offsets: np.ndarray, switches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's language probabilities, and the expected number of each switch, over all texts at once."""
    sizes = np.diff(offsets)
    longest = int(sizes.max(initial=0))
    order = np.argsort(-sizes, kind="stable")
    rank = np.empty(len(sizes), np.int64)
    rank[order] = np.arange(len(sizes))
    # Words go by place, then text, so that a step takes neighbouring rows.
    active = np.searchsorted(-sizes[order], -np.arange(longest), "left")
    step = np.concatenate(([0], np.cumsum(active))).tolist()
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(evidence)) - offsets[row]
    to = np.asarray(step)[place] + rank[row]
    odds = np.empty_like(evidence)
    odds[to] = np.exp(np.maximum(evidence - evidence.max(axis=1, keepdims=True), -40))
    change = np.exp(switches - switches.max())
    ones = np.ones((evidence.shape[1], 1))
    ahead = odds.copy()
    ahead[: step[1] if longest else 0] /= odds[: step[1] if longest else 0] @ ones
    for t in range(1, longest):
        a, b = step[t], step[t + 1]
        now = ahead[a:b]
        now *= ahead[step[t - 1] : step[t - 1] + b - a] @ change
        now /= now @ ones
    back = np.ones_like(odds)
    for t in range(longest - 2, -1, -1):
        a, b, c = step[t], step[t + 1], step[t + 2]
        now = (odds[b:c] * back[b:c]) @ change.T
        back[a : a + c - b] = now / (now @ ones)
    known = ahead * back
    known /= known.sum(axis=1, keepdims=True)
    later = np.flatnonzero(np.arange(len(odds)) >= (step[1] if longest else 0))
    earlier = later - np.repeat(active[:-1], active[1:]) if longest > 1 else later
    left, right = ahead[earlier], odds[later] * back[later]
    norm = np.einsum("ni,ij,nj->n", left, change, right)
    return known[to], change * (left.T @ (right / norm[:, None]))


def train(texts: list[str], labels: list[str], rounds: int = 4) -> Model:
    """Fit weights to labelled texts by gradient steps on the field's likelihood.

    Runs of words from different texts are put in a row to learn when
    languages switch. The result depends on the texts alone, in any order.
    """
    languages = tuple(sorted(set(labels)))
    texts, labels = zip(*sorted(zip(texts, labels, strict=True)), strict=True) if texts else ((), ())
    size = len(languages)
    weights, switches = np.zeros((FEATURES, size), np.float32), np.zeros((size, size))
    if size < 2:
        return Model(languages, weights, switches)
    features, begins, offsets = word_features(pa.array(texts, pa.string()))
    truth = np.repeat([languages.index(y) for y in labels], np.diff(offsets))
    ends = np.append(begins[1:], len(features))
    runs = [np.arange(a, min(a + RUN_WORDS, stop)) for start, stop in zip(offsets, offsets[1:], strict=False) for a in range(start, stop, RUN_WORDS)]
    rng = np.random.default_rng(11)
    seen, seen_switches = np.full((FEATURES, size), 1e-2, np.float32), np.full((size, size), 1.0)
    for _ in range(rounds):
        rng.shuffle(order := np.arange(len(runs)))
        for part in np.array_split(order, max(1, len(order) // 400)):
            words = np.concatenate([runs[i] for i in part])
            counts = (ends - begins)[words]
            first = np.cumsum(counts) - counts
            chosen = features[np.repeat(begins[words] - first, counts) + np.arange(counts.sum())]
            # Five runs make one text.
            cuts = np.concatenate(([0], np.cumsum([len(runs[i]) for i in part])[4:-1:5], [len(words)]))
            cuts = np.unique(cuts)
            known, switched = forward_backward(_evidence(chosen, first, weights), cuts, switches)
            wrong = -known
            wrong[np.arange(len(words)), truth[words]] += 1
            flat, each = chosen.ravel(), np.repeat(wrong, counts * 3, axis=0)
            for y in range(size):
                slope = np.bincount(flat, each[:, y], FEATURES).astype(np.float32)
                seen[:, y] += slope**2
                weights[:, y] += 0.1 * slope / np.sqrt(seen[:, y])
            inner = np.setdiff1d(np.arange(1, len(words)), cuts)
            actual = np.zeros_like(switches)
            np.add.at(actual, (truth[words[inner - 1]], truth[words[inner]]), 1)
            slope = actual - switched
            seen_switches += slope**2
            switches += 0.3 * slope / np.sqrt(seen_switches)
    return Model(languages, weights, switches)


def fit(documents: DataFrame, text: str = "text", language: str = "lang") -> Model:
    """Learn from some distinct labelled texts of each language, chosen by a hash of their content.

    Texts are learned from as a whole. A language's sample ends with
    TEXTS_PER_LANGUAGE texts, or with the one that brings it to
    CHARS_PER_LANGUAGE. Rows without text or language are left out.
    """
    labelled = documents.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    labelled = labelled.select(F.col(text).alias("text"), F.col(language).alias("lang"), F.xxhash64(text).alias("pick"))
    # One count for each language. With the counts, few more rows than needed are sorted.
    counts = labelled.select("lang", "pick").distinct().groupBy("lang").count().collect()
    share = F.lit(0.0)
    for lang, count in counts:
        share = F.when(F.col("lang") == lang, F.lit(2.0 * TEXTS_PER_LANGUAGE / count)).otherwise(share)
    labelled = labelled.where(F.pmod("pick", F.lit(1 << 30)) < share * (1 << 30))
    sizes = labelled.groupBy("lang", "pick").agg(F.max(F.length("text")).alias("chars"))
    order = Window.partitionBy("lang").orderBy("pick")
    before = F.coalesce(F.sum("chars").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = sizes.select("lang", "pick", before.alias("before"), F.row_number().over(order).alias("nth"))
    lasts = sizes.where((F.col("nth") <= TEXTS_PER_LANGUAGE) & (F.col("before") < CHARS_PER_LANGUAGE)).groupBy("lang").agg(F.max("pick")).collect()
    chosen = F.lit(False)
    for lang, last in lasts:
        chosen |= (F.col("lang") == lang) & (F.col("pick") <= last)
    rows = labelled.where(chosen).dropDuplicates(["lang", "pick"]).select("text", "lang").collect()
    return train([r["text"] for r in rows], [r["lang"] for r in rows])


def label_languages(documents: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``documents`` with ``_language``, ``_confidence`` and ``_runs``.

    ``_runs`` lists the text's words as (language, words) stretches, each word
    with its likeliest language. ``_language`` has the largest mean
    probability over all words, which is ``_confidence``. Texts that are null
    or without any letter are ``und`` with confidence 0 and no runs. Columns of
    these three names in ``documents`` are replaced.
    """
    documents = documents.drop("_language", "_confidence", "_runs")
    # The model's size is fixed: FEATURES times the number of languages.
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in gathered(batches, text, BLOCK_BYTES):
            features, begins, offsets = word_features(batch.column(text))
            texts = batch.column(text).to_pylist()
            sizes = np.diff(offsets)
            lettered = np.array([bool(n) and (any(c.isalpha() for c in t)) for n, t in zip(sizes, texts, strict=True)], bool)
            best, sure = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            word_best = np.zeros(0, np.int64)
            if model.languages and len(begins):
                known, _ = forward_backward(_evidence(features, begins, model.weights), offsets, model.switches)
                word_best = known.argmax(axis=1)
                some = np.flatnonzero(lettered)
                mean = np.add.reduceat(known, offsets[:-1][sizes > 0], axis=0) / sizes[sizes > 0, None]
                mean = mean[(np.cumsum(sizes > 0) - 1)[some]]
                best[some], sure[some] = mean.argmax(axis=1), np.clip(mean.max(axis=1), 0, 1)
            keep = np.repeat(lettered, sizes)[: len(word_best)]
            word_best, row = word_best[keep], np.repeat(np.arange(len(texts)), sizes)[: len(keep)][keep]
            new = np.flatnonzero(np.concatenate(([True], (word_best[1:] != word_best[:-1]) | (row[1:] != row[:-1]))) if len(row) else np.zeros(0, bool))
            lengths = np.diff(np.append(new, len(row)))
            runs = pa.StructArray.from_arrays([pa.array(names[word_best[new]], pa.string()), pa.array(lengths, pa.int32())], names=["language", "words"])
            runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(row[new], np.arange(len(texts) + 1)), pa.int32()), runs)
            columns = [*batch.columns, pa.array(names[best], pa.string()), pa.array(sure), runs]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "_language", "_confidence", "_runs"])

    runs = ArrayType(StructType([StructField("language", StringType()), StructField("words", IntegerType())]))
    new = [StructField("_language", StringType()), StructField("_confidence", DoubleType()), StructField("_runs", runs)]
    return documents.mapInArrow(label, StructType([*documents.schema.fields, *new]))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, from a model that has not seen the held-out third."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    model = fit(documents.where(~held_out))
    named = label_languages(documents.select("doc_id", "text"), model)
    return named.select("doc_id", held_out.alias("held_out"), F.col("_language").alias("lang_pred"), F.col("_confidence").alias("score"))
