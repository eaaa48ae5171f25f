"""Language identification in two steps: the family first, then the language in it.

Both steps are linear support vector machines that separate two classes each, on
the frequencies of letter sequences of one to three within words. Related languages
share many sequences, so the machines of the second step look only at documents
of one family and learn what tells its members apart.

A linear score of a text is the sum of its words' scores. Each batch therefore
scores its distinct words once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import in_parts

#: Family of each language by its code; any other is a family of its own.
FAMILIES = {
    "germanic": "en de nl af sv da no nb nn is",
    "romance": "fr es pt it ro ca gl",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "indo-aryan": "hi bn ur mr gu pa ne",
    "turkic": "tr az kk uz ky",
    "uralic": "fi et hu",
}
UNKNOWN = "und"
#: Words whose letter sequences are in memory at once: some 2 KB each.
SCORED_TOGETHER = 10_000
FEATURE_BITS = 12
FEATURES = 1 << FEATURE_BITS
#: The classifier learns from at most so many documents of each language.
SAMPLE = 300
#: A text that resembles no learned language has a lower score; prose of mixed languages has more.
LEAST_SCORE = 0.2


def family_of(language: str) -> str:
    """The family of a language code such as ``de`` or ``de-AT``."""
    code = language.lower().replace("_", "-").split("-")[0]
    return next((f for f, codes in FAMILIES.items() if code in codes.split()), language)


def _letters(texts: pa.Array) -> pa.Array:
    """Lists of lower-case words without anything but letters, and the marks on them."""
    bare = pc.replace_substring_regex(pc.fill_null(texts, ""), r"[^\pL\pM]+", " ")
    bare = pc.replace_substring_regex(bare, r"(^| )\pM+", " ")
    return pc.ascii_split_whitespace(pc.utf8_lower(bare.cast(pa.large_string())))


def _sequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(features, starts): per place its hashed sequences of one to three letters; where words start.

    A word has two blanks before it and one behind, so its sequences never reach
    into the next one.
    """
    text = "".join([f"  {w} " for w in words]) + "  "
    c = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    one = c[:-2]
    two = one * np.uint64(0x9E3779B1) + c[1:-1]
    three = two * np.uint64(0x85EBCA77) + c[2:]
    mixed = np.stack([one, two, three], axis=1) * np.uint64(0xC2B2AE3D27D4EB4F)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 3
    return (mixed >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.cumsum(lengths) - lengths


def word_sums(texts: pa.Array, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(sums, sizes): the weights of each text's letter sequences added up, and how many it has."""
    lists = _letters(texts)
    bounds = np.asarray(lists.offsets, np.int64)
    coded = lists.flatten().dictionary_encode()
    words = coded.dictionary.to_pylist()
    scores = np.zeros((len(words) + 1, weights.shape[1] + 1))
    for i in range(0, len(words), SCORED_TOGETHER):
        some = words[i : i + SCORED_TOGETHER]
        features, starts = _sequences(some)
        scores[i : i + len(some), :-1] = np.add.reduceat(weights[features].sum(axis=1), starts)
        scores[i : i + len(some), -1] = [3 * (len(w) + 3) for w in some]
    scores[[i for i, w in enumerate(words) if not w]] = 0
    places = np.asarray(coded.indices, np.int64)
    total = np.zeros((len(texts), scores.shape[1]))
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        for k in range(scores.shape[1]):
            total[full, k] = np.add.reduceat(scores[places, k], bounds[full] - bounds[0])
    return total[:, :-1], total[:, -1]


@dataclass
class Machine:
    """A linear support vector machine: a positive score means ``yes``, a negative one ``no``."""

    yes: str
    no: str
    weights: np.ndarray
    bias: float


def fit_machine(rows: np.ndarray, is_yes: np.ndarray, rounds: int = 500, cost: float = 1000.0) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear SVM with squared hinge loss, by accelerated gradient steps.

    Both classes have the same total weight.
    """
    y = np.where(is_yes, 1.0, -1.0).astype(np.float32)
    share = np.where(is_yes, 0.5 / max(is_yes.sum(), 1), 0.5 / max((~is_yes).sum(), 1)) * cost
    share = share.astype(np.float32)

    def back(v: np.ndarray) -> np.ndarray:
        """The rows and a constant 1, transposed, times ``v``."""
        return np.append(v @ rows, v.sum())

    v = np.ones(rows.shape[1] + 1, np.float32)
    for _ in range(20):
        v = back(share * (rows @ v[:-1] + v[-1]))
        v /= np.linalg.norm(v) or 1.0
    step = 1 / (1 + 2 * np.linalg.norm(back(share * (rows @ v[:-1] + v[-1]))))
    w = ahead = np.zeros_like(v)
    for i in range(rounds):
        short = np.maximum(0, 1 - y * (rows @ ahead[:-1] + ahead[-1]))
        new = ahead - step * (ahead - 2 * back(share * y * short))
        ahead, w = new + i / (i + 3) * (new - w), new
    return w[:-1].astype(float), float(w[-1])


@dataclass
class LanguageModel:
    """Machines between families, and between the languages of each family."""

    families: dict[str, list[str]]
    machines: list[Machine]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and a score from 0 to 1; ``und`` and 0 without a letter."""
        weights = np.stack([m.weights for m in self.machines], axis=1) if self.machines else np.zeros((FEATURES, 0))
        sums, sizes = word_sums(texts, weights)
        margins = sums / np.maximum(sizes, 1)[:, None] + np.array([m.bias for m in self.machines])
        found = np.full(len(texts), UNKNOWN, object)
        score = np.zeros(len(texts))
        lettered = sizes > 0
        if self.families:
            family, sure = self._vote(sorted(self.families), margins)
            for name, languages in self.families.items():
                of = lettered & (family == name)
                language, also = self._vote(languages, margins)
                found[of], score[of] = language[of], (sure * also)[of]
        return found.tolist(), score

    def _vote(self, classes: list[str], margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of several classes, the one that its machines favour most, and how surely."""
        if len(classes) == 1:
            return np.full(len(margins), classes[0], object), np.ones(len(margins))
        total, weakest = np.zeros((2, len(margins), len(classes)))
        weakest += 1
        for k, m in enumerate(self.machines):
            if m.yes in classes and m.no in classes:
                share = 1 / (1 + np.exp(-3 * np.clip(margins[:, k], -20, 20)))
                for name, p in ((m.yes, share), (m.no, 1 - share)):
                    i = classes.index(name)
                    total[:, i] += p
                    weakest[:, i] = np.minimum(weakest[:, i], p)
        best = total.argmax(axis=1)
        return np.array(classes, object)[best], weakest[np.arange(len(best)), best]


def _sampled(labelled: DataFrame, sample: int) -> DataFrame:
    """At most ``sample`` documents of each language, picked by a hash of their doc_id."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = (
        labelled.select("doc_id", "lang")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= sample)
        .select("doc_id")
    )
    # Its size is bounded by the number of languages times the sample.
    return labelled.join(F.broadcast(picked), "doc_id", "left_semi")


def train(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learns from ``text`` and ``lang`` of at most ``sample`` documents of each language.

    Rows without a text, a letter or a language teach nothing. Without any rows the
    model knows no language. The sample is the only thing that reaches the driver:
    one list of 4,096 numbers per document.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                words = [w for w in _letters(pa.array([text.as_py()], pa.string()))[0].as_py() if w]
                counts = np.zeros(FEATURES)
                if words:
                    found, _ = _sequences(words)
                    counts = np.bincount(found.ravel(), minlength=FEATURES) / found.size
                rows.append(counts.astype(np.float32))
            yield pa.record_batch([batch.column("lang"), pa.array(rows, pa.list_(pa.float32()))], ["lang", "x"])

    known = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    table = _sampled(known, sample).select("lang", "text").mapInArrow(features, "lang string, x array<float>").toArrow()
    lang = np.array(table["lang"].to_pylist(), object)
    x = table["x"].combine_chunks().flatten().to_numpy().reshape(len(lang), -1) if len(lang) else np.zeros((0, FEATURES))
    lettered = x.sum(axis=1) > 0
    lang, x = lang[lettered], x[lettered]
    families: dict[str, list[str]] = {}
    for name in sorted(set(lang)):
        families.setdefault(family_of(name), []).append(name)
    # Rare sequences count as much as common ones: each is measured by its own spread.
    scale = 1 / (x.std(axis=0) + 1e-3) / np.sqrt(FEATURES) if len(x) else np.ones(FEATURES)
    x *= scale.astype(np.float32)
    family = np.array([family_of(name) for name in lang], object)
    pairs = [(family, pair) for pair in combinations(sorted(families), 2)]
    pairs += [(lang, pair) for languages in families.values() for pair in combinations(languages, 2)]
    machines = []
    for labels, (yes, no) in pairs:
        of = (labels == yes) | (labels == no)
        weights, bias = fit_machine(x if of.all() else x[of], labels[of] == yes)
        machines.append(Machine(yes, no, weights * scale, bias))
    return LanguageModel(families, machines)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of every document, from its whole text alone.

    Texts that are NULL or have no letter are ``und`` with score 0.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            found, score = model.predict(batch.column("text"))
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.string()), score], ["doc_id", "lang_pred", "score"])

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(of, "doc_id long, lang_pred string, score double")


def held_out() -> Column:
    """Whether a document is one of the quarter that is kept from training, by its doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def with_known_language(docs: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``docs`` whose text is surely enough in a language that the labelled rows have.

    Texts without a letter go. Without any labelled row no language can be told, and all others stay.
    """
    model = train(docs.where(~held_out()))
    least_score = least_score if model.families else 0.0

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            _, score = model.predict(batch.column("text"))
            lettered = word_sums(batch.column("text"), np.zeros((FEATURES, 0)))[1] > 0 if not model.families else score > 0
            yield batch.filter(pa.array(lettered & (score >= least_score)))

    return docs.mapInArrow(known, docs.schema)


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = predict(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
