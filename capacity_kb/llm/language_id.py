"""Predict the language of whole texts: the language family first, then the language within it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capacity_kb.llm.text import packed, slices, unpacked, utf8
from capacity_kb.session import ship_package
from capacity_kb.sources import read_table

UNDETERMINED = "und"

#: Family of common languages by ISO 639-1 code. Another language is a family of its own.
FAMILIES = {
    "da": "germanic", "de": "germanic", "en": "germanic", "nl": "germanic", "no": "germanic", "sv": "germanic",
    "ca": "romance", "es": "romance", "fr": "romance", "it": "romance", "pt": "romance", "ro": "romance",
    "bg": "slavic", "cs": "slavic", "pl": "slavic", "ru": "slavic", "sk": "slavic", "uk": "slavic",
}

#: Labelled documents that the classifiers are fitted on at most, about equally many of each language.
TRAINING_DOCS = 2400

#: Hash buckets of letter trigrams. Bucket 0 takes what is centred on no letter.
BUCKETS = 1 << 12

_SPACE = ord(" ")
_FOLD = np.full(256, _SPACE, np.uint32)
_FOLD[128:] = range(128, 256)
for _c in range(ord("a"), ord("z") + 1):
    _FOLD[[_c, _c - 32]] = _c


def trigrams(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The bucket of the trigram around every byte; case, digits and punctuation don't matter."""
    folded = _FOLD[data]
    before, after = np.roll(folded, 1), np.roll(folded, -1)
    full = bounds[:-1][np.diff(bounds) > 0]
    before[full] = _SPACE
    after[np.append(full[1:], len(data))[:len(full)] - 1] = _SPACE
    code = (before * np.uint32(0x9E3779B1)) ^ (folded * np.uint32(0x85EBCA77)) ^ (after * np.uint32(0xC2B2AE3D))
    code ^= code >> np.uint32(15)
    code *= np.uint32(0x2C1B3C6D)
    return np.where(folded == _SPACE, 0, (code >> np.uint32(12)) % np.uint32(BUCKETS - 1) + 1)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])[bounds])


@dataclass
class LanguageModel:
    """Linear classifiers over trigram shares: one per family, and one per pair of languages of a family."""

    languages: list[str]
    families: list[list[int]]
    pairs: list[tuple[int, int]]
    weights: np.ndarray  # a column for each family that needs one, then for each pair
    bias: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and a score from 0 to 1; ``und`` and 0 without any letter or known language."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        data, bounds = utf8(texts)
        codes = trigrams(data, bounds) if len(data) else np.zeros(0, np.int64)
        n = _sums(codes > 0, bounds)
        margins = np.stack([_sums(w[codes], bounds) / np.maximum(n, 1) + b for w, b in zip(self.weights.T, self.bias, strict=True)]
                           or [np.zeros(len(texts))], 1)
        sure = 1 / (1 + np.exp(-np.clip(4 * margins, -30, 30)))
        several = len(self.families) > 1
        family = margins[:, :len(self.families)].argmax(1) if several else np.zeros(len(texts), int)
        score = sure[np.arange(len(texts)), family] if several else np.ones(len(texts))
        best = np.zeros(len(texts), int)
        for f, members in enumerate(self.families):
            votes = np.zeros((len(texts), len(self.languages)))
            for p, (a, b) in enumerate(self.pairs, len(self.families) if several else 0):
                if a in members:
                    votes[:, a] += (margins[:, p] >= 0) + sure[:, p] / 100
                    votes[:, b] += (margins[:, p] < 0) + (1 - sure[:, p]) / 100
            chosen = np.array(members)[votes[:, members].argmax(1)]
            best = np.where(family == f, chosen, best)
        for p, (a, b) in enumerate(self.pairs, len(self.families) if several else 0):
            score = score * np.where(best == a, sure[:, p], np.where(best == b, 1 - sure[:, p], 1))
        known = n > 0
        ascii_letters = _sums((data | 32) - ord("a") < 26, bounds) if len(data) else np.zeros(len(texts))
        for i in np.flatnonzero(known & (ascii_letters == 0)):  # only bytes beyond ASCII: are any of them letters?
            known[i] = any(map(str.isalpha, texts[i].as_py()))
        return [self.languages[x] if k else UNDETERMINED for x, k in zip(best, known, strict=True)], np.where(known, score, 0.0)


def linear_svm(x: np.ndarray, y: np.ndarray, cost: float = 10.0) -> tuple[np.ndarray, float]:
    """Weights and bias with the least squared hinge loss, by Newton steps on the support vectors.

    ``y`` is 1 or -1. A step solves for the current support vectors; the last one leaves their set unchanged.
    """
    kernel = (x @ x.T + 1).astype(np.float64)
    support = np.ones(len(y), bool)
    share = np.zeros(len(y))
    for _ in range(50):
        share[:] = 0
        share[support] = np.linalg.solve(kernel[np.ix_(support, support)] + np.eye(support.sum()) / cost, y[support])
        now = y * (kernel @ share) < 1
        if (now == support).all() or not now.any():
            break
        support = now
    return x.T @ share, float(share.sum())


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            data, bounds = utf8(part["text"])
            codes = trigrams(data, bounds) if len(data) else np.zeros(0, np.int64)
            rows = [np.bincount(codes[a:b], minlength=BUCKETS).astype(np.float32) for a, b in zip(bounds, bounds[1:])]
            yield pa.record_batch([part["lang"], pa.array([x.tobytes() for x in rows], pa.binary())], names=["lang", "counts"])


def fit_languages(labelled: DataFrame, families: dict[str, str] = FAMILIES, max_docs: int = TRAINING_DOCS) -> LanguageModel:
    """Learn from documents (doc_id, text, lang), where null languages and texts don't count.

    The classifiers see about ``max_docs`` whole documents at most, drawn by a hash of doc_id; the driver gets
    their trigram counts. Without any labelled document the model knows no language.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().orderBy("lang").collect()}
    if not counts:
        return LanguageModel([], [], [], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, max_docs / len(counts) / n))])
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    rows = drawn.select("lang", "text").mapInArrow(_features, "lang string, counts binary").toArrow()
    x = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.float32).reshape(-1, BUCKETS).copy()
    lang = np.array(rows["lang"].to_pylist(), object)
    x[:, 0] = 0
    filled = x.sum(1) > 0
    x, lang = x[filled] / x[filled].sum(1, keepdims=True), lang[filled]
    languages = sorted(counts)
    spread = 1 / np.sqrt(x.mean(0) + 1e-4) if len(x) else np.ones(BUCKETS)
    x *= spread
    names = sorted({families.get(k, k) for k in languages})
    groups = [[i for i, k in enumerate(languages) if families.get(k, k) == f] for f in names]
    pairs = [p for g in groups for p in combinations(g, 2)]
    of = np.array([languages.index(k) for k in lang], int)
    tasks = [(np.ones(len(of), bool), np.isin(of, g)) for g in groups] if len(groups) > 1 else []
    tasks += [(np.isin(of, p), of == p[0]) for p in pairs]
    fitted = [linear_svm(x[rows], np.where(yes[rows], 1.0, -1.0)) if rows.any() else (np.zeros(BUCKETS), 0.0) for rows, yes in tasks]
    weights = np.array([w * spread for w, _ in fitted]).reshape(-1, BUCKETS).T.astype(np.float32)
    weights[0] = 0
    return LanguageModel(languages, groups, pairs, weights, np.array([b for _, b in fitted]))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score to documents, from their whole texts alone."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                names, scores = shared.value.predict(part["text"])
                yield pa.record_batch([*part.columns, pa.array(names, pa.string()), pa.array(scores)],
                                      names=[*part.schema.names, "lang_pred", "score"])

    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(run, schema)


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Documents with their columns and the predicted language as lang, without those that have no letter."""
    found = predict_languages(packed(docs), model).where(F.col("lang_pred") != UNDETERMINED)
    return unpacked(found, docs, lang=F.col("lang_pred"))


def held_out() -> Column:
    """Whether a document is kept out of training: a third of them, by the CRC-32 of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: whether it was held out of training, its predicted language and a score."""
    docs = read_table(spark, root, "documents")
    model = fit_languages(docs.where(~held_out()))
    out = predict_languages(docs.select("doc_id", "text"), model)
    return out.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
