"""Document quality by a vote of the most similar labelled documents.

Terms are of two kinds.  Pairs of neighbouring character classes (letters by
case, digits, each punctuation mark, white space) and repeated words and lines
show damaged, padded and tabular text in any language.  Words, hashed to a fixed
number of terms, tell apart texts that differ in wording only.  Both kinds weigh
the same.  Labelled documents are projected to a latent-semantic space; their
vectors are broadcast, every document is compared with all of them, and its
nearest ones vote with their cosine as weight.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurisk.llm.common import lowest_hashes

#: Documents that are learnt from or scored at once; more would only need more memory.
_BLOCK = 256


def _classes() -> np.ndarray:
    """A small number for each byte: its character class."""
    kind = np.zeros(256, np.int64)
    groups = [" ", "\t\n\x0b\f\r", string.digits, string.ascii_uppercase, string.ascii_lowercase]
    for n, letters in enumerate([*groups, *string.punctuation], 1):
        kind[[ord(c) for c in letters]] = n
    kind[128:192], kind[192:] = kind.max() + 1, kind.max() + 2
    return kind


_CLASS = _classes()
_CLASSES = int(_CLASS.max()) + 1
_FORMS = _CLASSES**2 + 2
#: Terms that words are hashed to.
_WORDS = 1024
TERMS = _FORMS + _WORDS


def terms(text: str | None) -> np.ndarray:
    """Logarithms of how often each term occurs in the whole text; words count in any case."""
    data = (text or "").encode("utf-8", "replace")
    kinds = _CLASS[np.frombuffer(data, np.uint8)]
    counts = np.zeros(TERMS, np.float32)
    counts[: _FORMS - 2] = np.bincount(kinds[:-1] * _CLASSES + kinds[1:], minlength=_FORMS - 2)
    words, lines = np.fromiter(map(crc32, data.lower().split()), np.int64), data.split(b"\n")
    counts[_FORMS - 2] = (words[1:] == words[:-1]).sum()
    counts[_FORMS - 1] = len(lines) - len(set(lines))
    counts[_FORMS:] = np.bincount(words % _WORDS, minlength=_WORDS)
    return np.log1p(counts).astype(np.float16)


def _matrix(texts: list) -> np.ndarray:
    return np.array([terms(t) for t in texts], np.float32).reshape(-1, TERMS)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted terms, in which forms and words have the same length."""
    rows = counts * weights
    return np.hstack([_unit(rows[:, :_FORMS]), _unit(rows[:, _FORMS:])])


def _leading(products: np.ndarray, size: int, rounds: int = 60) -> np.ndarray:
    """The ``size`` leading eigenvectors of a symmetric matrix, largest first.

    Subspace iteration over twice as many vectors; a full decomposition would take
    several times the memory of ``products``.
    """
    start = np.random.default_rng(0).standard_normal((len(products), min(2 * size, len(products))))
    space = np.linalg.qr(start.astype(products.dtype))[0]
    for _ in range(rounds):
        space = np.linalg.qr(products @ space)[0]
    turned = np.linalg.eigh(space.T @ products @ space)[1]
    return space @ turned[:, ::-1][:, :size]


@dataclass
class QualityModel:
    """Labelled documents in the latent space, and the way into it."""

    weights: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int = 5

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray, dimensions: int = 48, neighbours: int = 5):
        if not len(labels):
            return cls(*np.zeros((3, 0)), labels)
        seen = (counts > 0).sum(axis=0)
        weights = (np.log((1 + len(counts)) / (1 + seen)) + 1).astype(np.float32)

        def blocks():
            for at in range(0, len(counts), _BLOCK):
                yield _weighted(counts[at : at + _BLOCK].astype(np.float32), weights)

        # The right singular vectors, by way of the terms' products: a fraction of the memory.
        products = np.zeros((len(weights), len(weights)), np.float32)
        for rows in blocks():
            products += rows.T @ rows
        basis = _leading(products, dimensions)
        vectors = np.vstack([_unit(rows @ basis) for rows in blocks()])
        return cls(weights, basis, vectors, labels.astype(float), min(neighbours, len(labels)))

    def score(self, texts: list) -> np.ndarray:
        """The labels of the nearest documents, weighted by cosine; 0 for empty texts."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        out = np.zeros(len(texts))
        for at in range(0, len(texts), _BLOCK):
            counts = _matrix(texts[at : at + _BLOCK])
            rows = _unit(_weighted(counts, self.weights) @ self.basis)
            cosine = rows @ self.vectors.T
            near = np.argpartition(-cosine, self.neighbours - 1, axis=1)[:, : self.neighbours]
            weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 0)
            out[at : at + _BLOCK] = (weight * self.labels[near]).sum(axis=1) / np.maximum(weight.sum(axis=1), 1e-12)
        return np.clip(out, 0, 1)


def is_held_out(doc_id: str) -> Column:
    """Every fifth document by the CRC-32 of its id; never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> QualityModel:
    """Learn from at most ``sample`` labelled documents that are not held out.

    ``sample`` bounds what is broadcast; the documents are those whose ids hash
    lowest.  A document labelled more than once counts as its lowest label, and of
    rows that share an id one is learnt from.  A model that found nothing to learn
    from gives every text a score of 0.5.
    """
    known = (
        labels.where("quality is not null and doc_id is not null")
        .where(~is_held_out("doc_id"))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .checkpoint()
    )
    known = lowest_hashes(known, "doc_id", size=sample)

    @F.pandas_udf("binary")
    def packed(text: pd.Series) -> pd.Series:
        return pd.Series([terms(t).tobytes() for t in text])

    sampled = docs.join(F.broadcast(known), "doc_id").select("doc_id", "quality", packed("text").alias("terms"))
    rows = sampled.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.min("terms").alias("terms")).collect()
    counts = np.array([np.frombuffer(r["terms"], np.float16) for r in rows])
    return QualityModel.fit(counts, np.array([r["quality"] for r in rows]))


def with_scores(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """``docs`` with a column ``name``: the quality of each whole text, from 0 to 1.

    Null and empty texts score 0 if the model has learnt anything.  A column of that name is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def of(text: pd.Series) -> pd.Series:
        return pd.Series(sent.value.score(text.tolist()))

    return docs.withColumn(name, of("text"))
