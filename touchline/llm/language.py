"""Language identification by nearest centroid.

A text is a vector of hashed character n-grams, weighted by TF-IDF and
normalised.  Every language has several centroids, found by clustering, since
one language may be written in several ways.  A text gets the language of the
most similar centroid; a text too far from all of them is rejected.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import add_columns, parts

FEATURES = 8192
CLUSTERS = 4
UNKNOWN = "und"


class Ngrams:
    """Counts of hashed 1- to 3-grams over letters, with everything between words as one space."""

    def __init__(self):
        self.letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)

    def count(self, text: str | None) -> np.ndarray | None:
        """None if the text is null or has no letter."""
        codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = self.letter[codes]
        if not letter.any():
            return None
        codes = np.where(letter, codes, 0)
        x = np.concatenate([[0], codes[np.append(True, letter[:-1]) | letter], [0]]).astype(np.uint32)
        one = x * np.uint32(2654435761)
        two = one[:-1] * np.uint32(31) + x[1:] * np.uint32(2246822519)
        three = two[:-1] * np.uint32(31) + x[2:] * np.uint32(3266489917)
        return np.bincount(np.concatenate([one, two, three]) >> np.uint32(19), minlength=FEATURES)


def weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit vectors of damped counts times inverse document frequencies."""
    vectors = np.log1p(counts, dtype=np.float32) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


@dataclass
class LanguageModel:
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray

    def predict(self, texts: list[str | None], ngrams: Ngrams) -> tuple[list, list, list]:
        """Language, similarity to its centroid and whether the text is rejected, per text."""
        counts = [ngrams.count(t) for t in texts]
        known = [i for i, c in enumerate(counts) if c is not None]
        names, scores, rejected = [UNKNOWN] * len(texts), [0.0] * len(texts), [True] * len(texts)
        for at in range(0, len(known) if self.languages else 0, 256):
            rows = known[at:at + 256]
            similar = weigh(np.stack([counts[i] for i in rows]), self.idf) @ self.centroids.T
            for i, best, row in zip(rows, similar.argmax(1), similar):
                names[i], scores[i] = self.languages[best], float(min(max(row[best], 0), 1))
                rejected[i] = bool(row[best] < self.least[best])
        return names, scores, rejected


def document_frequencies(docs: DataFrame, text_column: str) -> tuple[int, np.ndarray]:
    """Number of texts with letters and, per feature, in how many of them it occurs; over all of ``docs``."""
    def count(batches):
        ngrams, seen, total = Ngrams(), np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for part in parts(batch, text_column):
                for counts in filter(lambda c: c is not None, map(ngrams.count, part[text_column].to_pylist())):
                    seen += counts > 0
                    total += 1
        yield pa.RecordBatch.from_arrays([pa.array(range(FEATURES + 1), pa.int32()), pa.array([*seen, total])], names=["feature", "n"])
    rows = docs.select(text_column).mapInArrow(count, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect()
    values = np.zeros(FEATURES + 1, np.int64)
    for row in rows:
        values[row.feature] = row.n
    return int(values[-1]), values[:-1]


def cluster(vectors: np.ndarray, clusters: int, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: unit centroids and the similarity of each vector to its own.  Seeds are far apart."""
    centroids = vectors[:1]
    while len(centroids) < min(clusters, len(vectors)):
        centroids = np.concatenate([centroids, vectors[[(vectors @ centroids.T).max(1).argmin()]]])
    for _ in range(steps):
        nearest = (vectors @ centroids.T).argmax(1)
        sums = np.stack([vectors[nearest == k].sum(0) if (nearest == k).any() else centroids[k] for k in range(len(centroids))])
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids.astype(np.float32), vectors @ centroids.T


def rejection_level(labels: np.ndarray, known: np.ndarray, strange: np.ndarray) -> float:
    """The level from 0 to 1 that best parts texts whose language is learned from the same texts when it is left out.

    Both wrongly rejected and wrongly accepted texts count as shares of their language, so all languages count alike.
    """
    _, which, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    values, places = np.unique(np.minimum(np.concatenate([known, strange]), 1), return_inverse=True)
    below = [np.cumsum(np.bincount(p, 1 / sizes[which], len(values))) for p in np.split(places, 2)]
    wrong = np.concatenate([[0], below[0] - below[1]])[:-1]
    best = int(wrong.argmin())
    return float(values[max(best - 1, 0)] + values[best]) / 2


def calibrated(model: LanguageModel, held: DataFrame, alone: float) -> LanguageModel:
    """``model`` with its least similarities scaled by the level at which left-out languages are rejected.

    ``held`` has texts and labels that the centroids were not fitted on.  A
    language learned ``alone`` has no other to compare with and gets that level.
    """
    names, least = np.array(model.languages), np.maximum(model.least, 1e-9)

    def measure(batches):
        ngrams = Ngrams()
        for batch in batches:
            for part in parts(batch, "text"):
                rows = []
                for label, counts in zip(part["label"].to_pylist(), map(ngrams.count, part["text"].to_pylist())):
                    if counts is not None and (others := names != label).any():
                        similar = weigh(counts, model.idf) @ model.centroids.T
                        best, other = similar.argmax(), np.where(others, similar, -1).argmax()
                        rows.append((label, float(similar[best] / least[best]), float(similar[other] / least[other])))
                columns = list(zip(*rows)) or [()] * 3
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.float64()))],
                                                 names=["label", "known", "strange"])
    rows = held.select(F.col("label").cast("string").alias("label"), "text").mapInArrow(measure, "label string, known double, strange double").collect()
    level = rejection_level(*map(np.array, zip(*rows))) if rows else alone
    return LanguageModel(model.idf, model.centroids, model.languages, model.least * level)


def learn_languages(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang",
                    sample_per_language: int = 1500, slack: float = 0.25) -> LanguageModel:
    """Learns from all rows that have a text and a label.

    Document frequencies cover every row.  The clusters of each language are
    fitted on four fifths of about ``sample_per_language`` rows, chosen by a hash
    of the id.  A text is rejected if its similarity is below a share of the least
    that a hundredth of its cluster's own sample has.  The share is chosen on the
    last fifth, by leaving out one language in turn; it is ``slack`` if only one
    language is learned.
    """
    labelled = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(label_column).alias("label")
                               ).where("text is not null and label is not null")
    total, seen = document_frequencies(labelled, "text")
    idf = (np.log((1 + total) / (1 + seen)) + 0.1).astype(np.float32)
    sizes = {r.label: r.n for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    empty = LanguageModel(idf, np.zeros((0, FEATURES), np.float32), [], np.zeros(0))
    if not sizes:
        return empty
    share = F.create_map(*(F.lit(x) for label, n in sizes.items() for x in (label, sample_per_language / n)))
    chosen = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20) < share[F.col("label")]).withColumn(
        "held", F.pmod(F.xxhash64("id", F.lit("held")), F.lit(5)) == 0)

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        ngrams = Ngrams()
        rows = rows if rows["held"].all() else rows[~rows["held"]]
        counts = [c for c in map(ngrams.count, rows["text"]) if c is not None]
        if not counts:
            return pd.DataFrame({"label": [], "centroid": [], "least": []})
        vectors = np.concatenate([weigh(np.stack(counts[i:i + 256]), idf) for i in range(0, len(counts), 256)])
        centroids, similar = cluster(vectors, CLUSTERS)
        nearest = similar.argmax(1)
        least = [float(np.quantile(similar[nearest == k, k], 0.01)) if (nearest == k).any() else 0.0 for k in range(len(centroids))]
        return pd.DataFrame({"label": key[0], "centroid": [c.tobytes() for c in centroids], "least": least})
    fitted = chosen.groupBy("label").applyInPandas(fit, "label string, centroid binary, least double").orderBy("label", "centroid").collect()
    if not fitted:
        return empty
    model = LanguageModel(idf, np.stack([np.frombuffer(r.centroid, np.float32) for r in fitted]),
                          [r.label for r in fitted], np.array([r.least for r in fitted]))
    return calibrated(model, chosen.where("held"), slack)


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with lang_pred, score (cosine similarity, 0 to 1) and rejected.

    A null text or one without letters is ``und``, has score 0 and is rejected;
    so is everything when the model has learned no language.  Columns of
    ``docs`` with these names are replaced, and no column but the text is used.
    """
    def start():
        return lambda texts, ngrams=Ngrams(): model.predict(texts, ngrams)
    return add_columns(docs, text_column, "lang_pred string, score double, rejected boolean", start, keep=keep)
