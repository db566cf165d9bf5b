"""Toxicity of documents by a support vector machine over a gapped-subsequence string kernel.

The kernel compares two words by the four-letter subsequences they share, each
weighted down by the gaps it spans, so an insult is still recognised with
letters inserted, left out between others or replaced by look-alike digits.
Words are mapped to their kernel values with a set of landmark words (Nyström
approximation), and a linear machine is trained on those.

The trained function is linear in the subsequences, too.  It is folded into
one weight per subsequence, so whole texts are scored exactly with a few table
look-ups per letter.
"""

import itertools
import unicodedata
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import add_columns

LETTERS = 32
CODES = LETTERS ** 4
DECAY = 0.6
#: Offsets of the letters of a subsequence that spans up to six places.
OFFSETS = [(a, b, c) for a, b, c in itertools.combinations(range(1, 6), 3)]
LANDMARKS = 240
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
DROPPED = 255


class Alphabet:
    """Maps texts to rows of small letter numbers: 0 between words, 1 to 26 Latin letters without accents, then others."""

    def __init__(self):
        self.table = np.full(0x110000, DROPPED, np.uint8)
        self.table[0x3000:] = 27 + np.arange(0x110000 - 0x3000) % 5
        for code in range(0x3000):
            char = chr(code)
            base = LOOKALIKES.get(char) or unicodedata.normalize("NFKD", char)[:1].lower()
            if char.isspace():
                self.table[code] = 0
            elif "a" <= base <= "z":
                self.table[code] = ord(base) - 96
            elif char.isalpha():
                self.table[code] = 27 + code % 5

    def letters(self, text: str | None) -> np.ndarray:
        """Signs inside words are left out, and letters that stand alone one after the other are joined to a word."""
        x = self.table[np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)]
        x = np.concatenate([[0], x[x != DROPPED], [0]]).astype(np.uint8)
        x = x[np.append(True, (x[1:] != 0) | (x[:-1] != 0))]
        if len(x) > 4:
            gap = x == 0
            lone = np.zeros(len(x), bool)
            lone[2:-2] = gap[2:-2] & gap[:-4] & gap[4:]
            x = x[~lone]
        return x


def subsequences(x: np.ndarray) -> list[tuple[float, np.ndarray]]:
    """Per pattern of gaps its weight and the subsequence that starts at each place; -1 where a word ends inside."""
    n = len(x)
    padded = np.concatenate([x, np.zeros(5, np.uint8)]).astype(np.int32)
    ends = np.cumsum(padded == 0, dtype=np.int32)
    inside = {c: ends[c - 1:c - 1 + n] == ends[:n] for c in (3, 4, 5)}
    found, pairs = [], {a: padded[:n] * LETTERS + padded[a:a + n] for a in (1, 2, 3)}
    triples = {(a, b): pairs[a] * LETTERS + padded[b:b + n] for a, b, _ in OFFSETS}
    for a, b, c in OFFSETS:
        found.append((DECAY ** (c - 3), np.where(inside[c], triples[a, b] * LETTERS + padded[c:c + n], -1)))
    return found


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float
    calibration: np.ndarray

    def __post_init__(self):
        self.table = np.append(self.weights, np.float32(0))  # code -1 finds the zero at the end

    def word_scores(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decision value of every word and where it starts."""
        total = np.zeros(len(x), np.float32)
        for weight, codes in subsequences(x):
            total += np.float32(weight) * self.table[codes]
        starts = np.flatnonzero(x[:-1] == 0)
        starts = starts[x[starts + 1] != 0] if len(starts) else starts
        return (np.add.reduceat(total, starts) + self.bias if len(starts) else np.zeros(0, np.float32)), starts

    def features(self, x: np.ndarray) -> np.ndarray:
        """What a document's score depends on: its strongest words and its length."""
        top = np.sort(np.clip(self.word_scores(x)[0], -3, 3))[::-1][:2]
        return np.array([1, *top, *[-3] * (2 - len(top)), np.log1p(len(x)) / 10])

    def score(self, x: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(x) @ self.calibration, -30, 30))))


def word_vectors(words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' subsequences as sparse rows: word number, subsequence, weight."""
    rows, codes, weights = [], [], []
    for weight, found in subsequences(np.concatenate(words)):
        row = np.repeat(np.arange(len(words)), [len(w) for w in words])
        rows.append(row[found >= 0])
        codes.append(found[found >= 0])
        weights.append(np.full(len(codes[-1]), weight, np.float32))
    return np.concatenate(rows), np.concatenate(codes), np.concatenate(weights)


def kernel(words: list[np.ndarray], landmarks: list[np.ndarray]) -> np.ndarray:
    """Kernel values between words and landmarks."""
    rows, codes, weights = word_vectors(landmarks)
    used = np.unique(codes)
    dense = np.zeros((len(used) + 1, len(landmarks)), np.float32)
    np.add.at(dense, (np.searchsorted(used, codes), rows), weights)
    values = np.zeros((len(words), len(landmarks)), np.float32)
    for at in range(0, len(words), 2000):
        rows, codes, weights = word_vectors(words[at:at + 2000])
        place = np.searchsorted(used, codes)
        hit = used[np.minimum(place, len(used) - 1)] == codes
        order = rows[hit]
        if len(order):
            by_row = np.argsort(order, kind="stable")
            starts = np.flatnonzero(np.diff(order[by_row], prepend=-1))
            products = dense[place[hit][by_row]] * weights[hit][by_row, None]
            values[at + order[by_row][starts]] = np.add.reduceat(products, starts)
    return values


def train_machine(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps; the last feature is the bias."""
    w = np.zeros(features.shape[1])
    keep = ridge * np.diag(np.append(np.ones(len(w) - 1), 1e-3))
    for _ in range(15):
        active = labels * (features @ w) < 1
        f, c = features[active], weights[active, None]
        new = np.linalg.solve(f.T @ (c * f) + keep, f.T @ (c[:, 0] * labels[active]))
        done = np.allclose(new, w, atol=1e-4)
        w = new
        if done:
            break
    return w


def calibrate(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps."""
    w = np.zeros(features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        gradient = features.T @ (labels - p) - 0.05 * w
        w = w + np.linalg.solve(features.T @ (features * (p * (1 - p))[:, None]) + 0.05 * np.eye(len(w)), gradient)
    return w


def fit(texts: list[str], labels: np.ndarray, rounds: int = 2, seed: int = 5) -> ToxicityModel:
    """Trains on the sentences of labelled texts.

    A sentence bears its document's label, but not every sentence of a toxic
    document is toxic.  So each is represented by its most suspicious word under the
    model so far, and of a toxic document only sentences that stand out count.
    The first model is how much more toxic than clean documents hold a subsequence.
    """
    alphabet, rng = Alphabet(), np.random.default_rng(seed)
    documents = [[alphabet.letters(s) for s in text.replace("\n", ". ").split(". ")] for text in texts]
    whole = [np.concatenate(d) for d in documents]
    seen = np.zeros((2, CODES), np.float32)
    for x, label in zip(whole, labels):
        codes = np.unique(np.concatenate([c[c >= 0] for _, c in subsequences(x)[:4]]))
        seen[int(label), codes] += 1
    clean, toxic = max(1, int((labels == 0).sum())), max(1, int((labels == 1).sum()))
    base = 4 * toxic / (toxic + clean)
    odds = np.log((seen[1] + base) / (toxic + 4)) - np.log((seen[0] + 4 - base) / (clean + 4))
    model = ToxicityModel(np.where(seen.sum(0) > 0, odds, 0).astype(np.float32), 0.0, np.zeros(4))
    for _ in range(rounds):
        words, signs, shares = [], [], []
        for x, label in zip(whole, labels):
            scores, starts = model.word_scores(x)
            if not len(scores):
                continue
            order = np.argsort(-scores)
            chosen = [order[0]] + [i for i in order[1:4] if label == 0 or scores[i] > 0.7 * scores[order[0]]]
            if label == 0:
                chosen += list(rng.choice(len(scores), min(4, len(scores))))
            for i in chosen:
                end = starts[i] + 1
                end += int(np.argmax(x[end:] == 0))
                words.append(np.append(x[starts[i]:end], [0]))
                signs.append(1 if label else -1)
                shares.append(1 / len(chosen))
        signs, shares = np.array(signs), np.array(shares)
        shares[signs > 0] *= shares[signs < 0].sum() / max(shares[signs > 0].sum(), 1e-9) * 0.5
        half = [rng.choice(np.flatnonzero(signs == s), min(LANDMARKS // 2, int((signs == s).sum())), replace=False) for s in (1, -1) if (signs == s).any()]
        landmarks = [words[i] for i in np.unique(np.concatenate(half))]
        own = kernel(landmarks, landmarks).astype(np.float64)
        scale = 1 / np.sqrt(np.maximum(np.diag(own), 1e-6))
        values, vectors = np.linalg.eigh(own * np.outer(scale, scale))
        good = values > 1e-4
        root = scale[:, None] * vectors[:, good] / np.sqrt(values[good])
        mapped = kernel(words, landmarks) @ root
        w = train_machine(np.column_stack([mapped, np.ones(len(mapped))]), signs, shares, ridge=1e-3 * shares.sum())
        rows, codes, weights = word_vectors(landmarks)
        folded = np.bincount(codes, weights * (root @ w[:-1])[rows], CODES)
        model = ToxicityModel(folded.astype(np.float32), float(w[-1]), np.zeros(4))
    model.calibration = calibrate(np.stack([model.features(x) for x in whole]), labels)
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
                   sample_per_label: int = 2500) -> ToxicityModel:
    """A model from ``docs`` and the labels, 0 or 1, that ``labels`` gives some of their ids.

    It is fitted in one task on about ``sample_per_label`` documents of each
    label, chosen by a hash of the id before any text is read; documents without a
    text and rows without an id or label are left out.  Without labelled documents of both
    kinds every document gets the same low score.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    sizes = {r.label: r.n for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    nothing = ToxicityModel(np.zeros(CODES, np.float32), 0.0, np.array([-3.0, 0, 0, 0]))
    if len(sizes) < 2:
        return nothing
    share = F.when(F.col("label") == 1, sample_per_label / sizes[1]).otherwise(sample_per_label / sizes[0])
    sample = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20) < share)
    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null").join(F.broadcast(sample), "id")
    odds = float(np.log(min(1, sample_per_label / sizes[0]) / min(1, sample_per_label / sizes[1])))

    def train(sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values(["id", "text", "label"])
        if sample["label"].nunique() < 2:
            return pd.DataFrame({"weights": [], "bias": [], "calibration": []})
        model = fit(sample["text"].tolist(), sample["label"].to_numpy())
        return pd.DataFrame({"weights": [model.weights.tobytes()], "bias": [model.bias], "calibration": [model.calibration.tolist()]})
    found = chosen.withColumn("all", F.lit(1)).groupBy("all").applyInPandas(train, "weights binary, bias double, calibration array<double>").collect()
    if not found:
        return nothing
    calibration = np.array(found[0].calibration)
    calibration[0] += odds
    return ToxicityModel(np.frombuffer(found[0].weights, np.float32), found[0].bias, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with score (0 to 1, higher is more likely toxic) and predicted (1 from a score of 0.5).

    Only the text is read, whole.  A null text scores like an empty one.  Columns
    of ``docs`` named score or predicted are replaced.
    """
    def start():
        alphabet = Alphabet()

        def compute(texts):
            scores = [model.score(alphabet.letters(t)) for t in texts]
            return scores, [int(s >= 0.5) for s in scores]
        return compute
    return add_columns(docs, text_column, "score double, predicted int", start, keep=keep)
