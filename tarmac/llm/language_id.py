"""Language of a text from averaged embeddings of hashed subwords and a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.batches import map_batches
from tarmac.llm.words import LOWER

#: Subwords are runs of three bytes, hashed into BUCKETS embeddings of DIMENSIONS numbers.
BUCKETS = 1 << 12
DIMENSIONS = 16
#: Texts of each language that a model is fitted on, and that its confidence is calibrated on.
TRAIN_TEXTS = 400
CALIBRATION_TEXTS = 200
#: Part of the texts in known languages that rejection may cost.
REJECTED = 0.005
#: Calibration texts without which no text is rejected.
ENOUGH = 50
UNKNOWN = "und"


def subword_shares(text: str) -> np.ndarray:
    """How the subwords of a text are spread over the buckets."""
    data = LOWER.astype(np.uint32)[np.frombuffer(f" {text} ".encode("utf-8", "surrogatepass"), np.uint8)]
    hashed = (data[:-2] * np.uint32(0x01000193) ^ data[1:-1]) * np.uint32(0x01000193) ^ data[2:]
    hashed = (hashed * np.uint32(0x9E3779B1)) >> np.uint32(32 - 12)
    return (np.bincount(hashed, minlength=BUCKETS) / len(hashed)).astype(np.float32)


@dataclass
class Model:
    """``weights`` has the product of embeddings and output layer: a row per bucket, a column per language.

    ``usual`` has the logarithms of each language's mean shares, by which texts in no known language are told.
    """

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    usual: np.ndarray
    sharpness: float = 1.0
    threshold: float = -np.inf

    def probabilities(self, shares: np.ndarray) -> np.ndarray:
        logits = self.sharpness * (shares @ self.weights + self.bias)
        odds = np.exp(logits - logits.max(axis=-1, keepdims=True))
        return odds / odds.sum(axis=-1, keepdims=True)

    def familiarity(self, shares: np.ndarray, language: np.ndarray | int) -> np.ndarray:
        """How usual the subwords of texts are in a language: a mean log-likelihood."""
        return (shares * self.usual[language]).sum(axis=-1)


def fit(shares: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 60, rate: float = 20.0) -> Model:
    """Stochastic gradient descent on the cross entropy, in batches of 32 texts."""
    rng = np.random.default_rng(7)
    embeddings = rng.normal(0, 0.5, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output = rng.normal(0, 0.5, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = rng.permutation(len(labels))
        for i in range(0, len(order), 32):
            batch = order[i : i + 32]
            mean = shares[batch] @ embeddings
            logits = mean @ output + bias
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(batch)), labels[batch]] -= 1
            error /= len(batch)
            embeddings -= step * (shares[batch].T @ (error @ output.T))
            output -= 0.05 * step * (mean.T @ error)
            bias -= 0.05 * step * error.sum(axis=0)
    means = np.stack([shares[labels == i].mean(axis=0) if (labels == i).any() else np.zeros(BUCKETS) for i in range(len(languages))])
    return Model(languages, embeddings @ output, bias, np.log(means + 1e-3).astype(np.float32))


def calibrate(model: Model, shares: np.ndarray, labels: np.ndarray) -> Model:
    """Choose the sharpness with the least loss on unseen texts, then the rejection threshold.

    The threshold is the familiarity that all but REJECTED of those texts reach, one at least, as a single odd text
    says little.  Confidence would not do: a text in an unknown language often lies clearly nearest to one known language.
    With fewer than ENOUGH texts nothing is rejected.
    """

    def loss(sharpness: float) -> float:
        model.sharpness = sharpness
        right = model.probabilities(shares)[np.arange(len(labels)), labels]
        return -np.log(np.maximum(right, 1e-9)).mean()

    if len(labels):
        model.sharpness = min(np.geomspace(0.1, 10, 41), key=loss)
    if len(labels) >= ENOUGH:
        best = model.probabilities(shares).argmax(axis=1)
        model.threshold = float(np.sort(model.familiarity(shares, best))[max(int(REJECTED * len(labels)), 1)])
    return model


def train(labelled: DataFrame) -> Model | None:
    """Fit a model on a bounded sample of ``labelled`` (doc_id, text, lang); None if nothing is labelled.

    At most TRAIN_TEXTS + CALIBRATION_TEXTS texts of each language reach the driver, as bucket
    shares of fixed size, chosen by a hash of their id.  Null labels and texts are left out.
    """
    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = usable.select("doc_id", "lang").withColumn("rank", F.row_number().over(by_hash))
    chosen = chosen.where(F.col("rank") <= TRAIN_TEXTS + CALIBRATION_TEXTS).select("doc_id", "rank")

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = [subword_shares(text.as_py()).astype(np.float16).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), batch.column("rank"), pa.array(shares, pa.binary())], ["lang", "rank", "shares"]
            )

    sample = usable.join(F.broadcast(chosen), "doc_id").select("lang", "rank", "text")
    rows = map_batches(sample, featurise, "lang string, rank int, shares binary").orderBy("lang", "rank", "shares").collect()
    if not rows:
        return None
    languages = sorted({row.lang for row in rows})
    shares = np.stack([np.frombuffer(row.shares, np.float16) for row in rows]).astype(np.float32)
    labels = np.array([languages.index(row.lang) for row in rows])
    # Every third text calibrates, so small samples have both parts too.
    held = np.array([row.rank % 3 == 0 for row in rows])
    return calibrate(fit(shares[~held], labels[~held], languages), shares[held], labels[held])


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """Language of every whole text: doc_id, lang_pred, score (its probability), accepted.

    Texts that are null or have no letter get ``und``, score 0, and are not accepted; so does every
    text if there is no model.  Others are accepted if their familiarity reaches the model's threshold.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores, accepted = [], [], []
            for text, has_letter in zip(batch.column("text"), batch.column("has_letter")):
                best, score, fits = UNKNOWN, 0.0, False
                if model and has_letter.as_py():
                    shares = subword_shares(text.as_py())
                    odds = model.probabilities(shares)
                    best, score = model.languages[int(odds.argmax())], float(odds.max())
                    fits = bool(model.familiarity(shares, int(odds.argmax())) >= model.threshold)
                languages.append(best)
                scores.append(score)
                accepted.append(fits)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                ["doc_id", "lang_pred", "score", "accepted"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    return map_batches(rows, predict, "doc_id long, lang_pred string, score double, accepted boolean")
