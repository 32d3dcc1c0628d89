"""Document quality by attention over passages (multiple-instance learning).

Every passage of a text is encoded; gated attention, learned from document labels alone,
weighs the passages; and the weighted sum of their codes is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Code points in a passage.
PASSAGE = 1000


def _byte_classes() -> np.ndarray:
    """For each byte, a row with a 1 at its class."""
    known = [range(97, 123), range(65, 91), range(48, 58), b" ", b"\n", b".,;:'\"-", b"!?", range(128, 256)]
    table = np.zeros((256, len(known) + 1))
    for at, members in enumerate(known):
        table[list(members), at] = 1
    table[table.sum(1) == 0, -1] = 1
    return table


CLASSES = _byte_classes()


def passage_features(text: str) -> np.ndarray:
    """A row for each passage: shares of byte classes, and how varied and how long its words are."""
    rows = []
    for start in range(0, len(text) or 1, PASSAGE):
        passage = text[start:start + PASSAGE]
        data = np.frombuffer(passage.encode(), np.uint8)
        words = passage.split()
        n = len(words) or 1
        repeats = sum(map(str.__eq__, words, words[1:])) / n
        rows.append((*(np.bincount(data, minlength=256) @ CLASSES / (len(data) or 1)), len(set(words)) / n, repeats,
                     n / (len(passage) or 1), np.log1p(len(passage)), np.log1p(len(text)), float(not words)))
    return np.array(rows)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Passage encoder, gated attention and output weights, with the inputs' mean and spread."""

    mean: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """``x`` holds the passages of all texts, ``starts`` each text's first row."""
        w, of = self.weights, np.repeat(np.arange(len(starts)), np.diff([*starts, len(x)]))
        code = np.tanh(x @ w["code"] + w["code0"])
        value, gate = np.tanh(code @ w["value"]), _sigmoid(code @ w["gate"])
        raw = (value * gate) @ w["mix"]
        share = np.exp(raw - np.maximum.reduceat(raw, starts)[of])
        share /= np.add.reduceat(share, starts)[of]
        whole = np.add.reduceat(share[:, None] * code, starts)
        return {"of": of, "code": code, "value": value, "gate": gate, "share": share, "whole": whole,
                "score": _sigmoid(whole @ w["out"] + w["out0"])}

    def gradient(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss over the texts."""
        w, f = self.weights, self.forward(x, starts)
        miss = (f["score"] - labels) / len(labels)
        whole = (miss[:, None] * w["out"])[f["of"]]
        by_share = (f["code"] * whole).sum(1)
        by_raw = f["share"] * (by_share - np.add.reduceat(f["share"] * by_share, starts)[f["of"]])
        value = (by_raw[:, None] * w["mix"]) * f["gate"] * (1 - f["value"] ** 2)
        gate = (by_raw[:, None] * w["mix"]) * f["value"] * f["gate"] * (1 - f["gate"])
        code = (f["share"][:, None] * whole + value @ w["value"].T + gate @ w["gate"].T) * (1 - f["code"] ** 2)
        return {"code": x.T @ code, "code0": code.sum(0), "value": f["code"].T @ value, "gate": f["code"].T @ gate,
                "mix": (f["value"] * f["gate"]).T @ by_raw, "out": f["whole"].T @ miss, "out0": miss.sum()}

    def score(self, texts: list[str]) -> np.ndarray:
        bags = [passage_features(text) for text in texts]
        starts = np.cumsum([0, *map(len, bags)])[:-1]
        return self.forward((np.concatenate(bags) - self.mean) / self.spread, starts)["score"]


def train(bags: list[np.ndarray], labels: np.ndarray, steps: int = 400, width: int = 16, rate: float = 0.02,
          decay: float = 1e-4) -> AttentionModel:
    """Fit by Adam on all bags at once; the start values are fixed, so equal bags give an equal model."""
    x, starts = np.concatenate(bags), np.cumsum([0, *map(len, bags)])[:-1]
    rng, n = np.random.default_rng(0), x.shape[1]
    shapes = {"code": (n, width), "code0": (width,), "value": (width, width), "gate": (width, width), "mix": (width,),
              "out": (width,), "out0": ()}
    model = AttentionModel(x.mean(0), x.std(0) + 1e-3, {k: rng.normal(0, 0.3, s) if s else np.zeros(s) for k, s in shapes.items()})
    x = (x - model.mean) / model.spread
    first, second = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    for step in range(1, steps + 1):
        for k, g in model.gradient(x, starts, labels).items():
            g = g + decay * model.weights[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            spread = np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8
            model.weights[k] = model.weights[k] - rate * first[k] / (1 - 0.9 ** step) / spread
    return model


def fit(documents: DataFrame, labels: DataFrame, max_labelled: int = 12_000) -> AttentionModel:
    """Learn from ``labels`` (``doc_id, quality``), of which at most ``max_labelled`` rows are used.

    The rows with the smallest hashes of doc_id are taken.  Null labels are left out, and a
    null text counts as empty.  With no labelled document every text scores 0.5.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_labelled))

    def features(batches):
        for batch in batches:
            bags = [passage_features(text) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([b.astype("<f4").tobytes() for b in bags], pa.binary()), batch.column(1)],
                                             ["bag", "quality"])

    rows = (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
            .select("text", F.col("quality").cast("double").alias("quality"))
            .mapInArrow(features, "bag binary, quality double").collect())
    width = passage_features("").shape[1]
    rows = sorted((bytes(r["bag"]), r["quality"]) for r in rows)  # the same order whatever task ends first
    bags = [np.frombuffer(bag, "<f4").reshape(-1, width).astype(float) for bag, _ in rows]
    return train(bags or [np.zeros((1, width))], np.array([q for _, q in rows] or [0.5]), steps=400 if bags else 0)


def score(documents: DataFrame, model: AttentionModel) -> DataFrame:
    """The documents with a column ``score`` from 0 to 1; the higher, the likelier the good label.

    Every row is scored by its whole text alone; a null text counts as empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(shared.value.score(list(batch)) if len(batch) else [], dtype="float64")

    return documents.withColumn("score", run(F.coalesce("text", F.lit(""))))
