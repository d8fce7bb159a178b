"""A quality score from how well a text compresses with dictionaries of good and of bad text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from viewrank.llm.columns import without

# Texts are compressed in pieces of this many bytes, so that the dictionary, not the text's own
# beginning, explains every part of a long text.
PIECE_BYTES = 4096
DICTIONARY_BYTES = 64 * 1024
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the logistic curve that turns the size difference into a probability.

    Without examples of both labels there are no dictionaries, and every text
    scores the share of good examples (one half without any).
    """

    good: bytes
    bad: bytes
    slope: float
    intercept: float


class SizeDifference:
    """How much smaller a text gets with the good dictionary than with the bad one, from -1 to 1."""

    def __init__(self, good: bytes, bad: bytes):
        self._good, self._bad = (
            zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(d), write_content_size=False) for d in (good, bad)
        )

    def __call__(self, text: str | None) -> float:
        data = (text or "").encode("utf-8", "surrogatepass")
        good = bad = 0
        for start in range(0, len(data), PIECE_BYTES):
            piece = data[start : start + PIECE_BYTES]
            good += len(self._good.compress(piece))
            bad += len(self._bad.compress(piece))
        return (bad - good) / (bad + good) if data else 0.0


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    made = zstandard.ZstdCompressionDict(content)
    made.precompute_compress(level=LEVEL)
    return made


def _build_dictionary(texts: list[bytes]) -> bytes:
    """The segments that recur most in ``texts``; for a few short texts, the texts themselves."""
    pieces = [t[i : i + PIECE_BYTES] for t in texts for i in range(0, len(t), PIECE_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[:DICTIONARY_BYTES]


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the most likely logistic curve, held back slightly so that separable data converge."""
    scale = float(np.abs(x).max()) or 1.0
    design = np.column_stack([x / scale, np.ones_like(x)])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ w))
        gradient = design.T @ (p - y) + 1e-2 * w
        curvature = (design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0] / scale), float(w[1])


def train_quality_model(
    docs: DataFrame, labels: DataFrame, per_label: int = 1500, max_text_bytes: int = 32 * 1024
) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) and the texts of ``docs``.

    The fit needs only a bounded sample: at most ``per_label`` labelled documents of each
    label, picked by a hash of their id, less those over ``max_text_bytes``. Two of three build the
    dictionaries, the third calibrates the curve. Null labels, null ids and empty texts
    teach nothing; repeated labels count once.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    picked = None
    for label in (0, 1):
        part = usable.where(F.col("quality") == label).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        picked = part if picked is None else picked.unionByName(part)
    rows = (
        docs.select("doc_id", "text")
        .where(F.octet_length("text").between(1, max_text_bytes))
        .join(picked, "doc_id")
        .select("quality", F.xxhash64("doc_id", "text").alias("order"), "text")
        .collect()
    )
    rows.sort(key=lambda r: r.order)
    texts = {k: [r.text.encode("utf-8", "surrogatepass") for r in rows if r.quality == k] for k in (0, 1)}
    if not texts[0] or not texts[1]:
        share = len(texts[1]) / len(rows) if rows else 0.5
        share = min(max(share, 0.01), 0.99)
        return QualityModel(b"", b"", 0.0, float(np.log(share / (1 - share))))
    held = {k: t[::3] if len(t) >= 3 else t for k, t in texts.items()}
    built = {k: [x for i, x in enumerate(t) if i % 3] if len(t) >= 3 else t for k, t in texts.items()}
    good, bad = _build_dictionary(built[1]), _build_dictionary(built[0])
    difference = SizeDifference(good, bad)
    x = np.array([difference(t.decode("utf-8", "surrogatepass")) for k in (0, 1) for t in held[k]])
    y = np.array([k for k in (0, 1) for _ in held[k]], dtype=float)
    return QualityModel(good, bad, *_fit_logistic(x, y))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is good.

    Whole texts are scored, in pieces. Null and empty texts get the score of a text that
    neither dictionary explains better. An input column named ``score`` is replaced.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        difference = SizeDifference(model.good, model.bad) if model.good else lambda _: 0.0
        x = np.array([difference(t.as_py()) for t in texts], dtype=float)
        return pa.array(1 / (1 + np.exp(-(model.slope * x + model.intercept))), pa.float64())

    return without(docs, ("score",)).withColumn("score", score(F.col("text").cast("string")))
