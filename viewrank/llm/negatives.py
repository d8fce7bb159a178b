"""Hard negatives for training embeddings: the best-scoring rows of other labels, below each positive.

The search is Fagin's threshold algorithm. Candidates lie in blocks, and each block keeps one list
of its rows for every dimension, sorted by that component. An anchor reads all lists at once, from the end that its own sign
makes the better one, and scores what it meets in full. What the lists still hide cannot score more than the components
last read add up to; once that bound falls below what is still wanted, the rest need not be read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewrank.session import materialize

# Candidates of a block: enough to be worth sorting, few enough for one task's memory.
MIN_BLOCK, MAX_BLOCK = 4096, 1 << 17
# Entries first read from each list, and how many times deeper each further reading goes.
FIRST_DEPTH, STRIDE = 16, 3
EVERYTHING = 1 << 62
FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"
FOUND_SCHEMA = pa.schema([(name.split()[0], pa.int64()) for name in FOUND.split(", ")])


class SortedLists:
    """The candidates of one block, with a sorted list for every dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids)  # so that of equal scores the lower row has the smaller id
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.lists = np.argsort(self.vectors, axis=0).T.astype(np.int32)
        self.most = np.abs(self.vectors).max(initial=0)

    def _scores(self, vectors: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        if self.most * np.abs(anchor).sum() < 2**53:
            return (vectors @ anchor).astype(np.int64)  # exact, as all sums are whole numbers below 2^53
        return vectors.astype(np.int64) @ anchor.astype(np.int64)

    def best(
        self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], keep: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, both ends included, the best ``keep`` allowed rows: (rows, scores)."""
        size = len(self.ids)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        none = np.empty(0, np.int64)
        found = [(none, none) for _ in windows]
        unseen, depth = allowed.copy(), 0
        while depth < size and unseen.any():
            to = min(STRIDE * depth or FIRST_DEPTH, size)
            falling, rising = self.lists[up, size - to : size - depth], self.lists[down, depth:to]
            met = np.zeros(size, bool)
            met[falling] = met[rising] = True
            # A component of zero adds nothing to a score, so an anchor of zeros has no list to read.
            rows = np.flatnonzero(met & unseen if len(up) + len(down) else unseen)
            unseen[rows] = False
            scores = self._scores(self.vectors.take(rows, axis=0), anchor)
            # What is not yet seen has at most the last read component in every dimension.
            last = np.zeros((1, len(anchor)))
            last[0, up], last[0, down] = self.vectors[falling[:, 0], up], self.vectors[rising[:, -1], down]
            bound, open_windows = self._scores(last, anchor)[0], False
            for i, (low, high) in enumerate(windows):
                held, held_scores = found[i]
                enough = held_scores[-1] if len(held) == keep else low
                more = np.flatnonzero((scores >= enough) & (scores <= high))
                if len(more):
                    held, held_scores = np.concatenate([held, rows[more]]), np.concatenate([held_scores, scores[more]])
                    order = np.lexsort((held, -held_scores))[:keep]
                    found[i] = held, held_scores = held[order], held_scores[order]
                open_windows |= bound >= (held_scores[-1] if len(held) == keep else low)
            if not open_windows:
                break
            depth = to
        return found


def _matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """Rows of numbers as a matrix; short rows are filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), max(width, lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Stretches of rows with the same block that are all candidates or all anchors."""
    for batch in batches:
        block, asks = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("block", "asks"))
        edges = np.flatnonzero((np.diff(block) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
        for start, stop in zip([0, *edges], [*edges, batch.num_rows]):
            if stop > start:
                yield int(block[start]), bool(asks[start]), batch.slice(start, stop - start)


def _joined(held: list[pa.RecordBatch]) -> SortedLists:
    parts = [_matrix(b.column("vector")) for b in held]
    width = max(p.shape[1] for p in parts)
    vectors = np.concatenate([np.pad(p, ((0, 0), (0, width - p.shape[1]))) for p in parts])
    return SortedLists(*(np.concatenate([b.column(n).to_numpy() for b in held]) for n in ("id", "label")), vectors)


def _search(rows: DataFrame, anchors: DataFrame, blocks: int, same_label: bool, keep: int) -> DataFrame:
    """The best rows of each block for every window of every anchor (:data:`FOUND`).

    ``rows`` has ``id, label, vector``; ``anchors`` also ``windows``, an array of ``low, high, positive_id,
    positive_score``. Each block goes to one task, which reads its candidates first and then answers the anchors as they stream past.
    """

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, lists = None, [], None
        for block, asks, part in _runs(batches):
            if block != at:
                at, held, lists = block, [], None
            if not asks:
                held.append(part)
                continue
            if not held:
                continue
            lists = lists or _joined(held)
            width = lists.vectors.shape[1]
            found = []
            for own, label, anchor, windows in zip(
                part.column("id").to_numpy(), part.column("label").to_numpy(), _matrix(part.column("vector"), width), part.column("windows").to_pylist()
            ):
                allowed = (lists.labels == label) & (lists.ids != own) if same_label else lists.labels != label
                spans = [(w["low"], w["high"]) for w in windows]
                for w, (which, scores) in zip(windows, lists.best(anchor[:width], allowed, spans, keep)):
                    found += [(own, w["positive_id"], w["positive_score"], lists.ids[i], s) for i, s in zip(which, scores)]
            columns = np.array(found, np.int64).reshape(-1, len(FOUND_SCHEMA)).T
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=FOUND_SCHEMA)

    candidates = rows.select(
        F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"), "id", "label", "vector"
    )
    asking = anchors.withColumns({"block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), "asks": F.lit(True)})
    both = candidates.unionByName(asking, allowMissingColumns=True)
    return both.repartitionById(blocks, "block").sortWithinPartitions("block", "asks").mapInArrow(answer, FOUND)


def _first(found: DataFrame, per: list[str], keep: int) -> DataFrame:
    order = Window.partitionBy(*per).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def scaled(vector: Column, scale: int) -> Column:
    """Components as whole numbers, ``floor(scale * x)``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def _window(low: Column, high: Column, positive_id: Column, positive_score: Column) -> Column:
    named = {"low": low, "high": high, "positive_id": positive_id, "positive_score": positive_score}
    return F.struct(*[value.cast("long").alias(name) for name, value in named.items()])


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    low_percent: int = 50,
    high_percent: int = 95,
    scale: int = 256,
) -> DataFrame:
    """Hard negatives of each anchor and positive: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, embedding, label``; ``is_anchor`` is a condition on ``vec_id``. Scores are inner products of
    components scaled to whole numbers, so that they are exact and ties are real; the smaller id goes first. An
    anchor's positives are its ``positives`` best rows of the same label. For each, the ``negatives`` best rows of another label
    follow whose score is ``low_percent`` to ``high_percent`` of the positive's, so none for a negative score.

    Rows with a null id, label or vector, or a null, infinite or NaN component take no part. Of rows
    with the same id the smallest by label and vector counts. Short vectors count as filled up with
    zeros. Scores must fit 64 bits. An empty table gives an empty result; other columns are not looked at.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = scaled(F.col("embedding"), scale)
    rows = materialize(
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), vector.alias("vector"))).alias("row"))
        .select(F.col("vec_id").alias("id"), "row.*", is_anchor.alias("is_anchor")),
        "vectors",
    )
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    total = rows.count()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, -(-total // min(max(-(-total // cores), MIN_BLOCK), MAX_BLOCK)))

    every_score = F.array(_window(F.lit(-EVERYTHING), F.lit(EVERYTHING), F.lit(0), F.lit(0)))
    best = _first(
        _search(rows, anchors.withColumn("windows", every_score), blocks, same_label=True, keep=positives),
        ["anchor_id"],
        positives,
    )
    # The lowest and highest whole score within the percentages.
    low = F.expr(f"-((-{low_percent} * score) div 100) + int((-{low_percent} * score) % 100 < 0)")
    high = F.expr(f"({high_percent} * score) div 100 - int(({high_percent} * score) % 100 < 0)")
    wanted = best.groupBy("anchor_id").agg(F.collect_list(_window(low, high, F.col("found_id"), F.col("score"))).alias("windows"))
    asking = materialize(anchors.join(wanted, F.col("id") == F.col("anchor_id")).drop("anchor_id"), "positives")
    found = _search(rows, asking, blocks, same_label=False, keep=negatives)
    return _first(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
