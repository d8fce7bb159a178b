"""Removing passages that repeat across documents, found as runs of sentences and as long runs of words.

A passage of ``PASSAGE_WORDS`` words can hold fewer whole sentences than a run. Each of them then has
so many of the passage's words before or after it that it makes up more than half of the passage with them.
So such sentences are also looked up together with the words on either side.
"""

from __future__ import annotations

import re
from itertools import accumulate, chain

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from viewrank.session import materialize

# A sentence ends after closing punctuation before white space, or with its line.
_SENTENCE = re.compile(r"\S(?:[^\n]*?[.!?]+(?=\s)|[^\n]*)")
# Repeated passages of this length lose every whole sentence, however few they hold.
PASSAGE_WORDS = 51
_CUT_ARROW = pa.struct(
    [
        ("first_doc_ids", pa.list_(pa.int64())),
        ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ("text", pa.string()),
    ]
)


def sentences(text: str) -> list[tuple[int, int]]:
    """Start and end of every sentence of a text."""
    return [m.span() for m in _SENTENCE.finditer(text)]


def run_hashes(text: str | None, run: int) -> list[tuple[int, int, int]]:
    """First sentence, number of sentences and hash of all that is looked up, without regard to case and white space.

    That is every ``run`` consecutive sentences, and each sentence with its neighbouring words where
    ``PASSAGE_WORDS`` words around it can hold fewer than ``run`` whole ones.
    """
    text = text or ""
    own, words, starts = [], [], [0]
    for a, b in sentences(text):
        sentence = text[a:b].lower().split()
        own.append(xxhash.xxh64_digest(_joined(sentence)))
        words += sentence
        starts.append(len(words))
    found = [(i, run, xxhash.xxh3_64_intdigest(b"".join(own[i : i + run])) - (1 << 63)) for i in range(len(own) - run + 1)]
    for i in range(len(own)):
        near = range(max(i - run + 1, -1), i)
        if all(starts[min(a + run + 1, len(own))] - starts[max(a, 0)] < PASSAGE_WORDS for a in near):
            continue
        start, end = starts[i], starts[i + 1]
        size = max(end - start, (PASSAGE_WORDS + end - start + 1) // 2)
        # The seed keeps apart the sentences at the two ends of the same words.
        if start + size <= len(words):
            found.append((i, 1, xxhash.xxh3_64_intdigest(_joined(words[start : start + size]), 1) - (1 << 63)))
        if end - start < size <= end:
            found.append((i, 1, xxhash.xxh3_64_intdigest(_joined(words[end - size : end]), 2) - (1 << 63)))
    return found


def _joined(words: list[str]) -> bytes:
    return " ".join(words).encode("utf-8", "surrogatepass")


def cut_runs(text: str, runs: list[dict], min_words: int) -> dict:
    """``text`` less the stretches that ``runs`` cover, those of fewer than ``min_words`` words excepted.

    ``runs`` has the first sentence of each repeated run (``at``), its number of sentences (``n``) and the
    document that keeps it (``first``).
    """
    bounds = sentences(text)
    keeper = {i + j: r["first"] for r in runs for i in [r["at"]] for j in range(r["n"])}
    stretches: list[list[int]] = []
    for i in sorted(keeper):
        if stretches and stretches[-1][-1] == i - 1:
            stretches[-1].append(i)
        else:
            stretches.append([i])
    kept, removed, keepers, at = [], [], set(), 0
    for stretch in stretches:
        start, end = bounds[stretch[0]][0], bounds[stretch[-1]][1]
        if len(text[start:end].split()) < min_words:
            continue
        kept.append(text[at:start])
        removed.append({"start": start, "end": end})
        keepers |= {keeper[i] for i in stretch}
        at = end
    keepers = sorted(keepers, key=lambda k: (k is None, k or 0))
    return {"first_doc_ids": keepers, "removed": removed, "text": "".join([*kept, text[at:]])}


def remove_repeated_spans(docs: DataFrame, run: int = 3, min_words: int = 20) -> DataFrame:
    """The documents of ``docs`` that lose sentences: ``doc_id, first_doc_ids, removed, text``.

    Every run of ``run`` consecutive sentences is looked up among all runs of all documents, and so is
    every sentence that can be in a passage of ``PASSAGE_WORDS`` words with fewer whole ones. The first
    place that has it, by smallest ``doc_id`` and then position, keeps it; everywhere else its sentences are removed,
    in the same document too. A single sentence thus goes only with more than ``PASSAGE_WORDS / 2`` repeated words. Stretches of fewer than ``min_words`` words stay, since a few
    very short sentences recur by chance. ``removed`` lists the stretches in code points, ``text`` is what is left,
    and ``first_doc_ids`` names the documents that keep the passages.

    Sentences end with their line, so a passage is found where its lines break alike. Null and empty texts lose nothing. A null ``doc_id`` comes
    after every number. Rows with equal id and text are one document and lose the same sentences.
    Other columns are not looked at.
    """

    @arrow_udf("array<struct<at:int,n:int,run_hash:bigint>>")
    def hashes(texts: pa.Array) -> pa.Array:
        found = [run_hashes(t.as_py(), run) for t in texts]
        ends = pa.array(accumulate(map(len, found), initial=0), pa.int32())
        columns = list(zip(*chain.from_iterable(found))) or [(), (), ()]
        fields = [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int64()))]
        return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, ["at", "n", "run_hash"]))

    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key", "at")
    runs = materialize(
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("text_key"),
            F.inline(hashes(F.col("text").cast("string"))),
        ),
        "sentence-runs",
    )
    repeated = materialize(
        runs.groupBy("run_hash")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where("first != last")
        .select("run_hash", "first"),
        "repeated-runs",
    )
    hits = (
        runs.join(repeated, "run_hash")
        .where(place != F.col("first"))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.struct("at", "n", F.col("first.doc_id").alias("first"))).alias("hits"))
        .select(F.col("doc_id").alias("hit_id"), "text_key", "hits")
    )

    @arrow_udf("struct<first_doc_ids:array<bigint>,removed:array<struct<start:int,end:int>>,text:string>")
    def cut(texts: pa.Array, hits: pa.Array) -> pa.Array:
        return pa.array([cut_runs(t.as_py(), h.as_py(), min_words) for t, h in zip(texts, hits)], _CUT_ARROW)

    own = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.xxhash64("text").alias("own_key"))
    same = (F.col("own_key") == F.col("text_key")) & F.col("doc_id").eqNullSafe(F.col("hit_id"))
    return (
        own.join(materialize(hits, "repeated-in"), same)
        .select("doc_id", cut("text", "hits").alias("cut"))
        .where(F.size("cut.removed") > 0)
        .select("doc_id", "cut.first_doc_ids", "cut.removed", "cut.text")
    )
