"""Rearranged texts, token ids and hard negatives against brute force, on small rows with odd ones among them."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from viewrank.llm import fill_middle, jobs, negatives
from viewrank.llm.fill_middle import fill_in_middle, restore_middle
from viewrank.llm.negatives import mine_hard_negatives
from viewrank.llm.tokens import SPLIT, Vocabulary, decode_ids, encode_texts


def _lines(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice(["Zeile é\n", "\n", "two words\n", "深い 学習\n", " \t x"]) for _ in range(n))


TEXTS = [
    None, "", "\n", "no line end", "one\n", "a\nb", "has <P> inside\nand more\n", "almost <P\n> or <S", "<\n>\n<M\n",
    *[_lines(i, 3 + i) for i in range(30)],
]


def _by_hand(text: str, key: str) -> tuple:
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{key}".encode()).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return text, "plain", len(lines), None, None
    low, high = sorted(d % (len(lines) + 1) for d in draws[:2])
    prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if draws[3] % 100 < 50:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(lines), len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(lines), len(prefix), len(middle)


def test_middles_move_and_come_back(spark):
    rows = [*enumerate(TEXTS), (None, "no id\nat all\n"), (3, "no line end")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    moved = frame.select("doc_id", "text", fill_in_middle(F.col("text"), F.col("doc_id"), seed=7).alias("m"))
    back = restore_middle(F.col("m.text"), F.col("m.form"))
    got = moved.select("doc_id", "text", "m.*", back.alias("back")).toDF("id", "text", "out", "form", "n", "p", "m", "back")
    for r in got.collect():
        assert (r.out, r.form, r.n, r.p, r.m) == _by_hand(r.text or "", "" if r.id is None else str(r.id))
        assert r.back == (r.text or "")
    assert moved.where("false").count() == 0


def test_batches_move_the_same_in_small_blocks(monkeypatch):
    texts = pa.array([t or "" for t in TEXTS])
    draws = np.random.default_rng(1).integers(0, 1 << 32, (len(texts), 4))
    whole = fill_middle.rearrange(texts, draws, 60, 50)
    monkeypatch.setattr(fill_middle, "BLOCK", 5)
    assert fill_middle.rearrange(texts, draws, 60, 50).equals(whole)
    assert fill_middle.restore(whole.field("text"), whole.field("form")).equals(texts)


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def plain_encoder(ranks_path):
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("whole", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_pieces_encode_like_the_whole_text(spark, ranks_path, plain_encoder):
    """Chunks of 40 characters, so that cuts fall beside every kind of pre-token."""
    rng = random.Random(5)
    parts = ["they'll", " don't", "'re", "'", "  ", "\n\n", " \t", "x", " 12345", "!!", " ...", "学習", " é", "<|endoftext|>", "\r\n", " ", " ok"]
    texts = ["".join(rng.choice(parts) for _ in range(n)) for n in range(0, 400, 3)]
    texts += [None, "", "a" * 500, "word " + "b" * 300 + " then words again " * 9, " " * 333, "x" + "\n" * 200 + "y", " a" * 25 + "b"]
    frame = spark.createDataFrame([(i, t, "own") for i, t in enumerate([*texts, *texts[-3:]])], "doc_id long, text string, key string")
    vocabulary = Vocabulary(spark, ranks_path)
    encoded = encode_texts(frame, vocabulary, chunk_chars=40, overlap=12)
    assert encoded.columns == ["doc_id", "text", "key", "ids"]
    rows = encoded.withColumn("bytes", decode_ids(F.col("ids"), vocabulary)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts) + 3))
    for r in rows:
        assert r.ids == plain_encoder.encode_ordinary(r.text or "") and bytes(r.bytes) == (r.text or "").encode()
        assert r.key == "own"
    assert encode_texts(frame.limit(0), vocabulary).count() == 0


def test_endless_white_space_is_encoded(spark, ranks_path, plain_encoder):
    """A run that the encoder cannot split by itself; its tokens are those of the run's parts."""
    text = "start" + " " * 1_000_000 + "end"
    ids = encode_texts(spark.createDataFrame([(text,)], "text string"), Vocabulary(spark, ranks_path)).first().ids
    assert plain_encoder.decode(ids) == text
    assert ids[:1] == plain_encoder.encode_ordinary("start") and ids[-1:] == plain_encoder.encode_ordinary(" end")


def test_registered_token_job_covers_all_documents(spark, tmp_path, plain_encoder):
    rows = [(1, "Some text.\n"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in jobs.token_ids(spark, str(tmp_path)).collect()}
    for doc_id, text in rows:
        ids = np.array(plain_encoder.encode_ordinary(text or ""), "<u4")
        assert tuple(got[doc_id]) == (doc_id, len(ids), *(hashlib.sha256(b).hexdigest() for b in (ids.tobytes(), (text or "").encode())))


@pytest.mark.parametrize("least", [4096, 50])
def test_hard_negatives_match_all_scores(spark, monkeypatch, least):
    """In one block of candidates, and in many; coarse components give many equal scores."""
    monkeypatch.setattr(negatives, "MIN_BLOCK", least)
    rng = np.random.default_rng(2)
    vectors = (rng.integers(-3, 4, (700, 6)) / 8).tolist()
    rows = [(i, v, i % 4) for i, v in enumerate(vectors)]
    rows[10] = (10, [0.0] * 6, 1)
    rows[20] = (20, [0.5, 0.25], 0)
    odd = [(900, None, 1), (901, [1.0, None] * 3, 1), (902, [float("nan")] * 6, 1), (903, [float("inf")] * 6, 1), (950, vectors[0], None), (None, vectors[0], 1), rows[30]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").withColumn("windows", F.lit("own"))
    got = sorted(map(tuple, mine_hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()))

    whole = np.array([[*v, *[0.0] * (6 - len(v))] for _, v, _ in rows])
    whole = np.floor(whole * 256).astype(np.int64)
    labels, want = np.array([r[2] for r in rows]), []
    for a in range(0, 700, 10):
        scores = whole @ whole[a]
        order = np.lexsort((np.arange(700), -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fit = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]][:3]
            want += [(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(fit, 1)]
    assert got == sorted(tuple(map(int, w)) for w in want)
    assert mine_hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_search_stops_before_the_lists_end():
    """Rows far below the best are never scored."""
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.integers(0, 10, (5000, 3)), [[1000, 1000, 1000]] * 4]).astype(float)
    lists = negatives.SortedLists(np.arange(5004), np.zeros(5004), vectors)
    scored = []
    score = lists._scores
    lists._scores = lambda rows, anchor: scored.append(len(rows)) or score(rows, anchor)
    (rows, scores), = lists.best(np.array([1.0, 2.0, 0.0]), np.ones(5004, bool), [(0, 10**9)], 3)
    assert rows.tolist() == [5000, 5001, 5002] and scores.tolist() == [3000] * 3 and sum(scored) < 100
