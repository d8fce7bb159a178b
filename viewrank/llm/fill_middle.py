"""Rearranging documents so that a model learns to fill in their middle.

Each document is cut at two line ends into prefix, middle and suffix, and the middle goes last, behind
markers. All texts of an Arrow batch lie in one byte buffer, where a segment moves as a whole: the change of
displacement at each cut goes into a difference array, its running sum tells every byte how far it moves, and
one scatter writes the batch. Restoring reads the same displacements the other way round, with a gather.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# Prefix, suffix and middle markers.
MARKERS = ("<P>", "<S>", "<M>")
MARK = 3
FORMS = ("plain", "psm", "spm")
# Bytes whose displacements are held at a time, so that very long texts need little more than themselves.
BLOCK = 1 << 20

RESULT = "struct<text:string,form:string,lines:long,prefix_chars:long,middle_chars:long>"


def _buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text starts in it; the last entry is the end."""
    texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return held[at[0] : at[-1]], at - at[0]


def _texts(data: np.ndarray, at: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data))


def _starts(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)])


def displaced(cuts: np.ndarray, shifts: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """For each block of a buffer of ``size`` bytes, where its bytes lie once all segments have moved.

    The segment from ``cuts[i]`` to the next cut moves by ``shifts[i]``. Cuts ascend; of equal ones the last counts.
    """
    changes = np.diff(shifts, prepend=0)
    for low in range(0, size, BLOCK):
        high = min(low + BLOCK, size)
        first, last = np.searchsorted(cuts, [low, high])
        shift = np.zeros(high - low, np.int64)
        np.add.at(shift, cuts[first:last] - low, changes[first:last])
        shift[0] += shifts[first - 1] if first else 0
        yield slice(low, high), np.cumsum(shift) + np.arange(low, high)


def _line_end(k: np.ndarray, ends: np.ndarray, first: np.ndarray, count: np.ndarray, start: np.ndarray, stop: np.ndarray):
    """Where the first ``k`` lines of each text end."""
    inside = np.append(ends, 0)[np.clip(first + k - 1, 0, len(ends))]
    return np.where(k == 0, start, np.where(k <= count, inside, stop))


def rearrange(texts: pa.Array, draws: np.ndarray, percent: int, spm_percent: int) -> pa.Array:
    """:func:`fill_in_middle` for one batch; ``draws`` has four random unsigned integers for each text."""
    data, at = _buffer(texts)
    start, stop = at[:-1], at[1:]
    ends = np.flatnonzero(data == ord("\n")) + 1
    first = np.searchsorted(ends, start, "right")
    count = np.searchsorted(ends, stop, "right") - first
    last_byte = np.append(data, 0)[np.maximum(stop - 1, 0)]
    lines = count + ((stop > start) & (last_byte != ord("\n")))

    low, high = np.sort(draws[:, :2] % (lines + 1)[:, None], axis=1).T
    plain = (stop == start) | (draws[:, 2] % 100 >= percent)
    for marker in MARKERS:
        plain |= pc.match_substring(texts, marker).to_numpy(zero_copy_only=False)
    spm = draws[:, 3] % 100 < spm_percent
    one, two = (
        np.where(plain, stop, _line_end(k, ends, first, count, start, stop)) for k in (low, high)
    )
    prefix, middle, suffix = one - start, two - one, stop - two

    made = _starts(stop - start + np.where(plain, 0, MARK * len(MARKERS)))
    begin = made[:-1]
    to_prefix = begin + np.where(plain, 0, np.where(spm, 2 * MARK + suffix, MARK))
    to_suffix = begin + np.where(spm, MARK, 2 * MARK + prefix)
    to_middle = begin + 3 * MARK + prefix + suffix
    out = np.empty(made[-1], np.uint8)
    cuts = np.stack([start, one, two], axis=1).ravel()
    shifts = np.stack([to_prefix - start, to_middle - one, to_suffix - two], axis=1).ravel()
    for block, to in displaced(cuts, shifts, len(data)):
        out[to] = data[block]
    for marker, place in zip(MARKERS, (to_prefix, to_suffix, to_middle)):
        for i, byte in enumerate(marker.encode()):
            out[place[~plain] - MARK + i] = byte

    # Code points are counted by their first bytes.
    leads = np.append((data & 0xC0) != 0x80, False)
    chars = np.add.reduceat(leads, cuts, dtype=np.int64).reshape(-1, 3) if len(cuts) else np.zeros((0, 3), np.int64)
    return pa.StructArray.from_arrays(
        [
            _texts(out, made),
            pa.array(np.array(FORMS, object)[np.where(plain, 0, np.where(spm, 2, 1))], pa.string()),
            pa.array(lines, pa.int64()),
            pa.array(np.where(prefix > 0, chars[:, 0], 0), pa.int64(), mask=plain),
            pa.array(np.where(middle > 0, chars[:, 1], 0), pa.int64(), mask=plain),
        ],
        ["text", "form", "lines", "prefix_chars", "middle_chars"],
    )


def restore(texts: pa.Array, forms: pa.Array) -> pa.Array:
    """:func:`restore_middle` for one batch."""
    data, at = _buffer(texts)
    start, stop = at[:-1], at[1:]
    spm = pc.equal(forms, "spm").to_numpy(zero_copy_only=False)
    moved = np.flatnonzero(spm | pc.equal(forms, "psm").to_numpy(zero_copy_only=False))
    # Texts that hold a marker of their own are never rearranged, so these have exactly three.
    wide = np.append(data, [0, 0])
    marks = np.flatnonzero((wide[:-2] == ord("<")) & np.isin(wide[1:-1], [ord(m[1]) for m in MARKERS]) & (wide[2:] == ord(">")))
    after = marks[np.searchsorted(marks, start[moved])[:, None] + np.arange(3)] + MARK
    lengths = np.stack([after[:, 1], after[:, 2], stop[moved] + MARK], axis=1) - MARK - after

    made = _starts(stop - start - np.isin(np.arange(len(start)), moved) * MARK * len(MARKERS))
    begin, flipped = made[:-1], spm[moved]
    # Where prefix, middle and suffix begin: in the restored text, and in the rearranged one.
    to, source = np.repeat(begin[:, None], 3, axis=1), np.repeat(start[:, None], 3, axis=1)
    to[moved, 1] += np.where(flipped, lengths[:, 1], lengths[:, 0])
    to[moved, 2] = to[moved, 1] + lengths[:, 2]
    source[moved] = np.stack(
        [np.where(flipped, after[:, 1], after[:, 0]), after[:, 2], np.where(flipped, after[:, 0], after[:, 1])], axis=1
    )
    out = np.empty(made[-1], np.uint8)
    for block, place in displaced(to.ravel(), (source - to).ravel(), len(out)):
        out[block] = data[place]
    return _texts(out, made)


def fill_in_middle(text: Column, key: Column, seed: int, percent: int = 100, spm_percent: int = 50) -> Column:
    """A document's text with its middle last: ``text, form, lines, prefix_chars, middle_chars``.

    The SHA-256 of ``seed:key`` draws the cuts, so that a rerun gives the same texts. Lines end
    after ``\\n``; prefix and middle end at the smaller and larger of two drawn numbers of lines. Of each hundred documents
    about ``percent`` are rearranged, ``spm_percent`` of these with the suffix first:

    ``psm``    ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
    ``spm``    ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
    ``plain``  the text as it is; empty texts and those that hold a marker always are

    A null text counts as empty, a null key as ''. ``prefix_chars`` and ``middle_chars`` count code
    points and are null for plain texts. Equal rows give equal results.
    """

    @arrow_udf(RESULT)
    def rearranged(texts: pa.Array, digests: pa.Array) -> pa.Array:
        draws = np.frombuffer(bytes.fromhex("".join(digests.to_pylist())), ">u4").reshape(-1, 4).astype(np.int64)
        return rearrange(texts, draws, percent, spm_percent)

    named = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    return rearranged(F.coalesce(text.cast("string"), F.lit("")), F.substring(F.sha2(named, 256), 1, 32))


def restore_middle(text: Column, form: Column) -> Column:
    """The original text, from the rearranged one and its form. Null where the text is null."""

    @arrow_udf("string")
    def restored(texts: pa.Array, forms: pa.Array) -> pa.Array:
        return restore(texts, forms)

    return F.when(text.isNotNull(), restored(F.coalesce(text, F.lit("")), F.coalesce(form, F.lit("plain"))))
