"""Deep-shallow sorting against Python's own sort."""

from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st

from viewrank.llm.suffixes import equal_runs


@given(st.binary(max_size=60), st.integers(1, 40), st.integers(0, 30))
def test_suffixes_come_in_order_with_equal_ones_together(text, length, repeats):
    text = text + b"ab" * repeats + text
    items = [(text[i : i + length], i) for i in range(len(text) - length + 1)]
    runs = list(equal_runs(items))
    strings = [run[0][0] for run in runs]
    assert strings == sorted({s for s, _ in items})
    assert all(s == run[0][0] for run in runs for s, _ in run)
    assert sorted(i for run in runs for _, i in run) == [i for _, i in items]
