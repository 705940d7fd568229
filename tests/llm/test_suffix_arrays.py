"""Suffix arrays and common prefixes against sorted slices."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from reachkit.llm.suffix_arrays import common_prefixes, induced_suffix_array


@settings(max_examples=400, deadline=None)
@given(st.one_of(st.binary(max_size=60), st.text("ab", max_size=80).map(str.encode),
                 st.tuples(st.text("abc", max_size=9), st.integers(1, 12)).map(lambda x: (x[0] * x[1]).encode())),
       st.integers(1, 9))
def test_order_and_prefixes_equal_sorted_slices(text, most):
    data = np.frombuffer(text, np.uint8)
    want = sorted(range(len(text)), key=lambda i: text[i:])
    order = induced_suffix_array(data)
    assert order.tolist() == want
    shared = [len(os.path.commonprefix([text[a:], text[b:]])) for a, b in zip(want, want[1:])]
    assert common_prefixes(data, order, most).tolist() == [min(most, k) for k in [0, *shared][:len(text)]]
