"""Tests for Unicode normalization, using synthetic sequences of combining marks."""

from __future__ import annotations

import time
import unicodedata
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.arrays import normalize_unicode


@pytest.mark.parametrize("form", ["NFC", "NFKC"])
@settings(deadline=None, database=None)
@given(text=st.text("ae ẹ́́가ﬁ ", max_size=200))
def test_normalization_matches_unicodedata_for_ordinary_text(form, text):
    assert normalize_unicode(form, text) == unicodedata.normalize(form, text)


def test_long_combining_sequence_normalizes_in_linear_time_without_losing_marks():
    text = "x" + "̣́" * 200_000
    start = time.process_time()
    assert Counter(normalize_unicode("NFC", f"{text} é")) == Counter(f"{text} é")
    assert time.process_time() - start < 5
