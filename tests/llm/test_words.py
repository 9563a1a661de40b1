"""Check tokenization into flat word arrays against plain regular expressions."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tableferry.llm.words import ALPHANUMERIC, NON_SPACE, TokenizedTexts


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab É😀\t\n\0., ")), st.sampled_from([NON_SPACE, ALPHANUMERIC]))
def test_words_and_character_spans_match_regex(texts, char_class):
    words = TokenizedTexts.of(pa.array(["cut off", *texts]).slice(1), char_class)
    expected = [list(re.finditer(f"{char_class}+", text)) for text in texts]
    assert words.values().to_pylist() == [
        match[0] for matches in expected for match in matches
    ]
    assert words.counts().tolist() == list(map(len, expected))
    for row_index, matches in enumerate(expected):
        spans = words.character_spans(
            row_index, range(len(matches)), range(1, len(matches) + 1)
        )
        assert list(zip(*spans)) == [match.span() for match in matches]
