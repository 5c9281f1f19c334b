"""Property checks of the tokenizer and the parsers against plain-Python statements of the rules."""

import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kestrel.operators.parse import parse_json_coerce, parse_json_strict
from kestrel.plans import words
from tests.conftest import lines_df, rows

PUNCT = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
ALPHABET = st.sampled_from(list("abcXYZ019 \t") + list(PUNCT) + ["é", "É", "«", "»", " ", "—", "東", "Σ", "ß"])


def python_words(text):
    return [w for w in re.split("[" + re.escape(PUNCT) + " \t\n\x0b\x0c\r]+", text.lower()) if w]


@settings(max_examples=25, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(ALPHABET, max_size=40), min_size=1, max_size=8))
def test_tokenizer_matches_the_rule(spark, texts):
    got = rows(words.tokenize_lines(lines_df(spark, texts)))
    want = [(i, p + 1, w) for i, t in enumerate(texts) for p, w in enumerate(python_words(t))]
    assert sorted(got) == sorted(want)


SCORES = st.one_of(
    st.integers(min_value=-(2**40), max_value=2**40),
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
    st.booleans(),
    st.none(),
    st.integers(min_value=-999, max_value=999).map(lambda i: f" {i} "),
    st.sampled_from(["x", "1.5", "", "+7"]),
)


def convert(score):
    """The converting rule stated in Python."""
    if isinstance(score, bool):
        return int(score)
    if isinstance(score, int):
        return score
    if isinstance(score, float):
        return int(score)
    if isinstance(score, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", score):
        return int(score)
    return None


@settings(max_examples=20, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(SCORES, min_size=1, max_size=10))
def test_score_rules(spark, scores):
    # Comment records made up for the test.
    values = [json.dumps({"subreddit": "s", "author": "a", "score": s}) for s in scores]
    df = lines_df(spark, values)
    strict = dict(rows(parse_json_strict(df).select("line_id", "score")))
    coerced = dict(rows(parse_json_coerce(df, on_bad="drop").select("line_id", "score")))
    for i, s in enumerate(scores):
        ok = isinstance(s, int) and not isinstance(s, bool) and -(2**31) <= s < 2**31
        assert strict.get(i) == (s if ok else None), s
        assert coerced.get(i) == convert(s), s
