"""Content words against a plain Python statement of the same rule, on
random texts mixing letters, marks, punctuation and white space."""

import string

from hypothesis import given, settings
from hypothesis import strategies as st

from forumlens.functions.text import content_words

WHITE = "\t\n\x0b\x0c\r \x85\xa0        　"
PUNCT = string.punctuation
ALPHABET = "aAbBzZ09éÉßæ’—🔥学" + PUNCT + WHITE
STOP = ["a", "the", "don't", "ab"]


def expected(text):
    out = []
    piece = ""
    for ch in text.lower() + " ":
        if ch in WHITE:
            if piece:
                stripped = piece.strip(PUNCT)
                if stripped not in STOP:
                    word = "".join(c for c in stripped if c not in PUNCT)
                    if word:
                        out.append(word)
            piece = ""
        else:
            piece += ch
    return out


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=20, max_size=40))
def test_content_words_match_rule(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "post_id long, content string")
    rows = content_words(df, "content", STOP, keep=["post_id"]).collect()
    got = {}
    for r in rows:
        got.setdefault(r.post_id, []).append(r.word)
    for i, t in enumerate(texts):
        assert sorted(got.get(i, [])) == sorted(expected(t)), repr(t)
