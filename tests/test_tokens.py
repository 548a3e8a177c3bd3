"""Tokenization agrees with a plain Python statement of the rule on generated text."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from chatmart import schemas
from chatmart.functions.text import PUNCTUATION
from chatmart.operators import ingest
from chatmart.operators.facts import tokenize_messages
from chatmart.plans import storage

_P = "[" + re.escape(PUNCTUATION) + "]"
_FIRST_RUN = re.compile("^([^" + re.escape(PUNCTUATION) + "]*)" + _P + "+")


def python_words(message):
    if message is None:
        return []
    out = []
    for token in re.split("[ \t\n\f\r]+", message):
        word = _FIRST_RUN.sub(lambda m: m.group(1), token.lower(), count=1)
        if word:
            out.append(word)
    return out


# Made-up message text mixing words, punctuation, separators and odd spaces.
alphabet = list("abcXYZ#@-_/()[]\u00e9\u00c9\u0130\u03a3") + list(PUNCTUATION) + [" ", "\t", "\n", "\r", "\f", "\u00a0", "\u202f", "\u2028", "\u200b", "\x0b"]
messages = st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from(alphabet), max_size=30)), min_size=1, max_size=12)


@settings(
    max_examples=10,
    deadline=None,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(texts=messages)
def test_tokens_match_python_rule(spark, texts):
    ts = dt.datetime(2024, 1, 1, 9, 0)
    chats = spark.createDataFrame([(ts, "x", t) for t in texts], schemas.CHATS)
    got = sorted(r.word for r in tokenize_messages(chats).collect())
    expected = sorted(w for t in texts for w in python_words(t))
    assert got == expected


def test_strict_switch_and_landing_load(spark, scratch_dir):
    lines = spark.createDataFrame([("a.txt", 1, "no header")], schemas.EXPORT_LINES)
    with pytest.raises(ingest.ExportError, match="a.txt"):
        ingest.parse_chats(lines, strict=True)
    rows = [(dt.datetime(2024, 1, 1, 9, 0), "Ann", 'a "quoted", text')]
    chats = spark.createDataFrame(rows, schemas.CHATS)
    path = f"{scratch_dir}/chats_csv"
    from chatmart.sources import csv_landing

    csv_landing.write_chats_csv(chats, path)
    loaded = storage.load_landing(spark, path, schemas.CHATS, "landing.load_test", f"{scratch_dir}/t")
    assert [tuple(r) for r in loaded.collect()] == rows
