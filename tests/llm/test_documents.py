"""Corpus operators against brute force, over small documents made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chatmart.llm import decontaminate, interpolation, language, licenses, line_quality, ngram_join, repeats, surrogates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, words string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Random prose with copies, edits, shared passages, a very long text and odd rows."""
    chance = random.Random(7)
    vocabulary = ["".join(chance.choice("abcdefgh") for _ in range(chance.randint(1, 6))) for _ in range(900)]
    prose = lambda n: " ".join(chance.choice(vocabulary) for _ in range(n))
    shared = prose(30)
    texts = [prose(chance.randint(1, 160)) for _ in range(40)]
    texts += [f"{prose(20)} {shared}\n{prose(15)}" for _ in range(6)] + texts[:5]
    for text in texts[5:15]:
        words = text.split()
        words[len(words) // 2] = "edited"
        texts.append(" ".join(words))
    return [*texts, None, "", " \n\t ", "one", prose(9000), "\x0b".join(["a"] * 60), "É x É x"]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    # Two columns carry names that the operators use themselves.
    return [(i, text, "en", "host" if i % 3 else None, 0, "x", None) for i, text in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_repeats_equal_a_scan_in_order(docs, rows):
    found = {r.doc_id: r for r in repeats.remove_repeats(docs, window=8).collect()}
    seen = set()
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 7):
            window = tuple(words[i : i + 8])
            if window in seen:
                gone[i : i + 8] = [True] * 8
            seen.add(window)
        kept = " ".join(w for w, out in zip(words, gone, strict=True) if not out)
        assert (found[doc_id].n_words, found[doc_id].n_removed, found[doc_id].text) == (len(words), sum(gone), kept)
        assert sum(span.n_words for span in found[doc_id].spans) == sum(gone)


def test_similarity_classes_equal_all_pairs(docs, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = WORD.findall((text or "").lower())
        sets[doc_id] = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs, n=3, percent=80).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in sets}


def test_language_model_adds_up_and_beats_word_counts(docs, rows):
    scores = interpolation.score_texts(docs, F.col("doc_id") % 4 != 0).collect()
    counts = Counter(w for i, text, *_ in rows if i % 4 for w in [*WORD.findall((text or "").lower()), None])
    total, types = sum(counts.values()), len(counts)
    texts = {i: [*WORD.findall((text or "").lower()), None] for i, text, *_ in rows}
    for r in scores:
        base = sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in texts[r.doc_id])
        assert (r.n_tokens, r.train_tokens) == (len(texts[r.doc_id]), total)
        assert r.base_score == pytest.approx(base)
        assert math.isfinite(r.score) and r.score <= 0
    assert sum(r.score for r in scores) > sum(r.base_score for r in scores)


def test_line_rules(spark):
    body = lambda i: " ".join(f"w{i}x{k}" for k in range(60))
    # Made up: 30 pages of one host share a long footer, and one page has little else.
    footer = "all the usual words of a footer " * 40
    data = [(i, f"{body(i)}\n{footer}\n{body(-i)}" if i < 29 else f"{footer}\nown words", "h") for i in range(30)] + [(99, None, "h"), (98, body(7), None)]
    docs = spark.createDataFrame(data, "doc_id long, text string, source string")
    judged = {r.doc_id: r for r in line_quality.judge_documents(docs).collect()}
    assert len(judged) == 32 and not judged[99].kept and judged[98].kept
    assert judged[0].common_lines is None and len(judged[1].common_lines) == 1
    assert judged[29].lost_percent > 90
    assert not judged[29].kept


def test_common_lines_do_not_depend_on_the_size_of_the_host(spark):
    # Made up: 21 pages share a footer, 20 another one, on a host of 30,000 pages.
    footer = F.when(F.col("id") < 21, "\nfooter").when(F.col("id") < 41, "\nrare footer").otherwise("")
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("page "), "id", footer).alias("text"), F.lit("h").alias("source"))
    found = {r.doc_id: r.lost_chars for r in line_quality.common_lines(docs, "source").collect()}
    assert found == dict.fromkeys(range(1, 21), len("footer"))


def test_surrogates_are_distinct_and_consistent(spark):
    # Made-up personal data.
    data = [
        (1, "Mail ann.lee@mail.test or +1 (202) 555-0147, says Mrs Anna Weber. Mrs Anna Weber!", None),
        (2, "ann.lee@mail.test, bob@mail.test; 192.0.2.17 and 4111 1111 1111 1111", None),
        (3, None, None), (4, "", None), (5, "nothing here", None),
    ]
    docs = spark.createDataFrame(data, "doc_id long, text string, value string")
    new = {r.doc_id: r for r in surrogates.replace_private_data(docs, "key").collect()}
    emails = re.findall(r"\S+@example.org", new[1].text + " " + new[2].text)
    assert emails[0] == emails[1] != emails[2] and "mail.test" not in new[1].text + new[2].text
    names = re.findall(r"Mrs \w+ \w+", new[1].text)
    assert len(names) == 2 and names[0] == names[1] != "Mrs Anna Weber"
    assert names[0].split()[1] in surrogates.FIRST_NAMES["latin", "female"]
    assert [new[i].text for i in (3, 4, 5)] == [None, "", "nothing here"]


def test_other_mentions_of_a_named_person_go_too(spark):
    # Made-up people.
    data = [
        (1, "Mrs Anna Weber called. Anna Weber will call again; Weber said so. Dr Anna Weber. Weberei Anna"), (2, "Weber is a trade here."),
        (3, "Mr Weber met Mrs Eva Weber and Mrs Weber-Roth. Eva Weber left."), (4, "Κυρία Ελένη Παππά και Παππά"), (4, "Κυρία Ελένη Παππά και Παππά"),
    ]
    found = surrogates.replace_private_data(spark.createDataFrame(data, "doc_id long, text string"), "key").collect()
    new = {r.doc_id: r.text for r in found}
    assert len(found) == 5
    first, last = re.match(r"Mrs (\w+) (\w+) called", new[1]).groups()
    assert new[1] == f"Mrs {first} {last} called. {first} {last} will call again; {last} said so. Dr {first} {last}. Weberei Anna"
    assert new[2] == data[1][1]
    assert "Eva" not in new[3] and "Weber" not in new[3] and new[3].count(last) == 4
    greek = new[4].split()
    assert greek[0] == "Κυρία" and greek[2] == greek[4] != "Παππά" and re.fullmatch(r"[\u0370-\u03ff]+", greek[1] + greek[2])


def test_more_values_than_a_format_has_room_for(spark, monkeypatch):
    # All surrogates of these made-up numbers would have to be one of ten.
    monkeypatch.setattr(surrogates, "_reshaped", lambda text, digest: surrogates._digits(digest, 0, 10).cast("string"))
    values = spark.range(60).select(F.format_string("4111 1111 1111 %04d", "id").alias("value"))
    new = [r.surrogate for r in surrogates.draw_surrogates(values, "key").collect()]
    assert len(new) == len(set(new)) == 60


def test_last_names_keep_their_surrogate(spark):
    # Made-up names: 40 people of one last name, and more last names than four syllables can give.
    word = lambda i: "".join(chr(97 + i // 26**k % 26) for k in range(4))
    names = ["Mr Smith", "Frau Smith", *(f"{title} {word(i).title()} Smith" for i in range(40) for title in ("Mr", "Herr", "Mrs"))]
    many = spark.range(70_000).select(F.concat(F.lit("Mr X"), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("value"))
    values = many.unionAll(spark.createDataFrame([(name,) for name in names], "value string"))
    new = {r.value: r.surrogate for r in surrogates.draw_surrogates(values, "key").collect()}
    assert len(new) == len(set(new.values())) == 70_000 + len(names)
    assert not new.keys() & set(new.values())
    assert len({new[name].split()[-1] for name in names}) == 1
    assert all(re.fullmatch(r"\w+(?: [A-Z][a-z]+){1,2}", new[name]) for name in names)
    assert all(new[name].split()[0] == name.split()[0] and len(new[name].split()) == len(name.split()) for name in names)


def test_leaks_are_found_with_one_edit_at_the_edge(spark, docs):
    words = [f"q{i}" for i in range(40)]
    data = [(1, "a b c " + " ".join(words) + " d e"), (2, "x " * 30 + " ".join([*words[:-1], "other"])), (3, " ".join(words[:15])), (4, None), (5, "")]
    items = spark.createDataFrame([(7, " ".join(words).upper()), (8, None), (9, "")], "item_id long, text string")
    found = decontaminate.find_leaks(spark.createDataFrame(data, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found} == {(1, 7, 3), (2, 7, 30)}


def test_leaks_equal_a_comparison_at_every_start(spark, monkeypatch):
    # Made-up items, with copies of them that miss, swap or repeat words anywhere.
    chance = random.Random(11)
    prose = lambda n: [f"v{chance.randrange(3000)}" for _ in range(n)]
    items = [prose(n) for n in (3, 5, 12, 38, 38, 50, 50, 50, 120, 120, 300)] + [["again"] * 9 + prose(20)]
    items.append([*items[5][:30], *prose(20)])
    texts = []
    for item in items * 6:
        copy, at = list(item), chance.randrange(len(item))
        copy[at : at + chance.choice((0, 1, 1, len(item) // 14))] = prose(chance.choice((0, 1, 1, len(item) // 14)))
        texts.append(prose(chance.randrange(30)) + copy + prose(chance.randrange(30)))
    texts += [["again"] * 60, items[3][3:], [*prose(3), *items[3][3:]]]

    def shingles(words, n):
        return Counter(tuple(words[i : i + n]) for i in range(len(words) - n + 1))

    own = [shingles(item, min(5, len(item))) for item in items]
    spread = Counter(x for counts in own for x in counts)
    weigh = lambda counts: sum(n * math.log(1 + len(items) / spread.get(x, 1)) for x, n in counts.items())
    expected = {}
    for t, text in enumerate(texts):
        for i, item in enumerate(items):
            passages = (shingles(text[s : s + len(item)], min(5, len(item))) for s in range(len(text)))
            best = max(weigh(own[i] & p) / weigh(own[i] | p) if own[i] & p else 0.0 for p in passages)
            if best >= 0.8 - 1e-9:
                expected[t, i] = best
    docs = spark.createDataFrame([(t, " ".join(text)) for t, text in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert len(expected) > 40
    assert found == pytest.approx(expected)
    # Several passes give the same pairs and similarities as one.
    monkeypatch.setattr(decontaminate, "ITEMS_PER_PASS", 3)
    assert {(r.doc_id, r.item_id): r.similarity for r in decontaminate.find_leaks(docs, benchmark).collect()} == found


def test_license_phrases_and_notices(spark):
    data = [(1, "x CC-BY. All rights reserved"), (2, "Released under the MIT License."), (3, None), (4, "general public")]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(data, "doc_id long, text string")).collect()}
    assert tuple(found[1])[1:6] == (6, 2, 1, 3, "cc-by,reserved")
    assert (found[2].n_base, found[2].labels) == (0, "mit")
    assert (found[3].n_words, found[4].labels, found[4].score) == (0, "", 0.0)


def test_license_notices_need_their_deciding_words(spark):
    texts = {
        "Licensed under the GNU General Public License, version 2": "gpl,gpl-2.0",
        "Licensed under the GNU General Public License, either version 3 or later": "gpl,gpl-3.0",
        "Licensed under the GNU Lesser General Public License, version 3": "gpl,lgpl",
        "Licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
        "Licensed under a Creative Commons Attribution-NonCommercial-Share Alike 4.0 International License": "cc-by-nc-sa",
        "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License": "cc-by-nd",
        "Licensed under CC BY-NC-SA 4.0": "cc-by,cc-by-nc-sa",
        "Redistribution and use in source and binary forms, with or without modification, are not permitted": "",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(docs).collect()}
    assert {text: found[i] for i, text in enumerate(texts)} == texts


def test_words_of_a_mixed_text_get_their_own_language():
    # Made-up languages that differ in their letters.
    chance = random.Random(3)
    run = lambda letters: ["".join(chance.choice(letters) for _ in range(5)) for _ in range(40)]
    model = language.fit([(name, run(letters)) for _ in range(40) for name, letters in (("xa", "abcd"), ("xb", "efgh"))])
    words = run("abcd")[:12] + run("efgh")[:12]
    chances = language.marginals(model.evidence(words), model.change, language.np.array([24]))
    assert chances.sum(axis=1) == pytest.approx(1, abs=1e-4)
    assert [model.languages[i] for i in chances.argmax(axis=1)] == ["xa"] * 12 + ["xb"] * 12


def test_empty_tables_give_no_rows(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (
        repeats.remove_repeats(none), ngram_join.similar_documents(none), interpolation.score_texts(none, F.lit(True)),
        line_quality.judge_documents(none), licenses.scan_licenses(none), surrogates.replace_private_data(none, "key"),
        language.label_languages(none, F.lit(True)), decontaminate.find_leaks(none, items),
    ):
        assert result.collect() == []
