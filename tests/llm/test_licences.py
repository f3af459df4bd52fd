import random
import re

from acervo.llm import licences

# Made-up wordings and texts over few words, so that they overlap in many ways.
NOTICES = [("one", "a b c d e f a b"), ("two", "c d a b c a"), ("two", "b b a c e")]
PHRASES = [("x", "a b"), ("y", "b c a"), ("z", "e")]


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_matching_statistics_equal_brute_force():
    automaton = licences.build_automaton(NOTICES, PHRASES)
    known = [text.split() for _, text in (*NOTICES, *PHRASES)]
    hashes = licences._hashes(list("abcdefg"))
    ids = {letter: int((automaton.vocabulary < h[0]).sum()) if h[0] in automaton.vocabulary else -1 for letter, h in zip("abcdefg", hashes)}
    draw = random.Random(1)
    for _ in range(300):
        text = [draw.choice("abcdefg") for _ in range(30)]
        for end, (_, length) in enumerate(automaton.walk([ids[word] for word in text]), 1):
            runs = [n for n in range(end + 1) if any(text[end - n : end] == own[i : i + n] for own in known for i in range(len(own) - n + 1))]
            assert length == max(runs)
    assert len(automaton.link) <= 2 * sum(map(len, known))


def test_all_phrases_are_found(spark):
    draw = random.Random(2)
    texts = [" ".join(draw.choice("abcdeg") for _ in range(draw.randint(0, 40))) for _ in range(200)]
    texts += [None, "", "A-B\x00c\x7fa " * 3, "ab a bé a b", "a b " * 50_000 + " " * 500_000 + "e"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in licences.scan(docs, licences.build_automaton(NOTICES, PHRASES)).collect()}
    for i, text in enumerate(texts):
        words = words_of(text)
        want = [(label, at) for label, phrase in PHRASES for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        assert got[i].n_words == len(words)
        assert sorted(tuple(place) for place in got[i].phrases) == sorted(want)


def test_changed_notices_are_one_span(spark):
    notice = " ".join(licences.NOTICES[1][1].split())
    words = notice.split()
    changed = " ".join(words[:20] + ["kindly"] + words[20:45] + words[48:])
    rows = [
        (1, f"Some code. {changed} And more.", "kept"), (2, " ".join(words[:30]), "x"), (3, "Released under the MIT License.", "x"),
        (4, "Licensed under CC BY-NC 4.0.", "x"), (5, "the of and under the terms", "x"), (5, None, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")  # a clashing column is replaced
    got = licences.scan(docs, licences.build_automaton()).collect()
    spans = {r.doc_id: r.spans for r in got if r.n_words}
    whole = max(spans[1], key=lambda span: span.until - span.first)
    assert whole.label == "apache" and whole.first == 2 and 0.9 < whole.share < 1
    assert {span.label for span in spans[2]} == {"apache"} and max(span.until for span in spans[2]) < 12
    assert [span.label for span in spans[3]] == ["mit"] and [span.label for span in spans[4]] == ["cc-by-nc"] and not spans[5]
    assert len(got) == 6 and licences.scan(docs.limit(0), licences.build_automaton()).count() == 0
