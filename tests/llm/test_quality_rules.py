"""Quality rules against counts made with plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from shoplens.llm.quality_rules import apply_quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))


def test_counts_match_plain_python(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choice(["a", "é ", "b b b ", "\n", " ", "\t", "#", "c|", "漢 字 ", "d. "])
                     for _ in range(rng.randrange(300))) for _ in range(200)] + [None, "", "x" * 3000000, "a\n" * 90]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    got = apply_quality_rules(docs, clean=False).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counted(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_long_lines_may_mention_a_phrase(spark):
    words = [f"word{i}" for i in range(80)]
    text = " ".join([*words[:40], "our privacy policy", *words[40:]])
    notice = "Read our privacy policy and terms of service."
    docs = spark.createDataFrame([(1, text), (2, f"{text}\n{notice}")], "doc_id long, text string")
    assert [(r.kept, r.text) for r in apply_quality_rules(docs).collect()] == [(True, text)] * 2


def test_failing_lines_go_and_heavy_losers_are_rejected(spark):
    prose = [" ".join(f"word{i}x{j}" for j in range(12)) + "." for i in range(8)]
    menu = "Home | About us | News | Contact"
    notice = "Copyright, all rights reserved by the owner."
    good = "\n".join([menu, *prose, notice, prose[0], ""])
    bad = "\n".join([*prose, *["BUY " * 5 + f"NOW {i}" for i in range(30)]])
    docs = spark.createDataFrame([(1, good), (2, bad)], "doc_id long, text string")
    out = {r.doc_id: r for r in apply_quality_rules(docs).collect()}
    assert out[1].kept and out[1].text == "\n".join([*prose, ""])
    assert not out[2].kept
    assert apply_quality_rules(docs.limit(0)).count() == 0


def test_single_lines(spark):
    """Which lines stay in a document of good prose."""
    prose = "\n".join(" ".join(f"word{i}x{j}" for j in range(12)) + "." for i in range(20))
    stay = ["# Installation", "* buy milk", "R&D budget", "Price: $20", "}", "}", "if (a > 0) { return b; }", "Dr. No - a film", "漢字の文。"]
    go = ["Home · News · About · Contact", "Home / Shop / Garden / Tools", "*** ### $$$ %%%", "BUY NOW TODAY", "Read our privacy policy",
          " ".join(f"tag{i}" for i in range(120))]
    docs = spark.createDataFrame([(i, f"{prose}\n{line}") for i, line in enumerate([*stay, *go])] + [(99, "\n".join([prose, *stay]))] * 2,
                                 "doc_id long, text string")
    out = [(r.doc_id, r.kept, r.text[len(prose) + 1:]) for r in apply_quality_rules(docs).collect()]
    assert sorted(out) == [(i, True, line) for i, line in enumerate([*stay, *[""] * len(go)])] + [(99, True, "\n".join(stay))] * 2
