"""Phrase mining against a plain version; all texts are invented."""

import random
import re
from collections import Counter

import pytest

from tidemark.llm import collocations


def plain(docs, least, share, top):
    f, n = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in (1, 2, 3):
                f.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    rows = {}
    for (lang, *words), a in f.items():
        if len(words) < 2 or a < least:
            continue
        cuts = [(1_000_000 * a * a // (f[lang, *words[:k]] * f[lang, *words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        rows[lang, *words] = (a, f[lang, *words[:k]], f[lang, *words[k:]], n[lang], score)
    inside = {(lang, *part): 0 for lang, *w in rows for part in (w[:2], w[1:]) if len(w) == 3}
    for (lang, *w), row in rows.items():
        for part in (w[:2], w[1:]) if len(w) == 3 else ():
            inside[lang, *part] = max(inside[lang, *part], row[0])
    kept = [(key[0], " ".join(key[1:]), *row) for key, row in rows.items() if len(key) == 4 or 100 * inside.get(key, 0) < share * row[0]]
    out = []
    for lang in n:
        mine = sorted((r for r in kept if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))
        out += [(lang, i + 1, *r[1:]) for i, r in enumerate(mine[:top])]
    return sorted(out)


@pytest.mark.parametrize(("held", "budget"), [(1_000_000, 4_000_000), (50, 400)])
def test_phrases(spark, monkeypatch, held, budget):
    monkeypatch.setattr(collocations, "HELD", held)
    monkeypatch.setattr(collocations, "BUDGET", budget)
    r = random.Random(3)
    words = ["the", "New", "york", "city", "of", "É", "a\x1cb", "漢", "x#", "\x00"] + [f"w{i}" for i in range(60)]
    text = lambda: "".join(r.choice(words[: r.choice([4, 10, 70])]) + r.choice([" ", " ", " ", " ", "\t ", ". ", "\n", "!?"]) for _ in range(80))
    docs = [(r.choice(["en", "fr", None, ""]), text()) for _ in range(150)]
    docs += [("en", None), ("en", ""), ("en", " .\n"), ("de", "alone"), ("en", "New York City " * 400), ("en", "New York City " * 400), (None, "ein Fall")]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "lang string, text string, n long, word string").repartition(4)
    for top in (2000, 7):
        got = collocations.collocations(table, least=10, top=top)
        assert sorted(map(tuple, got.collect())) == plain(docs, 10, 50, top)


def test_counts_beyond_64_bits(spark):
    rows = spark.createDataFrame([(10**14, 3 * 10**14, 2 * 10**14)], "a long, l long, r long")
    assert rows.select(collocations._score(rows["a"], rows["l"], rows["r"])).first()[0] == 166_666


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
