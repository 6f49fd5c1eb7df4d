import random
import re
from collections import Counter

import pytest

from demandgrid.llm import collocations as co


def brute_force(rows, times, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + m])) for m in range(1, 5) for i in range(len(words) - m + 1))
    found = {}
    often = {key: n for key, n in counts.items() if n >= times and len(key[1]) > 1}
    for (lang, phrase), a in often.items():
        inside = lambda longer: any(longer[i : i + len(phrase)] == phrase for i in range(len(longer) - len(phrase) + 1))
        if any(o == lang and len(longer) > len(phrase) and 100 * n >= 80 * a and inside(longer) for (o, longer), n in often.items()):
            continue
        cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
        score, _, (l, r) = min((2000000 * a // (l + r), k, (l, r)) for k, (l, r) in enumerate(cuts))
        found.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), l, r))
    return sorted(
        (lang, rank + 1, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, all_of_it in found.items() for rank, (score, a, phrase, l, r) in enumerate(sorted(all_of_it)[:top])
    )


def invented_rows():
    """Made-up texts: random words with a few fixed phrases, in all letter cases and with all separators."""
    rng = random.Random(9)
    words = ["über", "New", "york", "city", "hall", "x", "Ünd", "a-b", "\u2028", "日本", "the", "of"]
    phrases = [["new", "York", "city", "hall"], ["über", "x"], ["日本", "the", "of"]]
    rows = []
    for _ in range(250):
        parts = []
        for _ in range(rng.randrange(25)):
            parts += rng.choice(phrases) if rng.random() < 0.5 else [rng.choice(words)]
        text = "".join(w + rng.choice([" "] * 9 + ["  ", "\t", ". ", ",", "\n", "\x0b", "!?", " ; "]) for w in parts)
        rows.append((text, rng.choice(["en", "de", None, "und"])))
    return rows + [rows[0]] * 30 + [(None, "en"), ("", "fr"), (" . ", "fr"), ("\n", None)]


@pytest.mark.parametrize("bits, top", [(64, 2000), (10, 40)])
def test_same_as_counting_all_phrases(spark, bits, top):
    """With fingerprints of 10 bits nearly all phrases share theirs with others."""
    rows = invented_rows()
    frame = spark.createDataFrame([(*r, 1, "y") for r in rows], "text string, lang string, n long, phrase string").repartition(4)
    found = sorted(tuple(r) for r in co.collocations(frame, 5, top, bits).collect())
    assert found == brute_force(rows, 5, top)
    assert len(found) > 50


def test_no_rows(spark):
    assert co.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
