import random
from collections import Counter, defaultdict

import numpy as np

from demandgrid.llm import near_duplicates as nd
from demandgrid.llm.shingles import shingles

SCHEMA = "doc_id long, text string, digest string, key int"


def groups_by_all_pairs(rows):
    """Plain five-word shingles with and without the same weights, every pair compared."""
    n, distinct = len(rows), {t or "" for _, t in rows}
    df = Counter(w for t in distinct for w in set(t.split()))
    idf = {w: min(np.log(1000), np.log(len(distinct) / c)) for w, c in df.items()}

    def bag(text):
        words = (text or "").split()
        grams = [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))] if words else []
        weight = lambda g: max(0.01, sum(idf[w] for w in g) / len(g))
        return {g: c * weight(g) for g, c in Counter(grams).items()}

    bags, parent = [bag(t) for _, t in rows], list(range(n))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(n):
        for j in range(i):
            low = sum(min(w, bags[j].get(g, 0)) for g, w in bags[i].items())
            high = sum(bags[i].values()) + sum(bags[j].values()) - low
            plain = len(bags[i].keys() & bags[j].keys()) >= 0.8 * len(bags[i].keys() | bags[j].keys())
            if bags[i] and bags[j] and (low >= 0.8 * high or plain):
                parent[find(i)] = find(j)
    members = defaultdict(list)
    for i, (doc, _) in enumerate(rows):
        members[find(i)].append(doc)
    return {doc: min(m) for m in members.values() for doc in m}


def invented_rows():
    """Made-up texts: edited copies in chains, exact copies, texts that share a passage, and odd rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 9)))
    texts = [None, "", " \n", "one two", "one two", "one two three", "a " * 2000]
    passage = [word() for _ in range(60)]
    for _ in range(12):
        words = [word() for _ in range(rng.randrange(60, 200))]
        for _ in range(rng.randrange(1, 8)):
            texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = word()
        texts.append(" ".join([word() for _ in range(200)] + passage))
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def found_groups(frame):
    return {r["doc_id"]: r["group_id"] for r in nd.near_duplicates(frame).collect()}


def test_same_groups_as_all_pairs(spark, monkeypatch):
    rows = invented_rows()
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    expected = groups_by_all_pairs(rows)
    assert len(set(expected.values())) < len(rows) - 20
    assert found_groups(frame) == expected
    monkeypatch.setattr(nd, "GROUP", 2)  # buckets split into blocks
    assert found_groups(frame) == expected


def test_draws_agree_as_often_as_the_weighted_similarity():
    data = lambda t: np.frombuffer(t.encode(), np.uint8)
    none = np.zeros(0, np.uint64), np.zeros(0, np.float32)
    words = [f"w{i}" for i in range(3000)]
    a = " ".join(words)
    b = " ".join(words[:2200] + ["x%d" % i for i in range(800)])
    (_, ga, wa), (_, gb, wb) = (shingles(data(t), np.array([0, len(data(t))]), *none) for t in (a, b))
    both = np.intersect1d(ga, gb)
    similarity = len(both) / (len(ga) + len(gb) - len(both))
    agree = []
    rng = np.random.default_rng(1)
    for _ in range(40):
        salt = rng.integers(1, 2**62, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        keys = [nd.samples(np.zeros(len(g), int), g * salt, w)[0] for g, w in ((ga, wa), (gb, wb))]
        agree.append(np.mean(keys[0] == keys[1]))
    assert abs(np.mean(agree) - similarity**nd.ROWS) < 0.05


def test_odd_ids_and_empty_table(spark):
    rows = [(None, "a b c d e f", None, None), (5, "a b c d e f", None, None), (5, "a b c d e f", None, None)]
    found = nd.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 3 and all(r["group_id"] is None for r in found)
    assert nd.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_near_copies_are_found_however_many_there_are(spark):
    """Made-up texts of 103 words: two words changed in each near copy, which leaves a plain similarity of 0.82 to the first."""
    other = [" ".join(f"o{i}x{k}" for k in range(50)) for i in range(60)]
    words = [f"w{k}" for k in range(103)]
    edited = lambda i: " ".join(f"e{i}x{k}" if k in (30, 70) else w for k, w in enumerate(words))
    for copies, near in ((1, 1), (100, 1), (1, 40)):
        texts = [" ".join(words)] * copies + [edited(i) for i in range(near)] + other
        found = found_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
        assert [found[i] for i in range(len(texts))] == [0] * (copies + near) + list(range(copies + near, len(texts))), (copies, near)
