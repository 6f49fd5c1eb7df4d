import random
import re
from collections import Counter

from pyspark.sql import functions as F

from demandgrid.llm import quality_rules as qr


def statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)), len(covered))


def test_statistics_of_odd_texts(spark):
    rng = random.Random(9)
    texts = [None, "", " \n\t", "a", "a b", "a a a", "a a a a", "x\n\nx\n x\r\nx", "😀é #|\x1c\x85 \xa0", "a b c d a b c", "the end " * 5000]
    texts += ["".join(rng.choice(["a", "bé", " ", " ", "\n", "#", "\x0b"]) for _ in range(rng.randrange(120))) for _ in range(60)]
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, text string").repartition(3)
    found = {r["i"]: tuple(r)[1:] for r in frame.select("i", *qr.text_statistics(F.col("text")).values()).collect()}
    assert found == {i: statistics(t) for i, t in enumerate(texts)}


def test_rules_find_a_planted_conjunction():
    rng = random.Random(0)
    row = lambda: {name: rng.random() for name in qr.FEATURES}
    poor = lambda r: r["symbols"] > 0.7 and r["mean_word"] <= 0.4
    train, test = ([(r, poor(r)) for r in (row() for _ in range(2000))] for _ in range(2))
    rules = qr.learn_rules(train)
    guess = [any(qr._covers(rule, r) for rule in rules) for r, _ in test]
    assert sum(g != bad for g, (_, bad) in zip(guess, test)) < 40
    assert qr.learn_rules([(row(), rng.random() < 0.3) for _ in range(600)]) == []  # nothing to learn
    assert qr.learn_rules([]) == []


def test_held_out_documents(spark, data_root):
    read = lambda name: spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
    labels = read("labels").where("quality is not null")
    learned = qr.judge(read("documents"), labels.where("doc_id % 3 != 0"))
    held = learned.join(labels.where("doc_id % 3 = 0"), "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    kept = {q: share for q, share in held}
    print(kept)
    assert kept[0] < 0.3 and kept[1] > 0.9


def test_filter_keeps_what_the_verdict_keeps(spark, data_root):
    documents, labels = (spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    good = qr.keep_good(documents, labels)
    judged = qr.judge(documents, labels).where("kept")
    assert good.columns == documents.columns
    assert 0 < good.count() < documents.count()
    assert sorted(r[0] for r in good.select("doc_id").collect()) == sorted(r[0] for r in judged.select("doc_id").collect())


def test_odd_tables(spark):
    rows = [(None, "w " * 60, 1), (1, None, 1), (1, " ".join(map(str, range(60))), 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    none = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert sorted((r["n_words"], r["kept"]) for r in qr.judge(frame, none).collect()) == [(0, False), (60, False), (60, True)]
    assert qr.judge(frame.limit(0), none).count() == 0
