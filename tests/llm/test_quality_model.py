import numpy as np
from pyspark.sql import functions as F

from demandgrid.llm import quality_model as qm


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(3)
    rows = rng.random((6000, len(qm.STATISTICS)))
    label = ((rows[:, 2] > 0.5) ^ (rows[:, 7] > 0.3)).astype(float)
    model = qm.fit(rows[:4000], label[:4000])
    assert np.mean((model.score(rows[4000:]) > 0.5) == label[4000:]) > 0.97


def test_scores_equal_a_walk_down_each_tree():
    rng = np.random.default_rng(4)
    rows = rng.random((500, len(qm.STATISTICS)))
    model = qm.fit(rows, (rows[:, 1] + rows[:, 5] > 1).astype(float))
    for row, score in zip(rows[:50], model.score(rows[:50])):
        total = model.start
        for feature, limit, leaf in zip(model.feature, model.limit, model.leaf):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > limit[node] else 1)
            total += leaf[node - len(feature)]
        assert abs(score - 1 / (1 + np.exp(-total))) < 1e-12


def test_held_out_accuracy(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where("quality is not null")
    scored = qm.document_quality_scores(spark, f"{data_root}/sf0.1").where("held_out").join(labels, "doc_id")
    share = {r["quality"]: r["hit"] for r in scored.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("hit")).collect()}
    print(share)
    assert share[0] > 0.85 and share[1] > 0.95


def test_odd_rows(spark):
    rows = [(1, None, 1.0), (2, "", 1.0), (None, "a b", 1.0), (3, "z" * 200_000, 1.0), (3, "z", 1.0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, score double")
    none = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int")
    found = qm.score_quality(frame, none).collect()
    assert len(found) == 5 and all(0 <= r["score"] <= 1 for r in found)
    both = spark.createDataFrame([(1, 1), (3, 0)], "doc_id long, quality int")
    assert qm.score_quality(frame, both).count() == 5
    assert qm.score_quality(frame.limit(0), both).count() == 0
