"""Row ids by hour and the one-hot dictionary against plain Python."""

from __future__ import annotations

import datetime as dt
import random

from demandgrid.operators.encode import encode_rows, token_dictionary
from demandgrid.operators.ids import ids_by_hour


def test_ids_follow_hour_zone_and_count(spark):
    draw = random.Random(5)
    hours = [None, *[dt.datetime(2026, 1, 1, h) for h in range(5)]]
    # One hour holds most rows; zones span several blocks, some are negative or missing, and rows repeat.
    rows = [(draw.choice(hours + [hours[2]] * 9), draw.choice([None, *range(-2000, 5000, 37)]), draw.randrange(3)) for _ in range(3000)]
    found = ids_by_hour(spark.createDataFrame(rows, "start timestamp_ntz, zone int, n int").repartition(7), "start", "zone", ["n"])
    assert found.columns == ["start", "zone", "n", "id"]
    first_if_null = lambda v: (v is not None, v or 0) if not isinstance(v, dt.datetime) else (True, v.hour)
    expected = sorted(rows, key=lambda r: tuple(map(first_if_null, r)))
    assert [tuple(r)[:3] for r in sorted(found.collect(), key=lambda r: r.id)] == expected
    assert sorted(r.id for r in found.collect()) == list(range(1, len(rows) + 1))
    assert ids_by_hour(spark.createDataFrame([], "start timestamp_ntz, zone int, n int"), "start", "zone").count() == 0


def test_rows_list_the_ranks_of_their_known_tokens(spark):
    train = spark.createDataFrame([("b", "1"), ("a", "10"), ("a", "9"), ("é", None)], "X string, Y string")
    dictionary = token_dictionary(train.where("Y is not null"), ["X", "Y"])
    assert [tuple(r) for r in dictionary.orderBy("index").collect()] == [("X=a", 0), ("X=b", 1), ("Y=1", 2), ("Y=10", 3), ("Y=9", 4)]
    rows = spark.createDataFrame([(1, "a", "9"), (2, "b", None), (3, "c", "10"), (4, "c", "c"), (5, "a", "9"), (6, None, None)], "id int, X string, Y string")
    found = {r.id: r.indices for r in encode_rows(rows, ["X", "Y"], dictionary).collect()}
    assert found == {1: [0, 4], 2: [1], 3: [3], 4: [], 5: [0, 4], 6: []}
