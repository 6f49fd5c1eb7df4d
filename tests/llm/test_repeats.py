import random

from demandgrid.llm.repeats import SPAN, remove_repeats

SCHEMA = "doc_id long, text string, gram string, bucket int"


def brute_force(rows):
    """Every window of SPAN bytes, first come first kept; rows have distinct ids."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - SPAN + 1):
            window = data[i : i + SPAN]
            if window in seen:
                gone[i : i + SPAN] = b"\1" * SPAN
            seen.add(window)
        runs = len([r for r in bytes(gone).split(b"\0") if r])
        out[doc_id] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    return out


def invented_rows():
    """Made-up texts with copies, edited copies, shared passages, runs of one character and odd rows."""
    rng = random.Random(5)
    text = lambda n, letters="abcdefgh é\n": "".join(rng.choice(letters) for _ in range(n))
    shared, base = text(170), text(900)
    rows = [base, base, None, "", text(99), shared[:100], shared, "x" * 500, "x" * 130, "ab" * 200, "\0" * 250]
    for _ in range(25):
        edited = list(base)
        for _ in range(rng.randrange(1, 6)):
            edited[rng.randrange(len(edited))] = rng.choice("zyx")
        rows.append("".join(edited))
        cut = rng.randrange(60)
        rows.append(text(rng.randrange(150)) + shared[cut : cut + rng.randrange(90, 170)] + text(rng.randrange(150)))
    rows.append(text(3000) + base[300:600] + text(50) + base[300:600])
    ids = rng.sample(range(-50, 1000), len(rows))
    return [*zip(ids, rows), (None, base[100:400])]


def test_same_as_every_window_compared(spark):
    rows = invented_rows()
    frame = spark.createDataFrame([(*r, "extra", 1) for r in rows], SCHEMA).repartition(3)
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in remove_repeats(frame).collect()}
    assert found == brute_force(rows)


def test_repeated_rows_are_one_document(spark):
    rows = [(1, "a%d" % 7 * 100, None, None)] * 3 + [(2, "b" * 99, None, None)]
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 4 and len({tuple(r) for r in found}) == 2


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
