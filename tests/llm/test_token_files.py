import os
import random
import tempfile

from tokenizers import Tokenizer

from demandgrid.llm import token_files
from demandgrid.llm.memory import Cache
from demandgrid.llm.token_files import END, TOKENIZER, encode, read_token_files, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def test_ids_come_back_in_order(spark):
    rng = random.Random(6)
    texts = [None, "", " ", "It's  THE end.", "<|ENDOFTEXT|> <|endoftext|>x.", "ΟΔΟΣ İx É é.", "a.b,c,. d'm.", "z" * 20_000]
    texts += [" ".join(rng.choice(["The", "Word,", "é.", "\n", "we'll", "12.", "x-y"]) for _ in range(rng.randrange(600))) for _ in range(60)]
    ids = rng.sample(range(-100, 1000), len(texts))
    rows = [*zip(ids, texts), (None, "no id"), (ids[0], "same id"), (ids[0], "same id")]
    folder = tempfile.mkdtemp() + "/tokens"
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), PATH, folder)
    found = sorted(read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    rows.sort(key=lambda r: (r[0] is not None, r[0], r[1] or ""))
    assert [r["doc_id"] for r in found] == [r[0] for r in rows]
    library, start = Tokenizer.from_file(PATH), 0
    for row, (_, text) in zip(found, rows):
        assert row["ids"] == [*library.encode(text or "", add_special_tokens=False).ids, END] and row["start"] == start
        start += len(row["ids"])
    assert read_token_files(spark, folder, ids[9]).collect() == [r for r in found if r["doc_id"] == ids[9]]


def test_a_word_is_merged_once_whatever_signs_follow(monkeypatch):
    merged = []

    class Noted(Cache):
        def __init__(self, compute, *limit):
            super().__init__(lambda piece: merged.append(piece) or compute(piece), *limit)

    monkeypatch.setattr(token_files, "Cache", Noted)
    with open(PATH, encoding="utf-8") as file:
        model = file.read() + " "  # a text of its own, so that no other test has filled its cache
    text = "Été word, word!! WORD...\nword; ÉTÉ. Word?\nété"
    [coded] = encode([text], model)
    assert [*memoryview(coded).cast("I")] == [*Tokenizer.from_file(PATH).encode(text, add_special_tokens=False).ids, END]
    assert sorted(merged) == sorted(["word", "été", ",", "!!", "...", ";", ".", "?"])


def test_odd_characters_are_encoded_as_the_library_does():
    rng = random.Random(8)
    odd = [*"aAeEhHsStT'.,!<|>_-19 \n\t\r\x1c\x85\xa0µßÀÿÉŒœΣσςİıǅʰ²½٣あ한\u0301\u0308\u0331\u0345\u2028\u212a😀", "'s", "'ll", "<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = ["".join(rng.choice(odd[: rng.choice([12, 20, 32, len(odd)])]) for _ in range(rng.randrange(30))) for _ in range(3000)]
    with open(PATH, encoding="utf-8") as file:
        model = file.read()
    library = Tokenizer.from_file(PATH)
    for text, coded in zip(texts, encode(texts, model), strict=True):
        assert [*memoryview(coded).cast("I")] == [*library.encode(text, add_special_tokens=False).ids, END], text


def test_empty_table(spark):
    folder = tempfile.mkdtemp() + "/tokens"
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), PATH, folder)
    assert read_token_files(spark, folder).count() == 0
