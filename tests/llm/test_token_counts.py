import os
import random

from tokenizers import Tokenizer

from demandgrid.llm.token_counts import TOKENIZER, count_tokens, whole_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def test_most_of_the_vocabulary_is_whole():
    whole = whole_tokens(Tokenizer.from_file(PATH))
    assert " the" in whole and "\n" in whole and len(whole) > 45_000


def test_same_counts_as_the_library(spark):
    rng = random.Random(4)
    texts = [None, "", " ", "x" * 30_000, "it's  we'll\n\n<|endoftext|> <|endoftext|><|endoftext", "日本語 тест 😀é"]
    texts += ["".join(rng.choice(["the", " ", "\n", "é", "'s", "42", "!?", "Qz", "\t"]) for _ in range(rng.randrange(900))) for _ in range(40)]
    rows = [(i, t, "old") for i, t in enumerate(texts)] + [(None, "same row", None)] * 2
    found = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3), PATH).collect()
    library = Tokenizer.from_file(PATH)
    assert len(found) == len(rows)
    for row in found:
        assert row["n_tokens"] == len(library.encode(row["text"] or "", add_special_tokens=False).ids)
    assert count_tokens(spark.createDataFrame([], "text string"), PATH).count() == 0
