import os
import random

import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from demandgrid.llm import byte_bpe
from demandgrid.llm.pretokens import pretokens

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS))
LIBRARY = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={})
ODD = st.text(st.sampled_from("'''strevmld  \n\t 　\x1c\u0085aZé1²٣字!-́😀\0"), max_size=30)


@settings(max_examples=600, deadline=None)
@given(st.lists(ODD, max_size=4))
def test_pretokens_are_the_patterns_matches(texts):
    assert pretokens(texts) == [regex.findall(PATTERN, t) for t in texts]


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60))
def test_merging_gives_the_librarys_ids(text):
    assert [i for t in pretokens([text])[0] for i in byte_bpe.merge(t.encode(), RANKS)] == LIBRARY.encode_ordinary(text)


def test_round_trip_over_odd_rows(spark):
    rng = random.Random(2)
    texts = [None, "", " ", "a" * 40_000, "it's we'll 'S <|endoftext|>\r\n\n  x", "日本語のテキスト " * 50]
    texts += ["".join(rng.choice("ab cdé\n'1.") for _ in range(rng.randrange(3000))) for _ in range(30)]
    rows = [(i, t, "old", i) for i, t in enumerate(texts)] + [(None, "twice", None, None)] * 2
    frame = spark.createDataFrame(rows, "doc_id long, text string, ids string, decoded_from int").repartition(3)
    coded = byte_bpe.encode(frame, RANKS)
    for row in byte_bpe.decode(coded, RANKS).collect():
        text = row["text"] or ""
        assert row["ids"] == LIBRARY.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()
        assert all(text.encode()[s:].startswith(LIBRARY.decode_single_token_bytes(i)) for i, s in zip(row["ids"], row["starts"]))
    assert byte_bpe.encode(frame.limit(0), RANKS).count() == 0
