"""Token counts of texts, without tokenising most of them.

A vocabulary string that the tokenizer turns into itself alone is one token
wherever it is a whole pre-token. These strings are proved once, before the
job; in the texts they are counted as they stand. Only the other pre-tokens
go through the tokenizer, each distinct one once while it is remembered.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer, pre_tokenizers

from demandgrid.llm.batches import pieces, utf8
from demandgrid.llm.memory import Cache
from demandgrid.llm.pretokens import pretokens
from demandgrid.session import ship_package

#: File of the tokenizer in the folder of tokenizers, and the count above which a text is over the limit.
TOKENIZER, LIMIT = "byte_bpe_50k.json", 1024


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The strings of the vocabulary that are one pre-token and encode alone as one token."""
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    letters = {c: b for b, c in byte_letters().items()}
    strings = []
    for token in tokenizer.get_vocab():
        if token not in special:
            try:
                strings.append(bytes(letters[c] for c in token).decode())
            except UnicodeDecodeError:  # part of a character is never a pre-token
                continue
    single = [s for s, cuts in zip(strings, pretokens(strings)) if len(cuts) == 1]
    return frozenset(s for s, e in zip(single, tokenizer.encode_batch(single, add_special_tokens=False)) if len(e.ids) == 1)


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it prints, else one from 256 on."""
    printing = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printing]
    return {b: chr(b) for b in printing} | {b: chr(256 + i) for i, b in enumerate(others)}


@functools.cache
def _counter(model: str, whole: frozenset[str]) -> tuple[Cache, str | None]:
    """One counter of pre-tokens for each Python worker, and the special string that splits texts."""
    tokenizer = Tokenizer.from_str(model)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    count = lambda piece: 1 if piece in whole else len(tokenizer.encode(piece, add_special_tokens=False).ids)
    return Cache(count), special[0] if special else None


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the number of tokens of ``text`` as the tokenizers library counts them.

    The file must describe a byte-level BPE with the usual pre-tokens, no
    normaliser and at most one special token, whose string counts as one token
    inside texts. Other columns stay; one named ``n_tokens`` is replaced. Null
    and empty texts have 0 tokens.
    """
    ship_package(documents.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        model = file.read()
    tokenizer = Tokenizer.from_str(model)
    parts = json.loads(model)
    if (
        not isinstance(tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel)
        or parts["pre_tokenizer"]["add_prefix_space"] or parts["normalizer"] or len(parts["added_tokens"]) > 1
        or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts["added_tokens"])
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level tokenizer")
    shared = documents.sparkSession.sparkContext.broadcast((model, whole_tokens(tokenizer)))
    documents = documents.drop("n_tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, special = _counter(*shared.value)
        for batch in batches:
            offsets = utf8(batch["text"])[1]
            found = np.zeros(batch.num_rows, np.int64)
            for a, b in pieces(offsets):
                texts = batch["text"].slice(a, b - a).fill_null("").to_pylist()
                rows = range(a, b)
                if special and any(special in t for t in texts):
                    cut = [t.split(special) for t in texts]
                    found[a:b] += [len(x) - 1 for x in cut]
                    rows = [r for r, x in zip(rows, cut) for _ in x]
                    texts = [t for x in cut for t in x]
                for row, tokens in zip(rows, pretokens(texts)):
                    found[row] += sum([counts[t] for t in tokens])
            yield batch.append_column("n_tokens", pa.array(found))

    return documents.mapInArrow(run, StructType([*documents.schema, StructField("n_tokens", LongType())]))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Size and token count of each document, and whether it exceeds the limit.

    ``tokenizers`` is the folder with the tokenizer, TOKENIZER_DIR unless given.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    counted = count_tokens(documents, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return counted.select("doc_id", n_bytes, "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"))
