"""Byte-level BPE: texts to token ids, and ids back to bytes.

Texts are cut by :mod:`pretokens`; each pre-token's ids come from merging its
bytes pair by pair, lowest rank first, and are cached.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from demandgrid.llm.batches import lists, pieces, ranges, utf8
from demandgrid.llm.memory import Cache
from demandgrid.llm.pretokens import pretokens
from demandgrid.session import ship_package

#: File of ranks in the folder of tokenizers.
RANKS = "byte_bpe_50k.tiktoken"


def read_ranks(path: str) -> dict[bytes, int]:
    """Rank, and so id, of each token's bytes."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one pre-token: the pair of lowest rank merges first, the leftmost of equals."""
    if piece in ranks:
        return [ranks[piece]]
    ends = list(range(1, len(piece) + 1))  # by start of a part; 0 where a part was merged away
    before = list(range(-1, len(piece) - 1))
    rank_at = lambda a: ranks.get(piece[a : ends[ends[a]]]) if ends[a] < len(piece) else None
    waiting = [(rank, a, ends[ends[a]]) for a in range(len(piece) - 1) if (rank := rank_at(a)) is not None]
    heapq.heapify(waiting)
    while waiting:
        rank, a, end = heapq.heappop(waiting)
        if not ends[a] or ends[a] >= len(piece) or ends[ends[a]] != end or rank_at(a) != rank:
            continue  # one of the two parts has changed since
        gone, ends[a] = ends[a], end
        ends[gone] = 0
        if end < len(piece):
            before[end] = a
        for b in (before[a], a):
            if b >= 0 and (rank := rank_at(b)) is not None:
                heapq.heappush(waiting, (rank, b, ends[ends[b]]))
    out, a = [], 0
    while a < len(piece):
        out.append(ranks[piece[a : ends[a]]])
        a = ends[a]
    return out


def _encoder(ranks: tuple) -> Cache:
    """Ids by pre-token, for one task; ``ranks`` is the vocabulary in order of id."""
    by_token = {token: rank for rank, token in enumerate(ranks) if token is not None}
    return Cache(lambda piece: array("i", merge(piece.encode(), by_token)).tobytes())


def in_order(ranks: dict[bytes, int]) -> tuple:
    """The tokens by id; None where an id is free."""
    tokens = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tuple(tokens)


def encode(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``ids`` and ``starts``, the token ids of ``text`` and the byte where each begins.

    Keeps all other columns; columns named ``ids`` or ``starts`` are replaced.
    Null and empty texts have no tokens. Strings of special tokens are text.
    """
    spark = documents.sparkSession
    ship_package(spark)
    tokens = spark.sparkContext.broadcast(in_order(ranks))
    documents = documents.drop("ids", "starts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _encoder(tokens.value)
        size = np.array([len(t or b"") for t in tokens.value], np.int32)
        for batch in batches:
            offsets = utf8(batch["text"])[1]
            for a, b in pieces(offsets, 1 << 22):
                part = batch.slice(a, b - a)
                texts = part["text"].fill_null("").to_pylist()
                coded = []
                for c, d in pieces(offsets[a : b + 1]):
                    coded += [b"".join([cache[t] for t in x]) for x in pretokens(texts[c:d])]
                ids = np.frombuffer(b"".join(coded), np.int32)
                bounds = np.cumsum([0, *(len(x) // 4 for x in coded)])
                ends = np.concatenate([[0], np.cumsum(size[ids], dtype=np.int64)])
                starts = (ends[:-1] - np.repeat(ends[bounds[:-1]], np.diff(bounds))).astype(np.int32)
                columns = [*part.columns, lists(ids, bounds), lists(starts, bounds)]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "ids", "starts"])

    numbers = ArrayType(IntegerType())
    return documents.mapInArrow(run, StructType([*documents.schema, StructField("ids", numbers), StructField("starts", numbers)]))


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes of the tokens in ``ids`` end to end; null ids give null.

    Keeps all other columns; one named ``decoded`` is replaced.
    """
    encoded = encoded.drop("decoded")
    tokens = encoded.sparkSession.sparkContext.broadcast(in_order(ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = np.array([len(t or b"") for t in tokens.value])
        first = np.cumsum(size) - size
        letters = np.frombuffer(b"".join(t or b"" for t in tokens.value), np.uint8)
        for batch in batches:
            column = batch["ids"]
            bounds = column.offsets.to_numpy() - column.offsets[0].as_py()
            out = []
            for a, b in pieces(bounds, 1 << 18):
                ids = column.slice(a, b - a).flatten().to_numpy()
                data = letters[ranges(first[ids], size[ids])].tobytes()
                ends = np.concatenate([[0], np.cumsum(size[ids])])[bounds[a : b + 1] - bounds[a]].tolist()
                out += [data[c:d] for c, d in zip(ends, ends[1:])]
            decoded = pa.array(out, pa.binary(), mask=column.is_null().to_numpy(zero_copy_only=False))
            yield batch.append_column("decoded", decoded)

    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField("decoded", BinaryType())]))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Each document's token count, with digests of its ids and of the bytes decoded from them.

    ``tokenizers`` is the folder with the ranks, TOKENIZER_DIR unless given.
    """
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS))
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    digests = encode(documents, ranks).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
    )
    return decode(digests, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
