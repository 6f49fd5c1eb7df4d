"""Files of token ids, each document compressed on its own.

A table in this format is a folder:

* ``tokens/``: Parquet files in order of document id. Each row is a block of
  consecutive documents: ``file`` and ``block`` number it, ``doc_ids``,
  ``n_tokens`` and ``offsets`` are its index, ``frames`` holds the compressed
  ids end to end, and ``dictionary`` is the SHA-256 of the dictionary.
* ``dictionary/``: the zstandard dictionary that all documents share, trained
  on the serialised ids of a sample of them.

One document is read by its block's index and one frame, whatever the size of
the rest. Ids are little-endian unsigned 16-bit integers before compression,
or 32-bit ones (``wide``) if the vocabulary needs them.
"""

from __future__ import annotations

import codecs
import functools
import hashlib
import os
import string
import unicodedata
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from demandgrid.llm.batches import lists, pieces, utf8
from demandgrid.llm.memory import Cache
from demandgrid.llm.token_counts import byte_letters
from demandgrid.session import run_folder, ship_package

#: File of the tokenizer in the folder of tokenizers, and the id that ends each document.
TOKENIZER, END = "word_bpe_49k.json", 1
#: Documents that the dictionary is trained on at most, its size in bytes, and bytes of text in a block.
SAMPLE, DICTIONARY_BYTES, BLOCK_BYTES = 2000, 64 << 10, 4 << 20
#: ASCII signs that never join the letters before or after them; an apostrophe may.
SIGNS = string.punctuation.replace("'", "")
#: Words whose ids a worker remembers, in each of two generations.
WORDS = 300_000
BLOCK = (
    "file int, block int, doc_ids array<long>, n_tokens array<int>, offsets array<int>, "
    "frames binary, dictionary string, wide boolean"
)


@functools.cache
def _encoder(model: str) -> Callable[[str], bytes]:
    """Ids, as 32-bit integers, of a piece of text without blanks; one cache for each Python worker."""
    tokenizer = Tokenizer.from_str(model)
    merges = tokenizer.model
    pack = lambda numbers: array("I", numbers).tobytes()
    letters = "".join(letter for _, letter in sorted(byte_letters().items()))

    def compute(piece: str) -> bytes:
        if piece.isalpha() and "\u03a3" not in piece and unicodedata.is_normalized("NFC", piece) and (low := piece.lower()).isalpha():
            # One word that normalises to its lower case (a capital sigma may not): only the merges are left to do.
            return cache[low] if low != piece else pack([t.id for t in merges.tokenize(codecs.charmap_decode(piece.encode(), "strict", letters)[0])])
        return pack(tokenizer.encode(piece, add_special_tokens=False).ids)

    def ids(piece: str) -> bytes:
        word = piece.rstrip(SIGNS)
        if len(word) < len(piece) and word.isalpha() and word.lower().isalpha():
            return cache[word] + cache[piece[len(word) :]]  # signs after letters are always apart from them
        return cache[piece]

    cache = Cache(compute, WORDS)
    return ids


def _lower(text: str) -> str:
    """The text in lower case, if the tokenizer sees no difference: special tokens' strings keep their case."""
    try:
        text.encode("latin-1")  # beyond these characters, case can depend on the neighbours
    except UnicodeEncodeError:
        return text
    return text if "<|" in text else text.lower()


def encode(texts: list[str], model: str) -> list[bytes]:
    """Each text's ids with the end id. The tokenizer must drop white space and case, so blanks separate its pieces.

    Each distinct piece of the texts is looked up once.
    """
    ids, end = _encoder(model), np.uint32(END).tobytes()
    texts = pa.array([_lower(text).replace("\n", " ") for text in texts], pa.large_string())
    split = pc.split_pattern(texts, " ")
    found = split.flatten().dictionary_encode()
    coded = pa.array([ids(piece) for piece in found.dictionary.to_numpy(zero_copy_only=False).tolist()], pa.large_binary()).take(found.indices)
    if not len(coded):
        return []
    bounds = np.frombuffer(coded.buffers()[1], np.int64)[split.offsets.to_numpy()].tolist()
    data = (coded.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
    return [data[a:b] + end for a, b in zip(bounds, bounds[1:])]


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str) -> None:
    """Tokenise ``text`` and write it to ``folder`` in order of ``doc_id``, null first.

    Null and empty texts hold the end id alone. Rows with one id are ordered by
    text, and all are written. An empty table gives a folder without blocks.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        model = file.read()
    wide = Tokenizer.from_str(model).get_vocab_size() > 1 << 16
    kind = np.uint32 if wide else np.uint16
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    chosen = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE).distinct()
    sample = [r["text"] for r in documents.join(F.broadcast(chosen), "doc_id").select("text").limit(SAMPLE).collect()]
    coded = [np.frombuffer(x, np.uint32).astype(kind).tobytes() for x in encode(sample, model)]
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, coded).as_bytes()
    except zstandard.ZstdError:  # too few documents to learn from
        trained = b""
    digest = hashlib.sha256(trained).hexdigest()
    spark.createDataFrame([(digest, bytearray(trained))], "sha256 string, dictionary binary").coalesce(1).write.parquet(f"{folder}/dictionary")
    shared = spark.sparkContext.broadcast((model, trained))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, trained = shared.value
        compressor = zstandard.ZstdCompressor(3, zstandard.ZstdCompressionDict(trained) if trained else None)
        part, block = TaskContext.get().partitionId(), 0
        for batch in batches:
            for a, b in pieces(utf8(batch["text"])[1], BLOCK_BYTES):
                ids = encode(batch["text"].slice(a, b - a).to_pylist(), model)
                frames = [compressor.compress(np.frombuffer(x, np.uint32).astype(kind).tobytes()) for x in ids]
                sizes = np.array([len(x) // 4 for x in ids], np.int32)
                offsets = np.cumsum([0, *map(len, frames)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part], pa.int32()), pa.array([block], pa.int32()),
                        pa.array([batch["doc_id"].slice(a, b - a).to_pylist()], pa.list_(pa.int64())),
                        lists(sizes, np.array([0, b - a])), lists(offsets, np.array([0, b - a + 1])),
                        pa.array([b"".join(frames)]), pa.array([digest]), pa.array([wide]),
                    ],
                    ["file", "block", "doc_ids", "n_tokens", "offsets", "frames", "dictionary", "wide"],
                )
                block += 1

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_order = documents.repartitionByRange(n, "doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    in_order.mapInArrow(run, BLOCK).write.parquet(f"{folder}/tokens")


def read_token_files(spark: SparkSession, folder: str, doc_id: int | None = None) -> DataFrame:
    """(doc_id, start, ids) of all documents, or of one; ``start`` counts the ids before the document."""
    blocks = spark.read.parquet(f"{folder}/tokens")
    digest, trained = spark.read.parquet(f"{folder}/dictionary").first()
    if hashlib.sha256(trained).hexdigest() != digest:
        raise ValueError(f"the dictionary in {folder} is damaged")
    shared = spark.sparkContext.broadcast(bytes(trained))
    total = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda x, n: x + n)
    # Running sums within each file, then over the files, of which there are as many as write tasks.
    sums = blocks.select("file", "block", total.alias("n")).withColumn("before", F.sum("n").over(Window.partitionBy("file").orderBy("block")) - F.col("n"))
    files = sums.groupBy("file").agg(F.sum("n").alias("all")).withColumn("base", F.sum("all").over(Window.orderBy("file")) - F.col("all"))
    index = sums.join(files, "file").select("file", "block", (F.col("before") + F.col("base")).alias("start"))
    if doc_id is not None:
        blocks = blocks.where(F.array_contains("doc_ids", F.lit(doc_id).cast("long")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(shared.value) if shared.value else None)
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary"] != digest:
                    raise ValueError(f"a block in {folder} needs another dictionary")
                starts = row["start"] + np.cumsum([0, *row["n_tokens"]])
                at = [i for i, d in enumerate(row["doc_ids"]) if doc_id is None or d == doc_id]
                frame = lambda i: row["frames"][row["offsets"][i] : row["offsets"][i + 1]]
                ids = [np.frombuffer(decompressor.decompress(frame(i)), np.uint32 if row["wide"] else np.uint16) for i in at]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["doc_ids"][i] for i in at], pa.int64()), pa.array(starts[at]),
                        lists(np.concatenate(ids).astype(np.int32), np.cumsum([0, *map(len, ids)])),
                    ],
                    ["doc_id", "start", "ids"],
                )

    return blocks.join(index, ["file", "block"]).mapInArrow(run, "doc_id long, start long, ids array<int>")


def token_file_round_trip(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and return each one's place, size and checksum.

    ``tokenizers`` is the folder with the tokenizer, TOKENIZER_DIR unless given.
    The files stay in the shared work folder.
    """
    folder = run_folder(spark, "token-files")
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER)
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, bounds = batch["ids"].flatten().to_numpy(), batch["ids"].offsets.to_numpy()
            bounds = bounds - bounds[0]
            sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["start"], pa.array(np.diff(bounds).astype(np.int64)), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return read_token_files(spark, folder).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
