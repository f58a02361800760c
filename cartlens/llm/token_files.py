"""Write a corpus as token ids and read it back.

A token table is a folder of Parquet files in the order of doc_id.  Each row is a
chunk: the ids of some neighbouring documents, packed by ``simple8b``, with the id
and the end of each document.  Chunks are decoded on their own, so a reader can start
anywhere and a lost task is simply run again.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from cartlens.llm import simple8b
from cartlens.llm.text import bound_batches

#: Ids from which a chunk is closed; its last document stays whole.
CHUNK = 32_768
#: Pieces of text whose ids are remembered by a Python process.
KNOWN_PIECES = 1_000_000
#: Unseen pieces that are merged in one call.
MERGED_PIECES = 1000

#: A chunk's file and place in it, the ids before it in that file, and its documents.
CHUNKS = "shard int, chunk int, first long, doc_ids array<long>, ends array<long>, n_tokens long, packed binary"
CHUNK_SCHEMA = pa.schema({
    "shard": pa.int32(), "chunk": pa.int32(), "first": pa.int64(), "doc_ids": pa.list_(pa.int64()),
    "ends": pa.list_(pa.int64()), "n_tokens": pa.int64(), "packed": pa.binary()})
DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.binary()})

#: White space other than spaces and line breaks, as Unicode or Python have it.
OTHER_SPACE = re.compile("[\t\x0b-\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: A line break, a word and signs, each of which a byte-level tokenizer takes by itself.
PLAIN = re.compile(r"(\n?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def byte_letters() -> dict[int, str]:
    """Character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the others come after 255 in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {byte: chr(256 + k) for k, byte in enumerate(b for b in range(256) if b not in printable)}


class PieceEncoder:
    """Encodes texts piece by piece and remembers the ids of each piece.

    A byte-level tokenizer never merges across a space between two visible characters,
    so what lies between such spaces can be encoded alone, together with the space before it.
    """

    def __init__(self, tokenizer: Tokenizer, definition: str) -> None:
        self.tokenizer = tokenizer
        self.letters = byte_letters()
        # The same merges, for words that are already cut and written in these letters.
        self.merger = Tokenizer.from_str(definition)
        self.merger.pre_tokenizer = CharDelimiterSplit("\n")
        # Only the first token of a piece holds its space or line break.
        self.opens = np.zeros(self.merger.get_vocab_size(), bool)
        self.opens[[number for token, number in self.merger.get_vocab().items()
                    if token.startswith((self.letters[ord(" ")], self.letters[ord("\n")]))]] = True
        self.known: dict[str, bytes] = {}

    @functools.lru_cache(maxsize=10_000)
    def signs(self, signs: str) -> bytes:
        return encode_whole(self.tokenizer, [signs])[0]

    def in_letters(self, word: str) -> str:
        return word if word.isascii() else word.encode("utf-8").decode("latin-1").translate(self.letters)

    def learn(self, pieces: Iterable[str]) -> None:
        """Remember the ids of pieces, each with a line break or else a space before it."""
        plain, cut, other = [], [], []
        known = self.known
        space, line = self.letters[ord(" ")], self.letters[ord("\n")] + "\n"
        for piece in pieces:
            if found := PLAIN.fullmatch(piece):
                broken, word, signs = found.groups()
                if signs and not broken and word in known:
                    known[piece] = known[word] + self.signs(signs)
                    continue
                plain.append(piece)
                word = f"{line if broken else space}{self.in_letters(word)}"
                cut.append(f"{word}\n{signs}" if signs else word)
            else:
                other.append(piece)
        for start in range(0, len(cut), MERGED_PIECES):
            [ids] = encode_whole(self.merger, ["\n".join(cut[start:start + MERGED_PIECES])])
            starts = (4 * np.flatnonzero(self.opens[np.frombuffer(ids, "<u4")])).tolist()
            self.known.update(zip(plain[start:start + MERGED_PIECES],
                                  (ids[a:b] for a, b in zip(starts, [*starts[1:], len(ids)]))))
        self.known.update(zip(other, encode_whole(
            self.tokenizer, [piece if piece.startswith("\n") else f" {piece}" for piece in other])))

    def __call__(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        cut = [[text] if crowded(text) else text.replace("\n", " \n").split(" ") for text in texts]
        firsts = encode_whole(self.tokenizer, [pieces[0] for pieces in cut])
        self.learn(set().union(*(pieces[1:] for pieces in cut)).difference(self.known))
        return [b"".join([first, *map(self.known.__getitem__, pieces[1:])]) for first, pieces in zip(firsts, cut)]


def crowded(text: str) -> bool:
    """Whether a text has white space other than single spaces and one or two line breaks before visible characters."""
    return ("  " in text or " \n" in text or "\n " in text or "\n\n\n" in text or text.startswith(" ")
            or text.endswith((" ", "\n")) or OTHER_SPACE.search(text) is not None)


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def encode_whole(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    return [as_bytes(found.ids) for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@functools.lru_cache(maxsize=2)
def text_encoder(definition: str) -> Callable[[list[str]], list[bytes]]:
    """Function from texts to their ids, as little-endian unsigned 32-bit numbers.

    Strings in a text that look like special tokens are ordinary text.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    settings = json.loads(definition)
    split = settings["pre_tokenizer"] or {}
    by_piece = (settings["model"]["type"] == "BPE" and settings["normalizer"] is None
                and not settings["model"].get("dropout") and split.get("type") == "ByteLevel"
                and split.get("use_regex", True) and not split["add_prefix_space"]
                and all(token["special"] for token in settings["added_tokens"]))
    return PieceEncoder(tokenizer, definition) if by_piece else functools.partial(encode_whole, tokenizer)


def chunk_row(shard: int, chunk: int, first: int, documents: list[tuple[int | None, bytes]]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(ids for _, ids in documents), "<u4")
    ends = np.cumsum([len(ids) // 4 for _, ids in documents])
    return pa.RecordBatch.from_pydict({
        "shard": [shard], "chunk": [chunk], "first": [first], "doc_ids": [[doc_id for doc_id, _ in documents]],
        "ends": [ends.tolist()], "n_tokens": [len(ids)], "packed": [simple8b.pack(ids)]}, CHUNK_SCHEMA)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int | None = 0) -> None:
    """Write the ids of all texts (doc_id, text) as a token table at ``path``, in the order of doc_id.

    ``tokenizer_file`` is a definition of the tokenizers library.  Each document ends
    with ``end_id``, unless that is None.  Null texts are empty.  Documents without a
    doc_id come first; those that share one are in the order of a hash of their text.
    """
    bound_batches()
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = b"" if end_id is None else as_bytes([end_id])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids, shard = text_encoder(definition.value), TaskContext.get().partitionId()
        chunk, first, waiting, held = 0, 0, [], 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), to_ids(batch["text"].to_pylist())):
                waiting.append((doc_id, ids + end))
                held += len(waiting[-1][1]) // 4
                if held >= CHUNK:
                    yield chunk_row(shard, chunk, first, waiting)
                    chunk, first, waiting, held = chunk + 1, first + held, [], 0
        if waiting:
            yield chunk_row(shard, chunk, first, waiting)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                        F.xxhash64("text").alias("hash"))
    (texts.repartitionByRange("doc_id", "hash").sortWithinPartitions("doc_id", "hash").select("doc_id", "text")
     .mapInArrow(encode, CHUNKS).write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token table: doc_id, start (ids of all documents before it) and ids.

    ``ids`` holds little-endian unsigned 32-bit numbers.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = simple8b.unpack(row["packed"]).astype("<u4").tobytes()
                starts = [0, *row["ends"][:-1]]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": row["doc_ids"], "start": [row["before"] + row["first"] + k for k in starts],
                    "ids": [ids[4 * a:4 * b] for a, b in zip(starts, row["ends"])]}, DOCUMENT_SCHEMA)

    chunks = spark.read.schema(CHUNKS).parquet(path)
    before, shards = 0, []
    for row in chunks.groupBy("shard").agg(F.sum("n_tokens").alias("n")).orderBy("shard").collect():
        shards.append((row["shard"], before))
        before += row["n"]
    # One row per written file.
    return chunks.join(F.broadcast(spark.createDataFrame(shards, "shard int, before long")), "shard").select(
        "first", "before", "doc_ids", "ends", "packed").mapInArrow(decode, "doc_id long, start long, ids binary")
