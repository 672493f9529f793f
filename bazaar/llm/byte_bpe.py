"""Byte-level BPE encoding and decoding of documents.

A rank file (one base64 token and its rank per line) is turned into a
``tokenizers`` model once, on the driver, and shipped to the tasks as its JSON
text; its size is that of the vocabulary, never of the data. Tasks encode and
decode whole Arrow batches in place, so documents are not shuffled.

Null texts encode as empty ones. Offsets, ids and decoded bytes of an empty text
are empty. Special tokens do not exist: their spelling is ordinary text.

Byte-level models write each byte as one printable character. Encoding maps the
bytes of a text to those characters, decoding maps them back. One character of
the text may be split over several tokens: its bytes are joined before they are
read as UTF-8, and token offsets always name whole characters.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Encoded words that a Python worker remembers; a cache size, without effect on results.
REMEMBERED = 60_000
#: No token reaches over a space into the word before it, so texts may be cut there.
WORD_START = re.compile(r" (?=\S)")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte value 0 to 255.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(spare)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def tokenizer_json(ranks: dict[bytes, int]) -> str:
    """The ``tokenizers`` model that merges as the ranks say.

    Ranks allow any two neighbouring tokens whose joined bytes are a token to
    merge, lowest rank first. So every way to cut a token into two tokens
    becomes a merge, in the order of the joined token's rank.
    """
    chars = byte_characters()
    text = {token: "".join(chars[b] for b in token) for token in ranks}
    merges = [
        [text[token[:cut]], text[token[cut:]]]
        for token in sorted(ranks, key=ranks.__getitem__)
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    byte_level = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False}
    return json.dumps({
        "version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "normalizer": None,
        "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
            {"type": "Split", "pattern": {"Regex": SPLIT_PATTERN}, "behavior": "Isolated", "invert": False}, byte_level]},
        "post_processor": None, "decoder": byte_level,
        "model": {"type": "BPE", "dropout": None, "unk_token": None, "continuing_subword_prefix": None, "end_of_word_suffix": None,
                  "fuse_unk": False, "byte_fallback": False, "ignore_merges": False,
                  "vocab": {text[token]: rank for token, rank in ranks.items()}, "merges": merges},
    })


class WordCodes(dict):
    """Token ids, as native 32-bit integers, of words with a space before them."""

    def __init__(self, model: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(model)
        self.model = self.tokenizer.model
        self.chars = dict(enumerate(byte_characters()))
        self.marks = {mark: self.encode(mark) for mark in ".,;:!?"}

    def encode(self, piece: str) -> bytes:
        return array("i", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        if word.isalpha():  # all letters: one piece for the model, without a look at the split pattern
            mapped = (" " + word).encode("utf-8").decode("latin-1").translate(self.chars)
            code = array("i", [token.id for token in self.model.tokenize(mapped)]).tobytes()
        elif word[-1] in self.marks and word[:-1].isalpha():
            return self[word[:-1]] + self.marks[word[-1]]
        else:
            code = self.encode(" " + word)
        if len(word) <= 64:
            self[word] = code
        return code

    def text_ids(self, text: str | None) -> bytes:
        if not text:
            return b""
        first, *words = WORD_START.split(text)
        return self.encode(first) + b"".join(map(self.__getitem__, words))


@functools.lru_cache(maxsize=2)
def word_codes(model: str) -> WordCodes:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordCodes(model)


def _encode(texts: pa.Array, codes: WordCodes) -> pa.Array:
    """Token ids of each text; a few texts are in work at a time."""
    parts = []
    for at in range(0, len(texts), 500):
        found = [codes.text_ids(text.as_py()) for text in texts[at:at + 500]]
        ends = np.cumsum([0, *[len(code) // 4 for code in found]])
        parts.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32))))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def _decode(lists: pa.Array, table: list[bytes]) -> pa.Array:
    return pa.array((b"".join(map(table.__getitem__, one.values.to_numpy())) if one.is_valid else None for one in lists), pa.binary())


class ByteBpe:
    """Encodes and decodes text columns with the vocabulary of a rank file."""

    def __init__(self, spark: SparkSession, rank_path: str):
        ranks = read_ranks(rank_path)
        self._model = spark.sparkContext.broadcast(tokenizer_json(ranks))
        table = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            table[rank] = token
        self._tokens = spark.sparkContext.broadcast(table)

    def encode(self, text: Column) -> Column:
        """Token ids of a text column, as ``array<int>``."""
        model = self._model

        @F.arrow_udf("array<int>")
        def ids_of(texts: pa.Array) -> pa.Array:
            return _encode(texts, word_codes(model.value))

        # Not deterministic on paper: Spark would run it anew for each use of its result.
        return ids_of.asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that an ``array<int>`` column of token ids stands for; null for null.

        Cast the result to string for text. Ids cut out of the middle of a text
        may start or end inside a character; the bytes are still exact.
        """
        tokens = self._tokens

        @F.arrow_udf("binary")
        def bytes_of(lists: pa.Array) -> pa.Array:
            return _decode(lists, tokens.value)

        return bytes_of(ids)

    def round_trip(self, text: Column) -> Column:
        """``struct<ids, decoded>``: both of the above in one pass, with one Python worker per task."""
        model, tokens = self._model, self._tokens

        @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
        def both(texts: pa.Array) -> pa.Array:
            ids = _encode(texts, word_codes(model.value))
            return pa.StructArray.from_arrays([ids, _decode(ids, tokens.value)], ["ids", "decoded"])

        return both.asNondeterministic()(text)

    def offsets(self, text: Column, ids: Column) -> Column:
        """Per token its start and end in the text, in characters, end exclusive.

        A token that holds only part of a character's bytes gets the whole
        character.
        """
        tokens = self._tokens

        @F.arrow_udf("array<struct<start:int,end:int>>")
        def spans_of(texts: pa.Array, lists: pa.Array) -> pa.Array:
            sizes = np.array([len(token) for token in tokens.value])
            out = []
            for text, one in zip(texts, lists):
                data = np.frombuffer((text.as_py() or "").encode("utf-8"), np.uint8)
                begun = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
                ends = np.cumsum(sizes[one.values.to_numpy()]) if one.values is not None and len(one.values) else np.zeros(0, int)
                starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
                out.append([{"start": int(begun[a + 1] - 1), "end": int(begun[b])} for a, b in zip(starts, ends)])
            return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))

        return spans_of(text, ids)


def round_trip_digests(spark: SparkSession, docs: DataFrame, rank_path: str) -> DataFrame:
    """Token count and digests of every document's ids and of the bytes they decode to."""
    bpe = ByteBpe(spark, rank_path)
    tokenized = docs.select("doc_id", bpe.round_trip(F.col("text")).alias("both"))
    return tokenized.select(
        "doc_id",
        F.size("both.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("both.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("both.decoded", 256).alias("decoded_sha256"),
    )


def run_tokenize_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and decode every document; the vocabulary folder defaults to ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return round_trip_digests(spark, docs, os.path.join(folder, RANK_FILE))
