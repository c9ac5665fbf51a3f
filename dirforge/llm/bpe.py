"""Byte-level BPE encoding and decoding with a compiled lexicon.

Most running words of a corpus are a few frequent ones. Their ids are compiled
once into a transducer (``lexicon``), which workers map into memory; only words
outside it are merged, by the tokenizer itself, so results equal its own.

Texts are cut before a space that follows a non-space. No token reaches over
such a place, and what stands on either side doesn't change the other side.

Defined results: null counts as an empty text, which has no tokens. Special
strings inside a text are recognised as the tokenizer does by default.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dirforge.llm import textarrays as ta
from dirforge.llm.lexicon import Lexicon, compile_lexicon
from dirforge.session import cut_lineage, run_folder
from dirforge.workers import ensure_workers_can_import

#: Frequent words that the lexicon holds.
LEXICON_WORDS = 30_000
#: Merged words that a worker remembers at a time.
REMEMBERED = 200_000
#: How byte-level BPE vocabularies of this kind split a text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACE_RUN = re.compile(r"\s ")
_SAFE_CUT = re.compile(r"(?<=\S)(?= )")


def load_tokenizer(vocabulary: str) -> Tokenizer:
    """A tokenizer from the text of its file, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_characters() -> dict[str, int]:
    """How byte-level vocabularies write bytes: printable Latin-1 ones as
    themselves, the others in order as characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def token_bytes(tokenizer: Tokenizer) -> dict[int, bytes]:
    """The bytes of every token."""
    byte_of = byte_characters()
    return {i: bytes(map(byte_of.get, token)) if all(c in byte_of for c in token) else token.encode()
            for token, i in tokenizer.get_vocab(with_added_tokens=True).items()}


class Strings:
    """Byte strings by number, joined for many numbers at once."""

    def __init__(self, strings: list[bytes]) -> None:
        self.lengths = np.array([len(s) for s in strings], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(strings), dtype=np.uint8)

    def join(self, numbers: np.ndarray) -> bytes:
        lengths = self.lengths[numbers]
        ends = np.cumsum(lengths)
        shifts = np.repeat(self.starts[numbers] - ends + lengths, lengths)
        shifts += np.arange(len(shifts))
        return self.data[shifts].tobytes()


class Encoder:
    """Encodes and decodes whole texts by their words."""

    def __init__(self, vocabulary: str, lexicon: Lexicon | None) -> None:
        self.tokenizer = load_tokenizer(vocabulary)
        self.lexicon = lexicon
        tokens = token_bytes(self.tokenizer)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.tokens = Strings([tokens.get(i, b"") for i in range(max(tokens) + 1)])
        self.decimals = Strings([b"%d," % i for i in range(max(tokens) + 1)])
        self.known: dict[str, bytes] = {}
        # Where ids follow the order of merges, merging by least id is the same
        # and several times faster.
        model = json.loads(vocabulary)["model"]
        ids = [model["vocab"]["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in model["merges"]]
        added = set(self.tokenizer.get_added_tokens_decoder())
        self.merger = tiktoken.Encoding("words", pat_str=WORD_PATTERN, special_tokens={}, mergeable_ranks={
            token: i for i, token in tokens.items() if i not in added}) if ids == sorted(ids) else None

    def merge(self, words: list[str]) -> list[bytes]:
        """Ids of words or short texts, by the merges of the vocabulary."""
        if self.merger is None:
            return [array("i", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        one = lambda word: self.tokenizer.encode(word, add_special_tokens=False).ids
        return [array("i", one(word) if any(s in word for s in self.special) else
                      self.merger.encode_ordinary(word)).tobytes() for word in words]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        cut = [text.split(" ") if not _SPACE_RUN.search(text) else
               [part[i > 0 :] for i, part in enumerate(_SAFE_CUT.split(text))] for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*(parts[1:] for parts in cut)).difference(self.known))
        spaced = [" " + word for word in new]
        found = self.lexicon.find([word.encode() for word in spaced]) if self.lexicon else [None] * len(new)
        unseen = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(unseen, self.merge([spaced[i] for i in unseen])):
            found[i] = ids
        self.known.update(zip(new, found))
        heads = self.merge([parts[0] for parts in cut])
        return [np.frombuffer(head + b"".join(map(self.known.__getitem__, parts[1:])), dtype=np.int32)
                for head, parts in zip(heads, cut)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; special tokens stand as their strings."""
        return self.tokens.join(ids).decode("utf-8", errors="replace")


def frequent_words(docs: DataFrame, most: int = LEXICON_WORDS) -> list[str]:
    """The words that stand most often after a space, over all documents."""
    words = docs.select(F.explode(F.slice(F.split("text", " "), 2, 2**31 - 1)).alias("word"))
    counts = words.where(F.length("word") > 0).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    # Written first: collected directly, every partition would send its own list.
    best = cut_lineage(counts.orderBy(F.col("n").desc(), "word").limit(most), "frequent-words")
    return [row.word for row in best.collect()]


def publish_lexicon(docs: DataFrame, vocabulary: str) -> str:
    """Compile the corpus's frequent words and give the file to all executors.

    The file lies in the shared scratch folder, so an executor that starts
    later fetches it too. Returns the name that workers know it by.
    """
    spark = docs.sparkSession
    words = [" " + word for word in frequent_words(docs)]
    encoded = load_tokenizer(vocabulary).encode_batch_fast(words, add_special_tokens=False)
    arrays = compile_lexicon({word.encode(): e.ids for word, e in zip(words, encoded)})
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(run_folder(spark, "lexicon") + ".bin")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = files.create(path)
    out.write(bytearray(arrays.tobytes()))
    out.close()
    spark.sparkContext.addFile(files.makeQualified(path).toString())
    return path.getName()


_encoders: dict[str, Encoder] = {}


def _worker_encoder(name: str, vocabulary) -> Encoder:
    """One encoder for all tasks of a worker; the latest lexicon only."""
    if name not in _encoders:
        _encoders.clear()
        arrays = np.memmap(SparkFiles.get(name), dtype=np.int32, mode="r")
        _encoders[name] = Encoder(vocabulary.value, Lexicon(np.asarray(arrays)))
    return _encoders[name]


def _over_blocks(docs: DataFrame, tokenizer_file: str, columns: list[str], added: str, row) -> DataFrame:
    """``columns`` with what ``row(encoder, ids)`` returns for each text."""
    ensure_workers_can_import(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = file.read()
    name = publish_lexicon(docs, vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    source = docs.select(*(F.col(f"`{c}`") for c in dict.fromkeys([*columns, "text"])))
    text, kept = source.columns.index("text"), len(columns)
    schema = ta.schema_with(docs.select(*(F.col(f"`{c}`") for c in columns)), added)
    arrow = {"array": pa.list_(pa.int32()), "long": pa.int64(), "string": pa.string()}
    kinds = [arrow[field.dataType.typeName()] for field in schema[kept:]]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(name, shared)
        for batch in batches:
            for block in ta.blocks(batch.column(text)):
                own = batch.slice(block.first, len(block))
                texts = [text or "" for text in own.column(text).to_pylist()]
                found = zip(*(row(encoder, ids) for ids in encoder.encode(texts)))
                yield pa.RecordBatch.from_arrays([*own.columns[:kept], *map(pa.array, found, kinds)], schema.names)

    return source.mapInArrow(encode, schema)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """All columns of ``docs`` and the token ids of each text as ``token_ids``,
    in place of any column of that name."""
    columns = [c for c in docs.columns if c.lower() != "token_ids"]
    return _over_blocks(docs, tokenizer_file, columns, "token_ids array<int>", lambda _, ids: (ids,))


def encoding_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode each text: ``doc_id``, ``n_tokens`` and the SHA-256 of
    the ids (decimal, joined by commas) and of the decoded text."""
    def digests(encoder: Encoder, ids: np.ndarray) -> tuple[int, str, str]:
        return (len(ids), hashlib.sha256(encoder.decimals.join(ids)[:-1]).hexdigest(),
                hashlib.sha256(encoder.decode(ids).encode()).hexdigest())

    return _over_blocks(docs, tokenizer_file, ["doc_id"],
                        "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)
