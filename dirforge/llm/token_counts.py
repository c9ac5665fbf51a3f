"""Token counts of whole texts, for tokenizers that drop white space.

With such a tokenizer no token reaches over white space, so a text's count is
the sum over its words. Texts are taken in blocks of about equal bytes, long
texts are cut at white space, and every word that a worker hasn't met lately is
encoded once, in a batch. Only lengths leave the worker.

Defined results: null counts as an empty text, of no bytes and no tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from dirforge.llm import textarrays as ta
from dirforge.llm.bpe import byte_characters, load_tokenizer
from dirforge.workers import ensure_workers_can_import

#: Texts with more tokens are reported as over the limit.
TOKEN_LIMIT = 2048
#: Words that a worker remembers at a time.
REMEMBERED = 600_000
#: Stands for the end of a piece; words that hold it go to the tokenizer.
MARK = "\x01"


def slices(text: bytes, most: int = ta.BLOCK_BYTES) -> Iterator[bytes]:
    """Parts of about ``most`` bytes, cut at spaces or line ends only."""
    first = 0
    while len(text) - first > most:
        cut = max(text.rfind(b" ", first + 1, first + most), text.rfind(b"\n", first + 1, first + most))
        if cut < 0:
            after = [at for at in (text.find(b" ", first + most), text.find(b"\n", first + most)) if at >= 0]
            cut = min(after, default=len(text))
        yield text[first:cut]
        first = cut
    yield text[first:]


class WordMerger:
    """Counts the tokens of one word by its merges alone.

    For vocabularies that lower-case words, split them by a pattern and mark the
    last character of each piece. With the mark as a character of its own that
    merges first, plain byte-pair merging gives the same tokens. Characters
    that Unicode normalisation may change are left to the tokenizer.
    """

    def __init__(self, config: dict) -> None:
        model, splitter = config["model"], config["pre_tokenizer"]["pretokenizers"][0]
        suffix, byte_of = model["end_of_word_suffix"], byte_characters()
        ranks = {bytes([b]): b for b in range(256)} | {bytes([b]) + MARK.encode(): 256 + b for b in range(256)}
        for pair in model["merges"]:
            merged = "".join(pair if isinstance(pair, list) else pair.split(" "))
            end = MARK.encode() if merged.endswith(suffix) else b""
            ranks.setdefault(bytes(map(byte_of.get, merged.removesuffix(suffix))) + end, len(ranks))
        self.pieces = regex.compile(splitter["pattern"]["Regex"])
        self.merger = tiktoken.Encoding("pieces", pat_str=f"[^{MARK}]*{MARK}", mergeable_ranks=ranks, special_tokens={})

    @staticmethod
    def fits(config: dict) -> bool:
        steps = [s["type"] for part in ("normalizer", "pre_tokenizer") for s in
                 next((v for v in (config[part] or {}).values() if isinstance(v, list)), [])]
        return steps == ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"] and bool(config["model"]["end_of_word_suffix"])

    def count(self, word: str) -> int:
        return len(self.merger.encode_ordinary("".join(p + MARK for p in self.pieces.findall(word.lower()))))


class Counter:
    """Counts tokens by words, which it remembers up to a limit."""

    def __init__(self, vocabulary: str) -> None:
        self.tokenizer = load_tokenizer(vocabulary)
        if len(self.tokenizer.encode(" \t\n ", add_special_tokens=False)):
            raise ValueError("this tokenizer keeps white space, so counts don't add up over words")
        config = json.loads(vocabulary)
        self.merger = WordMerger(config) if WordMerger.fits(config) else None
        self.known: dict[bytes, int] = {}

    def count(self, texts: list[bytes]) -> list[int]:
        """Tokens in each text."""
        words = [text.split() for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        left = []
        for word in set().union(*words).difference(self.known):
            own = word.decode()
            if self.merger and max(own) < "\u0250" and "<|" not in own and MARK not in own:
                self.known[word] = self.merger.count(own)
            else:
                left.append(word)
        found = self.tokenizer.encode_batch_fast([word.decode() for word in left], add_special_tokens=False)
        self.known.update(zip(left, map(len, found)))
        return [sum(map(self.known.__getitem__, own)) for own in words]


_counters: dict[int, Counter] = {}


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of each document."""
    ensure_workers_can_import(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = ta.schema_with(docs.select("doc_id"), "n_bytes long, n_tokens long, over_limit boolean")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        if key not in _counters:
            _counters.clear()
            _counters[key] = Counter(shared.value)
        counter = _counters[key]
        for batch in batches:
            for block in ta.blocks(batch.column(1)):
                own = batch.slice(block.first, len(block))
                texts = own.column(1).cast(pa.binary()).to_pylist()
                totals = counter.count([t or b"" for t in texts]) if len(block) > 1 else [
                    sum(counter.count([part])[0] for part in slices(texts[0] or b""))]
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), pa.array([len(t or b"") for t in texts], pa.int64()), pa.array(totals, pa.int64()),
                     pa.array([n > limit for n in totals])], schema.names)

    return docs.select("doc_id", "text").mapInArrow(count, schema)
