"""Exact byte-pair encoding by dynamic programming over prefixes.

Each prefix of a word has exactly one encoding, so it has exactly one last token.
An automaton over the vocabulary lists the tokens that end at a position; the
last token is the one that stands compatibly after the last token of the prefix
before it. Two tokens are compatible if no merge across their border would have
come before the merges that made them. Back-pointers then give the ids, in time
linear in the word, however long it is.

The tokenizer file must be a ``tokenizers`` BPE model with byte-level characters
and an end-of-word suffix. Its own normaliser and splitting rule are used.
Null and empty texts encode to no ids.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

#: Words whose encoding a worker remembers.
REMEMBERED = 120_000


class Encoder(dict):
    """Maps a word to its ids and remembers words met lately, up to twice ``REMEMBERED``."""

    def __init__(self, model: str):
        super().__init__()
        self.older: dict[str, tuple[int, ...]] = {}
        spec = json.loads(model)
        self.suffix = spec["model"]["end_of_word_suffix"]
        vocabulary = spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token = {i: t for t, i in (vocabulary | special).items()}
        self.special = special
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")
        library = Tokenizer.from_str(model)
        self.normalize, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.latin_words = self._latin_pattern().findall
        self.alphabet = self._alphabet()

        # Merges in order of rank: the pair a token is made of, and the token a pair makes.
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        self.rank = dict.fromkeys(vocabulary.values(), -1)
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, made = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self.merged[pair] = rank
            if made not in self.halves:
                self.halves[made], self.rank[made] = pair, rank
        self.known: dict[tuple[int, int], bool] = {}
        self.tokens = ahocorasick.Automaton()
        for text, i in vocabulary.items():
            symbols = self._symbols(text.removesuffix(self.suffix), ended=text.endswith(self.suffix) and text != self.suffix)
            if i not in self.halves or self._stands(*self.halves[i], self.rank[i]):
                self.tokens.add_word(symbols, (len(symbols), i))
        self.tokens.make_automaton()

    @staticmethod
    def _alphabet() -> list[str]:
        """The character that stands for each byte: printable ones for themselves, the rest from U+0100 on."""
        printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        others = iter(range(0x100, 0x200))
        return [chr(b if b in printable else next(others)) for b in range(256)]

    @staticmethod
    def _latin_pattern() -> re.Pattern[str]:
        """The splitting rule for characters up to U+00FF: contractions, letters, single numbers, other marks."""
        kinds = {kind: "".join(re.escape(chr(c)) for c in range(256) if unicodedata.category(chr(c))[0] == kind) for kind in "LN"}
        space = r"\t-\r \x85\xa0"
        return re.compile(rf"[{kinds['L']}]+|[{kinds['N']}]|'(?:s|t|re|ve|m|ll|d)|[^{space}{kinds['L']}{kinds['N']}]+")

    @staticmethod
    def _symbols(text: str, ended: bool = True) -> str:
        """The last character of a word is a symbol of its own."""
        return text[:-1] + chr(ord(text[-1]) + 0xE000) if ended and text else text

    def _stands(self, left: int, right: int, before: float = float("inf")) -> bool:
        """Whether the border between two tokens outlasts all merges of rank under ``before``.

        Merges are undone from the last one on. A pair that meets at the border
        must not merge before the token that was just undone was made; of equal
        ranks, the merge further left comes first.
        """
        rank, halves, merged = self.rank, self.halves, self.merged
        while True:
            if merged.get((left, right), before) < before:
                return False
            if rank[left] < 0 and rank[right] < 0:
                return True
            if rank[left] > rank[right]:
                before, left = rank[left], halves[left][1]
            else:
                before, right = rank[right] + 0.5, halves[right][0]

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, given in byte-level characters."""
        last, lengths = [-1] * (len(word) + 1), [0] * (len(word) + 1)
        known = self.known
        for end, (length, token) in self.tokens.iter(self._symbols(word)):
            end += 1
            if last[end] >= 0:
                continue
            previous = last[end - length]
            if end > length:
                if previous < 0:
                    continue
                fits = known.get((previous, token))
                if fits is None:
                    if len(known) >= 4 * REMEMBERED:
                        known.clear()
                    fits = known[previous, token] = self._stands(previous, token)
                if not fits:
                    continue
            last[end], lengths[end] = token, length
        ids, end = [], len(word)
        while end:
            ids.append(last[end])
            end -= lengths[end]
        return ids[::-1]

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.older.get(word)
        if ids is None:
            ids = tuple(self.encode_word("".join([self.alphabet[b] for b in word.encode()])))
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def words(self, text: str) -> list[str]:
        """The normalised words of a text without special tokens."""
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            text = self.normalize(text)
            return [text[a:b] for _, (a, b) in self.split(text)]
        # Up to U+00FF, normalising only changes case and white space, and the characters' classes are settled.
        return self.latin_words(text.lower())

    def encode(self, text: str | None) -> list[int]:
        """Ids of a text; strings of special tokens in it become those tokens."""
        text = text or ""
        if not any(map(text.__contains__, self.special)):
            return list(chain.from_iterable(map(self.__getitem__, self.words(text))))
        ids: list[int] = []
        for piece in self.special_pattern.split(text):
            ids += [self.special[piece]] if piece in self.special else chain.from_iterable(map(self.__getitem__, self.words(piece)))
        return ids

    def decode(self, ids: list[int]) -> str:
        """The tokens' strings; this kind of file names no decoder, so they are set apart by spaces."""
        return " ".join(map(self.token.__getitem__, ids))


_loaded: dict[str, Encoder] = {}


def encoder(model: str) -> Encoder:
    """The encoder of a tokenizer file's content, loaded once in a process."""
    key = hashlib.sha256(model.encode()).hexdigest()
    if key not in _loaded:
        _loaded[key] = Encoder(model)
    return _loaded[key]


def encode_texts(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id and ids of every row's whole text."""
    model = documents.sparkSession.sparkContext.broadcast(open(tokenizer_file, encoding="utf-8").read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(model.value).encode
        for batch in batches:
            for part in _parts(batch):
                ids = [encode(text.as_py()) for text in part["text"]]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def encoding_digests(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode every row's whole text; returns doc_id, n_tokens, ids_sha256 and decoded_sha256."""
    model = documents.sparkSession.sparkContext.broadcast(open(tokenizer_file, encoding="utf-8").read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(model.value)
        number = {i: str(i) for i in bpe.token}.__getitem__
        for batch in batches:
            sizes, written, decoded = [], [], []
            for text in batch["text"]:
                ids = bpe.encode(text.as_py())
                sizes.append(len(ids))
                written.append(hashlib.sha256(" ".join(map(number, ids)).encode()).hexdigest())
                decoded.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(written, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _parts(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Smaller batches, so that the ids of only some texts are held at once."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
