"""Byte-level BPE encoding and decoding of text columns.

A byte-level vocabulary works on bytes written as printable characters. The rank file is
turned into the ``tokenizers`` library's merge list once, on Spark's driver, and shared with
the tasks; the vocabulary bounds its size. Within a task each distinct word is encoded once.
"""

from __future__ import annotations

import base64
import os
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from ledgerlake.llm.text import limit_batches, utf8

#: Split pattern that belongs to the byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: Words whose ids a task remembers before it starts afresh; affects speed alone.
REMEMBERED_WORDS = 400_000
#: Texts whose words are looked up together.
TEXTS_AT_ONCE = 256


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else one above 255."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class ByteBpe:
    """A byte-level vocabulary with its encoder and its table for decoding."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        characters = byte_characters()
        spelled = {token: "".join(characters[b] for b in token) for token in ranks}
        merges = []
        for token in sorted(ranks, key=ranks.get):
            halves = ((token[:i], token[i:]) for i in range(1, len(token)))
            known = [x for x in halves if x[0] in ranks and x[1] in ranks]
            known.sort(key=lambda x: (ranks[x[0]], ranks[x[1]]))
            merges += [(spelled[a], spelled[b]) for a, b in known]
        vocabulary = {spelled[token]: rank for token, rank in ranks.items()}
        self.encoder = Tokenizer(models.BPE(vocab=vocabulary, merges=merges))
        self.encoder.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(pattern), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        self._start()

    def _start(self) -> None:
        self.known: dict[str, bytes] = {}
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        vocabulary = self.encoder.get_vocab()
        self.tokens = [b""] * (max(vocabulary.values(), default=-1) + 1)
        for token, rank in vocabulary.items():
            self.tokens[rank] = bytes(byte_of[c] for c in token)
        self.token_bytes = np.array([len(x) for x in self.tokens], np.int64)

    def __getstate__(self):
        return self.encoder.to_str()

    def __setstate__(self, state) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.encoder = Tokenizer.from_str(state)
        self._start()

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Read a rank file: a base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            return cls({base64.b64decode(token): int(rank) for token, rank in pairs}, pattern)

    def _bytes_of_ids(self, texts: list[str]) -> list[bytes]:
        found = self.encoder.encode_batch_fast(texts, add_special_tokens=False)
        return [array("i", x.ids).tobytes() for x in found]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in a row, and where each text's ids start.

        The split pattern always cuts before a space that follows another character, and
        takes a single space together with what comes next. So a text without double or
        outer spaces is encoded word by word, each distinct word once; others are encoded
        whole.
        """
        ids: list[bytes] = []
        for first in range(0, len(texts), TEXTS_AT_ONCE):
            part = texts[first : first + TEXTS_AT_ONCE]
            # all words but the first get their space back when they are encoded
            words = [f" {text}".split(" ")[1:] if text[:1] not in ("", " ") else [""] for text in part]
            plain = ["" not in x for x in words]
            heads = self._bytes_of_ids(
                [x[0] if good else text for x, good, text in zip(words, plain, part, strict=True)]
            )
            words = [x[1:] if good else [] for x, good in zip(words, plain, strict=True)]
            if len(self.known) > REMEMBERED_WORDS:
                self.known = {}
            new = list(set(chain.from_iterable(words)).difference(self.known))
            self.known.update(zip(new, self._bytes_of_ids([f" {x}" for x in new]), strict=True))
            look = self.known.__getitem__
            ids += [x + b"".join(map(look, rest)) for x, rest in zip(heads, words, strict=True)]
        starts = np.cumsum([0, *map(len, ids)]) // 4
        return np.frombuffer(b"".join(ids), np.int32), starts.astype(np.int32)


def _encoded(bpe: ByteBpe, texts: pa.Array) -> pa.Array:
    ids, starts = bpe.encode(pc.fill_null(texts, "").to_pylist())
    return pa.ListArray.from_arrays(starts, ids)


def _decoded(table: list[bytes], tokens: pa.Array) -> pa.Array:
    ids, starts = _ids(tokens)
    token = table.__getitem__
    return pa.array(
        [b"".join(map(token, ids[i:j].tolist())) for i, j in zip(starts[:-1], starts[1:], strict=True)],
        pa.binary(),
    )


def _ids(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    tokens = pc.fill_null(tokens, pa.scalar([], tokens.type)) if tokens.null_count else tokens
    starts = tokens.offsets.to_numpy()
    return tokens.flatten().to_numpy(), starts - starts[0]


def encode_texts(docs: DataFrame, bpe: ByteBpe, offsets: bool = False) -> DataFrame:
    """``docs`` with the token ids of ``text`` in ``tokens`` (null or empty text: no ids).

    With ``offsets``, ``token_starts`` holds the character of the text, from 0, in which each
    token begins; tokens that share a character, each holding some of its bytes, give the
    same number. Existing columns of these names are replaced.
    """
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(bpe)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encoded(shared.value, texts)

    @F.arrow_udf("array<int>")
    def locate(texts: pa.Array, tokens: pa.Array) -> pa.Array:
        data, _ = utf8(texts)
        ids, starts = _ids(tokens)
        ends = np.cumsum(shared.value.token_bytes[ids])
        character = np.cumsum((data & 0xC0) != 0x80)
        begins = character[ends - shared.value.token_bytes[ids]] if len(ids) else ends
        before = np.append(begins, 0)[np.minimum(starts[:-1], max(len(ids) - 1, 0))]
        begins = begins - np.repeat(before, np.diff(starts))
        return pa.ListArray.from_arrays(starts.astype(np.int32), begins.astype(np.int32))

    # declared so that the planner keeps one run for all uses of the ids
    docs = docs.withColumn("tokens", encode.asNondeterministic()("text"))
    return docs.withColumn("token_starts", locate("text", "tokens")) if offsets else docs


def decode_tokens(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """``docs`` with the bytes that ``tokens`` stand for in ``decoded`` (no or null tokens: no
    bytes). The result is binary because a token may end inside a character: ids cut at any
    place decode, and bytes joined before they are read as UTF-8 give back every character.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bpe.tokens)

    @F.arrow_udf("binary")
    def decode(tokens: pa.Array) -> pa.Array:
        return _decoded(shared.value, tokens)

    return docs.withColumn("decoded", decode("tokens"))


def encode_and_decode(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """``docs`` with ``tokens`` and ``decoded`` as ``encode_texts`` and ``decode_tokens`` give
    them, in one pass: a task runs one Python process with one vocabulary instead of two."""
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(bpe)

    @F.arrow_udf("struct<tokens: array<int>, decoded: binary>")
    def code(texts: pa.Array) -> pa.Array:
        tokens = _encoded(shared.value, texts)
        return pa.StructArray.from_arrays([tokens, _decoded(shared.value.tokens, tokens)], ["tokens", "decoded"])

    coded = docs.withColumn("tokens", code.asNondeterministic()("text"))
    return coded.withColumns({"decoded": F.col("tokens.decoded"), "tokens": F.col("tokens.tokens")})
