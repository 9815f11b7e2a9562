"""Scoring text with a probabilistic suffix tree, beside a plain word-frequency score.

The tree predicts the next byte from as much of the text before it as training text supports.
A context belongs to the tree if its next bytes are distributed clearly differently from those
of the context without its oldest byte; a place in a text is scored by the longest of its
contexts that does. Distributions are smoothed by those of the shorter context.

The tree grows with the training text and is never in one place. Contexts that end in the same
bytes meet in one bucket, which knows all that their part of the tree depends on; only the
distributions after up to two bytes, at most 2**24 numbers, are sent to every task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.shares import (
    bucket_bounds,
    deal_documents,
    from_planes,
    in_planes,
    joined,
    lengths,
    messages,
)
from ledgerlake.llm.text import limit_batches, lower_ascii, slices, utf8, word_hashes, word_starts
from ledgerlake.session import materialize

#: Bytes of the longest context.
DEPTH = 5
#: Bits that a context's own distribution must save over all training text to enter the tree.
LEAST_GAIN = 8
#: Added to the count of every word in the word-frequency score.
WORD_SMOOTHING = 0.1

_SPACE, _END = 0x20, 0x0A
#: An odd number and its inverse modulo 2**24, to spread contexts over the buckets.
_FACTOR = 0x9E3779
_INVERSE = pow(_FACTOR, -1, 1 << 24)
#: Parts of a code that contexts of 0 to 2 bytes leave, and of a spread code for 3 to 5 bytes.
_NEAR = (0xFF, 0xFFFF, 0xFFFFFF)
_FAR = (0xFFFFFF00000000FF, 0xFFFFFF000000FFFF, 0xFFFFFF0000FFFFFF)


def spelled(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts as lower-cased words with a space after each, and a line feed at the end; where
    each text starts, and where each token, a word with its space or the line feed, starts."""
    positions, bounds = word_starts(data, starts)
    symbols = lower_ascii()
    symbols[[*range(0x09, 0x0E)]] = _SPACE
    data = symbols[data]
    begins = np.zeros(len(data), np.int64)
    begins[positions] = 1
    inside = np.flatnonzero(data != _SPACE)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    place = np.arange(len(inside)) + np.cumsum(begins)[inside] - 1 + text[inside]
    letters = np.searchsorted(inside, starts)
    new_starts = letters + bounds + np.arange(len(starts))
    out = np.full(new_starts[-1], _SPACE, np.uint8)
    out[place] = data[inside]
    ends = new_starts[1:] - 1
    out[ends] = _END
    tokens = np.insert(place[begins[inside] > 0], bounds[1:], ends)
    return out, new_starts, tokens


def context_codes(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each byte with the DEPTH bytes before it, the nearest lowest, as one number. A text is
    preceded by a line feed, and that by nothing."""
    codes = symbols.astype(np.uint64)
    place = np.arange(len(symbols)) - np.repeat(starts[:-1], np.diff(starts))
    for back in range(1, DEPTH + 1):
        earlier = np.zeros(len(symbols), np.uint64)
        earlier[back:] = symbols[:-back]
        earlier[place < back] = 0
        earlier[place == back - 1] = _END
        codes |= earlier << np.uint64(8 * back)
    return codes


def _texts_codes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The code of every byte of the spelled texts, and each text's range in that list."""
    parts, bounds, before = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)], 0
    for i, j in slices(starts):
        symbols, ranges, _ = spelled(data[starts[i] : starts[j]], starts[i : j + 1] - starts[i])
        parts.append(context_codes(symbols, ranges))
        bounds.append(ranges[1:] + before)
        before += len(symbols)
    return np.concatenate(parts), np.concatenate(bounds)


def spread(codes: np.ndarray) -> np.ndarray:
    """Codes rearranged so that the three nearest bytes, shuffled, decide their bucket."""
    near = (codes >> np.uint64(8)) * np.uint64(_FACTOR) & np.uint64(0xFFFFFF)
    far = codes >> np.uint64(32) & np.uint64(0xFFFF)
    return near << np.uint64(40) | far << np.uint64(8) | codes & np.uint64(0xFF)


def refined(codes: np.ndarray, counts: np.ndarray, shorter: np.ndarray, part: int) -> np.ndarray:
    """Probability of each code's byte after a context one byte longer than that of ``shorter``,
    or as it was where that context is not in the tree. ``part`` is the part of a code that
    holds the longer context and the byte; ``counts`` are those of the training text."""
    longer, first, number = np.unique(codes & np.uint64(part), return_index=True, return_inverse=True)
    shorter = shorter[first]
    n = np.bincount(number, counts, len(longer))
    _, context = np.unique(longer >> np.uint64(8), return_inverse=True)
    total, kinds = np.bincount(context, n)[context], np.bincount(context, n > 0)[context]
    saved = n * np.log2(np.maximum(n, 1) / np.maximum(total, 1) / shorter)
    kept = np.bincount(context, saved)[context] >= LEAST_GAIN
    # a context with many different next bytes says less about those it has not seen yet
    own = (n + kinds * shorter) / np.maximum(total + kinds, 1)
    return np.where(kept, own, shorter)[number]


def _count_near(batches):
    for batch in batches:
        codes, bounds = _texts_codes(*utf8(batch.column(0)))
        training = np.repeat(batch.column(1).to_numpy(zero_copy_only=False), np.diff(bounds))
        both = (codes & np.uint64(_NEAR[-1])) << np.uint64(1) | training.astype(np.uint64)
        both, counts = np.unique(both, return_counts=True)
        counts *= (both & np.uint64(1)).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"code": (both >> np.uint64(1)).astype(np.int64), "n": counts})


def near_probabilities(docs: DataFrame, training) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all bytes with up to two before them, sorted, and their probabilities."""
    text = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    counted = text.mapInArrow(_count_near, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n"))
    counted = counted.toArrow().sort_by("code")
    codes, counts = counted["code"].to_numpy().astype(np.uint64), counted["n"].to_numpy()
    probability = np.full(len(codes), 1 / 256)
    for part in _NEAR:
        probability = refined(codes, counts, probability, part)
    return codes, probability


def _share_words(share: pa.Table) -> tuple[np.ndarray, ...]:
    """Distinct word hashes of a share, each word's number among them, and texts' ranges."""
    data, starts = utf8(share["text"])
    parts, bounds, before = [], [np.zeros(1, np.int64)], 0
    for i, j in slices(starts):
        words, ranges = word_hashes(data[starts[i] : starts[j]], starts[i : j + 1] - starts[i])
        parts.append(words)
        bounds.append(ranges[1:] + before)
        before += len(words)
    distinct, number = np.unique(np.concatenate(parts), return_inverse=True)
    return distinct, number, np.concatenate(bounds)


def _send(buckets: int):
    """A share's distinct words and codes with their counts in training texts, by bucket."""

    def run(share: pa.Table) -> pa.Table:
        training = share["training"].to_numpy(zero_copy_only=False)
        words, number, bounds = _share_words(share)
        counts = np.bincount(number[np.repeat(training, np.diff(bounds))], minlength=len(words))
        codes, bounds = _texts_codes(*utf8(share["text"]))
        codes = spread(codes)
        distinct = np.unique(codes)
        seen, often = np.unique(codes[np.repeat(training, np.diff(bounds))], return_counts=True)
        code_counts = np.zeros(len(distinct), np.uint32)
        code_counts[np.searchsorted(distinct, seen)] = often
        tables = []
        for kind, values, n in (("words", words, counts), ("codes", distinct, code_counts)):
            numbers, cuts = bucket_bounds(values, buckets)
            own = share["share"][0].as_py()
            sent = messages(numbers, own, cuts, in_planes, values=values, counts=n.astype(np.uint32))
            tables.append(sent.append_column("kind", pa.array([kind] * len(sent), pa.string())))
        return pa.concat_tables(tables)

    return run


def _answer(near):
    """For every word sent, the whole corpus's count; for every code, its byte's log10
    probability. The first row of a bucket of words has its totals."""

    def run(bucket: pa.Table) -> pa.Table:
        distinct, number = np.unique(from_planes(bucket["values"], np.uint64), return_inverse=True)
        totals = np.bincount(number, from_planes(bucket["counts"], np.uint32))
        once = np.zeros((2, len(bucket)), np.int64)
        if bucket["kind"][0].as_py() == "words":
            answers = totals.astype(np.int64)
            once[:, 0] = totals.sum(), (totals > 0).sum()
        else:
            codes, probability = near.value
            nearest = (distinct >> np.uint64(40)) * np.uint64(_INVERSE) & np.uint64(0xFFFF)
            probability = probability[np.searchsorted(codes, nearest << np.uint64(8) | distinct & np.uint64(0xFF))]
            for part in _FAR:
                probability = refined(distinct, totals, probability, part)
            answers = np.log10(probability).astype(np.float32)
        cuts = np.cumsum(lengths(bucket, "values", np.uint64))[:-1]
        sent = pa.array([x.tobytes() for x in np.split(answers[number], cuts)], pa.binary())
        columns = {x: bucket[x] for x in ("share", "kind", "bucket")}
        return pa.table({**columns, "answer": sent, "tokens": once[0], "known": once[1]})

    return run


def _score(tokens: int, known: int, ends: int):
    def run(share: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("bucket")
        words, codes = (answers.filter(pc.equal(answers["kind"], x)) for x in ("words", "codes"))
        _, number, bounds = _share_words(share)
        counts = joined(words, "answer", np.int64)[number]
        logs = np.append(0, np.cumsum(np.log10(counts + WORD_SMOOTHING)))
        seen = np.append(0, np.cumsum(counts > 0))
        n_tokens = np.diff(bounds) + 1
        mass = np.log10(tokens + WORD_SMOOTHING * (known + 1))
        base = np.diff(logs[bounds]) + np.log10(ends + WORD_SMOOTHING) - n_tokens * mass
        spelling, starts = _texts_codes(*utf8(share["text"]))
        _, number = np.unique(spread(spelling), return_inverse=True)
        logs = joined(codes, "answer", np.float32)[number].astype(float)
        return pa.table(
            {
                "doc_id": share["doc_id"],
                "training": share["training"],
                "n_tokens": n_tokens,
                "n_known": np.diff(seen[bounds]) + (ends > 0),
                "train_tokens": np.full(len(share), tokens),
                "base_score": base,
                "score": np.add.reduceat(logs, starts[:-1]),
            }
        )

    return run


def score_texts(docs: DataFrame, training) -> DataFrame:
    """Log10 probability of every text under two models learned from part of the documents.

    ``training`` is a boolean column of ``docs`` that depends on doc_id alone. Returns doc_id,
    training, n_tokens (words and one end), n_known (tokens that occur in training texts),
    train_tokens, base_score (from single words' frequencies) and score (the suffix tree's, which
    spells every word byte by byte). Words are separated by white space, with A-Z lower-cased.
    A null or empty text is its end alone. Rows that repeat a doc_id are scored, and learned
    from, one by one. Without training texts all counts are zero and all bytes equally likely.
    Other columns are ignored.
    """
    limit_batches(docs.sparkSession)
    near = docs.sparkSession.sparkContext.broadcast(near_probabilities(docs, training))
    dealt, shares = deal_documents(docs)
    dealt = dealt.withColumn("training", F.coalesce(training, F.lit(False)))
    sent = dealt.groupBy("share").applyInArrow(
        _send(1 + shares // 4), "bucket bigint, share bigint, values binary, counts binary, kind string"
    )
    answers = materialize(
        sent.groupBy("kind", "bucket").applyInArrow(
            _answer(near),
            "share bigint, kind string, bucket bigint, answer binary, tokens bigint, known bigint",
        ),
        "word-and-code-counts",
    )
    tokens, known = (x or 0 for x in answers.agg(F.sum("tokens"), F.sum("known")).first())
    ends = docs.where(training).count()  # every training text ends once
    return dealt.groupBy("share").cogroup(answers.groupBy("share")).applyInArrow(
        _score(tokens + ends, known + (ends > 0), ends),
        "doc_id bigint, training boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double",
    )
