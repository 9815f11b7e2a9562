"""Language identification by cross-parsing.

A suffix automaton of labelled text answers, for each language, how far a new text can be
read on before it stops occurring in that language's sample. Reading greedily cuts the text
into phrases; the language whose sample needs the fewest phrases, each charged the bits
that point into the sample, describes the text best.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.llm.automata import Pieces
from ledgerlake.llm.text import limit_batches, lower_ascii, slices, utf8

#: Language of texts that hold no letter.
UNDETERMINED = "und"
#: Passages of labelled text that a language's sample takes at most, and their length.
SAMPLE_PASSAGES = 160
PASSAGE_CHARS = 200
#: Bytes of text that are parsed together.
SLICE_BYTES = 1 << 20

_GAP = 0x20


def _letters() -> np.ndarray:
    """Byte table that keeps a-z (A-Z as a-z) and all non-ASCII bytes; the rest is a gap."""
    table = lower_ascii()
    kept = np.zeros(256, bool)
    kept[97:123] = True
    kept[128:] = True
    table[~kept[table]] = _GAP
    return table


def _plain(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts with every run of non-letters made one space."""
    data = _letters()[data]
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != _GAP) | (data[:-1] != _GAP)
    kept = np.concatenate([[0], np.cumsum(keep)])
    return data[keep], kept[starts]


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``."""
    moves: list[dict[int, int]] = [{}]
    link, longest, last = [-1], [0], 0
    for symbol in text:
        state, at = len(moves), last
        moves.append({})
        link.append(0)
        longest.append(longest[last] + 1)
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if longest[target] != longest[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                longest.append(longest[at] + 1)
                link[target] = copy
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
                target = copy
            link[state] = target
        last = state
    return moves


@dataclass
class LanguageModel:
    """Per language, a parsing table and the bits that one phrase costs."""

    languages: list[str]
    symbols: np.ndarray
    tables: list[np.ndarray]
    phrase_bits: list[float]

    @classmethod
    def of(cls, samples: dict[str, list[str]]) -> LanguageModel:
        """Build the tables from each language's passages."""
        plain = {}
        for language in sorted(samples):
            data, starts = utf8(pa.array([f" {x} " for x in sorted(samples[language])], pa.string()))
            plain[language] = _plain(data, starts)[0]
        seen = np.unique(np.concatenate([*plain.values(), np.empty(0, np.uint8)]))
        symbols = np.zeros(256, np.int32)
        symbols[seen] = np.arange(1, len(seen) + 1)
        width, tables = len(seen) + 1, []
        for data in plain.values():
            moves = suffix_automaton(symbols[data].tolist())
            table = np.full((len(moves), width), -1, np.int64)
            for state, out in enumerate(moves):
                table[state, list(out)] = list(out.values())
            restart = np.maximum(table[0], 0)
            table = np.where(table >= 0, 2 * width * table, 2 * width * restart + 1)
            tables.append(table.astype(np.int32).ravel())
        bits = [float(np.log2(max(len(x), 2))) for x in plain.values()]
        return cls(list(plain), symbols, tables, bits)

    def costs(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Bits that each language (column) needs for each text (row)."""
        data, starts = _plain(data, starts)
        pieces = Pieces(self.symbols[data], starts)
        cost = [
            (pieces.count_marks(table) + 1) * bits
            for table, bits in zip(self.tables, self.phrase_bits, strict=True)
        ]
        return np.stack(cost, axis=1)


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``labelled``; rows without either are left out.

    Every labelled text is cut into passages of ``PASSAGE_CHARS`` characters from its start to
    its end, and the model is fitted on a bounded sample of them: ``SAMPLE_PASSAGES`` of every
    language, drawn by a hash of ``doc_id`` and place, so that each part of each text has the
    same chance. An empty table gives a model without languages.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    key = ["lang", "doc_id", "__part"]
    last = F.floor((F.length("text") - 1) / PASSAGE_CHARS).cast("int")
    order = Window.partitionBy("lang").orderBy("__drawn", "doc_id", "__part")
    chosen = (
        labelled.select("lang", "doc_id", F.explode(F.sequence(F.lit(0), last)).alias("__part"))
        .withColumn("__drawn", F.xxhash64("doc_id", "__part", F.lit("language sample")))
        .withColumn("__rank", F.row_number().over(order))
        .where(F.col("__rank") <= SAMPLE_PASSAGES)
        .select(*key)
        .distinct()
    )
    passage = F.col("text").substr(F.col("__part") * PASSAGE_CHARS + 1, F.lit(PASSAGE_CHARS))
    passages = (
        labelled.select("lang", "doc_id", "text")
        .join(F.broadcast(chosen), ["lang", "doc_id"])
        .groupBy(*key)
        .agg(F.min(F.lower(passage)).alias("passage"))
    )
    samples: dict[str, list[str]] = {}
    for row in passages.collect():  # at most SAMPLE_PASSAGES short rows per language
        samples.setdefault(row["lang"], []).append(row["passage"])
    return LanguageModel.of(samples)


def _identifier(model: LanguageModel, spark):
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<language: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        model = shared.value
        data, starts = utf8(texts)
        best = np.empty(len(texts), np.int64)
        score = np.ones(len(texts))
        for i, j in slices(starts, SLICE_BYTES):
            cost = model.costs(data[starts[i] : starts[j]], starts[i : j + 1] - starts[i])
            best[i:j] = cost.argmin(1)
            if cost.shape[1] > 1:
                first, second = np.partition(cost, 1, axis=1)[:, :2].T
                score[i:j] = second / (first + second)
        languages = pa.array(model.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([languages, pa.array(score)], ["language", "score"])

    return identify


def has_letter(text: str) -> Column:
    """Whether the column ``text`` holds a letter; false for null."""
    return F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (columns of these names are replaced).

    ``lang_pred`` is one of the model's languages, also for texts in a language it never saw,
    where the score is near 0.5; equal costs go to the language first in code point order.
    ``score`` is the runner-up's share of the two lowest costs: 0.5 for a tie, near 1 for a
    clear case. Texts that are null, empty or hold no letter give ``und`` and 0, and so does
    every text if the model has no languages.
    Texts of any length are parsed whole. Repeated rows are each judged by their text.
    """
    limit_batches(docs.sparkSession)
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    identify = _identifier(model, docs.sparkSession)
    return (
        docs.withColumn("__found", identify(F.lower("text")))
        .withColumn("lang_pred", F.when(has_letter("text"), F.col("__found.language")).otherwise(UNDETERMINED))
        .withColumn("score", F.when(has_letter("text"), F.col("__found.score")).otherwise(0.0))
        .drop("__found")
    )
