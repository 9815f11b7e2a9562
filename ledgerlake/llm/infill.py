"""Training texts for filling in the middle.

A text is cut into prefix, middle and suffix, and the middle is moved to the end, behind markers
that tell a model what is missing. The cuts fall between units (characters by default), at
places drawn from a hash of the document's id, so that every run gives the same texts.
"""

from __future__ import annotations

import hashlib
import struct

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerlake.llm.text import limit_batches

#: Markers before prefix, suffix and middle. A text that holds one is left as it is.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Columns of a rearranged text.
CUT = {
    "n_units": pa.int64(),
    "form": pa.string(),
    "prefix_chars": pa.int64(),
    "middle_chars": pa.int64(),
    "output": pa.string(),
}


def _cut(units: regex.Pattern, text: str, draws: tuple, plain: int, suffix_first: int) -> tuple:
    """Number of units, form, length of prefix and middle, and the rearranged text."""
    match = units.fullmatch(text)
    ends = match.ends(1) if match else []
    if not ends or draws[2] % 100 >= 100 - plain or any(x in text for x in (PREFIX, SUFFIX, MIDDLE)):
        return len(ends), "plain", None, None, text
    first, last = sorted(x % (len(ends) + 1) for x in draws[:2])
    start, end = (ends[x - 1] if x else 0 for x in (first, last))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if draws[3] % 100 < suffix_first:
        form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return len(ends), form, start, end - start, output


def move_middles(
    docs: DataFrame,
    unit: str = ".",
    seed: int = 1,
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
) -> DataFrame:
    """Every document's text rearranged for filling in the middle: doc_id, n_units, form,
    prefix_chars, middle_chars, output.

    ``unit`` is a pattern whose repetitions make up a text; one match of them all yields every
    place at which a text may be cut. ``form`` is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix first, for ``suffix_first_percent`` of the rearranged texts) or ``plain``: texts
    that are null, empty, hold a marker or aren't made up of units, and ``plain_percent`` of
    the others, stay as they are and have no lengths. Rows that repeat a doc_id draw the same
    numbers; a null doc_id draws as an empty one. Other columns are ignored.
    """
    limit_batches(docs.sparkSession)

    @F.arrow_udf(from_arrow_schema(pa.schema(list(CUT.items()))))
    def cut(ids: pa.Array, texts: pa.Array) -> pa.Array:
        units = regex.compile(f"({unit})*", regex.DOTALL)
        rows = []
        for doc_id, text in zip(ids, texts, strict=True):
            name = f"{seed}:{doc_id.as_py() or ''}".encode()
            draws = struct.unpack(">4I", hashlib.sha256(name).digest()[:16])
            rows.append(_cut(units, text.as_py() or "", draws, plain_percent, suffix_first_percent))
        columns = zip(*rows, strict=True) if rows else [[]] * len(CUT)
        arrays = [pa.array(x, t) for x, t in zip(columns, CUT.values(), strict=True)]
        return pa.StructArray.from_arrays(arrays, list(CUT))

    named = docs.select("doc_id", cut(F.col("doc_id").cast("string"), "text").alias("cut"))
    return named.select("doc_id", "cut.*")


def restored(output: Column, form: Column) -> Column:
    """The text that ``move_middles`` made an output from."""

    def parts(first: str, second: str) -> tuple[Column, Column, Column]:
        rest = F.substr(output, F.lit(len(first) + 1))
        one = F.substring_index(rest, second, 1)
        rest = F.substr(rest, F.length(one) + len(second) + 1)
        two = F.substring_index(rest, MIDDLE, 1)
        return one, two, F.substr(rest, F.length(two) + len(MIDDLE) + 1)

    prefix, suffix, middle = parts(PREFIX, SUFFIX)
    late_suffix, late_prefix, late_middle = parts(SUFFIX, PREFIX)
    return (
        F.when(form == "psm", F.concat(prefix, middle, suffix))
        .when(form == "spm", F.concat(late_prefix, late_middle, late_suffix))
        .otherwise(output)
    )
