"""Text that repeats across documents, found with an enhanced suffix array.

Sorting all suffixes of a text and noting how long neighbours agree gives a tree of intervals:
each stands for a string and holds all of its occurrences. A string is a maximal repeat if its
occurrences differ in the byte before them, too; every repeated string is part of one.

So that many tasks can share the work, each string of the least length is assigned an anchor,
the place inside it with the smallest hash, which is the same wherever the string stands. Texts
are cut into segments, one for each run of strings with the same anchor. Segments whose anchor
stands in one document only are dropped, and the others meet by anchor in one suffix array.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlake.llm.shares import bucket_bounds, deal_documents, in_order, joined, lengths, messages
from ledgerlake.llm.text import mix, slices, utf8

#: Bytes from which a string counts as repeated, and those of an anchor.
LEAST_BYTES, ANCHOR_BYTES = 50, 16
#: Bytes of the longest segment.
SEGMENT_BYTES = 2 * LEAST_BYTES - ANCHOR_BYTES
#: Buckets of anchors per share of documents.
BUCKETS_PER_SHARE = 3
#: Bytes of text whose anchors are found at once.
ANCHOR_SLICE = 1 << 18
#: Segments or suffixes whose bytes are compared at once.
ROWS_AT_ONCE = 1 << 14

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _eight_bytes(data: np.ndarray) -> np.ndarray:
    """The number that the eight bytes from each place on make."""
    out = np.empty(len(data) - 7, np.uint64)
    for first in range(min(8, len(out))):
        rest = data[first:]
        part = rest[: len(rest) // 8 * 8].view(np.uint64)
        out[first::8] = part[: len(out[first::8])]
    return out


def _anchors(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Segments of a slice: first place, number of strings, anchor's hash, document."""
    count = len(data) - ANCHOR_BYTES + 1
    if len(data) < LEAST_BYTES:
        return (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))
    eight = _eight_bytes(data)
    hashes = eight[:count] * _A
    hashes ^= hashes >> np.uint64(29)
    hashes += eight[8 : 8 + count]
    hashes *= _B
    hashes ^= hashes >> np.uint64(32)
    hashes *= _A
    # of equal hashes the first wins, as the place stands in the lower bits
    place_bits = max(int(count).bit_length(), 1)
    low = np.uint64((1 << place_bits) - 1)
    least = hashes & ~low
    least |= np.arange(count, dtype=np.uint64)
    window, span = LEAST_BYTES - ANCHOR_BYTES + 1, 1
    while span < window:
        step = min(span, window - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    document = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[: len(least)]
    inside = np.flatnonzero(np.arange(len(least)) + LEAST_BYTES <= starts[1:][document])
    anchor = (least[inside] & low).astype(np.int64)
    begins = np.ones(len(inside), bool)
    begins[1:] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1] + 1)
    first = np.flatnonzero(begins)
    # chosen for being small, the hashes have to be spread again
    return inside[first], np.diff(first, append=len(inside)), mix(hashes[anchor[first]]), document[inside[first]]


class Segments:
    """The segments of a share of documents and the distinct hashes of their anchors."""

    def __init__(self, share: pa.Table):
        share = in_order(share)
        self.ids = share["doc_id"].to_numpy()
        self.data, self.starts = utf8(share["text"])
        parts = []
        for i, j in slices(self.starts, ANCHOR_SLICE):
            begin = self.starts[i]
            place, count, key, document = _anchors(self.data[begin : self.starts[j]], self.starts[i : j + 1] - begin)
            parts.append((place + begin, count, key, document + i))
        self.place, self.count, self.key, self.document = (np.concatenate(x) for x in zip(*parts, strict=True))
        self.keys, self.key_number = np.unique(self.key, return_inverse=True)

    def choose(self, elsewhere: np.ndarray) -> None:
        """Keep the segments whose anchor stands in another share (``elsewhere``, for each
        distinct hash) or in several documents of this one, and find which have equal bytes."""
        low, high = np.full(len(self.keys), len(self.ids)), np.full(len(self.keys), -1)
        np.minimum.at(low, self.key_number, self.document)
        np.maximum.at(high, self.key_number, self.document)
        kept = np.flatnonzero((elsewhere | (self.ids[low] != self.ids[high]))[self.key_number] if len(self.keys) else [])
        self.place, self.count, self.key, self.document = (
            x[kept] for x in (self.place, self.count, self.key, self.document)
        )
        self.sizes = self.count + LEAST_BYTES - 1
        bytes_hash = np.empty(len(kept), np.uint64)
        for i in range(0, len(kept), ROWS_AT_ONCE):
            rows = np.arange(i, min(i + ROWS_AT_ONCE, len(kept)))
            bytes_hash[rows] = content_hash(self.table(rows), self.sizes[rows])
        order = np.lexsort((self.document, bytes_hash, self.key))
        begins = np.ones(len(order), bool)
        begins[1:] = (bytes_hash[order[1:]] != bytes_hash[order[:-1]]) | (self.key[order[1:]] != self.key[order[:-1]])
        #: The first document's segment for each class of equal ones, and each one's class.
        self.first = order[begins]
        self.kind = np.empty(len(order), np.int64)
        self.kind[order] = np.cumsum(begins) - 1

    def table(self, rows: np.ndarray) -> np.ndarray:
        """Bytes of some segments, one per row, zeros behind them."""
        across = np.arange(SEGMENT_BYTES)
        at = np.minimum(self.place[rows, None] + across, max(len(self.data) - 1, 0))
        return np.where(across < self.sizes[rows, None], self.data[at], 0) if len(rows) else np.empty((0, SEGMENT_BYTES), np.uint8)


def content_hash(rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each row of bytes and its size."""
    padded = np.zeros((len(rows), -(-SEGMENT_BYTES // 8) * 8), np.uint8)
    padded[:, :SEGMENT_BYTES] = rows
    out = sizes.astype(np.uint64)
    for column in padded.view(np.uint64).T:
        out = mix(out ^ column)
    return out


def repeat_intervals(common: np.ndarray, least: int) -> np.ndarray:
    """Intervals of a sorted list of suffixes whose members share ``least`` bytes or more.

    ``common[i]`` says how many bytes suffixes i - 1 and i share. Returns rows of shared
    bytes, first and last suffix; each interval is as wide as its shared bytes allow.
    """
    found: list[tuple[int, int, int]] = []
    stack: list[tuple[int, int]] = []
    for i, shared in enumerate([*common.tolist(), 0]):
        first = i - 1
        while stack and stack[-1][0] > shared:
            length, first = stack.pop()
            found.append((length, first, i - 1))
        if shared >= least and (not stack or stack[-1][0] < shared):
            stack.append((shared, first))
    return np.array(found, np.int64).reshape(-1, 3)


def maximal_repeats(rows: np.ndarray, sizes: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Maximal repeats of a set of strings, with all their occurrences.

    Row i holds ``sizes[i]`` bytes and zeros behind them. Returns the groups (rows of length,
    first and last place in the order) and, in that order, the string and offset of every
    suffix. A string's first byte counts as different from any other's in what stands before.
    """
    width = rows.shape[1]
    counts = np.maximum(sizes - least + 1, 0)
    text = np.repeat(np.arange(len(rows)), counts)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    padded = np.zeros((len(rows), 2 * width), np.uint8)
    padded[:, :width] = rows
    windows = np.lib.stride_tricks.sliding_window_view(padded.ravel(), width)
    place = text * 2 * width + offset
    suffixes = windows[place] if len(text) else np.empty((0, width), np.uint8)
    order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
    del suffixes
    text, offset, place = text[order], offset[order], place[order]
    common, left = np.zeros(len(order), np.int64), sizes[text] - offset
    for i in range(1, len(order), ROWS_AT_ONCE):
        near = windows[place[i - 1 : i + ROWS_AT_ONCE]]
        differ = near[1:] != near[:-1]
        common[i : i + len(differ)] = np.where(differ.any(1), differ.argmax(1), width)
    common[1:] = np.minimum(common[1:], np.minimum(left[1:], left[:-1]))
    before = np.where(offset > 0, rows[text, offset - 1].astype(np.int64), -1 - np.arange(len(text))) if len(text) else text
    changes = np.cumsum(np.append(0, before[1:] != before[:-1])) if len(text) else text
    # runs without two different bytes before them hold no maximal repeat
    run = np.cumsum(common < least)
    ends = np.flatnonzero(np.append(run[1:] != run[:-1], True)) if len(run) else run
    begins = np.append(0, ends[:-1] + 1) if len(run) else run
    varied = (changes[ends] != changes[begins])[run - 1] if len(run) else np.empty(0, bool)
    places = np.flatnonzero(varied)
    groups = repeat_intervals(common[places], least)
    if len(groups):
        groups[:, 1:] = places[groups[:, 1:]]
        groups = groups[changes[groups[:, 1]] != changes[groups[:, 2]]]
    return groups, text, offset


def _repeated_before(rows: np.ndarray, sizes: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """For each string, which of its parts of the least length stand in an earlier document
    than the string's own: bit k for the part from byte k on."""
    groups, text, offset = maximal_repeats(rows, sizes, LEAST_BYTES)
    out = np.zeros(len(rows), np.uint64)
    if len(groups):
        length, first, last = groups.T
        members = last - first + 1
        at = np.arange(members.sum()) - np.repeat(np.cumsum(members) - members, members) + np.repeat(first, members)
        own = documents[text[at]]
        earliest = np.minimum.reduceat(own, np.cumsum(members) - members)
        later = own > np.repeat(earliest, members)
        at, parts = at[later], np.repeat(length, members)[later] - LEAST_BYTES + 1
        bits = ((np.uint64(1) << parts.astype(np.uint64)) - np.uint64(1)) << offset[at].astype(np.uint64)
        np.bitwise_or.at(out, text[at], bits)
    return out


def _send_anchors(buckets: int):
    def run(share: pa.Table) -> pa.Table:
        keys = Segments(share).keys
        numbers, bounds = bucket_bounds(keys, buckets)
        # 40 bits tell the keys of a bucket apart, as buckets are many if keys are
        spread = keys << np.uint64(buckets.bit_length() - 1)
        return messages(
            numbers, share["share"][0].as_py(), bounds,
            high=(spread >> np.uint64(56)).astype(np.uint8), low=(spread >> np.uint64(24)).astype(np.uint32),
        )

    return run


def _answer_anchors(bucket: pa.Table) -> pa.Table:
    """Which anchors of each message stand in another share as well."""
    keys = joined(bucket, "high", np.uint8).astype(np.uint64) << np.uint64(32) | joined(bucket, "low", np.uint32)
    _, number, count = np.unique(keys, return_inverse=True, return_counts=True)
    common = (count > 1)[number]
    cuts = np.cumsum(lengths(bucket, "high", np.uint8))[:-1]
    answers = pa.array([x.tobytes() for x in np.split(common, cuts)], pa.binary())
    return pa.table({"share": bucket["share"], "bucket": bucket["bucket"], "answer": answers})


def _chosen(share: pa.Table, answers: pa.Table) -> tuple[Segments, np.ndarray]:
    segments = Segments(share)
    elsewhere = joined(answers.sort_by("bucket"), "answer", np.bool_)
    segments.choose(elsewhere)
    return segments, elsewhere


def _send_segments(buckets: int):
    def run(share: pa.Table, answers: pa.Table) -> pa.Table:
        segments, elsewhere = _chosen(share, answers)
        numbers, bounds = bucket_bounds(segments.key[segments.first], buckets)
        first = segments.first
        sizes = segments.sizes[first]
        number = share["share"][0].as_py()
        out = messages(
            numbers, number, bounds,
            sizes=sizes.astype(np.uint8), documents=segments.ids[segments.document[first]],
        )
        texts = []
        for i, j in zip(bounds[:-1], bounds[1:], strict=True):
            rows = segments.table(first[i:j])
            texts.append(rows[np.arange(SEGMENT_BYTES) < sizes[i:j, None]].tobytes())
        out = out.append_column("texts", pa.array(texts, pa.binary()))
        # the share's own note, which the last step needs again
        note = {"bucket": [-1 - number], "share": [number], "sizes": [b""], "documents": [b""], "texts": [elsewhere.tobytes()]}
        return pa.concat_tables([out, pa.table(note, schema=out.schema)])

    return run


def _answer_segments(bucket: pa.Table) -> pa.Table:
    """Which parts of each segment stand in a document before the segment's first one."""
    if bucket["bucket"][0].as_py() < 0:
        return bucket.select(["share", "bucket", "texts"]).rename_columns(["share", "bucket", "answer"])
    sizes, documents = joined(bucket, "sizes", np.uint8).astype(np.int64), joined(bucket, "documents", np.int64)
    rows = np.zeros((len(sizes), SEGMENT_BYTES), np.uint8)
    rows[np.arange(SEGMENT_BYTES) < sizes[:, None]] = joined(bucket, "texts", np.uint8)
    _, first, kind = np.unique(content_hash(rows, sizes), return_index=True, return_inverse=True)
    earliest = np.full(len(first), np.iinfo(np.int64).max)
    np.minimum.at(earliest, kind, documents)
    parts = _repeated_before(rows[first], sizes[first], earliest)
    everything = (np.uint64(1) << (sizes - LEAST_BYTES + 1).astype(np.uint64)) - np.uint64(1)
    parts = np.where(documents > earliest[kind], everything, parts[kind])
    cuts = np.cumsum(lengths(bucket, "sizes", np.uint8))[:-1]
    answers = pa.array([x.tobytes() for x in np.split(parts, cuts)], pa.binary())
    return pa.table({"share": bucket["share"], "bucket": bucket["bucket"], "answer": answers})


def _remove(share: pa.Table, answers: pa.Table) -> pa.Table:
    answers = answers.sort_by("bucket")
    segments, _ = _chosen(share, answers.slice(0, 1))
    parts = joined(answers.slice(1), "answer", np.uint64)[segments.kind]
    everything = (np.uint64(1) << segments.count.astype(np.uint64)) - np.uint64(1)
    first = segments.ids[segments.document[segments.first]][segments.kind]
    parts = np.where(segments.ids[segments.document] > first, everything, parts)
    begins = np.zeros(len(segments.data) + 1, np.int32)
    for k in range(LEAST_BYTES - ANCHOR_BYTES + 1):
        begins[segments.place[(parts >> np.uint64(k)) & np.uint64(1) > 0] + k] = 1
    covered = np.cumsum(begins, dtype=np.int32)
    covered[LEAST_BYTES:] -= covered[:-LEAST_BYTES].copy()
    covered = covered[:-1] > 0
    edge = covered.copy()
    edge[1:] &= ~covered[:-1]
    heads = segments.starts[:-1][segments.starts[:-1] < segments.starts[1:]]
    edge[heads] = covered[heads]
    spans = np.flatnonzero(edge)
    counted = np.append(0, np.cumsum(covered))
    ends = np.append(spans[1:], len(covered))
    document = np.searchsorted(segments.starts, spans, side="right") - 1
    span_bytes = counted[ends] - counted[spans]
    span_starts = spans - segments.starts[:-1][document]
    bounds = np.searchsorted(document, np.arange(len(segments.ids) + 1)).astype(np.int32)
    struct = pa.StructArray.from_arrays([pa.array(span_starts), pa.array(span_bytes)], ["start", "bytes"])
    kept = segments.data[~covered]
    kept_starts = segments.starts - counted[segments.starts]
    texts = [kept[i:j].tobytes() for i, j in zip(kept_starts[:-1], kept_starts[1:], strict=True)]
    return pa.table(
        {
            "doc_id": segments.ids,
            "n_bytes": np.diff(segments.starts),
            "removed": pa.ListArray.from_arrays(bounds, struct),
            "kept": pa.array(texts, pa.binary()),
        }
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove text that an earlier document holds: doc_id, n_bytes, removed, kept.

    Texts are taken as UTF-8 bytes. A byte is removed if it belongs to a string of 50 bytes
    that also begins in a document with a smaller doc_id; strings are judged on the input and
    never reach across documents. ``removed`` lists the removed spans by start and bytes, and
    ``kept`` holds the other bytes, which may begin or end inside a character. A null text is
    empty. Rows that repeat a doc_id are judged each, and take nothing from one another.
    """
    dealt, shares = deal_documents(docs)
    buckets = BUCKETS_PER_SHARE * shares
    anchors = dealt.groupBy("share").applyInArrow(
        _send_anchors(buckets), "bucket bigint, share bigint, high binary, low binary"
    )
    answer = "share bigint, bucket bigint, answer binary"
    common = anchors.groupBy("bucket").applyInArrow(_answer_anchors, answer)
    segments = dealt.groupBy("share").cogroup(common.groupBy("share")).applyInArrow(
        _send_segments(buckets), "bucket bigint, share bigint, sizes binary, documents binary, texts binary"
    )
    repeated = segments.groupBy("bucket").applyInArrow(_answer_segments, answer)
    return dealt.groupBy("share").cogroup(repeated.groupBy("share")).applyInArrow(
        _remove, "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, bytes: bigint>>, kept binary"
    )
