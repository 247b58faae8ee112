"""Stretches of words that repeat with a short period, found through a suffix array.

A run is a stretch of words that repeats itself with its smallest period at least twice and can't be made
longer. Where it ends, the last two periods form a square: two suffixes, one period apart, that share exactly
one period of words. Such suffixes lie in different children of one interval of the LCP array, so it is enough
to look, for every suffix outside the largest child, at the places one shared length before and after it. Each
square is then rotated to the left as far as its words allow, which gives the whole run.

Texts are worked on in blocks of some megabytes: their words become numbers, and one suffix array holds all
texts of a block, one after the other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructField, StructType

from sanitas.llm.common import split_words, text_blocks

MIN_WORDS = 12
#: Bytes of text that share a suffix array; a longer text has one to itself.
BLOCK_BYTES = 4 << 20
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def _suffix_order(words: np.ndarray, text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Suffixes in order, text by text; where 4 words begin that occur again; and the ranks by the first 1, 2, 4, ... words."""
    n = len(words)
    key = text.astype(np.int64) * (int(words.max()) + 1) + words
    order = np.argsort(key, kind="stable")
    first = np.ones(n, bool)
    first[1:] = np.diff(key[order]) != 0
    ranks, length, repeats = [], 1, np.zeros(n, bool)
    while True:
        rank = np.empty(n, np.int32)
        rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
        ranks.append(rank)
        open_ = np.flatnonzero(~(first & np.append(first[1:], True)))
        if length == 4:
            repeats[order[open_]] = True
        if not len(open_):
            return order, repeats, ranks
        at = order[open_]
        ahead = at + length
        inside = ahead < ends[text[at]]
        after = np.where(inside, rank[np.minimum(ahead, n - 1)], -1).astype(np.int64)
        key = rank[at].astype(np.int64) * (n + 1) + after + 1
        sort = np.argsort(key, kind="stable")
        order[open_] = at[sort]
        key = key[sort]
        first[open_[1:]] |= np.diff(key) != 0
        length *= 2


def _shared_words(a: np.ndarray, b: np.ndarray, limit: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """How many words the suffixes `a` and `b` of the same texts, which end at `limit`, have in common."""
    shared = np.zeros(len(a), np.int64)
    last = len(ranks[0]) - 1
    for level in range(len(ranks) - 1, -1, -1):
        x, y = a + shared, b + shared
        same = (x < limit) & (y < limit)
        same &= ranks[level][np.minimum(x, last)] == ranks[level][np.minimum(y, last)]
        shared += same.astype(np.int64) << level
    return shared


def _smaller_children(shared: list[int]) -> np.ndarray:
    """Rows `depth, low, high, from, to`: the children, all but the largest, of every interval of the LCP array.

    `shared[k]` belongs to the neighbours k - 1 and k. Places are those in the suffix order; `high` and `to`
    are not included.
    """
    out: list[tuple[int, int, int, int, int]] = []
    stack: list[tuple[int, list[int]]] = []  # the depth and the first places of the children of each open interval
    for k, depth in enumerate([*shared, 0]):
        low = k - 1
        while stack and stack[-1][0] > depth:
            inner, starts = stack.pop()
            low = starts[0]
            if len(starts) == 2:
                middle = starts[1]
                out.append((inner, low, k, low, middle) if middle - low < k - middle else (inner, low, k, middle, k))
                continue
            edges = [*starts, k]
            sizes = [b - a for a, b in zip(starts, edges[1:])]
            largest = sizes.index(max(sizes))
            out += [(inner, low, k, edges[c], edges[c + 1]) for c in range(len(starts)) if c != largest]
        if depth:
            if stack and stack[-1][0] == depth:
                stack[-1][1].append(k)
            else:
                stack.append((depth, [low, k]))
    return np.array(out, np.int64).reshape(-1, 5)


def _squares(order: np.ndarray, shared: np.ndarray, text: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square whose continuation breaks the period; `places` are those in `order` to look at."""
    depth, low, high, start, end = _smaller_children(shared.tolist()).T
    size = end - start
    child = np.repeat(np.arange(len(size)), size)
    suffix = order[places[np.arange(len(child)) - np.repeat(np.cumsum(size) - size, size) + start[child]]]
    where = np.full(len(order), -1, np.int64)
    where[order[places]] = np.arange(len(places))
    found = []
    for step in (1, -1):
        other = suffix + step * depth[child]
        inside = (other >= 0) & (other < len(order))
        at = np.where(inside, where[np.clip(other, 0, len(order) - 1)], -1)
        hit = (at >= low[child]) & (at < high[child]) & ((at < start[child]) | (at >= end[child]))
        found.append(np.stack([np.minimum(suffix, other)[hit], depth[child][hit]]))
    begin, period = np.unique(np.concatenate(found, axis=1), axis=1)
    return begin, period


def _rotated(words: np.ndarray, start: np.ndarray, period: np.ndarray, floor: np.ndarray) -> np.ndarray:
    """Where the runs begin whose last squares begin at `start`; none begins before `floor`."""
    start, going, width = start.copy(), np.arange(len(start)), 8
    while len(going):
        at = start[going, None] - 1 - np.arange(width)
        inside = at >= floor[going, None]
        at = np.maximum(at, 0)
        same = inside & (words[at] == words[np.minimum(at + period[going, None], len(words) - 1)])
        steps = np.where(same.all(axis=1), width, same.argmin(axis=1))
        start[going] -= steps
        going, width = going[steps == width], width * 2
    return start


def find_runs(words: np.ndarray, sizes: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows `start, length, period` of all runs in texts of `sizes` words, by start and then period.

    `words` holds the numbers of all texts' words, one text after the other, and starts count from its beginning.
    """
    none = np.zeros((0, 3), np.int64)
    if not len(words):
        return none
    text = np.repeat(np.arange(len(sizes)), sizes)
    ends = np.cumsum(sizes)
    order, repeats, ranks = _suffix_order(words, text, ends)
    # A run of 8 words or more repeats 4 in a row. Both suffixes of its last square begin with such words, or, if its
    # period is under 4, up to 3 words after some; no others are needed.
    for step in (1, 2):
        repeats[step:] |= repeats[:-step].copy()
    places = np.flatnonzero(repeats[order]) if min_words >= 8 else np.arange(len(order))
    if not len(places):
        return none
    chosen = order[places]
    shared = np.zeros(len(places), np.int64)
    same_text = text[chosen[1:]] == text[chosen[:-1]]
    shared[1:][same_text] = _shared_words(chosen[:-1][same_text], chosen[1:][same_text], ends[text[chosen[1:][same_text]]], ranks)
    start, period = _squares(order, shared, text, places)
    end, runs = start + 2 * period, []
    while len(start):  # squares with the same end, smallest period first; a few rounds at most
        sort = np.lexsort((period, end))
        start, period, end = start[sort], period[sort], end[sort]
        first = np.append(True, np.diff(end) != 0)
        floor = ends[text[start[first]]] - sizes[text[start[first]]]
        begin = _rotated(words, start[first], period[first], floor)
        runs.append(np.stack([begin, end[first] - begin, period[first]], axis=1))
        # A square within the run just found repeats a multiple of its period.
        left = ~first & (start < begin[np.cumsum(first) - 1])
        start, period, end = start[left], period[left], end[left]
    found = np.concatenate(runs) if runs else none
    found = found[found[:, 1] >= min_words]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapse(batch: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """The texts' runs and their words without repetitions."""
    flat, sizes = split_words(batch["text"])
    runs = find_runs(flat.dictionary_encode().indices.to_numpy().astype(np.int64), sizes, min_words)

    change = np.zeros(len(flat) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change[:-1]) == 0
    starts = np.append(0, np.cumsum(sizes))
    offsets = np.append(0, np.cumsum(kept))[starts].astype(np.int32)
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), flat.filter(pa.array(kept))), " ")

    text = np.searchsorted(starts, runs[:, 0], "right") - 1
    columns = (runs[:, 0] - starts[text], runs[:, 1], runs[:, 2])
    values = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(RUN))
    per_text = np.append(0, np.cumsum(np.bincount(text, minlength=len(sizes)))).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [batch["doc_id"], pa.ListArray.from_arrays(pa.array(per_text), values), collapsed], ["doc_id", "runs", "collapsed"]
    )


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """`doc_id, runs, collapsed` for every row of `docs`, which has the columns `doc_id` and `text`.

    `runs` are all runs of at least `min_words` words, by start and then period: `start` (a word number from 0),
    `length` and `period`, in words. `collapsed` is the text with the first period of each run only, one space
    between words. Words are separated by ASCII white space. A text without words, or a null, has no runs and
    an empty `collapsed`. Rows that repeat, or have no id, each give their row; other columns are left out. A
    very long text is worked on alone and takes about 150 bytes of memory per word.
    """
    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType), *StructType.fromDDL(FOUND).fields])
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: (_collapse(block, min_words) for batch in batches for block in text_blocks(batch, BLOCK_BYTES)), schema
    )


def run_report(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text.

    `exponent_milli` is a thousand times the longest run's length over its period, rounded down. Of equally long
    runs the first counts, then the one with the smaller period; without runs its columns are null.
    """
    longest = "array_max(transform(runs, r -> struct(r.length AS length, -r.start AS start, -r.period AS period)))"
    lines = "array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), '')"
    return collapse_runs(docs, min_words).withColumn("longest", F.expr(longest)).selectExpr(
        "doc_id", "CAST(size(runs) AS bigint) AS n_runs", "-longest.start AS start", "longest.length AS length",
        "-longest.period AS period", "1000 * longest.length div -longest.period AS exponent_milli",
        f"sha2({lines}, 256) AS runs_sha256", "sha2(collapsed, 256) AS collapsed_sha256",
    )
