"""Packing tokenised documents into training sequences of fixed length.

Only lengths matter for packing, and there are no more distinct lengths than a sequence has tokens. So the
pieces are counted by length, the few counts are packed on the driver, and the pieces are then dealt out to
the places planned for their length. The plan first fixes sets that a Martello-Toth dominance argument
proves at least as good as any alternative, and packs the remainder best-fit, longest first.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sanitas.llm.common import read
from sanitas.session import settle

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 0
#: Pieces of one length are numbered in this many buckets, so that a common length is no single group.
BUCKETS = 1024
#: Words whose token ids a Python worker remembers.
KNOWN_WORDS = 200_000
#: A word of letters below U+0100, perhaps with marks behind it.
PLAIN_WORD = re.compile(r"([A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff]+)([.,;:!?]*)")


class _ByteLetters(dict):
    """Each character as the tokenizer's model spells its bytes, for `str.translate`."""

    def __missing__(self, code: int) -> str:
        from tokenizers.pre_tokenizers import ByteLevel

        spelled = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))
        self[code] = "".join(s for s, _ in spelled)
        return self[code]


class WordEncoder(dict):
    """Token ids of whole texts as little-endian 32-bit integers.

    The tokenizer never joins characters across ASCII white space, so a text's ids are those of its
    space-separated words in a row, and words are looked up once known. A plain word is in normal form but for
    its case and splits into letters and marks, so its letters can go straight to the tokenizer's model.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model, self.spelling = self.tokenizer.model, _ByteLetters()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if m := PLAIN_WORD.fullmatch(text):
            ids = [t.id for t in self.model.tokenize(m[1].lower().translate(self.spelling))]
            found = struct.pack(f"<{len(ids)}I", *ids) + (self[m[2].encode()] if m[2] else b"")
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            found = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) < KNOWN_WORDS:
            self[word] = found
        return found

    def ids(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").encode("utf-8", "replace").split()))


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return WordEncoder(definition)


PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """`doc_id, piece, start, length, ids_crc32` of every document, with an end mark, cut where it is too long."""
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = f.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.ids(text.as_py()) + END_OF_DOCUMENT.to_bytes(4, "little")
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            if rows:
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "piece", "start", "length", "ids_crc32"]
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def dominant_sets(counts: Counter[int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Take sets out of `counts` that some best packing contains; `(lengths, how often)`.

    For the longest piece left: alone, if nothing fits beside it; with a piece that fills the sequence
    exactly; or with the longest that fits, if no two others fit together. Any packing can be
    changed to hold such a set by swapping pieces for shorter ones, without a further sequence.
    """
    fixed = []
    for length in sorted(counts, reverse=True):
        while counts[length]:
            counts[length] -= 1
            shortest = [x for x in sorted(c for c, n in counts.items() if n)[:2] for _ in range(min(2, counts[x]))][:2]
            counts[length] += 1
            room = capacity - length
            if not shortest or shortest[0] > room:
                chosen: tuple[int, ...] = (length,)
            elif counts[room] > (room == length):
                chosen = (length, room)
            elif len(shortest) < 2 or sum(shortest) > room:
                chosen = (length, max(x for x, n in counts.items() if x <= room and n > (x == length)))
            else:
                break
            times = min(counts[x] // chosen.count(x) for x in chosen)
            fixed.append((chosen, times))
            for x in chosen:
                counts[x] -= times
    return fixed


def best_fit(counts: Counter[int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack what `counts` holds, longest first, each piece where it leaves least room; like sequences go together."""
    open_: dict[int, Counter[tuple[int, ...]]] = {capacity: Counter()}
    for length in sorted((x for x, n in counts.items() if n), reverse=True):
        left = counts[length]
        for room in sorted(r for r in open_ if length <= r < capacity):
            if not left:
                break
            each = room // length
            for held in list(open_[room]):
                full = min(open_[room][held], left // each)
                for take, times in ((each, full), (left - full * each, 1)):
                    if times and take and open_[room][held] and left and take <= each:
                        open_[room][held] -= times
                        open_.setdefault(room - take * length, Counter())[held + (length,) * take] += times
                        left -= take * times
        each = capacity // length
        for take, times in ((each, left // each), (left % each, 1)):
            if take and times:
                open_.setdefault(capacity - take * length, Counter())[(length,) * take] += times
    return [(held, n) for group in open_.values() for held, n in group.items() if n]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for pieces by length: `(length, first, last, per_sequence, sequence, offset)`.

    Pieces numbered `first` to `last` of a length go, `per_sequence` each, to the sequences from `sequence` on,
    in a row from `offset`.
    """
    left = Counter(counts)
    patterns = dominant_sets(left, capacity) + best_fit(left, capacity)
    places, used, sequence = [], Counter(), 0
    for lengths, times in patterns:
        offset = 0
        for length, each in sorted(Counter(lengths).items(), reverse=True):
            places.append((length, used[length], used[length] + each * times - 1, each, sequence, offset))
            used[length] += each * times
            offset += each * length
        sequence += times
    return places


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """`doc_id, piece, start, length, ids_crc32, sequence_id, offset`: where each piece of each document goes.

    Every document ends with an end mark; a null or empty text is just that mark. Only documents
    longer than `capacity` tokens are cut. Sequences are filled without gaps from offset 0. Repeated rows
    are packed each time; an empty table gives an empty result. Other columns are not read.
    """
    pieces = settle(tokenised_pieces(docs, tokenizer_path, capacity)).withColumn(
        "bucket", F.expr(f"pmod(xxhash64(doc_id, piece), {BUCKETS})")
    )
    counts = settle(pieces.groupBy("length", "bucket").agg(F.count("*").alias("n")))
    by_length = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = docs.sparkSession.createDataFrame(
        plan_sequences(by_length, capacity), "length long, first long, last long, per_sequence long, sequence long, at long"
    )
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    numbered = (
        pieces.withColumn("number", F.row_number().over(within)).join(before, ["length", "bucket"])
        .withColumn("number", F.col("before") + F.col("number") - 1)
    )
    # The places are few: each length has those of the patterns that use it, whatever the number of pieces.
    return numbered.join(F.broadcast(places), "length").where("number BETWEEN first AND last").selectExpr(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence + (number - first) div per_sequence AS sequence_id",
        "at + (number - first) % per_sequence * length AS offset",
    )


def default_tokenizer() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All `documents` packed into sequences of at most 2048 tokens."""
    return pack(read(spark, root, "documents"), default_tokenizer())
