"""Phrases whose words occur together far more often than by chance, per language.

The corpus is read as a weighted graph of word sequences: an edge is a stretch of 5 words, weighted by how often
it occurs, and leads from its first 4 words to its last 4. Only edges are counted in the texts, with the shorter
stretches at the ends of pieces, where no 5 words are left. A shorter phrase occurs as often as all edges that
leave it, plus the pieces that end with it, so its count follows from theirs, one length after the other. A phrase
with a single way on or back has nothing of its own to tell: it lies on an unbranched path and is left out in
favour of the longer phrase.

Words and stretches of two or three words that are rarer than the phrases looked for can't be in one, so edges end
there as at a punctuation mark. Which ones these are, filters of fixed size tell each task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sanitas.llm.common import BITMAP_BITS, FILTER_BITS, read, split_words, text_blocks
from sanitas.session import settle

LONGEST = 5
MIN_COUNT = 100
TOP = 2000
BLOCK_BYTES = 8 << 20
#: Phrases that a task writes out at once.
BLOCK_PHRASES = 1 << 16
#: A task holds back so many bytes of phrases and their counts, to add up those of the same phrase.
MERGED_BYTES = 64 << 20
#: Hashes of stretches are dealt into so many parts, and 32 more bits of each tell them apart there.
PARTS = 2048
#: Stretches of up to so many words are counted before the edges, to leave out the rare ones.
FILTERED = 3
NO_LANGUAGE = "und"
#: 1000 a n / (l r), rounded down; as decimals, as the products may pass 64 bits.
SCORE = "CAST(1000 * a AS decimal(19,0)) * CAST(n AS decimal(19,0)) div (CAST(l AS decimal(19,0)) * CAST(r AS decimal(19,0)))"


def _tokens(batch: pa.RecordBatch) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray, np.ndarray, list]:
    """The words of a batch, and "." for ends of pieces: the tokens, which are words, their texts and hashes; and the languages.

    A word's hash depends on its language, too.
    """
    marked = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(batch["text"], "")), r"[.,;:!?\x0A-\x0D]+", " . ")
    tokens, sizes = split_words(marked)
    tokens = tokens.dictionary_encode()
    code = tokens.indices.to_numpy().astype(np.int64)
    values = tokens.dictionary.to_pylist()
    hashes = np.array([xxhash.xxh3_64_intdigest(v) for v in values] or [0], np.uint64)
    is_word = np.array([v != "." for v in values] or [False])
    languages = batch["lang"].to_pylist()
    salt = np.array([xxhash.xxh3_64_intdigest(x) for x in languages], np.uint64)
    text = np.repeat(np.arange(len(sizes)), sizes)
    return tokens, is_word[code], text, hashes[code] * np.uint64(3) + salt[text], languages


def _is_in(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes.view(np.int64) % FILTER_BITS
    return ((bitmap[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1).astype(bool)


def _frequent_stretches(
    is_word: np.ndarray, text: np.ndarray, hashes: np.ndarray, filters: list[np.ndarray]
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Where frequent stretches of 1, 2, ... words begin, a mask for each filter.

    Also where one more word may give a frequent stretch, and the hashes of these.
    """
    begins, found, key = [], is_word, hashes
    for size, frequent in enumerate(filters, 1):
        begins.append(found & _is_in(frequent, key))
        found = np.append(begins[-1][:-1] & begins[-1][1:] & (text[:-1] == text[1:]), False)[: len(key)]
        key = (key ^ (key >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + np.roll(hashes, -size)
    return begins, found, key


def _count(batch: pa.RecordBatch, filters: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """How often each stretch of words, by its hash, occurs in a batch; it has one word more than there are filters.

    Each row holds all stretches of one `part` of the hashes, as `keys` and `counts`. Rows with a language hold the
    number of its stretches instead.
    """
    _, is_word, text, hashes, languages = _tokens(batch)
    _, counted, hashes = _frequent_stretches(is_word, text, hashes, filters)
    keys, counts = np.unique(hashes[counted] % np.uint64(PARTS << 32), return_counts=True)
    parts, first = np.unique((keys >> np.uint64(32)).astype(np.int32), return_index=True)
    names, language = np.unique(np.array(languages, object), return_inverse=True)
    total = np.bincount(language[text[counted]], minlength=len(names))
    ends = pa.array(np.concatenate([first, len(keys) + np.arange(len(names) + 1)]).astype(np.int32))
    keys = np.append(keys.astype(np.uint32).view(np.int32), np.zeros(len(names), np.int32))
    yield pa.RecordBatch.from_arrays([
        pa.array([None] * len(parts) + list(names), pa.string()), pa.array(np.append(parts, np.zeros(len(names), np.int32))),
        pa.ListArray.from_arrays(ends, pa.array(keys)), pa.ListArray.from_arrays(ends, pa.array(np.append(counts, total).astype(np.int32))),
    ], ["lang", "part", "keys", "counts"])


def _dense(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1].astype(np.int64)


def _count_edges(batch: pa.RecordBatch, filters: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The stretches of up to `LONGEST` words, without rare parts, that begin at frequent words, with their counts in the batch."""
    tokens, is_word, text, hashes, languages = _tokens(batch)
    begins, _, _ = _frequent_stretches(is_word, text, hashes, filters)
    del is_word, hashes
    code = np.where(begins[0], tokens.indices.to_numpy().astype(np.int64) + 1, 0)
    start = np.flatnonzero(begins[0])
    size = len(tokens.dictionary) + 1
    names = {name: k for k, name in enumerate(dict.fromkeys(languages))}
    language = np.array([names[x] for x in languages], np.int64)[text]
    key, length, going = _dense(language[start] * size + code[start]), np.ones(len(start), np.int64), np.ones(len(start), bool)
    for step in range(1, LONGEST):
        back = min(step, len(filters) - 1)
        going &= begins[back][np.minimum(start + step - back, len(code) - 1)]
        length += going
        key = _dense(key * size + np.where(going, code[np.minimum(start + step, len(code) - 1)], 0))
    _, first, count = np.unique(key, return_index=True, return_counts=True)
    begin, length = start[first], length[first]
    del key, going, start, code, text, begins
    for k in range(0, len(begin), BLOCK_PHRASES):
        at, n = begin[k : k + BLOCK_PHRASES], length[k : k + BLOCK_PHRASES]
        ends = np.append(0, np.cumsum(n))
        places = np.arange(ends[-1]) - np.repeat(ends[:-1], n) + np.repeat(at, n)
        words = tokens.dictionary.take(tokens.indices.take(pa.array(places)))
        phrases = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), words), " ")
        yield pa.RecordBatch.from_arrays([
            pa.array(list(names), pa.string()).take(pa.array(language[at])), phrases, pa.array(n.astype(np.int32)), pa.array(count[k : k + BLOCK_PHRASES]),
        ], ["lang", "phrase", "words", "n"])


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same counts, with those of equal phrases added up as far as `MERGED_BYTES` reach."""

    def add_up() -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(waiting).group_by(["lang", "phrase", "words"], use_threads=False).aggregate([("n", "sum")])
        return table.rename_columns(["lang", "phrase", "words", "n"]).to_batches(BLOCK_PHRASES)

    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.nbytes
        if size >= MERGED_BYTES:
            yield from add_up()
            waiting, size = [], 0
    if waiting:
        yield from add_up()


def _frequent(counts: DataFrame, min_count: int) -> np.ndarray:
    """A bitmap of 8 MB, whatever their number, in which all frequent keys are set."""
    bit = f"pmod(key, {FILTER_BITS})"
    maps = counts.where(f"lang IS NULL AND n >= {min_count}").groupBy(F.expr(f"{bit} div {BITMAP_BITS}").alias("part")).agg(
        F.expr(f"bitmap_construct_agg({bit} % {BITMAP_BITS})").alias("bits")
    )
    out = np.zeros((FILTER_BITS // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for row in maps.collect():
        out[row.part] = np.frombuffer(row.bits, np.uint8)
    return out.ravel()


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """`lang, phrase, words, f` for all phrases of up to 5 words that occur `min_count` times, and `lang, n`, all words."""
    texts = docs.select("text", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    context, filters = docs.sparkSession.sparkContext, []

    def found(work, schema: str, merge=iter) -> DataFrame:
        known = list(filters)
        return texts.mapInArrow(lambda batches: merge(
            out for batch in batches for block in text_blocks(batch, BLOCK_BYTES) for out in work(block, [f.value for f in known])
        ), schema)

    for size in range(1, FILTERED + 1):
        # Dealt as arrays, a stretch takes 4 bytes and little more, a third of what a row of its own would.
        dealt = found(_count, "lang string, part int, keys array<int>, counts array<int>").repartition("part")
        counts = settle(dealt.select("lang", "part", "counts", F.posexplode("keys").alias("i", "key")).selectExpr(
            "lang", "part", "key", "CAST(counts[i] AS long) AS n"
        ).groupBy("lang", "part", "key").agg(F.sum("n").alias("n")).where(f"lang IS NOT NULL OR n >= {min_count}"))
        words = counts if size == 1 else words
        filters.append(context.broadcast(_frequent(counts, min_count)))
    edges = settle(found(_count_edges, "lang string, phrase string, words int, n long", _merged).groupBy("lang", "phrase", "words").agg(
        F.sum("n").alias("n")
    ))
    levels = [edges.where(f"words = {LONGEST}").select("lang", "phrase", "n")]
    for size in range(LONGEST - 1, 0, -1):
        flow = levels[-1].select("lang", F.substring_index("phrase", " ", size).alias("phrase"), "n")
        ends = edges.where(f"words = {size}").select("lang", "phrase", "n")
        levels.append(flow.union(ends).groupBy("lang", "phrase").agg(F.sum("n").alias("n")))
    frequent = reduce(DataFrame.union, (level.where(f"n >= {min_count}").selectExpr(
        "lang", "phrase", f"{LONGEST - k} AS words", "n AS f") for k, level in enumerate(levels)))
    return settle(frequent), words.where("lang IS NOT NULL").select("lang", "n")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The `top` phrases of 2 to 5 words of each language: `lang, rank, phrase, a, l, r, n, score`.

    `docs` has the columns `text` and `lang`; others are ignored. A-Z are lower-cased; a phrase lies within a piece, as
    punctuation marks and line ends separate them. `a` is its count, `n` the number of words of the language, and `l`
    and `r` are the counts of its two parts, cut where 1000 a n / (l r), rounded down, is lowest; that is its score.
    Phrases that always occur within one longer phrase are left out. Ties go to the more frequent, then the first in
    byte order. A null text is empty, a null language is `und`. Repeated rows count each time.
    """
    frequent, totals = phrase_counts(docs, min_count)
    longer = frequent.where("words > 2").selectExpr("lang", "f", f"""explode(array(
        substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words))) AS phrase""").distinct()
    candidates = frequent.where("words > 1").join(longer, ["lang", "phrase", "f"], "left_anti")
    cuts = candidates.selectExpr("lang", "phrase", "f AS a", "words", "explode(sequence(1, words - 1)) AS cut").selectExpr(
        "*", "substring_index(phrase, ' ', cut) AS before", "substring_index(phrase, ' ', cut - words) AS after"
    )
    part = lambda name, count: frequent.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    scored = cuts.join(part("before", "l"), ["lang", "before"]).join(part("after", "r"), ["lang", "after"]).join(totals, "lang").withColumn(
        "score", F.expr(SCORE)
    )
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "best.l", "best.r", "n", "best.score"
    )


def top_collocations(spark: SparkSession, root: str) -> DataFrame:
    return collocations(read(spark, root, "documents"))
