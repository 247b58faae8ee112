"""Deleting passages that repeat earlier ones, word by word, with Spark's own functions only.

A passage is a run of words. White space and line breaks neither count nor separate, so it may begin and end
anywhere in a line. For the search, texts are set anew in lines of equal length, one from each word on, and hashed.
The lowest line hash within a passage is its fingerprint: copies of a passage have the same one, and neighbouring
passages mostly share theirs. Where a fingerprint recurs, the match is extended both ways over all passages that
have it. Stretches of passages that recur as a whole are settled at once, the others passage by passage, and what
occurred earlier is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sanitas.llm.common import SPACE, WORD, possibly_in, read, split_by_filter
from sanitas.session import settle

PASSAGE_WORDS = 50
LINE_WORDS = 12
#: Hashes of the words of a text.
WORD_HASHES = rf"transform(split(trim(BOTH ' \t\n\r\u000b\u000c' FROM text), r'{SPACE}'), w -> xxhash64(w))"


def _let(name: str, value: str, body: str) -> str:
    """SQL for `body` with `name` standing for `value`, which is computed once however often a lambda uses it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _over(values: str, width: int, function: str) -> str:
    """SQL for `function` over each value and the next ones, `width` in all, in few passes over the array.

    The result is as long as the array; the last `width - 1` places cover fewer values.
    """
    reach = 1
    while reach < width:
        steps = sorted({min(n * reach, width - reach) for n in (1, 2, 3)})
        others = ", ".join(f"get(part, i + {step})" for step in steps)
        values = _let("part", values, f"transform(part, (x, i) -> {function}(x, {others}))")
        reach = min(4 * reach, width)
    return values


def _fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """One row per text: `text_hash`, its lowest and highest document id and `prints`.

    A print is a fingerprint `run` and the first and last word, `start` and `end`, where passages with it begin.
    """
    lowest = _over(_over(WORD_HASHES, LINE_WORDS, "xxhash64"), words - LINE_WORDS + 1, "least")
    changes = f"""filter(transform(lowest, (x, i) -> if(i > size(lowest) - {words} OR x <=> get(lowest, i - 1), NULL,
        struct(i AS start, x AS run))), p -> p IS NOT NULL)"""
    prints = _let("lowest", lowest, _let("changes", changes, f"""transform(changes, (p, i) -> struct(
        p.start AS start, coalesce(get(changes, i + 1).start - 1, size(lowest) - {words}) AS end, p.run AS run))"""))
    each = docs.where("text IS NOT NULL").selectExpr("struct(doc_id) AS id", "xxhash64(text) AS text_hash", f"{prints} AS prints")
    return each.groupBy("text_hash").agg(
        F.min("id").alias("first"), F.max("id").alias("last"), F.any_value("prints").alias("prints")
    ).where("size(prints) > 0")


def _passages(docs: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """`doc_id, text_hash, stretches`: hashes of the passages with shared fingerprints, from each word `start` on."""
    prints = texts.select("text_hash", "first", F.inline("prints"))
    # A fingerprint that holds for more passages than can contain one line recurs within its stretch.
    shared = settle(prints.groupBy("run").agg(F.count("*").alias("n"), F.max(F.expr("end - start")).alias("reach")).where(
        f"n > 1 OR reach > {words - LINE_WORDS}"
    ).select("run"))
    suspects = settle(possibly_in(prints, "run", shared.select(F.col("run").alias("key"))).join(shared, "run").groupBy("text_hash", "first").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges")
    ))
    rows = possibly_in(docs.select("doc_id", "text", F.xxhash64("text").alias("hash_")), "hash_", suspects.select(F.col("text_hash").alias("key")))
    found = rows.join(suspects, (rows.hash_ == suspects.text_hash) & rows.doc_id.eqNullSafe(suspects["first"]["doc_id"]))
    stretches = _let("runs", _over(WORD_HASHES, words, "xxhash64"), """transform(ranges, r -> struct(
        r.start AS start, slice(runs, r.start + 1, r.end - r.start + 1) AS runs))""")
    return found.selectExpr("doc_id", "text_hash", f"{stretches} AS stretches")


def _copies(rows: DataFrame, words: int) -> DataFrame:
    """Those of the `rows` (doc_id, text_hash, start, run, any others) whose `run` occurred earlier."""
    origin = settle(rows.groupBy("run").agg(
        F.min(F.struct("doc_id", "text_hash", "start")).alias("o"), F.count("*").alias("n")
    ).where("n > 1").select("run", "o"))
    elsewhere = ~(F.col("doc_id").eqNullSafe(F.col("o.doc_id")) & (F.col("text_hash") == F.col("o.text_hash")))
    return possibly_in(rows, "run", origin.select(F.col("run").alias("key"))).join(origin, "run").where(
        elsewhere | (F.col("start") >= F.col("o.start") + words)
    ).drop("o")


def repeated_passages(docs: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """`text_hash, first, cuts`: the stretches of words, from 0, that repeat an earlier passage, for each text.

    Earlier means a lower document id (null lowest), then text hash, then an earlier place in the same text
    that does not overlap. `first` is the first document with the text; in others with it, all is repeated.
    """
    if words < LINE_WORDS:
        raise ValueError(f"a passage needs at least {LINE_WORDS} words")
    texts = settle(_fingerprints(docs, words))
    passages = settle(_passages(docs, texts, words))
    stretches = passages.select("doc_id", "text_hash", F.inline("stretches"))
    whole = settle(_copies(stretches.selectExpr(
        "doc_id", "text_hash", "start", "xxhash64(runs) AS run", "start + size(runs) - 1 AS end"
    ), words).select("text_hash", "start", "end"))
    # The first occurrence of a passage is never in a stretch that is itself a copy, so those can be left out.
    done = whole.groupBy("text_hash").agg(F.collect_set("start").alias("done"))
    single = passages.join(done, "text_hash", "left").selectExpr(
        "doc_id", "text_hash", "inline(if(done IS NULL, stretches, filter(stretches, s -> NOT array_contains(done, s.start))))"
    ).select("doc_id", "text_hash", "start", F.posexplode("runs").alias("i", "run")).selectExpr("doc_id", "text_hash", "start + i AS start", "run")
    copies = whole.union(_copies(single, words).selectExpr("text_hash", "start", "start AS end"))
    found = copies.groupBy("text_hash").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("found"))
    cuts = found.selectExpr("text_hash", f"""CAST(arrays_zip(
        transform(filter(found, (s, i) -> i = 0 OR s.start > get(found, i - 1).end + {words}), s -> s.start),
        transform(filter(found, (s, i) -> i = size(found) - 1 OR get(found, i + 1).start > s.end + {words}), s -> s.end + {words - 1})
    ) AS array<struct<first: int, last: int>>) AS cuts""")
    return texts.join(cuts, "text_hash", "left").where("cuts IS NOT NULL OR first != last").select("text_hash", "first", "cuts")


def drop_repeated_passages(docs: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """The documents with all their columns, `text` without passages of `words` words that occurred earlier.

    Every row stays, at worst with an empty text; null stays null, and a text that loses nothing stays as it
    is. The first copy of a passage always keeps it, unless part of it repeats something still earlier.
    Lines that lose all their words go with their line break.
    """
    found = settle(repeated_passages(docs, words))
    rows, untouched = split_by_filter(
        docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("hash_")), "hash_", found.select(F.col("text_hash").alias("key"))
    )
    joined = rows.join(found, rows.hash_ == found.text_hash, "left").withColumn(
        "cuts", F.expr("if(row.doc_id <=> first.doc_id, cuts, if(text_hash IS NULL, NULL, array(struct(0 AS first, 2147483646 AS last))))")
    )
    # Each piece is a word with the white space before it; the last is what follows the last word. Line breaks around
    # the text make its ends like those of lines.
    pieces = rf"regexp_extract_all(concat('\n', row.text, '\n'), r'(?:{SPACE}+)?{WORD}+|{SPACE}+\z', 0)"
    kept = F.expr(rf"""transform(array({pieces}), p -> array_join(transform(sequence(0, size(cuts)), k -> concat(
        if(k = 0, '', transform(array(struct(
            regexp_extract(p[cuts[k - 1].first], r'^{SPACE}', 0) AS before,
            regexp_extract(p[least(cuts[k - 1].last + 1, size(p) - 1)], r'^{SPACE}', 0) AS after)), g -> CASE
                WHEN NOT contains(g.after, '\n') THEN g.before
                WHEN NOT contains(g.before, '\n') THEN g.after
                ELSE concat(regexp_replace(g.before, r'\n[^\n]*\z', ''), regexp_replace(g.after, r'\A[^\n]*', '')) END)[0]),
        regexp_replace(array_join(slice(p, if(k = 0, 0, least(cuts[k - 1].last + 1, size(p))) + 1,
            greatest(0, coalesce(get(cuts, k).first, size(p)) - if(k = 0, 0, cuts[k - 1].last + 1))), ''), if(k = 0, r'\A\z', r'\A{SPACE}'), ''))), ''))[0]""")
    text = F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(F.expr("substring(kept, 2, length(kept) - 2)"))
    cut = joined.withColumn("kept", F.when(F.col("cuts").isNotNull(), kept))
    return cut.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]).union(untouched.select("row.*"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All `documents`, without passages of 50 words that occurred earlier, and their new lengths."""
    return drop_repeated_passages(read(spark, root, "documents")).withColumn("n_chars", F.length("text").cast("long"))
