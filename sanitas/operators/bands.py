"""Range classification: sanitation bands, age bands and disease code ranges.

Values are classified once per distinct value and joined back by equality, so the non-equi join runs
over a set bounded by the value's type (coverage has two decimals in 0-100, codes three characters)
instead of over the fact table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

# Age bands by inclusive age range: (band id, lowest age, highest age, label).
AGE_BANDS = (
    (1, 0, 12, "child"),
    (2, 13, 17, "adolescent"),
    (3, 18, 59, "adult"),
    (4, 60, 130, "elderly"),
)


def age_band_id(age: Column | str) -> Column:
    col = F.col(age) if isinstance(age, str) else age
    expr = None
    for band, lo, hi, _ in AGE_BANDS:
        cond = col.between(lo, hi)
        expr = F.when(cond, F.lit(band).cast("bigint")) if expr is None else expr.when(cond, F.lit(band).cast("bigint"))
    return expr


def age_group_label(age: Column | str) -> Column:
    col = F.col(age) if isinstance(age, str) else age
    expr = None
    for _, lo, hi, label in AGE_BANDS:
        cond = col.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def sanitation_band_lookup(values: DataFrame, value_col: str, bands: DataFrame) -> DataFrame:
    """Map each distinct coverage value to its band: `(value_col, id_nivel_saneamento, ds_nivel)`.

    A band holds c when min <= c < max; a maximum of 100 includes 100; a NULL maximum is open-ended.
    On overlap the greatest minimum wins, then the lowest id. Values in no band are absent.
    """
    distinct = values.select(value_col).where(F.col(value_col).isNotNull()).distinct()
    b = bands.select(
        F.col("id_nivel_saneamento").alias("_b_id"),
        F.col("ds_nivel").alias("_b_name"),
        F.col("nu_perc_min").alias("_b_min"),
        F.col("nu_perc_max").alias("_b_max"),
    )
    c = F.col(value_col)
    inside = (c >= F.col("_b_min")) & (
        F.col("_b_max").isNull() | (c < F.col("_b_max")) | ((F.col("_b_max") == 100) & (c <= 100))
    )
    ranked = distinct.join(b, inside, "inner")
    best = F.max(F.struct(F.col("_b_min"), (-F.col("_b_id")).alias("neg_id"), F.col("_b_name").alias("name")))
    return ranked.groupBy(value_col).agg(best.alias("_best")).select(
        value_col,
        (-F.col("_best.neg_id")).alias("id_nivel_saneamento"),
        F.col("_best.name").alias("ds_nivel"),
    )


def assign_sanitation_band(df: DataFrame, value_col: str, bands: DataFrame, prefix: str = "") -> DataFrame:
    """Add the computed band id and name for `value_col`; NULL when no band holds the value."""
    # All bands, the winner of an overlap first, travel as one row; `df` is neither shuffled nor read twice.
    all_bands = bands.selectExpr("struct(-nu_perc_min AS low, id_nivel_saneamento AS id, nu_perc_max AS high, ds_nivel AS name) AS b").agg(
        F.sort_array(F.collect_list("b")).alias("_bands")
    )
    holds = f"{value_col} >= -b.low AND (b.high IS NULL OR {value_col} < b.high OR b.high = 100 AND {value_col} <= 100)"
    found = df.crossJoin(F.broadcast(all_bands)).withColumn("_band", F.expr(f"get(filter(_bands, b -> {holds}), 0)"))
    return found.withColumns({
        f"{prefix}id_nivel_saneamento": F.col("_band.id"), f"{prefix}ds_nivel": F.col("_band.name"),
    }).drop("_bands", "_band")


def classify_codes(codes: DataFrame, code_col: str, ranges: DataFrame, id_col: str, out_col: str) -> DataFrame:
    """Map each distinct code to the range (co_cid_inicio..co_cid_fim, inclusive) holding it.

    Comparison is in character order. Several matches: the greatest lower bound wins, then the lowest
    id. Returns `(code_col, out_col)` for codes with a match.
    """
    distinct = codes.select(code_col).where(F.col(code_col).isNotNull()).distinct()
    r = ranges.select(
        F.col(id_col).alias("_r_id"), F.col("co_cid_inicio").alias("_r_lo"), F.col("co_cid_fim").alias("_r_hi")
    )
    inside = (F.col(code_col) >= F.col("_r_lo")) & (F.col(code_col) <= F.col("_r_hi"))
    best = F.max(F.struct(F.col("_r_lo"), (-F.col("_r_id")).alias("neg_id")))
    return (
        distinct.join(r, inside, "inner")
        .groupBy(code_col)
        .agg(best.alias("_best"))
        .select(code_col, (-F.col("_best.neg_id")).alias(out_col))
    )


def range_segments(ranges: DataFrame, id_col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cut overlapping inclusive code ranges into disjoint segments, each labelled with its winner.

    Every bound becomes a point; between consecutive points lies an open segment. A point segment
    [p, p] is held by the ranges with lo <= p <= hi, an open segment (p, q) by those with lo <= p and
    q <= hi; the greatest lower bound wins, then the lowest id, exactly as `classify_codes` decides per
    code. Returns (seg_first, seg_lo, seg_lo_incl, seg_hi, seg_hi_incl, id_col, *keep) for segments
    with a winner, one row for each first character that codes in the segment can have. The segments
    are disjoint, so joining codes to them by `in_segment` gives at most one row per code; this lets a
    stream classify codes with a plain stream-static join, in which a code meets only the few segments
    of its first character.
    """
    points = ranges.selectExpr("co_cid_inicio AS p").union(ranges.selectExpr("co_cid_fim AS p")).distinct()
    nxt = Window.orderBy("p")
    segs = points.withColumn("q", F.lead("p").over(nxt))
    point_segs = segs.selectExpr("p AS seg_lo", "true AS seg_lo_incl", "p AS seg_hi", "true AS seg_hi_incl")
    open_segs = segs.where("q IS NOT NULL").selectExpr("p AS seg_lo", "false AS seg_lo_incl", "q AS seg_hi", "false AS seg_hi_incl")
    all_segs = point_segs.unionByName(open_segs)
    r = ranges.selectExpr("co_cid_inicio AS _lo", "co_cid_fim AS _hi", f"{id_col} AS _id", *[f"{c} AS _k_{c}" for c in keep])
    covers = F.expr("_lo <= seg_lo AND _hi >= seg_hi")
    best = F.max(F.struct(F.col("_lo"), (-F.col("_id")).alias("neg_id"), *[F.col(f"_k_{c}").alias(c) for c in keep]))
    return (
        all_segs.join(r, covers, "inner")
        .groupBy("seg_lo", "seg_lo_incl", "seg_hi", "seg_hi_incl")
        .agg(best.alias("_w"))
        .selectExpr(
            "explode(sequence(ascii(seg_lo), ascii(seg_hi))) AS seg_first", "seg_lo", "seg_lo_incl", "seg_hi", "seg_hi_incl",
            f"-_w.neg_id AS {id_col}", *[f"_w.{c} AS {c}" for c in keep],
        )
    )


def in_segment(code: str) -> Column:
    """Whether `code` lies in the segment of the same row (see `range_segments`)."""
    return F.expr(
        f"ascii({code}) = seg_first AND ({code} > seg_lo OR (seg_lo_incl AND {code} = seg_lo)) AND ({code} < seg_hi OR (seg_hi_incl AND {code} = seg_hi))"
    )
