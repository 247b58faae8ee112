"""Constraint checks as data-quality jobs.

Parquet tables enforce no keys, checks or references, so each declared constraint becomes a job that
reports `(table_name, rule, row_key)`, one row per violation, where `row_key` is the row's primary key
as decimal text ('NULL' when absent). A check passes on NULL, as a declared CHECK does; only a false
comparison fails.

Rule conditions are SQL expression text built from the table specifications, so a whole rule set
becomes one expression. Row-local rules (required values, bounds, domains, widths, day keys) need no
shuffle. Key and reference rules stack the keys of every table into one frame and aggregate before
matching rows back, so one aggregation serves the whole warehouse and a hot key is counted map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from sanitas.schema import CALENDAR_FIRST_KEY, CALENDAR_LAST_KEY, SPECS, Bound, TableSpec, spec

VIOLATION_COLUMNS = ("table_name", "rule", "row_key")
VIOLATION_SCHEMA = "table_name string, rule string, row_key string"
SEXES = ("M", "F", "I")
# Density overflows decimal(12,4) from this population on.
DENSITY_POPULATION_LIMIT = 100_000_000
COMPETENCE_PATTERN = "^[0-9]{4}(0[1-9]|1[0-2])$"
ROW_KINDS = ("not_null", "range", "domain", "exclusive_flags", "type", "day_key")


def _lit(v) -> str:
    return repr(v) if isinstance(v, (int, float)) else "'" + str(v).replace("'", "''") + "'"


def _bound_sql(b: Bound) -> str:
    conds = []
    if b.lo is not None:
        conds.append(f"{b.column} {'>' if b.lo_strict else '>='} {_lit(b.lo)}")
    if b.hi is not None:
        conds.append(f"{b.column} {'<' if b.hi_strict else '<='} {_lit(b.hi)}")
    return f"NOT coalesce({' AND '.join(conds)}, true)"


def row_rules(s: TableSpec, kinds: tuple[str, ...] = ROW_KINDS) -> list[tuple[str, str]]:
    """(rule name, SQL failure condition) for the row-local rules of a table."""
    rules: list[tuple[str, str]] = []
    names = set(s.column_names)
    if "not_null" in kinds:
        rules += [(f"not_null:{c}", f"{c} IS NULL") for c in s.required]
    if "range" in kinds:
        rules += [(f"range:{b.column}", _bound_sql(b)) for b in s.bounds]
    if "domain" in kinds and s.name == "dim_paciente":
        allowed = ", ".join(_lit(x) for x in SEXES)
        rules.append(("domain:ds_sexo", f"NOT coalesce(ds_sexo IN ({allowed}), true)"))
    if "exclusive_flags" in kinds and s.name == "dim_desfecho_internacao":
        total = " + ".join(f"CAST({c} AS INT)" for c in ("fl_obito", "fl_alta", "fl_transferencia"))
        rules.append(("exclusive_flags", f"NOT coalesce({total} <= 1, true)"))
    if "type" in kinds:
        rules += [(f"type:{c}", f"coalesce(char_length({c}) > {n}, false)") for c, n in s.max_length]
        if "ds_competencia" in names:
            rules.append(("type:ds_competencia", f"ds_competencia IS NOT NULL AND NOT ds_competencia RLIKE '{COMPETENCE_PATTERN}'"))
        if s.name == "dim_municipio":
            rules.append((
                "type:nu_densidade_demo",
                f"coalesce(nu_populacao >= {DENSITY_POPULATION_LIMIT} AND nu_area_km2 IS NOT NULL, false)",
            ))
    if "day_key" in kinds:
        rules += [
            (f"foreign_key:{c}", f"{c} IS NOT NULL AND NOT {c} BETWEEN {CALENDAR_FIRST_KEY} AND {CALENDAR_LAST_KEY}")
            for c in s.day_keys
        ]
    return rules


def failed_rules_sql(rules: list[tuple[str, str]]) -> str:
    if not rules:
        return "CAST(array() AS array<string>)"
    cases = ", ".join(f"CASE WHEN {cond} THEN {_lit(name)} END" for name, cond in rules)
    return f"array_sort(array_compact(array({cases})))"


def failed_rules_column(rules: list[tuple[str, str]]) -> Column:
    """Sorted array of the names of the rules a row breaks (empty when none)."""
    return F.expr(failed_rules_sql(rules))


def _row_key_sql(s: TableSpec) -> str:
    return f"coalesce(CAST({s.key} AS STRING), 'NULL') AS row_key"


def check_row_rules(df: DataFrame, table: str, kinds: tuple[str, ...]) -> DataFrame | None:
    """Violations of the row-local rules of the given kinds: one scan, no shuffle."""
    s = spec(table)
    rules = row_rules(s, kinds)
    if not rules:
        return None
    return df.selectExpr(f"{_lit(s.name)} AS table_name", f"explode({failed_rules_sql(rules)}) AS rule", _row_key_sql(s))


def _tables(tables: dict[str, DataFrame]) -> list[tuple[TableSpec, DataFrame]]:
    return [(spec(name), df) for name, df in tables.items() if name in SPECS]


def _union(parts: list[DataFrame | None], spark) -> DataFrame:
    parts = [p for p in parts if p is not None]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], VIOLATION_SCHEMA)


def _key_sql(cols: tuple[str, ...]) -> str:
    """A key's values as an array of texts: exact, and of one type for every key, so keys stack."""
    return "array(" + ", ".join(f"CAST({c} AS STRING)" for c in cols) + ")"


def _keys_of(s: TableSpec, primary: bool, unique: bool) -> list[tuple[str, tuple[str, ...]]]:
    keys = [(f"primary_key:{s.key}", (s.key,))] if primary else []
    return keys + ([("unique:" + ",".join(cols), cols) for cols in s.unique] if unique else [])


def key_rows(tables: dict[str, DataFrame], primary: bool = True, unique: bool = True) -> DataFrame | None:
    """(table_name, rule, row_key, key) for every row and declared key without a NULL part, all tables stacked.

    Each table is scanned once; its keys fan out with `inline`.
    """
    parts = []
    for s, df in _tables(tables):
        keys = _keys_of(s, primary, unique)
        if not keys:
            continue
        structs = ", ".join(
            f"named_struct('rule', {_lit(rule)}, 'key', {_key_sql(cols)}, 'ok', {' AND '.join(f'{c} IS NOT NULL' for c in cols)})"
            for rule, cols in keys
        )
        parts.append(
            df.selectExpr(f"{_lit(s.name)} AS table_name", _row_key_sql(s), f"inline(array({structs}))")
            .where("ok").drop("ok")
        )
    return reduce(DataFrame.unionByName, parts) if parts else None


def _repeated(keys: DataFrame) -> DataFrame:
    """Keys held by more than one row (a partial aggregate, so a hot key is counted map-side)."""
    return keys.groupBy("table_name", "rule", "key").count().where("count > 1").drop("count")


def check_primary_key_all(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows with a NULL primary key and every row of a key held more than once, over all tables."""
    spark = next(iter(tables.values())).sparkSession
    keys = key_rows(tables, primary=True, unique=False)
    dups = keys.join(_repeated(keys), ["table_name", "rule", "key"], "left_semi").drop("key")
    nulls = [
        df.where(f"{s.key} IS NULL").selectExpr(f"{_lit(s.name)} AS table_name", f"'primary_key:{s.key}' AS rule", _row_key_sql(s))
        for s, df in _tables(tables)
    ]
    return _union([dups.select(*VIOLATION_COLUMNS), *nulls], spark)


def check_unique_all(tables: dict[str, DataFrame]) -> DataFrame:
    """Every row sharing a declared business key with another row; a NULL in the key passes."""
    spark = next(iter(tables.values())).sparkSession
    keys = key_rows(tables, primary=False, unique=True)
    if keys is None:
        return _union([], spark)
    return keys.join(_repeated(keys), ["table_name", "rule", "key"], "left_semi").select(*VIOLATION_COLUMNS)


def reference_rows(tables: dict[str, DataFrame]) -> tuple[DataFrame | None, DataFrame | None]:
    """Stacked non-NULL references (table_name, rule, row_key, parent, value) and parent keys (parent, value)."""
    children, parents = [], {}
    for s, df in _tables(tables):
        refs = [(col, parent) for col, parent in s.references if parent in tables]
        if not refs:
            continue
        structs = ", ".join(
            f"named_struct('rule', 'foreign_key:{col}', 'parent', {_lit(parent)}, 'value', CAST({col} AS BIGINT))"
            for col, parent in refs
        )
        children.append(
            df.selectExpr(f"{_lit(s.name)} AS table_name", _row_key_sql(s), f"inline(array({structs}))")
            .where("value IS NOT NULL")
        )
        for _, parent in refs:
            if parent not in parents:
                pkey = spec(parent).key
                parents[parent] = tables[parent].where(f"{pkey} IS NOT NULL").selectExpr(
                    f"{_lit(parent)} AS parent", f"CAST({pkey} AS BIGINT) AS value"
                )
    if not children:
        return None, None
    return reduce(DataFrame.unionByName, children), reduce(DataFrame.unionByName, parents.values())


def check_foreign_keys_all(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose reference points to no parent row, all tables in one anti join.

    NULL references pass; references to tables not supplied are not checked; day keys must lie in the
    calendar 1..4018.
    """
    spark = next(iter(tables.values())).sparkSession
    parts = [check_row_rules(df, s.name, ("day_key",)) for s, df in _tables(tables)]
    children, parents = reference_rows(tables)
    if children is not None:
        parts.append(children.join(parents, ["parent", "value"], "left_anti").select(*VIOLATION_COLUMNS))
    return _union(parts, spark)


CHECKS = ("not_null", "primary_key", "unique", "foreign_key", "range", "domain", "exclusive_flags", "type")


def check_all(tables: dict[str, DataFrame], check: str) -> DataFrame:
    """Run one check over every supplied warehouse table; the violations of all tables in one frame."""
    if check == "primary_key":
        return check_primary_key_all(tables)
    if check == "unique":
        return check_unique_all(tables)
    if check == "foreign_key":
        return check_foreign_keys_all(tables)
    spark = next(iter(tables.values())).sparkSession
    return _union([check_row_rules(df, s.name, (check,)) for s, df in _tables(tables)], spark)


def check_domain(df: DataFrame, table: str = "dim_paciente") -> DataFrame:
    return _union([check_row_rules(df, table, ("domain",))], df.sparkSession)


def check_exclusive_flags(df: DataFrame, table: str = "dim_desfecho_internacao") -> DataFrame:
    return _union([check_row_rules(df, table, ("exclusive_flags",))], df.sparkSession)


def flag_violations(df: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """Every row of a table with `failed_rules`: the sorted names of all rules it breaks.

    Row-local rules, the primary key, unique keys and references (against `parents`, where supplied)
    are evaluated in one plan; repeated keys are counted first and joined back.
    """
    s = spec(table)
    out = df.withColumn("_row_rules", failed_rules_column(row_rules(s)))
    flags = []
    for i, (rule, cols) in enumerate(_keys_of(s, True, True)):
        present = " AND ".join(f"{c} IS NOT NULL" for c in cols)
        repeated = df.where(present).groupBy(*cols).count().where("count > 1").selectExpr(*cols, f"true AS _dup{i}")
        out = out.join(repeated, list(cols), "left")
        null_key = f"{s.key} IS NULL OR " if rule.startswith("primary_key:") else ""
        flags.append(f"CASE WHEN {null_key}_dup{i} IS NOT NULL THEN {_lit(rule)} END")
    for i, (col, parent) in enumerate(s.references):
        if parent not in parents:
            continue
        pkey = spec(parent).key
        keys = parents[parent].where(f"{pkey} IS NOT NULL").selectExpr(f"{pkey} AS _fk{i}").distinct()
        out = out.join(keys, F.col(col) == F.col(f"_fk{i}"), "left")
        flags.append(f"CASE WHEN {col} IS NOT NULL AND _fk{i} IS NULL THEN 'foreign_key:{col}' END")
    extra = f"array_compact(array({', '.join(flags)}))" if flags else "CAST(array() AS array<string>)"
    return out.withColumn("failed_rules", F.expr(f"array_sort(array_distinct(concat(_row_rules, {extra})))")).select(
        *df.columns, "failed_rules"
    )


def _events(s: TableSpec, df: DataFrame, supplied: set[str]) -> DataFrame:
    """One scan of a table fanned out into check events (table_name, kind, rule, key, parent).

    Per row: one 'rule' event per row-local rule it breaks (day keys and a NULL primary key included);
    one 'key' event per declared key without a NULL part; one 'ref' event per non-NULL reference to a
    supplied table. Every row yields exactly one primary-key event (a 'key' event, or the 'rule' event
    of a NULL key), which is what counts the table's rows. Keys and referenced values are arrays of
    texts so all tables share one schema.
    """
    rules = row_rules(s) + [(f"primary_key:{s.key}", f"{s.key} IS NULL")]

    def ev(kind: str, rule: str, key: str, parent: str, keep: str) -> str:
        return f"named_struct('kind', '{kind}', 'rule', {rule}, 'key', {key}, 'parent', {parent}, 'keep', {keep})"

    none_key, none_text = "CAST(NULL AS array<string>)", "CAST(NULL AS STRING)"
    events = [ev("rule", _lit(name), none_key, none_text, cond) for name, cond in rules]
    for rule, cols in _keys_of(s, True, True):
        events.append(ev("key", _lit(rule), _key_sql(cols), none_text, " AND ".join(f"{c} IS NOT NULL" for c in cols)))
    for col, parent in s.references:
        if parent in supplied:
            events.append(ev("ref", f"'foreign_key:{col}'", _key_sql((col,)), _lit(parent), f"{col} IS NOT NULL"))
    return (
        df.selectExpr(f"inline(array({', '.join(events)}))")
        .where("keep")
        .selectExpr(f"{_lit(s.name)} AS table_name", "kind", "rule", "key", "parent")
    )


def data_quality_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per (table, rule) with the table's row count and the violating share.

    One linear plan, with every table scanned once:
    1. each table's rows fan out into check events, and all events of all tables are counted per
       (kind, table, rule, key, parent), partial aggregation first, so a hot key or value costs one
       row per task in the shuffle;
    2. a window over (referenced table, key) tells each reference whether its parent key exists (the
       window holds one row per referencing table and rule plus the parent's own key, never more);
    3. one aggregation per (table, kind, rule) gives broken rules, rows of repeated keys, orphaned
       references and primary-key events, and a window per table sums the latter into the row count.
    No intermediate result is used twice, so nothing is recomputed.
    """
    parts = [_events(s, df, set(tables)) for s, df in _tables(tables)]
    counted = reduce(DataFrame.unionByName, parts).groupBy("kind", "table_name", "rule", "key", "parent").count()
    matched = counted.withColumn(
        "has_parent",
        F.expr(
            "max(CAST(kind = 'key' AND startswith(rule, 'primary_key:') AS INT)) OVER "
            "(PARTITION BY CASE WHEN kind = 'ref' THEN parent ELSE table_name END, key) = 1"
        ),
    )
    contribution = F.expr(
        "CASE WHEN kind = 'rule' THEN count "
        "WHEN kind = 'key' AND count > 1 THEN count "
        "WHEN kind = 'ref' AND NOT has_parent THEN count ELSE 0 END"
    )
    primary = F.expr("CASE WHEN kind IN ('key', 'rule') AND startswith(rule, 'primary_key:') THEN count ELSE 0 END")
    per_rule = matched.groupBy("table_name", "kind", "rule").agg(
        F.sum(contribution).alias("violations"), F.sum(primary).alias("_rows")
    )
    # A rule can come from two kinds of events: a primary key is broken by being NULL and by being repeated.
    sized = per_rule.groupBy("table_name", "rule").agg(F.sum("violations").alias("violations"), F.sum("_rows").alias("_rows")).withColumn(
        "rows_in_table", F.expr("sum(_rows) OVER (PARTITION BY table_name)")
    )
    return sized.where("violations > 0").selectExpr(
        "table_name", "rule", "CAST(violations AS BIGINT) AS violations", "CAST(rows_in_table AS BIGINT) AS rows_in_table",
        "try_divide(CAST(violations AS DOUBLE), CAST(rows_in_table AS DOUBLE)) AS share",
    )


def validate_batch(
    batch: DataFrame, table: str, parents: dict[str, DataFrame], stored: DataFrame | None = None, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split an incoming batch of a warehouse table into (accepted, rejected with `failed_rules`).

    Every rule of the table applies: row-local rules, references against `parents`, and the primary
    and unique keys across the batch and the `stored` rows together (only the stored key columns are
    read). Declared columns the batch lacks are checked as NULL. In `strict` mode one failing row
    rejects the whole batch, as a failed statement would.
    """
    s = spec(table)
    missing = {c: F.lit(None).cast(t) for c, t in s.columns if c not in batch.columns}
    incoming = (batch.withColumns(missing) if missing else batch).withColumn("_incoming", F.lit(True))
    if stored is not None:
        key_cols = sorted({c for _, cols in _keys_of(s, True, True) for c in cols})
        incoming = incoming.unionByName(
            stored.select(*key_cols).withColumn("_incoming", F.lit(False)), allowMissingColumns=True
        )
    flagged = flag_violations(incoming, table, parents).where("_incoming").drop("_incoming")
    if strict:
        # One row (does any row fail?) joined to every row: a bounded broadcast, not a global window.
        verdict = flagged.agg(F.expr("coalesce(max(size(failed_rules)) > 0, false)").alias("_any_failed"))
        flagged = flagged.join(F.broadcast(verdict), how="cross").withColumn(
            "failed_rules",
            F.expr("CASE WHEN _any_failed AND size(failed_rules) = 0 THEN array('batch_rejected') ELSE failed_rules END"),
        ).drop("_any_failed")
    return flagged.where("size(failed_rules) = 0").drop("failed_rules"), flagged.where("size(failed_rules) > 0")
