"""Profiles of the landed member tables: copies, nulls, types, lengths, cardinalities.

Each profile is one pass: a single aggregation computes every column's
counters side by side, then ``unpivot`` turns the wide row into one row per
column. Quantiles use ``percentile_approx`` and cardinalities HyperLogLog++,
both of which merge partial states map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statefold.functions import text as T
from statefold.operators.relational import distinct_by
from statefold.plans.members import MEMBERS
from statefold.tables import table

KEY_COLUMNS = ("export_id", "row_ord")

# Spellings the CSV reader takes as booleans.
BOOLEAN_WORDS = ("True", "False", "true", "false", "TRUE", "FALSE")


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.name not in KEY_COLUMNS and f.dataType.simpleString() == "string"]


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _row_hashes(cols: list[str]):
    """Two independent hashes of a whole row; each value is preceded by its null flag,
    so ('a', null) and (null, 'a') differ."""
    parts = [x for c in cols for x in (F.col(c).isNull(), F.col(c))]
    return F.xxhash64(*parts), F.hash(*parts)


def duplicate_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member lines landed more than once, and whether all copies are identical.

    One aggregation per table, combined map-side: copies are compared through
    a 64-bit and a 32-bit hash of the whole row (min equals max for both), so
    the text itself is never shuffled.
    """
    parts = []
    for m in MEMBERS:
        rows = table(spark, data_dir, m.table)
        h1, h2 = _row_hashes([c for c in rows.columns if c not in KEY_COLUMNS])
        agg = rows.select(*KEY_COLUMNS, h1.alias("_h1"), h2.alias("_h2")).groupBy(*KEY_COLUMNS).agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("_h1").alias("_lo1"), F.max("_h1").alias("_hi1"),
            F.min("_h2").alias("_lo2"), F.max("_h2").alias("_hi2"),
        )
        parts.append(agg.where(F.col("copies") > 1).select(
            F.lit(m.table).alias("source_table"), *KEY_COLUMNS, "copies",
            ((F.col("_lo1") == F.col("_hi1")) & (F.col("_lo2") == F.col("_hi2"))).alias("identical"),
        ))
    return _union_all(parts)


def _cell_class(c: str):
    """0 present, 1 null, 2 empty, 3 null token: one byte per cell instead of the text."""
    v = F.col(c)
    return (
        F.when(v.isNull(), F.lit(1)).when(v == "", F.lit(2)).when(T.is_token(v), F.lit(3)).otherwise(F.lit(0))
    ).cast("tinyint").alias(c)


def landed_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed column: distinct lines, and how many cells are null, empty or a null token.

    Cells are reduced to a one-byte class before copies are dropped, so the
    de-duplicating shuffle moves keys and classes, not the text.
    """
    parts = []
    for m in MEMBERS:
        raw = table(spark, data_dir, m.table)
        cols = _text_columns(raw)
        rows = distinct_by(raw.select(*KEY_COLUMNS, *[_cell_class(c) for c in cols]), KEY_COLUMNS)
        aggs = [F.count(F.lit(1)).alias("lines")]
        for c in cols:
            aggs += [F.count_if(F.col(c) == k).alias(f"{c}__{name}") for k, name in ((1, "null"), (2, "empty"), (3, "token"))]
        wide = rows.agg(*aggs)
        per_col = [
            F.struct(
                F.lit(c).alias("column_name"), F.col(f"{c}__null").alias("null_cells"),
                F.col(f"{c}__empty").alias("empty_cells"), F.col(f"{c}__token").alias("token_cells"),
            )
            for c in cols
        ]
        long = wide.select("lines", F.explode(F.array(*per_col)).alias("_c")).select("lines", "_c.*")
        parts.append(long.select(
            F.lit(m.table).alias("source_table"), "column_name", "lines", "null_cells", "empty_cells", "token_cells",
            (F.col("lines") - F.col("null_cells") - F.col("empty_cells") - F.col("token_cells")).alias("present"),
        ))
    return _union_all(parts)


def infer_member_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed column's type as a CSV reader would infer it from all non-missing values."""
    parts = []
    for m in MEMBERS:
        rows = table(spark, data_dir, m.table)
        cols = _text_columns(rows)
        aggs = []
        for c in cols:
            v = F.col(c)
            present = ~T.is_missing(v)
            trimmed = T.strip_whitespace(v)
            is_int = trimmed.rlike(T.INTEGER_PATTERN) & trimmed.try_cast("bigint").isNotNull()
            aggs.append(F.struct(
                F.lit(c).alias("column_name"),
                F.count_if(present).alias("non_missing"),
                F.count_if(present & is_int).alias("ints"),
                F.count_if(present & T.parse_number(v).isNotNull()).alias("numbers"),
                F.count_if(present & v.isin(*BOOLEAN_WORDS)).alias("bools"),
            ))
        long = rows.agg(F.array(*aggs).alias("_a")).select(F.explode("_a").alias("_c")).select("_c.*")
        n = F.col("non_missing")
        inferred = (
            F.when(n == 0, F.lit("string"))
            .when(F.col("ints") == n, F.lit("bigint"))
            .when(F.col("numbers") == n, F.lit("double"))
            .when(F.col("bools") == n, F.lit("boolean"))
            .otherwise(F.lit("string"))
        )
        parts.append(long.select(F.lit(m.table).alias("source_table"), "column_name", inferred.alias("inferred_type"), "non_missing"))
    return _union_all(parts)


def text_length_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th-percentile length of each landed text column (rank error 1/accuracy)."""
    parts = []
    for m in MEMBERS:
        rows = table(spark, data_dir, m.table)
        cols = [c for c in _text_columns(rows) if c != "state_id"]
        aggs = []
        for c in cols:
            present = ~T.is_missing(F.col(c))
            length = F.when(present, F.char_length(F.col(c)))
            aggs.append(F.struct(
                F.lit(c).alias("column_name"),
                F.count_if(present).alias("non_missing"),
                F.percentile_approx(length, [0.5, 0.99], accuracy).alias("q"),
            ))
        long = rows.agg(F.array(*aggs).alias("_a")).select(F.explode("_a").alias("_c")).select("_c.*")
        parts.append(long.select(
            F.lit(m.table).alias("source_table"), "column_name", "non_missing",
            F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p99"),
        ))
    return _union_all(parts)


def approx_distinct_program_names(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per state key: estimated distinct program names over all landed exports (HyperLogLog++)."""
    rows = table(spark, data_dir, "program_rows").select("state_id", "name")
    name = F.when(~T.is_missing(F.col("name")), F.col("name"))
    return rows.groupBy(T.state_key(F.col("state_id")).alias("state_key")).agg(
        F.approx_count_distinct(name, rsd).cast("double").alias("approx_names"),
        F.count(F.lit(1)).alias("lines"),
    )
