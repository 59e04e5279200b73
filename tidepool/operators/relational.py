"""Relational building blocks: projections, joins, grouping, set operations and sorts.

Most are one Spark call; they exist so jobs can name the operation they perform and so the
semantics that differ between engines (ragged unions, bag subtraction, override joins,
lookups with fallbacks) are pinned down in one place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from tidepool.operators.joins import join_bounded


# ---- projections and filters -------------------------------------------------------------------

def project(df: DataFrame, *exprs) -> DataFrame:
    """Columns by name, by 0-based position (int) or as expressions."""
    return df.select(*[df.columns[e] if isinstance(e, int) else e for e in exprs])


def rekey(df: DataFrame, key: Column, name: str = "key") -> DataFrame:
    """Derive a key column from an expression, keeping the row as the value."""
    return df.select(key.alias(name), *df.columns)


def swap(df: DataFrame, a: str, b: str) -> DataFrame:
    return df.select(F.col(b).alias(a), F.col(a).alias(b), *[c for c in df.columns if c not in (a, b)])


def filter_by_arity(df: DataFrame, fields: str, n: int) -> DataFrame:
    """Drop rows whose array of fields has fewer than ``n`` elements."""
    return df.where(F.size(fields) >= n)


def split_rows(df: DataFrame, conditions: dict[str, Column], otherwise: str = "otherwise") -> dict[str, DataFrame]:
    """Route rows to the first matching named branch, the rest to ``otherwise`` (one scan per branch)."""
    branch = None
    for name, cond in conditions.items():
        branch = F.when(cond, F.lit(name)) if branch is None else branch.when(cond, F.lit(name))
    tagged = df.withColumn("_branch", branch.otherwise(F.lit(otherwise)) if branch is not None else F.lit(otherwise))
    return {n: tagged.where(F.col("_branch") == n).drop("_branch") for n in [*conditions, otherwise]}


def flatten_struct(df: DataFrame, col: str) -> DataFrame:
    """Replace a struct column by its fields (one level)."""
    return df.select(*[c for c in df.columns if c != col], f"{col}.*")


def flatten_bag(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """One row per element; a row with an empty or null bag disappears."""
    return df.select(*[c for c in df.columns if c != col], F.explode(col).alias(name or col))


def random_sample(df: DataFrame, weights: list[float], seed: int) -> list[DataFrame]:
    """Bernoulli split by weights (e.g. a train/test split); the same seed gives the same split."""
    return df.randomSplit(weights, seed)


# ---- joins -------------------------------------------------------------------------------------

def join(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Equi-join on one or more key names; ``how`` is inner, left, right, full, semi or anti."""
    return left.join(right, on=on, how=how)


def lookup_with_fallback(df: DataFrame, dim: DataFrame, key: str, name: str, out: str = "label") -> DataFrame:
    """Label rows with the dimension's name; a missing or blank name falls back to the key itself."""
    joined = join_bounded(df, dim.select(key, F.col(name).alias("_name")), key, how="left")
    return joined.withColumn(out, F.when(F.trim(F.coalesce("_name", F.lit(""))) == "", F.col(key).cast("string"))
                             .otherwise(F.col("_name"))).drop("_name")


def cogroup(left: DataFrame, right: DataFrame, key: str, required: tuple[bool, bool] = (False, False)) -> DataFrame:
    """One row per key with a bag of rows from each side; a required side drops keys it lacks."""
    lc = [c for c in left.columns if c != key]
    rc = [c for c in right.columns if c != key]
    lb = left.groupBy(key).agg(F.collect_list(F.struct(*lc)).alias("left"))
    rb = right.groupBy(key).agg(F.collect_list(F.struct(*rc)).alias("right"))
    how = {(False, False): "full", (True, False): "left", (False, True): "right", (True, True): "inner"}[required]
    out = lb.join(rb, key, how)
    empty_l = F.array().cast(lb.schema["left"].dataType)
    empty_r = F.array().cast(rb.schema["right"].dataType)
    return out.select(key, F.coalesce("left", empty_l).alias("left"), F.coalesce("right", empty_r).alias("right"))


def multiway_join(frames: list[DataFrame], key: str, how: str = "inner") -> DataFrame:
    """N-way merge on one key.  Inputs bucketed or partitioned alike on ``key`` join without reshuffling."""
    return reduce(lambda a, b: a.join(b, key, how), frames)


def override_join(frames: list[DataFrame], key: str) -> DataFrame:
    """For each key, the rows of the right-most input that has the key."""
    tagged = [f.withColumn("_src", F.lit(i)) for i, f in enumerate(frames)]
    allrows = reduce(lambda a, b: a.unionByName(b), tagged)
    top = allrows.groupBy(key).agg(F.max("_src").alias("_top"))
    return allrows.join(top, key).where(F.col("_src") == F.col("_top")).drop("_src", "_top")


# ---- grouping ----------------------------------------------------------------------------------

def max_by_group(df: DataFrame, key, value: str, alias: str = "max") -> DataFrame:
    return df.groupBy(key).agg(F.max(value).alias(alias))


def argmax_by_group(df: DataFrame, key, value: str, tiebreak: list[str] | None = None) -> DataFrame:
    """The whole row holding each group's largest ``value`` (ties by ``tiebreak`` ascending); partial aggregate."""
    cols = list(df.columns)
    if tiebreak:
        best = df.groupBy(key).agg(F.max(value).alias("_m"))
        cand = df.join(best, key if isinstance(key, list) else [key]).where(F.col(value) == F.col("_m"))
        return cand.groupBy(key).agg(F.min(F.struct(*[F.col(t) for t in tiebreak], *[F.col(c) for c in cols])).alias("_r")) \
            .select(*[F.col(f"_r.{c}").alias(c) for c in cols])
    return df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(value)).alias("_r")).select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def argmax_global(df: DataFrame, col: str) -> DataFrame:
    """The row with the largest non-null ``col`` (one partial aggregate, no sort)."""
    return df.where(F.col(col).isNotNull()).agg(F.max_by(F.struct(*df.columns), F.col(col)).alias("_r")).select("_r.*")


def count_by(df: DataFrame, *exprs) -> DataFrame:
    return df.groupBy(*exprs).count()


def global_stats(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.count(col).alias("count"), F.min(col).alias("min"), F.max(col).alias("max"))


def sum_by(df: DataFrame, key, value: str) -> DataFrame:
    return df.groupBy(key).agg(F.sum(value).alias("sum"))


def count_distinct_by(df: DataFrame, key, col: str) -> DataFrame:
    return df.groupBy(key).agg(F.countDistinct(col).alias("distinct"))


def collect_by(df: DataFrame, key, col: str, distinct: bool = False) -> DataFrame:
    """A group's values as a list (or set).  Use only where groups are known to be small."""
    return df.groupBy(key).agg((F.collect_set(col) if distinct else F.collect_list(col)).alias("values"))


def concat_by(df: DataFrame, key, col: str, sep: str = ",") -> DataFrame:
    """A group's strings joined in sorted order (for small groups)."""
    return df.groupBy(key).agg(F.array_join(F.array_sort(F.collect_list(col)), sep).alias("joined"))


def first_per_group(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """The first row of each group under a secondary order (salted top-1)."""
    from tidepool.operators.ranking import top_n_per_group
    return top_n_per_group(df, [key], order, 1).drop("rank")


# ---- set operations ----------------------------------------------------------------------------

def union_all(*frames: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def union_ragged(*frames: DataFrame) -> DataFrame:
    """Positional union of inputs with different widths and types: every field becomes a string
    in ``fields`` (an array), so ragged rows keep all their values."""
    as_arrays = [f.select(F.array(*[F.col(c).cast("string") for c in f.columns]).alias("fields")) for f in frames]
    return union_all(*as_arrays)


def distinct_rows(df: DataFrame) -> DataFrame:
    return df.distinct()


def subtract(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every left row that occurs anywhere on the right is removed; other duplicates stay."""
    return left.alias("l").join(right.distinct().alias("r"),
                                [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in left.columns], "left_anti")


# ---- sorts -------------------------------------------------------------------------------------

def order_by(df: DataFrame, *keys: Column) -> DataFrame:
    return df.orderBy(*keys)


def limit_rows(df: DataFrame, n: int, order: list[Column] | None = None) -> DataFrame:
    return (df.orderBy(*order) if order else df).limit(n)


def top_k(df: DataFrame, value: str, k: int, ascending: bool = False) -> DataFrame:
    """Top (or bottom) k rows by value; Spark keeps k rows per task, then merges."""
    return df.orderBy(F.col(value).asc() if ascending else F.col(value).desc()).limit(k)


def partition_sort(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """Hash-distribute by ``key`` and sort inside each partition (secondary sort)."""
    return df.repartition(key).sortWithinPartitions(key, *order)


def sort_by_key_fields(df: DataFrame, spec: str, col: str = "value", sep: str = " ") -> DataFrame:
    """Sort text lines by a field spec like ``-k2nr``: field 2, numeric, reversed."""
    import re
    m = re.fullmatch(r"-k(\d+)(n?)(r?)", spec.strip())
    if not m:
        raise ValueError(f"unsupported key spec {spec}")
    field = F.get(F.split(F.col(col), sep), int(m.group(1)) - 1)
    key = field.try_cast("double") if m.group(2) else field
    return df.orderBy(key.desc() if m.group(3) else key.asc(), F.col(col))


def sort_by_schema(df: DataFrame, marks: dict[str, str]) -> DataFrame:
    """Order by fields marked ``asc`` or ``desc`` in field order; ``ignore`` fields do not sort."""
    keys = [F.col(c).asc() if m == "asc" else F.col(c).desc() for c, m in marks.items() if m in ("asc", "desc")]
    return df.orderBy(*keys)
