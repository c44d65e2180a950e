"""Operators over all columns of a wide table: missing values, profiling, melting and one-hot encoding."""

import itertools
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from scorevane.functions.sql import exprs, literal, nan_to_null, quote
from scorevane.operators.layout import create_names_df

FLOATING_TYPES = ("double", "float")
INTEGRAL_TYPES = ("bigint", "int", "smallint", "tinyint")
MAX_LEVELS = 100_000
# All flags in a bitmask share one generated method, and the JVM won't JIT-compile methods over 8,000 bytes.
FLAGS_PER_WORD = 16


def numeric_columns(df: DataFrame, excluded: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns in schema order. Booleans count as numeric (1 and 0)."""
    fields = df.schema.fields
    return [
        f.name
        for f in fields
        if isinstance(f.dataType, NumericType | BooleanType) and f.name not in excluded
    ]


def _nan_to_null_expr(name: str, dtype: str) -> str:
    return nan_to_null(quote(name)) if dtype in FLOATING_TYPES else quote(name)


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.selectExpr(
        *(
            f"{_nan_to_null_expr(name, dtype)} AS {quote(name)}"
            for name, dtype in df.dtypes
        )
    )


def _columns_where_any(df: DataFrame, predicate: str) -> list[str]:
    """Return the columns where any value matches ``predicate``. Flags are bit-packed to keep the aggregate narrow."""
    groups = list(itertools.batched(df.dtypes, FLAGS_PER_WORD))
    flag_exprs = [
        [
            f"IF({_nan_to_null_expr(*column)} {predicate}, {1 << bit}L, 0L)"
            for bit, column in enumerate(group)
        ]
        for group in groups
    ]
    mask_exprs = [f"coalesce(bit_or({' | '.join(flags)}), 0)" for flags in flag_exprs]
    masks = df.selectExpr(*mask_exprs).first() if mask_exprs else ()
    return [
        name
        for group, mask in zip(groups, masks)
        for bit, (name, _) in enumerate(group)
        if mask >> bit & 1
    ]


def columns_with_missing_values(df: DataFrame) -> list[str]:
    """Return the columns that contain any null or NaN, in a single pass."""
    return _columns_where_any(df, "IS NULL")


def columns_with_values(df: DataFrame) -> list[str]:
    """Return the columns with at least one value that is neither null nor NaN, in a single pass."""
    return _columns_where_any(df, "IS NOT NULL")


def melt(df: DataFrame, features: Sequence[str], *id_exprs: str) -> DataFrame:
    """Unpivot to one row per non-missing value, with columns ``id_exprs``, ``feature_no`` and ``value``.

    Features are identified by their index in ``features``, which is far cheaper to hash and shuffle than a name.
    """
    values_expr = f"CAST(array({', '.join(f'double({quote(name)})' for name in features)}) AS ARRAY<DOUBLE>)"
    long_df = df.selectExpr(
        *id_exprs, f"posexplode({values_expr}) AS (feature_no, value)"
    )
    return long_df.filter("value IS NOT NULL AND NOT isnan(value)")


def feature_name_expr(features: Sequence[str]) -> str:
    """Build a SQL expression that maps the ``feature_no`` from ``melt`` back to the feature name."""
    return f"get(CAST({literal(features)} AS ARRAY<STRING>), feature_no)"


def fill_missing(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Replace null and NaN in the given columns with a per-column constant."""
    fill_exprs = {
        name: f"coalesce({nan_to_null(quote(name))}, {literal(value)})"
        for name, value in fill_values.items()
    }
    return df.selectExpr(
        *(
            f"{fill_exprs.get(name, quote(name))} AS {quote(name)}"
            for name in df.columns
        )
    )


def profile_columns(df: DataFrame, subset: str) -> DataFrame:
    """Compute each column's ``n_rows``, ``n_missing``, exact ``n_distinct`` and whether it ``varies`` in ``subset``.

    Columns are melted in three groups by type, so that long integers keep their precision and doubles aren't
    cast to strings. Only distinct values are shuffled.
    """

    def profile_group(dtype: str, names: Sequence[str]) -> DataFrame:
        value_exprs = (
            nan_to_null(quote(name)) if dtype == "double" else f"{dtype}({quote(name)})"
            for name in names
        )
        long_df = df.selectExpr(
            f"{subset} AS wanted",
            f"posexplode(array({', '.join(value_exprs)})) AS (feature_no, value)",
        )
        value_counts_df = long_df.groupBy("feature_no", "value").agg(
            *exprs("count(*) AS n", "any(wanted) AS wanted")
        )
        return value_counts_df.groupBy(
            F.expr(f"{feature_name_expr(names)} AS column_name")
        ).agg(
            *exprs(
                "sum(n) AS n_rows",
                "sum(IF(value IS NULL, n, 0)) AS n_missing",
                "count(value) AS n_distinct",
                "count(IF(wanted, value, NULL)) > 1 AS varies",
            )
        )

    columns_by_type = defaultdict(list)
    for name, dtype in df.dtypes:
        columns_by_type[
            (
                "double"
                if dtype in FLOATING_TYPES
                else "bigint" if dtype in INTEGRAL_TYPES else "string"
            )
        ].append(name)
    profile_df = reduce(
        DataFrame.union,
        (profile_group(dtype, names) for dtype, names in columns_by_type.items()),
    )
    names_df = create_names_df(df.sparkSession, df.columns, "column_name")
    return names_df.join(profile_df, "column_name", "left").fillna(0).fillna(False)


def profile_columns_approx(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's exact ``n_present`` and ``varies``, plus ``distinct_estimate`` and ``median_estimate``.

    Only fixed-size sketches are shuffled. Typical errors are 1% of the distinct count and 0.1% in rank.
    """
    profile_df = (
        melt(df, features)
        .groupBy("feature_no")
        .agg(
            *exprs(
                "count(*) AS n_present",
                "min(value) < max(value) AS varies",
                "hll_sketch_estimate(hll_sketch_agg(xxhash64(value), 13)) AS distinct_estimate",
                "kll_sketch_get_quantile_double(kll_sketch_agg_double(value, 2000), 0.5D) AS median_estimate",
            )
        )
    )
    profile_df = profile_df.withColumn(
        "feature", F.expr(feature_name_expr(features))
    ).drop("feature_no")
    names_df = create_names_df(df.sparkSession, features, "feature")
    return names_df.join(profile_df, "feature", "left").fillna(
        {"n_present": 0, "varies": False, "distinct_estimate": 0}
    )


def collect_levels(df: DataFrame, column: str) -> list[str]:
    """Collect the distinct non-null values of a column to be pivoted or one-hot encoded, in code-point order."""
    level_rows = (
        df.select(quote(column))
        .dropna()
        .distinct()
        .sort(quote(column))
        .take(MAX_LEVELS + 1)
    )
    if len(level_rows) > MAX_LEVELS:
        raise ValueError(
            f"'{column}' has over {MAX_LEVELS} distinct values, too many for a column each."
        )
    return [value for (value,) in level_rows]


def indicators(column: str, values: Sequence[str]) -> list[str]:
    """Build one 0/1 SQL expression per value. All evaluate to 0 for a null or unlisted value."""
    return [f"int({quote(column)} <=> {literal(value)})" for value in values]


def indicator_array(column: str, values: Sequence[str]) -> str:
    """Build a SQL expression that returns the same values as ``indicators`` in a single array."""
    position_expr = f"coalesce(int(array_position(CAST({literal(values)} AS ARRAY<STRING>), string({quote(column)}))), 0)"
    padded_one_hot_expr = f"concat(array_repeat(0, {len(values)}), array(1), array_repeat(0, {len(values)}))"
    return f"slice({padded_one_hot_expr}, {len(values) + 2} - {position_expr}, {len(values)})"


def one_hot_encode(
    df: DataFrame, column: str, values: Sequence[str] | None = None
) -> DataFrame:
    """Replace ``column`` with 0/1 columns named ``<column>_<value>``, by default one per distinct value."""
    values = collect_levels(df, column) if values is None else values
    other_columns = [name for name in df.columns if name != column]
    encoded_df = df.selectExpr(*map(quote, other_columns), *indicators(column, values))
    return encoded_df.toDF(*other_columns, *(f"{column}_{value}" for value in values))


def deduplicate_column_names(
    names: Iterable[str], reserved: Iterable[str] = ()
) -> list[str]:
    """Make free-text column names unique by adding a suffix such as " (2)". Comparison ignores case, as Spark does."""
    seen = {name.lower() for name in reserved}
    unique_names = []
    for name in names:
        candidates = (
            f"{name} ({suffix})" if suffix > 1 else name
            for suffix in itertools.count(1)
        )
        unique_names.append(
            next(candidate for candidate in candidates if candidate.lower() not in seen)
        )
        seen.add(unique_names[-1].lower())
    return unique_names
