"""Data profiling: table size, summary statistics, missing values and class balance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    stddev_samp,
    when,
)

from riskframe.functions.numeric import as_double, finite_value, is_missing
from riskframe.operators.labelling import has_valid_label
from riskframe.operators.lookup import lookup_join
from riskframe.operators.quantiles import exact_medians
from riskframe.operators.reshape import explode_records
from riskframe.sources.records import from_records
from riskframe.workspace import materialize

_STATISTICS = {
    "count": count,
    "mean": avg,
    "stddev": stddev_samp,
    "min": F.min,
    "max": F.max,
}


def shape(df: DataFrame) -> DataFrame:
    """Return one row per column with its position and type, plus the table's row and column counts."""
    column_info = explode_records(
        {"column_name": name, "column_no": position, "data_type": data_type}
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    return df.agg(count("*").alias("n_rows")).select(
        column_info, "n_rows", lit(len(df.columns)).alias("n_columns")
    )


def preview(df: DataFrame, key_col: str, n_rows: int = 5) -> DataFrame:
    """Return the rows with the lowest keys, so the result does not depend on the storage layout.

    The key column is scanned first, so that filter pushdown can limit reads of the other columns.
    """
    max_key = (
        df.select(key_col).orderBy(key_col).limit(n_rows).agg(F.max(key_col)).first()[0]
    )
    return (
        df.filter(isnull(key_col) | (col(key_col) <= max_key))
        .orderBy(key_col)
        .limit(n_rows)
    )


def profile(
    df: DataFrame,
    described: Sequence[str],
    checked: Sequence[str],
    label: str = "label",
) -> DataFrame:
    """Profile a table in long format: ``column_name``, ``statistic`` and ``value``.

    Includes the table size, missing value counts for the ``checked`` columns, row counts per label, and
    the count, mean, sample standard deviation, minimum and maximum of the ``described`` columns. As in
    ``DataFrame.describe``, these statistics skip nulls but not NaN, so NaN propagates to the result.
    """
    metrics = [("*", "rows", count("*")), ("*", "columns", lit(len(df.columns)))]
    metrics += [(name, "missing", count_if(is_missing(name))) for name in checked]
    metrics += [
        (name, statistic, agg_fn(name))
        for name in described
        for statistic, agg_fn in _STATISTICS.items()
    ]
    metrics_df = df.agg(
        array(*(expr for _, _, expr in metrics)).cast("array<double>").alias("figures")
    )
    unpivot_expr = explode_records(
        {"column_name": name, "statistic": statistic, "value": get("figures", index)}
        for index, (name, statistic, _) in enumerate(metrics)
    )
    label_counts_df = df.groupBy(label).count()
    return metrics_df.select(unpivot_expr).union(
        label_counts_df.select(
            lit(label), format_string("count_%s", label), as_double("count")
        )
    )


def class_count_aggs(label: str = "label") -> list[Column]:
    """Return the aggregate expressions for ``n_rows``, ``n_good`` and ``n_bad``."""
    outcome = col(label)
    return [
        count("*").alias("n_rows"),
        count_if(outcome == 1).alias("n_good"),
        count_if(outcome == 0).alias("n_bad"),
    ]


def compute_class_balance(
    df: DataFrame, by: Sequence[Column | str] = (), label: str = "label"
) -> DataFrame:
    """Return each group's total, good, bad and other row counts, and the good rate among labelled rows."""
    return (
        df.groupBy(*by)
        .agg(*class_count_aggs(label))
        .selectExpr(
            "*",
            "n_rows - n_good - n_bad AS n_other",
            "try_divide(n_good, n_good + n_bad) AS good_rate",
        )
    )


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``column_name`` and ``value``, casting the values to double."""
    return df.select(*id_cols, *map(as_double, columns)).unpivot(
        list(id_cols), list(columns), "column_name", "value"
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``count`` of each distinct ``value`` per numeric column, materialized for reuse.

    Attributes such as ages and amounts have many duplicates, so the result is far smaller than the input.
    """
    return materialize(
        unpivot_numeric(df, columns, by).groupBy(*by, "column_name", "value").count()
    )


def describe_by_class(
    df: DataFrame, columns: Sequence[str], label: str = "label"
) -> DataFrame:
    """Compute missing counts and statistics of the finite values, including exact medians, per class and column.

    Both classes are included even if one has no rows. The input is scanned once.
    """
    group_cols = [label, "column_name"]
    counts_df = value_counts(
        df.filter(has_valid_label(label)), columns, [label]
    ).withColumn("finite", finite_value("value"))
    # Centre on the median, which is within one standard deviation of the mean, to avoid catastrophic cancellation.
    stats_df = (
        lookup_join(
            counts_df,
            exact_medians(counts_df, "finite", group_cols, "count"),
            group_cols,
            "left",
        )
        .groupBy(*group_cols, "median")
        .agg(
            F.sum(when(is_missing("value"), col("count"))).alias("n_missing"),
            F.sum(when(isnotnull("finite"), col("count"))).alias("n"),
            F.expr("sum(count * (finite - median)) AS offsets"),
            F.expr("sum(count * (finite - median) * (finite - median)) AS squares"),
            F.min("finite").alias("min_value"),
            F.max("finite").alias("max_value"),
        )
    )
    all_groups = [(outcome, name) for outcome in (0, 1) for name in columns]
    all_groups_df = from_records(
        df.sparkSession, all_groups, f"`{label}` int, column_name string"
    )
    return all_groups_df.join(stats_df, group_cols, "left").select(
        *group_cols,
        F.expr("coalesce(n_missing, 0) AS n_missing"),
        F.expr("coalesce(n, 0) AS n_finite"),
        F.expr("median + offsets / n AS mean"),
        F.expr("sqrt(try_divide(squares - offsets * offsets / n, n - 1)) AS stddev"),
        "min_value",
        "median",
        "max_value",
    )


def approx_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    relative_error: float = 0.0005,
) -> DataFrame:
    """Return approximate percentiles and exact counts of each column's finite values.

    ``relative_error`` bounds the rank error. ``approxQuantile`` is used because it merges sketches
    with tree aggregation, whereas ``percentile_approx`` merges them in a single task.
    """
    finite_df = df.select(*(finite_value(name).alias(name) for name in columns))
    estimates = finite_df.approxQuantile(
        list(columns), [pct / 100 for pct in percentiles], relative_error
    )
    unpivot_expr = explode_records(
        {
            "column_name": name,
            "n_finite": col(name),
            "values": lit(values).cast("array<double>"),
        }
        for name, values in zip(columns, estimates)
    )
    return (
        finite_df.agg(*(count(name).alias(name) for name in columns))
        .select(unpivot_expr)
        .select("*", posexplode(lit(list(percentiles))).alias("position", "pct"))
        .select(
            "column_name", "pct", "n_finite", get("values", "position").alias("value")
        )
    )
