"""Daily data drift between live payments and the training baseline."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numbers import finite_or_null, sql_double
from riskframe.functions.times import to_utc_date
from riskframe.operators.quantiles import exact_quantiles
from riskframe.runtime import materialize
from riskframe.schema import INPUT_COLUMNS, MONEY_COLUMNS, TYPE

DECILES = [i / 10 for i in range(1, 10)]
# Additive smoothing for every bin count. Keeps the PSI term finite when a bin is empty on one side.
SMOOTHING = 0.5


def compute_daily_drift(baseline: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute ``n_values``, ``n_missing`` and ``drift`` (population stability index, PSI) per UTC day and model input.

    Money columns are binned at the exact deciles of ``baseline``, which is scanned several times. Each payment type
    is its own bin. Events are deduplicated, and those without a timestamp are dropped. The PSI is null if the day or
    the baseline has no values.
    """
    edges = exact_quantiles(
        baseline,
        {name: F.col(name) for name in MONEY_COLUMNS},
        DECILES,
        nearest_rank=True,
    )
    expected = materialize(
        _count_by_bin(baseline, edges).withColumnRenamed("count", "expected").dropna()
    )
    events = feed.filter(F.isnotnull("event_time")).select(
        "event_id", to_utc_date("event_time"), *INPUT_COLUMNS
    )
    observed = _count_by_bin(events.distinct(), edges, "event_day").join(
        expected, ["input_name", "bin"], "left"
    )

    # Both distributions sum to 1, so their denominators cancel out of the log term and the PSI reduces to two sums
    # over the bins. Compute these once for an empty day, then adjust each day for its observed bins only. This
    # avoids a cross join between days and all baseline types.
    base_count = F.zeroifnull("expected") + SMOOTHING
    day_count = F.when(F.isnotnull("bin"), F.col("count")) + SMOOTHING
    empty_log_ratio = F.log(SMOOTHING / base_count)
    baseline_stats = expected.groupBy("input_name").agg(
        F.sum("expected").alias("n_expected"),
        F.count("*").alias("bins"),
        F.sum(SMOOTHING * empty_log_ratio).alias("by_day"),
        F.sum(base_count * empty_log_ratio).alias("by_base"),
    )
    daily_stats = observed.groupBy("event_day", "input_name").agg(
        F.sum(F.when(F.isnotnull("bin"), F.col("count")).otherwise(0)).alias(
            "n_values"
        ),
        F.sum(F.when(F.isnull("bin"), F.col("count")).otherwise(0)).alias("n_missing"),
        F.count_if(F.isnotnull("bin") & F.isnull("expected")).alias("more_bins"),
        F.sum(
            day_count * F.log(day_count / base_count) - SMOOTHING * empty_log_ratio
        ).alias("more_by_day"),
        F.sum(base_count * (F.log(day_count / base_count) - empty_log_ratio)).alias(
            "more_by_base"
        ),
    )

    def total(name: str) -> Column:
        return F.col(name) + F.col(f"more_{name}")

    pseudocount = SMOOTHING * total("bins")
    psi = total("by_day") / (F.col("n_values") + pseudocount) - total("by_base") / (
        F.col("n_expected") + pseudocount
    )
    return daily_stats.join(baseline_stats, "input_name", "left").select(
        "event_day", "input_name", "n_values", "n_missing", F.abs(psi).alias("drift")
    )


def _count_by_bin(
    df: DataFrame, edges: Mapping[str, Sequence[float]], *keys: str
) -> DataFrame:
    """Count rows per input and ``bin``: the payment type, or the number of edges below the value; null if missing."""
    finite_df = df.withColumns(
        {name: finite_or_null(F.col(name)) for name in MONEY_COLUMNS}
    )
    bin_exprs = {TYPE: TYPE} | {
        name: " + ".join(
            f"int({name} > {sql_double(edge)})" for edge in edges.get(name, [0])
        )
        for name in MONEY_COLUMNS
    }
    stack_args = ", ".join(
        f"'{name}', string({expr})" for name, expr in bin_exprs.items()
    )
    unpivoted = finite_df.selectExpr(
        *keys, f"stack({len(bin_exprs)}, {stack_args}) AS (input_name, bin)"
    )
    return unpivoted.groupBy(*keys, "input_name", "bin").count()
