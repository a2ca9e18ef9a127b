"""Error budgets. A fixed SLO exposes sustained failures that a rolling baseline would mask."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    struct,
    when,
)

from logscope.functions.logs import is_error
from logscope.functions.times import HOUR, time_bucket_index, time_bucket_start


def error_budgets(
    logs: DataFrame,
    allowed_share: Fraction | float = Fraction(1, 20),
    slow_ms: int = 5000,
    period_hours: int = 24,
) -> DataFrame:
    """Compute burn rate and error budget consumption per service, ``objective`` and UTC ``hour`` with requests.

    ``availability`` covers all rows and counts errors as ``bad``. ``latency`` covers rows with a latency and counts
    those at or above ``slow_ms`` as bad. ``burn_rate`` is the hour's fraction of bad rows divided by ``allowed_share``;
    ``budget_used`` is the same ratio over the trailing ``period_hours``, including that hour. While it exceeds 1,
    ``overdrawn_since`` is the hour the breach started. Hours without requests do not end a breach.

    The logs are scanned once and pre-aggregated by service and hour before any shuffle.
    """
    allowed_fraction = Fraction(str(allowed_share))
    if allowed_fraction <= 0 or period_hours < 1:
        raise ValueError("The allowed share and the period must be positive")
    counts_by_objective = {
        "availability": (count("*"), count_if(is_error())),
        "latency": (count("latency_ms"), count_if(col("latency_ms") >= slow_ms)),
    }
    objectives = [
        struct(
            lit(name).alias("objective"),
            request_count.alias("requests"),
            bad_count.alias("bad"),
        )
        for name, (request_count, bad_count) in counts_by_objective.items()
    ]
    ordered_window = Window.partitionBy("service", "objective").orderBy("hour")
    rolling_window = ordered_window.rangeBetween(1 - period_hours, 0)
    # Use integer arithmetic so that rounding errors cannot flag an exactly exhausted budget as exceeded.
    scaled_usage = col("bad") * allowed_fraction.denominator
    scaled_budget = col("requests") * allowed_fraction.numerator
    is_over_budget = col("overdrawn")
    return (
        logs.groupBy("service", time_bucket_index("ts", HOUR).alias("hour"))
        .agg(array(*objectives).alias("objectives"))
        .select("service", "hour", inline("objectives"))
        .filter("requests > 0")
        .withColumns(
            {
                "spent": F.sum(scaled_usage).over(rolling_window),
                "granted": F.sum(scaled_budget).over(rolling_window),
            }
        )
        .withColumn("overdrawn", col("spent") > col("granted"))
        .withColumn(
            "began",
            when(
                is_over_budget
                & ~lag(is_over_budget, default=False).over(ordered_window),
                col("hour"),
            ),
        )
        .select(
            "service",
            "objective",
            time_bucket_start(col("hour"), HOUR).alias("hour"),
            "requests",
            "bad",
            (scaled_usage / scaled_budget).alias("burn_rate"),
            (col("spent") / col("granted")).alias("budget_used"),
            when(
                is_over_budget,
                time_bucket_start(F.max("began").over(ordered_window), HOUR),
            ).alias("overdrawn_since"),
        )
    )
