"""Monthly statements of every account."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioscope.operators.performance import growth_steps


def account_statements(series: DataFrame) -> DataFrame:
    """Opening value, money paid in, gain, closing value and return per portfolio and month of its account history.

    ``series`` comes from ``ledger_with_live``. A month without entries has no statement; the next one opens with
    the last closing value. ``paid_in`` is negative when more was withdrawn. Over all months it adds up to the capital reached.
    The return is null where only a portfolio's first entry or one without a growth factor is to be judged.

    Entries are reduced to one row a month before statements are compared with those before them.
    """
    later = F.col("step") > 1
    months = growth_steps(series).groupBy("portfolio_id", F.trunc("snap_date", "month").alias("month")).agg(
        F.max_by(F.struct("total_value", "capital"), "step").alias("last"),
        F.count_if(later).alias("steps"),
        F.count_if(later & F.col("growth").isNull()).alias("unknown"),
        F.product("growth").alias("growth"),
    )
    before = Window.partitionBy("portfolio_id").orderBy("month")
    opening, closing = F.lag("last.total_value", 1, 0.0).over(before), F.col("last.total_value")
    paid_in = F.col("last.capital") - F.lag("last.capital", 1, 0.0).over(before)
    return months.withColumns({"opening": opening, "paid_in": paid_in, "closing": closing}).select(
        "portfolio_id", "month", "opening", "paid_in",
        (F.col("closing") - F.col("opening") - F.col("paid_in")).alias("gain"), "closing",
        F.when((F.col("steps") > 0) & (F.col("unknown") == 0), (F.col("growth") - 1) * 100).alias("return_pct"),
    )
