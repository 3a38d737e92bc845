"""folioscope: portfolio analytics as Spark DataFrame operators.

Every operator is a function from DataFrames to a DataFrame and works on many
portfolios at once, keyed by ``portfolio_id``. Composing operators builds one
lazy logical plan; Catalyst optimises it and executors run it.

Packages:

* ``sources``    readers with fixed schemas, ingest/cleaning jobs, CSV sink
* ``functions``  column-expression helpers (text, numbers, dates, labels)
* ``operators``  market data, valuation, positions, rebalancing, allocation,
                 risk, performance, data quality and reporting operators
* ``plans``      the wired pipeline (``PortfolioRun``), batch jobs and the
                 per-query entry points taking ``(spark, tables_dir)``
* ``streaming``  Structured Streaming jobs over the live tick feed
"""

from folioscope.policy import Policy

__all__ = ["Policy"]
