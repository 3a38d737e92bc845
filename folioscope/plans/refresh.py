"""The nightly batch over all portfolios.

Steps run in dependency order and each writes one table under
``<out_dir>/as_of=<date>/<table>``. Ingested lots and snapshots, positions
and totals are written first and read back, which cuts the lineage so later
steps start from stored tables instead of recomputing the chain (and an
executor lost late in the run costs one step, not the night). A rerun for
the same date skips every table whose write already completed and redoes
the rest, so the job restarts where a failure stopped it.
"""

from __future__ import annotations

import os
import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from folioscope.operators import allocation as alloc
from folioscope.operators import performance as perf
from folioscope.operators import quality as dq
from folioscope.operators import rebalance as reb
from folioscope.operators import risk
from folioscope.plans.run import PortfolioRun
from folioscope.plans.storage import path_exists, write_table
from folioscope.policy import DEFAULT_POLICY, Policy


class _Steps:
    def __init__(self, spark: SparkSession, root: str, force: bool):
        self.spark = spark
        self.root = root
        self.force = force
        self.written: list[tuple[str, str]] = []
        self._lock = threading.Lock()

    def table(self, name: str, build, feeds_others: bool = True) -> DataFrame:
        """Write ``build()`` as table ``name`` unless a completed copy exists; read it back.

        Once a table that feeds others is rebuilt, all later ones are rebuilt, too, so
        the night's tables always agree.
        """
        path = os.path.join(self.root, name)
        done = path_exists(self.spark, os.path.join(path, "_SUCCESS"))
        if self.force or not done:
            write_table(build(), path)
            self.force = self.force or feeds_others
        with self._lock:
            self.written.append((name, path))
        return self.spark.read.parquet(path)


def run_daily_refresh(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    policy: Policy = DEFAULT_POLICY,
    force: bool = False,
    parallel_reports: int = 4,
) -> DataFrame:
    """Run (or resume) the nightly refresh; returns a manifest (table, path, rows)."""
    root = os.path.join(out_dir, f"as_of={policy.as_of.isoformat()}")
    steps = _Steps(spark, root, force)
    src = PortfolioRun(spark, tables_dir, policy)

    lots = steps.table("lots", lambda: src.lots)
    steps.table("holdings_quarantine", lambda: src.holdings_quarantine, feeds_others=False)
    snapshots = steps.table("snapshots", lambda: src.snapshots)
    steps.table("ledger_quarantine", lambda: src.ledger_quarantine, feeds_others=False)

    # Continue from the stored lots, not from the raw exports.
    run = PortfolioRun(spark, tables_dir, policy, stored=("valued_all",)).use(lots=lots, snapshots=snapshots)
    positions = steps.table("positions", lambda: run.positions)
    totals = steps.table("totals", lambda: run.totals)
    run.use(positions=positions, totals=totals)

    orders = steps.table("orders", lambda: run.orders())
    bucket_targets = run.bucket_targets
    reports = {
        "position_notes": lambda: reb.position_notes(orders, policy),
        "execution_plan": lambda: reb.execution_plan(orders, positions, policy),
        "allocation_by_dimension": lambda: alloc.allocation_by_dimension(orders, totals, policy.basis),
        "bucket_rollup": lambda: alloc.bucket_rollup(orders, totals, bucket_targets, policy.basis),
        "risk_report": lambda: risk.risk_report(
            totals,
            risk.top_positions(orders, policy),
            risk.concentration_hhi(positions, totals, policy),
            risk.cash_band(totals, policy),
            risk.risk_exposures(orders),
            risk.day_pnl(positions, totals),
            alloc.theme_concentration(orders),
            risk.risk_status(positions, totals, policy),
        ),
    }

    def performance():
        twr = perf.twr_by_period(perf.ledger_with_live(snapshots, totals, policy), policy)
        returns = run.use(positions=positions).instrument_returns
        return perf.performance_report(twr, perf.price_pulse(positions, totals, returns, policy))

    reports["performance_report"] = performance
    reports["dq_scorecard"] = lambda: dq.dq_scorecard(
        totals,
        dq.dq_missing_fields(positions),
        dq.dq_duplicate_lots(lots),
        dq.dq_reconciliation(positions, totals),
    )
    # The report tables depend only on the stored core tables and not on one
    # another, so their jobs run concurrently (Spark schedules jobs submitted
    # from several driver threads side by side).
    with ThreadPoolExecutor(max_workers=parallel_reports) as pool:
        for fut in [pool.submit(steps.table, name, build, False) for name, build in reports.items()]:
            fut.result()
    manifest = [(name, path, spark.read.parquet(path).count()) for name, path in steps.written]
    return spark.createDataFrame(manifest, "table string, path string, rows bigint")


def main(argv=None) -> None:
    """Command line: ``python -m folioscope.plans.refresh --tables DIR --out DIR``."""
    import argparse
    import datetime as dt

    parser = argparse.ArgumentParser(description="Run or resume the nightly portfolio refresh.")
    parser.add_argument("--tables", required=True, help="folder holding the input tables")
    parser.add_argument("--out", required=True, help="shared folder for the output tables")
    parser.add_argument("--as-of", default=None, help="report date, YYYY-MM-DD")
    parser.add_argument("--basis", default="total", choices=["total", "invested"])
    parser.add_argument("--force", action="store_true", help="rewrite tables already written")
    args = parser.parse_args(argv)

    policy = DEFAULT_POLICY.with_(basis=args.basis)
    if args.as_of:
        policy = policy.with_(as_of=dt.date.fromisoformat(args.as_of))
    spark = SparkSession.builder.appName("folioscope-refresh").getOrCreate()
    manifest = run_daily_refresh(spark, args.tables, args.out, policy, force=args.force)
    for row in manifest.orderBy("table").collect():
        print(f"{row.table}\t{row.rows}\t{row.path}")


if __name__ == "__main__":
    main()
