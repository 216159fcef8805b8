"""Command line: run any coinlake job over a folder of landed tables.

    python -m coinlake list
    python -m coinlake run price_vs_interest_daily /data/landed --show 20
    python -m coinlake run daily_price_bars /data/landed --write /data/reports/bars
    python -m coinlake run build_lake /data/landed --out /data/lake
    python -m coinlake run lake.price_vs_interest_daily /data/lake --show 20
    python -m coinlake stream prices /data/landing/prices /data/lake/coin_metrics /data/ckpt/prices
    python -m coinlake stream join /data/landing/prices /data/lake/joined /data/ckpt/join \
        --trend-landing /data/landing/trends --coin-meta /data/landed/coin_meta.parquet

The Spark session comes from the environment (``spark-submit`` settings or defaults).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from coinlake.plans import lake_jobs, lake_queries, lake_runs, report_jobs, write_jobs

# Jobs over landed tables, and (prefixed "lake.") queries over a built lake.
MODULES = ((lake_jobs, ""), (report_jobs, ""), (write_jobs, ""), (lake_runs, ""), (lake_queries, "lake."))


def jobs() -> dict:
    """Every public ``(spark, data_dir or lake_dir, ...)`` job of the plans modules, by name."""
    found = {}
    for module, prefix in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            takes_folder = [p.name for p in params[:2]] in (["spark", "data_dir"], ["spark", "lake_dir"])
            optional_rest = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if takes_folder and optional_rest and sig.return_annotation in ("DataFrame", DataFrame):
                found[prefix + name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="coinlake", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder of landed tables (a built lake for lake.* jobs)")
    run.add_argument("--out", help="output folder for jobs that write")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    run.add_argument("--write", help="write the result here as Parquet instead of printing")
    stream = sub.add_parser("stream", help="run a stream over a landing folder")
    stream.add_argument("kind", choices=["prices", "trends", "counts", "history", "join"])
    stream.add_argument("landing_dir", help="folder the landed Parquet files arrive in")
    stream.add_argument("out_dir", help="store the stream writes to")
    stream.add_argument("checkpoint_dir", help="the stream's checkpoint folder")
    stream.add_argument("--trend-landing", help="landing folder of trend rows (join)")
    stream.add_argument("--coin-meta", help="landed coin metadata table (join)")
    stream.add_argument(
        "--available-now", action="store_true", help="process what has landed, then stop"
    )
    stream.add_argument(
        "--csv", action="store_true", help="landed files are header CSV (prices, trends)"
    )
    args = parser.parse_args(argv)

    if args.command == "stream":
        return _stream(parser, args)

    catalog = jobs()
    if args.command == "list":
        for name in sorted(catalog):
            doc = (inspect.getdoc(catalog[name]) or "").split("\n")[0]
            print(f"{name:32} {doc}")
        return 0

    if args.job not in catalog:
        parser.error(f"unknown job {args.job!r}; see 'python -m coinlake list'")
    job = catalog[args.job]
    spark = SparkSession.builder.appName(f"coinlake-{args.job}").getOrCreate()
    kwargs = {"out_dir": args.out} if args.out and "out_dir" in inspect.signature(job).parameters else {}
    result = job(spark, args.data_dir, **kwargs)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    elif args.show:
        result.show(args.show, truncate=False)
    return 0


def _stream(parser: argparse.ArgumentParser, args) -> int:
    from coinlake.operators.model import coins_dim
    from coinlake.schemas import RAW_META
    from coinlake.streaming import ingest

    spark = SparkSession.builder.appName(f"coinlake-stream-{args.kind}").getOrCreate()
    now = args.available_now
    if args.kind in ("prices", "trends"):
        query = ingest.start_fact_ingest(
            spark, args.landing_dir, args.out_dir, args.checkpoint_dir, args.kind, now,
            fmt="csv" if args.csv else "parquet",
        )
    elif args.kind == "counts":
        query = ingest.start_ingest_counts(spark, args.landing_dir, args.out_dir, args.checkpoint_dir, now)
    elif args.kind == "history":
        query = ingest.start_price_history(spark, args.landing_dir, args.out_dir, args.checkpoint_dir, now)
    else:
        if not (args.trend_landing and args.coin_meta):
            parser.error("join needs --trend-landing and --coin-meta")
        coins = coins_dim(spark.read.schema(RAW_META).parquet(args.coin_meta))
        query = ingest.start_interest_join_hourly(
            spark, args.landing_dir, args.trend_landing, coins, args.out_dir, args.checkpoint_dir, now
        )
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
