"""Command line: ``python -m fairway <job> <tables_dir> [--warehouse DIR] [--trials N] [--seed S]``.

Jobs: refresh (the scheduled forecast refresh), train, backtest, quality,
stream, and two that take a folder of JSON documents instead of tables: land, and scores for the vendor's original
score files (with ``--calendar``, a CSV file of season, number and event_id).  The process exits with status 1 when a
quality check fails or a document could not be read.
"""

from __future__ import annotations

import argparse
import sys

from fairway.session import build_session


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run one job and return the exit status."""
    parser = argparse.ArgumentParser(prog="fairway")
    parser.add_argument("job", choices=["refresh", "train", "backtest", "quality", "stream", "land", "scores"])
    parser.add_argument("tables_dir")
    parser.add_argument("--warehouse")
    parser.add_argument("--calendar", help="for scores: CSV file with the columns season, number and event_id")
    parser.add_argument("--trials", type=int, default=100_000)
    parser.add_argument("--seed", type=int, default=2026)
    parser.add_argument("--master", help="Spark master; by default the one that spark-submit sets")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    from fairway.plans import evaluation, ingest, model, quality, refresh, streams

    if args.job == "refresh":
        try:
            refresh.refresh_and_reforecast(spark, args.tables_dir, args.trials, args.seed, args.warehouse,
                                           fail_on_quality=True)
        except quality.QualityCheckFailed as exc:
            print(exc, file=sys.stderr)
            return 1
    elif args.job == "train":
        model.train_ridge_model(spark, args.tables_dir, args.warehouse)
    elif args.job == "backtest":
        evaluation.run_backtest(spark, args.tables_dir, args.warehouse)
    elif args.job == "quality":
        try:
            quality.run_quality_checks(spark, args.tables_dir, args.warehouse, fail=True)
        except quality.QualityCheckFailed as exc:
            print(exc, file=sys.stderr)
            return 1
    elif args.job == "stream":
        streams.stream_round_feed(spark, args.tables_dir, args.warehouse)
    elif args.job == "land":
        report = ingest.land_deliveries(spark, args.tables_dir, args.warehouse).collect()
        for table in report:
            print(f"{table.table_name}: {table.rows_written} rows written, {table.rows_stored} stored, {table.players} players, "
                  f"{table.documents_rejected} documents and {table.values_rejected} values rejected")
        return int(any(table.documents_rejected for table in report))
    elif args.job == "scores":
        if not args.calendar:
            parser.error("scores needs --calendar")
        calendar = spark.read.csv(args.calendar, header=True)
        print(f"{ingest.land_score_files(spark, args.tables_dir, calendar, args.warehouse).count()} rounds stored")
    return 0


if __name__ == "__main__":
    sys.exit(main())
