"""Command line for the scheduled jobs.

    python -m rankmart.cli build-mart --data DIR --out PATH [--release 26.03] [--top 20]
    python -m rankmart.cli ingest --data DIR --landing PATH [--release 26.03]
    python -m rankmart.cli validate --data DIR [--release 26.03]
    python -m rankmart.cli refresh-genes --data DIR --out PATH
    python -m rankmart.cli refresh-diseases --data DIR --out PATH
    python -m rankmart.cli resolve-names --data DIR --out PATH --gene-url URL --disease-url URL [--run 1]
    python -m rankmart.cli merge --data DIR --state PATH
    python -m rankmart.cli stream-ingest --landing PATH --sink PATH --checkpoint PATH
    python -m rankmart.cli audit --data DIR

Paths may be any Spark-readable location. ``validate`` exits with status 2 when a listed file
is missing or empty, after logging every failure; ``audit`` prints the data-test report and
exits with status 1 when any test reports an error.
"""

from __future__ import annotations

import argparse
import logging
import sys

from rankmart.plans import CURRENT_RELEASE, history, mart, quality, refresh
from rankmart.session import get_session
from rankmart.sources.services import NameServices
from rankmart.streaming import ingest


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="rankmart")
    sub = p.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build-mart")
    b.add_argument("--data", required=True)
    b.add_argument("--out", required=True)
    b.add_argument("--release", default=CURRENT_RELEASE)
    b.add_argument("--top", type=int, default=20)
    i = sub.add_parser("ingest")
    i.add_argument("--data", required=True)
    i.add_argument("--landing", required=True)
    i.add_argument("--release", default=CURRENT_RELEASE)
    v = sub.add_parser("validate")
    v.add_argument("--data", required=True)
    v.add_argument("--release", default=None)
    for name in ("refresh-genes", "refresh-diseases"):
        r = sub.add_parser(name)
        r.add_argument("--data", required=True)
        r.add_argument("--out", required=True)
    n = sub.add_parser("resolve-names")
    n.add_argument("--data", required=True)
    n.add_argument("--out", required=True)
    n.add_argument("--gene-url", required=True)
    n.add_argument("--disease-url", required=True)
    n.add_argument("--run", type=int, default=1)
    m = sub.add_parser("merge")
    m.add_argument("--data", required=True)
    m.add_argument("--state", required=True)
    s = sub.add_parser("stream-ingest")
    s.add_argument("--landing", required=True)
    s.add_argument("--sink", required=True)
    s.add_argument("--checkpoint", required=True)
    a = sub.add_parser("audit")
    a.add_argument("--data", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = get_session("rankmart")
    if args.command == "build-mart":
        rows = mart.build_target_rankings(spark, args.data, args.release, args.top, output=args.out).count()
        logging.info("mart written to %s with %d rows", args.out, rows)
    elif args.command == "ingest":
        history.ingest_release(spark, args.data, args.release, landing_root=args.landing)
    elif args.command == "validate":
        try:
            history.validate_release_files(spark, args.data, args.release, fail_on_missing=True)
        except history.LandingError as err:
            logging.error("%s", err)
            return 2
    elif args.command == "refresh-genes":
        refresh.refresh_gene_symbols(spark, args.data, output=args.out)
    elif args.command == "refresh-diseases":
        refresh.refresh_disease_names(spark, args.data, output=args.out)
    elif args.command == "resolve-names":
        refresh.resolve_mart_names(spark, args.data, NameServices(args.gene_url, args.disease_url), args.out, args.run)
    elif args.command == "merge":
        history.merge_release_upsert(spark, args.data, state_root=args.state)
    elif args.command == "stream-ingest":
        ingest.ingest_stream(spark, args.landing, args.sink, args.checkpoint)
    elif args.command == "audit":
        rows = quality.check_report(spark, args.data).orderBy("check_name").collect()
        for row in rows:
            print(f"{row['check_name']:32s} {row['failures']:>10d} {row['status']}")
        if any(row["status"] == "error" for row in rows):
            return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
