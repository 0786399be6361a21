"""Command-line batch job: raw search files in, published lists and store out.

    python -m geotrend.plans.batch_command --search-log PATH --published ROOT \
        --store ROOT [--quarantine ROOT] [--baseline ROOT] [--resume] \
        [--short-size 3600 --short-slide 300 --long-size 7200 --long-slide 3600] \
        [--ttl 5 --alpha 0.1 --list-length 20 --precision 5 --rank-by keyword]

The job validates and quarantines raw rows, runs the trending plan, appends
every list as a published record, upserts each cell's newest list into the
store and, with ``--baseline``, saves (or with ``--resume`` continues from)
the moving-average baseline. A slide longer than its window is rejected
before any work starts.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from geotrend.config import TrendParams
from geotrend.operators import baseline as B
from geotrend.operators import snapshots as Snap
from geotrend.operators.searches import normalize_searches, validate_searches
from geotrend.operators.windows import window_counts
from geotrend.plans import jobs
from geotrend.plans.trending import kept_searches, trending_from_kept
from geotrend.session import build_session, checkpoint
from geotrend.sinks.versioned import committed_versions, write_version
from geotrend.sources.tables import read_search_log


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(description=__doc__.split("\n\n")[0])
    p.add_argument("--search-log", required=True, help="raw search files (Parquet)")
    p.add_argument("--published", required=True, help="record log of published lists")
    p.add_argument("--store", required=True, help="key-value store table of latest lists")
    p.add_argument("--quarantine", help="table of rejected rows with their reason")
    p.add_argument("--baseline", help="saved moving-average baseline table")
    p.add_argument("--resume", action="store_true", help="continue from --baseline and --store")
    p.add_argument("--short-size", type=int, default=3600)
    p.add_argument("--short-slide", type=int, default=300)
    p.add_argument("--long-size", type=int, default=7200)
    p.add_argument("--long-slide", type=int, default=3600)
    p.add_argument("--ttl", type=int, default=5)
    p.add_argument("--alpha", type=float, default=0.1)
    p.add_argument("--list-length", type=int, default=20)
    p.add_argument("--precision", type=int, default=5)
    p.add_argument("--rank-by", choices=("keyword", "score"), default="keyword")
    p.add_argument("--time-zone", default="UTC")
    return p.parse_args(argv)


def params_from(args: argparse.Namespace) -> TrendParams:
    return TrendParams(
        short_size_s=args.short_size,
        short_slide_s=args.short_slide,
        long_size_s=args.long_size,
        long_slide_s=args.long_slide,
        alpha=args.alpha,
        dedup_ttl_s=args.ttl,
        list_length=args.list_length,
        precision=args.precision,
        rank_by=args.rank_by,
        time_zone=args.time_zone,
    )


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    params = params_from(args)
    raw = read_search_log(spark, args.search_log)
    if args.quarantine:
        write_version(validate_searches(raw, params), args.quarantine)

    seeds = seed_lists = None
    has_baseline = bool(args.baseline) and bool(committed_versions(spark, args.baseline))
    if args.resume:
        if has_baseline:
            seeds = B.latest_seeds(jobs.read_baseline(spark, args.baseline))
        if committed_versions(spark, args.store):
            seed_lists = Snap.seed_lists(jobs.read_store(spark, args.store), params.key_prefix, params.precision)

    # Kept searches feed every later stage; materializing them lets a lost
    # executor restart from here instead of rescanning and re-deduplicating.
    kept = checkpoint(kept_searches(normalize_searches(raw, params), params), spark)
    trend = trending_from_kept(kept, params, seeds, seed_lists)
    trend = checkpoint(trend, spark)

    jobs.publish(trend, args.published, params.key_prefix)
    records = Snap.publish_snapshots(trend, params.key_prefix)
    if committed_versions(spark, args.store):
        jobs.upsert_store(spark, args.store, records)
    else:
        jobs.seed_table(Snap.latest_per_key(records), args.store)

    if args.baseline:
        long = window_counts(kept, params.long_size_s, params.long_slide_s)
        final = B.final_baseline(long, params.alpha, seeds)
        if has_baseline:
            jobs.upsert_baseline(spark, args.baseline, final)
        else:
            jobs.export_baseline(final, args.baseline)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    params_from(args)  # rejects bad settings before a session starts
    spark = build_session(app_name="geotrend-batch")
    run(spark, args)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
