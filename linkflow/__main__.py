"""Run one job, or the live ingest, from the command line.

    python -m linkflow JOB TABLES_DIR [--param NAME=VALUE ...] [--out PATH | --show N]

Parameters are passed to the job as keyword arguments (integers are
converted).  ``--out`` writes the result as Parquet to a new folder;
otherwise the first ``--show`` rows are printed.  ``python -m linkflow --list``
lists the jobs.

    python -m linkflow live SERVERS MODE TOPICS --archive PATH --stats PATH --checkpoints PATH

archives a broker's topic and keeps its link statistics until it is stopped.
MODE is subscribe, subscribePattern or assign.  With ``--folder``, SERVERS is a
folder of record files; with ``--catch-up``, the job ends once it has read what
is there.
"""

from __future__ import annotations

import argparse
import sys


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def live(argv: list[str]) -> int:
    parser = argparse.ArgumentParser(prog="python -m linkflow live", description="Archive a position topic and keep its link statistics.")
    parser.add_argument("servers", help="the broker's servers, as host:port,host:port")
    parser.add_argument("mode", choices=["subscribe", "subscribePattern", "assign"])
    parser.add_argument("topics", help="names, a pattern, or a JSON object of topics and partitions")
    for name in ("archive", "stats", "checkpoints"):
        parser.add_argument(f"--{name}", required=True, metavar="PATH")
    parser.add_argument("--rejects", metavar="PATH", help="keep messages that can't be read in full here, too")
    parser.add_argument("--every", default="1 minute", help="how often a trigger starts")
    parser.add_argument("--at-most", type=int, metavar="N", help="records of a broker, or files of a folder, that a trigger takes")
    parser.add_argument("--folder", action="store_true", help="SERVERS is a folder of record files")
    parser.add_argument("--catch-up", action="store_true", help="end once all there is has been read")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from linkflow.plans.live import run_live_pipeline
    from linkflow.sources import topic

    run_live_pipeline(
        SparkSession.builder.appName("linkflow-live").getOrCreate(),
        (topic.record_folder if args.folder else topic.kafka)(args.servers),
        args.archive,
        args.stats,
        args.checkpoints,
        rejects_path=args.rejects,
        mode=args.mode,
        topics=args.topics,
        trigger={"availableNow": True} if args.catch_up else {"processingTime": args.every},
        max_per_trigger=args.at_most,
    )
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["live"]:
        return live(argv[1:])

    from linkflow.plans.catalogue import JOBS

    parser = argparse.ArgumentParser(prog="python -m linkflow", description="Run a linkflow job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the tables")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    if args.list:
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()[0]
            print(f"{name:28s} {doc}")
        return 0
    if not args.job or not args.tables_dir:
        parser.error("JOB and TABLES_DIR are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see --list")
    params = {}
    for item in args.param:
        name, _, value = item.partition("=")
        params[name] = _value(value)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"linkflow-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables_dir, **params)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
