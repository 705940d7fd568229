"""Run a reach job by name: ``python -m reachkit list`` or ``python -m reachkit run JOB DATA_DIR``.

``python -m reachkit live SOURCE STATE_DIR`` counts a message stream every second until stopped.
"""

from __future__ import annotations

import argparse
import inspect
import os

from reachkit.jobs import catalog


def parse_param(text: str) -> tuple[str, object]:
    """``name=value``: integers become int, comma lists become lists, anything else stays text."""
    name, sep, value = text.partition("=")
    if not sep or not name:
        raise SystemExit(f"parameter {text!r} is not NAME=VALUE")
    if "," in value:
        return name, [v for v in value.split(",") if v]
    try:
        return name, int(value)
    except ValueError:
        return name, value


def main() -> None:
    parser = argparse.ArgumentParser(prog="reachkit", description=__doc__)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a data folder")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--output", help="write the result as Parquet to this path instead of printing it")
    run.add_argument("--show", type=int, default=20, help="rows to print when no output path is given")
    run.add_argument("--master", default=os.environ.get("REACHKIT_MASTER", "local[*]"))
    run.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                     help="a job parameter, e.g. --param asset_id=40027489 or --param segments=male,age_18_34")
    live = sub.add_parser("live", help="report reach every second until stopped")
    live.add_argument("source", help="a folder where messages land as Parquet, or kafka://HOST:PORT")
    live.add_argument("state_dir", help="where state and reports are kept; start again with it to go on")
    live.add_argument("--topics", default="site_views", help="comma-separated topics")
    live.add_argument("--approx", action=argparse.BooleanOptionalAction, default=True, help="estimated figures")
    live.add_argument("--exact", action=argparse.BooleanOptionalAction, default=False, help="exact figures")
    live.add_argument("--master", default=os.environ.get("REACHKIT_MASTER", "local[*]"))
    args = parser.parse_args()
    if args.command == "live":
        from reachkit.session import build_session
        from reachkit.streaming.jobs import start_live

        spark = build_session(args.master, "reachkit-live")
        start_live(spark, args.source, args.state_dir, args.topics, args.approx, args.exact).awaitTermination()
        return

    jobs = catalog()
    if args.command == "list":
        for name, fn in jobs.items():
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'python -m reachkit list'")
    from reachkit.session import build_session

    params = dict(parse_param(p) for p in args.param)
    accepted = inspect.signature(jobs[args.job]).parameters
    unknown = [name for name in params if name not in accepted]
    if unknown:
        parser.error(f"{args.job} takes no parameter {unknown}; it takes {list(accepted)[2:]}")
    spark = build_session(args.master, f"reachkit-{args.job}")
    result = jobs[args.job](spark, args.data_dir, **params)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
