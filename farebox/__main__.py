"""Command line: ``python -m farebox JOB DATA_DIR [name=value ...] [--show N] [--out PATH]``.

Runs one job over the tables of DATA_DIR and either shows the first rows of its result or writes
the result as Parquet to ``--out``. ``python -m farebox --list`` names every job.
"""

from __future__ import annotations

import argparse
import json

from farebox.plans.registry import JOBS
from farebox.session import build_session


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv=None) -> None:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(prog="farebox")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("params", nargs="*", help="job parameters as name=value (JSON values)")
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return
    params = dict(p.split("=", 1) for p in args.params)
    spark = build_session(master=args.master)
    result = JOBS[args.job](spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
