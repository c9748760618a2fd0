"""Command line: ``python -m gridstar <job> <source-folder> [--out DIR] [--show N]``.

Runs one job (or ``all``) on a local or cluster session and prints its result.
"""

from __future__ import annotations

import argparse
import time

from gridstar.jobs import JOBS
from gridstar.session import OUTPUT_DIR_CONF, build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gridstar", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS) + ["all"])
    parser.add_argument("source", help="folder holding <table>.parquet raw tables")
    parser.add_argument("--out", help="output root for written tables (default: the warehouse directory)")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    extra = {OUTPUT_DIR_CONF: args.out} if args.out else {}
    spark = build_session(master=args.master, extra=extra)
    names = sorted(JOBS) if args.job == "all" else [args.job]
    for name in names:
        t0 = time.perf_counter()
        df = JOBS[name](spark, args.source)
        df.show(args.show, truncate=False)
        print(f"{name}: {time.perf_counter() - t0:.2f}s")


if __name__ == "__main__":
    main()
