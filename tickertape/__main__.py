"""Run one job from the command line.

    python -m tickertape JOB BASE_DIR --work-dir DIR [--show N]

JOB is a job name such as ``yearly_stats`` or ``stock_analysis_run`` (see
``python -m tickertape --list``); BASE_DIR is the folder of input tables.
The job writes its outputs under DIR, storage that all machines share (needed
unless spark.checkpoint.dir is set), and the first N result rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from tickertape.plans import (
    cleaning, deliveries, learning, market, pipeline, quality, resize, streams, trends, yearly,
)
from tickertape.session import get_session

MODULES = [cleaning, yearly, trends, quality, deliveries, resize, pipeline, learning, market, streams]


def jobs() -> dict:
    """Job functions: public, taking (spark, base_dir) and nothing else that is required."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "base_dir"] and all(
                    p.default is not inspect.Parameter.empty for p in params[2:]):
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="tickertape", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("--work-dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    if args.list or not args.job:
        print("\n".join(sorted(jobs())))
        return
    spark = get_session(conf={"spark.checkpoint.dir": args.work_dir} if args.work_dir else None)
    jobs()[args.job](spark, args.base_dir).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
