"""Run one job over a table store and write its result as Parquet.

    python -m panelcast --list
    python -m panelcast trend_forecast /path/to/store /path/to/out [--master local[8]]
    python -m panelcast one_series_forecast /path/to/store /path/to/out --set area=Aland --set "indicator=Population, total" --set predict_end=2020

The output path must not exist yet: results are never written over an existing
folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from panelcast.plans import panel_jobs, poverty_jobs, quality_jobs, request_jobs, trend_jobs, wide_jobs

MODULES = (panel_jobs, trend_jobs, poverty_jobs, quality_jobs, wide_jobs, request_jobs)


def jobs() -> dict:
    """Every job of the job modules: public functions taking ``(spark, root)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith(("_", "load_")) and params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def options(job, given: list[str]) -> dict:
    """``name=value`` texts as arguments of ``job``: numbers where its parameter is one."""
    kinds = {"int": int, "float": float}
    parameters = list(inspect.signature(job).parameters.values())[2:]
    known = {p.name: kinds.get(p.annotation, str) for p in parameters}
    pairs = [text.partition("=")[::2] for text in given]
    if unknown := [name for name, _ in pairs if name not in known]:
        raise ValueError(f"unknown parameter {unknown[0]}; the job takes {', '.join(known) or 'none'}")
    found = {name: known[name](value) for name, value in pairs}
    if missing := [p.name for p in parameters if p.default is p.empty and p.name not in found]:
        raise ValueError(f"give the job's {', '.join(missing)} with --set")
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m panelcast", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder of the table store")
    parser.add_argument("out", nargs="?", help="folder to write the result to (must not exist)")
    parser.add_argument("--master", default=None, help="Spark master, for example local[8]")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job, such as predict_end=2020")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            print(f"{name:30s} {(available[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.root or not args.out:
        parser.error("give a job from --list, the store folder and an output folder")
    try:
        chosen = options(available[args.job], args.set)
    except ValueError as problem:
        parser.error(str(problem))
    from panelcast.session import build_session

    spark = build_session(f"panelcast {args.job}", master=args.master)
    available[args.job](spark, args.root, **chosen).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
