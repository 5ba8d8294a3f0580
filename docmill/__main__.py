"""Command line: run one job over a corpus folder and store its result.

    python -m docmill <job> <corpus-folder> <output-folder> [--master local[8]]

Jobs are the functions of ``docmill.plans.corpus``, ``layout``, ``replies``,
``datasets`` and ``streams`` that take (spark, root).  The returned table is
written as Parquet to the output folder, which must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from docmill.plans import corpus, datasets, layout, replies, streams
from docmill.session import build_session

MODULES = (corpus, layout, replies, datasets, streams)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "root"] and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv=None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="docmill", description="Run a docmill job over a corpus folder.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("root", help="folder holding bucket_objects.parquet and the decoder tables")
    parser.add_argument("out", help="folder the result is written to as Parquet")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    available[args.job](spark, args.root).write.parquet(args.out)
    spark.stop()


if __name__ == "__main__":
    main()
