"""Command line: run one catalogue job over a data folder.

    python -m quire build DATA_DIR --store STORE
    python -m quire build-csv ENTRIES ALIASES INSTITUTIONS --store STORE
    python -m quire update DATA_DIR --store STORE
    python -m quire run QUERY DATA_DIR --out OUT [--param name=value ...]
    python -m quire export DATA_DIR --out SNAPSHOT
    python -m quire restore SNAPSHOT --store STORE
    python -m quire list

``update`` applies the submissions in DATA_DIR that the store does not hold yet.
``run`` writes the job's result as Parquet to a new folder ``OUT``.  Integer
parameters (``id``, ``city_id``, ``unfinished``, ``page``, ``size``) are passed
with ``--param``.
"""

from __future__ import annotations

import argparse
import inspect

from quire.plans import (auditing, browsing, citing, consolidation, histories, insights, linking,
                         reporting, reviewing, snapshots, streams, updating)
from quire.session import build_session
from quire.sources.tables import read_table

MODULES = (consolidation, reviewing, citing, browsing, reporting, auditing, snapshots, streams,
           insights, linking, histories)


def jobs() -> dict:
    """Every job of the plans modules that takes (spark, data_dir, ...)."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn):
                continue
            if fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def _params(pairs: list[str]) -> dict:
    out = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        out[key] = int(value) if value.lstrip("-").isdigit() else value
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quire", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", default=None, help="Spark master (default: the cluster's own)")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="consolidate lines into stored items")
    build.add_argument("data_dir")
    build.add_argument("--store", required=True)
    exports = sub.add_parser("build-csv", help="as build, from the three CSV exports")
    for name in ("entries", "aliases", "institutions"):
        exports.add_argument(name)
    exports.add_argument("--store", required=True)
    update = sub.add_parser("update", help="apply new reviews and citation changes to the store")
    update.add_argument("data_dir")
    update.add_argument("--store", required=True)
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("query")
    run.add_argument("data_dir")
    run.add_argument("--out", required=True)
    run.add_argument("--param", action="append", default=[])
    export = sub.add_parser("export", help="write the working state as a snapshot")
    export.add_argument("data_dir")
    export.add_argument("--out", required=True)
    restore = sub.add_parser("restore", help="make a snapshot the working state of a store")
    restore.add_argument("snapshot")
    restore.add_argument("--store", required=True)
    sub.add_parser("list", help="list the jobs 'run' accepts")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(jobs()):
            print(name)
        return
    spark = build_session(args.master)
    if args.command == "build":
        consolidation.build_catalogue(spark, args.data_dir, store_root=args.store)
    elif args.command == "build-csv":
        updating.build_from_csv(spark, args.entries, args.aliases, args.institutions, args.store)
    elif args.command == "update":
        logs = [read_table(spark, args.data_dir, name)
                for name in ("reviews", "citation_adds", "citation_deletes")]
        updating.update_store(spark, args.store, *logs)
    elif args.command == "run":
        result = jobs()[args.query](spark, args.data_dir, **_params(args.param))
        result.write.mode("errorifexists").parquet(args.out)
    elif args.command == "export":
        snapshots.export_snapshot(spark, args.data_dir, args.out).show()
    elif args.command == "restore":
        snapshots.restore_state(spark, args.snapshot, args.store)


if __name__ == "__main__":
    main()
