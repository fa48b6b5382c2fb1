"""Command line: ``python -m canvaslake`` (or ``spark-submit`` of this module).

    load   ROOT RAW TRANSFORMED [--run-date D] [--num-files N]
           Run the scheduled load for one run date from ROOT/shard_manifest.parquet.
    manifest ROOT --source NAME URL LAYOUT [FIRST-LAST] ...
           Write ROOT/shard_manifest.parquet from URL templates, e.g.
           --source '{:02}' 'https://host/part-{:03}.csv.gz' hex 0-78
    report NAME ROOT OUT
           Compute one report over the tables in ROOT and write it to OUT as Parquet.
    reports
           List the available report names.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from canvaslake.plans import reports as report_module


def _report_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(report_module).items()
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == report_module.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="canvaslake")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="run the scheduled load for one run date")
    load.add_argument("root", help="folder holding shard_manifest.parquet")
    load.add_argument("raw", help="root of the raw zone")
    load.add_argument("transformed", help="root of the transformed zone")
    load.add_argument("--run-date", default=dt.date.today().isoformat())
    load.add_argument("--num-files", type=int, default=None)
    manifest = sub.add_parser("manifest", help="write the shard manifest of a load from URL templates")
    manifest.add_argument("root", help="folder that gets shard_manifest.parquet")
    manifest.add_argument("--source", nargs="+", action="append", required=True, metavar="NAME URL LAYOUT [FIRST-LAST]")
    report = sub.add_parser("report", help="write one report as Parquet")
    report.add_argument("name", choices=_report_names())
    report.add_argument("root")
    report.add_argument("out")
    sub.add_parser("reports", help="list report names")
    args = parser.parse_args(argv)

    if args.command == "reports":
        print("\n".join(_report_names()))
        return 0

    from canvaslake.session import build_session

    spark = build_session()
    if args.command == "manifest":
        from canvaslake.sources.manifest import Source, manifest_from_templates
        from canvaslake.sources.tables import table_path

        sources = [Source(*source[:3], *map(int, source[3].split("-") if len(source) > 3 else ())) for source in args.source]
        manifest_from_templates(spark, sources).write.mode("overwrite").parquet(table_path(args.root, "shard_manifest"))
        return 0
    if args.command == "load":
        from canvaslake.plans.load import LoadFailed, run_load
        from canvaslake.sources.tables import read_table

        manifest = read_table(spark, args.root, "shard_manifest")
        try:
            result = run_load(spark, manifest, args.raw, args.transformed, args.run_date, num_files=args.num_files)
        except LoadFailed as failed:
            for row in failed.audit:
                print(row)
            print(failed, file=sys.stderr)
            return 1
        result.audit.show(truncate=False)
        return 0
    getattr(report_module, args.name)(spark, args.root).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
