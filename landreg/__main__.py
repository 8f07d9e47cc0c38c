"""Run one job over a folder of registry tables from the command line.

    python -m landreg tower_deals /data/registry --show 20
    python -m landreg unit_price_by_district /data/registry --out /out/prices.parquet

The job name is any function of ``landreg.queries`` taking ``(spark, root)``.
``--out`` writes the result as Parquet to a new path; otherwise rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from landreg import queries


def jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(queries).items()
        if inspect.isfunction(fn)
        and not name.startswith("_")
        and fn.__module__ == queries.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    }


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m landreg", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("root", help="folder holding the registry tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"landreg-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    df = available[args.job](spark, args.root)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
