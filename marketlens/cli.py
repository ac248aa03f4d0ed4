"""Command-line runner: ``python -m marketlens.cli <job> <data_dir> [--out PATH]``.

Runs one job over the input tables in ``data_dir`` and either shows the first
rows or writes the whole result as Parquet.
"""

from __future__ import annotations

import argparse

from marketlens.plans.catalog import JOBS
from marketlens.session import build_session
from marketlens.sources import write_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        write_table(result, args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
