"""Run a predefined query on a data directory: ``python -m lexmill.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from lexmill.llm.plans import PLANS
from lexmill.session import build_session
from lexmill.sources.editions import save_table
from lexmill.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run a plan and publish its result as the current table version in the output directory."""
    plans_by_name = {plan.__name__.replace("_", "-"): plan for plan in PLANS}
    parser = argparse.ArgumentParser(prog="lexmill.llm")
    subparsers = parser.add_subparsers(dest="plan", required=True, metavar="plan")
    for name, plan in plans_by_name.items():
        subparser = subparsers.add_parser(name, help=plan.__doc__.splitlines()[0])
        subparser.add_argument(
            "data_dir", help="the folder that holds the Parquet tables"
        )
        subparser.add_argument("output_dir")
    args = parser.parse_args(argv)
    spark = build_session(f"lexmill {args.plan}")
    with scratch_scope(spark):
        save_table(plans_by_name[args.plan](spark, args.data_dir), args.output_dir)


if __name__ == "__main__":
    main()
