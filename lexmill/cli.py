"""Command-line interface. Each subcommand is generated from a job function's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Literal, get_args, get_origin, get_type_hints

from lexmill.jobs import (
    learning,
    links,
    prediction,
    search,
    streams,
    summaries,
    validation,
)
from lexmill.plans.catalog import PLANS, run_plan
from lexmill.session import build_session
from lexmill.sources.editions import save_table
from lexmill.sources.scratch import scratch_scope

JOBS: tuple[Callable, ...] = (
    validation.validate_inputs,
    prediction.count_phrases,
    prediction.merge_count_runs,
    prediction.import_counts,
    prediction.add_delivery,
    prediction.build_model,
    prediction.build_short_model,
    prediction.stage_and_load_model,
    prediction.bulk_load_model,
    prediction.train_model,
    prediction.upsert_model,
    prediction.import_store,
    prediction.compact_store,
    prediction.suggest,
    prediction.answer_prompts,
    prediction.text_to_suggestions,
    search.rank_articles,
    search.clean_articles,
    search.build_tfidf_matrix,
    search.build_inverted_index,
    search.look_up_term,
    links.rank_linked_pages,
    links.rank_all_pages,
    links.rank_until_settled,
    links.publish_important_pages,
    links.refresh_ranks,
    summaries.summarize_days,
    summaries.summarize_counts,
    summaries.estimate_prompt_counts,
    summaries.build_context_filter,
    summaries.screen_prompts,
    learning.learn_ranker,
    learning.classify_pages,
    learning.cluster_articles,
    learning.build_semantic_index,
    learning.search_by_subject,
    learning.discover_themes,
    learning.embed_words,
    streams.follow_books,
    streams.follow_counts,
    streams.follow_prompts,
    streams.follow_trends,
    streams.follow_sessions,
    streams.follow_searches,
    streams.follow_articles,
    streams.follow_links,
)


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    hints = get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        hint = hints[name]
        if get_origin(hint) is Literal:
            arg_options = {"choices": get_args(hint)}
        else:
            arg_options = {"type": (get_args(hint) or [hint])[0]}
        if parameter.default is parameter.empty:
            parser.add_argument(name, **arg_options)
        else:
            flag = f"--{name.replace('_', '-')}"
            default = parameter.default
            parser.add_argument(
                flag, default=default, help=f"default: {default}", **arg_options
            )


def _add_command(
    subparsers, job: Callable, epilog: str | None = None
) -> argparse.ArgumentParser:
    description = inspect.getdoc(job)
    subparser = subparsers.add_parser(
        job.__name__.replace("_", "-"),
        help=description.splitlines()[0],
        description=description,
        epilog=epilog,
        formatter_class=argparse.RawDescriptionHelpFormatter,
        allow_abbrev=False,
    )
    subparser.add_argument(
        "--show", type=int, default=20, help="result rows to print (default: 20)"
    )
    subparser.add_argument(
        "--save", metavar="FOLDER", help="publish the result rows as a table"
    )
    subparser.set_defaults(job=job)
    return subparser


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="lexmill", allow_abbrev=False)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in JOBS:
        _add_arguments(_add_command(subparsers, job), job)

    plans_help = "".join(
        f"\n  {name}\n      {plan.__doc__}" for name, plan in PLANS.items()
    )
    plan_parser = _add_command(subparsers, run_plan, f"plans:{plans_help}")
    plan_parser.add_argument("plan", choices=PLANS, metavar="plan")
    plan_parser.add_argument("data_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand, then clean up its scratch tables."""
    args = vars(build_parser().parse_args(argv))
    job, n_rows_to_show, save_dir = map(args.pop, ("job", "show", "save"))
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("lexmill").setLevel(logging.INFO)
    spark = build_session(f"lexmill {job.__name__}")
    with scratch_scope(spark):
        result = job(spark, **args)
        if result is not None and save_dir:
            result = save_table(result, save_dir)
        if result is not None and n_rows_to_show > 0:
            result.show(n_rows_to_show, truncate=80)
