"""Extract organisations from forum posts and turn sentiment into Buy, Hold or Sell signals."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from crowdtone.commands import batch, streams
from crowdtone.commands.options import Command
from crowdtone.plans.catalog import QUERIES
from crowdtone.session import build_session
from crowdtone.sinks.outputs import save_table
from crowdtone.streaming.job import StreamJob


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = ArgumentParser(prog="crowdtone", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    for name, command in [*vars(batch).items(), *vars(streams).items()]:
        if isinstance(command, Command):
            summary = command.run.__doc__
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=summary, description=summary
            )
            subparser.set_defaults(run=command.run)
            for add_options in command.options:
                add_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if (
        vars(args).get("tone_onnx") or vars(args).get("tone_model")
    ) and not args.tone_labels:
        parser.error("a pretrained tone model needs --tone-labels")
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("crowdtone").setLevel(logging.INFO)
    job = args.run(build_session(), args)
    if not isinstance(job, StreamJob):
        return
    if args.export:
        save_table(job.result(), args.export, args.command)
    else:
        job.run(None if args.once else args.interval)
