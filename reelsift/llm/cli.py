"""Run one corpus operator over whole tables, from a shell or with spark-submit."""

import argparse
from collections.abc import Sequence
from pathlib import Path

from reelsift.llm import queries
from reelsift.llm.corpus import read_table
from reelsift.llm.shared_turns import deduplicate_turn_prefixes
from reelsift.llm.token_counts import count_tokens
from reelsift.session import build_session

MAX_DISPLAY_ROWS = 20

COMMANDS = {
    "main-text": queries.page_texts,
    "languages": queries.document_languages,
    "quality": queries.quality_scores,
    "secrets": queries.secret_report,
    "personal-data": queries.personal_data_report,
    "mask": queries.masked_documents,
    "licenses": queries.license_report,
    "exact-copies": queries.exact_copy_groups,
    "near-copies": queries.near_copy_groups,
    "leaks": queries.contamination_report,
    "pack": queries.packed_pieces,
    "chat-faults": queries.conversation_faults,
    "chat-repair": queries.repaired_conversations,
    "chat-prefixes": queries.shared_prefixes,
    "chat-restore": queries.restored_conversations,
}
SAVED_MODEL_COMMANDS = ("secrets", "personal-data", "mask")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelsift.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, description: str, path_help: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument("path", help=path_help)
        subparser.add_argument(
            "--output",
            help="write all rows to this new Parquet folder instead of showing some",
        )
        return subparser

    for name, query in COMMANDS.items():
        query_parser = add_command(
            name, query.__doc__, "the folder that holds the tables"
        )
        if name in SAVED_MODEL_COMMANDS:
            query_parser.add_argument(
                "--models",
                help="use the model in this folder, or fit it and save it there",
            )
        if name == "mask":
            query_parser.add_argument(
                "--key-file",
                type=Path,
                help="give each value its own mark, keyed by this file",
            )
    share_parser = subparsers.add_parser(
        "chat-share", help="Store the conversations with each shared turn once."
    )
    share_parser.add_argument("path", help="the folder that holds the tables")
    share_parser.add_argument("folder", help="a new folder, which chat-restore reads")
    count_parser = add_command(
        "count-tokens",
        "The length of each document in flat token files.",
        "a file or folder",
    )
    count_parser.add_argument(
        "--separator",
        type=int,
        default=queries.EOS_TOKEN_ID,
        help="the id that ends a document",
    )
    count_parser.add_argument(
        "--id-type", default="<u2", help="the NumPy type of an id"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = build_session(f"reelsift-{args.command}")
    if args.command == "chat-share":
        deduplicate_turn_prefixes(read_table(spark, args.path, "conversations")).write(
            args.folder
        )
        return
    if args.command == "mask" and args.key_file:
        result_df = queries.masked_documents(
            spark, args.path, args.models, args.key_file.read_bytes()
        )
    elif args.command in SAVED_MODEL_COMMANDS:
        result_df = COMMANDS[args.command](spark, args.path, args.models)
    elif args.command in COMMANDS:
        result_df = COMMANDS[args.command](spark, args.path)
    else:
        result_df = count_tokens(spark, args.path, args.separator, args.id_type)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=80)
