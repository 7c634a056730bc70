"""Run the jobs and named queries from a shell or with spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelsift.functions.relevance import Blend
from reelsift.jobs import (
    clustering,
    indexing,
    loading,
    maintenance,
    recommending,
    searching,
)
from reelsift.jobs.refresh import refresh, refresh_after_delivery, update_models
from reelsift.operators.kmeans import DEFAULT_NUM_CLUSTERS
from reelsift.plans import features, recommend, reports, search, streams, taste
from reelsift.plans import loading as loading_plans
from reelsift.session import build_session, create_small_df
from reelsift.sources.documents import write_documents
from reelsift.sources.inputs import read_input
from reelsift.sources.store import SCHEMAS, Store
from reelsift.streaming.deliveries import watch_rating_files
from reelsift.streaming.indexes import start_indexing_stream

MAX_DISPLAY_ROWS = 20


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the ``plans`` modules, keyed by name."""
    return {
        name: function
        for module in (
            loading_plans,
            reports,
            search,
            taste,
            features,
            recommend,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _search(store: Store, args: argparse.Namespace) -> DataFrame:
    schema = "query_id bigint, query_text string, user_id bigint"
    request = create_small_df(store.spark, schema, [(1, args.text, args.user)])
    indexing.update_search_indexes(store)
    if args.user is not None:
        blend = (
            searching.tuned_blend(store, args.mode)
            if args.tuned
            else Blend(mode=args.mode)
        )
        hits = searching.stored_personalized_search(store, request, blend)
    else:
        hits = searching.stored_title_search(store, request, args.words)
    return hits.drop("query_id").orderBy("rank")


def _apply_delivery(store: Store, args: argparse.Namespace) -> None:
    lines = loading.read_delivery_lines(store.spark, args.data_dir)
    if args.searches:
        refresh_after_delivery(
            store, *lines, store.spark.read.parquet(args.searches), args.seed
        )
    else:
        maintenance.apply_delivery(store, *lines)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelsift", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, help_text: str, *positional_args: str, with_seed: bool = False
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=help_text, description=help_text
        )
        for arg_name in positional_args:
            command_parser.add_argument(arg_name)
        if with_seed:
            command_parser.add_argument("--seed", type=int, default=0)
        return command_parser

    add_command(
        "load",
        "rebuild the store from movies.parquet and ratings.parquet",
        "store",
        "data_dir",
    )
    add_command(
        "load-csv",
        "rebuild the store from movies*.csv and ratings*.csv",
        "store",
        "data_dir",
    )
    apply_parser = add_command(
        "apply-csv",
        "add movies*.csv and ratings*.csv to the store",
        "store",
        "data_dir",
        with_seed=True,
    )
    apply_parser.add_argument(
        "--searches",
        help="then relearn both signals and rerun the saved searches in this Parquet",
    )
    watch_parser = add_command(
        "watch-csv",
        "append the rating CSV files that arrive to 'rating_log'",
        "store",
        "folder",
    )
    watch_parser.add_argument(
        "--every", help="keep watching at this interval, such as '5 minutes'"
    )
    compact_parser = add_command(
        "compact",
        "compact tables and list the folders that are no longer needed",
        "store",
    )
    compact_parser.add_argument("names", nargs="*", choices=SCHEMAS, metavar="table")
    cluster_parser = add_command(
        "add-cluster-means",
        "cluster users and merge their movie means in",
        "store",
        with_seed=True,
    )
    cluster_parser.add_argument("--clusters", type=int, default=DEFAULT_NUM_CLUSTERS)
    predict_parser = add_command(
        "add-predictions",
        "train the ranker and merge its scores in",
        "store",
        with_seed=True,
    )
    refresh_parser = add_command(
        "refresh",
        "load, enrich and answer all requests",
        "store",
        "data_dir",
        with_seed=True,
    )
    update_parser = add_command(
        "update-models",
        "teach the saved word vectors and ranker what is new",
        "store",
        with_seed=True,
    )
    for subparser in (refresh_parser, update_parser):
        subparser.add_argument(
            "--run",
            help="a name, such as the date, under which the run happens only once",
        )
    for subparser in (predict_parser, refresh_parser):
        subparser.add_argument(
            "--top",
            type=int,
            help="add rows only for each user's best TOP new movies, not for all",
        )
    predict_parser.add_argument(
        "--approximate",
        action="store_true",
        help="with --top: score fewer pairs, miss a few",
    )
    add_command(
        "answer",
        "answer search_requests.parquet into the table 'answers'",
        "store",
        "data_dir",
    )
    search_parser = add_command("search", "answer one search", "store", "text")
    search_parser.add_argument("--user", type=int, help="personalise for this user")
    search_parser.add_argument(
        "--mode", choices=["avg", "sum"], default="avg", help="how signals are blended"
    )
    search_parser.add_argument(
        "--words", action="store_true", help="without a user: match word by word"
    )
    search_parser.add_argument(
        "--tuned",
        action="store_true",
        help="with a user: use the weights that 'tune' wrote",
    )
    add_command(
        "tune",
        "learn search weights from search_requests.parquet and search_clicks.parquet",
        "store",
        "data_dir",
    )
    add_command(
        "index",
        "write search indexes that need nothing else to a folder, which 'search' takes",
        "store",
        "folder",
    )
    follow_parser = add_command(
        "follow",
        "keep search indexes current from three folders of Parquet files",
        "store",
        "folder",
    )
    follow_parser.add_argument(
        "--every", help="keep following at this interval, such as '5 minutes'"
    )
    add_command(
        "remove-users",
        "take each user_id of a Parquet table out of the search indexes",
        "store",
        "users",
    )
    add_command(
        "export", "write the ratings index as JSON documents", "store", "folder"
    )
    table_parser = add_command("table", "show or copy a stored table", "store")
    table_parser.add_argument("name", choices=SCHEMAS, metavar="name")
    query_parser = add_command("query", "run a named query")
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    for subparser in (table_parser, query_parser):
        subparser.add_argument(
            "--output",
            help="write all rows to this new Parquet folder instead of showing some",
        )
    add_command("list", "list the named queries")
    return parser


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a command and return its result DataFrame, if it has one."""
    if args.command == "query":
        return discover_queries()[args.name](spark, args.data_dir)
    store = Store(spark, args.store)
    match args.command:
        case "search":
            return _search(store, args)
        case "table":
            return store[args.name].read()
        case "load":
            loading.load_history(store, args.data_dir)
        case "load-csv":
            loading.load_csv_files(store, args.data_dir)
        case "apply-csv":
            _apply_delivery(store, args)
        case "watch-csv":
            watch_rating_files(store, args.folder, args.every).awaitTermination()
        case "compact":
            print(*maintenance.compact_tables(store, args.names), sep="\n")
        case "add-cluster-means":
            clustering.add_cluster_means(store, args.clusters, args.seed)
        case "add-predictions":
            recommending.add_predictions(
                store, args.seed, top=args.top, exact=not args.approximate
            )
        case "refresh":
            refresh(spark, args.data_dir, args.store, args.seed, args.run, args.top)
        case "update-models":
            update_models(store, args.seed, args.run)
        case "answer":
            searching.answer_requests(
                store, read_input(spark, args.data_dir, "search_requests")
            )
        case "tune":
            requests, clicks = (
                read_input(spark, args.data_dir, name)
                for name in ("search_requests", "search_clicks")
            )
            return searching.tune_search(store, requests, clicks)
        case "index":
            indexing.build_indexes(
                Store(spark, args.folder),
                store["movies"].read(),
                store["ratings_index"].read(),
            )
        case "follow":
            start_indexing_stream(store, args.folder, args.every).awaitTermination()
        case "remove-users":
            indexing.remove_users(store, spark.read.parquet(args.users))
        case "export":
            write_documents(store["ratings_index"].read(), args.folder)
    return None


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in discover_queries().items():
            print(f"{name}: {function.__doc__.splitlines()[0]}")
        return
    logging.basicConfig()
    logging.getLogger("reelsift").setLevel(logging.INFO)
    try:
        result_df = _run_command(build_session(), args)
    except FileNotFoundError as exc:
        raise SystemExit(f"reelsift: {exc}") from exc
    if getattr(args, "output", None):
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=80)
