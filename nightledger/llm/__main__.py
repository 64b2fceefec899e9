"""Run a corpus query: `python -m nightledger.llm --help`, or the same arguments after `spark-submit`."""

from argparse import ArgumentParser

from nightledger.llm.queries import QUERIES
from nightledger.session import build_session

if __name__ == "__main__":
    queries = {query.__name__: query for query in QUERIES}
    parser = ArgumentParser(
        prog="nightledger.llm",
        description="Apply a corpus operator to its whole table.",
    )
    parser.add_argument(
        "name", choices=queries, metavar="name", help="one of: %(choices)s"
    )
    parser.add_argument(
        "--data", required=True, help="folder with one <table>.parquet per input table"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result in Parquet"
    )
    options = parser.parse_args()
    queries[options.name](build_session(), options.data).write.parquet(options.output)
