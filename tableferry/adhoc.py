"""Ad hoc copy of a single table, configured entirely by command-line arguments."""

from __future__ import annotations

import argparse
import re
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tableferry.errors import ConfigError
from tableferry.operators.transfer import copy_table
from tableferry.plans.slices import Bounds, PredicateSlices
from tableferry.plans.spec import ReadLimits, Selection, Transfer
from tableferry.sources.hive import remote_source
from tableferry.sources.tables import CatalogSource, ParquetFolder

_QUOTED_OR_PUNCTUATION = re.compile(
    r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|[(),]"""
)


def build_copy_parser(**kwargs) -> argparse.ArgumentParser:
    """Build the argument parser for ``tableferry copy``."""
    parser = argparse.ArgumentParser(prog="tableferry copy", **kwargs)
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source-jdbc",
        dest="source",
        type=remote_source,
        metavar="URL",
        help="a remote database",
    )
    source_group.add_argument(
        "--source-folder",
        dest="source",
        type=ParquetFolder,
        metavar="PATH",
        help="Parquet tables",
    )
    source_group.add_argument(
        "--source-catalog",
        dest="source",
        action="store_const",
        const=CatalogSource(),
        help="this cluster's own tables",
    )
    parser.add_argument("--source-table", required=True, metavar="[DATABASE.]TABLE")
    parser.add_argument("--target-table", required=True, metavar="[DATABASE.]TABLE")
    parser.add_argument(
        "--columns",
        type=split_list,
        default=["*"],
        help="comma-separated SQL; all by default",
    )
    parser.add_argument("--filter", help="an SQL condition; none by default")
    parser.add_argument(
        "--partition-by", type=split_list, default=[], metavar="COLUMNS"
    )
    parser.add_argument(
        "--write-mode",
        default="overwrite",
        help="overwrite (the default), append, ignore or error",
    )
    parser.add_argument(
        "--format", default="parquet", help="of a new table; parquet by default"
    )
    parser.add_argument(
        "--parallelism", type=int, default=10, help="connections; 10 by default"
    )
    parser.add_argument(
        "--split-column", help="the key for parallel reads; chosen by default"
    )
    slice_group = parser.add_mutually_exclusive_group()
    slice_group.add_argument(
        "--even-ranges", action="store_true", help="skip balancing the reads"
    )
    slice_group.add_argument(
        "--slice",
        action="append",
        metavar="CONDITION",
        help="one slice of the read; repeat it",
    )
    slice_group.add_argument(
        "--bounds",
        nargs=2,
        metavar=("LOWER", "UPPER"),
        help="of even ranges of the split column",
    )
    parser.add_argument(
        "--column-types", metavar="DDL", help="types for columns that come as text"
    )
    return parser


def run_copy(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the copy described by the parsed arguments and return the number of rows copied."""
    database, _, table = args.source_table.rpartition(".")
    selection = Selection(
        table, args.columns, args.filter, database or None, args.split_column
    )
    transfer = Transfer(
        selection,
        args.target_table,
        args.write_mode,
        args.partition_by,
        args.format,
        args.column_types,
        slices=_build_slices(args),
    )
    limits = ReadLimits(args.parallelism, balanced=not args.even_ranges)
    return copy_table(spark, args.source, transfer, limits)


def copy_from_arguments(spark: SparkSession, argv: Sequence[str]) -> int:
    """Run ``tableferry copy`` in an existing SparkSession."""
    return run_copy(spark, build_copy_parser(exit_on_error=False).parse_args(argv))


def split_list(text: str) -> list[str]:
    """Split on commas outside quotes and parentheses, and return the trimmed, non-empty parts."""
    parts, depth, start = [], 0, 0
    for token in _QUOTED_OR_PUNCTUATION.finditer(text):
        depth += {"(": 1, ")": -1}.get(token.group(), 0)
        if token.group() == "," and depth == 0:
            parts.append(text[start : token.start()])
            start = token.end()
    return [part.strip() for part in (*parts, text[start:]) if part.strip()]


def _build_slices(args: argparse.Namespace) -> PredicateSlices | Bounds | None:
    if args.bounds is None:
        return PredicateSlices(args.slice) if args.slice else None
    if args.split_column is None:
        raise ConfigError("--bounds needs --split-column")
    return Bounds(args.split_column, *args.bounds, args.parallelism)
