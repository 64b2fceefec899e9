"""An immutable set of input files and the scans that read exactly those files."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, substring_index, url_decode

from nightledger.errors import MissingInputError
from nightledger.operators.frames import create_small_df
from nightledger.sources.file_moves import add_digests, copy_files
from nightledger.sources.file_names import (
    TRANSACTIONS,
    folder_date,
    get_file_kind,
    parse_file_date,
)
from nightledger.storage.folders import escape_glob
from nightledger.storage.scratch import scratch_path

# Hadoop adds this suffix while a file is being uploaded, and Spark's scans skip such files.
_IN_PROGRESS_SUFFIX = "._COPYING_"


def encoded_place() -> Column:
    """Return the percent-encoded `DeliveredFile.place` of each row's source file in a file scan."""
    return substring_index("_metadata.file_path", "/", -2).alias("encoded_place")


def decode_path(encoded_path: Column | str) -> Column:
    """URL-decode an `encoded_place`, preserving plus signs, which are literal in paths."""
    return url_decode(F.replace(encoded_path, lit("+"), lit("%2B")))


def text_lines(scan_df: DataFrame) -> DataFrame:
    """Select each line of a batch or streaming text scan with its source file and split offset."""
    return scan_df.select(
        encoded_place(),
        expr("_metadata.file_block_start as split_start"),
        expr("value as line"),
    )


@dataclass(frozen=True, order=True)
class DeliveredFile:
    """An input file, with its original `path` relative to the drop folder and its current `uri`.

    Files with the same `name` and `day` are deliveries of the same file, even if their contents differ.
    """

    path: str
    size: int
    uri: str
    archived: bool = False

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def place(self) -> str:
        """The current parent folder and file name, which are enough to identify the file within a scan."""
        return "/".join(self.uri.split("/")[-2:])

    @property
    def kind(self) -> str | None:
        return get_file_kind(self.name)

    @cached_property
    def day(self) -> date | None:
        return folder_date(self.path.rpartition("/")[0]) or parse_file_date(self.name)


@dataclass(frozen=True)
class Delivery:
    """The fixed set of files that a job reads and then archives, unaffected by later arrivals."""

    spark: SparkSession
    files: tuple[DeliveredFile, ...]

    def __iter__(self) -> Iterator[DeliveredFile]:
        return iter(self.files)

    def __len__(self) -> int:
        return len(self.files)

    def where(self, predicate: Callable[[DeliveredFile], bool]) -> "Delivery":
        return Delivery(self.spark, tuple(filter(predicate, self)))

    def without(self, excluded: Iterable[DeliveredFile]) -> "Delivery":
        return Delivery(self.spark, tuple(sorted(set(self).difference(excluded))))

    def of_kind(self, *kinds: str) -> "Delivery":
        return self.where(lambda file: file.kind in kinds)

    def by_day(self) -> dict[date | None, "Delivery"]:
        """Group the files by business date in ascending order, with undated files last."""
        files_by_day = defaultdict(list)
        for file in sorted(self, key=lambda file: file.day or date.max):
            files_by_day[file.day].append(file)
        return {
            day: Delivery(self.spark, tuple(files))
            for day, files in files_by_day.items()
        }

    def require(self, kinds: Iterable[str], day: date | None = None) -> None:
        """Raise `MissingInputError` unless there is a file of each kind."""
        delivered_kinds = {file.kind for file in self}
        if missing_kinds := [kind for kind in kinds if kind not in delivered_kinds]:
            raise MissingInputError(missing_kinds, day)

    def listing(self) -> DataFrame:
        """Return one row per file with `file_name` and `file_date`."""
        return self.places().drop("place")

    def digests(self) -> DataFrame:
        """Return one row per file with `file_name`, `file_date`, `path` and `digest` (size and SHA-256)."""
        base_schema = "file_name string, file_date date, path string, size bigint"
        rows = ((file.name, file.day, file.path, file.size, file.uri) for file in self)
        files_df = create_small_df(self.spark, rows, f"{base_schema}, uri string")
        hashed_df = files_df.mapInArrow(add_digests, f"{base_schema}, sha256 string")
        return hashed_df.selectExpr(
            "file_name",
            "file_date",
            "path",
            "size || ' bytes, sha256 ' || sha256 as digest",
        )

    def scannable(self) -> "Delivery":
        """Return the delivery with scratch copies of files whose names contain a colon, which Hadoop can't open."""
        unsupported = (file for file in self if ":" in file.place)
        copies = {
            file.uri: f"{scratch_path(self.spark, 'copy')}/{file.name.replace(':', '_')}"
            for file in unsupported
        }
        if copies:
            copies_df = create_small_df(
                self.spark, copies.items(), "source string, target string"
            )
            copies_df.mapInArrow(copy_files, copies_df.schema).write.format(
                "noop"
            ).mode("append").save()
        return Delivery(
            self.spark,
            tuple(replace(file, uri=copies.get(file.uri, file.uri)) for file in self),
        )

    def transaction_text(self) -> DataFrame:
        """Scan the transaction files in parallel; see `text_lines`."""
        return text_lines(self.of_kind(TRANSACTIONS)._scan("text"))

    def workbooks(self, kind: str) -> DataFrame:
        """Read one kind of workbook as `file_name`, `file_date` and `content` (empty for files that Spark skips)."""
        files = self.of_kind(kind).scannable()
        place_col = decode_path(encoded_place()).alias("place")
        contents_df = (
            files._scan("binaryFile")
            .select(place_col, "content")
            .join(files.places(), "place", "left")
        )
        skipped_files = files.where(
            lambda file: file.size == 0 or file.uri.endswith(_IN_PROGRESS_SUFFIX)
        )
        return (
            skipped_files.listing()
            .selectExpr("*", "x'' as content")
            .unionByName(contents_df.drop("place"))
        )

    def places(self) -> DataFrame:
        """Return the `listing` columns plus each file's `place`."""
        rows = ((file.place, file.name, file.day) for file in self)
        return create_small_df(
            self.spark, rows, "place string, file_name string, file_date date"
        )

    def _scan(self, file_format: str) -> DataFrame:
        return self.spark.read.load(
            [escape_glob(file.uri) for file in self], file_format
        )
