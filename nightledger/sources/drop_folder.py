"""The drop folder where offices deliver input files, and the archive of loaded files."""

from collections.abc import Collection, Iterable, Iterator
from dataclasses import replace
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from nightledger.errors import UnsupportedFileNameError
from nightledger.operators.frames import create_small_df
from nightledger.sources.delivery import DeliveredFile, Delivery
from nightledger.sources.file_moves import list_folder, move_files
from nightledger.sources.file_names import ARCHIVE_SUFFIX, DAY_FOLDER_GLOB, folder_date
from nightledger.storage.folders import Folder, escape_glob

FILES_PER_ARCHIVE_TASK = 200
MAX_FILES_PER_BATCH = 10_000


def _list_file_sizes(root: str, days: Collection[date] | None = None) -> dict[str, int]:
    """Return file sizes by relative path for `root` and its date subfolders (all, or only those for `days`)."""
    sizes, subfolders = list_folder(root)
    for subfolder in subfolders:
        if (day := folder_date(subfolder)) and (days is None or day in days):
            sizes |= {
                f"{subfolder}/{name}": size
                for name, size in list_folder(f"{root}/{subfolder}")[0].items()
            }
    return sizes


def _list_input_files(
    root: str, days: Collection[date] | None = None, archived: bool = False
) -> Iterator[DeliveredFile]:
    suffix = ARCHIVE_SUFFIX if archived else ""
    for path, size in _list_file_sizes(root, days).items():
        file = DeliveredFile(
            path.removesuffix(suffix), size, f"{root}/{path}", archived
        )
        if file.kind and path.endswith(suffix):
            yield file


class DropFolder:
    """A drop folder and its archive (the `archive` subfolder by default), which must share a file system.

    A file's business date comes from its date subfolder, such as `2024-03-28`, or otherwise from its name.
    Senders must deliver files atomically, for example by renaming them after writing.
    """

    def __init__(self, spark: SparkSession, path: str, archive_path: str | None = None):
        self.spark = spark
        self.uri = Folder(spark, path).uri
        self.archive_uri = (
            Folder(spark, archive_path).uri if archive_path else f"{self.uri}/archive"
        )

    def waiting(self) -> Delivery:
        """Return the pending input files in the drop folder, ignoring unrecognized files."""
        return Delivery(self.spark, tuple(sorted(_list_input_files(self.uri))))

    def deliveries_of(self, days: Iterable[date]) -> dict[date, Delivery]:
        """Return a delivery per business date, in order. Undated pending files are assigned to the latest date.

        Archived files are included so that a rerun sees the full day even if the previous run stopped
        partway through archiving. A redelivered file supersedes its archived version.
        """
        files_by_day = {day: {} for day in sorted(days)}
        for file in (
            *_list_input_files(self.archive_uri, files_by_day, archived=True),
            *self.waiting(),
        ):
            if files_by_day and not (file.day or file.archived):
                # The file will be archived in the latest date's subfolder, where a rerun can find it.
                file = replace(file, path=f"{max(files_by_day)}/{file.name}")
            if file.day in files_by_day:
                files_by_day[file.day][file.name] = file
        return {
            day: Delivery(self.spark, tuple(sorted(files.values())))
            for day, files in files_by_day.items()
        }

    def watch(self, file_format: str, schema: str, kinds: Iterable[str]) -> DataFrame:
        """Stream input files of the given kinds, reading each once on arrival.

        A colon in a file name raises `UnsupportedFileNameError` at startup, or fails an already running stream.
        """
        if unsupported_paths := [
            path for path in _list_file_sizes(self.uri) if ":" in path
        ]:
            raise UnsupportedFileNameError(unsupported_paths)
        patterns = ",".join(
            f"{subfolder}{kind}*"
            for kind in kinds
            for subfolder in ("", f"{DAY_FOLDER_GLOB}/")
        )
        # The default maxFileAge would skip files over a week older than the newest file seen.
        reader = self.spark.readStream.options(
            maxFileAge="36500d", maxFilesPerTrigger=MAX_FILES_PER_BATCH
        )
        return reader.load(
            f"{escape_glob(self.uri)}/{{{patterns}}}", file_format, schema
        )

    def landed(
        self,
        batch_df: DataFrame,
        kinds: Collection[str],
        prior_paths: Iterable[str] = (),
    ) -> Delivery:
        """Return pending files in a `watch` micro-batch or `prior_paths`, plus empty files, which the stream skips."""
        seen = {
            unquote(path)
            for (path,) in batch_df.select("encoded_place").distinct().collect()
        }.union(prior_paths)
        return self.waiting().where(
            lambda file: file.kind in kinds and (file.place in seen or file.size == 0)
        )

    def archive(self, delivery: Delivery) -> None:
        """Move files to the archive in parallel tasks. Idempotent, so safe to retry after any interruption.

        The archive has one subfolder per date, so a rerun lists only the dates it needs.
        """
        paths = {
            f.uri: f"{f.day}/{f.name}" if f.day else f.name
            for f in delivery
            if not f.archived
        }
        moves = [
            (uri, f"{self.archive_uri}/{path}{ARCHIVE_SUFFIX}")
            for uri, path in paths.items()
        ]
        if moves:
            moves_df = create_small_df(
                self.spark, moves, "source string, target string"
            )
            partitioned_df = moves_df.repartition(
                1 + len(moves) // FILES_PER_ARCHIVE_TASK, "target"
            )
            partitioned_df.mapInArrow(move_files, moves_df.schema).write.format(
                "noop"
            ).mode("append").save()
