"""Read a directory containing the two unpacked release packages.

A snapshot file is usually at ``<package>/Snapshot/<folder>/.../<name>.txt``. Spark reads large
files in splits. A file that exceeds the storage size limit may instead be a ``<name>.txt``
directory of part files, split on line boundaries. Its header is the first line of the first part
in name order.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator, Mapping
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termloom.functions.literals import map_values
from termloom.model import SOURCE_TABLES, SourceTable
from termloom.operators.joins import join, union_tables
from termloom.operators.staging import ScratchTable, scratch_path, stage
from termloom.profile import DEFAULT_PROFILE, Profile
from termloom.release import Release
from termloom.sources import delivery
from termloom.sources.filesystem import FileSystem, literal_path

# A line's source location: its input split and a row ID that is consecutive within the split.
LOCATION_COLUMNS = ("split", "row")
_LOCATION_EXPRS = (
    "struct(_metadata.file_name, _metadata.file_block_start) AS split",
    "monotonically_increasing_id() AS row",
)
# Spark's readers silently skip files whose names have these prefixes.
_HIDDEN_PREFIXES = ("_", ".")


class ReleaseFolder:
    """A release directory whose files are listed recursively and addressed by relative path."""

    def __init__(
        self, spark: SparkSession, root: str, profile: Profile = DEFAULT_PROFILE
    ) -> None:
        self._spark = spark
        self._root = root.rstrip("/")
        self._profile = profile
        self._storage = FileSystem(spark, root)

    def paths(self) -> list[str]:
        """List the ``.txt`` files and any others that match the profile's path pattern.

        Raises:
            FileNotFoundError: The directory is missing or contains no matching files.
        """
        if not self._storage.is_folder(self._root):
            raise FileNotFoundError(f"the release folder {self._root} does not exist")
        paths = [
            p
            for p in self._walk("")
            if p.endswith(".txt") or self._profile.is_candidate(p)
        ]
        if not paths:
            raise FileNotFoundError(
                f"the release folder {self._root} holds no release file"
            )
        return paths

    def snapshot_files(self) -> dict[SourceTable, str]:
        """Map each source table to its snapshot file.

        Raises:
            FileNotFoundError: A table has no matching file.
            ValueError: A table has multiple matching files.
        """
        candidates = list(filter(self._profile.is_candidate, self.paths()))
        patterns = {table: self._profile.pattern_of(table) for table in SOURCE_TABLES}
        matches = {
            table: [p for p in candidates if patterns[table] in p]
            for table in SOURCE_TABLES
        }
        if missing := [
            f"{t.name} ({patterns[t]})" for t, paths in matches.items() if not paths
        ]:
            raise FileNotFoundError(f"no snapshot file for {', '.join(missing)}")
        if conflicts := [
            f"{t.name}: {', '.join(paths)}" for t, paths in matches.items() if paths[1:]
        ]:
            raise ValueError(f"several snapshot files for {'; '.join(conflicts)}")
        return {table: path for table, (path,) in matches.items()}

    def parse(
        self, files: Mapping[SourceTable, str], *, with_places: bool = False
    ) -> DataFrame:
        """Parse files once into a staging table, so later steps benefit from column pruning.

        Raises:
            ValueError: A header is missing a required column, or a line's ``active`` is neither
                empty nor an integer.
        """
        headers = {table.name: self._header(path) for table, path in files.items()}

        def read_lines(table: SourceTable, path: str) -> DataFrame:
            positions = delivery.field_positions(path, headers[table.name], table)
            return self._read_text([self._readable(path)]).selectExpr(
                f"'{table.name}' AS source_table",
                f"array({', '.join(map(str, positions))}) AS positions",
                "value AS line_text",
                *(_LOCATION_EXPRS if with_places else ()),
            )

        parsed_df = delivery.parse_lines(
            union_tables(read_lines(*file) for file in files.items())
        )
        staged_df, n_rejected = ScratchTable(self._spark).store_counted(
            parsed_df, F.isnotnull("rejected_line"), partition_by=["source_table"]
        )
        # Expect one rejected line per file: the header, whose "active" field is not an integer.
        if n_rejected != len(files):
            _raise_on_malformed_lines(staged_df, headers)
        return staged_df

    def as_tables(self) -> tuple[DataFrame, DataFrame]:
        """Return the file list and the lines, including headers, for all ``paths``."""
        paths = self.paths()
        locations = [self._readable(path) for path in paths]
        abs_paths = [
            unquote(urlparse(self._storage.uri(location)).path)
            for location in locations
        ]
        columns = {
            "file_id": range(1, len(paths) + 1),
            "file_path": paths,
            "location": abs_paths,
        }
        files = self._spark.createDataFrame(pa.table(columns))

        path_expr = "url_decode(replace(regexp_replace(uri, '^[^/]*(//[^/]*)?', ''), '+', '%2B'))"
        path_or_parent = (
            f"explode(array({path_expr}, regexp_replace({path_expr}, '/[^/]*$', '')))"
        )
        lines = self._read_text(locations).selectExpr(
            "_metadata.file_path AS uri", "value AS line_text", *_LOCATION_EXPRS
        )
        parts = stage(
            lines.filter("split.file_block_start = 0")
            .groupBy("uri")
            .agg(F.min_by("line_text", "row").alias("first_line"))
            .withColumn("location", F.expr(path_or_parent))
            .join(files, "location")
        )
        headers = parts.groupBy("file_id").agg(
            F.min_by("first_line", "uri").alias("header_line")
        )
        file_list = files.join(headers, "file_id", "left").fillna({"header_line": ""})
        return file_list, join(
            lines.drop(*LOCATION_COLUMNS), parts.select("uri", "file_id"), "uri"
        )

    def _walk(self, prefix: str) -> Iterator[str]:
        for entry in self._storage.entries(f"{self._root}/{prefix}"):
            if entry.is_folder and not entry.name.endswith(".txt"):
                yield from self._walk(f"{prefix}{entry.name}/")
            else:
                yield prefix + entry.name

    def _header(self, path: str) -> str:
        location = f"{self._root}/{path}"
        parts = [
            e.name
            for e in self._storage.entries(location)
            if not e.name.startswith(_HIDDEN_PREFIXES)
        ]
        return self._storage.first_line(f"{location}/{parts[0]}" if parts else location)

    def _readable(self, path: str) -> str:
        """Return a path that Spark can read, copying hidden files to scratch space first."""
        if not posixpath.basename(path).startswith(_HIDDEN_PREFIXES):
            return f"{self._root}/{path}"
        temp_path = scratch_path(self._spark)
        self._storage.copy(f"{self._root}/{path}", temp_path)
        return temp_path

    def _read_text(self, locations: list[str]) -> DataFrame:
        return self._spark.read.text(list(map(literal_path, locations)), lineSep="\n")


def _raise_on_malformed_lines(parsed_df: DataFrame, headers: Mapping[str, str]) -> None:
    is_header = F.col("rejected_line") == map_values("source_table", headers)
    malformed = (
        parsed_df.filter("rejected_line IS NOT NULL")
        .groupBy("source_table")
        .agg(
            (F.count("*") - 1).alias("n_lines"),
            F.min_by("rejected_line", is_header).alias("example"),
        )
        .filter("n_lines > 0")
        .first()
    )
    if malformed:
        raise ValueError(
            f"{malformed.source_table} has {malformed.n_lines} line(s) whose active is not an "
            f"integer, such as {malformed.example!r}"
        )


def locate(
    df: DataFrame, parsed_df: DataFrame, files: Mapping[SourceTable, str]
) -> DataFrame:
    """Resolve the ``LOCATION_COLUMNS`` of ``df`` to ``file_path`` and a 1-based ``line_number``.

    Uses a cumulative sum of the line counts per split in ``parsed_df`` to avoid sorting files.
    """
    file_window = Window.partitionBy("source_table").orderBy("split")
    splits = (
        parsed_df.groupBy("source_table", "split")
        .agg(F.count("*").alias("n_lines"), F.max("row").alias("last_row"))
        .withColumn("last_line", F.sum("n_lines").over(file_window))
    )
    return join(df, splits, ["source_table", "split"]).select(
        map_values("source_table", {t.name: path for t, path in files.items()}).alias(
            "file_path"
        ),
        F.expr("last_line - (last_row - row) AS line_number"),
        *df.drop(*LOCATION_COLUMNS).columns,
    )


def read_table(spark: SparkSession, path: str, table: SourceTable) -> DataFrame:
    """Read one tab-separated file as a source table, selecting columns by header name."""
    root, name = posixpath.split(path.rstrip("/"))
    parsed_df = ReleaseFolder(spark, root or ".").parse({table: name})
    return delivery.accepted_rows(parsed_df)[table.family]


def read_release(
    spark: SparkSession, root: str, profile: Profile = DEFAULT_PROFILE
) -> Release:
    """Read the 16 snapshot files under ``root`` as five typed tables, without decoding codes.

    Raises:
        FileNotFoundError: The directory is missing or empty, or a source table has no file.
        ValueError: A source table has multiple files, a header is missing a required column, or a
            line's ``active`` is not an integer.
    """
    folder = ReleaseFolder(spark, root, profile)
    return delivery.accepted_rows(
        folder.parse(folder.snapshot_files()), profile=profile
    )


def check_folder(
    spark: SparkSession, root: str, profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Run ``delivery.check_lines`` on each text file under ``root`` without loading the release."""
    file_list, lines = ReleaseFolder(spark, root, profile).as_tables()
    delivery.log_unmatched_tables(file_list, profile)
    return delivery.check_lines(lines, file_list, profile, with_headers=True)
