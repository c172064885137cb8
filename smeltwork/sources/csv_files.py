"""Read directories of CSV files with header rows.

Lines end in LF or CRLF; a lone CR is treated as data. Fields may be double-quoted, and a backslash
escapes a quote inside a quoted field.
"""

import logging
import math
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltwork.functions.columns import null_if_empty, make_unique_name
from smeltwork.functions.csv import LINE_END, csv_fields, extract_header_line, is_blank
from smeltwork.session import use_default_settings
from smeltwork.sources.scratch import materialize
from smeltwork.sources.storage import escape_glob

logger = logging.getLogger(__name__)

Paths = str | Sequence[str]

MAX_WHOLE_FILE_BYTES = 8 * 1024 * 1024
_HEADERS_PER_BROADCAST = 100_000
_COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|deflate|lz4|snappy|zst)\z"
_FILE_PATH_COLUMN = "_metadata.file_path"


def read_csv(
    spark: SparkSession, paths: Paths, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files that share the same header. If `schema` is omitted, infer it in an extra pass.

    Inference parses digit strings as numbers and drops leading zeros; `read_by_header` preserves the raw strings.
    """
    with use_default_settings(spark, {"spark.sql.timestampType": "TIMESTAMP_NTZ"}):
        return spark.read.csv(
            _escape_paths(paths), schema, header=True, inferSchema=schema is None
        )


class CsvFiles:
    """Reader for CSV files whose headers may differ. Spark's reader would apply one file's header to all.

    Records are never shuffled or sorted. Files of up to `whole_file_bytes` are read as a single value that
    includes the header. Larger or compressed files are read line by line in input splits, and their headers
    are broadcast in batches of bounded size.

    A file is *headerless* if its first line is blank, or if that line contains none of the declared `columns`
    and has a field that looks like a number or an email address. Headerless files produce no records.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Paths,
        columns: Sequence[str] = (),
        whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    ):
        self._columns = list(columns)
        max_partition_bytes = (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        is_small = F.col("_metadata.file_size") <= min(
            whole_file_bytes, max_partition_bytes
        )
        can_read_whole = is_small & ~F.col(_FILE_PATH_COLUMN).rlike(
            _COMPRESSED_FILE_PATTERN
        )
        files = _scan_binary_files(spark, paths)
        content = F.col("content").cast("string")
        whole_files = files.filter(can_read_whole).select(
            F.col(_FILE_PATH_COLUMN).alias("source_file"),
            content.alias("content"),
            "length",
        )
        self._whole = self._with_names(
            whole_files.withColumn("header", extract_header_line(F.col("content")))
        )

        # Files read in splits have null `names` here because their headers are not parsed yet.
        file_sizes = self._whole.select("names", "length").union(
            files.filter(~can_read_whole).select(F.lit(None), "length")
        )
        header_stats = (
            file_sizes.groupBy("names")
            .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
            .collect()
        )
        self.total_bytes = sum(row.bytes for row in header_stats)
        self._headers = self._whole.select("source_file", "header", "names")
        self._split_groups = []
        if num_groups := math.ceil(
            sum(row.files for row in header_stats if row.names is None)
            / _HEADERS_PER_BROADCAST
        ):
            split_lines = spark.read.text(
                _escape_paths(paths), lineSep="\n", recursiveFileLookup=True
            ).filter(~can_read_whole)
            for lines in (
                split_lines.filter(F.crc32(_FILE_PATH_COLUMN) % num_groups == group)
                for group in range(num_groups)
            ):
                headers = materialize(self._with_names(_extract_headers(lines)))
                self._split_groups.append((lines, headers.filter(F.size("names") > 0)))
                self._headers = self._headers.unionByName(headers.drop("copies"))
                header_stats += (
                    headers.groupBy("names").agg(F.count("*").alias("files")).collect()
                )
        self.headerless_files = sum(
            row.files for row in header_stats if row.names == []
        )
        indexed_names = sorted(
            {pair for row in header_stats for pair in enumerate(row.names or ())}
        )
        self._names = [name for _, name in indexed_names]

    def headerless(self) -> DataFrame:
        """Return the `source_file` and `first_line` of each headerless file."""
        return self._headers.filter(F.size("names") == 0).select(
            "source_file", F.col("header").alias("first_line")
        )

    def records(self, keep_others: bool = True) -> DataFrame:
        """Return all records as raw strings, mapping fields to columns using each file's own header.

        Declared columns are always included; `keep_others` adds all other columns found in any header. Empty
        and missing fields become null, extra fields are dropped, and repeated header lines are treated as data.
        `source_file` is appended as the last column; an input column with that name gets a suffix.
        """
        output_names = _index_by_lowercase_name(
            [*(self._names if keep_others else []), *self._columns]
        )
        if ignored_names := sorted(
            _index_by_lowercase_name(self._names).keys() - output_names.keys()
        ):
            logger.warning(
                "these columns are not declared and are not loaded: %s", ignored_names
            )
        header_keys = F.transform("names", lambda name: F.lower(name))
        output_keys = F.lit(list(output_names)).cast("array<string>")
        field_indices = F.transform(
            output_keys,
            lambda name: (F.array_position(header_keys, name) - 1).cast("int"),
        ).alias("places")

        lines = (
            self._whole.select(
                "source_file",
                field_indices,
                F.when(F.size("names") > 0, F.col("content")).alias("content"),
            )
            .select(
                "source_file",
                "places",
                F.posexplode(F.split("content", LINE_END)).alias("at", "line"),
            )
            .filter(F.col("at") > 0)
            .drop("at")
        )
        if "source_file" in output_names:
            output_names["source_file"] = make_unique_name(
                output_names["source_file"], output_names
            )
        fields = [
            null_if_empty(F.get("fields", F.get("places", index))).alias(name)
            for index, name in enumerate(output_names.values())
        ]
        return (
            reduce(DataFrame.unionByName, self._split_lines(field_indices), lines)
            .filter(~is_blank(F.col("line")))
            .select("source_file", "places", csv_fields(F.col("line")).alias("fields"))
            .select(*fields, "source_file")
        )

    def _split_lines(self, field_indices: Column) -> Iterator[DataFrame]:
        """Yield DataFrames of the lines after the header for files read in splits."""
        for raw_lines, headers in self._split_groups:
            lines = raw_lines.select(
                F.col(_FILE_PATH_COLUMN).alias("source_file"),
                _line_without_trailing_cr().alias("line"),
                _in_first_split().alias("is_early"),
            )
            yield (
                lines.join(
                    F.broadcast(headers.select("source_file", field_indices, "header")),
                    "source_file",
                )
                .filter(~F.col("is_early") | (F.col("line") != F.col("header")))
                .select("source_file", "places", "line")
            )
            # Without line numbers, dropping the header also drops its repeats in the first split. Restore them as data.
            repeated_headers = F.explode(
                F.array_repeat("header", F.col("copies").cast("int") - 1)
            )
            yield headers.select(
                "source_file", field_indices, repeated_headers.alias("line")
            )

    def _with_names(self, headers: DataFrame) -> DataFrame:
        """Parse each `header` into a `names` array, which is empty for headerless files."""
        names = F.col("names")
        looks_like_data = F.lit(bool(self._columns)) & F.exists(
            names, lambda name: name.rlike(r"@|\A\s*[+-]?[0-9][0-9.]*\s*\z")
        )
        has_declared_column = F.exists(
            names,
            lambda name: F.lower(name).isin(
                list(_index_by_lowercase_name(self._columns))
            ),
        )
        is_headerless = is_blank(F.col("header")) | (
            looks_like_data & ~has_declared_column
        )
        parsed_headers = headers.withColumn("names", csv_fields(F.col("header")))
        return parsed_headers.withColumn(
            "names",
            F.when(is_headerless, F.array()).otherwise(_make_names_unique(names)),
        )


def read_by_header(
    spark: SparkSession,
    paths: Paths,
    columns: Sequence[str] = (),
    keep_others: bool = True,
) -> DataFrame:
    """Read CSV files using each file's own header. See `CsvFiles.records`."""
    return CsvFiles(spark, paths, columns).records(keep_others)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files under `folder` without reading them, returning `path` and the `source_file` value used in records."""
    return _scan_binary_files(spark, folder).select(
        "path", F.col(_FILE_PATH_COLUMN).alias("source_file")
    )


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of small files as `(file_id, landed_at, content)` rows for the landing checks."""
    files = spark.read.text(
        _escape_paths(folder), wholetext=True, recursiveFileLookup=True
    )
    return files.select(
        F.col(_FILE_PATH_COLUMN).alias("file_id"),
        F.convert_timezone(
            None, F.lit("UTC"), "_metadata.file_modification_time"
        ).alias("landed_at"),
        F.col("value").alias("content"),
    )


def _escape_paths(paths: Paths) -> list[str]:
    return [
        escape_glob(path) for path in ([paths] if isinstance(paths, str) else paths)
    ]


def _scan_binary_files(spark: SparkSession, paths: Paths) -> DataFrame:
    return spark.read.load(_escape_paths(paths), "binaryFile", recursiveFileLookup=True)


def _index_by_lowercase_name(names: Iterable[str]) -> dict[str, str]:
    """Index names by their lowercase form, since Spark column names are case-insensitive."""
    return {name.lower(): name for name in names}


def _line_without_trailing_cr() -> Column:
    value = F.col("value")
    return F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)).otherwise(
        value
    )


def _in_first_split() -> Column:
    return F.col("_metadata.file_block_start") == 0


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's `header`, with its number of occurrences in the first split as `copies`."""
    first_split_lines = lines.filter(_in_first_split()).select(
        F.col(_FILE_PATH_COLUMN).alias("source_file"),
        _line_without_trailing_cr().alias("line"),
    )
    numbered_lines = first_split_lines.withColumn(
        "place", F.monotonically_increasing_id()
    )
    # Numeric digests allow hash aggregation; aggregating the strings would make Spark sort all the lines.
    header_hashes = numbered_lines.groupBy(F.xxhash64("source_file")).agg(
        F.min_by(F.xxhash64("source_file", "line"), "place").alias("digest")
    )
    headers = first_split_lines.join(
        F.broadcast(header_hashes.select("digest")),
        F.xxhash64("source_file", "line") == F.col("digest"),
        "left_semi",
    )
    return headers.groupBy("source_file", F.col("line").alias("header")).agg(
        F.count("*").alias("copies")
    )


def _make_names_unique(names: Column) -> Column:
    """Suffix empty and duplicate column names with their index so that no column is lost."""
    lowercase_names = F.transform(names, lambda name: F.lower(name))

    def disambiguate(name: Column, index: Column) -> Column:
        is_first = (name != "") & (
            F.array_position(lowercase_names, F.lower(name)) == index + 1
        )
        return F.when(is_first, name).otherwise(
            F.concat(name, F.lit("_c"), index.cast("string"))
        )

    return F.transform(names, disambiguate)
