"""Read polygon shapefiles from directories or binary columns as rows of attributes and WKB."""

from __future__ import annotations

import io
import json
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import ExitStack
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arealens.runtime.lookups import join_summary, materialize
from arealens.runtime.storage import glob_paths, stage
from arealens.runtime.tasks import decode_files
from arealens.sources.seekable import resolve_uri, open_seekable
from arealens.sources.shape_records import CORRUPTION_ERRORS, Layer

PARTS = ("shp", "shx", "dbf", "prj")
# Target size of the .shp byte ranges a layer is split into. Ranges may shrink to increase
# parallelism, down to the estimated cost of opening a layer, also expressed in bytes.
RANGE_BYTES = 16 << 20
OPEN_COST_BYTES = 16 << 10

_KEY_SCHEMA = "record_no bigint, attributes map<string, string>"
_OUTLINE_SCHEMA = "geometry_wkb binary, n_polygons int, n_rings int, n_points int"
_SHAPE_SCHEMA = f"{_KEY_SCHEMA}, {_OUTLINE_SCHEMA}, damage string"
FULL_SCHEMA = f"layer_path string, prj string, {_SHAPE_SCHEMA}"
ATTRIBUTE_SCHEMA = f"layer_path string, prj string, {_KEY_SCHEMA}, damage string"


def decode_layers(layers_df: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Decode the binary columns ``shp``, ``shx`` and ``dbf`` into one row per shape.

    They are replaced by a 1-based ``record_no``, ``attributes`` as trimmed strings, little-endian
    ``geometry_wkb``, and polygon, ring and point counts. A corrupt layer produces a single row
    with the error message in ``damage``. Only one range of decoded shapes is in memory at a time.
    """
    decode = partial(_decode_cells, range_bytes)
    return decode_files(layers_df, ["shp", "shx", "dbf"], decode, _SHAPE_SCHEMA)


def read_boundaries(
    spark: SparkSession,
    path: str,
    range_bytes: int = RANGE_BYTES,
    geometry: bool = True,
) -> DataFrame:
    """Read the shapefiles under a directory, splitting large layers across tasks.

    Returns the same rows as :func:`decode_layers`, plus ``layer_id``, ``layer_path`` and ``prj``.
    If ``geometry`` is False, only the attributes are read.
    """
    spark.dataSource.register(ShapefileSource)
    shapes_df = stage(
        spark.read.format(ShapefileSource.name())
        .schema(FULL_SCHEMA if geometry else ATTRIBUTE_SCHEMA)
        .options(rangeBytes=range_bytes, minTasks=spark.sparkContext.defaultParallelism)
        .load(glob_paths(spark, path))
        .selectExpr("xxhash64(layer_path) AS layer_id", "*")
    )
    corrupt_df = shapes_df.where("damage IS NOT NULL").groupBy(
        "layer_id", "layer_path", "prj"
    )
    corrupt_df = materialize(corrupt_df.agg(F.min("damage").alias("damage")))
    layer_errors_df = corrupt_df.select("layer_id", "damage")
    flagged_df = join_summary(
        shapes_df.drop("damage"), layer_errors_df, ["layer_id"], "left"
    )
    return flagged_df.where("damage IS NULL").unionByName(
        corrupt_df, allowMissingColumns=True
    )


class ShapefileSource(DataSource):
    """Data source for ``spark.read.format("shapefile")``.

    Produces one row per shape, and one row with ``damage`` set per corrupt range.

    Partition planning does not open any files. It splits large layers into byte ranges of at most
    ``rangeBytes`` and packs small layers together, targeting at least ``minTasks`` partitions.
    Each task looks up the records for its ranges in the index. Geometries are not read if the
    schema has no geometry columns.
    """

    @classmethod
    def name(cls) -> str:
        return "shapefile"

    def schema(self) -> str:
        return FULL_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return _RangeReader(self.options, schema)


class _RangeReader(DataSourceReader):
    def __init__(self, options: Mapping[str, str], schema: StructType):
        self.roots = (
            json.loads(options["paths"]) if "paths" in options else [options["path"]]
        )
        self.range_bytes = int(options.get("rangeBytes", RANGE_BYTES))
        self.min_tasks = int(options.get("minTasks", 1))
        self.schema = to_arrow_schema(schema)
        self.geometry = any(name in _OUTLINE_SCHEMA.split() for name in schema.names)

    def partitions(self) -> list[InputPartition]:
        sizes = _list_layers(self.roots)
        bytes_per_task = (
            sum(size + OPEN_COST_BYTES for size in sizes.values()) // self.min_tasks
        )
        split_bytes = min(max(bytes_per_task, OPEN_COST_BYTES), self.range_bytes)
        task_ranges, total_bytes = defaultdict(list), 0
        for stem, size in sorted(sizes.items()):
            for start in range(0, max(size, 1), split_bytes):
                task_ranges[total_bytes // split_bytes].append(
                    (stem, start, start + split_bytes)
                )
                total_bytes += min(size - start + OPEN_COST_BYTES, split_bytes)
        return [InputPartition(ranges) for ranges in task_ranges.values() or [[]]]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for stem, start, stop in partition.value:
            filesystem, path = resolve_uri(stem)
            with ExitStack() as stack:
                *files, prj = (
                    (
                        stack.enter_context(open_seekable(filesystem, x.path))
                        if x.is_file
                        else None
                    )
                    for x in filesystem.get_file_info(
                        [f"{path}.{ext}" for ext in PARTS]
                    )
                )
                metadata = {
                    "layer_path": stem,
                    "prj": prj and prj.read().decode(errors="replace"),
                }
                for rows in self._decode(files, start, stop):
                    yield pa.RecordBatch.from_pylist(
                        [metadata | row for row in rows], self.schema
                    )

    def _decode(self, files: list, start: int, stop: int) -> Iterator[list[dict]]:
        try:
            layer = Layer(*files)
            yield from (
                layer.shapes(*span, self.geometry) for span in layer.spans(start, stop)
            )
        except CORRUPTION_ERRORS as error:
            yield [{"damage": str(error)}]


def _list_layers(roots: list[str]) -> dict[str, int]:
    """Return the .shp size in bytes of each layer that has at least one component file.

    Like Spark, this skips hidden files and directories.
    """
    sizes = defaultdict(int)
    for root in roots:
        root = (f"file:{root}" if root.startswith("/") else root).rstrip("/")
        filesystem, path = resolve_uri(root)
        entries = [filesystem.get_file_info(path)]
        if not entries[0].is_file:
            entries = filesystem.get_file_info(FileSelector(path, recursive=True))
        for entry in entries:
            rel_path = entry.path.removeprefix(path)
            stem, _, ext = (root + rel_path).rpartition(".")
            if (
                entry.is_file
                and ext in PARTS
                and "/_" not in rel_path
                and "/." not in rel_path
            ):
                sizes[stem] += entry.size * (ext == "shp")
    return sizes


def _decode_cells(range_bytes: int, *parts: bytes | None) -> Iterator[dict]:
    try:
        layer = Layer(*(None if data is None else io.BytesIO(data) for data in parts))
        starts = range(0, layer.end, range_bytes)
        spans = [
            span for start in starts for span in layer.spans(start, start + range_bytes)
        ]
        # Any corruption rejects the whole layer, so validate later ranges before yielding rows.
        for span in spans[1:]:
            layer.shapes(*span)
        for span in spans:
            yield from layer.shapes(*span)
    except CORRUPTION_ERRORS as error:
        yield {"damage": str(error)}
