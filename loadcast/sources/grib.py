"""Reader for WMO GRIB edition 2 forecast files, decoded on the executors.

Supports only the subset used by small-area downloads of surface fields: regular latitude-longitude grids with
simple packing. Unsupported or corrupt files are reported as errors and produce no data rows.
"""

import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode
from pyspark.sql.pandas.types import from_arrow_schema

from loadcast.settings import RAW_VARIABLES

# Maps GRIB (discipline, parameter category, parameter number, level type, height in metres) to a variable name.
PARAMETERS = {
    (0, 2, 2, 103, 10): "u10",
    (0, 2, 3, 103, 10): "v10",
    (0, 0, 6, 103, 2): "dewpoint_k",
    (0, 0, 0, 103, 2): "temp_k",
    (0, 3, 0, 1, 0): "surface_pressure_pa",
}

_GROUND_LEVEL = 1
_HOURS = 1
_NO_BITMAP = 255
_SOUTH_TO_NORTH = 0x40
_BIT_WEIGHTS = 2.0 ** np.arange(64)[::-1]
_UNPACK_BATCH_BITS = 1 << 20

_OUTPUT_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "error": pa.string(),
        "run_time": pa.timestamp("us"),
        "step_hours": pa.int32(),
        "latitude": pa.float64(),
        "longitude": pa.float64(),
        **dict.fromkeys(RAW_VARIABLES, pa.float64()),
    }
)


def _decode_sign_magnitude(value: int, n_bits: int) -> int:
    """Decode a GRIB signed integer: the top bit is the sign and the remaining bits are the magnitude."""
    sign_bit = 1 << (n_bits - 1)
    return sign_bit - value if value & sign_bit else value


def _unpack_bits(content: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(content, np.uint8))


def _iter_field_sections(content: memoryview) -> Iterator[dict[int, memoryview]]:
    """Yield the sections that apply to each data section in a file, keyed by section number."""
    while len(content):
        magic, edition, length = struct.unpack_from(">4s3xBQ", content)
        if (
            (magic, edition) != (b"GRIB", 2)
            or length < 20
            or content[length - 4 : length] != b"7777"
        ):
            raise ValueError("not a whole GRIB edition 2 message")
        sections = {0: content[:16]}
        remaining = content[16 : length - 4]
        content = content[length:]
        while len(remaining):
            size, section_number = struct.unpack_from(">IB", remaining)
            if not 5 <= size <= len(remaining):
                raise ValueError(f"section {section_number} does not fit its message")
            sections[section_number], remaining = remaining[:size], remaining[size:]
            if section_number == 7:
                yield sections


def _decode_grid_coordinates(grid: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the latitude and longitude of each point in a grid section, with longitudes in [-180, 180)."""
    n_points, template, n_cols, n_rows, *corners, scan_mode = struct.unpack_from(
        ">6xI2xH16xII8xIIxII8xB", grid
    )
    if template != 0 or scan_mode & ~_SOUTH_TO_NORTH or n_points != n_rows * n_cols:
        raise ValueError(
            "not a regular latitude-longitude grid in rows from west to east"
        )
    first_lat, first_lon, last_lat, last_lon = (
        _decode_sign_magnitude(corner, 32) / 1e6 for corner in corners
    )
    longitudes = np.linspace(
        first_lon, first_lon + (last_lon - first_lon) % 360, n_cols
    )
    latitudes = np.linspace(first_lat, last_lat, n_rows)
    return np.repeat(latitudes.round(6), n_cols), np.tile(
        ((longitudes + 180) % 360 - 180).round(6), n_rows
    )


def _unpack_field_values(
    fields: Sequence[dict[int, memoryview]], n_points: int
) -> np.ndarray:
    """Return an array with one row per field and one column per grid point, with NaN where the bitmap marks no value.

    Small-area fields contain only a few values each, so fields with the same layout are unpacked in batches.
    """
    fields_by_layout = defaultdict(list)
    for index, sections in enumerate(fields):
        count, template, reference, binary_scale, decimal_scale, width = (
            struct.unpack_from(">5xIHfHHB", sections[5])
        )
        if template != 0:
            raise ValueError("not simple packing")
        scales = (
            reference,
            2.0 ** _decode_sign_magnitude(binary_scale, 16),
            10.0 ** _decode_sign_magnitude(decimal_scale, 16),
        )
        fields_by_layout[count, width, bytes(sections[6])].append(
            (index, scales, sections[7][5 : 5 + (count * width + 7) // 8])
        )
    values = np.full((len(fields), n_points), np.nan)
    for (count, width, bitmap), group in fields_by_layout.items():
        mask = (
            slice(None)
            if bitmap[5] == _NO_BITMAP
            else _unpack_bits(bitmap[6:])[:n_points].view(bool)
        )
        batch_size = max(1, _UNPACK_BATCH_BITS // max(1, count * width, n_points))
        for start in range(0, len(group), batch_size):
            indices, scales, data = zip(*group[start : start + batch_size])
            bits = _unpack_bits(b"".join(data)).reshape(
                len(data), (count * width + 7) // 8 * 8
            )[:, : count * width]
            packed = (
                bits.reshape(len(data), count, width)
                @ _BIT_WEIGHTS[len(_BIT_WEIGHTS) - width :]
            )
            reference, multiplier, divisor = np.array(scales).T[:, :, None]
            values[np.ix_(indices, np.arange(n_points)[mask])] = (
                reference + packed * multiplier
            ) / divisor
    return values


def _decode_file(path: str, content: memoryview) -> list[pa.RecordBatch]:
    """Decode a file into one record batch per forecast run and grid, with one column per variable."""
    grid_coords, field_groups = {}, defaultdict(list)
    for sections in _iter_field_sections(content):
        template, category, number, time_unit, step, level, height = struct.unpack_from(
            ">7xHBB6xBIBxI", sections[4]
        )
        variable = PARAMETERS.get(
            (
                sections[0][6],
                category,
                number,
                level,
                0 if level == _GROUND_LEVEL else height,
            )
        )
        if variable is None:
            continue
        if template != 0 or time_unit != _HOURS:
            raise ValueError("not a forecast for a whole hour")
        run, grid = struct.unpack_from(">12xHBBBBB", sections[1]), bytes(sections[3])
        if grid not in grid_coords:
            grid_coords[grid] = _decode_grid_coordinates(grid)
        field_groups[run, grid].append(((step, variable), sections))
    return [
        _build_record_batch(path, datetime(*run), *grid_coords[grid], fields)
        for (run, grid), fields in field_groups.items()
    ]


def _build_record_batch(
    path: str,
    run_time: datetime,
    latitude: np.ndarray,
    longitude: np.ndarray,
    fields: list,
) -> pa.RecordBatch:
    field_keys, sections = zip(*fields)
    values_by_key = dict(zip(field_keys, _unpack_field_values(sections, len(latitude))))
    steps = list(dict.fromkeys(step for step, _ in field_keys))
    n_rows = len(steps) * len(latitude)
    missing_values = np.full(len(latitude), np.nan)
    columns = {
        "file": pa.repeat(path, n_rows),
        "error": pa.nulls(n_rows, pa.string()),
        "run_time": pa.repeat(run_time, n_rows),
        "step_hours": np.repeat(steps, len(latitude)),
        "latitude": np.tile(latitude, len(steps)),
        "longitude": np.tile(longitude, len(steps)),
    }
    for name in RAW_VARIABLES:
        values = np.concatenate(
            [values_by_key.get((step, name), missing_values) for step in steps]
        )
        columns[name] = pa.array(values, from_pandas=True)
    return pa.record_batch(columns, schema=_OUTPUT_SCHEMA)


def _decode_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            try:
                output_batches = _decode_file(path, memoryview(content.as_py()))
            except (ValueError, LookupError, OverflowError, struct.error) as error:
                output_batches = [
                    pa.RecordBatch.from_pylist(
                        [{"file": path, "error": str(error)}], _OUTPUT_SCHEMA
                    )
                ]
            yield from output_batches


def scan_grib_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively read the ``path`` and ``content`` of all files, regardless of extension, including empty ones."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(directory)
    )
    # Spark lists zero-byte files but returns no rows for them, and the listing formats URIs differently from the rows.
    listing_df = spark.createDataFrame(
        pa.table({"uri": pa.array(files_df.inputFiles(), pa.string())})
    )
    path_col = url_decode(
        replace(regexp_replace("uri", ":///", ":/"), lit("+"), lit("%2B"))
    ).alias("path")
    empty_files_df = (
        listing_df.select(path_col)
        .exceptAll(files_df.select("path"))
        .withColumn("content", lit(b""))
    )
    return files_df.select("path", "content").unionByName(empty_files_df)


def decode_grib(files_df: DataFrame) -> DataFrame:
    """Return one row per ``file``, run, step and grid cell with data, plus one ``error`` row per undecodable file."""
    decoded_df = files_df.mapInArrow(
        _decode_files, from_arrow_schema(_OUTPUT_SCHEMA, prefer_timestamp_ntz=True)
    )
    return decoded_df.dropna("all", subset=["error", *RAW_VARIABLES])
