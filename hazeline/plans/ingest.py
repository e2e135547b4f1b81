"""Queries that ingest CSV and JSON input and validate the station register and edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.graph.network import summarise_edge_pairs, with_edge_status
from hazeline.operators.register import with_validation_errors
from hazeline.plans.inputs import resolve_output_dir
from hazeline.plans.shared_sql import parsed_time_sql
from hazeline.sources import tables
from hazeline.sources.csv_files import write_csv
from hazeline.sources.csv_lines import parse_lines, with_validation_status
from hazeline.sources.json_messages import parse_messages
from hazeline.sources.schemas import VALUE_COLUMNS
from hazeline.sources.stored import write_parquet

_DOUBLE_FIELD_POSITIONS = {
    "co2": 4,
    "pm25": 5,
    "noise_db": 6,
    "humidity": 7,
    "temp_c": 8,
}
_INT_FIELD_POSITIONS = {"passenger_traffic": 9, "is_holiday": 10, "event_level": 11}
_NUMERIC_FIELD_POSITIONS = _DOUBLE_FIELD_POSITIONS | _INT_FIELD_POSITIONS

_CSV_NUMERIC_CASTS = ", ".join(
    [
        f"try_cast(f[{pos}] AS DOUBLE) AS {name}"
        for name, pos in _DOUBLE_FIELD_POSITIONS.items()
    ]
    + [
        f"if(f[{pos}] SIMILAR TO '[+-]?[0-9]+', try_cast(f[{pos}] AS INT), NULL) AS {name}"
        for name, pos in _INT_FIELD_POSITIONS.items()
    ]
)

FEED_CTE = rf"""split_lines AS (
    SELECT *,
        [nullif(trim(field, '"'), '') FOR field IN regexp_extract_all(raw_line || ',', '("[^"]*"|[^,]*),', 1)] AS f
    FROM feed_lines WHERE regexp_matches(raw_line, '\S') AND NOT starts_with(raw_line, 'timestamp,')),
feed AS (
    SELECT *, {parsed_time_sql("f[1]")} AS ts, f[2] AS station_id, f[3] AS line_id, {_CSV_NUMERIC_CASTS} FROM split_lines)"""

TYPED_FEED_SQL = f"WITH {FEED_CTE} SELECT line_seq, ts, station_id, {', '.join(VALUE_COLUMNS)} FROM feed"


def read_csv_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV feed permissively into typed readings, setting malformed fields to null."""
    return parse_lines(tables.feed_lines(spark, data_dir)).select(
        "line_seq", "ts", "station_id", *VALUE_COLUMNS
    )


_CSV_ERROR_CONDITION = " OR ".join(
    f"(f[{pos}] IS NOT NULL AND {name} IS NULL)"
    for name, pos in _NUMERIC_FIELD_POSITIONS.items()
)

REJECTED_LINES_SQL = f"""WITH {FEED_CTE}
SELECT line_seq, file_name,
    CASE WHEN len(f) <> 11 THEN 'field_count'
         WHEN {_CSV_ERROR_CONDITION} THEN 'bad_number'
         WHEN ts IS NULL THEN 'bad_timestamp'
         WHEN station_id IS NULL THEN 'no_station' END AS reason,
    raw_line
FROM feed WHERE reason IS NOT NULL"""


def csv_feed_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the CSV feed strictly, so that misaligned fields are not accepted, and return the rejected lines.

    Writes the typed readings to the ``lines/verdict=accepted`` partition and the rejected lines, with their
    reasons, to ``lines/verdict=quarantine`` in a single pass.
    """
    validated_lines = with_validation_status(
        parse_lines(tables.feed_lines(spark, data_dir))
    )
    written_lines = write_parquet(
        validated_lines, f"{resolve_output_dir(spark, out_dir)}/lines", ["verdict"]
    )
    return written_lines.filter("verdict = 'quarantine'").select(
        "line_seq", "file_name", "reason", "raw_line"
    )


_JSON_ERROR_CONDITION = " OR ".join(
    [
        f"json_type(j, '{name}') NOT IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')"
        for name in _DOUBLE_FIELD_POSITIONS
    ]
    + [
        f"json_type(j, '{name}') NOT IN ('NULL', 'BIGINT', 'UBIGINT')"
        for name in _INT_FIELD_POSITIONS
    ]
    + [
        f"try_cast(j ->> '{name}' AS HUGEINT) NOT BETWEEN -2147483648 AND 2147483647"
        for name in _INT_FIELD_POSITIONS
    ]
)

UPLOADS_CTE = f"""messages AS (
    SELECT upload_id, CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' OR {_JSON_ERROR_CONDITION} THEN NULL ELSE j END AS sound
    FROM (SELECT DISTINCT upload_id, try_cast(payload AS JSON) AS j FROM json_uploads)),
uploads AS (
    SELECT upload_id, sound IS NULL AS is_corrupt, {parsed_time_sql("(sound ->> 'timestamp')")} AS ts,
        sound ->> 'station_id' AS station_id, sound ->> 'line_id' AS line_id,
        {", ".join(f"(sound ->> '{name}')::{'INT' if name in _INT_FIELD_POSITIONS else 'DOUBLE'} AS {name}" for name in _NUMERIC_FIELD_POSITIONS)}
    FROM messages)"""

TYPED_UPLOADS_SQL = f"WITH {UPLOADS_CTE} SELECT * FROM uploads"


def read_json_uploads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse JSON uploads into deduplicated, typed readings and flag corrupt records.

    Writes all records to the ``uploads`` directory and the corrupt payloads to ``quarantine``.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    parsed = parse_messages(tables.json_uploads(spark, data_dir))
    deduplicated = parsed.withColumn(
        "payload", F.expr("if(is_corrupt, payload, NULL)")
    ).distinct()
    uploads = write_parquet(deduplicated, f"{out_dir}/uploads")
    write_parquet(
        uploads.filter("is_corrupt").select("upload_id", "payload"),
        f"{out_dir}/quarantine",
    )
    return uploads.drop("payload")


REGISTER_PROBLEMS_SQL = """
SELECT *, CASE
    WHEN name IS NULL OR lat IS NULL OR lon IS NULL OR zone IS NULL OR transport_type IS NULL
        OR isnan(lat) OR isnan(lon) THEN 'missing_value'
    WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'bad_position' END AS problem
FROM stations"""


def load_station_register(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the station register as CSV to ``stations``, read it back, and report validation errors in ``problem``."""
    return with_validation_errors(
        write_csv(
            tables.stations(spark, data_dir),
            f"{resolve_output_dir(spark, out_dir)}/stations",
        )
    )


EDGE_PAIRS_SQL = """
SELECT src_station_id, dst_station_id, count(*) AS edge_rows,
    CASE WHEN src_station_id IS NULL OR dst_station_id IS NULL THEN 'missing_end'
         WHEN src_station_id IN (SELECT station_id FROM stations)
            AND dst_station_id IN (SELECT station_id FROM stations) THEN 'valid'
         ELSE 'unknown_end' END AS status,
    EXISTS (
        SELECT 1 FROM station_edges back
        WHERE back.src_station_id = edge.dst_station_id AND back.dst_station_id = edge.src_station_id) AS two_way
FROM station_edges edge GROUP BY src_station_id, dst_station_id"""


def validate_edges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each distinct edge's row count, whether both endpoints are registered, and whether it is bidirectional.

    Writes valid edge rows to the ``valid`` directory and invalid rows, with their status, to ``quarantine``.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    edges = tables.station_edges(spark, data_dir)
    stations = tables.stations(spark, data_dir)
    edges_with_status = with_edge_status(edges, stations)
    write_parquet(
        edges_with_status.filter("status = 'valid'").drop("status"), f"{out_dir}/valid"
    )
    write_parquet(
        edges_with_status.filter("status <> 'valid'"), f"{out_dir}/quarantine"
    )
    return summarise_edge_pairs(edges, stations)
