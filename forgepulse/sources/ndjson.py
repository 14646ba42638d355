"""Read and write flattened events as gzip-compressed NDJSON.

Payloads are embedded as raw JSON to preserve number formatting and escapes. An invalid payload is
written as a JSON string, so its row is never dropped. A JSON null is indistinguishable from a
missing payload and is read back as one.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    isnull,
    lit,
    raise_error,
    regexp_replace,
    replace,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from forgepulse import schemas
from forgepulse.functions.documents import (
    with_pushdown_barrier,
    is_json_value,
    extract_raw_json_field,
    parse_object,
)

JSON_OPTIONS = {
    "compression": "gzip",
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def export_ndjson(events: DataFrame, folder: str) -> None:
    """Write events to a new folder, one JSON object with all ten columns per line."""
    flagged = events.withColumn(
        "is_json", with_pushdown_barrier(is_json_value(col("payload")))
    )
    # In valid JSON, an unescaped line break can only be whitespace, so it is safe to replace.
    payload_json = when(
        col("is_json"), regexp_replace("payload", r"[\r\n]", " ")
    ).otherwise("null")
    records = flagged.withColumns(
        {"nested": payload_json, "payload": when(~col("is_json"), col("payload"))}
    )
    record_json = to_json(struct(*schemas.EVENT_COLUMNS), JSON_OPTIONS)
    line = replace(
        record_json, lit('"payload":null'), concat(lit('"payload":'), "nested")
    )
    records.select(line).write.text(folder, compression="gzip")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read each exported line with its ten fields and an ``is_malformed`` flag. Timestamps are not validated."""
    line_text = col("line_text")
    fields = {name: col(f"record.{name}") for name in schemas.EVENT_COLUMNS}
    fields["payload"] = extract_raw_json_field(line_text, "payload", fields["payload"])
    return (
        spark.read.text(folder, recursiveFileLookup=True)
        .selectExpr(
            "monotonically_increasing_id() AS line_id",
            "_metadata.file_path AS file_name",
            "value AS line_text",
        )
        .withColumn(
            "record",
            with_pushdown_barrier(parse_object(line_text, schemas.FLAT_RECORDS)),
        )
        .withColumns({**fields, "is_malformed": isnull("record")})
        .drop("record")
    )


def read_ndjson(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export with the fact table's schema, failing on any line that does not conform."""
    schema = StructType.fromDDL(schemas.EVENTS)
    typed_cols = {
        field.name: col(field.name).try_cast(field.dataType) for field in schema
    }
    is_invalid = reduce(
        or_, (typed_cols[name].isNull() for name in schemas.REQUIRED_COLUMNS)
    )
    schema_error = raise_error(
        concat(lit("A line does not fit the schema in "), "file_name")
    )
    validated = read_records(spark, folder).filter(
        when(is_invalid, schema_error).isNull()
    )
    return validated.withColumns(typed_cols).select(schemas.EVENT_COLUMNS)
