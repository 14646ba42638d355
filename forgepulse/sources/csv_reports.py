"""Export reports as UTF-8 CSV with a header, each in a subfolder named after the report.

Each report is a managed table located in the output folder, so it is overwritten through a table
command and Spark rejects a subfolder that already contains unrelated files.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame

from forgepulse.sources.warehouse import TableSpec, Warehouse

# Quotes are escaped by doubling and whitespace is preserved. Null is an empty field; an empty string is "".
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class CsvFolder:
    """The output folder for a warehouse's CSV reports."""

    def __init__(self, warehouse: Warehouse, folder: str):
        database = f"{warehouse.database}_csv_{hashlib.sha256(folder.encode()).hexdigest()[:12]}"
        self._folder = folder
        self._tables = Warehouse(warehouse.spark, database, folder)

    def deliver(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a report and return a DataFrame that reads back its CSV files."""
        schema = ", ".join(map(" ".join, df.dtypes))
        spec = TableSpec(
            name,
            "A report delivered as CSV.",
            schema,
            file_format="csv",
            options=CSV_OPTIONS,
        )
        self._tables.table(spec).replace_all(df)
        # With the default nullValue, Spark would also read "" as null.
        reader = df.sparkSession.read.options(**CSV_OPTIONS, nullValue=uuid.uuid4().hex)
        return reader.csv(f"{self._folder}/{name}", schema)
