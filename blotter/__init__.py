"""blotter: batch ingestion of incident-report records on Apache Spark.

The library reads delimited text deliveries (CSV files, or raw feed lines),
keeps the report columns a caller asks for, checks them, and writes them as
tables with save modes, partitioning, schema rules and selective replacement.
Every step is a Spark DataFrame plan: the rows stay on the executors and the
driver only sees counts and file listings.

Subpackages:

- ``sources``: the CSV reader, storage locations and the feed-line record cutter.
- ``sinks``: the table writer and reader (Parquet directories or Delta tables).
- ``operators``: projection, counts, deduplication, latest-version and merges.
- ``functions``: column expressions for validation and request settings.
- ``plans``: whole load jobs built from the pieces above.
- ``streaming``: continuous CSV ingest and continuous case-update merging.
"""

from blotter.errors import (
    BlotterError,
    InputNotFoundError,
    NoSchemaError,
    ReplaceWhereViolation,
    SchemaMismatchError,
    TableExistsError,
    UnsupportedOptionError,
)

__all__ = [
    "BlotterError",
    "InputNotFoundError",
    "NoSchemaError",
    "ReplaceWhereViolation",
    "SchemaMismatchError",
    "TableExistsError",
    "UnsupportedOptionError",
]
