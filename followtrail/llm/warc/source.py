"""The `warc` data source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource
from pyspark.sql.types import StructType

from followtrail.llm.warc.columns import SCHEMA
from followtrail.llm.warc.reader import WarcReader
from followtrail.llm.warc.writer import WarcWriter


class WarcDataSource(DataSource):
    """Data source for the `.warc` and `.warc.gz` files at a path, with one row per record.

    Read options: `maxPartitionBytes`; `ignoreCorruptFiles`, to read up to the first corrupt record
    of a file instead of failing; and `pushDownPredicate`, which `read_warc` enables safely.

    Write options: `compression` (gzip or none), `compressionLevel`, `maxFileBytes`, and
    `splitBytes`, the distance between the offsets at which readers can split an archive.
    """

    @classmethod
    def name(cls) -> str:
        """Return the format name."""
        return "warc"

    def schema(self) -> str:
        """Return the full schema. A reader may be given a subset of its columns."""
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        """Create a reader for the columns in `schema`."""
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        """Create an append-only writer."""
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append, or write to a new folder"
            )
        return WarcWriter(self.options)


def register_warc(spark: SparkSession) -> None:
    """Register the format with the session and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    location: str,
    *columns: str,
    where: Column | str = "true",
    **options,
) -> DataFrame:
    """Read the records at `location` that match `where`, selecting `columns` (all by default).

    Predicates on header columns are pushed down to the reader, which skips the content blocks of
    non-matching records. Spark does not prune columns for Python data sources, so list the ones
    you need: no block is decoded unless `payload` or an HTTP column is selected. Missing fields
    are null, and a directory without archives yields an empty DataFrame.
    """
    register_warc(spark)
    full_schema = StructType.fromDDL(SCHEMA)
    schema = (
        StructType([full_schema[name] for name in columns]) if columns else full_schema
    )
    records = spark.read.load(
        location, "warc", schema, pushDownPredicate=True, **options
    )
    # Spark 4.1 caches the filters last pushed down to a Python data source and applies them to
    # every other use of it. The generator is a pushdown barrier: later filters cannot cross it.
    return records.filter(where).select(F.inline(F.array(F.struct("*"))))


def write_warc(records: DataFrame, location: str, **options) -> None:
    """Append one record per row to the archives at `location`, without deduplicating.

    `record_type`, `record_id` and `date` are required. Other fields are omitted when null, a null
    payload is written as empty, and columns outside the source's schema are ignored.
    """
    register_warc(records.sparkSession)
    fields = [
        field for field in StructType.fromDDL(SCHEMA) if field.name in records.columns
    ]
    typed = records.select(
        *(records[field.name].cast(field.dataType) for field in fields)
    )
    typed.write.format("warc").mode("append").options(**options).save(location)
