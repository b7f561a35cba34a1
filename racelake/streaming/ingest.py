"""Incremental ingest of landed CSV files into raw tables.

Each table is fed by its own Structured Streaming query over a landing folder,
run with an ``availableNow`` trigger: a run processes every file not yet
recorded in the query's checkpoint and stops. The sinks are append-only tables
whose commit log makes a rerun after a failure exactly-once.

The caller gives the schema. Every file's own header says which field belongs to
which column, whatever their order. Records that don't fit go to a quarantine
table with their text, file and reason, so no row is lost and none lands in a
wrong column. Records may run across lines, so one task reads a file, in parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from racelake.settings import COUNTRY_DDL, RAW_RESULT_DDL
from racelake.sources.csv_text import BOM, NO_FIELD, column_name, fits, relative_path

# Files per micro-batch: a backlog (first load, or a stream that was stopped
# for a while) is taken in several bounded batches within one run instead of
# one batch of every waiting file. Every file is still read in that run.
FILES_PER_BATCH = 1000

# A stream lists its folder several times in a run, by default with a task for
# each subfolder. With thousands of them, starting these tasks takes longer than
# reading the files.
LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS = 32

# Texts that fit a type for certain. Nearly all values are such, and only records
# with others are held against the types one by one.
PLAIN = {"int": r"^-?[0-9]{1,9}$", "bigint": r"^-?[0-9]{1,18}$", "double": r"^-?[0-9]{1,15}(\.[0-9]{1,15})?$"}


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Share the listing of folders between few tasks while the block runs."""
    before = spark.conf.get(LISTING_PARALLELISM)
    spark.conf.set(LISTING_PARALLELISM, str(min(int(before), LISTING_TASKS)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_PARALLELISM, before)


@dataclass(frozen=True)
class RunStats:
    """What one availableNow run did."""

    batches: int
    input_rows: int


def _plain(fields: list[pa.Array], types: list[str]) -> pa.Array:
    """Whether all fields of a record fit their types for certain."""
    plain = pa.repeat(True, len(fields[0]))
    for field, data_type in zip(fields, types, strict=True):
        if data_type in PLAIN:
            plain = pc.and_(plain, pc.fill_null(pc.match_substring_regex(field, PLAIN[data_type]), True))
        elif data_type != "string":
            plain = pc.and_(plain, pc.is_null(field))
    return plain


def _bind(batches: Iterator[pa.RecordBatch], types: dict[str, str], folder: str, faults_only: bool = False) -> Iterator[pa.RecordBatch]:
    """Put the fields of each file in the order of the columns, by its header.

    Rows come file by file, each in its order, with fields f0, f1, ... and the
    file's URI, which becomes its path below the folder. Headers are left out,
    repeated ones too. In a file whose header doesn't name the columns every row
    has the reason "header".

    The column plain says which records fit the types for certain. With
    faults_only these are left out, and the others come with their fields as
    landed.
    """
    columns = list(types)
    file, order, header = None, None, []
    for batch in batches:
        runs, start = pc.run_end_encode(batch.column("file")), 0
        for end, name in zip(runs.run_ends.to_pylist(), runs.values.to_pylist(), strict=True):
            part = batch.slice(start, end - start)
            start = end
            fields = landed = [part.column(f"f{i}") for i in range(len(columns))]
            if name != file:
                file, header = name, [f[0].as_py() for f in fields]
                names = [column_name((h or "").removeprefix(BOM)) for h in header]
                order = [names.index(c) for c in columns] if sorted(names) == sorted(columns) else None
                same = pa.array([order is not None] + [False] * (part.num_rows - 1))
            else:
                same = pa.repeat(False, part.num_rows)
            reason = part.column("reason")
            if order is None:
                fields, reason = [pa.nulls(part.num_rows, pa.string())] * len(columns), pa.repeat("header", part.num_rows)
            else:
                again = pc.fill_null(pc.equal(fields[0], header[0]), False)
                for field, value in zip(fields[1:], header[1:], strict=True):
                    again = pc.and_(again, pc.fill_null(pc.equal(field, value), False))
                same, fields = pc.or_(same, again), [fields[i] for i in order]
            below = pa.repeat(relative_path(name, folder), part.num_rows)
            plain, keep = _plain(fields, list(types.values())), pc.invert(same)
            out = {**dict(zip(columns, fields, strict=True)), "file_name": below, "text": part.column("text"), "reason": reason, "plain": plain}
            if faults_only:
                keep = pc.and_(keep, pc.or_(pc.invert(plain), pc.is_valid(reason)))
                out["landed"] = pa.StructArray.from_arrays(landed, names=[f"f{i}" for i in range(len(columns))])
            yield pa.RecordBatch.from_pydict(out).filter(keep)


def landed_records(spark: SparkSession, folder: str, schema_ddl: str, files_per_batch: int = FILES_PER_BATCH, faults_only: bool = False) -> DataFrame:
    """A stream of all records of the CSV files under a folder, or of those that
    can't be stored.

    It has the columns of the schema as text, file_name, and the reason why the
    record can't be stored: "header" if the file's header doesn't name the
    columns, "fields" for a wrong number of fields, "values" if one doesn't fit
    its column's type, otherwise NULL. An empty field is NULL, other text stays
    as it is, but for line breaks in a field, which become line feeds. text is the
    record's own if only faults are asked for, otherwise NULL.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = [f"f{i}" for i in range(len(schema))]
    read = (
        spark.readStream.schema(", ".join(f"{f} string" for f in [*fields, "_malformed"]))
        .option("maxFilesPerTrigger", files_per_batch)
        .option("multiLine", "true")
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("nullValue", NO_FIELD)  # keeps quoted empty texts apart from empty fields
        .option("recursiveFileLookup", "true")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_malformed")
        .csv(folder)
    )
    text = F.col("_malformed") if faults_only else F.lit(None).cast("string")
    rows = read.select(*fields, F.col("_metadata.file_path").alias("file"), text.alias("text"), F.when(F.col("_malformed").isNotNull(), "fields").alias("reason"))
    types = {f.name: f.dataType.simpleString() for f in schema}

    def bind(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _bind(batches, types, folder, faults_only)

    bound_ddl = ", ".join(f"`{c}` string" for c in [*types, "file_name", "text", "reason"]) + ", plain boolean"
    if faults_only:
        bound_ddl += f", landed struct<{', '.join(f'{f}: string' for f in fields)}>"
    bound = rows.mapInArrow(bind, bound_ddl)
    misfit = F.lit(False)
    for name, data_type in types.items():
        misfit = misfit | ~fits(F.col(name), data_type)
    records = bound.withColumn("reason", F.coalesce("reason", F.when(~F.col("plain") & misfit, "values")))
    if faults_only:
        records = records.where(F.col("reason").isNotNull()).withColumn("text", F.coalesce("text", F.to_csv("landed", {"escape": '"'})))
    return records.select(*(f"`{c}`" for c in types), "file_name", "text", "reason")


def good_records(records: DataFrame, schema_ddl: str) -> DataFrame:
    """The records that fit the schema, in its types, and file_name."""
    typed = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema_ddl)]
    return records.where(F.col("reason").isNull()).select(*typed, "file_name")


def quarantined_records(records: DataFrame) -> DataFrame:
    """The others: text, file_name and reason."""
    return records.where(F.col("reason").isNotNull()).select("text", "file_name", "reason")


def finish(query: StreamingQuery) -> RunStats:
    """Wait until an availableNow run has taken everything that was there.

    Its rows are those observed as "taken" if the stream has such a metric,
    otherwise those read.
    """
    rows, ended = {}, False
    while not ended:  # looks again and again, as Spark keeps the latest batches only
        ended = query.awaitTermination(2)
        for batch in query.recentProgress:
            taken = batch.observedMetrics.get("taken")
            rows[batch.batchId] = taken["rows"] if taken else batch.numInputRows
    return RunStats(batches=len(rows), input_rows=sum(rows.values()))


def _start(stream: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return writer.outputMode("append").trigger(availableNow=True).start(table_path)


def run_available(stream: DataFrame, table_path: str, checkpoint: str) -> RunStats:
    """Append everything new in ``stream`` to a Parquet table, then stop.

    Progress lives in ``checkpoint``: a later run (or a restart after a
    failure) resumes where the last committed batch ended.
    """
    return finish(_start(stream, table_path, checkpoint))


def _ingest(spark: SparkSession, landing: str, schema_ddl: str, table_path: str, checkpoint: str) -> RunStats:
    with few_listing_tasks(spark):
        good = good_records(landed_records(spark, landing, schema_ddl), schema_ddl).drop("file_name")
        faults = quarantined_records(landed_records(spark, landing, schema_ddl, faults_only=True))
        kept = _start(good.observe("taken", F.count("*").alias("rows")), table_path, checkpoint)
        others = _start(faults, f"{table_path}_quarantine", f"{checkpoint}_quarantine")
        try:
            return finish(kept)
        finally:
            finish(others)


def ingest_results(
    spark: SparkSession, landing: str, table_path: str, checkpoint: str
) -> RunStats:
    """Append newly landed result files to the raw results table, and records
    that don't fit to a table of the same path with ``_quarantine`` after it."""
    return _ingest(spark, landing, RAW_RESULT_DDL, table_path, checkpoint)


def ingest_countries(
    spark: SparkSession, landing: str, table_path: str, checkpoint: str
) -> RunStats:
    """Append newly landed country lookup files to the raw countries table, as
    ``ingest_results`` does."""
    return _ingest(spark, landing, COUNTRY_DDL, table_path, checkpoint)
