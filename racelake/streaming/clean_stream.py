"""The cleaning flow as a restartable stream from the raw results table.

The stream applies the same parse and row rules as the batch job, then a
streaming ``dropDuplicates`` on the result identity. Its state holds every
identity seen, so a repeat arriving in a later file, a later run or after a
restart is dropped. The state is never evicted: a watermark on the event
date would discard historical backfills, which land at any time. It therefore
has to be on disk, and the stream doesn't start without the RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from racelake.operators.cleaning import apply_row_rules, dedupe_results
from racelake.operators.parsing import parse_results
from racelake.settings import CLEAN_COLUMNS, DEFAULT_RULES, RAW_RESULT_DDL, CleaningRules
from racelake.streaming.ingest import FILES_PER_BATCH, RunStats, run_available


def clean_stream(raw_stream: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Parse, filter and deduplicate a stream of raw result rows."""
    kept = apply_row_rules(parse_results(raw_stream, rules), rules).select(*CLEAN_COLUMNS)
    return dedupe_results(kept)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def require_disk_state(spark: SparkSession) -> None:
    """Raise ValueError if streaming state would be held in memory."""
    if "RocksDB" not in spark.conf.get(STATE_STORE):
        raise ValueError(f"set {STATE_STORE} to {DISK_STATE_STORE}: the stream remembers every result it has seen")


def run_clean_stream(
    spark: SparkSession,
    raw_table: str,
    clean_table: str,
    checkpoint: str,
    rules: CleaningRules = DEFAULT_RULES,
    files_per_batch: int = FILES_PER_BATCH,
) -> RunStats:
    """Append the cleaned rows of newly ingested raw rows, then stop."""
    require_disk_state(spark)
    raw = (
        spark.readStream.schema(RAW_RESULT_DDL)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(raw_table)
    )
    return run_available(clean_stream(raw, rules), clean_table, checkpoint)
