"""Table descriptions, run parameters and errors.

A :class:`HistorySpec` says everything the load needs to know about one
table: its name, the key columns, the version token, the payload and the
names of the system columns.  Every operator takes a spec, so the same code
loads any table (no table-specific code anywhere in the library).

A :class:`Run` carries what one load stamps on rows: the batch id, the run
clock and the pipeline ids.  The clock is read once, so every row stamped by
one run carries the same instant.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import types as T

# Validity end of an open version.
OPEN_END = "9999-12-31 00:00:00"

# Gap between the end of a closed version and the run that closed it:
# the clock minus 0.00000005 of a day, which is 4,320 microseconds.
CLOSE_GAP_MICROS = 4320

# Values written to sys_updated_by by the three kinds of change.
INSERT_LABEL = "CTAS Insert"
UPDATE_LABEL = "CTAS Update"
DELETE_LABEL = "CTAS Delete"

# Audit labels of landed rows, as written to the load log's count_desc.
NEW_ROW = "CTAS New Row"
NO_CHANGE = "CTAS No Change"
DUPLICATE = "Duplicate In External Files"
DELETED = "Deleted From Source"
AUDIT_LABELS = (NEW_ROW, NO_CHANGE, DUPLICATE, DELETED)

# Lineage columns carried by landing and history, in table order.
LINEAGE_COLUMNS = (
    "sys_file_name",
    "sys_file_dt",
    "sys_environment_name",
    "sys_source_system_name",
    "sys_table_name",
    "sys_extract_job_name",
)

LINEAGE_FIELDS = (
    T.StructField("sys_file_name", T.StringType()),
    T.StructField("sys_file_dt", T.TimestampNTZType()),
    T.StructField("sys_environment_name", T.StringType()),
    T.StructField("sys_source_system_name", T.StringType()),
    T.StructField("sys_table_name", T.StringType()),
    T.StructField("sys_extract_job_name", T.StringType()),
)

# Version columns that history adds after payload and lineage.
VERSION_FIELDS = (
    T.StructField("sys_effective_from_dt", T.TimestampNTZType()),
    T.StructField("sys_effective_to_dt", T.TimestampNTZType()),
    T.StructField("sys_current_ind", T.IntegerType()),
    T.StructField("sys_source_deleted_ind", T.IntegerType()),
    T.StructField("sys_inserted_dt", T.TimestampNTZType()),
    T.StructField("sys_inserted_by", T.StringType()),
    T.StructField("sys_updated_dt", T.TimestampNTZType()),
    T.StructField("sys_updated_by", T.StringType()),
)

RUN_ID_FIELD = T.StructField("sys_extract_run_id", T.StringType())
RANK_COLUMN = "key_sequence_num"

# Columns of the shared load log, in order.
LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("dest_file_name", T.StringType()),
        T.StructField("environment_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("source_system_name", T.StringType()),
        T.StructField("count_desc", T.StringType()),
        T.StructField("total_rows", T.LongType()),
        T.StructField("sys_inserted_dt", T.TimestampNTZType()),
        T.StructField("sys_inserted_by", T.StringType()),
        T.StructField("parent_pipeline_run_id", T.StringType()),
    ]
)

# Columns that identify a group of audit counts.
COUNT_GROUP = (
    "sys_file_name",
    "sys_environment_name",
    "sys_table_name",
    "sys_source_system_name",
)


class LoadError(Exception):
    """Base class of the errors a load raises."""


class MissingHistoryError(LoadError):
    """The history table does not exist; the load never creates it."""


class DuplicateKeyError(LoadError):
    """The merged history has a key with more than one current version."""


class CountMismatchError(LoadError):
    """Rows landed per file differ from the rows the run logged."""


class SchemaMismatchError(LoadError):
    """A landed file lacks a declared column or stores another type."""


@dataclass(frozen=True)
class HistorySpec:
    """Description of one history table.

    ``payload`` is the list of payload fields in table order; it must hold the
    primary key and the version token.  ``key`` is the primary key; the entity
    key K is the primary key plus the environment column.  Ranking, merging
    and auditing work on K whatever its width, but both delete feeds name a
    deleted row by one ``record_key``, so a load with deletes needs a
    single-column key (:attr:`primary_key` raises otherwise).
    """

    table: str
    key: tuple[str, ...]
    payload: tuple[T.StructField, ...]
    version: str = "ts"
    environment: str = "sys_environment_name"
    file_name: str = "sys_file_name"
    file_dt: str = "sys_file_dt"
    run_id: str = "sys_extract_run_id"
    buckets: int = 16

    def __post_init__(self) -> None:
        names = [f.name for f in self.payload]
        for col in (*self.key, self.version):
            if col not in names:
                raise ValueError(f"{col} must be a payload column of {self.table}")

    @property
    def entity_key(self) -> list[str]:
        """K: primary key columns plus the environment."""
        return [*self.key, self.environment]

    @property
    def primary_key(self) -> str:
        """The single primary key column (for feeds keyed by one column)."""
        if len(self.key) != 1:
            raise ValueError(f"{self.table} has a composite key {self.key}")
        return self.key[0]

    @property
    def payload_columns(self) -> list[str]:
        return [f.name for f in self.payload]

    @property
    def landing_schema(self) -> T.StructType:
        return T.StructType([*self.payload, *LINEAGE_FIELDS, RUN_ID_FIELD])

    @property
    def history_schema(self) -> T.StructType:
        return T.StructType([*self.payload, *LINEAGE_FIELDS, *VERSION_FIELDS])

    @property
    def landing_columns(self) -> list[str]:
        return self.landing_schema.fieldNames()

    @property
    def history_columns(self) -> list[str]:
        return self.history_schema.fieldNames()

    @property
    def carried_columns(self) -> list[str]:
        """Payload and lineage: copied from a landed row into its version."""
        return [*self.payload_columns, *LINEAGE_COLUMNS]

    def work_table(self, role: str) -> str:
        """Name of one of the load's four work tables."""
        suffix = {
            "ranked": "_incr_work",
            "deletes": "_deletes_work",
            "history": "_hist_work",
            "counts": "_qa_counts_work",
        }[role]
        return f"{self.table}{suffix}"

    @property
    def work_tables(self) -> list[str]:
        return [self.work_table(r) for r in ("ranked", "deletes", "history", "counts")]


def _text(ts: str | _dt.datetime) -> str:
    if isinstance(ts, _dt.datetime):
        return ts.strftime("%Y-%m-%d %H:%M:%S.%f")
    return ts


@dataclass(frozen=True)
class Run:
    """Parameters of one load run.

    ``clock`` is the run clock as text (``YYYY-MM-DD HH:MM:SS[.ffffff]``); it
    becomes a TIMESTAMP_NTZ literal, so the session time zone never shifts it.
    """

    batch_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    clock: str = field(
        default_factory=lambda: _text(_dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))
    )
    pipeline_run_id: str | None = None
    parent_pipeline_run_id: str | None = None
    close_gap_micros: int = CLOSE_GAP_MICROS

    def __post_init__(self) -> None:
        object.__setattr__(self, "clock", _text(self.clock))

    @property
    def clock_datetime(self) -> _dt.datetime:
        return _dt.datetime.fromisoformat(self.clock)

    @property
    def end_datetime(self) -> _dt.datetime:
        return self.clock_datetime - _dt.timedelta(microseconds=self.close_gap_micros)

    def later(self, batch_id: str, hours: float = 0, micros: int = 0) -> Run:
        """A run with another batch id and a clock shifted forward."""
        shifted = self.clock_datetime + _dt.timedelta(hours=hours, microseconds=micros)
        return Run(
            batch_id=batch_id,
            clock=_text(shifted),
            pipeline_run_id=self.pipeline_run_id,
            parent_pipeline_run_id=self.parent_pipeline_run_id,
            close_gap_micros=self.close_gap_micros,
        )
