"""The two tables of the ``fin_core`` source system and how to read its folder.

A data folder holds one Parquet file per table: the landing tables
``account_incr`` and ``contact_incr``, the histories ``account_hist`` and
``contact_hist``, the delete feeds ``delete_feed``, ``sync_log`` and
``table_ids``, and the shared ``load_log``.  Nothing here is specific to one
table beyond these descriptions; every job takes a :class:`HistorySpec`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from histloom.plans.load import DeleteSources
from histloom.sources.landing import read_landing
from histloom.spec import LOAD_LOG_SCHEMA, HistorySpec, Run

_S, _L, _I, _B = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType()
_D, _DEC = T.DateType(), T.DecimalType(18, 2)

ACCOUNT = HistorySpec(
    table="account",
    key=("account_id",),
    payload=(
        T.StructField("account_id", _L),
        T.StructField("account_number", _S),
        T.StructField("account_name", _S),
        T.StructField("account_type", _S),
        T.StructField("status", _S),
        T.StructField("currency", _S),
        T.StructField("balance", _DEC),
        T.StructField("credit_limit", _DEC),
        T.StructField("branch_code", _S),
        T.StructField("owner_contact_id", _L),
        T.StructField("opened_date", _D),
        T.StructField("notes", _S),
        T.StructField("last_modified_by", _S),
        T.StructField("ts", _L),
    ),
)

CONTACT = HistorySpec(
    table="contact",
    key=("contact_id",),
    payload=(
        T.StructField("contact_id", _L),
        T.StructField("first_name", _S),
        T.StructField("last_name", _S),
        T.StructField("email", _S),
        T.StructField("phone", _S),
        T.StructField("country_code", _S),
        T.StructField("birth_date", _D),
        T.StructField("is_active", _B),
        T.StructField("marketing_opt_in", _B),
        T.StructField("address_line", _S),
        T.StructField("ts", _L),
    ),
)

SPECS = {s.table: s for s in (ACCOUNT, CONTACT)}

# The example run of the registered jobs: clock, batch id and pipeline ids.
EXAMPLE_RUN = Run(
    batch_id="b-0001",
    clock="2026-01-08 06:00:00",
    pipeline_run_id="p-0001",
    parent_pipeline_run_id="pp-0001",
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("record_key", _L),
        T.StructField("table_id", _I),
        T.StructField("sys_environment_name", _S),
        T.StructField("deleted_dt", T.TimestampNTZType()),
        T.StructField("sys_current_ind", _I),
    ]
)
SYNC_LOG_SCHEMA = T.StructType(
    [
        T.StructField("sync_id", _L),
        T.StructField("record_key", _L),
        T.StructField("table_name", _S),
        T.StructField("event_type", _I),
        T.StructField("sys_environment_name", _S),
        T.StructField("event_dt", T.TimestampNTZType()),
    ]
)
TABLE_IDS_SCHEMA = T.StructType(
    [
        T.StructField("table_id", _I),
        T.StructField("table_name", _S),
        T.StructField("sys_environment_name", _S),
    ]
)


def path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def landing_path(data_dir: str, spec: HistorySpec) -> str:
    return path(data_dir, f"{spec.table}_incr")


def history_path(data_dir: str, spec: HistorySpec) -> str:
    return path(data_dir, f"{spec.table}_hist")


def landing(spark: SparkSession, data_dir: str, spec: HistorySpec) -> DataFrame:
    """The table's landed rows, read with the declared schema."""
    return read_landing(spark, spec, [landing_path(data_dir, spec)])


def history(spark: SparkSession, data_dir: str, spec: HistorySpec) -> DataFrame:
    return spark.read.schema(spec.history_schema).parquet(history_path(data_dir, spec))


def delete_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).parquet(path(data_dir, "delete_feed"))


def sync_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(SYNC_LOG_SCHEMA).parquet(path(data_dir, "sync_log"))


def table_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(TABLE_IDS_SCHEMA).parquet(path(data_dir, "table_ids"))


def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LOAD_LOG_SCHEMA).parquet(path(data_dir, "load_log"))


def load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduler's start and end of each attempt of a load run."""
    schema = "pipeline_run_id string, attempt int, table_name string, started_dt timestamp_ntz, ended_dt timestamp_ntz"
    return spark.read.schema(schema).parquet(path(data_dir, "load_runs"))


def feeds(spark: SparkSession, data_dir: str) -> DeleteSources:
    return DeleteSources(delete_feed(spark, data_dir), table_ids(spark, data_dir), sync_log(spark, data_dir))
