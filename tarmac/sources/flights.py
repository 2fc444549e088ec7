"""Reading and cleaning delivered flight records.

Carriers deliver monthly CSV files in which every cell is text.  The loader keeps
them as ``flight_records`` rows (the file's 21 columns plus ``source_file`` and
``loaded_at``).  :func:`clean_flights` turns those rows into the typed table every
dashboard query starts from; the rule is the same for the folder reader and the
stored table, and it never raises on dirty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import functions as fx
from tarmac.schema import CLEAN_COLUMNS, FILE_COLUMNS, FILE_SCHEMA, MEASURES, RECORD_COLUMNS, RECORD_SCHEMA
from tarmac.session import stage

FLIGHT_RECORDS = "flight_records"
#: How delivered files are written: a header, doubled quotes, and load times to the microsecond.
CSV_FORMAT = {"header": True, "escape": '"', "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
#: Delivered rows take about 15 bytes each as Parquet and 30 times as much in memory, where a job sorts or groups whole
#: rows: Spark's usual split of 128 MB would need 4 GB for one task, or spill.
SPLIT_BYTES = 16 << 20
SHUFFLE_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
#: Shuffled whole rows take about 7 times as much as stored ones, so a split's rows go to this many partitions of 30 MB.
#: Adaptive execution merges those that turn out small.
PARTITIONS_PER_SPLIT = 4


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def bound_splits(spark: SparkSession) -> None:
    """Have stored tables read in splits of SPLIT_BYTES, unless the session has a bound of its own.

    The bound is a setting of the session, read when a result is computed, so it stays set afterwards.
    """
    if spark.conf.get(SPLIT_SETTING, None) is None:
        spark.conf.set(SPLIT_SETTING, str(SPLIT_BYTES))


def spread_shuffles(spark: SparkSession, table: str) -> None:
    """Have shuffles start with enough partitions for the rows of ``table``, so that none outgrows a task's memory.

    The number is only ever raised, and like the bound on splits it stays set for the session.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table)
    size = path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength()
    needed = PARTITIONS_PER_SPLIT * -(-size // SPLIT_BYTES)
    if needed > int(spark.conf.get(SHUFFLE_SETTING, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(SHUFFLE_SETTING, str(needed))


def read_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ``flight_records`` table of a data folder, as delivered (text cells)."""
    bound_splits(spark)
    table = table_path(data_dir, FLIGHT_RECORDS)
    records = spark.read.parquet(table).select(*RECORD_COLUMNS)
    spread_shuffles(spark, table)
    return records


def read_block_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ``block_times`` table: gate and runway times from the aircraft's own clock."""
    return spark.read.parquet(table_path(data_dir, "block_times"))


def read_flight_files(spark: SparkSession, folder: str, glob: str = "*.{csv,csv.gz}", with_load: bool = False, infer_types: bool = False) -> DataFrame:
    """Every delivered carrier file under ``folder`` as ``flight_records`` rows.

    Files are bound by header name, not position: a file whose header differs from
    the expected columns fails the read.  They may be compressed with gzip.  Files not matching
    ``glob`` (reports, HTML pages) are ignored.  A missing folder raises Spark's ``PATH_NOT_FOUND`` error.
    ``source_file`` is the file's path and ``loaded_at`` its modification time, unless the
    files carry both themselves (``with_load``).  Cells are text; with ``infer_types`` an extra pass over all files
    lets Spark choose the type of each column from its values.
    """
    schema = RECORD_SCHEMA if with_load else FILE_SCHEMA
    reader = spark.read.format("csv").options(**CSV_FORMAT)
    raw = (
        (reader.option("inferSchema", True) if infer_types else reader.schema(schema))
        .option("enforceSchema", False)
        .option("columnPruning", False)  # else a read of few columns checks only their names
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .option("mode", "PERMISSIVE")
        .load(folder)
    )
    expected = RECORD_COLUMNS if with_load else FILE_COLUMNS
    if raw.columns != list(expected):  # inferred from a header that all files share
        raise ValueError(f"the files' header is {raw.columns}, not {expected}")
    if with_load:
        return raw
    return raw.select(
        *FILE_COLUMNS,
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("loaded_at"),
    )


def clean_flights(records: DataFrame, extra: bool = False) -> DataFrame:
    """Typed flight rows, one per delivered row; nothing is dropped, merged or fixed.

    ``flight_date`` reads ``yyyy-MM-dd`` or ``MM/dd/yyyy``; ``flight_number`` reads
    digits-only text; the ten measures read decimal text truncated toward zero.  Codes
    stay as stored (case and spaces kept).  With ``extra`` the scheduled times and the
    cancellation code ride along for the jobs that need them; unused columns are
    pruned from the scan by the optimizer.
    """
    cols = [
        fx.flight_date("FlightDate").alias("flight_date"),
        F.col("Reporting_Airline").alias("airline"),
        F.col("Tail_Number").alias("tail_number"),
        fx.flight_number("Flight_Number_Reporting_Airline").alias("flight_number"),
        F.col("Origin").alias("origin"),
        F.col("Dest").alias("dest"),
    ]
    cols += [fx.whole_number(src).alias(dst) for src, dst in MEASURES.items()]
    cols += [F.col("source_file"), F.col("loaded_at")]
    if extra:
        cols += [
            F.col("CRSDepTime").alias("crs_dep_time"),
            F.col("CRSArrTime").alias("crs_arr_time"),
            F.col("CancellationCode").alias("cancellation_code"),
        ]
    out = records.select(*cols)
    return out if extra else out.select(*CLEAN_COLUMNS)


def inferred_flight_schema(flights: DataFrame) -> DataFrame:
    """column_name and type of each column, for flight files read with ``infer_types``."""
    types = [(field.name, field.dataType.simpleString()) for field in flights.schema]
    return flights.sparkSession.createDataFrame(types, "column_name string, type string")


def cache_flights(flights: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep the cleaned table, or the named columns of it, for several queries, so that files are read and cleaned once.

    The copy lies in the shared folder, so lost executors cost nothing, and each query reads only its columns.
    """
    return stage(flights.select(*columns) if columns else flights, "cleaned-flights")


def load_flights(spark: SparkSession, data_dir: str, extra: bool = False) -> DataFrame:
    """Cleaned rows of the data folder's ``flight_records`` table."""
    return clean_flights(read_flight_records(spark, data_dir), extra=extra)


# DuckDB text of the same cleaning rule, used by the tests as an independent oracle.
# It reads the ``flight_records`` view and yields the cleaned columns plus the extras.
CLEAN_FLIGHTS_SQL = r"""
SELECT
  CASE
    WHEN regexp_full_match(FlightDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      THEN CAST(try_strptime(FlightDate, '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(FlightDate, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
      THEN CAST(try_strptime(FlightDate, '%m/%d/%Y') AS DATE)
  END AS flight_date,
  Reporting_Airline AS airline,
  Tail_Number AS tail_number,
  CASE WHEN regexp_full_match(Flight_Number_Reporting_Airline, '[0-9]+')
    THEN try_cast(Flight_Number_Reporting_Airline AS INTEGER) END AS flight_number,
  Origin AS origin,
  Dest AS dest,
  {measures},
  source_file,
  loaded_at,
  CRSDepTime AS crs_dep_time,
  CRSArrTime AS crs_arr_time,
  CancellationCode AS cancellation_code,
  flight_records AS delivered
FROM flight_records
""".replace(
    "{measures}",
    ",\n  ".join(
        f"CASE WHEN regexp_full_match({src}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN try_cast(trunc(try_cast({src} AS DOUBLE)) AS INTEGER) END AS {dst}"
        for src, dst in MEASURES.items()
    ),
)


def over_clean_flights(sql: str) -> str:
    """Prefix DuckDB SQL with the cleaned ``flights`` view (merging a leading WITH)."""
    body = sql.lstrip()
    if body[:5].upper() == "WITH ":
        return f"WITH flights AS ({CLEAN_FLIGHTS_SQL}),\n{body[5:]}"
    return f"WITH flights AS ({CLEAN_FLIGHTS_SQL})\n{body}"


CLEAN_FLIGHTS_ORACLE_SQL = over_clean_flights("SELECT " + ", ".join(CLEAN_COLUMNS) + " FROM flights")
