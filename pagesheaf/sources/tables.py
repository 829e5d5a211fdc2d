"""Read input tables from a folder of Parquet data or from a crawl database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct, trim
from pyspark.sql.types import StructType

from pagesheaf.files import SharedPath
from pagesheaf.operators.ordering import with_position
from pagesheaf.operators.pages import prefilter_first_fetches
from pagesheaf.operators.skew import repartition_if_small
from pagesheaf.schemas import CURSOR_COLUMNS, FETCHES, SCHEMAS, STORE_COLUMNS
from pagesheaf.scratch import new_scratch_path
from pagesheaf.sources.database import COMMITS_FOLDER, Database, Replace
from pagesheaf.sources.upserts import read_current_rows

_SUFFIX = ".parquet"


class InputTables:
    """Reader for the tables at ``location``, stored as ``<table>.parquet`` files or folders, or in a database."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = SharedPath(spark, location)
        if not self._folder.exists():
            raise FileNotFoundError(f"Source not found: {location}")
        self._database = (
            Database(spark, location)
            if (self._folder / COMMITS_FOLDER).exists()
            else None
        )

    def __contains__(self, name: str) -> bool:
        return (
            self._in_database(name)
            or SharedPath(self.spark, self._location(name)).exists()
        )

    def names(self) -> list[str]:
        """Return the sorted names of the available tables."""
        parquet_tables = {
            name.removesuffix(_SUFFIX)
            for name in self._folder.names()
            if name.endswith(_SUFFIX)
        }
        database_tables = self._database.names() if self._database else []
        return sorted(
            parquet_tables.union(
                name for name in database_tables if not name.startswith("_")
            )
        )

    def read(self, name: str) -> DataFrame:
        """Read a known table with its declared schema."""
        schema = StructType.fromDDL(SCHEMAS[name])
        if self._in_database(name):
            return read_current_rows(self._database, name).to(schema)
        return (
            self.spark.read.schema(schema)
            .parquet(self._location(name))
            .select(schema.names)
        )

    def read_spread(self, name: str) -> DataFrame:
        """Like :meth:`read`, but repartition a small table to parallelize expensive per-row processing."""
        return repartition_if_small(self.read(name))

    def fetches_to_parse(self) -> DataFrame:
        """Read the fetch log for a job that parses each URL's first fetch, prefiltering some of the later fetches."""
        return prefilter_first_fetches(self.read(FETCHES))

    def discover(self, name: str) -> DataFrame:
        """Read any table, inferring the schema from its files."""
        if self._in_database(name):
            return read_current_rows(self._database, name)
        return self.spark.read.parquet(self._location(name))

    def start_database(self, root: str | None, *names: str) -> Database:
        """Open the database in ``root``, or in a new scratch folder, and copy the named tables into it.

        Existing tables are left unchanged, so that an interrupted job can be restarted.
        """
        database = Database(
            self.spark, root or new_scratch_path(self.spark, "database")
        )
        if missing := [name for name in names if name not in database.names()]:
            database.write(
                {name: build_import_change(name, self.read(name)) for name in missing}
            )
        return database

    def state(self, database: Database, name: str) -> DataFrame:
        """Read a table from ``database``, falling back to the input, so a job can rewrite it without copying it."""
        return (
            read_current_rows(database, name)
            if name in database.names()
            else self.read(name)
        )

    def _in_database(self, name: str) -> bool:
        return self._database is not None and name in self._database.names()

    def _location(self, name: str) -> str:
        return f"{self._folder}/{name}{_SUFFIX}"


def build_import_change(name: str, df: DataFrame) -> Replace:
    """Build the change that imports an external table, sorting queues by cursor and partitioning mirrors by store."""
    store_column = (
        STORE_COLUMNS.get(name) if STORE_COLUMNS.get(name) in df.columns else None
    )
    return Replace(
        df.orderBy(CURSOR_COLUMNS[name]) if name in CURSOR_COLUMNS else df, store_column
    )


def read_start_list(spark: SparkSession, path: str) -> DataFrame:
    """Read seed URLs from text files, one per line, numbered in file and line order. Blank lines are skipped."""
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    lines = spark.read.text(path).select(
        col("value").alias("url"), sort_key.alias("place")
    )
    return with_position(lines.filter(trim("url") != ""), ["place"], "list_pos").select(
        "list_pos", "url"
    )
