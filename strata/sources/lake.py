"""Tables of the lakehouse: Parquet folders registered in the session catalog.

Each overwrite writes a complete new version folder next to the old one and
then points the catalog name at it. Readers of the old version are never
disturbed (Spark refuses, or destroys the input, when a job overwrites the
path it is reading), a failed write leaves the previous version current, and
the schema is replaced together with the rows.

Storage is the source of truth: a table exists when a committed version folder
exists under the lake root. A new session, or a new application whose catalog
has forgotten the name, re-registers the latest version instead of mistaking
the table for a first load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.sources import paths

SUCCESS_MARKER = "_SUCCESS"
#: Parts of a stored version of a history: all open rows, and those it closed.
OPEN, CLOSED = "open", "closed"
#: In place of the latter: all closed rows, those of earlier versions too.
ALL_CLOSED = "all-closed"
#: Partition column of bucketed tables; readers never see it.
BUCKET = "_bucket"
#: Partition column of histories, as stored and as read by name.
PART = "_part"


class Lake:
    """A set of ``<database>.<table>`` tables stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()     # version folders that this object wrote
        self._made: set[str] = set()            # every version folder that this object began
        self._histories: dict[str, str | None] = {}     # stored versions of histories, and where their closed rows lie

    # -- layout -----------------------------------------------------------
    def table_dir(self, db: str, name: str) -> str:
        return f"{self.root}/{db}/{name}"

    def versions(self, db: str, name: str) -> list[str]:
        """Committed version folders of a table, oldest first."""
        base = self.table_dir(db, name)
        found = [d for d in paths.list_dirs(self.spark, base) if d.startswith("v")]
        return [f"{base}/{d}" for d in found if self._committed(f"{base}/{d}")]

    def _committed(self, path: str) -> bool:
        return any(paths.exists(self.spark, f"{path}/{marker}") for marker in (SUCCESS_MARKER, f"{OPEN}/{SUCCESS_MARKER}"))

    def current_path(self, db: str, name: str) -> str | None:
        """The newest committed version (checked newest first, so only the
        newest folders' commit markers are looked at)."""
        base = self.table_dir(db, name)
        for d in sorted((d for d in paths.list_dirs(self.spark, base) if d.startswith("v")), reverse=True):
            if self._committed(f"{base}/{d}"):
                return f"{base}/{d}"
        return None

    def _next_path(self, db: str, name: str) -> str:
        base = self.table_dir(db, name)
        taken = [d for d in paths.list_dirs(self.spark, base) if d.startswith("v")]
        number = max((int(d[1:]) for d in taken if d[1:].isdigit()), default=0) + 1
        path = f"{base}/v{number:06d}"
        self._made.add(path)
        return path

    # -- catalog ----------------------------------------------------------
    def _registered_location(self, db: str, name: str) -> str | None:
        if not self.spark.catalog.tableExists(f"{db}.{name}"):
            return None
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED `{db}`.`{name}`").collect()
        for row in rows:
            if row[0] == "Location":
                return row[1]
        return None

    def register(self, db: str, name: str, path: str) -> None:
        """Create ``db.name`` over files already written at ``path``."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{db}'")
        self.spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{name}`")
        self.spark.sql(f"CREATE TABLE `{db}`.`{name}` USING parquet LOCATION '{path}'")
        self._recover(db, name, path)

    def _recover(self, db: str, name: str, path: str) -> None:
        """Make bucket folders visible to readers by name."""
        if any(d.startswith(f"{BUCKET}=") for d in paths.list_dirs(self.spark, path)):
            self.spark.catalog.recoverPartitions(f"{db}.{name}")

    def exists(self, db: str, name: str) -> bool:
        """True when the table has a committed version in this lake."""
        return self.current_path(db, name) is not None

    def read(self, db: str, name: str) -> DataFrame:
        """The current version, making sure the catalog name points at it.

        Returned DataFrames read that version's files: a later overwrite does
        not change what they see."""
        path = self.current_path(db, name)
        if path is None:
            raise LookupError(f"table {db}.{name} does not exist under {self.root}")
        location = self._registered_location(db, name)
        if location is None or location.rstrip("/").split(":", 1)[-1].lstrip("/") != \
                path.rstrip("/").split(":", 1)[-1].lstrip("/"):
            if self._part(path, OPEN) is not None:
                self.register_history(db, name, path)
            else:
                self.register(db, name, path)
        return self._load(path)

    def _load(self, path: str) -> DataFrame:
        now = self._part(path, OPEN)
        if now is not None:
            schema = self.spark.read.parquet(now).schema
            return self.spark.read.schema(schema).parquet(now, *self._closed_paths(path))
        df = self.spark.read.parquet(path)
        return df.drop(BUCKET) if BUCKET in df.columns else df

    def read_buckets(self, db: str, name: str, buckets: list[int]) -> DataFrame:
        """Rows of the listed buckets of a bucketed table (partition pruning
        skips every other bucket folder)."""
        path = self.current_path(db, name)
        df = self.spark.read.parquet(path)
        return df.where(df[BUCKET].isin(buckets)).drop(BUCKET)

    def read_all(self, db: str, name: str) -> DataFrame:
        """Every row, bucket column dropped (same as ``read``, without touching the catalog)."""
        return self._load(self.current_path(db, name))

    # -- histories --------------------------------------------------------
    # A history's closed rows never change again. Each version stores the rows that
    # it closed, and all open ones; those closed before stay where they are. So a
    # load writes what is open and what it closed, however long the history is.
    def _closed_paths(self, path: str) -> list[str]:
        """Where the rows lie that were closed up to and with the version at ``path``."""
        base, last = path.rsplit("/", 1)
        before = [f"{base}/{d}" for d in paths.list_dirs(self.spark, base) if d.startswith("v") and d <= last]
        for version in before:
            if version not in self._histories and self._committed(version):
                self._histories[version] = self._part(version, ALL_CLOSED) or self._part(version, CLOSED)
        stored = [self._histories[version] for version in before if self._histories.get(version)]
        whole = [k for k, part in enumerate(stored) if part.endswith(ALL_CLOSED)]
        return stored[whole[-1] if whole else 0:]

    def _part(self, version: str, part: str) -> str | None:
        """The folder of a part of a stored version, if it has one. Parts that were
        written one by one have their bare name."""
        found = paths.list_dirs(self.spark, version)
        return next((f"{version}/{d}" for d in (f"{PART}={part}", part) if d in found), None)

    def write_history(self, df: DataFrame, db: str, name: str, is_open: Column, register: bool = True,
                      whole: bool = False) -> DataFrame:
        """Store a new version of a history: ``df`` holds every open row, and of the
        closed ones those that were open before (others stay as they are), or with
        ``whole`` all of them, in place of the stored ones. ``df`` is worked out once,
        and a marker written last commits the version. Returns the whole history.
        Without ``register`` the name follows when the table is read next."""
        path, closed = self._next_path(db, name), ALL_CLOSED if whole else CLOSED
        parts = df.where(is_open.isNotNull()).withColumn(PART, F.when(is_open, OPEN).otherwise(closed))
        (parts.write.mode("errorifexists").partitionBy(PART)
         .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path))
        for part in (closed, OPEN):
            if self._part(path, part) is None:
                df.limit(0).write.parquet(f"{path}/{PART}={part}")
        parts.limit(0).write.mode("append").partitionBy(PART).parquet(path)         # commits the version
        if register:
            self.register_history(db, name, path)
        return self._load(path)

    def read_open(self, db: str, name: str, version: str | None = None) -> DataFrame:
        """Only the open rows of a history, now or as the stored ``version`` has them."""
        path = version or self.current_path(db, name)
        if path is None:
            raise LookupError(f"table {db}.{name} does not exist under {self.root}")
        return self.spark.read.parquet(self._part(path, OPEN) or path)

    def read_closed(self, db: str, name: str) -> DataFrame:
        """Only the closed rows of a history, as they were when they were closed."""
        schema, closed = self.read_open(db, name).schema, self._closed_paths(self.current_path(db, name))
        return self.spark.read.schema(schema).parquet(*closed) if closed else self.spark.createDataFrame([], schema)

    def register_history(self, db: str, name: str, path: str) -> None:
        """Create ``db.name`` over a history. Read by name, it has one more column,
        the part that a row lies in."""
        parts = [self._part(path, OPEN), *self._closed_paths(path)]
        self._register_parts(db, name, path, self.spark.read.parquet(parts[0]).schema,
                             {"-".join(p.rsplit("/", 2)[1:]): p for p in parts})

    def _register_parts(self, db: str, name: str, path: str, schema: StructType, parts: dict[str, str]) -> None:
        """Create ``db.name`` over parts in folders of their own."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{db}'")
        self.spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{name}`")
        self.spark.sql(f"CREATE TABLE `{db}`.`{name}` ({columns}, {PART} string) USING parquet "
                       f"PARTITIONED BY ({PART}) LOCATION '{path}'")
        added = " ".join(f"PARTITION ({PART}='{part}') LOCATION '{p}'" for part, p in parts.items())
        self.spark.sql(f"ALTER TABLE `{db}`.`{name}` ADD {added}")

    # -- parts --------------------------------------------------------------
    # A table in parts (hash buckets of its key) can have some of them replaced:
    # the new version stores only those, and each part's newest folder counts.
    def write_parts(self, df: DataFrame, db: str, name: str, replaced: Sequence[int]) -> None:
        """Replace the listed parts of a table by the rows of ``df``, whose column
        ``BUCKET`` names their part. Readers see the old parts until the new ones
        are complete, and go on reading those they have begun with."""
        path, first = self._next_path(db, name), self.current_path(db, name) is None
        rows = df.where(F.col(BUCKET).isin(*replaced))
        # Rebalancing keeps parts apart, but gives a large one to several tasks.
        (rows.hint("rebalance", F.col(BUCKET)).write.partitionBy(BUCKET)
         .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path))
        filled = {d for d in paths.list_dirs(self.spark, path) if d.startswith(f"{BUCKET}=")}
        for part in replaced:                               # a part without rows replaces one that had some
            if f"{BUCKET}={part}" not in filled:
                df.drop(BUCKET).limit(0).write.parquet(f"{path}/{BUCKET}={part}")
        df.limit(0).write.mode("append").partitionBy(BUCKET).parquet(path)          # commits the version
        schema = df.drop(BUCKET).schema
        known = None if first else self._registered_location(db, name)
        if known is None or self.spark.table(f"{db}.{name}").drop(PART).schema.names != schema.names:
            self._register_parts(db, name, path, schema, {str(k): p for k, p in self.part_paths(db, name).items()})
            return
        added = " ".join(f"PARTITION ({PART}='{part}') LOCATION '{path}/{BUCKET}={part}'" for part in replaced)
        self.spark.sql(f"ALTER TABLE `{db}`.`{name}` ADD IF NOT EXISTS {added}")     # parts that had no rows so far
        for part in replaced:                               # one by one, so the name is always there
            self.spark.sql(f"ALTER TABLE `{db}`.`{name}` PARTITION ({PART}='{part}') SET LOCATION '{path}/{BUCKET}={part}'")
        self.spark.catalog.refreshTable(f"{db}.{name}")

    def part_paths(self, db: str, name: str) -> dict[int, str]:
        """The newest folder of each part."""
        found: dict[int, str] = {}
        for version in self.versions(db, name):
            found |= {int(d.split("=")[1]): f"{version}/{d}" for d in paths.list_dirs(self.spark, version)
                      if d.startswith(f"{BUCKET}=")}
        return found

    def read_parts(self, db: str, name: str, wanted: Sequence[int] | None = None) -> DataFrame:
        """The rows of a table that is stored in parts, or of some of its parts."""
        schema = self.spark.read.parquet(self.current_path(db, name)).drop(BUCKET).schema
        found = [path for part, path in self.part_paths(db, name).items() if wanted is None or part in wanted]
        return self.spark.read.schema(schema).parquet(*found) if found else self.spark.createDataFrame([], schema)

    # -- writes -----------------------------------------------------------
    def overwrite(self, df: DataFrame, db: str, name: str) -> DataFrame:
        """Replace the table's rows and schema; safe when ``df`` reads the table.
        Returns the new version."""
        path = self._next_path(db, name)
        df.write.mode("errorifexists").parquet(path)
        self._written.add(path)
        self.register(db, name, path)
        return self._load(path)

    def append(self, df: DataFrame, db: str, name: str) -> DataFrame:
        """Append rows, creating the table on the first append."""
        path = self.current_path(db, name)
        if path is None:
            return self.overwrite(df, db, name)
        df.write.mode("append").parquet(path)
        return self.read(db, name)

    def snapshot(self, db: str, name: str) -> DataFrame:
        """The current version read by path: later overwrites do not change it."""
        path = self.current_path(db, name)
        if path is None:
            raise LookupError(f"table {db}.{name} does not exist under {self.root}")
        return self._load(path)

    def read_version(self, path: str) -> DataFrame:
        """A stored version of a table, by its folder."""
        return self._load(path)

    def write_buckets(self, df: DataFrame, db: str, name: str, buckets: int,
                      replace: bool = False) -> DataFrame:
        """Write a table partitioned by ``df[BUCKET]``: a new version when the
        table is absent, otherwise only the buckets present in ``df`` are
        replaced (dynamic partition overwrite), the others stay as they are.
        ``replace`` writes ``df`` as a complete new version instead.

        Each bucket is written by one task. Replacing buckets is not atomic
        across buckets; a single writer is assumed. Unlike ``overwrite`` this
        changes the current version in place: DataFrames read earlier must be
        read again (or checkpointed before) once their buckets are replaced."""
        laid_out = df.repartition(buckets, BUCKET)
        path = None if replace else self.current_path(db, name)
        if path is None:
            path = self._next_path(db, name)
            laid_out.write.mode("errorifexists").partitionBy(BUCKET).parquet(path)
            self._written.add(path)
            self.register(db, name, path)
        else:
            (laid_out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(BUCKET).parquet(path))
            if self.spark.catalog.tableExists(f"{db}.{name}"):
                self._recover(db, name, path)
                self.spark.catalog.refreshTable(f"{db}.{name}")
        return self._load(path)

    def retain(self, db: str, name: str, keep: int = 2) -> DataFrame:
        """Remove stored versions of a table beyond its newest ``keep`` and list
        all versions: version, kept, row_count (NULL when removed).

        Only versions written through this object are removed; those of earlier
        runs stay. The current version always stays. DataFrames that still read
        a removed version fail, so call this when no job uses it any more."""
        if keep < 1:
            raise ValueError("at least the current version must be kept")
        stored = self.versions(db, name)
        if any(self._part(path, OPEN) is not None for path in stored):
            raise ValueError(f"every version of the history {db}.{name} holds rows of its own")
        for path in stored[:-keep]:
            if path in self._written:
                paths.remove_own(self.spark, path)
                self._written.remove(path)
        left = {int(path.rsplit("/v", 1)[1]): path for path in self.versions(db, name)}
        rows = [(v, v in left, self._load(left[v]).count() if v in left else None)
                for v in range(1, max(left, default=0) + 1)]
        return self.spark.createDataFrame(rows, "version int, kept boolean, row_count bigint")

    def drop_replaced(self, db: str, name: str) -> list[str]:
        """Remove the versions before the current one, which must hold every row
        itself, and unfinished ones. Only folders made through this object go;
        those of earlier runs stay and are returned."""
        base, current = self.table_dir(db, name), self.current_path(db, name)
        old = [f"{base}/{d}" for d in paths.list_dirs(self.spark, base) if d.startswith("v") and f"{base}/{d}" != current]
        for path in self._made.intersection(old):
            paths.remove_own(self.spark, path)
        self._written -= self._made.intersection(old)
        return [path for path in old if path not in self._made]

    def publish(self, df: DataFrame, db: str, name: str) -> DataFrame:
        """Create ``db.name`` as a new table from ``df``.

        Publishing again writes the copy at a new location and re-points the name
        only once it is complete; if writing fails, the published table stays."""
        path = self._next_path(db, name)
        df.write.mode("errorifexists").parquet(path)
        self._written.add(path)
        self.register(db, name, path)
        return self.spark.read.parquet(path)
