"""Tables that change together, in one step, while others read them.

A table is a list of folders with Parquet files. Nothing in a folder ever changes. A snapshot is one
small file that names the folders of all tables; the newest one counts. So a change writes its
folders first and then one snapshot: it happens for all tables or for none, a stopped job leaves only
folders that nobody reads, and a reader keeps the snapshot that it began with. However many changes
there were, a reader opens one snapshot.

One job may change a set of tables at a time. If two try, the later one fails and changes nothing.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.session import file_system
from playstar.spec import TableSpec

ROWS_PER_FILE = 1_000_000


class Snapshots:
    """The tables ``specs`` below ``root``. ``numbers`` are counters that change with the tables."""

    def __init__(self, spark: SparkSession, root: str, specs: list[TableSpec]):
        self.spark, self.root = spark, root.rstrip("/")
        self.specs = {spec.name: spec for spec in specs}
        self._made: list[str] = []
        self.reload()

    def reload(self) -> None:
        """See the newest snapshot from now on."""
        system, path = file_system(self.spark, self.root)
        folder = path(f"{self.root}/snapshots")
        names = [f.getPath().getName() for f in system.listStatus(folder)] if system.exists(folder) else []
        self.version = max((int(n) for n in names if n.isdigit()), default=0)
        self.folders: dict[str, list[str]] = {name: [] for name in self.specs}
        self.numbers: dict[str, int] = {}
        if self.version:
            text = self.spark.read.text(f"{self.root}/snapshots/{self.version:012}", wholetext=True).first()[0]
            state = json.loads(text)
            self.folders |= state["folders"]
            self.numbers = state["numbers"]

    def read(self, table: str, folders: list[str] | None = None) -> DataFrame:
        folders = self.folders[table] if folders is None else folders
        schema = self.specs[table].schema
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)  # known to be empty, so joins with it cost nothing
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{f}" for f in folders])

    def write(self, table: str, rows: DataFrame, files: int | None = None) -> list[str]:
        """Store ``rows`` in a new folder, which no reader sees before it is committed. With ``files``
        they are laid out by the table's keys in so many files."""
        spec, folder = self.specs[table], f"{table}/{uuid.uuid4().hex}"
        rows = rows.select(*[F.col(c.name).cast(c.dtype) for c in spec.columns])
        if files:
            rows = rows.repartition(files, *([spec.distribution_key] if spec.distribution_key else []))
        if spec.sort_key:
            rows = rows.sortWithinPartitions(*spec.sort_key)
        rows.write.option("maxRecordsPerFile", 0 if files else ROWS_PER_FILE).parquet(f"{self.root}/{folder}")
        self._made.append(folder)
        return [folder] if self.read(table, [folder]).limit(1).count() else []

    def commit(self, changes: dict[str, list[str]], **numbers: int) -> None:
        """Let each table of ``changes`` consist of the given folders, all at once."""
        folders, numbers = self.folders | changes, self.numbers | numbers
        if (folders, numbers) == (self.folders, self.numbers):
            return
        system, path = file_system(self.spark, self.root)
        draft = path(f"{self.root}/drafts/{uuid.uuid4().hex}")
        out = system.create(draft)
        out.write(bytearray(json.dumps({"folders": folders, "numbers": numbers}).encode()))
        out.close()
        system.mkdirs(path(f"{self.root}/snapshots"))
        target = path(f"{self.root}/snapshots/{self.version + 1:012}")
        if system.exists(target) or not system.rename(draft, target):
            raise RuntimeError(f"{self.root} was changed by another job; start again")
        self.version, self.folders, self.numbers = self.version + 1, folders, numbers

    def without(self, table: str, gone: DataFrame | str) -> tuple[list[str], int]:
        """The table's folders without the rows that ``gone`` names, by the values of its columns
        (null equals null) or by a condition; and how many rows that removes. Folders without such
        rows are kept as they are."""

        def part(rows: DataFrame, kept: bool) -> DataFrame:
            if isinstance(gone, str):
                match = F.coalesce(F.expr(gone), F.lit(False))
                return rows.where(~match if kept else match)
            keys = gone.distinct().toDF(*[f"_{c}" for c in gone.columns])
            same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in gone.columns])
            return rows.join(keys, same, "left_anti" if kept else "left_semi")

        rows = self.read(table)
        hits = part(rows.withColumn("_folder", F.element_at(F.split("_metadata.file_path", "/"), -2)) if self.folders[table] else rows.withColumn("_folder", F.lit("")), False)
        found = {r["_folder"]: r["count"] for r in hits.groupBy("_folder").count().collect()}
        if not found:
            return self.folders[table], 0
        touched = [f for f in self.folders[table] if f.split("/")[-1] in found]
        rest = self.write(table, part(self.read(table, touched), True))
        return [f for f in self.folders[table] if f not in touched] + rest, sum(found.values())

    def files(self, table: str) -> int:
        """How many data files a reader of the table opens."""
        return len(self.read(table).inputFiles()) if self.folders[table] else 0

    def compact(self, tables: list[str] | None = None) -> None:
        """Store tables in as few files as their rows need. Rows and keys stay as they are."""
        changes = {}
        for table in tables or list(self.specs):
            rows = self.read(table)
            wanted = -(-rows.count() // ROWS_PER_FILE)
            if len(self.folders[table]) > 1 or self.files(table) > wanted:
                changes[table] = self.write(table, rows, wanted)
        self.commit(changes)

    def drop_replaced(self) -> None:
        """Delete the folders that this object made and that are no longer, or never were, in a
        table. Call it once nobody reads an older snapshot."""
        system, path = file_system(self.spark, self.root)
        current = {f for folders in self.folders.values() for f in folders}
        for folder in self._made:
            if folder not in current:
                system.delete(path(f"{self.root}/{folder}"), True)
        self._made = [f for f in self._made if f in current]
