"""Tables that grow by small written folders and are folded together as they grow.

A table's root holds data folders and numbered manifests. The newest manifest names the folders that count
and keeps notes of the job that writes them, so a reader or a restarted job sees a change either whole or
not at all. One job at a time may write a table.

Whenever `FOLD` folders of one level have come together, they are folded into a single folder of the next
level. So the number of folders that a reader opens grows with the logarithm of the number of changes, and
each row is rewritten only once per level. Folded folders are left to the storage's own retention rules.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession

from platewise.storage import file_system

FOLD = 8
"""Folders of one level that are folded into one of the next."""


class FolderTable:
    """A table under `root`. `fold` makes of all rows of several folders those that still count."""

    def __init__(
        self, spark: SparkSession, root: str, fold: Callable[[DataFrame], DataFrame] | None = None, partition_by: str | None = None
    ) -> None:
        self.spark, self.root, self.fold, self.partition_by = spark, root, fold, partition_by
        self.storage, self.manifests = file_system(f"{root}/manifests")
        listed = self.storage.get_file_info(FileSelector(self.manifests, allow_not_found=True))
        names = [info.base_name for info in listed if info.type == FileType.File and info.base_name.endswith(".json")]
        self.version, self.levels, self.notes = 0, {}, {}
        if names:
            with self.storage.open_input_stream(f"{self.manifests}/{max(names)}") as file:
                state = json.loads(file.read())
            self.version, self.levels, self.notes = int(max(names).removesuffix(".json")), state["folders"], state["notes"]

    def save(self, **notes) -> None:
        """Write the next manifest, with these notes changed."""
        self.notes = {**self.notes, **notes}
        self.version += 1
        self.storage.create_dir(self.manifests, recursive=True)
        part = f"{self.manifests}/{uuid.uuid4().hex}.part"
        with self.storage.open_output_stream(part) as file:
            file.write(json.dumps({"folders": self.levels, "notes": self.notes}).encode())
        self.storage.move(part, f"{self.manifests}/{self.version:012d}.json")

    def _read(self, folders: list[str]) -> DataFrame:
        # Naming each folder keeps the listing to the folders that count.
        return self.spark.read.option("basePath", self.root).parquet(*[f"{self.root}/{name}" for name in folders]).drop("folder")

    def read(self) -> DataFrame | None:
        """All rows of the folders that count, or None as long as there are none."""
        return self._read(list(self.levels)) if self.levels else None

    def _write(self, rows: DataFrame) -> str:
        name = f"folder={uuid.uuid4().hex}"
        if self.partition_by:
            rows.repartition(self.partition_by).write.partitionBy(self.partition_by).parquet(f"{self.root}/{name}")
        else:
            rows.write.parquet(f"{self.root}/{name}")
        return name

    def add(self, rows: DataFrame, **notes) -> None:
        """Add rows as a new folder, fold full levels, and make all of it count at once."""
        name = self._write(rows)
        written = self.storage.get_file_info(FileSelector(f"{file_system(self.root)[1]}/{name}"))
        if all(info.base_name.startswith(("_", ".")) for info in written):  # no rows, so no partitions
            return self.save(**notes)
        self.levels = {**self.levels, name: 0}
        level = 0
        while len(full := [name for name, its in self.levels.items() if its == level]) >= FOLD:
            merged = self._read(full)
            name = self._write(self.fold(merged) if self.fold else merged)
            self.levels = {**{n: its for n, its in self.levels.items() if n not in full}, name: level + 1}
            level += 1
        self.save(**notes)
