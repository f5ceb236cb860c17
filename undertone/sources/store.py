"""Versioned sets of Parquet tables with atomic multi-table commits.

Every write goes to a new folder, and a small manifest, published last, lists the folders that
make up the current version. A job that fails mid-write therefore leaves the previous version
readable, and readers of an older version are unaffected.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from dataclasses import asdict, dataclass, replace
from functools import reduce
from itertools import chain
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from undertone.limits import BROADCAST_BYTES
from undertone.session import run_concurrently
from undertone.sources.files import FileSystem
from undertone.sources.scratch import PARQUET_OPTIONS, new_scratch_path, shuffle_cleanup

# When a table reaches this many parts, its patches are compacted into one. The large base part is rewritten
# only once the patches exceed this fraction of its size.
MOST_PARTS = 16
REWRITE_SHARE = 0.25

# Approximate ratio of a key's size in a hash table to its size in Parquet.
KEY_EXPANSION = 8

# Streaming jobs retain this many versions, giving readers that many micro-batches to finish.
RETAINED_VERSIONS = 10

# Updates look up hash-distributed documents and terms, so min/max statistics cannot prune row groups.
# Bloom filters can. They are sized adaptively per row group, from 1 KiB to 1 MiB.
LOOKUP_OPTIONS = {
    "parquet.bloom.filter.enabled#doc_id": "true",
    "parquet.bloom.filter.enabled#term": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number": "11",
}

# Saved tables share disk space with all data derived from them, which justifies a higher-compression codec.
WRITE_OPTIONS = {**PARQUET_OPTIONS, **LOOKUP_OPTIONS, "compression": "zstd"}

# Folders written by this process, keyed by store path. No other folder is ever deleted.
_drafted_in_this_run: dict[str, set[str]] = defaultdict(set)
_published_in_this_run: dict[str, set[str]] = defaultdict(set)


class IncompleteError(FileNotFoundError):
    """Raised when no complete version exists at a path."""


@dataclass(frozen=True)
class Part:
    """A data folder and, for a patch, a folder of delete keys that invalidate rows in earlier parts."""

    rows: str
    replaced: str | None = None


@dataclass(frozen=True)
class Table:
    """A merge-on-read table whose parts are applied in order by ``key``. Folder sizes serve as integrity checks."""

    schema: dict[str, Any]
    parts: tuple[Part, ...]
    folder_bytes: dict[str, int]
    key: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        schema = StructType.fromJson(self.schema)
        if len(self.parts) == 1:
            return spark.read.schema(schema).parquet(self.parts[0].rows)
        rows = _read_parts(spark, [part.rows for part in self.parts], schema)
        is_superseded = (col(self.key) == col("_key")) & (
            col("_part") < col("_replaced_by")
        )
        # The keys are always the build side of the hash join, so the rows are never sorted and rarely shuffled.
        key_bytes = KEY_EXPANSION * sum(
            self.folder_bytes[part.replaced] for part in self.parts if part.replaced
        )
        keys = self.replaced_keys(spark).toDF("_key", "_replaced_by")
        keys = keys.hint(
            "broadcast" if key_bytes <= BROADCAST_BYTES.of(spark) else "shuffle_hash"
        )
        return rows.join(keys, is_superseded, "left_anti").drop("_part")

    def replaced_keys(self, spark: SparkSession) -> DataFrame:
        key_schema = StructType([StructType.fromJson(self.schema)[self.key]])
        return _read_parts(spark, [part.replaced for part in self.parts], key_schema)

    def only(self, parts: tuple[Part, ...]) -> "Table":
        folders = [
            folder for part in parts for folder in (part.rows, part.replaced) if folder
        ]
        return replace(
            self,
            parts=parts,
            folder_bytes={folder: self.folder_bytes[folder] for folder in folders},
        )


@dataclass(frozen=True)
class Patch:
    """A change to a saved table: delete the rows matching ``keys`` (a single column), then insert ``rows``."""

    rows: DataFrame
    keys: DataFrame

    def applied_to(self, df: DataFrame) -> DataFrame:
        return (
            df.join(self.keys, self.keys.columns, "left_anti")
            .select(*df.columns)
            .unionByName(self.rows)
        )


# A list holds the chunks of one table. They are written sequentially so shuffle files do not accumulate.
# An iterator is consumed lazily: each chunk is requested only after the previous one is written.
Content = DataFrame | list[DataFrame] | Iterator[DataFrame] | Patch


@dataclass(frozen=True)
class Version:
    """A snapshot of a store: named tables and the properties that describe them."""

    spark: SparkSession
    path: str
    number: int
    tables: dict[str, Table]
    properties: dict[str, Any]

    def read(self, name: str) -> DataFrame:
        return self.tables[name].read(self.spark)

    def read_if_saved(self, name: str) -> DataFrame | None:
        return self.read(name) if name in self.tables else None

    def derived(
        self, name: str, build_draft: Callable[["Store"], "Version"]
    ) -> "Version":
        """Return a derived dataset cached alongside this version, calling ``build_draft`` on a cache miss.

        If the store is read-only, the dataset is recomputed on every call.
        """
        path = f"{self.path}/derived/{name}"
        is_writable = FileSystem(self.spark, path).can_create(path)
        store = Store(
            self.spark, path if is_writable else new_scratch_path(self.spark, name)
        )
        source_folders = sorted(folder.rpartition("/")[2] for folder in self.folders())
        cached = store.latest()
        if cached and cached.properties["origin"] == [self.number, *source_folders]:
            return cached
        draft = build_draft(store)
        with suppress(FileExistsError):
            store.publish(draft, origin=[self.number, *source_folders])
        return draft

    def folders(self) -> set[str]:
        return {
            folder for table in self.tables.values() for folder in table.folder_bytes
        }


class Store:
    """A versioned table store rooted at one path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._files = FileSystem(spark, str(path))
        self.path = self._files.qualified(str(path))

    def is_empty(self) -> bool:
        return self._latest_number() == 0

    def latest(self) -> Version | None:
        """Return the latest version, or ``None`` if there is none or some of its files are missing."""
        number = self._latest_number()
        if not number:
            return None
        version = self._read_manifest(number)
        is_intact = all(
            FileSystem(self.spark, folder).size(folder) == size
            for table in version.tables.values()
            for folder, size in table.folder_bytes.items()
        )
        return version if is_intact else None

    def load(self, kind: str) -> Version:
        version = self.latest()
        if version is None or version.properties.get("kind") != kind:
            raise IncompleteError(f"no complete {kind} at {self.path}")
        return version

    def write(
        self, contents: dict[str, Content], base: Version | None = None
    ) -> Version:
        """Write tables as a draft version that only the caller can see until it is published.

        The draft inherits the remaining tables and the properties of ``base`` without copying any
        files. If ``base`` belongs to another store, that store only gets a branch marker to retain it.
        """
        if base:
            self._note_branch(base)
        with shuffle_cleanup(self.spark):
            tables = run_concurrently(
                self.spark,
                lambda name: self._write(name, contents[name], base),
                contents,
            )
        base_tables, properties = (base.tables, base.properties) if base else ({}, {})
        parent_number = base.number if base and base.path == self.path else 0
        return Version(
            self.spark,
            self.path,
            parent_number,
            base_tables | dict(zip(contents, tables)),
            properties,
        )

    def publish(self, draft: Version, **properties: Any) -> Version:
        """Commit a draft as the latest version.

        Raises ``FileExistsError`` if the draft is based on a version of this store that another job has since
        superseded, because that job's changes would be lost.
        """
        parent_number = (
            draft.number
            if draft.number and draft.path == self.path
            else self._latest_number()
        )
        self._note_branch(draft)
        version = replace(
            draft,
            path=self.path,
            number=parent_number + 1,
            properties=draft.properties | properties,
        )
        tables = {
            name: asdict(
                _map_table_paths(
                    table, lambda folder: folder.removeprefix(f"{self.path}/")
                )
            )
            for name, table in version.tables.items()
        }
        manifest = json.dumps({"properties": version.properties, "tables": tables})
        self._files.publish_text(self._manifest_path(version.number), manifest)
        published_folders = version.folders() & _drafted_in_this_run[self.path]
        _drafted_in_this_run[self.path] -= published_folders
        _published_in_this_run[self.path] |= published_folders
        return version

    def unused_folders(self) -> list[str]:
        """List folders not referenced by the latest version, left by older versions and abandoned drafts."""
        number = self._latest_number()
        referenced_folders = self._read_manifest(number).folders() if number else set()
        folders = (
            f"{self.path}/data/{name}"
            for name in self._files.names(f"{self.path}/data")
        )
        return [folder for folder in folders if folder not in referenced_folders]

    def remove_superseded(self, versions: int = RETAINED_VERSIONS) -> None:
        """Delete folders this process published here that none of the last ``versions`` versions reference.

        Versions that another store has branched from are retained in full.
        """
        latest_number = self._latest_number()
        branched_versions = [
            int(name.partition("-")[0])
            for name in self._files.names(f"{self.path}/branches")
        ]
        retained_versions = {
            *range(max(latest_number - versions, 0) + 1, latest_number + 1),
            *branched_versions,
        }
        referenced_folders = set().union(
            *(self._read_manifest(number).folders() for number in retained_versions)
        )
        for folder in _published_in_this_run[self.path] - referenced_folders:
            self._files.remove(folder)
            _published_in_this_run[self.path].discard(folder)

    def _note_branch(self, origin: Version) -> None:
        """Write a branch marker to another store, recording that this store references its version."""
        files = FileSystem(self.spark, origin.path)
        branches_path = f"{origin.path}/branches"
        if origin.path != self.path and files.can_create(branches_path):
            files.publish_text(
                f"{branches_path}/{origin.number}-{uuid4().hex}", self.path
            )

    def _write(self, name: str, content: Content, base: Version | None) -> Table:
        if not isinstance(content, Patch):
            chunks = iter([content] if isinstance(content, DataFrame) else content)
            first = next(chunks)
            folder, size = self._write_folder(name, first, chunks)
            return Table(first.schema.jsonValue(), (Part(folder),), {folder: size})
        if base is None or name not in base.tables:
            return self._write(name, content.rows, None)
        table, (key,) = base.tables[name], content.keys.columns
        if len(table.parts) >= MOST_PARTS:
            first = table.only(table.parts[:1])
            patches = table.only(table.parts[1:])
            if sum(patches.folder_bytes.values()) > REWRITE_SHARE * sum(
                first.folder_bytes.values()
            ):
                return self._write(
                    name, content.applied_to(table.read(self.spark)), None
                )
            all_keys = (
                patches.replaced_keys(self.spark)
                .select(key)
                .union(content.keys)
                .distinct()
            )
            table = first
            content = Patch(content.applied_to(patches.read(self.spark)), all_keys)
        rows_folder, rows_size = self._write_folder(name, content.rows)
        keys_folder, keys_size = self._write_folder(f"{name}-replaced", content.keys)
        folder_bytes = table.folder_bytes | {
            rows_folder: rows_size,
            keys_folder: keys_size,
        }
        return Table(
            table.schema,
            (*table.parts, Part(rows_folder, keys_folder)),
            folder_bytes,
            key,
        )

    def _write_folder(
        self, name: str, rows: DataFrame, extra_chunks: Iterable[DataFrame] = ()
    ) -> tuple[str, int]:
        folder = f"{self.path}/data/{name}-{uuid4().hex}"
        for chunk in chain([rows], extra_chunks):
            chunk.write.options(**WRITE_OPTIONS).parquet(folder, "append")
        _drafted_in_this_run[self.path].add(folder)
        return folder, self._files.size(folder)

    def _latest_number(self) -> int:
        names = self._files.names(f"{self.path}/versions")
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )

    def _manifest_path(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"

    def _read_manifest(self, number: int) -> Version:
        def resolve_path(folder: str) -> str:
            return f"{self.path}/{folder}" if folder.startswith("data/") else folder

        manifest = json.loads(self._files.read_text(self._manifest_path(number)))
        tables = {
            name: _map_table_paths(
                Table(**entry | {"parts": [Part(**part) for part in entry["parts"]]}),
                resolve_path,
            )
            for name, entry in manifest["tables"].items()
        }
        return Version(self.spark, self.path, number, tables, manifest["properties"])


def _read_parts(
    spark: SparkSession, folders: list[str | None], schema: StructType
) -> DataFrame:
    """Read and union the folders, adding each folder's list index as ``_part``."""
    reader = spark.read.schema(schema)
    dfs = [
        reader.parquet(folder).withColumn("_part", lit(index))
        for index, folder in enumerate(folders)
        if folder
    ]
    return reduce(DataFrame.union, dfs)


def _map_table_paths(table: Table, map_path: Callable[[str], str]) -> Table:
    """Apply ``map_path`` to each folder. Manifests use relative paths for a store's own folders to keep it portable."""
    parts = tuple(
        Part(map_path(part.rows), part.replaced and map_path(part.replaced))
        for part in table.parts
    )
    folder_bytes = {
        map_path(folder): size for folder, size in table.folder_bytes.items()
    }
    return replace(table, parts=parts, folder_bytes=folder_bytes)
