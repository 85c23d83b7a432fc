"""Versioned output tables for downstream consumers.

Each write goes to a new version directory and is then committed by a one-line journal entry.
Publishing is therefore atomic: readers see either the old or the new version, and a failed run corrupts nothing.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfcast.errors import MissingArtifactError
from shelfcast.session import map_concurrently
from shelfcast.storage.location import Journal, Location, generate_unique_name, utc_now


@dataclass(frozen=True)
class PublishedTable:
    """A versioned Parquet table that is fully replaced on each publish."""

    folder: Location

    def stage(self, df: DataFrame) -> str:
        """Write a new version without making it visible to readers, and return its name."""
        version = generate_unique_name("version")
        df.write.parquet((self.folder / version).path)
        return version

    def promote(self, version: str) -> None:
        if self.current_version() != version:
            self._journal.append({"version": version, "published_at": utc_now()})

    def publish(self, df: DataFrame) -> DataFrame:
        """Publish `df` as the current version and return a DataFrame backed by the written files."""
        version_dir = self.folder / generate_unique_name("version")
        written_df = version_dir.create_table(df)
        self.promote(version_dir.name)
        return written_df

    def current_version(self) -> str | None:
        entry = self._journal.latest()
        return entry and entry["version"]

    def superseded(self) -> list[str]:
        """List the paths of previously published versions. Excludes staged versions, which a run may still need."""
        return _list_previous_versions(self.folder, self._journal)

    def read(self, version: str | None = None) -> DataFrame:
        version = version or self.current_version()
        if version is None:
            raise MissingArtifactError(
                f"no table has been published in {self.folder.path}"
            )
        return self.folder.spark.read.parquet((self.folder / version).path)

    @property
    def _journal(self) -> Journal:
        return Journal(self.folder / "_published")


@dataclass(frozen=True)
class Bundle:
    """A set of named Parquet tables published atomically with a JSON manifest."""

    folder: Location

    def publish(
        self, tables: Mapping[str, DataFrame], **metadata
    ) -> dict[str, DataFrame]:
        """Publish a new version and return its tables, read from storage. `metadata` is added to the manifest."""
        version_dir = self.folder / generate_unique_name("version")

        def write_table(name: str) -> dict:
            written_df = (version_dir / name).create_table(tables[name])
            return {
                "row_count": written_df.count(),
                "schema": written_df.schema.jsonValue(),
            }

        table_entries = dict(
            zip(tables, map_concurrently(self.folder.spark, write_table, tables))
        )
        manifest = {
            "version": version_dir.name,
            "created_at": utc_now(),
            **metadata,
            "tables": table_entries,
        }
        self._journal.append(manifest)
        return {name: self._open(manifest, name) for name in tables}

    def exists(self) -> bool:
        return self._journal.latest() is not None

    def manifest(self) -> dict:
        manifest = self._journal.latest()
        if manifest is None:
            raise MissingArtifactError(
                f"no bundle has been written to {self.folder.path}"
            )
        return manifest

    def superseded(self) -> list[str]:
        """List the paths of previously published versions. Excludes versions still being written."""
        return _list_previous_versions(self.folder, self._journal)

    def read(self, name: str) -> DataFrame:
        manifest = self.manifest()
        if name not in manifest["tables"]:
            raise MissingArtifactError(
                f"{self.folder.path} has no table {name!r}, only {list(manifest['tables'])}"
            )
        return self._open(manifest, name)

    def read_all(self) -> dict[str, DataFrame]:
        """Read a consistent snapshot of all tables, even during a concurrent publish."""
        manifest = self.manifest()
        return {name: self._open(manifest, name) for name in manifest["tables"]}

    def _open(self, manifest: dict, name: str) -> DataFrame:
        schema = StructType.fromJson(manifest["tables"][name]["schema"])
        return self.folder.spark.read.schema(schema).parquet(
            (self.folder / manifest["version"] / name).path
        )

    @property
    def _journal(self) -> Journal:
        return Journal(self.folder / "_manifests")


def read_stored_table(location: Location) -> DataFrame:
    """Read the current version of a published table, falling back to plain Parquet at the same path."""
    table = PublishedTable(location)
    return (
        table.read()
        if table.current_version()
        else location.spark.read.parquet(location.path)
    )


def _list_previous_versions(folder: Location, journal: Journal) -> list[str]:
    versions = [entry["version"] for entry in journal.entries()]
    return [
        (folder / version).path
        for version in dict.fromkeys(versions)
        if version != versions[-1]
    ]
