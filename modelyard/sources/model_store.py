"""Versioned storage for named models."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import SparkSession

from modelyard.sources.folders import SETTINGS_FILE, exists, list_names

VERSION_PREFIX = "version-"


class SaveableModel(Protocol):
    """A model that can be saved to a directory. It must write the settings file last."""

    def save(self, spark: SparkSession, folder: str) -> None: ...


@dataclass(frozen=True)
class ModelStore:
    """Stores each model version in ``<root>/<name>/version-<n>``.

    Saving adds a version and never modifies existing ones, so concurrent readers are unaffected.
    Incomplete saves have no settings file and are ignored. Only one writer per model name is supported
    at a time.
    """

    spark: SparkSession
    root: str

    def save(self, name: str, model: SaveableModel) -> int:
        """Save a model as the latest version of ``name`` and return its version number."""
        version = max(self._started_versions(name), default=0) + 1
        model.save(self.spark, self._path(name, version))
        return version

    def versions(self, name: str) -> list[int]:
        """Return the fully saved versions of ``name``, oldest first."""
        return [
            version
            for version in self._started_versions(name)
            if exists(self.spark, f"{self._path(name, version)}/{SETTINGS_FILE}")
        ]

    def folder(self, name: str, version: int | None = None) -> str:
        """Return the directory of a model version, defaulting to the latest."""
        saved_versions = self.versions(name)
        if version is None and saved_versions:
            version = saved_versions[-1]
        if version not in saved_versions:
            raise FileNotFoundError(
                f"no version {version or 'at all'} of model {name!r} in {self.root}"
            )
        return self._path(name, version)

    def _started_versions(self, name: str) -> list[int]:
        folders = list_names(self.spark, f"{self.root}/{name}", VERSION_PREFIX)
        return sorted(int(folder.removeprefix(VERSION_PREFIX)) for folder in folders)

    def _path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/{VERSION_PREFIX}{version:05d}"
