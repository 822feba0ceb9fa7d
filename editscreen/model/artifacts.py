"""Versioned storage for the models and blocklists that training publishes and screening loads."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import asdict, dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from editscreen.model.trees import (
    Model,
    is_releasable,
    load_model,
    read_model_table,
    save_model,
)
from editscreen.operators.bloom import BloomFilter
from editscreen.operators.skew import LOWEST_ID
from editscreen.sources import folders
from editscreen.sources.filter_files import WORD_TABLE, load_filter, save_filter

log = logging.getLogger(__name__)

_RELEASE_FILE = "release.json"
_CHECKSUM_FILE = "_checksum.json"


class CorruptReleaseError(ValueError):
    """A release's model or blocklist is missing or fails validation. This error is not retryable."""


@dataclass(frozen=True)
class Release:
    """A model version paired with a blocklist version. A running screening job applies them from ``first_id`` on."""

    model_version: int
    filter_version: int
    first_id: int = LOWEST_ID


@dataclass(frozen=True)
class Artifacts:
    """Storage for ``model`` and ``blocklist`` versions, the ``releases`` that pair them, and ``reports``."""

    spark: SparkSession
    folder: str

    def publish(
        self,
        model: Model | None = None,
        blocklist: BloomFilter | None = None,
        first_id: int = LOWEST_ID,
    ) -> Release:
        """Save a model, a blocklist or both, then commit a single release manifest that activates them.

        An omitted artifact keeps its version from the current release. Every training job is validated here: a model
        that was not trained on both bots and humans never replaces an existing one. In that case nothing is published.
        """
        current = self.current_release()
        if model is not None and current.model_version and not is_releasable(model):
            log.warning(
                "the new model was not fitted to both bots and humans; %s stays in force",
                current,
            )
            return current
        model_version = current.model_version
        filter_version = current.filter_version
        if blocklist is not None:
            save_filter(blocklist, self._blocklists)
            filter_version = folders.latest_version_number(self.spark, self._blocklists)
            self._seal(self._word_table(filter_version))
        if model is not None:
            save_model(self.spark, model, self._models)
            model_version = folders.latest_version_number(self.spark, self._models)
            self._seal(self._model_table(model_version))
        release = Release(model_version, filter_version, first_id)

        def write_manifest(staging_dir: str) -> None:
            folders.write_json_record(
                self.spark, f"{staging_dir}/{_RELEASE_FILE}", asdict(release)
            )

        folders.publish(self.spark, self._releases, write_manifest)
        return release

    def releases(self) -> Iterator[Release]:
        """Yield all releases, newest first. Corrupt manifests are logged and skipped.

        If no release has been published, yield the latest model and blocklist versions as an implicit release.
        """
        latest_version = folders.latest_version_number(self.spark, self._releases)
        for version in range(latest_version, 0, -1):
            manifest_path = f"{folders.resolve_version(self.spark, self._releases, version)}/{_RELEASE_FILE}"
            try:
                if folders.exists(self.spark, manifest_path):
                    yield self._read_release(manifest_path)
            except ValueError as error:
                log.error(
                    "passing over the damaged record %s: %s", manifest_path, error
                )
        if not latest_version:
            yield self._newest_parts()

    def current_release(self) -> Release:
        """Return the latest release. A version of 0 means that the artifact does not exist yet."""
        return next(self.releases(), None) or self._newest_parts()

    def load_release(self, release: Release) -> tuple[Model, BloomFilter]:
        """Load and validate a release's model and blocklist.

        Raises ``CorruptReleaseError`` only if the stored artifacts fail validation. Any other error, such as a file
        system outage, propagates unchanged and does not imply that the release is corrupt.
        """
        model_version = release.model_version
        filter_version = release.filter_version
        try:
            for path in self._model_table(model_version), folders.resolve_version(
                self.spark, self._blocklists, filter_version
            ):
                if not folders.exists(self.spark, path):
                    raise folders.CorruptFileError(f"{path} is missing")
            self._check_seal(self._model_table(model_version))
            self._check_seal(self._word_table(filter_version))
            return self.load_model(model_version), self.load_blocklist(filter_version)
        except ValueError as error:
            raise CorruptReleaseError(f"{release} cannot be used: {error}") from error

    def save_model(self, model: Model) -> DataFrame:
        """Publish a model and return the tree table of whichever model is active afterwards."""
        version = self.publish(model=model).model_version
        return read_model_table(self.spark, self._model_table(version))

    def load_model(self, version: int | None = None) -> Model:
        """Load a model version, defaulting to the current release."""
        version = self.current_release().model_version if version is None else version
        return load_model(self.spark, self._model_table(version))

    def load_blocklist(self, version: int | None = None) -> BloomFilter:
        """Load a blocklist version, defaulting to the current release. Raises if the filter fails validation."""
        version = self.current_release().filter_version if version is None else version
        return load_filter(
            self.spark, folders.resolve_version(self.spark, self._blocklists, version)
        )

    def save_listed_names(self, names: DataFrame) -> None:
        """Save each ``username`` of a rebuilt blocklist for the next rebuild, since a Bloom filter cannot list them."""
        folders.publish_table(names.select("username"), f"{self.folder}/listed_names")

    def load_listed_names(self) -> DataFrame:
        """Load the most recently saved usernames, or an empty DataFrame if there are none."""
        location = f"{self.folder}/listed_names"
        if not folders.latest_version_number(self.spark, location):
            return self.spark.range(0).selectExpr("string(id) AS username")
        return self.spark.read.parquet(folders.resolve_version(self.spark, location))

    def save_report(self, name: str, report: DataFrame) -> DataFrame:
        """Publish an aggregated table as JSON Lines and return a DataFrame that reads it back."""
        report_dir = folders.publish(
            self.spark, f"{self.folder}/reports/{name}", report.write.json
        )
        log.info("wrote the report %s", report_dir)
        return self.spark.read.schema(report.schema).json(report_dir)

    def _newest_parts(self) -> Release:
        return Release(
            *(
                folders.latest_version_number(self.spark, path)
                for path in (self._models, self._blocklists)
            )
        )

    def _model_table(self, version: int) -> str:
        return folders.resolve_version(self.spark, self._models, version)

    def _word_table(self, version: int) -> str:
        return f"{folders.resolve_version(self.spark, self._blocklists, version)}/{WORD_TABLE}"

    def _seal(self, path: str) -> None:
        folders.write_json_record(
            self.spark,
            f"{path}/{_CHECKSUM_FILE}",
            folders.table_checksum(self.spark, path),
        )

    def _check_seal(self, path: str) -> None:
        """Verify the table's checksum, if any. Parquet read errors cannot distinguish corruption from an outage."""
        checksum_path = f"{path}/{_CHECKSUM_FILE}"
        if folders.exists(self.spark, checksum_path):
            if folders.read_json_record(
                self.spark, checksum_path
            ) != folders.table_checksum(self.spark, path):
                raise folders.CorruptFileError(
                    f"{path} has changed since it was released"
                )

    def _read_release(self, path: str) -> Release:
        manifest = folders.read_json_record(self.spark, path)
        field_types = (
            {name: type(value) for name, value in manifest.items()}
            if isinstance(manifest, dict)
            else {}
        )
        if field_types != {field.name: int for field in fields(Release)}:
            raise folders.CorruptFileError("its fields are not those of a release")
        return Release(**manifest)

    @property
    def rejects(self) -> str:
        """The quarantine path for capture records rejected during training."""
        return f"{self.folder}/rejected"

    @property
    def _models(self) -> str:
        return f"{self.folder}/model"

    @property
    def _blocklists(self) -> str:
        return f"{self.folder}/blocklist"

    @property
    def _releases(self) -> str:
        return f"{self.folder}/releases"
