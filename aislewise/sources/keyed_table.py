"""Merge-on-read upserts on plain Parquet."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from aislewise.operators.joins import null_safe_join
from aislewise.operators.ordering import top_n_rows
from aislewise.operators.reshape import union_with_source
from aislewise.sources.files import list_folder, read_json, get_size_bytes, write_json

_EMPTY_MANIFEST = {"commit": -1, "version": -1, "layers": {}}


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table with one row per key.

    Each write adds a layer: a new directory whose rows supersede older rows with the same key, so upsert cost scales
    with the changed data. When the layer count exceeds `max_layers`, the newest layers are compacted. An older layer
    is included only once the newer layers total at least `merge_share` of its size. A manifest tracks the active
    layers, which avoids directory listings. It is written last and alternates between two files, so an interrupted
    write leaves the table unchanged.
    """

    spark: SparkSession
    path: str
    keys: tuple[str, ...]
    max_layers: int = 16
    merge_share: float = 0.5

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return self._manifest()["version"]

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with `rows`."""
        self._write(rows, version, {})

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Insert `rows`, replacing existing rows with the same key. Keys must be unique within `rows`."""
        self._write(rows, version, self._manifest()["layers"])
        manifest = self._manifest()
        names, sizes = zip(*manifest["layers"].items())
        if len(names) > self.max_layers:
            candidates = (
                i
                for i, size in enumerate(sizes)
                if sum(sizes[i + 1 :]) >= self.merge_share * size
            )
            start = next(candidates, len(names) - 2)
            self._write(
                self._merged(names[start:]),
                manifest["version"],
                dict(zip(names[:start], sizes)),
            )

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        names = tuple(self._manifest()["layers"])
        if not names:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return self._merged(names)

    def superseded_folders(self) -> list[str]:
        """Return the paths of superseded layers. Deleting them is left to the owner's retention policy."""
        manifest = self._manifest()
        names = (
            name
            for name in list_folder(self.spark, self.path)
            if "layer-" < name < _layer(manifest["commit"])
        )
        return [
            f"{self.path}/{name}"
            for name in sorted(names)
            if name not in manifest["layers"]
        ]

    def _merged(self, names: tuple[str, ...]) -> DataFrame:
        base = self.spark.read.parquet(f"{self.path}/{names[0]}")
        if len(names) == 1:
            return base
        reader = self.spark.read.schema(base.schema)
        changes = union_with_source(
            {name: reader.parquet(f"{self.path}/{name}") for name in names[1:]},
            "_layer",
        )
        latest_changes = top_n_rows(
            changes, [desc("_layer")], 1, by=self.keys, name="_place"
        ).select(base.columns)
        return null_safe_join(base, changes, self.keys, "left_anti").unionByName(
            latest_changes
        )

    def _write(
        self, rows: DataFrame, version: int | None, base_layers: dict[str, int]
    ) -> None:
        """Commit `rows` as a new layer on top of `base_layers`, a mapping of layer name to size in bytes."""
        previous = self._manifest()
        commit = previous["commit"] + 1
        new_version = previous["version"] + 1 if version is None else version
        layer_path = f"{self.path}/{_layer(commit)}"
        rows.write.mode("overwrite").parquet(layer_path)
        layers = base_layers | {_layer(commit): get_size_bytes(self.spark, layer_path)}
        write_json(
            self.spark,
            self._manifest_path(commit),
            {"commit": commit, "version": new_version, "layers": layers},
        )

    def _manifest(self) -> dict:
        manifests = (
            read_json(self.spark, self._manifest_path(slot)) or _EMPTY_MANIFEST
            for slot in range(2)
        )
        return max(manifests, key=lambda manifest: manifest["commit"])

    def _manifest_path(self, commit: int) -> str:
        return f"{self.path}/manifest-{commit % 2}.json"


def _layer(commit: int) -> str:
    return f"layer-{commit:012d}"
