"""A versioned Parquet table with incremental, crash-safe updates."""

import json
import uuid
from collections.abc import Callable, Collection, Iterable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from crowdtone.folders import Folder
from crowdtone.sources.tables import read_paths

_COMMITS_DIR = "commits"


class VersionedTable:
    """A table that writes each update to new files and then commits it atomically.

    Spark cannot overwrite files that it is reading, and an interrupted overwrite loses the table.
    Each update is therefore written to a new folder (a layer), followed by a small numbered commit
    file that lists the table's current layers. Only a single writer is supported.

    Late rows can fall into any period, so rewriting the data a batch touches would rewrite the
    whole table. Instead, an update compacts only the layers that hold no more updates than it does.
    After n updates, both the layer count and the writes per row are at most log2(n) + 1.

    Args:
        combine: Reduces rows to one per key. Must be associative and commutative.
        lookup_by: The lookup key column. Layers are hash-partitioned on it into buckets of about
            `bucket_bytes`, so a lookup reads only the buckets that contain its keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        lookup_by: str | None = None,
        bucket_bytes: int = 32 * 2**20,
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._combine = combine
        self._lookup_by = lookup_by
        self._bucket_bytes = bucket_bytes
        self._folder = Folder(spark, path)
        self._written_in_this_run: set[str] = set()
        commits = self._folder.names(_COMMITS_DIR)
        self._commit: dict[str, Any] = {"version": -1, "layers": {}, "notes": {}}
        if commits:
            self._commit = json.loads(
                self._folder.read_text(f"{_COMMITS_DIR}/{commits[-1]}")
            )

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if there is none."""
        return self._commit["version"]

    @property
    def notes(self) -> dict[str, Any]:
        """The job metadata stored with the latest commit."""
        return self._commit["notes"]

    def paths(self) -> list[str]:
        """List the data folders of the current version."""
        return self._paths(self._commit["layers"])

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return all rows, or only those whose `lookup_by` key appears in `among`."""
        layers, buckets = self._commit["layers"], None
        if (
            among is not None
            and (max_buckets := max(map(_bucket_count, layers), default=1)) > 1
        ):
            buckets = {
                n
                for (n,) in among.select(self._bucket(max_buckets)).distinct().collect()
            }
        df = read_paths(self._spark, self._paths(layers, buckets), self._schema)
        if among is not None:
            df = df.join(
                among.select(self._lookup_by).distinct(), self._lookup_by, "left_semi"
            )
        return self._combine(df) if len(layers) > 1 else df

    def merge(
        self, version: int, changes: DataFrame, notes: dict[str, Any] | None = None
    ) -> None:
        """Merge `changes` (one row per key) into the table, unless `version` is committed."""
        retained_layers = dict(self._commit["layers"])
        layers_to_compact = []
        update_count = 1
        for layer in reversed(self._commit["layers"]):
            if retained_layers[layer] <= update_count:
                layers_to_compact.append(layer)
                update_count += retained_layers.pop(layer)
        size = sum(
            Folder(self._spark, self._folder / layer).size()
            for layer in layers_to_compact
        )
        buckets = (
            2 ** (size // self._bucket_bytes).bit_length() if self._lookup_by else 1
        )
        if layers_to_compact:
            existing_df = read_paths(
                self._spark, self._paths(layers_to_compact), self._schema
            )
            changes = self._combine(existing_df.unionByName(changes))
        self._add_layer(version, changes, update_count, retained_layers, notes, buckets)

    def replace(
        self, version: int, df: DataFrame, notes: dict[str, Any] | None = None
    ) -> None:
        """Overwrite the table, unless `version` is already committed."""
        self._add_layer(version, df, 1, {}, notes, buckets=1)

    def _bucket(self, num_buckets: int) -> Column:
        return expr(f"pmod(xxhash64({self._lookup_by}), {num_buckets}) AS bucket")

    def _paths(
        self, layers: Iterable[str], buckets: Collection[int] | None = None
    ) -> list[str]:
        """List the data folders of `layers`, optionally pruned to `buckets`.

        Bucket counts are powers of two, so each finer bucket maps to exactly one coarser bucket.
        """
        paths = []
        for layer in layers:
            if (num_buckets := _bucket_count(layer)) == 1:
                paths.append(layer)
                continue
            stored = set(self._folder.names(layer))
            selected = (
                stored
                if buckets is None
                else {f"bucket={n % num_buckets}" for n in buckets}
            )
            paths += [f"{layer}/{name}" for name in stored & selected]
        return [self._folder / path for path in paths]

    def _add_layer(
        self,
        version: int,
        df: DataFrame,
        update_count: int,
        retained_layers: dict[str, int],
        notes: dict | None,
        buckets: int,
    ) -> None:
        if version <= self.version:
            # Streaming state is saved only when the batch executes, so run replayed batches too.
            df.write.format("noop").mode("append").save()
            return
        layer = f"v{version}-{uuid.uuid4().hex}"
        if buckets > 1:
            layer = f"{layer}.{buckets}"
            df = df.select("*", self._bucket(buckets)).hint("rebalance", "bucket")
        df.write.parquet(
            self._folder / layer, partitionBy="bucket" if buckets > 1 else None
        )
        commit = {
            "version": version,
            "layers": {**retained_layers, layer: update_count},
            "notes": notes or {},
        }
        self._folder.write_text(_commit_file(version), json.dumps(commit))

        # Readers may still be on the previous version. Delete only older files from this run.
        in_use = {*self._commit["layers"], _commit_file(self.version)}
        superseded = self._written_in_this_run - in_use
        self._commit = commit
        self._written_in_this_run &= in_use
        self._written_in_this_run |= {layer, _commit_file(version)}
        for name in superseded:
            self._folder.discard(name)


def _commit_file(version: int) -> str:
    return f"{_COMMITS_DIR}/{version:020d}.json"


def _bucket_count(layer: str) -> int:
    return int(layer.partition(".")[2] or 1)
