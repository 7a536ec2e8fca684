"""Checkpoint completed grid points so that an interrupted grid search can resume."""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import SparkSession

from pledgecast.execution import run_in_parallel
from pledgecast.ml.features import FeatureModel
from pledgecast.sources.commits import CommitFolder, fingerprint
from pledgecast.sources.filesystem import FileSystem


class SearchJournal:
    """Search results keyed by grid point, each tagged with the ``run_no`` that produced it.

    If ``path`` is set, each result is persisted as it is recorded; otherwise results are only held
    in memory. ``identity`` identifies the input data. Results from different data are not
    comparable, so opening a journal with a different identity raises ``ValueError``.
    """

    def __init__(self, spark: SparkSession, path: str | None, identity: Mapping):
        self._spark = spark
        self._identity = dict(identity)
        self._results: dict[str, dict] = {}
        self._folder = CommitFolder(spark, path) if path else None
        self._features = CommitFolder(spark, f"{path}/features") if path else None
        self._files = FileSystem(spark, path) if path else None
        for key, file in (self._folder.committed() if path else {}).items():
            entry = json.loads(self._files.read_text(file))
            if entry["identity"] != self._identity:
                raise ValueError(
                    f"{path} holds a search on other rows, folds or settings"
                )
            self._results[key] = entry["result"]
        self.run_no = 1 + max(
            (result["run_no"] for result in self._results.values()), default=0
        )

    @property
    def is_stored(self) -> bool:
        """Whether results are persisted to storage."""
        return self._folder is not None

    def features(
        self,
        min_dfs: Sequence[int],
        fit_features: Callable[[], Mapping[int, FeatureModel]],
    ) -> Mapping[int, FeatureModel]:
        """Return a feature model per ``min_df``, fitting them only if they are not yet saved."""
        if not self._features:
            return fit_features()
        spark = self._spark
        key = fingerprint(sorted(self._identity.items()), sorted(min_dfs))
        if saved_path := self._features.committed().get(key):
            load = FeatureModel.read().session(spark).load
            loaded = run_in_parallel(
                spark, [partial(load, f"{saved_path}/{min_df}") for min_df in min_dfs]
            )
            return dict(zip(min_dfs, loaded, strict=True))
        fitted = fit_features()

        def write(folder: str) -> None:
            save_fns = {
                min_df: fitted[min_df].write().session(spark).save for min_df in min_dfs
            }
            run_in_parallel(
                spark,
                [
                    partial(save, f"{folder}/{min_df}")
                    for min_df, save in save_fns.items()
                ],
            )

        self._features.commit(key, write)
        return fitted

    def result(self, point: Mapping) -> dict | None:
        """Return a grid point's result from this or an earlier run, or None if not completed."""
        return self._results.get(_grid_point_key(point))

    def record(self, point: Mapping, result: Mapping) -> None:
        """Record the result of a completed grid point."""
        result = {**result, "run_no": self.run_no}
        if self._folder:
            entry = json.dumps(
                {"identity": self._identity, "point": point, "result": result}
            )
            self._folder.commit(
                _grid_point_key(point), lambda file: self._files.write_text(file, entry)
            )
        self._results[_grid_point_key(point)] = result


def _grid_point_key(point: Mapping) -> str:
    return fingerprint(sorted(point.items()))
