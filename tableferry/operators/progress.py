"""Persistent log of a run's completed steps, so that a new process can resume it."""

from __future__ import annotations

import json
import uuid
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from tableferry.storage import StoragePath


class ProgressLog:
    """Stores one small JSON file per completed step in a per-run folder on shared storage.

    Reusing a folder resumes its run; a new folder starts a new run.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        root = StoragePath.at(spark, folder)
        self._steps = root / "steps"
        self._attempts = root / "attempts"

    def begin_attempt(self) -> int:
        """Register a new attempt that has pending work and return its 1-based number."""
        attempt = 1 + sum(name.isdigit() for name in self._attempts.names())
        (self._attempts / str(attempt)).write_text(uuid.uuid4().hex)
        return attempt

    def key(self, step: str) -> str:
        """Return an idempotency key for a step, stable across attempts and unique to this run."""
        return f"{(self._attempts / '1').read_text()}/{step}"

    def record(self, step: str, **metadata: object) -> None:
        """Persist a completed step with its metadata. Each step can be recorded only once."""
        (self._steps / f"{quote(step, safe='')}.json").write_text(json.dumps(metadata))

    def recorded(self) -> dict[str, dict]:
        """Return the metadata of every recorded step, keyed by step name."""
        return {
            unquote(name.removesuffix(".json")): json.loads(
                (self._steps / name).read_text()
            )
            for name in self._steps.names()
            if name.endswith(".json")
        }
