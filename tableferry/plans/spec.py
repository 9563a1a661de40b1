"""Transfer and job specifications. They hold no data and don't require a Spark session."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum
from typing import TYPE_CHECKING

from tableferry.errors import ConfigError

if TYPE_CHECKING:
    from tableferry.plans.slices import Bounds, Slices
    from tableferry.sources.base import Source

log = logging.getLogger(__name__)

DEFAULT_AUDIT_TABLE = "transfer_audit.transfer_audit_log"


class WriteMode(Enum):
    """How a transfer handles an existing target. A missing target is always created."""

    OVERWRITE = "overwrite"
    APPEND = "append"
    IGNORE = "ignore"
    ERROR = "error"

    @classmethod
    def parse(cls, name: WriteMode | str | None, strict: bool = False) -> WriteMode:
        """Parse a write mode name, ignoring case.

        ``None`` defaults to overwrite. An unknown name raises ``ConfigError`` if ``strict``, and
        otherwise falls back to overwrite with a warning.
        """
        if isinstance(name, WriteMode):
            return name
        if name is None:
            return cls.OVERWRITE
        if name.lower() not in WRITE_MODE_NAMES:
            if strict:
                raise ConfigError(
                    f"write mode {name!r} is none of {', '.join(WRITE_MODE_NAMES)}"
                )
            log.warning("Unknown write mode %r is taken as overwrite", name)
        return WRITE_MODE_NAMES.get(name.lower(), cls.OVERWRITE)


WRITE_MODE_NAMES = {mode.value: mode for mode in WriteMode} | {
    "errorifexists": WriteMode.ERROR
}


@dataclass(frozen=True)
class Selection:
    """The columns and rows to read from a source table.

    ``columns`` and ``where`` are SQL in the source's dialect and are pushed down to it. The filter
    may reference unselected columns. An empty list, or one containing ``*``, selects all
    columns. ``split_column`` overrides the automatically chosen key for parallel reads.
    """

    table: str
    columns: Sequence[str] = ("*",)
    where: str | None = None
    database: str | None = None
    split_column: str | None = None

    @property
    def expressions(self) -> list[str]:
        """The select list sent to the source."""
        return ["*"] if not self.columns or "*" in self.columns else list(self.columns)


@dataclass(frozen=True)
class ReadLimits:
    """Load limits for a remote source: concurrent reads and rows per fetch.

    A ``balanced`` read first queries the source for row counts by key range, to distribute rows
    evenly across connections. Otherwise the ranges have equal width, which suits dense, unique
    keys.
    """

    parallelism: int = 10
    fetch_size: int = 10_000
    balanced: bool = True

    def __post_init__(self) -> None:
        if self.parallelism < 1 or self.fetch_size < 1:
            raise ConfigError("parallelism and fetch size must be at least 1")


@dataclass(frozen=True)
class Transfer:
    """A source selection and the catalog table it is written to.

    ``target`` is ``table`` or ``database.table``; unqualified names use the job's target database.
    ``column_types``, such as ``"tags array<string>"``, restores types that JDBC can only return
    as strings. ``limits`` and ``audited`` override the job's settings for this transfer.
    ``slices`` overrides the source's default partitioning for parallel reads.
    """

    selection: Selection
    target: str
    mode: WriteMode | str | None = WriteMode.OVERWRITE
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    column_types: str | None = None
    limits: ReadLimits | None = None
    audited: bool = True
    slices: Slices | Bounds | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "mode", WriteMode.parse(self.mode))


@dataclass(frozen=True)
class Job:
    """An ordered sequence of transfers from one source.

    ``audit_table`` receives one record per transfer; ``None`` disables auditing.
    ``count_targets`` collects each target's counts right after its transfer. ``check_types``
    validates column types as well as names against an existing target. ``tables_at_once`` is the
    maximum number of targets loaded concurrently, each using its own connections.
    """

    job_id: str
    source: Source
    transfers: Sequence[Transfer]
    target_database: str | None = None
    limits: ReadLimits = ReadLimits()
    audit_table: str | None = DEFAULT_AUDIT_TABLE
    source_cluster: str = "source"
    target_cluster: str = "target"
    count_targets: bool = False
    check_types: bool = False
    tables_at_once: int = 1

    def __post_init__(self) -> None:
        if self.tables_at_once < 1:
            raise ConfigError("a job must run at least one table at once")
