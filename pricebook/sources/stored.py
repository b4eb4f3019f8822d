"""Versioned Parquet tables with atomic commits.

Spark cannot overwrite a directory that it is reading, and a failed append leaves partial data behind.
Every change is therefore a regular Spark write to a new, versioned directory under the table::

    <table>/write=00000001-full-.../             full snapshot of the table
    <table>/write=00000002-part-.../             appended rows
    <table>/write=00000003-by.offer_id-.../      upserted rows, which replace older rows with the same key
    <table>/receipts/write=00000002-part-.../    optional manifest of what that write covers

A write is committed once both its data and its receipt, if any, have Spark's ``_SUCCESS`` marker. Nothing
is renamed or deleted, so concurrent readers are unaffected and a failed write leaves the table unchanged.
If two writers race for the same version, at most one succeeds.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricebook.operators.joins import lookup_join
from pricebook.operators.numbering import DENSE_ID_THRESHOLD, with_new_ids
from pricebook.sources import files
from pricebook.workspace import underutilizes_cores, run_concurrently

log = logging.getLogger(__name__)

# Tombstone flag: an upserted row with this column set to true only deletes the older rows with its key.
WITHDRAWN = "_withdrawn"


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer modified the table first. The write is not committed and the job can be retried."""


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return spark.range(0).limit(0).to(schema.toNullable())


def _save(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.partitionBy(*partition_by).parquet(path)


class WriteResult:
    """A committed write and the metrics (``counts``) observed during it."""

    def __init__(
        self, read_back: Callable[[], DataFrame], counts: dict[str, int | float]
    ):
        self._read_back = read_back
        self.counts = counts

    @cached_property
    def rows(self) -> DataFrame:
        """The written rows, with all their columns, read back from storage."""
        return self._read_back()


class _Folder(NamedTuple):
    number: int
    kind: str
    proof: str
    attempt: str
    label: str

    @classmethod
    def parse(cls, name: str) -> "_Folder":
        version, *other_fields = name.removeprefix("write=").split(
            "-", len(cls._fields) - 1
        )
        return cls(int(version), *other_fields)

    @property
    def name(self) -> str:
        return f"write={self.number:08d}-{self.kind}-{self.proof}-{self.attempt}-{self.label}"

    @property
    def keys(self) -> tuple[str, ...]:
        return tuple(self.kind.split(".")[1:])


@dataclass(frozen=True, eq=False)
class StoredTable:
    """A versioned Parquet table at ``path``. Before the first write it contains ``initial``, or is empty.

    All write methods accept three options. ``label`` is an idempotency key that a restarted job can check with
    ``has(label)``. ``receipt`` is a manifest DataFrame, such as the list of loaded files, that is committed
    atomically with the data and exposed by ``receipts``. ``counts`` defines named aggregate metrics to observe
    during the write; they are logged and saved next to the data in ``_counts.json``.

    Columns not in ``schema`` are stored with the write as an audit trail and ignored by ``read``. The table is
    compacted after ``max_parts`` upserts to keep reads cheap.
    """

    spark: SparkSession
    path: str
    schema: StructType
    initial: DataFrame | None = None
    partition_by: Sequence[str] = ()
    max_parts: int = 16
    pinned_number: int | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "StoredTable":
        """Open an existing table, inferring the schema from its latest commit."""
        folders = cls(spark, path, StructType())._folders()
        if not folders:
            raise FileNotFoundError(f"No table has been written to {path}")
        latest_df = spark.read.parquet(files.escape_glob(f"{path}/{folders[-1].name}"))
        return cls(spark, path, latest_df.drop(WITHDRAWN).schema)

    def pinned(self) -> Self:
        """Return a copy pinned for one write, which raises ``ConcurrentWriteError`` if another write commits first."""
        return replace(self, pinned_number=self._next_number())

    def read(self) -> DataFrame:
        """Read the current snapshot of the table. Columns missing from older files are read as null."""
        active_folders = self._current_folders()
        rows = self._with_initial(active_folders)
        for keys in {folder.keys for folder in active_folders if folder.keys}:
            upserts_df = self._scan(
                [folder for folder in active_folders if folder.keys == keys],
                self.schema,
            )
            latest_writes_df = upserts_df.groupBy(*keys).agg(
                F.max("write").alias("newest")
            )
            rows = (
                lookup_join(rows, latest_writes_df, keys)
                .filter("newest IS NULL OR write >= newest")
                .drop("newest")
            )
        return rows.filter(f"{WITHDRAWN} IS NOT TRUE").select(*self.schema.names)

    def is_written(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._folders())

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(folder.label == label for folder in self._folders(f"*-{label}"))

    def newest_label(self) -> str:
        """Return the label of the latest commit, or an empty string if there is none."""
        return "".join(folder.label for folder in self._folders()[-1:])

    def receipts(self, schema: StructType) -> DataFrame:
        """Read the receipts of all committed writes."""
        paths = [
            f"{self.path}/receipts/{folder.name}"
            for folder in self._folders()
            if folder.proof == "receipt"
        ]
        if not paths:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*map(files.escape_glob, paths))

    def superseded_files(self) -> list[str]:
        """Return glob patterns for obsolete Parquet files, which can be deleted once no reader needs them."""
        active_folders = self._current_folders()
        obsolete_folders = [
            folder
            for folder in self._folders()
            if active_folders and folder.number < active_folders[0].number
        ]
        partition_glob = "*/" * len(self.partition_by)
        return [
            f"{files.escape_glob(self.path)}/{folder.name}/{partition_glob}*.parquet"
            for folder in obsolete_folders
        ]

    def replace(self, rows: DataFrame, **options) -> WriteResult:
        """Overwrite the table with ``rows``, which may be derived from ``read()``."""
        return self._write(rows, self._next_number(), "full", **options)

    def append(self, rows: DataFrame, **options) -> WriteResult:
        """Append ``rows`` without rewriting existing data."""
        return self._add(rows, "part", **options)

    def upsert(self, rows: DataFrame, keys: Sequence[str], **options) -> WriteResult:
        """Upsert ``rows`` by ``keys``. A row with a null in any key column never replaces an existing row."""
        result = self._add(rows, ".".join(["by", *keys]), **options)
        replace(self, pinned_number=None).compact()
        return result

    def compact(
        self, transform: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Rewrite the table as a single snapshot if it has more than ``max_parts`` active commits."""
        if len(self._current_folders()) > self.max_parts:
            # A write conflict is safe to ignore: the next call retries the compaction.
            with suppress(ConcurrentWriteError):
                self.pinned().replace(transform(self.read()))

    def store_initial(self) -> None:
        """Write the initial rows if the table still depends on them. This never changes what readers see."""
        if self.initial is None or not self._rests_on_initial(self._current_folders()):
            return
        # Large tables are copied as is, because a better layout is not worth the shuffle.
        rows = self.initial
        if self.partition_by and underutilizes_cores(rows):
            rows = rows.hint("rebalance", *self.partition_by)
        self._write(rows, 0, "full", label="initial")

    @property
    def id_column(self) -> str:
        """Name of the ID column, which is the first column in tables that have one."""
        return self.schema.names[0]

    def numbered(self, rows: DataFrame) -> DataFrame:
        """Assign IDs to rows that lack one, in row order, continuing after the stored IDs."""
        if self.id_column not in rows.columns:
            rows = rows.withColumn(self.id_column, F.lit(None).cast("long"))
        return with_new_ids(rows, self.id_column, *self._id_bounds())

    def add_columns(self, columns: StructType, *, label: str = "") -> None:
        """Add nullable columns without rewriting existing data. Later ``open`` calls see the new schema."""
        self.append(
            empty_dataframe(self.spark, StructType([*self.schema, *columns])),
            label=label,
        )

    def _folders(self, pattern: str = "*") -> list[_Folder]:
        """List the folders of committed writes in version order."""
        marker_glob = f"{files.escape_glob(self.path)}/{{write={pattern},receipts/write={pattern}}}/_{{SUCCESS,REFUSED}}"
        markers = [
            path.split("/")[-3:] for path in files.glob_paths(self.spark, marker_glob)
        ]
        receipts = {name for parent, name, _ in markers if parent == "receipts"}
        aborted = {name for _, name, marker in markers if marker == "_REFUSED"}
        folders = map(
            _Folder.parse,
            sorted(
                {name for parent, name, _ in markers if parent != "receipts"} - aborted
            ),
        )
        return [
            folder
            for folder in folders
            if folder.proof == "plain" or folder.name in receipts
        ]

    def _next_number(self) -> int:
        return self.pinned_number or 1 + max(
            (folder.number for folder in self._folders()), default=0
        )

    def _id_bounds(self) -> tuple[int | None, int | None]:
        """Return the ID bounds. If the latest commit is an append, it has the highest IDs and the rest can be skipped."""
        bound_exprs = [F.min(self.id_column), F.max(self.id_column)]
        active_folders = self._current_folders()
        if active_folders and active_folders[-1].kind == "part":
            _, max_id = (
                self._scan(active_folders[-1:], self.schema).agg(*bound_exprs).first()
            )
            if 0 < (max_id or 0) < DENSE_ID_THRESHOLD:
                return None, max_id
        return tuple(self._with_initial(active_folders).agg(*bound_exprs).first())

    def _current_folders(self) -> list[_Folder]:
        folders = self._folders()
        snapshot_index = max(
            (index for index, folder in enumerate(folders) if folder.kind == "full"),
            default=0,
        )
        return folders[snapshot_index:]

    def _rests_on_initial(self, active_folders: Sequence[_Folder]) -> bool:
        return self.initial is not None and all(
            folder.kind != "full" for folder in active_folders
        )

    def _with_initial(self, active_folders: Sequence[_Folder]) -> DataFrame:
        """Read the active folders, unioned with the initial rows if those have not been written yet."""
        schema = StructType(list(self.schema)).add(WITHDRAWN, "boolean")
        dfs = (
            [self._scan(active_folders, schema)]
            if active_folders or self.initial is None
            else []
        )
        if self._rests_on_initial(active_folders):
            dfs.append(self.initial.to(schema).withColumn("write", F.lit("")))
        return reduce(DataFrame.unionByName, dfs)

    def _scan(self, folders: Sequence[_Folder], schema: StructType) -> DataFrame:
        """Read ``folders``, adding a ``write`` partition column that sorts in commit order."""
        schema = StructType(list(schema)).add("write", "string")
        if not folders:
            return empty_dataframe(self.spark, schema)
        paths = [files.escape_glob(f"{self.path}/{folder.name}") for folder in folders]
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _add(self, rows: DataFrame, kind: str, **options) -> WriteResult:
        version = self._next_number()
        # The first write to a table that starts empty is a full snapshot, so a later job's ``initial`` is ignored.
        kind = "full" if version == 1 and self.initial is None else kind
        return run_concurrently(
            self.spark,
            partial(self._write, rows, version, kind, **options),
            self.store_initial,
        )[0]

    def _write(
        self,
        rows: DataFrame,
        version: int,
        kind: str,
        *,
        label: str = "",
        receipt: DataFrame | None = None,
        counts: Mapping[str, Column] | None = None,
    ) -> WriteResult:
        self._check(rows, label)
        folder = _Folder(
            version,
            kind,
            "plain" if receipt is None else "receipt",
            uuid.uuid4().hex[:12],
            label,
        )
        observation = Observation()
        if counts:
            rows = rows.observe(
                observation, *[expr.alias(name) for name, expr in counts.items()]
            )
        writes = [partial(_save, rows, f"{self.path}/{folder.name}", self.partition_by)]
        if receipt is not None:
            writes.append(
                partial(_save, receipt, f"{self.path}/receipts/{folder.name}")
            )
        run_concurrently(self.spark, *writes)
        # The later of two concurrent writers always detects the conflict. Version 0 is exempt: its writes are identical.
        if version and self._folders(f"{version:08d}-*") != [folder]:
            files.write_text(self.spark, f"{self.path}/{folder.name}/_REFUSED", "")
            raise ConcurrentWriteError(f"{self.path} was changed by another writer")
        metrics = observation.get if counts else {}
        if metrics:
            files.write_text(
                self.spark,
                f"{self.path}/{folder.name}/_counts.json",
                json.dumps(metrics),
            )
        log.info("Wrote %s/%s %s", self.path, folder.name, metrics or "")
        return WriteResult(
            lambda: self._scan([folder], rows.schema).select(*rows.columns), metrics
        )

    def _check(self, rows: DataFrame, label: str) -> None:
        if not re.fullmatch(r"[A-Za-z0-9_-]*", label):
            raise ValueError(
                f"A label may hold only letters, digits, '_' and '-': {label!r}"
            )
        actual_fields = {field.simpleString() for field in rows.schema}
        missing_fields = [
            field.simpleString()
            for field in self.schema
            if field.simpleString() not in actual_fields
        ]
        if missing_fields:
            raise ValueError(f"Rows for {self.path} lack the columns {missing_fields}")
