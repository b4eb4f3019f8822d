"""High-level API for loading .xlsx files, in order, into the tables under a root directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.plans.catalog.stamping import stamp_stored_catalog
from pricebook.plans.database.changes import database_table, load_in_place
from pricebook.plans.ingest.loader import (
    RECEIPT,
    TARGETS,
    Deliveries,
    Loader,
    LoadResult,
)
from pricebook.schemas import DATABASE_NAMES
from pricebook.sources.database import Database, DatabaseTable


class RunStopped(Exception):
    """Raised when a run stops at a missing or invalid file. Earlier files stay loaded and are listed in ``result``."""

    def __init__(self, message: str, result: LoadResult):
        super().__init__(message)
        self.result = result


class Pricebook:
    """The price history, catalog and offer tables stored under ``root``. ``options`` are passed to ``Loader``.

    Each call starts a new run, so loading a price list twice appends it to the history twice. To resume a run
    that crashed or stopped, call again with the same paths and ``run_id``; files that are already loaded are
    skipped.
    """

    def __init__(self, spark: SparkSession, root: str, **options):
        self._spark = spark
        self._loader = Loader(spark, root, **options)

    def read(self, table: str) -> DataFrame:
        """Read the 'history', 'catalog', 'offers' or 'legacy_offers' table."""
        return self._loader.tables[table].read()

    def loaded_files(self, table: str) -> DataFrame:
        """Return the files loaded into ``table``, with ``rows_loaded`` and, for offers, insert and update counts."""
        return self._loader.tables[table].receipts(RECEIPT)

    def load_history(
        self, paths: Sequence[str], run_id: int | None = None
    ) -> LoadResult:
        """Append price lists to the history."""
        return self._checked(
            self._loader.load(self._deliveries(run_id, price=paths), "history")
        )

    def load_catalog(
        self, paths: Sequence[str], run_id: int | None = None
    ) -> LoadResult:
        """Upsert price lists into the catalog."""
        return self._checked(
            self._loader.load(self._deliveries(run_id, price=paths), "catalog")
        )

    def load_offers(
        self, paths: Sequence[str], run_id: int | None = None
    ) -> LoadResult:
        """Upsert offer sheets into the offer table."""
        return self._checked(
            self._loader.load(self._deliveries(run_id, offer=paths), "offers")
        )

    def load_legacy_offers(
        self, paths: Sequence[str], run_id: int | None = None
    ) -> LoadResult:
        """Upsert offer sheets into the legacy offer table."""
        return self._checked(
            self._loader.load(self._deliveries(run_id, offer=paths), "legacy_offers")
        )

    def apply_offers(self) -> int:
        """Apply offer savings to the catalog and return the number of rows that match an offer."""
        return stamp_stored_catalog(
            self._loader.tables["catalog"], self.read("offers")
        ).counts["matched"]

    def refresh(
        self,
        price_paths: Sequence[str],
        offer_paths: Sequence[str],
        run_id: int | None = None,
    ) -> LoadResult:
        """Load history, catalog and offers, then apply offers to the catalog, even if either run stopped early."""
        return self._checked(
            self._loader.refresh(
                self._deliveries(run_id, price=price_paths, offer=offer_paths)
            )
        )

    def take_over(self, table: str, source_df: DataFrame) -> int:
        """Bootstrap a table that has never been written from ``source_df`` and return the row count.

        Database column names are accepted. Unknown columns are dropped and missing columns are filled with null,
        except that missing ids are generated.
        """
        target = self._loader.tables[table].pinned()
        if target.is_written():
            raise ValueError(f"{target.path} is already in use")
        conformed_df = source_df.withColumnsRenamed(
            {db_name: name for name, db_name in DATABASE_NAMES.items()}
        ).to(target.schema)
        return target.replace(
            target.numbered(conformed_df), counts={"rows": F.count("*")}
        ).counts["rows"]

    def publish(self, table: str, database: Database, db_table: str) -> int:
        """Atomically replace the rows of ``db_table`` with those of ``table`` and return the row count.

        Ids are generated by the database.
        """
        source = self._loader.tables[table]
        df = source.read()
        if df.isEmpty():
            raise ValueError(
                f"{source.path} has no rows, and publishing it would only empty {db_table}"
            )
        return DatabaseTable(
            self._spark, database, db_table, source.schema, DATABASE_NAMES
        ).append(df, replace=True)

    def load_in_database(
        self, table: str, paths: Sequence[str], database: Database, db_table: str
    ) -> LoadResult:
        """Load workbooks directly into ``db_table`` in a single transaction, using the load rules of ``table``.

        Only the load report is stored under ``root``. For offers it has per-file ``inserted`` and ``updated`` counts.
        """
        input_files = self._deliveries(None, **{TARGETS[table].kind: paths})
        target = database_table(self._spark, TARGETS[table].table, database, db_table)
        return self._checked(
            LoadResult(load_in_place(self._loader, input_files, table, target), {})
        )

    def _deliveries(self, run_id: int | None, **paths: Sequence[str]) -> Deliveries:
        return Deliveries.from_paths(self._spark, run_id=run_id, **paths)

    def _checked(self, result: LoadResult) -> LoadResult:
        # A call has at most two runs and each stops at its first failure, so take(2) is enough.
        failures = (
            []
            if self._loader.pass_over_failures
            else result.failures.orderBy("load_id").take(2)
        )
        if failures:
            raise RunStopped(
                "; ".join(
                    f"{row.file_path}: {row.status} ({row.detail})" for row in failures
                ),
                result,
            )
        return result
