"""Read and write access to the source system tables for the operational jobs."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stockloom.functions.amounts import zero_if_null, total
from stockloom.operators.joins import lookup
from stockloom.sources.extracts import Extracts
from stockloom.sources.schemas import SOURCE_SCHEMAS
from stockloom.sources.tables import TableSet

STOCK_KEY = ["store_no", "item_no"]


def new_rows_table_name(table: str) -> str:
    """Return the name of the table holding rows appended to a source table since it was extracted."""
    return f"new_{table}"


@dataclass(frozen=True)
class Operations:
    """A writable table overlay on top of read-only extracts.

    Rows appended to a log or feed are stored separately in `new_<table>`. A current-state table is copied on first
    write and then read from the overlay. Later jobs and the warehouse load read the merged view through `sources`.
    """

    tables: TableSet
    extracts: Extracts

    @classmethod
    def open(cls, spark: SparkSession, source_dir: str, output_dir: str | None) -> Self:
        """Open the extracts in `source_dir`, overlaid with the changes stored in `output_dir`."""
        return cls(TableSet.open(spark, output_dir), Extracts(spark, source_dir))

    @property
    def sources(self) -> Extracts:
        """The source tables with all changes applied."""
        overrides = {}
        for table in SOURCE_SCHEMAS:
            if table in self.tables:
                overrides[table] = self.tables.read(table)
            elif new_rows_table_name(table) in self.tables:
                extracted = self.extracts[table]
                if table == "sync_lines":
                    # Drop orphaned extract lines whose `sync_no` has since been assigned to a new sync run.
                    new_runs = self.tables.read(
                        new_rows_table_name("sync_runs")
                    ).select("sync_no")
                    extracted = lookup(extracted, new_runs, ["sync_no"], "left_anti")
                overrides[table] = extracted.union(
                    self.tables.read(new_rows_table_name(table)).select(
                        extracted.columns
                    )
                )
        return self.extracts.replacing(**overrides)

    def append(
        self, table: str, df: DataFrame, extra_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows to a log or change feed and return the written rows."""
        return self.tables.append(
            new_rows_table_name(table),
            df.select(*self.extracts[table].columns, *extra_columns),
        )

    def upsert(self, table: str, df: DataFrame, key: Sequence[str]) -> None:
        """Upsert rows into a current-state table by `key`."""
        df = df.select(self.extracts[table].columns)
        if table in self.tables:
            self.tables.upsert(table, df, key)
        else:
            self.tables.replace(
                table,
                self.extracts[table].join(df, list(key), "left_anti").unionByName(df),
            )

    def move_stock(self, movements: DataFrame, updated_at: datetime) -> None:
        """Apply `quantity_change` and `reserved_change` to the current stock for each `store_no` and `item_no`."""
        net_changes = movements.groupBy(*STOCK_KEY).agg(
            total("quantity_change").alias("quantity_change"),
            total("reserved_change").alias("reserved_change"),
        )
        updated_stock = net_changes.join(
            self.sources["store_stock"], STOCK_KEY, "left"
        ).withColumns(
            {
                "in_store_quantity": zero_if_null("in_store_quantity")
                + col("quantity_change"),
                "reserved_quantity": zero_if_null("reserved_quantity")
                + col("reserved_change"),
                "updated_at": lit(updated_at),
            }
        )
        self.upsert("store_stock", updated_stock, STOCK_KEY)
