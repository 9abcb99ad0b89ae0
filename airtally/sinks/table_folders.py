"""Plain Parquet directories as an alternative to database tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from airtally.sinks.batch_tables import BatchTable
from airtally.sinks.tables import run_writes_concurrently
from airtally.storage import list_child_names, make_folder, move


@dataclass(frozen=True)
class ParquetTableStore:
    """A store with one directory of Parquet files per table under ``path``."""

    path: str

    def append_once(
        self, tables: Mapping[str, DataFrame], stream: str, batch_id: int
    ) -> None:
        """Append a micro-batch to the tables exactly once, without changing their schemas.

        Each batch is staged once, then its files are moved into the target directory. A retry moves
        any remaining staged files.
        """

        def append_table(table: str, df: DataFrame) -> None:
            staging_table = BatchTable(
                spark, f"{self.path}/_{stream}/{table}", df.schema.toDDL()
            )
            if not staging_table.has(batch_id):
                staging_table.write(df, batch_id)
            make_folder(spark, f"{self.path}/{table}")
            for name in list_child_names(spark, staging_table.folder(batch_id)):
                if name.endswith(".parquet"):
                    move(
                        spark,
                        f"{staging_table.folder(batch_id)}/{name}",
                        f"{self.path}/{table}/{name}",
                    )

        spark = next(iter(tables.values())).sparkSession
        run_writes_concurrently(
            spark, [partial(append_table, *entry) for entry in tables.items()]
        )
