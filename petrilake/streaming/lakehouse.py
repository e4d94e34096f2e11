"""Streaming lakehouse refresh: deliveries update silver, then gold, under stable catalog names."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from petrilake.operators.grids import union_by_name
from petrilake.plans.refresh import Lakehouse
from petrilake.plans.silver import SILVER_FAMILIES, cleanse
from petrilake.plans.totals import control_totals
from petrilake.policy import DEFAULT_WINDOW, ReportingWindow
from petrilake.schemas import GOLD, SILVER
from petrilake.session import run_concurrently
from petrilake.sources.deliveries import (
    DELIVERY_SCHEMA,
    RECENCY_COLUMNS,
    explode_delivery_lines,
    get_latest_distinct_deliveries,
)
from petrilake.sources.families import FAMILIES, filter_by_family, with_family_number
from petrilake.sources.landing import LandingZone, resolve_landing_zone
from petrilake.sources.tables import Layer
from petrilake.sources.versioned import NO_BATCH, KeyedTable
from petrilake.sources.workspace import checkpoint
from petrilake.streaming.job import StreamJob


@dataclass(frozen=True)
class _LiveSilver(Layer):
    """A silver layer backed by tables keyed on source file path."""

    tables: Mapping[str, KeyedTable] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        return self.tables[name].read().select(SILVER[name].names)


class LiveLakehouse(StreamJob):
    """Keeps both layers equal to a full rebuild from ``landing`` and each path's latest delivery.

    All sixteen tables are published as ``<catalog>_silver.*`` and ``<catalog>_gold.*`` before the
    first delivery. Each batch replaces only the silver rows of the files it contains, then
    publishes a gold release without rewriting unaffected tables. The gold catalog entries are
    updated only once a release is complete, so a failure leaves them on the last successful one.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        landing: LandingZone | str,
        catalog: str,
        window: ReportingWindow = DEFAULT_WINDOW,
        verify: bool = False,
    ) -> None:
        super().__init__(spark, location)
        self._landing, self._window = landing, window
        self.lakehouse = Lakehouse(spark, location, verify=verify, catalog=catalog)
        self._tables = {
            name: KeyedTable(
                spark,
                f"{location}/silver/{name}",
                StructType([*DELIVERY_SCHEMA, *table_schema]),
                key=["file_path"],
                order=RECENCY_COLUMNS,
            )
            for name, table_schema in SILVER.items()
        }

    def read(self) -> DataFrame:
        """Return the control totals of every table, read through the catalog."""
        return union_by_name(
            *(
                control_totals(self.lakehouse.namespace(layer), tables).select(
                    lit(layer).alias("layer"), "*"
                )
                for layer, tables in (("silver", SILVER), ("gold", GOLD))
            )
        )

    def _start(self, stream_df: DataFrame, **trigger: bool | str) -> StreamingQuery:
        if self.lakehouse.releases():
            # The previous run may have stopped after writing a release but before registering it.
            self._register_silver()
            self.lakehouse.register()
        else:
            self._load_landed()
            self._publish(NO_BATCH)
        return super()._start(stream_df, **trigger)

    def _load_landed(self) -> None:
        missing_tables = [
            name for name, table in self._tables.items() if not table.exists()
        ]
        with resolve_landing_zone(self.spark, self._landing).split(
            FAMILIES
        ) as lines_by_family:

            def load_table(name: str) -> None:
                family = SILVER_FAMILIES[name]
                self._tables[name].append(cleanse(lines_by_family[family], family))

            run_concurrently(self.spark, load_table, missing_tables)

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_by_family(stream_df, *FAMILIES)

    def _last_batch(self) -> int:
        return self.lakehouse.label()["batch_id"]

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_df = checkpoint(get_latest_distinct_deliveries(batch_df))
        family_numbers_df = (
            with_family_number(latest_df, FAMILIES).select("family_no").distinct()
        )
        delivered_families = {
            FAMILIES[family_no] for (family_no,) in family_numbers_df.collect()
        }

        def replace_file_rows(name: str) -> None:
            family = SILVER_FAMILIES[name]
            table = self._tables[name]
            if family in delivered_families and table.last_batch() < batch_id:
                files_df = filter_by_family(latest_df, family)
                table.replace(
                    files_df,
                    cleanse(explode_delivery_lines(files_df), family),
                    batch_id,
                )

        run_concurrently(self.spark, replace_file_rows, self._tables)
        self._publish(batch_id)

    def _register_silver(self) -> None:
        namespace = self.lakehouse.namespace("silver")

        def register_table(name: str) -> None:
            namespace.define(name, self._tables[name].as_sql(SILVER[name].names))

        run_concurrently(self.spark, register_table, self._tables)

    def _publish(self, batch_id: int) -> None:
        self._register_silver()
        label = {"batch_id": batch_id, "window": str(self._window)}
        prev_label = self.lakehouse.label()
        changed = None
        if prev_label and prev_label["window"] == label["window"]:
            changed = [
                n for n, table in self._tables.items() if table.last_batch() == batch_id
            ]
        silver = _LiveSilver(self.spark, f"{self.location}/silver", tables=self._tables)
        self.lakehouse.publish(silver, self._window, label, changed)
