"""The daily pipeline: from the hospital source systems through landing, bronze and silver to the five marts."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from tallyward import schemas
from tallyward.bronze import csv_tables
from tallyward.bronze.hospital_tables import read_valid_rows, set_bad_lines_aside
from tallyward.functions.dates import LOCAL_ZONE, format_run_timestamp
from tallyward.gold.jobs import MARTS
from tallyward.ingestion.extract import ingest, require_success
from tallyward.parallel import run_concurrently
from tallyward.registry.lookups import Registry
from tallyward.registry.outputs import RegistryOutputs
from tallyward.silver import loads
from tallyward.silver.jobs import JOB_NAMES
from tallyward.silver.tables import read_silver
from tallyward.sources.hospital_systems import HospitalSystems
from tallyward.sources.landing import LandingZone
from tallyward.storage.files import Files
from tallyward.storage.table import Step
from tallyward.storage.warehouse import Warehouse
from tallyward.upkeep.compaction import compact_tables, list_tables

STAGES = ("extract", "registry", "bronze", "silver", "gold")

_logger = logging.getLogger(__name__)


class OutOfOrderRunError(RuntimeError):
    """Raised when a run would lose rows extracted by another run, or overwrite newer tables with older rows."""


@dataclass(frozen=True)
class DailyRun:
    """One run of all pipeline stages. Stages exchange data only through files and stored tables.

    A failed stage stops the run. Rerunning with the same `run_time` skips the completed stages
    and retries the failed one, producing the same tables as an uninterrupted run.
    """

    run_time: datetime
    systems: HospitalSystems
    control: DataFrame
    registry: Registry
    claims_folder: str
    cpt_folder: str
    zone: LandingZone
    warehouse: Warehouse
    lookback: timedelta = timedelta(0)

    def execute(self, through: str = STAGES[-1]) -> None:
        """Run the unfinished stages up to and including `through`."""
        files = Files(self.warehouse.spark)
        runs_folder = self.warehouse.path("control/runs")
        self._require_turn(files, runs_folder)
        marker_folder = f"{runs_folder}/{format_run_timestamp(self.run_time)}"
        files.make_folder(marker_folder)
        stage_methods = (
            self.extract,
            self.check_registry,
            self.load_bronze,
            self.load_silver,
            self.build_marts,
        )
        for stage, run_stage in zip(STAGES, stage_methods[: STAGES.index(through) + 1]):
            if not files.exists(f"{marker_folder}/{stage}"):
                _logger.info("Stage %s of the run at %s begins", stage, self.run_time)
                run_stage()
                files.create_text(f"{marker_folder}/{stage}", "finished\n")

    def extract(self) -> None:
        require_success(
            ingest(
                self.systems,
                self.control,
                self.zone,
                self.warehouse,
                self.run_time,
                self.lookback,
            )
        )

    def check_registry(self) -> None:
        run_date = self.run_time.astimezone(LOCAL_ZONE).date()
        providers_df = (
            read_valid_rows(self.zone, "providers")
            .select("datasource", *schemas.PROVIDERS.names)
            .distinct()
        )
        outputs = RegistryOutputs(self.zone.spark, self.zone.path("landing"), run_date)
        outputs.write_all(providers_df, self.registry.answers(providers_df, run_date))

    def load_bronze(self) -> None:
        self._side_by_side(
            partial(csv_tables.load_claims, self.warehouse, self.claims_folder),
            partial(csv_tables.load_cpt_codes, self.warehouse, self.cpt_folder),
            partial(set_bad_lines_aside, self.zone, self.warehouse),
        )

    def load_silver(self) -> None:
        def load_table(table: str) -> None:
            batch_df = loads.stamp_with_run_time(
                self._bronze_rows(table), self.run_time
            )
            loads.LOADERS[table](self.warehouse, batch_df, Step.of_run(self.run_time))

        self._side_by_side(*(partial(load_table, table) for table in loads.LOADERS))

    def build_marts(self) -> None:
        """Compact the small files that daily runs add to the control and silver tables, then rebuild the marts."""
        compact_tables(
            self.warehouse, list_tables(self.warehouse, ["control", "silver"])
        )
        self._side_by_side(*(partial(mart.rebuild, self.warehouse) for mart in MARTS))

    def _bronze_rows(self, table: str) -> DataFrame:
        match table:
            case "claims":
                return self.warehouse.read(csv_tables.CLAIMS_TABLE).withColumnRenamed(
                    "_source_system", "datasource"
                )
            case "cpt_codes":
                return self.warehouse.read(csv_tables.CPT_CODES_TABLE)
            case _:
                return read_valid_rows(self.zone, table)

    def _side_by_side(self, *tasks: Callable[[], object]) -> None:
        run_concurrently(self.warehouse.spark, tasks)

    def _require_turn(self, files: Files, runs_folder: str) -> None:
        """Raise `OutOfOrderRunError` if this run would execute out of order.

        Extraction advances the watermarks and archives the previous run's files, so that run
        must have completed its silver stage first.
        """
        current_run = format_run_timestamp(self.run_time)
        latest_run = max(files.subfolders(runs_folder), default=None)
        if latest_run in (None, current_run) or files.exists(
            f"{runs_folder}/{current_run}/gold"
        ):
            return
        if current_run < latest_run:
            raise OutOfOrderRunError(f"the later run {latest_run} has started already")
        if not files.exists(f"{runs_folder}/{latest_run}/silver"):
            raise OutOfOrderRunError(
                f"the run {latest_run} stopped before its rows were stored; repeat it first"
            )


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return row counts, quarantined row counts and billed totals for the seven silver tables and five marts."""

    def compute_totals(
        table_name: str, df: DataFrame, billed_column: str | None
    ) -> DataFrame:
        quarantined_count = (
            count_if("_is_quarantined")
            if "_is_quarantined" in df.columns
            else lit(None)
        )
        billed_total = F.sum(billed_column) if billed_column else lit(None)
        return df.agg(
            lit(table_name).alias("table_name"),
            count("*").alias("row_count"),
            quarantined_count.cast("long").alias("quarantined_rows"),
            billed_total.cast("double").alias("billed_total"),
        )

    silver_totals = [
        compute_totals(
            job_name,
            read_silver(warehouse, table),
            "amount" if table == "transactions" else None,
        )
        for table, job_name in JOB_NAMES.items()
    ]
    gold_totals = [
        compute_totals(mart.job_name, warehouse.read(mart.name), mart.billed_column)
        for mart in MARTS
    ]
    return reduce(DataFrame.union, silver_totals + gold_totals)
