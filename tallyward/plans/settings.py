"""Setting up the daily run from a TOML file. `examples/settings.toml` shows every entry."""

import os
import tomllib
from collections.abc import Mapping
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from tallyward.functions.dates import utc_day
from tallyward.ingestion.control import read_control_table, standard_control_table
from tallyward.ingestion.onboarding import build_declared_schemas
from tallyward.plans.daily import DailyRun
from tallyward.registry.lookups import LiveRegistry, RecordedRegistry
from tallyward.sources.hospital_systems import (
    Database,
    ExportedTables,
    LiveDatabases,
    RecordedSystems,
)
from tallyward.sources.landing import LandingZone
from tallyward.sources.raw import RawTables
from tallyward.sources.registry_service import RegistryService
from tallyward.storage.warehouse import Warehouse


def _parse_database_config(config: Mapping) -> Database:
    """Build a `Database`. The config names the password's environment variable, never the password itself."""
    options = dict(config)
    if env_var := options.pop("password_variable", None):
        options["properties"] = {
            **options.get("properties", {}),
            "password": os.environ[env_var],
        }
    return Database(**options)


def build_run_from_file(
    spark: SparkSession, settings_file: str, run_time: datetime
) -> DailyRun:
    return build_run_from_settings(
        spark, tomllib.loads(Path(settings_file).read_text(encoding="utf-8")), run_time
    )


def build_run_from_settings(
    spark: SparkSession, settings: Mapping, run_time: datetime
) -> DailyRun:
    """Build the run for `run_time` against the live systems, or against the raw tables at `replay_from` if set."""
    warehouse = Warehouse.at(spark, settings["warehouse"])
    declared_schemas = build_declared_schemas(settings.get("columns", {}))
    landing_root = settings.get("landing_root", warehouse.folder)
    zone = LandingZone(
        spark, landing_root, declared_schemas, settings.get("compress_landing", False)
    )
    if "replay_from" in settings:
        raw = RawTables(spark, settings["replay_from"], before=utc_day(run_time))
        systems = RecordedSystems(raw)
        registry = RecordedRegistry(raw)
    else:
        databases = {
            name: _parse_database_config(config)
            for name, config in settings.get("databases", {}).items()
        }
        systems = LiveDatabases(spark, databases, declared_schemas)
        registry = LiveRegistry(
            warehouse, RegistryService(**settings.get("registry", {}))
        )
    exports = settings.get("exports", {})
    export_paths = {
        (hospital, table): path
        for hospital in exports
        for table, path in exports[hospital].items()
    }
    control_file = settings.get("control_file")
    return DailyRun(
        run_time=run_time,
        systems=(
            ExportedTables(spark, export_paths, declared_schemas, systems)
            if export_paths
            else systems
        ),
        control=(
            read_control_table(spark, control_file)
            if control_file
            else standard_control_table(spark)
        ),
        registry=registry,
        claims_folder=settings.get("claims_folder", zone.path("landing/claims")),
        cpt_folder=settings.get("cpt_folder", zone.path("landing/cptcodes")),
        zone=zone,
        warehouse=warehouse,
        lookback=timedelta(days=settings.get("lookback_days", 0)),
    )
