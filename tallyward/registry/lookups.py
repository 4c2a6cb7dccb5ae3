"""Response sources for registry validation: the live service or previously recorded lookups."""

from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, isnull

from tallyward.operators.dedup import first_per_key
from tallyward.registry.responses import get_responses_for_date, get_latest_responses
from tallyward.registry.validation import get_distinct_npis
from tallyward.schemas import REGISTRY_RESPONSES
from tallyward.sources.raw import RawTables
from tallyward.sources.registry_service import RegistryService
from tallyward.storage.table import Table
from tallyward.storage.warehouse import Warehouse


class Registry(Protocol):
    def answers(self, providers_df: DataFrame, lookup_date: date) -> DataFrame:
        """Return raw responses for the providers' NPIs, all from a single lookup date."""


@dataclass(frozen=True)
class LiveRegistry:
    """Queries the service for each NPI with no response yet on the lookup date, and stores every attempt.

    Responses are written batch by batch, so an interrupted lookup loses only the in-flight batch.
    """

    warehouse: Warehouse
    service: RegistryService = RegistryService()

    def answers(self, providers_df: DataFrame, lookup_date: date) -> DataFrame:
        responses_table = self.warehouse.open(
            Table,
            "registry/responses",
            REGISTRY_RESPONSES,
            partition_by=["lookup_date"],
        )
        fetched_df = get_responses_for_date(responses_table.read(), lookup_date).filter(
            "http_status IS NOT NULL"
        )
        for npi_batch in self.service.instalments(
            get_distinct_npis(providers_df).join(fetched_df, "npi", "left_anti")
        ):
            responses_table.append(self.service.ask(npi_batch, lookup_date))
        return first_per_key(
            get_responses_for_date(responses_table.read(), lookup_date),
            ["npi"],
            isnull("http_status"),
            desc("fetched_at"),
        )


@dataclass(frozen=True)
class RecordedRegistry:
    """Returns the latest responses available in `raw`, for replaying a past run."""

    raw: RawTables

    def answers(self, providers_df: DataFrame, lookup_date: date) -> DataFrame:
        return get_latest_responses(self.raw.registry_responses())
