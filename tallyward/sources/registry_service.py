"""Client for the public NPI registry that sends requests from Spark tasks with bounded concurrency."""

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime, timezone
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tallyward import schemas
from tallyward.storage.workspace import materialize_with_count

PUBLIC_REGISTRY_URL = "https://npiregistry.cms.hhs.gov/api/?version=2.1&number={npi}"

# Takes a URL and a timeout in seconds, and returns the status code and body. Raises if no response is received.
Transport = Callable[[str, float], tuple[int, str | None]]


def http_get(url: str, timeout: float) -> tuple[int, str]:
    try:
        response = urlopen(url, timeout=timeout)
    except HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode("utf-8", "replace")


@dataclass(frozen=True)
class RegistryService:
    """Registry client limited to `tasks * requests_per_task` concurrent requests, regardless of cluster size."""

    url: str = PUBLIC_REGISTRY_URL
    timeout_seconds: float = 10
    tasks: int = 8
    requests_per_task: int = 10
    transport: Transport = http_get
    numbers_per_task: int = 1_000

    def instalments(self, npi_df: DataFrame) -> list[DataFrame]:
        """Split the distinct NPIs into batches for sequential `ask` calls, with about `numbers_per_task` per task.

        Adding tasks would raise request concurrency, so batching is what keeps tasks short as the input grows.
        """
        distinct_df, npi_count = materialize_with_count(npi_df.select("npi").distinct())
        num_batches = max(
            1, math.ceil(npi_count / (self.tasks * self.numbers_per_task))
        )
        return [
            distinct_df.where(f"pmod(xxhash64(npi), {num_batches}) = {index}")
            for index in range(num_batches)
        ]

    def ask(self, npi_df: DataFrame, lookup_date: date) -> DataFrame:
        """Fetch the raw response for each distinct `npi`. Status and body are null if no response was received.

        Every action on the result resends the requests, so materialize it before any downstream use.
        """
        url = self.url
        timeout = self.timeout_seconds
        max_workers = self.requests_per_task
        transport = self.transport
        arrow_schema = to_arrow_schema(schemas.REGISTRY_RESPONSES)

        def fetch_response(npi: int) -> dict:
            try:
                status, body = transport(url.format(npi=npi), timeout)
            except (OSError, HTTPException):
                status, body = None, None
            return dict(
                zip(
                    arrow_schema.names,
                    (npi, lookup_date, datetime.now(timezone.utc), status, body),
                    strict=True,
                )
            )

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(max_workers) as pool:
                for batch in batches:
                    yield pa.RecordBatch.from_pylist(
                        list(pool.map(fetch_response, batch["npi"].to_pylist())),
                        arrow_schema,
                    )

        distinct_df = npi_df.select("npi").distinct().repartition(self.tasks, "npi")
        return distinct_df.mapInArrow(fetch_partition, schemas.REGISTRY_RESPONSES)
