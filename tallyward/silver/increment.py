"""Incrementally load transaction files from the landing zone into the fact table."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tallyward.bronze.hospital_tables import read_valid_rows, set_bad_lines_aside
from tallyward.parallel import run_concurrently
from tallyward.silver import loads
from tallyward.sources.landing import LandingZone
from tallyward.storage.warehouse import Warehouse


def append_landed_transactions(
    zone: LandingZone, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Append and return new transactions from the landing zone, quarantining malformed lines.

    Records with a null ID can't be deduplicated, so they are dropped. Among duplicates, the record with
    the earliest modified date is kept, with ties broken by the raw line text in ascending order.
    """
    batch = loads.stamp_with_run_time(
        read_valid_rows(zone, "transactions").filter("transactionid IS NOT NULL"),
        run_time,
    )
    append = partial(loads.append_transactions, warehouse, batch, tie_break=["_line"])
    appended, _ = run_concurrently(
        zone.spark,
        [append, partial(set_bad_lines_aside, zone, warehouse, ["transactions"])],
    )
    return appended
