"""Tests for gzip-compressed landing and claim files. The rows and the malformed line are synthetic."""

import gzip
import json
from pathlib import Path

from tallyward import schemas
from tallyward.bronze import csv_tables
from tests.support.compare import collect_sorted_rows
from tests.support.rows import (
    A,
    B,
    claim,
    load,
    transaction,
    parse_utc,
    write_csv,
    write_lines,
)

FIRST = parse_utc("2025-02-01")
SECOND = parse_utc("2025-03-01")


def test_loads_gzip_claims_including_hidden_files_and_multiline_values(
    warehouse, tmp_path
):
    write_csv(tmp_path / "claims/plain.csv", schemas.CLAIMS, [claim("C1", copay="1")])
    for name, row in {
        "_hospital1": claim("C2", copay="2"),
        "other": claim("C3", copay="two\nlines"),
    }.items():
        csv_path = Path(write_csv(tmp_path / f"{name}.csv", schemas.CLAIMS, [row]))
        (tmp_path / f"claims/{name}.csv.gz").write_bytes(
            gzip.compress(csv_path.read_bytes())
        )

    loaded = collect_sorted_rows(
        csv_tables.load_claims(warehouse, str(tmp_path / "claims")),
        "claimid",
        "copay",
        "_source_system",
    )
    assert loaded == [("C1", "1", B), ("C2", "2", A), ("C3", "two\nlines", B)]
