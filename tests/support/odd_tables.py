"""Raw tables covering edge cases: nulls, duplicates, ties, skewed keys, extreme dates and malformed text.

All data is synthetic, and the invalid JSON and CSV values are intentional.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from random import Random

from tallyward import schemas
from tests.support import rows
from tests.support.rows import A, B, epoch_ms, registry_body

LOAD_DAYS = [
    "2024-02-29",
    "2024-12-31",
    "2025-01-01",
    "2025-09-30",
    "2025-10-01",
    "2025-12-31",
    "2026-01-01",
]
_LOOKUP_DAYS = ["2025-01-01", "2025-09-30", "2025-10-01", "2025-12-31"]
_TIMESTAMPS = [
    *(
        epoch_ms("2025-09-01", days)
        for days in (0, 1, 14, 15, 29, 30, 31, 45, 61, 90, 91, 121, 122)
    ),
    epoch_ms("2024-09-03"),
    epoch_ms("2024-12-31T23:59:59.999"),
    epoch_ms("2025-10-01T00:00:00.001"),
    epoch_ms("1969-12-31T23:59:59"),
]
_BIRTH_DATES = [
    epoch_ms("1900-01-01"),
    epoch_ms("0001-01-01"),
    epoch_ms("9999-12-31T23:59:59"),
    epoch_ms("1582-10-10"),
    epoch_ms("1950-03-04T18:00"),
]
_EDGE_CASE_STRINGS = [
    "",
    " ",
    "x",
    "X ",
    "a|b",
    'say "hi", \\',
    "two\nlines",
    "é😀",
    "￿",
    "NULL",
]
_FIRST_NAMES = ["Ana", "ana", "Ána", "Ana ", "Anna", "A-na", "Hana", "Đức", ""]
_LAST_NAMES = ["Roe", "ROE", "Rowe", "O'Roe", "Nguyễn", "Nguyen", "Røe"]
_NPIS = [
    0,
    7,
    -9000000007,
    9000000007,
    9000000008,
    9000000015,
    9000000023,
    9000000031,
    90000000070,
]
_AMOUNTS = [0.0, -0.0, -25.5, 0.01, 10.1, 10.1, 99.99, 100.0, 250.0, 1e6]
_CODES = [-1, 0, 7, 10001, 10001, 10001, 10002, 10003, 2147483647]
_DATE_STRINGS = [
    "2025-09-01",
    "2025-09-16",
    "2025-10-01",
    "2025-10-02",
    "2025-10-02",
    "2024-02-29",
    "0001-01-01",
]
_INVALID_DATE_STRINGS = [
    "2025-02-30",
    "2025-1-1",
    " 2025-09-01",
    "2025-09-01\n",
    "0000-01-01",
    "N/A",
    "",
]
_AMOUNT_STRINGS = [
    "100.00",
    "100",
    "-12.50",
    "0",
    "007.10",
    "1,250.00",
    "1e3",
    ".5",
    "5.",
    "NaN",
    "٣",
    " 1",
    "",
]
_STATUSES = [
    "Approved",
    "Approved",
    "approved",
    "Approved ",
    "Paid",
    "Denied",
    "Rejected",
    "Pending",
    "",
]
_REGISTRY_RESPONSE_BODIES = [
    *(
        registry_body(first_name=name.upper(), last_updated=f"202{len(name)}")
        for name in _FIRST_NAMES
    ),
    *(registry_body(last_name=name) for name in [*_LAST_NAMES, None]),
    registry_body(last_updated=None),
    registry_body(
        "NPI-2",
        authorized_official_first_name="ANA",
        authorized_official_last_name="ROE",
    ),
    registry_body(
        None, organization_name="Clinic", authorized_official_title_or_position="Head"
    ),
    registry_body()[:-3],
    registry_body() + " trailing",
    f"[{registry_body()}]",
    '{"result_count": 1}',
    '{"result_count": 1, "results": []}',
    '{"result_count": 2, "results": [{}, {}]}',
    '{"result_count": 0, "results": [{}]}',
    '{"results": [{}]}',
    "<html>busy</html>",
    "null",
    "",
]
_MALFORMED_LINES = [
    "",
    "   ",
    "plain text",
    "[]",
    "null",
    "{}",
    '{"transactionid": "cut',
    '{"a": 1} {"a": 2}',
]
_EDGE_CASE_FIELDS = [
    {"amount": "12.5"},
    {"amount": 12},
    {"procedurecode": 1.5},
    {"procedurecode": 2**31},
    {"npi": "x"},
    {"modifieddate": True},
    {"dob": [1]},
    {"deptid": 5},
    {"Extra": {"nested": ['"', None]}},
    {"a.b": False},
]


class _DataGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def values(self, **choices: Sequence) -> dict:
        """Sample a value for each column from its choices, with a 3% chance of null."""
        return {
            name: None if self.random.random() < 0.03 else self.random.choice(v)
            for name, v in choices.items()
        }

    def extracts(
        self,
        ids: Iterable,
        row_factory: Callable[..., dict],
        share: float,
        **choices: Sequence,
    ) -> list[dict]:
        """Emit each record with probability `share` per load date, changing some of its values between loads."""
        records = []
        for record_id in ids:
            values = self.values(**choices)
            for load_date in LOAD_DAYS:
                values |= {
                    name: value
                    for name, value in self.values(**choices).items()
                    if self.random.random() < 0.15
                }
                if self.random.random() < share:
                    records.append(row_factory(record_id, load_date, **values))
        return records

    def with_copies(self, records: list[dict]) -> list[dict]:
        """Duplicate 10% of the rows, repeat one row to make up about a third of the table, and randomize the order."""
        with_duplicates = (
            records
            + self.random.sample(records, len(records) // 10)
            + [self.random.choice(records)] * (len(records) // 2)
        )
        return self.random.sample(with_duplicates, len(with_duplicates))


def _ids(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{i}" for i in range(count)] + [f"{prefix}1 ", ""]


def _add_key_skew(ids: list[str]) -> list[str]:
    return ids + ids[:1] * (len(ids) // 2)


def _generate_hospital_tables(
    generator: _DataGenerator, hospital: str, hospital_number: str
) -> dict[str, list[dict]]:
    hospital_letter = hospital[-1].upper()
    patient_ids = [
        *_ids(f"HOSP{hospital_number}", 25),
        f"H{hospital_letter}-1",
        "HOSP1HOSP2HOSP1",
    ]
    provider_ids = [f"H{hospital_number}-{base_id}" for base_id in _ids("P", 14)] + [
        f"H{hospital_letter}-P1",
        "H1H2",
    ]
    foreign_keys = {
        "patientid": _add_key_skew(patient_ids),
        "providerid": _add_key_skew(_ids("P", 16)),
        "procedurecode": _CODES,
    }
    tables = {
        "departments": generator.extracts(
            [*_ids("D", 4), None], rows.department, 0.8, name=_EDGE_CASE_STRINGS
        ),
        "providers": generator.extracts(
            provider_ids,
            rows.provider,
            0.8,
            firstname=_FIRST_NAMES,
            lastname=_LAST_NAMES,
            specialization=_EDGE_CASE_STRINGS,
            deptid=_ids("D", 4),
            npi=_NPIS,
        ),
        "encounters": generator.extracts(
            _ids("E", 120),
            rows.encounter,
            0.25,
            **dict.fromkeys(
                ["encounterdate", "inserteddate", "modifieddate"], _TIMESTAMPS
            ),
            encountertype=["Inpatient", " INPATIENT ", "Outpatient", ""],
            departmentid=_ids("D", 3),
            **foreign_keys,
        ),
        "billing_transactions": generator.extracts(
            _ids("T", 400),
            rows.transaction,
            0.25,
            **dict.fromkeys(
                ["servicedate", "paiddate", "insertdate", "modifieddate"], _TIMESTAMPS
            ),
            visitdate=_BIRTH_DATES,
            amount=_AMOUNTS,
            paidamount=[*_AMOUNTS, None],
            deptid=_ids("D", 5),
            encounterid=_add_key_skew(_ids("E", 30)),
            claimid=_add_key_skew(_ids("C", 40)),
            payorid=_EDGE_CASE_STRINGS,
            lineofbusiness=_EDGE_CASE_STRINGS[:4],
            icdcode=["A00.0", "a00.0 ", "B 1", ""],
            amounttype=["Lab", ""],
            **foreign_keys,
        ),
    }
    patients = generator.extracts(
        patient_ids,
        rows.patient,
        0.6,
        firstname=_FIRST_NAMES,
        lastname=_LAST_NAMES,
        middlename=["", None, "J"],
        address=_EDGE_CASE_STRINGS,
        **{
            "ssn": [
                "",
                "n/a",
                "000-00-0000",
                *(f"900-11-22{n:02}" for n in range(30)),
                "900112201",
            ],
            "dob": _BIRTH_DATES,
        },
        **{
            "phonenumber": ["000-000-0000", *(f"(555) 010-000{n}" for n in range(8))],
            "modifieddate": _TIMESTAMPS,
        },
    )
    tables_with_source = {
        name: [row | {"datasource": hospital} for row in table]
        for name, table in tables.items()
    }
    return tables_with_source | {f"patients_{hospital_letter.lower()}": patients}


def _generate_claims(generator: _DataGenerator) -> list[dict]:
    records = []
    for file_template in (
        ".hospital1_{}.csv",
        "old hospital1 +50%_{}.csv",
        "Hospital1_{}.CSV",
        "_hospital2_{}.csv",
    ):
        claims = generator.extracts(
            [*_ids("C", 50), None],
            rows.claim,
            0.3,
            **dict.fromkeys(
                schemas.CLAIM_DATES, _DATE_STRINGS * 4 + _INVALID_DATE_STRINGS
            ),
            **dict.fromkeys(
                ["claimamount", "paidamount", "copay"],
                _AMOUNT_STRINGS[:5] * 4 + _AMOUNT_STRINGS,
            ),
            claimstatus=_STATUSES,
            payorid=_EDGE_CASE_STRINGS,
            encounterid=_add_key_skew(_ids("E", 30)),
            patientid=["HOSP11", "HOSP21", "HOSP1HOSP2HOSP1", "xHOSP1", ""],
        )
        records += [
            row | {"file_name": file_template.format(row["load_date"])}
            for row in claims
        ]
    return records


def _generate_landing_lines(generator: _DataGenerator) -> list[dict]:
    row_factories = dict(
        transactions=rows.transaction,
        patients=rows.patient,
        providers=rows.provider,
        beds=rows.patient,
    )
    file_names = [
        "t_02012026.json",
        "_retry.json",
        ".a b+%41.2026.json",
        "t_03012026.json.tmp",
        "old/t_01012026.json",
    ]
    lines = []
    for hospital in (A, B, "hospital_c"):
        for table, row_factory in row_factories.items():
            for _ in range(50):
                record = json.loads(
                    rows.to_landing_line(
                        row_factory(f"T{generator.random.randrange(390, 420)}")
                    )
                )
                record |= generator.values(
                    transactionid=[record.get("transactionid")],
                    modifieddate=_TIMESTAMPS[:2],
                )
                record.pop(generator.random.choice([*record, *[None] * 40]), None)
                json_line = json.dumps(
                    record | generator.random.choice(_EDGE_CASE_FIELDS + [{}] * 20)
                )
                path = (
                    f"landing/{hospital}/{table}/{generator.random.choice(file_names)}"
                )
                lines.append(
                    {
                        "file_path": path,
                        "line_text": generator.random.choice(
                            _MALFORMED_LINES + [json_line] * 30
                        ),
                    }
                )
    return lines


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _DataGenerator(seed)
    tables = _generate_hospital_tables(generator, A, "1")
    for name, table in _generate_hospital_tables(generator, B, "2").items():
        tables[name] = tables.get(name, []) + table

    codes = ["10001", "10002", "10002", "10003 ", "007", "0", "", None]
    cpt_choices = {
        "procedure_code_descriptions": _EDGE_CASE_STRINGS,
        "code_status": ["Active", "Retired", "retired", ""],
    }
    source_tables = [
        "departments",
        "providers",
        "patients",
        "encounters",
        "transactions",
        "beds",
    ]
    load_times = [
        "2024-12-30T16:59:59",
        "2024-12-30T17:00",
        "2025-09-15",
        "2025-09-29T17:00",
    ]
    load_times.append("2025-10-16T00:00:00.0005")
    tables |= {
        "claims": _generate_claims(generator),
        "landing_lines": _generate_landing_lines(generator),
        "cpt_catalog": generator.extracts(codes, rows.cpt_code, 0.7, **cpt_choices),
        "npi_responses": [
            rows.registry_response(
                npi,
                lookup_date,
                **generator.values(
                    http_status=[200] * 9 + [503],
                    response_body=_REGISTRY_RESPONSE_BODIES,
                ),
            )
            for npi in _NPIS
            for lookup_date in _LOOKUP_DAYS
        ],
        "audit_log": [
            rows.audit_entry(
                table,
                load_timestamp,
                hospital,
                generator.random.choice([0, 3, 9, 10, 1000]),
            )
            for hospital in (A, B)
            for table in source_tables
            for load_timestamp in generator.random.choices(
                load_times, k=generator.random.choice([0, 3, 8])
            )
        ],
        "load_config": [
            generator.values(
                datasource=[A, A, B, B, "hospital_c"],
                tablename=source_tables,
                is_active=["1"] * 6 + ["0", "1 "],
                loadtype=["Full ", "incremental", " INCREMENTAL", "delta", ""],
                watermark=[
                    "ModifiedDate ",
                    "modifieddate",
                    "modifieddate",
                    "dob",
                    "servicedate",
                    "npi",
                    " ",
                ],
            )
            for _ in range(50)
        ],
    }
    return {name: generator.with_copies(table) for name, table in tables.items()}
