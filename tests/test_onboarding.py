import pytest
from tallyward.ingestion.onboarding import build_declared_schemas
from tests.support.rows import A, B, load, parse_utc, write_csv


def test_extends_built_in_schema_for_single_hospital():
    declared_schemas = build_declared_schemas({B: {"departments": "floor int"}})
    assert [
        declared_schemas[hospital, "departments"].names[2:] for hospital in (A, B)
    ] == [[], ["floor"]]
    with pytest.raises(ValueError, match="hospital_c"):
        build_declared_schemas({"hospital_c": {}})
