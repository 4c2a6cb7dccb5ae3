"""The two source systems and their id conventions."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Hospital:
    name: str
    code: str
    patient_prefix: str
    provider_prefix: str

    @property
    def key_prefix(self) -> str:
        """The prefix that makes this hospital's ids unique across the warehouse."""
        return f"{self.code}-"


HOSPITAL_A = Hospital(
    "hospital_a", code="HA", patient_prefix="HOSP1", provider_prefix="H1"
)
HOSPITAL_B = Hospital(
    "hospital_b", code="HB", patient_prefix="HOSP2", provider_prefix="H2"
)
HOSPITALS = {hospital.name: hospital for hospital in (HOSPITAL_A, HOSPITAL_B)}

# Claim files have no hospital column; hospital A's files are identified by this marker in the file name.
CLAIM_FILE_MARKER = "hospital1"
