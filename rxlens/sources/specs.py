"""Declared layout of the seven health-record tables.

Each :class:`TableSpec` names the raw extract it comes from, the columns the load keeps (in
output order), their types, which are required, and the text-length limits that the domain
constraint enforces. Nothing is inferred from the data: every type is declared here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Column kinds and the Spark type each becomes.
SPARK_TYPES = {
    "text": "string",
    "date": "date",
    "timestamp": "timestamp_ntz",
    "double": "double",
    "money": "decimal(10,2)",
    "int": "int",
    "long": "bigint",
}


@dataclass(frozen=True)
class Field:
    """One column of a loaded table.

    ``source`` is the extract column it is read from (``None`` for derived columns such as a
    surrogate id or the split observation value).
    """

    name: str
    kind: str
    source: str | None = None
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    table: str
    extract: str
    fields: tuple[Field, ...]
    surrogate_id: bool
    dropped: tuple[str, ...] = field(default=())
    natural_key: tuple[str, ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def source_columns(self) -> list[str]:
        return [f.source for f in self.fields if f.source is not None]

    @property
    def required(self) -> list[str]:
        return [f.name for f in self.fields if f.required]

    @property
    def bounded(self) -> list[tuple[str, int]]:
        return [(f.name, f.max_length) for f in self.fields if f.max_length is not None]

    @property
    def money(self) -> list[Field]:
        return [f for f in self.fields if f.kind == "money"]


def _id(surrogate: bool) -> Field:
    if surrogate:
        return Field("id", "long", None, required=True)
    return Field("id", "text", "id", required=True, max_length=36)


def _patient() -> Field:
    return Field("patient_id", "text", "patient", required=True, max_length=36)


def _encounter(required: bool = True) -> Field:
    return Field("encounter_id", "text", "encounter", required=required, max_length=36)


PATIENTS = TableSpec(
    table="patients",
    extract="patient_extract",
    surrogate_id=False,
    fields=(
        _id(False),
        Field("birthdate", "date", "birthdate", required=True),
        Field("deathdate", "date", "deathdate"),
        Field("marital", "text", "marital", max_length=1),
        Field("race", "text", "race", required=True, max_length=20),
        Field("ethnicity", "text", "ethnicity", required=True, max_length=20),
        Field("gender", "text", "gender", required=True, max_length=1),
        Field("city", "text", "city", max_length=100),
        Field("state", "text", "state", max_length=100),
        Field("county", "text", "county", max_length=100),
        Field("zip", "text", "zip", max_length=10),
        Field("lat", "double", "lat"),
        Field("lon", "double", "lon"),
        Field("healthcare_expenses", "money", "healthcare_expenses"),
        Field("healthcare_coverage", "money", "healthcare_coverage"),
        Field("income", "money", "income"),
    ),
    # Names and direct identifiers never leave the extract.
    dropped=("ssn", "drivers", "passport", "prefix", "first", "middle", "last", "suffix",
             "maiden", "birthplace", "address", "fips"),
)

ENCOUNTERS = TableSpec(
    table="encounters",
    extract="encounter_extract",
    surrogate_id=False,
    fields=(
        _id(False),
        _patient(),
        Field("start", "timestamp", "start", required=True),
        Field("stop", "timestamp", "stop"),
        Field("encounterclass", "text", "encounterclass", required=True, max_length=20),
        Field("description", "text", "description"),
        Field("reasondescription", "text", "reasondescription"),
    ),
    dropped=("organization", "provider", "payer", "code", "reasoncode", "base_encounter_cost",
             "total_claim_cost", "payer_coverage"),
)

CONDITIONS = TableSpec(
    table="conditions",
    extract="condition_extract",
    surrogate_id=True,
    fields=(
        _id(True),
        _patient(),
        _encounter(),
        Field("start", "date", "start", required=True),
        Field("stop", "date", "stop"),
        Field("code", "text", "code", required=True, max_length=20),
        Field("description", "text", "description", required=True, max_length=100),
    ),
    dropped=("system",),
    natural_key=("patient", "encounter", "code", "start"),
)

MEDICATIONS = TableSpec(
    table="medications",
    extract="medication_extract",
    surrogate_id=True,
    fields=(
        _id(True),
        _patient(),
        _encounter(),
        Field("code", "text", "code", required=True, max_length=20),
        Field("description", "text", "description", required=True),
        Field("start", "timestamp", "start", required=True),
        Field("stop", "timestamp", "stop"),
        Field("dispenses", "int", "dispenses"),
        Field("reasoncode", "text", "reasoncode", max_length=20),
        Field("reasondescription", "text", "reasondescription"),
    ),
    dropped=("payer", "base_cost", "payer_coverage", "totalcost"),
    natural_key=("patient", "encounter", "code", "start"),
)

OBSERVATIONS = TableSpec(
    table="observations",
    extract="observation_extract",
    surrogate_id=True,
    fields=(
        _id(True),
        _patient(),
        _encounter(required=False),
        Field("date", "timestamp", "date", required=True),
        Field("category", "text", "category", max_length=20),
        Field("code", "text", "code", required=True, max_length=20),
        Field("description", "text", "description", required=True),
        # value_numeric and value_text are split from the extract's value by its type tag.
        Field("value_numeric", "double", None),
        Field("value_text", "text", None),
        Field("units", "text", "units", max_length=20),
    ),
    dropped=("value", "type"),
    natural_key=("patient", "encounter", "code", "date"),
)

CAREPLANS = TableSpec(
    table="careplans",
    extract="careplan_extract",
    surrogate_id=False,
    fields=(
        _id(False),
        _patient(),
        _encounter(),
        Field("start", "date", "start", required=True),
        Field("stop", "date", "stop"),
        Field("description", "text", "description", required=True, max_length=100),
        Field("reasondescription", "text", "reasondescription", max_length=100),
    ),
    dropped=("code", "reasoncode"),
)

ALLERGIES = TableSpec(
    table="allergies",
    extract="allergy_extract",
    surrogate_id=True,
    fields=(
        _id(True),
        _patient(),
        _encounter(),
        Field("start", "date", "start", required=True),
        Field("stop", "date", "stop"),
        Field("code", "text", "code", required=True, max_length=20),
        Field("description", "text", "description", required=True),
        Field("type", "text", "type", max_length=20),
        Field("category", "text", "category", max_length=20),
        Field("reaction1", "text", "reaction1", max_length=20),
        Field("description1", "text", "description1"),
        Field("severity1", "text", "severity1", max_length=20),
        Field("reaction2", "text", "reaction2", max_length=20),
        Field("description2", "text", "description2"),
        Field("severity2", "text", "severity2", max_length=20),
    ),
    dropped=("system",),
    natural_key=("patient", "encounter", "code", "start"),
)

# Parents first: the order in which tables are loaded, counted and written.
TABLES: tuple[TableSpec, ...] = (
    PATIENTS, ENCOUNTERS, CONDITIONS, MEDICATIONS, OBSERVATIONS, CAREPLANS, ALLERGIES,
)
BY_TABLE = {s.table: s for s in TABLES}
BY_EXTRACT = {s.extract: s for s in TABLES}

# Child column -> parent table for every foreign key.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("encounters", "patient_id", "patients"),
    ("conditions", "patient_id", "patients"),
    ("conditions", "encounter_id", "encounters"),
    ("medications", "patient_id", "patients"),
    ("medications", "encounter_id", "encounters"),
    ("observations", "patient_id", "patients"),
    ("observations", "encounter_id", "encounters"),
    ("careplans", "patient_id", "patients"),
    ("careplans", "encounter_id", "encounters"),
    ("allergies", "patient_id", "patients"),
    ("allergies", "encounter_id", "encounters"),
)
