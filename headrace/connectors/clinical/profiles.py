"""FHIR profiles that define the columns of each resource type. Each extends another profile or the base standard."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from headrace.connectors.clinical.schemas import BASE_R4, CONCEPT, IDENTIFIERS
from headrace.functions.casts import Dialect, as_type, cast_json, typed_fields
from headrace.functions.names import camel_case
from headrace.functions.sql import literal
from headrace.functions.variant import Json

DIALECT = Dialect(key=camel_case, absent_list_is_empty=True)

ColumnBuilder = Callable[[Json], dict[str, str]]


@dataclass(frozen=True)
class Profile:
    """Column definitions per resource type that extend or override those of a base profile."""

    resources: Mapping[str, ColumnBuilder]
    base: Profile | None = None

    def resource_types(self) -> list[str]:
        return list(
            dict.fromkeys(
                [*(self.base.resource_types() if self.base else ()), *self.resources]
            )
        )

    def columns(self, resource_type: str, resource: Json) -> dict[str, str]:
        base_columns = self.base.columns(resource_type, resource) if self.base else {}
        column_builder = self.resources.get(resource_type)
        return (
            base_columns | column_builder(resource) if column_builder else base_columns
        )


def extension(element: Json, url_suffix: str) -> Json:
    """Return the first extension matching the URL suffix, as servers publish one definition under different hosts."""
    return element["extension"].first_where(
        lambda entry: f"endswith({entry['url'].text}, {literal(url_suffix)})"
    )


def get_uk_patient_elements(patient: Json) -> dict[str, Json]:
    """Return the JSON elements for the patient's NHS number and five UK Core extensions."""
    nhs_id = patient["identifier"].first_where(
        lambda entry: f"endswith({entry['system'].text}, '/Id/nhs-number')"
    )
    death_notification = extension(patient, "UKCore-DeathNotificationStatus")[
        "extension"
    ].first_where(lambda entry: f"{entry['url'].text} = 'deathNotificationStatus'")
    return {
        "nhs_number": nhs_id["value"],
        "ethnic_category": extension(patient, "UKCore-EthnicCategory")[
            "valueCodeableConcept"
        ],
        "birth_sex": extension(patient, "UKCore-BirthSex")["valueCodeableConcept"],
        "residential_status": extension(patient, "UKCore-ResidentialStatus")[
            "valueCodeableConcept"
        ],
        "interpreter_required": extension(patient, "patient-interpreterRequired")[
            "valueBoolean"
        ],
        "death_notification_status": death_notification["valueCodeableConcept"],
    }


def _build_uk_patient_columns(patient: Json) -> dict[str, str]:
    primitive_types = {"nhs_number": "string", "interpreter_required": "boolean"}
    return {
        name: cast_json(element, as_type(primitive_types.get(name, CONCEPT)), DIALECT)
        for name, element in get_uk_patient_elements(patient).items()
    }


BASE_PROFILE = Profile(
    {
        resource_type: partial(
            typed_fields, schema=f"identifier {IDENTIFIERS}, {schema}", dialect=DIALECT
        )
        for resource_type, schema in BASE_R4.items()
    }
)
UK_CORE_PROFILE = Profile({"Patient": _build_uk_patient_columns}, base=BASE_PROFILE)
