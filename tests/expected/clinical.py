from tests.expected.values import (
    at,
    compact,
    double,
    entries,
    flag,
    instant,
    join_values,
    length,
    long,
    members,
    parse,
    latest_by_key,
    text,
    nulls_first,
)

_FIELD_READERS = {
    "text": text,
    "code": lambda value: text(value, "coding", 0, "code"),
    "ref": lambda value: text(value, "reference"),
    "time": instant,
    "real": double,
    "whole": long,
    "flag": flag,
    "count": lambda value: len(entries(value)),
    "words": lambda value: join_values(value, " "),
    "piped": lambda value: join_values(value) or "",
}


def _parse_bundles(landing):
    for row in landing.rows("clinical_bundles"):
        body = parse(row["body"])
        if at(body, "resourceType") == "Bundle":
            yield row, [
                entry["resource"]
                for entry in entries(body, "entry")
                if members(entry, "resource")
            ]


def _last_updated(resource):
    return instant(resource, "meta", "lastUpdated")


def latest_resources(landing) -> dict:
    """Return the latest ``(landed row, resource)`` pair for each resource type and ID."""
    versions = [
        (row, resource)
        for row, resources in _parse_bundles(landing)
        for resource in resources
    ]
    return latest_by_key(
        versions,
        lambda v: (v[0]["resource_type"], text(v[1], "id")),
        lambda v: nulls_first(_last_updated(v[1])),
    )


def whole_resources(landing):
    for (table, key), (row, r) in latest_resources(landing).items():
        count = length(r, "extension")
        extensions = count or 0, None if count is None else compact(r["extension"])
        yield table, key, text(r, "resourceType") or table, _last_updated(r), row[
            "bundle_no"
        ], *extensions, compact(r)


def cursor_audit(landing):
    for row, resources in _parse_bundles(landing):
        timestamps = [ts for ts in map(_last_updated, resources) if ts]
        after_cursor = [
            ts for ts in timestamps if row["since"] is None or ts > row["since"]
        ]
        metrics = (
            len(resources),
            len(timestamps),
            len(after_cursor),
            bool(timestamps and not after_cursor),
        )
        yield row["bundle_no"], row["resource_type"], row["since"], *metrics, max(
            after_cursor, default=row["since"]
        )


def _make_view(resource_type: str, column_specs: str, per_entry: str | None = None):
    """Build a row generator from ``reader:path`` specs. Paths starting with '@' are relative to the exploded entry."""

    def read_field(spec, resource, entry):
        reader, path = spec.split(":")
        segments = [
            int(segment) if segment.isdigit() else segment
            for segment in path.lstrip("@").split(".")
            if segment
        ]
        return _FIELD_READERS[reader](
            at(entry if path.startswith("@") else resource, *segments)
        )

    def generate_rows(landing):
        for (table, key), (_, r) in latest_resources(landing).items():
            if table == resource_type:
                for index, entry in list(enumerate(entries(r, per_entry))) or [
                    (-1, None)
                ]:
                    values = (
                        read_field(spec, r, entry) for spec in column_specs.split()
                    )
                    yield (key, index, *values) if per_entry else (key, *values)

    return generate_rows


patients = _make_view(
    "Patient",
    """flag:active text:gender text:birthDate text:name.0.family words:name.0.given count:name text:identifier.0.value
    text:telecom.0.value text:address.0.city text:address.0.postalCode flag:deceasedBoolean time:deceasedDateTime
    code:maritalStatus ref:generalPractitioner.0 ref:managingOrganization""",
)
observations = _make_view(
    "Observation",
    """text:status code:category.0 code:code ref:subject ref:encounter time:effectiveDateTime
    time:effectivePeriod.start time:effectivePeriod.end real:valueQuantity.value text:valueQuantity.unit
    code:valueCodeableConcept text:valueString flag:valueBoolean whole:valueInteger code:dataAbsentReason
    real:referenceRange.0.low.value real:referenceRange.0.high.value count:component""",
)
conditions = _make_view(
    "Condition",
    """code:clinicalStatus code:verificationStatus code:severity code:code ref:subject ref:encounter
    time:onsetDateTime time:onsetPeriod.start time:onsetPeriod.end text:onsetString time:abatementDateTime
    text:abatementString text:recordedDate text:note.0.text""",
)
allergies = _make_view(
    "AllergyIntolerance",
    """code:clinicalStatus text:type piped:category text:criticality code:code ref:patient time:onsetDateTime
    text:onsetString text:@severity code:@manifestation.0 count:@manifestation""",
    per_entry="reaction",
)
encounters = _make_view(
    "Encounter",
    """text:status text:class.code code:type.0 ref:subject time:period.start time:period.end count:participant
    ref:participant.0.individual count:diagnosis ref:diagnosis.0.condition whole:diagnosis.0.rank
    ref:location.0.location code:hospitalization.admitSource code:hospitalization.dischargeDisposition
    ref:serviceProvider""",
)
procedures = _make_view(
    "Procedure",
    """text:status code:code ref:subject time:performedDateTime time:performedPeriod.start time:performedPeriod.end
    count:performer code:performer.0.function ref:performer.0.actor code:reasonCode.0 code:outcome
    code:complication.0 count:complication""",
)
diagnostic_reports = _make_view(
    "DiagnosticReport",
    """ref:@ text:status code:code ref:subject time:effectiveDateTime time:effectivePeriod.start
    time:effectivePeriod.end time:issued ref:specimen.0 text:conclusion code:conclusionCode.0""",
    per_entry="result",
)
medication_requests = _make_view(
    "MedicationRequest",
    """text:status text:intent code:medicationCodeableConcept ref:medicationReference ref:subject text:authoredOn
    ref:requester text:@text code:@timing.code code:@route real:@doseAndRate.0.doseQuantity.value
    text:@doseAndRate.0.doseQuantity.unit whole:dispenseRequest.numberOfRepeatsAllowed
    real:dispenseRequest.quantity.value flag:substitution.allowedBoolean""",
    per_entry="dosageInstruction",
)
immunizations = _make_view(
    "Immunization",
    """text:status code:vaccineCode ref:patient time:occurrenceDateTime text:occurrenceString flag:primarySource
    text:lotNumber real:doseQuantity.value text:doseQuantity.unit text:@series whole:@doseNumberPositiveInt
    text:@doseNumberString code:@targetDisease.0""",
    per_entry="protocolApplied",
)
coverages = _make_view(
    "Coverage",
    """text:status code:type ref:subscriber text:subscriberId ref:beneficiary time:period.start time:period.end
    ref:payor.0 count:payor whole:order code:@type text:@value""",
    per_entry="class",
)
care_plans = _make_view(
    "CarePlan",
    """text:status text:intent text:title ref:subject time:period.start time:period.end ref:goal.0 count:goal
    ref:careTeam.0 ref:@reference text:@detail.status code:@detail.code text:@detail.description""",
    per_entry="activity",
)
goals = _make_view(
    "Goal",
    """text:lifecycleStatus code:achievementStatus text:description.text ref:subject text:startDate
    code:startCodeableConcept code:@measure real:@detailQuantity.value text:@detailQuantity.unit text:@detailString
    flag:@detailBoolean text:@dueDate""",
    per_entry="target",
)
devices = _make_view(
    "Device",
    """text:status code:type text:manufacturer text:manufactureDate text:expirationDate text:lotNumber
    text:serialNumber text:deviceName.0.name count:deviceName ref:patient ref:owner""",
)
document_references = _make_view(
    "DocumentReference",
    """text:status code:type ref:subject time:date text:description text:@attachment.url text:@attachment.title
    text:@attachment.contentType text:@format.code text:relatesTo.0.code ref:relatesTo.0.target
    ref:context.encounter.0 time:context.period.start""",
    per_entry="content",
)
_panels = _make_view(
    "Observation",
    """ref:subject time:effectiveDateTime real:component.0.valueQuantity.value
    real:component.1.valueQuantity.value code:code""",
)


def blood_pressure(landing):
    return [row[:-1] for row in _panels(landing) if row[-1] == "55284-4"]


def _find_by_suffix(candidates, key, suffix):
    return next(
        (entry for entry in candidates if (text(entry, key) or "").endswith(suffix)),
        None,
    )


def uk_patients(landing):
    def get_concept_code(extension):
        return _FIELD_READERS["code"](at(extension, "valueCodeableConcept"))

    for (table, key), (_, r) in latest_resources(landing).items():
        if table == "Patient":
            extensions = entries(r, "extension")
            death_extensions = entries(
                _find_by_suffix(extensions, "url", "UKCore-DeathNotificationStatus"),
                "extension",
            )
            yield (
                *(key, text(r, "gender"), text(r, "birthDate")),
                text(
                    _find_by_suffix(
                        entries(r, "identifier"), "system", "/Id/nhs-number"
                    ),
                    "value",
                ),
                *(
                    get_concept_code(
                        _find_by_suffix(extensions, "url", f"UKCore-{name}")
                    )
                    for name in ("EthnicCategory", "BirthSex", "ResidentialStatus")
                ),
                flag(
                    _find_by_suffix(extensions, "url", "patient-interpreterRequired"),
                    "valueBoolean",
                ),
                get_concept_code(
                    next(
                        (
                            entry
                            for entry in death_extensions
                            if at(entry, "url") == "deathNotificationStatus"
                        ),
                        None,
                    )
                ),
            )
