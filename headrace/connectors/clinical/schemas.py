"""Nested schemas for FHIR R4 resources. Each snake_case field maps to the corresponding camelCase FHIR element.

Choice elements such as ``value[x]`` have one field per type. Dates that are often partial are stored as strings.
"""

CODING = "struct<system: string, code: string, display: string>"
CONCEPT = f"struct<coding: array<{CODING}>, text: string>"
REFERENCE = "struct<reference: string, display: string>"
PERIOD = "struct<start: timestamp, end: timestamp>"
QUANTITY = "struct<value: double, unit: string, system: string, code: string>"
CONCEPTS = f"array<{CONCEPT}>"
REFERENCES = f"array<{REFERENCE}>"
IDENTIFIERS = "array<struct<use: string, system: string, value: string>>"
CONTACT_POINTS = "array<struct<system: string, value: string, use: string>>"
NAMES = "array<struct<use: string, text: string, family: string, given: array<string>>>"
ADDRESSES = """array<struct<
    use: string, line: array<string>, city: string, state: string, postal_code: string, country: string>>"""
NOTES = "array<struct<author_string: string, time: string, text: string>>"
DOSAGES = f"""array<struct<
    text: string, timing: struct<code: {CONCEPT}>, route: {CONCEPT},
    dose_and_rate: array<struct<dose_quantity: {QUANTITY}>>>>"""

_OBSERVED_VALUE = f"""
    value_quantity {QUANTITY}, value_codeable_concept {CONCEPT}, value_string string, value_boolean boolean,
    value_integer bigint, data_absent_reason {CONCEPT}"""
_SUBJECT = f"subject {REFERENCE}, encounter {REFERENCE}"
_EFFECTIVE = (
    f"effective_date_time timestamp, effective_period {PERIOD}, issued timestamp"
)
_REASONS = f"reason_code {CONCEPTS}, reason_reference {REFERENCES}"
_RECORDING = f"recorded_date string, recorder {REFERENCE}, asserter {REFERENCE}"

BASE_R4 = {
    "Patient": f"""
        active boolean, name {NAMES}, telecom {CONTACT_POINTS}, gender string, birth_date string,
        deceased_boolean boolean, deceased_date_time timestamp, address {ADDRESSES}, marital_status {CONCEPT},
        general_practitioner {REFERENCES}, managing_organization {REFERENCE}""",
    "Observation": f"""
        status string, category {CONCEPTS}, code {CONCEPT}, {_SUBJECT}, {_EFFECTIVE}, performer {REFERENCES},
        {_OBSERVED_VALUE}, interpretation {CONCEPTS}, body_site {CONCEPT}, method {CONCEPT},
        specimen {REFERENCE}, device {REFERENCE},
        reference_range array<struct<low: {QUANTITY}, high: {QUANTITY}, type: {CONCEPT}, text: string>>,
        has_member {REFERENCES}, derived_from {REFERENCES},
        component array<struct<code {CONCEPT}, {_OBSERVED_VALUE}>>""",
    "Condition": f"""
        clinical_status {CONCEPT}, verification_status {CONCEPT}, category {CONCEPTS}, severity {CONCEPT},
        code {CONCEPT}, body_site {CONCEPTS}, {_SUBJECT}, onset_date_time timestamp, onset_period {PERIOD},
        onset_string string, abatement_date_time timestamp, abatement_string string, {_RECORDING}, note {NOTES}""",
    "AllergyIntolerance": f"""
        clinical_status {CONCEPT}, verification_status {CONCEPT}, type string, category array<string>,
        criticality string, code {CONCEPT}, patient {REFERENCE}, encounter {REFERENCE},
        onset_date_time timestamp, onset_string string, {_RECORDING}, last_occurrence string, note {NOTES},
        reaction array<struct<
            substance: {CONCEPT}, manifestation: {CONCEPTS}, description: string, onset: timestamp,
            severity: string, exposure_route: {CONCEPT}>>""",
    "Encounter": f"""
        status string, class {CODING}, type {CONCEPTS}, service_type {CONCEPT}, priority {CONCEPT},
        subject {REFERENCE}, episode_of_care {REFERENCES},
        participant array<struct<type: {CONCEPTS}, period: {PERIOD}, individual: {REFERENCE}>>,
        appointment {REFERENCES}, period {PERIOD}, {_REASONS},
        diagnosis array<struct<condition: {REFERENCE}, use: {CONCEPT}, rank: int>>,
        hospitalization struct<
            origin: {REFERENCE}, admit_source: {CONCEPT}, re_admission: {CONCEPT}, destination: {REFERENCE},
            discharge_disposition: {CONCEPT}>,
        location array<struct<location: {REFERENCE}, status: string, physical_type: {CONCEPT}, period: {PERIOD}>>,
        service_provider {REFERENCE}, part_of {REFERENCE}""",
    "Procedure": f"""
        status string, status_reason {CONCEPT}, category {CONCEPT}, code {CONCEPT}, {_SUBJECT},
        performed_date_time timestamp, performed_period {PERIOD}, recorder {REFERENCE}, asserter {REFERENCE},
        performer array<struct<function: {CONCEPT}, actor: {REFERENCE}, on_behalf_of: {REFERENCE}>>,
        location {REFERENCE}, {_REASONS}, body_site {CONCEPTS}, outcome {CONCEPT}, report {REFERENCES},
        complication {CONCEPTS}, follow_up {CONCEPTS}, note {NOTES}""",
    "DiagnosticReport": f"""
        based_on {REFERENCES}, status string, category {CONCEPTS}, code {CONCEPT}, {_SUBJECT}, {_EFFECTIVE},
        performer {REFERENCES}, results_interpreter {REFERENCES}, specimen {REFERENCES}, result {REFERENCES},
        conclusion string, conclusion_code {CONCEPTS}""",
    "MedicationRequest": f"""
        status string, status_reason {CONCEPT}, intent string, category {CONCEPTS}, priority string,
        medication_codeable_concept {CONCEPT}, medication_reference {REFERENCE}, {_SUBJECT}, authored_on string,
        requester {REFERENCE}, {_REASONS}, note {NOTES}, dosage_instruction {DOSAGES},
        dispense_request struct<
            validity_period: {PERIOD}, number_of_repeats_allowed: int, quantity: {QUANTITY},
            expected_supply_duration: {QUANTITY}>,
        substitution struct<allowed_boolean: boolean>""",
    "Immunization": f"""
        status string, status_reason {CONCEPT}, vaccine_code {CONCEPT}, patient {REFERENCE},
        encounter {REFERENCE}, occurrence_date_time timestamp, occurrence_string string, recorded string,
        primary_source boolean, manufacturer {REFERENCE}, lot_number string, expiration_date string,
        site {CONCEPT}, route {CONCEPT}, dose_quantity {QUANTITY},
        performer array<struct<function: {CONCEPT}, actor: {REFERENCE}>>, {_REASONS}, is_subpotent boolean,
        program_eligibility {CONCEPTS}, funding_source {CONCEPT},
        protocol_applied array<struct<
            series: string, authority: {REFERENCE}, target_disease: {CONCEPTS}, dose_number_positive_int: int,
            dose_number_string: string, series_doses_positive_int: int, series_doses_string: string>>""",
    "Coverage": f"""
        status string, type {CONCEPT}, policy_holder {REFERENCE}, subscriber {REFERENCE}, subscriber_id string,
        beneficiary {REFERENCE}, dependent string, relationship {CONCEPT}, period {PERIOD}, payor {REFERENCES},
        class array<struct<type: {CONCEPT}, value: string, name: string>>, order int, network string,
        subrogation boolean""",
    "CarePlan": f"""
        status string, intent string, category {CONCEPTS}, title string, description string, {_SUBJECT},
        period {PERIOD}, created string, author {REFERENCE}, care_team {REFERENCES}, addresses {REFERENCES},
        goal {REFERENCES},
        activity array<struct<
            reference: {REFERENCE}, detail: struct<code: {CONCEPT}, status: string, description: string>>>,
        note {NOTES}""",
    "Goal": f"""
        lifecycle_status string, achievement_status {CONCEPT}, category {CONCEPTS}, priority {CONCEPT},
        description {CONCEPT}, subject {REFERENCE}, start_date string, start_codeable_concept {CONCEPT},
        target array<struct<
            measure: {CONCEPT}, detail_quantity: {QUANTITY}, detail_string: string, detail_boolean: boolean,
            due_date: string>>,
        status_date string, status_reason string, expressed_by {REFERENCE}, addresses {REFERENCES}, note {NOTES}""",
    "Device": f"""
        status string, status_reason {CONCEPTS}, manufacturer string, manufacture_date string,
        expiration_date string, lot_number string, serial_number string,
        device_name array<struct<name: string, type: string>>, model_number string, type {CONCEPT},
        patient {REFERENCE}, owner {REFERENCE}, contact {CONTACT_POINTS}, note {NOTES}, safety {CONCEPTS}""",
    "DocumentReference": f"""
        status string, doc_status string, type {CONCEPT}, category {CONCEPTS}, subject {REFERENCE},
        date timestamp, author {REFERENCES}, authenticator {REFERENCE}, custodian {REFERENCE},
        relates_to array<struct<code: string, target: {REFERENCE}>>, description string,
        security_label {CONCEPTS},
        content array<struct<
            attachment: struct<content_type: string, url: string, title: string>, format: {CODING}>>,
        context struct<
            encounter: {REFERENCES}, event: {CONCEPTS}, period: {PERIOD}, facility_type: {CONCEPT},
            practice_setting: {CONCEPT}>""",
}
