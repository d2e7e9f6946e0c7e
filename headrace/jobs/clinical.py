"""Clinical jobs: FHIR resource ingestion and a flattened view of each resource type.

Views return the latest version of each resource. A CodeableConcept is flattened to its first code and a
Reference to its target. Missing values are null and missing arrays have a count of 0.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from headrace.connectors import clinical
from headrace.connectors.clinical import bundles
from headrace.connectors.clinical.profiles import (
    UK_CORE_PROFILE,
    Profile,
    get_uk_patient_elements,
)
from headrace.connectors.clinical.tables import build_nested_tables
from headrace.connectors.clinical.views import (
    ENTRY,
    RESOURCE,
    code,
    count,
    explode_entries,
    flag,
    instant,
    integer,
    join_elements,
    long,
    number,
    period,
    reference,
    build_resource_view,
    text,
)
from headrace.functions.sql import literal, project, union_by_name
from headrace.jobs.common import load
from headrace.operators.reshape import json_text
from headrace.plans.spec import TableConfig
from headrace.sources.landing import CLINICAL_BUNDLES


def clinical_resources_ingest(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    resource_types: Sequence[str] = (),
) -> DataFrame:
    """Stream complete resources into one table per resource type, optionally limited to ``resource_types``."""
    config = TableConfig(
        "resources", options={"resource_types": ",".join(resource_types)}
    )
    # Each micro-batch merges into every resource type's table, so use fewer, larger batches than other streams.
    [resources] = load(
        spark, landing_dir, warehouse_dir, clinical.TABLES, config, micro_batches=2
    )
    return resources


def clinical_nested_tables_ingest(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    profile: Profile = UK_CORE_PROFILE,
) -> DataFrame:
    """Upsert each resource type of a profile into its own fully nested, typed table.

    The tables have different schemas, so each stored row is returned as JSON.
    """
    source = build_nested_tables(profile)
    return union_by_name(
        project(
            df,
            table_name=literal(name),
            id="id",
            last_updated="last_updated",
            row_json=json_text("struct(*)"),
        )
        for name, df in zip(
            source,
            load(spark, landing_dir, warehouse_dir, source, *source),
            strict=True,
        )
    )


def audit_cursor(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Detect search responses in which the server ignored the request cursor."""
    return bundles.audit_bundle_cursors(CLINICAL_BUNDLES.read(spark, landing_dir))


def clinical_patients(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return patient demographics, using the first entry for name, identifier, contact point and address."""
    name = RESOURCE["name"][0]
    address = RESOURCE["address"][0]
    return build_resource_view(
        CLINICAL_BUNDLES.read(spark, landing_dir),
        "Patient",
        active=flag,
        gender=text,
        birth_date=text,
        family=name["family"].text,
        given=join_elements(name["given"], " "),
        name_count=count(RESOURCE["name"]),
        identifier_value=RESOURCE["identifier"][0]["value"].text,
        telecom_value=RESOURCE["telecom"][0]["value"].text,
        city=address["city"].text,
        postal_code=address["postalCode"].text,
        deceased_boolean=flag,
        deceased_date_time=instant,
        marital_status=code,
        general_practitioner=reference(RESOURCE["generalPractitioner"][0]),
        managing_organization=reference,
    )


def clinical_patients_uk(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return patients with their NHS number and the five UK Core extensions."""
    extractors = {"nhs_number": text, "interpreter_required": flag}
    uk_cols = {
        name: extractors.get(name, code)(element)
        for name, element in get_uk_patient_elements(RESOURCE).items()
    }
    return build_resource_view(
        CLINICAL_BUNDLES.read(spark, landing_dir),
        "Patient",
        gender=text,
        birth_date=text,
        **uk_cols,
    )


def clinical_observations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return observations with one column per value type and their first reference range."""
    quantity = RESOURCE["valueQuantity"]
    reference_range = RESOURCE["referenceRange"][0]
    return build_resource_view(
        CLINICAL_BUNDLES.read(spark, landing_dir),
        "Observation",
        status=text,
        category=code(RESOURCE["category"][0]),
        code=code,
        subject=reference,
        encounter=reference,
        effective_date_time=instant,
        **period("effective", RESOURCE["effectivePeriod"]),
        quantity_value=number(quantity["value"]),
        quantity_unit=quantity["unit"].text,
        value_codeable_concept=code,
        value_string=text,
        value_boolean=flag,
        value_integer=long,
        data_absent_reason=code,
        range_low=number(reference_range["low"]["value"]),
        range_high=number(reference_range["high"]["value"]),
        component_count=count(RESOURCE["component"]),
    )


def clinical_blood_pressure(
    spark: SparkSession, landing_dir: str, *, panel_code: str = "55284-4"
) -> DataFrame:
    """Return blood pressure panels, assuming the first component is systolic and the second is diastolic."""
    systolic, diastolic = (
        number(RESOURCE["component"][index].at("valueQuantity.value"))
        for index in (0, 1)
    )
    observations = build_resource_view(
        CLINICAL_BUNDLES.read(spark, landing_dir),
        "Observation",
        code=code,
        subject=reference,
        effective_date_time=instant,
        systolic=systolic,
        diastolic=diastolic,
    )
    return observations.filter(f"code = {literal(panel_code)}").drop("code")


def clinical_conditions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return conditions, including refuted ones, with their status, onset and abatement fields."""
    return build_resource_view(
        CLINICAL_BUNDLES.read(spark, landing_dir),
        "Condition",
        clinical_status=code,
        verification_status=code,
        severity=code,
        code=code,
        subject=reference,
        encounter=reference,
        onset_date_time=instant,
        **period("onset", RESOURCE["onsetPeriod"]),
        onset_string=text,
        abatement_date_time=instant,
        abatement_string=text,
        recorded_date=text,
        note_text=RESOURCE["note"][0]["text"].text,
    )


def clinical_allergies(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return allergies and intolerances, one row per recorded reaction."""
    allergies = build_resource_view(
        CLINICAL_BUNDLES.read(spark, landing_dir),
        "AllergyIntolerance",
        clinical_status=code,
        type=text,
        categories=f"coalesce({join_elements(RESOURCE['category'], '|')}, '')",
        criticality=text,
        code=code,
        patient=reference,
        onset_date_time=instant,
        onset_string=text,
        entries=RESOURCE["reaction"].entries,
    )
    manifestations = ENTRY["manifestation"]
    return explode_entries(
        allergies,
        "reaction_index",
        severity=text,
        manifestation=code(manifestations[0]),
        manifestation_count=count(manifestations),
    )


def clinical_encounters(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return encounters with their class, period, participants, diagnoses and discharge details."""
    diagnosis = RESOURCE["diagnosis"][0]
    hospitalization = RESOURCE["hospitalization"]
    return build_resource_view(
        CLINICAL_BUNDLES.read(spark, landing_dir),
        "Encounter",
        status=text,
        class_code=RESOURCE["class"]["code"].text,
        type=code(RESOURCE["type"][0]),
        subject=reference,
        **period("period", RESOURCE["period"]),
        participant_count=count(RESOURCE["participant"]),
        first_participant=reference(RESOURCE["participant"][0]["individual"]),
        diagnosis_count=count(RESOURCE["diagnosis"]),
        first_condition=reference(diagnosis["condition"]),
        first_rank=integer(diagnosis["rank"]),
        first_location=reference(RESOURCE["location"][0]["location"]),
        admit_source=code(hospitalization["admitSource"]),
        discharge_disposition=code(hospitalization["dischargeDisposition"]),
        service_provider=reference,
    )


def clinical_procedures(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return procedures with their timing, performers, reason, outcome and complications."""
    performer = RESOURCE["performer"][0]
    return build_resource_view(
        CLINICAL_BUNDLES.read(spark, landing_dir),
        "Procedure",
        status=text,
        code=code,
        subject=reference,
        performed_date_time=instant,
        **period("performed", RESOURCE["performedPeriod"]),
        performer_count=count(RESOURCE["performer"]),
        performer_function=code(performer["function"]),
        performer_actor=reference(performer["actor"]),
        reason_code=code(RESOURCE["reasonCode"][0]),
        outcome=code,
        complication=code(RESOURCE["complication"][0]),
        complication_count=count(RESOURCE["complication"]),
    )


def clinical_diagnostic_reports(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return diagnostic reports with their conclusion, one row per referenced result."""
    reports = build_resource_view(
        CLINICAL_BUNDLES.read(spark, landing_dir),
        "DiagnosticReport",
        entries=RESOURCE["result"].entries,
        status=text,
        code=code,
        subject=reference,
        effective_date_time=instant,
        **period("effective", RESOURCE["effectivePeriod"]),
        issued=instant,
        specimen=reference(RESOURCE["specimen"][0]),
        conclusion=text,
        conclusion_code=code(RESOURCE["conclusionCode"][0]),
    )
    return explode_entries(reports, "result_index", result=reference(ENTRY))


def clinical_medication_requests(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return medication requests with their dispensing details, one row per dosage instruction."""
    dispense_request = RESOURCE["dispenseRequest"]
    requests = build_resource_view(
        CLINICAL_BUNDLES.read(spark, landing_dir),
        "MedicationRequest",
        status=text,
        intent=text,
        medication_codeable_concept=code,
        medication_reference=reference,
        subject=reference,
        authored_on=text,
        requester=reference,
        entries=RESOURCE["dosageInstruction"].entries,
        repeats_allowed=integer(dispense_request["numberOfRepeatsAllowed"]),
        dispense_quantity=number(dispense_request["quantity"]["value"]),
        substitution_allowed=flag(RESOURCE["substitution"]["allowedBoolean"]),
    )
    dose = ENTRY["doseAndRate"][0]["doseQuantity"]
    return explode_entries(
        requests,
        "dosage_index",
        dosage_text=ENTRY["text"].text,
        timing_code=code(ENTRY["timing"]["code"]),
        route=code,
        dose_value=number(dose["value"]),
        dose_unit=dose["unit"].text,
    )


def clinical_immunizations(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return immunizations with their vaccine, lot and dose, one row per applied protocol."""
    immunizations = build_resource_view(
        CLINICAL_BUNDLES.read(spark, landing_dir),
        "Immunization",
        status=text,
        vaccine_code=code,
        patient=reference,
        occurrence_date_time=instant,
        occurrence_string=text,
        primary_source=flag,
        lot_number=text,
        dose_value=number(RESOURCE["doseQuantity"]["value"]),
        dose_unit=RESOURCE["doseQuantity"]["unit"].text,
        entries=RESOURCE["protocolApplied"].entries,
    )
    return explode_entries(
        immunizations,
        "protocol_index",
        series=text,
        dose_number_positive_int=integer,
        dose_number_string=text,
        target_disease=code(ENTRY["targetDisease"][0]),
    )


def clinical_coverages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return insurance coverages with their subscriber, beneficiary, payors and period, one row per class."""
    coverages = build_resource_view(
        CLINICAL_BUNDLES.read(spark, landing_dir),
        "Coverage",
        status=text,
        type=code,
        subscriber=reference,
        subscriber_id=text,
        beneficiary=reference,
        **period("period", RESOURCE["period"]),
        payor=reference(RESOURCE["payor"][0]),
        payor_count=count(RESOURCE["payor"]),
        coverage_order=integer(RESOURCE["order"]),
        entries=RESOURCE["class"].entries,
    )
    return explode_entries(
        coverages,
        "class_index",
        class_type=code(ENTRY["type"]),
        class_value=ENTRY["value"].text,
    )


def clinical_care_plans(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return care plans with their goals and care team, one row per activity."""
    plans = build_resource_view(
        CLINICAL_BUNDLES.read(spark, landing_dir),
        "CarePlan",
        status=text,
        intent=text,
        title=text,
        subject=reference,
        **period("period", RESOURCE["period"]),
        goal=reference(RESOURCE["goal"][0]),
        goal_count=count(RESOURCE["goal"]),
        care_team=reference(RESOURCE["careTeam"][0]),
        entries=RESOURCE["activity"].entries,
    )
    detail = ENTRY["detail"]
    return explode_entries(
        plans,
        "activity_index",
        activity_reference=reference(ENTRY["reference"]),
        detail_status=detail["status"].text,
        detail_code=code(detail["code"]),
        detail_description=detail["description"].text,
    )


def clinical_goals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return care goals, one row per target with its measure, value and due date."""
    goals = build_resource_view(
        CLINICAL_BUNDLES.read(spark, landing_dir),
        "Goal",
        lifecycle_status=text,
        achievement_status=code,
        description_text=RESOURCE["description"]["text"].text,
        subject=reference,
        start_date=text,
        start_codeable_concept=code,
        entries=RESOURCE["target"].entries,
    )
    return explode_entries(
        goals,
        "target_index",
        measure=code,
        detail_value=number(ENTRY["detailQuantity"]["value"]),
        detail_unit=ENTRY["detailQuantity"]["unit"].text,
        detail_string=text,
        detail_boolean=flag,
        due_date=text,
    )


def clinical_devices(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return medical devices with their manufacturer, lot, serial number and associated patient."""
    return build_resource_view(
        CLINICAL_BUNDLES.read(spark, landing_dir),
        "Device",
        status=text,
        type=code,
        manufacturer=text,
        manufacture_date=text,
        expiration_date=text,
        lot_number=text,
        serial_number=text,
        device_name=RESOURCE["deviceName"][0]["name"].text,
        name_count=count(RESOURCE["deviceName"]),
        patient=reference,
        owner=reference,
    )


def clinical_document_references(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return clinical document references with their context, one row per attachment."""
    relation = RESOURCE["relatesTo"][0]
    context = RESOURCE["context"]
    documents = build_resource_view(
        CLINICAL_BUNDLES.read(spark, landing_dir),
        "DocumentReference",
        status=text,
        type=code,
        subject=reference,
        document_date=instant(RESOURCE["date"]),
        description=text,
        entries=RESOURCE["content"].entries,
        relation_code=relation["code"].text,
        relation_target=reference(relation["target"]),
        context_encounter=reference(context["encounter"][0]),
        context_start=instant(context["period"]["start"]),
    )
    attachment = ENTRY["attachment"]
    return explode_entries(
        documents,
        "content_index",
        attachment_url=attachment["url"].text,
        attachment_title=attachment["title"].text,
        attachment_content_type=attachment["contentType"].text,
        format_code=ENTRY["format"]["code"].text,
    )
