"""Jobs for the imaging archive."""

from pyspark.sql import DataFrame, SparkSession

from headrace.connectors import imaging
from headrace.connectors.imaging import get_tag_values
from headrace.functions.scalars import to_double, to_truncated
from headrace.functions.sql import literal, project
from headrace.functions.variant import Json
from headrace.jobs.common import join_array, load
from headrace.plans.spec import TableConfig
from headrace.sources.landing import API_RECORDS
from headrace.sources.reader import Reader
from headrace.sources.records import parse_payloads


def imaging_studies_ingest(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load study records keyed by DICOM tag into a typed current-state table."""
    [studies] = load(spark, landing_dir, warehouse_dir, imaging.TABLES, "studies")
    return studies.selectExpr(
        "study_uid",
        "study_date",
        "patient_id",
        "patient_name",
        "study_description",
        f"IF(array_max(modalities) IS NULL, NULL, {join_array('modalities')}) AS modalities",
        "series_count",
        "instance_count",
    )


def imaging_series_ingest(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the series of every listed study, filling missing dates and IDs from the parent study."""
    [series] = load(spark, landing_dir, warehouse_dir, imaging.TABLES, "series")
    return series.drop("series_description", "series_date", "listed_under")


def imaging_instances_ingest(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the instances of every listed series with their metadata, storing the image files alongside the table."""
    config = TableConfig(
        "instances", options={"fetch_metadata": True, "fetch_files": True}
    )
    [instances] = load(spark, landing_dir, warehouse_dir, imaging.TABLES, config)
    id_columns = (
        "instance_uid",
        "study_uid",
        "series_uid",
        "study_date",
        "instance_number",
    )
    return instances.selectExpr(
        *id_columns, "metadata IS NOT NULL AS has_metadata", "file_path", "file_size"
    )


def imaging_metadata_query(
    spark: SparkSession, landing_dir: str, *, modality: str = "CT"
) -> DataFrame:
    """Extract DICOM tags by path from the full, untyped metadata of all images with the given modality."""
    images = imaging.get_latest_metadata(
        parse_payloads(Reader(spark, landing_dir).new(API_RECORDS, "imaging_metadata"))
    )
    metadata = Json("metadata")
    return project(
        images,
        "instance_uid",
        modality=get_tag_values(metadata, "00080060")[0].text,
        pixel_rows=to_truncated(get_tag_values(metadata, "00280010")[0].text),
        slice_thickness=to_double(get_tag_values(metadata, "00180050")[0].text),
        referenced_uid=get_tag_values(
            get_tag_values(metadata, "00081140")[0], "00081155"
        )[0].text,
    ).filter(f"modality = {literal(modality)}")
