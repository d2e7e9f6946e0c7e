"""DICOMweb connector for studies, series and instances (images).

Child records are listed per parent and inherit the parent's IDs and date, which they often omit. An incremental
run reprocesses every study with newly landed data and replaces its existing child records. The result is
independent of arrival order and batch boundaries.
"""

from functools import partial

from pyspark.sql import DataFrame

from headrace.columns import ARRIVAL_ORDER, REJECTION_REASON
from headrace.functions.scalars import piece, to_truncated, to_integer
from headrace.functions.sql import (
    with_columns,
    coalesce,
    literal,
    project,
    union_by_name,
)
from headrace.functions.variant import RECORD, Json
from headrace.operators.changes import get_latest_records
from headrace.operators.joins import enrich, lookup_join, semi_join
from headrace.operators.reshape import shape
from headrace.plans.children import resolve_child_changes
from headrace.plans.spec import BatchContext, SourceTable
from headrace.sinks.blobs import path_segment, write_files
from headrace.sources.landing import API_RECORDS, EXPORT_FILES
from headrace.sources.reader import Reader
from headrace.sources.records import (
    parse_payloads,
    filter_parsed_records,
    reject_unless,
)
from headrace.storage.scratch import materialize


def get_tag_values(dataset: Json, tag: str) -> Json:
    """Return the ``Value`` array of a hex tag, which archives may write in uppercase or lowercase."""
    case_variants = dict.fromkeys((tag.upper(), tag.lower()))
    if len(case_variants) == 1:
        return dataset[tag]["Value"]
    return dataset.rooted_at(coalesce(*(dataset[key].value for key in case_variants)))[
        "Value"
    ]


def _parse_text(values: Json) -> str:
    return values[0].text


def _parse_non_empty_text(values: Json) -> str:
    return f"nullif({values[0].text}, '')"


def _parse_count(values: Json) -> str:
    first = values[0]
    return f"IF({first.is_text}, {to_integer(first.text)}, {to_truncated(first.text)})"


def _parse_person_name(values: Json) -> str:
    name = values[0]
    groups = (
        f"nullif({name[group].text}, '')"
        for group in ("Alphabetic", "Ideographic", "Phonetic")
    )
    return f"IF({name.is_object}, {coalesce(*groups)}, {name.text})"


def _parse_string_array(values: Json) -> str:
    return values.cast("array<string>")


# For each level of the hierarchy, map column names to their DICOM data dictionary tag and parser.
STUDY_TAGS = {
    "study_uid": ("0020000D", _parse_non_empty_text),
    "study_date": ("00080020", _parse_non_empty_text),
    "study_time": ("00080030", _parse_text),
    "accession_number": ("00080050", _parse_text),
    "patient_name": ("00100010", _parse_person_name),
    "patient_id": ("00100020", _parse_text),
    "study_description": ("00081030", _parse_text),
    "modalities": ("00080061", _parse_string_array),
    "series_count": ("00201206", _parse_count),
    "instance_count": ("00201208", _parse_count),
}
SERIES_TAGS = {
    "series_uid": ("0020000E", _parse_non_empty_text),
    "study_uid": STUDY_TAGS["study_uid"],
    "study_date": STUDY_TAGS["study_date"],
    "series_number": ("00200011", _parse_count),
    "series_description": ("0008103E", _parse_text),
    "modality": ("00080060", _parse_text),
    "body_part": ("00180015", _parse_text),
    "series_date": ("00080021", _parse_text),
}
INSTANCE_TAGS = {
    "instance_uid": ("00080018", _parse_non_empty_text),
    "series_uid": SERIES_TAGS["series_uid"],
    "study_uid": STUDY_TAGS["study_uid"],
    "study_date": STUDY_TAGS["study_date"],
    "sop_class_uid": ("00080016", _parse_text),
    "instance_number": ("00200013", _parse_count),
    "content_date": ("00080023", _parse_text),
    "content_time": ("00080033", _parse_text),
}

_INSTANCE_UID = _parse_text(get_tag_values(RECORD, "00080018"))
_CHILD_FEEDS = ("imaging_series", "imaging_instances", "imaging_metadata")


def _columns(tags: dict) -> dict[str, str]:
    return {
        name: parse(get_tag_values(RECORD, tag)) for name, (tag, parse) in tags.items()
    }


def _decode_studies(raw_records: DataFrame) -> DataFrame:
    return shape(parse_payloads(raw_records), **_columns(STUDY_TAGS))


def _read_parent_studies(reader: Reader) -> DataFrame:
    """Return the study fields that child records inherit, with ``_study`` as the join key."""
    studies = shape(
        _decode_studies(reader.whole(API_RECORDS, "imaging_studies")),
        "study_uid",
        "study_date",
    )
    return project(
        get_latest_records(studies, ["study_uid"], [ARRIVAL_ORDER]),
        "study_uid",
        "study_date",
        _study="study_uid",
    )


def _get_changed_studies(reader: Reader) -> DataFrame | None:
    """Return the studies with new data since the last run, or None if all studies must be processed."""
    if reader.takes_all(API_RECORDS):
        return None
    changed_studies = [
        project(
            _decode_studies(reader.new(API_RECORDS, "imaging_studies")),
            _study="study_uid",
        ),
        project(reader.new(API_RECORDS, *_CHILD_FEEDS), _study=piece("scope_id", 0)),
    ]
    if reader.flag("fetch_files") and not reader.is_first_run:
        new_downloads = project(
            reader.new(EXPORT_FILES, "imaging_files"), instance_uid="scope_id"
        )
        existing_instances = semi_join(
            reader.destination.read(), new_downloads, ["instance_uid"]
        )
        changed_studies.append(project(existing_instances, _study="listed_under"))
    return union_by_name(changed_studies)


def _read_child_records(
    reader: Reader, feed: str, studies: DataFrame | None
) -> DataFrame:
    rows = with_columns(reader.whole(API_RECORDS, feed), _study=piece("scope_id", 0))
    return parse_payloads(
        rows if studies is None else semi_join(rows, studies, ["_study"])
    )


def series(reader: Reader) -> DataFrame:
    records = _read_child_records(
        reader, "imaging_series", _get_changed_studies(reader)
    )
    decoded_series = shape(records, **_columns(SERIES_TAGS), _study="scope_id")
    return _inherit_parent_fields(
        reader, decoded_series, "series_uid", _read_parent_studies(reader), "_study"
    )


def instances(reader: Reader) -> DataFrame:
    studies = _get_changed_studies(reader)
    series_keys = project(
        _read_child_records(reader, "imaging_series", studies),
        series_uid=_columns(SERIES_TAGS)["series_uid"],
        _study="scope_id",
    ).distinct()
    parents = project(
        lookup_join(series_keys, _read_parent_studies(reader), ["_study"], "inner"),
        "series_uid",
        "study_uid",
        "study_date",
        scope_id="concat(study_uid, '/', series_uid)",
    )
    decoded_instances = shape(
        _read_child_records(reader, "imaging_instances", studies),
        "scope_id",
        "_study",
        **_columns(INSTANCE_TAGS),
    )
    return _inherit_parent_fields(
        reader, decoded_instances, "instance_uid", parents, "scope_id"
    )


def get_latest_metadata(records: DataFrame, *group_keys: str) -> DataFrame:
    """Return the latest full ``metadata`` record per ``instance_uid`` and group, as a VARIANT queryable by path."""
    metadata = project(
        filter_parsed_records(records),
        *group_keys,
        "record_no",
        instance_uid=_INSTANCE_UID,
        metadata="record",
    )
    valid_metadata = metadata.filter("instance_uid IS NOT NULL")
    return get_latest_records(
        valid_metadata, [*group_keys, "instance_uid"], ["record_no"]
    ).drop("record_no")


def _inherit_parent_fields(
    reader: Reader, children: DataFrame, uid: str, parents: DataFrame, join_key: str
) -> DataFrame:
    """Fill missing child fields from the parent. Drop reprocessed invalid rows, which were quarantined on arrival."""
    rows = reject_unless(
        enrich(children, parents, [join_key], "_listed"), "_listed", "unlisted_parent"
    )
    is_loadable = (
        f"{REJECTION_REASON} IS NULL AND {uid} IS NOT NULL AND study_date IS NOT NULL"
    )
    valid_or_new_rows = rows.filter(
        f"{is_loadable} OR {reader.is_new(API_RECORDS, f'{ARRIVAL_ORDER}[0]')}"
    )
    return valid_or_new_rows.drop("_listed").withColumnRenamed("_study", "listed_under")


def _replace_child_records(
    walked: DataFrame, batch: BatchContext, uid: str
) -> DataFrame:
    studies = _get_changed_studies(batch.reader)
    parents = None if studies is None else project(studies, listed_under="_study")
    return resolve_child_changes(walked, parents, batch, "listed_under", uid)


def _enrich_instances(walked: DataFrame, batch: BatchContext) -> DataFrame:
    images = _replace_child_records(walked, batch, "instance_uid")
    reader = batch.reader
    if reader.flag("fetch_files"):
        latest_images = get_latest_records(
            images.filter("study_uid IS NOT NULL"),
            ["instance_uid"],
            ["study_date", ARRIVAL_ORDER],
        )
        images = lookup_join(
            images, _store_image_files(latest_images, batch), ["instance_uid"]
        )
    if reader.flag("fetch_metadata"):
        studies = (
            None
            if reader.takes_all(API_RECORDS)
            else project(images, _study="listed_under")
        )
        metadata = get_latest_metadata(
            _read_child_records(reader, "imaging_metadata", studies), "scope_id"
        )
        images = lookup_join(images, metadata, ["scope_id", "instance_uid"])
    return images


def _store_image_files(images: DataFrame, batch: BatchContext) -> DataFrame:
    """Write each image's latest download under ``<study>/<series>/`` and return file metadata, excluding failures.

    Downloads are selected by ``file_no`` only. Content is read starting at the lowest ``file_no`` not yet stored.
    """
    downloads = batch.reader.whole(EXPORT_FILES, "imaging_files")
    file_size_state = batch.state("file_sizes")
    latest_downloads = get_latest_records(
        project(downloads, "file_no", "file_path", instance_uid="scope_id"),
        ["instance_uid"],
        ["file_no"],
    )
    path_stem = " || '/' || ".join(
        map(path_segment, ("study_uid", "series_uid", "instance_uid"))
    )
    downloaded_images = lookup_join(images, latest_downloads, ["instance_uid"], "inner")
    manifest = materialize(
        project(
            downloaded_images,
            *latest_downloads.columns,
            path=f"{path_stem} || '-' || file_no || '.dcm'",
        )
    )

    target_files = manifest.select("file_no", "path")
    existing_files = file_size_state.stored(before=batch.number)
    missing_files = (
        target_files
        if existing_files is None
        else lookup_join(target_files, existing_files, ["path"], "left_anti")
    )
    recent_downloads = downloads.filter(
        f"file_no >= {literal(missing_files.selectExpr('min(file_no)').first()[0])}"
    )
    file_size_state.append(
        write_files(
            lookup_join(recent_downloads, missing_files, ["file_no"], "inner"),
            batch.files,
        ),
        batch.number,
    )
    stored_files = lookup_join(manifest, file_size_state.stored(), ["path"]).filter(
        "file_size IS NOT NULL"
    )
    return project(
        stored_files, "instance_uid", "file_path", "file_size", stored_path="path"
    )


TABLES = {
    "studies": SourceTable(
        lambda reader: _decode_studies(reader.new(API_RECORDS, "imaging_studies")),
        ("study_uid",),
        "study_date",
    ),
    "series": SourceTable(
        series,
        keys=("series_uid",),
        cursor="study_date",
        prepare=partial(_replace_child_records, uid="series_uid"),
        restated_by=("series_uid",),
        streams=False,
    ),
    "instances": SourceTable(
        instances,
        keys=("instance_uid",),
        cursor="study_date",
        prepare=_enrich_instances,
        restated_by=("instance_uid",),
        options={"fetch_metadata": "false", "fetch_files": "false"},
        streams=False,
    ),
}
