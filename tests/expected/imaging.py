from tests.expected.values import (
    JsonNumber,
    at,
    parse_integer,
    double,
    entries,
    join_values,
    long,
    read_payloads,
    latest_by_key,
    text,
)


def _values(record, tag):
    return entries(record, tag.upper(), "Value") or entries(
        record, tag.lower(), "Value"
    )


def _text(record, tag):
    return text(_values(record, tag), 0)


def _count(record, tag):
    value = at(_values(record, tag), 0)
    return long(value) if isinstance(value, JsonNumber) else parse_integer(value)


def _latest_records(rows, date_index):
    return latest_by_key(
        rows, lambda row: row[0] or None, lambda row: row[date_index] or None
    ).values()


def _study_dates(landing):
    return {
        _text(r, "0020000D"): _text(r, "00080020")
        for _, r in read_payloads(landing, "imaging_studies")
    }


def studies(landing):
    rows = []
    for _, r in read_payloads(landing, "imaging_studies"):
        name = at(_values(r, "00100010"), 0)
        if isinstance(name, dict):
            name = (
                name.get("Alphabetic")
                or name.get("Ideographic")
                or name.get("Phonetic")
                or None
            )
        fields = (
            _text(r, "00100020"),
            name,
            _text(r, "00081030"),
            join_values(_values(r, "00080061") or None),
        )
        counts = _count(r, "00201206"), _count(r, "00201208")
        rows.append((_text(r, "0020000D"), _text(r, "00080020"), *fields, *counts))
    return _latest_records(rows, 1)


def series(landing):
    study_dates, rows = _study_dates(landing), []
    for row, r in read_payloads(landing, "imaging_series"):
        if (study_uid := row["scope_id"]) and study_uid in study_dates:
            study_fields = (
                _text(r, "0020000D") or study_uid,
                _text(r, "00080020") or study_dates[study_uid],
            )
            series_fields = (
                _count(r, "00200011"),
                _text(r, "00080060"),
                _text(r, "00180015"),
            )
            rows.append((_text(r, "0020000E"), *study_fields, *series_fields))
    return _latest_records(rows, 2)


def instances(landing):
    study_dates, rows = _study_dates(landing), []
    series_keys = {
        (row["scope_id"], _text(r, "0020000E"))
        for row, r in read_payloads(landing, "imaging_series")
    }
    metadata_keys = {
        (row["scope_id"], _text(r, "00080018"))
        for row, r in read_payloads(landing, "imaging_metadata")
    }
    files = {
        file["scope_id"]: file for file in landing.rows("export_files", "imaging_files")
    }
    for row, r in read_payloads(landing, "imaging_instances"):
        study_uid, _, series_uid = (row["scope_id"] or "").partition("/")
        if (
            study_uid
            and study_uid in study_dates
            and (study_uid, series_uid) in series_keys
        ):
            uid = _text(r, "00080018")
            content = at(files, uid, "content") if uid else None
            file = (
                (None, None)
                if content is None
                else (files[uid]["file_path"], len(content))
            )
            uids = (
                uid,
                _text(r, "0020000D") or study_uid,
                _text(r, "0020000E") or series_uid,
            )
            date = _text(r, "00080020") or study_dates[study_uid]
            rows.append(
                (
                    *uids,
                    date,
                    _count(r, "00200013"),
                    (row["scope_id"], uid) in metadata_keys,
                    *file,
                )
            )
    return _latest_records(rows, 3)


def ct_images(landing):
    for uid, r in latest_by_key(
        [r for _, r in read_payloads(landing, "imaging_metadata")],
        lambda r: _text(r, "00080018"),
    ).items():
        if _text(r, "00080060") == "CT":
            referenced_uid = _text(at(_values(r, "00081140"), 0), "00081155")
            yield uid, "CT", long(_values(r, "00280010"), 0), double(
                _values(r, "00180050"), 0
            ), referenced_uid
