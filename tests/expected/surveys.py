import io
import re
import statistics
import zipfile
from collections import defaultdict

from tests.expected.values import (
    at,
    double,
    entries,
    instant,
    length,
    read_page_records,
    long,
    members,
    parse,
    read_payloads,
    latest_by_key,
    text,
)

_METADATA = """
    responseId recordedDate progress finished _recordId surveyId startDate endDate status ipAddress duration
    distributionChannel userLanguage locationLatitude locationLongitude""".split()


def _entered_text(value):
    return text(value, "textEntry") if isinstance(value, dict) else text(value)


def _parse_export(content):
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
    except zipfile.BadZipFile:
        return []
    json_files = [name for name in archive.namelist() if name.endswith(".json")]
    return (
        entries(parse(archive.read(json_files[0])), "responses") if json_files else []
    )


def exported_answers(landing):
    for file in landing.rows("export_files", "survey_exports"):
        for position, r in enumerate(_parse_export(file["content"])):
            if not isinstance(r, dict):
                continue
            values = members(r, "values")
            metadata = {
                key: (
                    _entered_text(values.get(key))
                    if r.get(key) is None
                    else text(r[key])
                )
                for key in _METADATA
            }
            finished = {"true": True, "1": True, "false": False, "0": False}.get(
                (metadata["finished"] or "").lower()
            )
            response_key = file["scope_id"], metadata["responseId"] or _entered_text(
                values.get("_recordId")
            )
            response_fields = (
                *response_key,
                instant(metadata["recordedDate"]),
                long(metadata["progress"]),
                finished,
            )
            answers = {
                key: value for key, value in values.items() if key not in _METADATA
            } or {"": None}
            for question, answer in answers.items():
                answer_fields = (
                    text(answer, "choiceId"),
                    text(answer, "choiceText"),
                    _entered_text(answer),
                )
                yield file[
                    "file_no"
                ], position, question, *response_fields, *answer_fields


def _drop_empty_values(value):
    if isinstance(value, dict):
        return {
            key: _drop_empty_values(member) for key, member in value.items()
        } or None
    return (
        [_drop_empty_values(entry) for entry in value]
        if isinstance(value, list)
        else value
    )


def questions(landing):
    definitions = [
        _drop_empty_values(r) for _, r in read_payloads(landing, "survey_details")
    ]
    for survey_id, r in latest_by_key(definitions, lambda r: text(r, "id")).items():
        for page_index, page in enumerate(entries(r, "pages")):
            for index, q in enumerate(entries(page, "questions")):
                if at(q, "id") is not None:
                    yield (
                        *(
                            survey_id,
                            page_index,
                            index,
                            text(page, "id"),
                            text(q, "id"),
                            long(q, "position"),
                        ),
                        *(
                            text(q, "family"),
                            text(q, "headings", 0, "heading"),
                            at(q, "required") is not None,
                        ),
                        *(text(q, "required", "type"), length(q, "answers", "choices")),
                    )


def _latest_responses(landing):
    versions = [
        (row["scope_id"], _drop_empty_values(r))
        for row, r in read_payloads(landing, "survey_responses")
    ]
    scoped = [version for version in versions if version[0] is not None]
    return latest_by_key(
        scoped, lambda v: text(v[1], "id"), lambda v: instant(v[1], "date_modified")
    ).values()


def _child_objects(parents, key):
    return [
        child
        for parent in parents
        for child in entries(parent, key)
        if isinstance(child, dict)
    ]


def responses(landing):
    for survey_id, r in _latest_responses(landing):
        pages = _child_objects([r], "pages")
        page_questions = _child_objects(pages, "questions")
        counts = (
            len(pages),
            len(page_questions),
            len(_child_objects(page_questions, "answers")),
        )
        yield text(r, "id"), survey_id, instant(r, "date_modified"), text(
            r, "response_status"
        ), *counts


def rollup(landing):
    choice_responses = defaultdict(lambda: defaultdict(set))
    numeric_answers = defaultdict(list)
    for survey_id, r in _latest_responses(landing):
        for q in _child_objects(entries(r, "pages"), "questions"):
            for answer in entries(q, "answers") if at(q, "id") is not None else ():
                if text(answer, "choice_id"):
                    choice_responses[survey_id, text(q, "id")][
                        text(answer, "choice_id")
                    ].add(text(r, "id"))
                if double(answer, "text") is not None:
                    numeric_answers[survey_id, text(q, "id")].append(
                        double(answer, "text")
                    )
    for key, choices in choice_responses.items():
        all_ids = set().union(*choices.values())
        for choice_id, response_ids in choices.items():
            yield *key, choice_id, len(response_ids), 100 * len(response_ids) / len(
                all_ids
            ), None, None, None, None
    for key, values in numeric_answers.items():
        yield *key, "", len(values), None, min(values), max(values), statistics.mean(
            values
        ), statistics.median(values)


def _leaves(value, path=()):
    if isinstance(value, dict | list):
        for key, child in (
            value.items() if isinstance(value, dict) else enumerate(value)
        ):
            yield from _leaves(child, (*path, str(key)))
    else:
        yield path, text(value)


def _to_snake_case(key):
    key = "".join(
        f"_{char}" if i and re.match("[A-Z][a-z]", key[i:]) else char
        for i, char in enumerate(key)
    )
    return re.sub("([a-z0-9])([A-Z])", r"\1_\2", key).lower()


def contact_fields(landing):
    for page, position, r in read_page_records(
        landing, "survey_contacts", "result", "elements"
    ):
        for path, value in _leaves(r):
            renamed_path = (
                key if "embeddedData" in path[:index] else _to_snake_case(key)
                for index, key in enumerate(path)
            )
            yield page["page_no"], position, ".".join(path), ".".join(
                renamed_path
            ), value
