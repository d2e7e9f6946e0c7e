"""Jobs for the survey tool and the experience platform."""

from pyspark.sql import DataFrame, SparkSession

from headrace.connectors import experience, surveys
from headrace.functions.names import snake_case_sql
from headrace.functions.sql import (
    with_columns,
    array_length,
    literal,
    project,
    union_by_name,
)
from headrace.functions.variant import VERBATIM_RECORD
from headrace.jobs.common import load
from headrace.operators.reshape import get_max_nesting_depth, explode_leaves
from headrace.reports.surveys import summarize_answers
from headrace.sources.landing import API_PAGES
from headrace.sources.reader import Reader
from headrace.sources.records import extract_page_records, filter_parsed_records
from headrace.storage.scratch import materialize


def survey_exports_ingest(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append responses from all zipped exports and explode their answers. A response with no answers yields one row."""
    [responses] = load(
        spark, landing_dir, warehouse_dir, experience.TABLES, "survey_responses"
    )
    answers = responses.selectExpr(
        "*", "explode_outer(answers) AS (question_id, answer)"
    )
    metadata_cols = (
        "survey_id",
        "response_id",
        "recorded_date",
        "progress",
        "finished",
    )
    return answers.selectExpr(
        "file_no",
        "position",
        "coalesce(question_id, '') AS question_id",
        *metadata_cols,
        "answer.*",
    )


def survey_outreach_ingest(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the collectors and email distributions of all surveys, and return their union."""
    tables = {
        "collectors": surveys.TABLES["collectors"],
        "distributions": experience.TABLES["distributions"],
    }
    collectors, distributions = load(spark, landing_dir, warehouse_dir, tables, *tables)
    collector_rows = collectors.selectExpr(
        "'survey_collectors' AS feed",
        "id",
        "survey_id",
        "date_modified AS modified_at",
        "type AS kind",
        "name AS title",
        "status",
        "response_count",
    )
    distribution_rows = distributions.selectExpr(
        "'experience_distributions' AS feed",
        "id",
        "survey_id",
        "modified_date AS modified_at",
        "request_type AS kind",
        "headers.subject AS title",
        "request_status AS status",
        "recipients.mailing_list_id",
        *(f"stats.{metric}" for metric in ("sent", "bounced", "opened", "finished")),
    )
    return union_by_name([collector_rows, distribution_rows])


def survey_questions_ingest(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Derive the pages and questions tables from each survey's latest definition, and return the questions."""
    questions, _ = load(
        spark,
        landing_dir,
        warehouse_dir,
        surveys.TABLES,
        "survey_questions",
        "survey_pages",
    )
    return questions.selectExpr(
        "survey_id",
        "page_index",
        "question_index",
        "page_id",
        "id AS question_id",
        "position",
        "family",
        "get(headings, 0).heading AS heading",
        "required IS NOT NULL AS is_required",
        "required.type AS required_type",
        "array_size(answers.choices) AS choice_count",
    )


def survey_responses_ingest(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the full latest version of each editable response, and count its pages, questions and answers."""
    [responses] = load(
        spark, landing_dir, warehouse_dir, surveys.TABLES, "survey_responses"
    )
    return project(
        with_columns(
            responses,
            questions="array_compact(flatten(array_compact(pages.questions)))",
        ),
        "id",
        "survey_id",
        "date_modified",
        "response_status",
        page_count=array_length("array_compact(pages)"),
        question_count=array_length("questions"),
        answer_count=array_length(
            "array_compact(flatten(array_compact(questions.answers)))"
        ),
    )


def survey_rollup(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Summarise each question with counts and proportions per choice, and statistics for numeric answers."""
    # The rollup scans its input several times, so materialize it to parse the JSON only once.
    return summarize_answers(
        materialize(surveys.read_current_answers(Reader(spark, landing_dir)))
    )


def snake_case_fields(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load contacts with snake_case field names, and return each scalar value with its original and renamed path."""
    load(spark, landing_dir, warehouse_dir, experience.TABLES, "mailing_list_contacts")
    pages = Reader(spark, landing_dir).new(API_PAGES, "survey_contacts")
    contacts = filter_parsed_records(
        extract_page_records(pages, experience.ENVELOPE, VERBATIM_RECORD)
    )
    depth = get_max_nesting_depth(
        with_columns(contacts, text="to_json(record)"), "text"
    )
    leaves = explode_leaves(
        contacts.select("page_no", "position", "record"), depth, VERBATIM_RECORD
    )
    scalars = leaves.filter(
        f"NOT {VERBATIM_RECORD.is_object} AND NOT {VERBATIM_RECORD.is_list}"
    )

    def build_dotted_path(key_expr: str) -> str:
        return f"array_join(transform(path, (step, at) -> coalesce({key_expr}, string(step.index))), '.')"

    is_map_key = (
        f"array_position(path.key, {literal(experience.FREE_MAP_KEY)}) BETWEEN 1 AND at"
    )
    return project(
        scalars,
        "page_no",
        "position",
        source_path=build_dotted_path("step.key"),
        snake_path=build_dotted_path(
            f"IF({is_map_key}, step.key, {snake_case_sql('step.key')})"
        ),
        value=VERBATIM_RECORD.text,
    )
