"""Summaries of survey answers."""

from pyspark.sql import DataFrame

from headrace.functions.scalars import to_double
from headrace.functions.sql import aggregate, with_columns, union_by_name
from headrace.operators.joins import lookup_join
from headrace.operators.ranking import compute_summary_stats

_QUESTION_KEYS = ("survey_id", "question_id")


def summarize_answers(answers_df: DataFrame) -> DataFrame:
    """Return, per question, one row per selected choice and one with an empty ``choice_id`` for numeric statistics.

    ``answers_df`` must have ``survey_id``, ``question_id``, ``response_id``, ``choice_id`` and ``text``. A choice's
    ``percentage`` is relative to the responses that selected any choice, so multi-select questions may sum to over 100.
    """
    return union_by_name(
        [_compute_choice_percentages(answers_df), _compute_numeric_stats(answers_df)]
    )


def _compute_choice_percentages(answers_df: DataFrame) -> DataFrame:
    choices_df = answers_df.filter("choice_id != ''")
    counts_df = aggregate(
        choices_df,
        [*_QUESTION_KEYS, "choice_id"],
        answer_count="count(DISTINCT response_id)",
    )
    counts_with_totals_df = lookup_join(
        counts_df,
        aggregate(choices_df, _QUESTION_KEYS, _choosers="count(DISTINCT response_id)"),
        _QUESTION_KEYS,
    )
    return with_columns(
        counts_with_totals_df, percentage="100 * answer_count / _choosers"
    ).drop("_choosers")


def _compute_numeric_stats(answers_df: DataFrame) -> DataFrame:
    stats_df = compute_summary_stats(
        with_columns(answers_df, number=to_double("text")), _QUESTION_KEYS, "number"
    )
    return with_columns(
        stats_df.withColumnRenamed("count", "answer_count"), choice_id="''"
    )
