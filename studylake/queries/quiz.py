"""Queries for the quiz catalog, exam answers and practice answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studylake.jobs import quiz as jobs
from studylake.jobs.topic_days import merge_practice_progress
from studylake.plans import exams, practice, quiz_catalog
from studylake.plans.answer_detail import AnswerJoin
from studylake.plans.quiz_reports import ROLLUP_COLUMNS, hierarchy_rollup
from studylake.sources.logs import RawLogs
from studylake.sources.topics import QUIZ_TOPIC, FolderTopics
from studylake.storage.warehouse import Warehouse


def _dimension(
    spark: SparkSession, folder: str, dimension: quiz_catalog.Dimension
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    jobs.write_dimensions(RawLogs(spark, folder), warehouse, dimensions=[dimension])
    return warehouse.wide(dimension.name).read()


def _run_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    jobs.write_report_from_logs(RawLogs(spark, folder), warehouse, name)
    return warehouse.report(name).read()


def quiz_chapter_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily chapter dimension by joining chapters to their chapter list, knowledge points and questions.

    Returns one row per chapter, knowledge point and question. As in all five dimensions, the join keys include day
    and site, and a duplicated ID produces two rows.
    """
    return _dimension(spark, folder, quiz_catalog.CHAPTER)


def quiz_course_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily course dimension by joining site courses to their course and subjects.

    Returns one row per site course and subject. Courses without a subject are dropped.
    """
    return _dimension(spark, folder, quiz_catalog.COURSE)


def quiz_major_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily major dimension by joining majors to their website and business line."""
    return _dimension(spark, folder, quiz_catalog.MAJOR)


def quiz_paper_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily paper dimension by joining paper views to their paper and optional center.

    A view offered by two centers produces two rows. Views without a matching paper are dropped.
    """
    return _dimension(spark, folder, quiz_catalog.PAPER)


def quiz_question_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily question dimension by joining questions to their type."""
    return _dimension(spark, folder, quiz_catalog.QUESTION)


def title_number_strip(spark: SparkSession, folder: str) -> DataFrame:
    """Strip leading numbers and dots from chapter and knowledge point titles.

    Only the first sequence of digits is removed, so ``1.2 Limits.`` becomes ``2 Limits``.
    """
    return quiz_catalog.strip_title_numbers(RawLogs(spark, folder))


def quiz_answer_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Build the wide answer table by joining answers to the course, major, paper, question and chapter dimensions.

    All quiz reports derive from this table. Answers unmatched in any dimension are dropped, and those with multiple
    matches fan out; :func:`answer_join_audit` counts both cases.
    """
    warehouse = Warehouse.temporary(spark)
    jobs.write_detail_from_logs(RawLogs(spark, folder), warehouse)
    return warehouse.wide(jobs.DETAIL_TABLE).read()


def answer_join_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the answers dropped or duplicated by each dimension join in the wide answer table.

    Returns one row per day, site and outcome. An answer unmatched in several dimensions is attributed to the first.
    """
    return AnswerJoin(RawLogs(spark, folder), columns=()).audit()


def quiz_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write all seven daily quiz reports from the persisted wide answer table and return their row counts."""
    warehouse = Warehouse.temporary(spark)
    jobs.write_detail_from_logs(RawLogs(spark, folder), warehouse)
    jobs.write_reports(warehouse)
    return jobs.report_sizes(warehouse)


def paper_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean score and mean answer time per paper and day.

    Means are rounded half up from the exact quotient, so they are independent of row order.
    """
    return _run_report(spark, folder, "paper_averages")


def paper_score_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum and minimum score per paper and day."""
    return _run_report(spark, folder, "paper_score_range")


def paper_best_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the answers with the three highest scores per paper and day.

    Scores are ranked across all sites. Ties are included, so a group may have far more than three rows.
    """
    return _run_report(spark, folder, "paper_best_scores")


def paper_worst_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the answers with the three lowest scores per paper and day.

    The counterpart of :func:`paper_best_scores`, for finding learners who need help.
    """
    return _run_report(spark, folder, "paper_worst_scores")


def paper_score_segments(spark: SparkSession, folder: str) -> DataFrame:
    """List the learners in each 20-point score band per paper and day.

    IDs are comma-separated in ascending order, one per answer. Missing and out-of-range scores have a null band.
    """
    return _run_report(spark, folder, "paper_score_segments")


def paper_score_segment_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the :func:`paper_score_segments` ID lists in numbered chunks, for lists too large for one string.

    Each chunk covers a range of 4,096 IDs. Concatenating the chunks in ``part`` order gives the full list.
    """
    return _run_report(spark, folder, "paper_score_segment_parts")


def paper_pass_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the pass count, fail count and pass rate per paper and day.

    A score of exactly 60 is a fail. Only papers with at least one pass and one fail that day are included.
    """
    return _run_report(spark, folder, "paper_pass_rate")


def question_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute incorrect and correct answer counts and the error rate per question and day.

    Only questions with both correct and incorrect answers that day are included.
    """
    return _run_report(spark, folder, "question_error_rate")


def quiz_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up answers, learners, scores and passes at every level from site to chapter.

    ``depth`` runs from 1 to 5: site, business line, major, course and chapter. Learner counts are distinct within
    each row, so they are not additive across levels.
    """
    return hierarchy_rollup(AnswerJoin(RawLogs(spark, folder), ROLLUP_COLUMNS).detail())


def paper_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each learner's total score, rank and percentile per paper.

    Only the latest answer to each question counts. Tied totals share a rank, and ``beats`` is the fraction of the
    paper's learners with a lower total.
    """
    return exams.rank_learners_by_paper(RawLogs(spark, folder))


def paper_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate score quartiles and typical and tail answer times per paper.

    Each estimate is an observed value with a rank error of at most 0.1% of the paper's answer count.
    """
    return exams.estimate_paper_quantiles(RawLogs(spark, folder))


def question_discrimination(spark: SparkSession, folder: str) -> DataFrame:
    """Compute item discrimination: how well each question separates strong learners from weak ones.

    This is the correlation between answering correctly and the learner's correct rate on all other questions.
    A value near or below 0 suggests a flawed question.
    """
    return exams.compute_item_discrimination(RawLogs(spark, folder))


def question_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve sub-questions to their root question and count answers per question family.

    A question whose parent is missing is treated as a root. Parent chains that lead into a cycle produce nulls.
    """
    return exams.resolve_question_families(RawLogs(spark, folder))


def learner_weak_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return each learner's three weakest knowledge points, alongside the performance of all learners on them.

    Points are ranked by mastery using exact fractions, with ties broken by course and point.
    """
    return practice.find_weak_points(FolderTopics(spark, folder).read(QUIZ_TOPIC))


def quiz_progress_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge practice answers into the persisted question sets and return each learner's daily progress.

    Returns one row per learner, knowledge point and day with an answer, with cumulative counts through that day.
    """
    return merge_practice_progress(
        FolderTopics(spark, folder), Warehouse.temporary(spark)
    )


def catalog_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily inserts, deletes and updates for courses, papers, questions and other catalog entries.

    Each snapshot is diffed against the previous one for the same log and site. Updates list their changed fields.
    """
    warehouse = Warehouse.temporary(spark)
    jobs.write_catalog_changes(RawLogs(spark, folder), warehouse)
    return warehouse.report(jobs.CHANGES_TABLE).read()


def mastery_at_exam(spark: SparkSession, folder: str) -> DataFrame:
    """Join each exam answer to the learner's practice mastery of its knowledge point just before the answer.

    This point-in-time join shows whether mastery predicts results. Practice that arrives later never changes a row.
    """
    return practice.mastery_before_exams(
        RawLogs(spark, folder), FolderTopics(spark, folder).read(QUIZ_TOPIC)
    )
