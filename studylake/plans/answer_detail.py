"""Build the wide answer table: exam answers joined to that day's course, major, paper, question and chapter."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylake.functions.days import Days
from studylake.operators.joins import Lookup
from studylake.plans.quiz_catalog import (
    DIMENSIONS,
    SNAPSHOT_KEY,
    Dimension,
    get_source_fields,
    map_columns,
)
from studylake.session import run_concurrently
from studylake.sources.logs import RecordSource
from studylake.storage.scratch import materialize

# Join keys per dimension. The chapter dimension has one row per question, so its key includes the question id.
# With CHAPTER_WIDE_KEYS, an answer instead fans out to every question in its chapter.
DIMENSION_KEYS = {
    "quiz_course": ["sitecourseid"],
    "quiz_major": ["majorid"],
    "quiz_paper": ["paperviewid"],
    "quiz_question": ["questionid"],
    "quiz_chapter": ["chapterid", "questionid"],
}
CHAPTER_WIDE_KEYS = DIMENSION_KEYS | {"quiz_chapter": ["chapterid"]}

_ANSWER_IDS = "sitecourseid majorid paperviewid questionid chapterid"
DETAIL_COLUMNS = (
    map_columns(
        "answer",
        f"userid {_ANSWER_IDS} useranswer istrue lasttime opertype spendtime score",
    )
    | map_columns("answer", "user_question_answer=question_answer")
    | map_columns(
        "quiz_course",
        "courseid siteid sitecoursename coursechapter course_sequence=sequence course_status=status",
    )
    | map_columns(
        "quiz_course",
        "course_creator=sitecourse_creator course_createtime=sitecourse_createtime servertype",
    )
    | map_columns(
        "quiz_course",
        "helppaperstatus boardid showstatus coursename isadvc courseeduid edusubjectid",
    )
    | map_columns(
        "quiz_major",
        "businessid majorname shortname major_status=status major_sequence=sequence major_creator",
    )
    | map_columns(
        "quiz_major",
        "major_createtime businessname sitename domain multicastserver templateserver",
    )
    | map_columns("quiz_major", "multicastgateway multicastport")
    | map_columns(
        "quiz_paper",
        "paperid paperviewname paperparam openstatus explainurl iscontest contesttime",
    )
    | map_columns(
        "quiz_paper",
        "conteststarttime contestendtime contesttimelimit dayiid paper_status=status",
    )
    | map_columns(
        "quiz_paper",
        "paper_view_creator paper_view_createtime paperviewcatid modifystatus description paperuse",
    )
    | map_columns(
        "quiz_paper",
        "testreport centerid paper_sequence=sequence centername centeryear centertype provideuser",
    )
    | map_columns(
        "quiz_paper",
        "centerviewtype paper_stage=stage papercatid paperyear suitnum papername totalscore",
    )
    | map_columns(
        "quiz_question",
        "question_parentid=parentid questypeid quesviewtype question_content=content",
    )
    | map_columns(
        "quiz_question",
        "question_answer=answer question_analysis=analysis question_limitminute=limitminute",
    )
    | map_columns(
        "quiz_question",
        "splitscore lecture question_creator=creator question_createtime=createtime",
    )
    | map_columns(
        "quiz_question",
        "question_modifystatus=modifystatus question_attanswer=attanswer question_questag=questag",
    )
    | map_columns(
        "quiz_question",
        "question_vanalysisaddr=vanalysisaddr question_difficulty=difficulty quesskill vdeoaddr",
    )
    | map_columns(
        "quiz_question",
        "question_description=description question_splitscoretype=splitscoretype",
    )
    | map_columns(
        "quiz_chapter",
        "chaptername chapternum chapterallnum outchapterid chapterlistid chapterlistname",
    )
    | map_columns(
        "quiz_chapter",
        "pointid pointlistid questype pointyear chapter pointname excisenum pointdescribe",
    )
    | map_columns(
        "quiz_chapter",
        "pointlevel typelist point_score thought remid pointnamelist typelistids pointlist",
    )
)

DimensionReader = Callable[[Dimension, Collection[str]], DataFrame]
"""Returns a dimension's rows with at least the requested columns."""


class AnswerJoin:
    """The star join that builds the wide answer table, pruned to the requested columns.

    ``dimension_rows`` lets a job use stored dimensions; by default they are built from the source's logs.
    """

    def __init__(
        self,
        source: RecordSource,
        columns: Sequence[str] = tuple(DETAIL_COLUMNS),
        days: Days = None,
        dimension_rows: DimensionReader | None = None,
        keys: dict[str, list[str]] | None = None,
    ):
        self._source = source
        self._columns = columns
        self._days = days
        self._dimension_rows = dimension_rows or (
            lambda dimension, fields: dimension.build(source, days, fields)
        )
        self._keys = keys or DIMENSION_KEYS

    def answers(self) -> DataFrame:
        """Return the fact side of the join: the requested answer columns and the join keys."""
        fields = get_source_fields(
            "answer", DETAIL_COLUMNS, {*self._columns, *_ANSWER_IDS.split()}
        )
        return self._source.records(
            "answer", *fields.values(), *SNAPSHOT_KEY, days=self._days
        ).toDF(*fields, *SNAPSHOT_KEY)

    def detail(
        self, prepare: Callable[[DataFrame], DataFrame] = lambda answers: answers
    ) -> DataFrame:
        """Inner join the answers to every dimension, returning one row per answer and combination of matches.

        Dimensions too large to broadcast are joined first. ``prepare`` can then materialize or repartition the rows
        while they are still narrow, and the remaining broadcast joins don't shuffle them. Columns it adds come last.
        """
        lookups = run_concurrently(
            self._source.spark, [partial(self._lookup, name) for name in self._keys]
        )
        joins = [
            (lookup, [*keys, *SNAPSHOT_KEY])
            for lookup, keys in zip(lookups, self._keys.values())
        ]
        shuffle_joins = [
            (lookup, keys) for lookup, keys in joins if not lookup.is_small
        ]
        df = answers = materialize(self.answers()) if shuffle_joins else self.answers()
        for lookup, keys in shuffle_joins:
            df = lookup.join_to(df, keys, stored=answers)
        joined_cols, df = df.columns, prepare(df)
        added_cols = [name for name in df.columns if name not in joined_cols]
        for lookup, keys in joins:
            if lookup.is_small:
                df = lookup.join_to(df, keys)
        table_by_column = {name: DETAIL_COLUMNS[name].table for name in self._columns}
        flattened_cols = [
            name if table == "answer" else f"{table}.{name}"
            for name, table in table_by_column.items()
        ]
        return df.selectExpr(*flattened_cols, *SNAPSHOT_KEY, *added_cols)

    def audit(self) -> DataFrame:
        """Count the answers that the join drops, keeps or fans out, and their output rows, per day, site and outcome."""
        # The outcome depends only on the join keys, so only their distinct combinations are joined.
        df = key_counts = materialize(
            self.answers().groupBy(*_ANSWER_IDS.split(), *SNAPSHOT_KEY).count()
        )
        match_counts = run_concurrently(
            self._source.spark,
            [partial(self._match_counts, name) for name in self._keys],
        )
        outcome = F.when(F.isnull("dt") | F.isnull("dn"), "no_day_or_site")
        for lookup, (name, keys) in zip(match_counts, self._keys.items()):
            df = lookup.join_to(df, [*keys, *SNAPSHOT_KEY], "left", stored=key_counts)
            outcome = outcome.when(F.isnull(name), name.replace("quiz_", "no_"))
        return (
            df.withColumn("matches", F.expr(f"coalesce({' * '.join(self._keys)}, 0)"))
            .groupBy(
                *SNAPSHOT_KEY,
                outcome.when(F.col("matches") > 1, "multiplied")
                .otherwise("ok")
                .alias("outcome"),
            )
            .agg(
                F.sum("count").alias("answers"),
                F.sum(F.col("count") * F.col("matches")).alias("detail_rows"),
            )
        )

    def _dimension(self, name: str) -> DataFrame:
        fields = get_source_fields(name, DETAIL_COLUMNS, self._columns) | {
            key: key for key in self._keys[name]
        }
        df = self._dimension_rows(DIMENSIONS[name], fields.values())
        return df.selectExpr(
            *[f"{field} AS {column}" for column, field in fields.items()], *SNAPSHOT_KEY
        )

    def _lookup(self, name: str) -> Lookup:
        """Build a dimension lookup with its columns packed into a struct, so later joins copy them as one field."""
        columns = get_source_fields(name, DETAIL_COLUMNS, self._columns)
        struct_exprs = {name: f"struct({', '.join(columns)})"} if columns else {}
        return Lookup.of(self._dimension(name)).select(
            *self._keys[name], *SNAPSHOT_KEY, **struct_exprs
        )

    def _match_counts(self, name: str) -> Lookup:
        return Lookup.of(
            self._dimension(name)
            .groupBy(*self._keys[name], *SNAPSHOT_KEY)
            .agg(F.count("*").alias(name))
        )
