"""The five daily quiz dimension tables, each built by joining several catalog logs."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from studylake.functions.days import Days
from studylake.functions.labels import strip_numbering
from studylake.sources.logs import RecordSource

# Catalog ids are scoped to a single site's daily snapshot.
SNAPSHOT_KEY = ["dt", "dn"]


class ColumnSource(NamedTuple):
    """The source table and field of an output column."""

    table: str
    field: str


def map_columns(table: str, columns: str) -> dict[str, ColumnSource]:
    """Map output columns to fields of ``table``. Each column is written as ``name``, or ``name=field`` if renamed."""
    specs = (column.partition("=") for column in columns.split())
    return {name: ColumnSource(table, field or name) for name, _, field in specs}


def get_source_fields(
    table: str, column_sources: dict[str, ColumnSource], columns: Collection[str]
) -> dict[str, str]:
    """Map the requested ``columns`` that come from ``table`` to their source field names."""
    return {
        name: source.field
        for name, source in column_sources.items()
        if source.table == table and name in columns
    }


class JoinSpec(NamedTuple):
    """A log to join to the preceding logs, with its join key and join type."""

    log: str
    key: str
    how: str = "inner"


@dataclass(frozen=True)
class Dimension:
    """A base catalog log and the logs joined to it. Duplicate join keys fan out to one row per combination."""

    name: str
    log: str
    partners: tuple[JoinSpec, ...]
    columns: dict[str, ColumnSource]

    def build(
        self,
        source: RecordSource,
        days: Days = None,
        columns: Collection[str] | None = None,
    ) -> DataFrame:
        """Build the dimension. If ``columns`` is given, select those columns and parse only the required fields."""
        columns = [name for name in self.columns if columns is None or name in columns]
        required_columns = {*columns, *(join_spec.key for join_spec in self.partners)}

        def read_log(log: str, *keys: str) -> DataFrame:
            fields = get_source_fields(log, self.columns, required_columns) | {
                key: key for key in (*keys, *SNAPSHOT_KEY)
            }
            return source.records(log, *fields.values(), days=days).toDF(*fields)

        df = read_log(self.log)
        for log, key, how in self.partners:
            df = df.join(read_log(log, key), [key, *SNAPSHOT_KEY], how)
        return df.selectExpr(*columns, *SNAPSHOT_KEY)


CHAPTER = Dimension(
    "quiz_chapter",
    "chapter",
    (
        JoinSpec("chapter_list", "chapterlistid"),
        JoinSpec("point", "chapterid"),
        JoinSpec("point_question", "pointid"),
    ),
    map_columns(
        "chapter",
        "chapterid chapterlistid chaptername sequence showstatus status chapter_creator=creator",
    )
    | map_columns(
        "chapter", "chapter_createtime=createtime chapter_courseid=courseid chapternum"
    )
    | map_columns("chapter_list", "chapterallnum")
    | map_columns("chapter", "outchapterid")
    | map_columns("chapter_list", "chapterlistname")
    | map_columns("point", "pointid")
    | map_columns("point_question", "questionid questype=questtype")
    | map_columns(
        "point",
        "pointname pointyear chapter excisenum pointlistid pointdescribe pointlevel typelist",
    )
    | map_columns(
        "point", "point_score=score thought remid pointnamelist typelistids pointlist"
    ),
)

COURSE = Dimension(
    "quiz_course",
    "site_course",
    (JoinSpec("course", "courseid"), JoinSpec("course_edusubject", "courseid")),
    map_columns(
        "site_course",
        "sitecourseid siteid courseid sitecoursename coursechapter sequence status",
    )
    | map_columns(
        "site_course", "sitecourse_creator=creator sitecourse_createtime=createtime"
    )
    | map_columns("site_course", "helppaperstatus servertype boardid showstatus")
    | map_columns("course", "majorid coursename isadvc chapterlistid pointlistid")
    | map_columns("course_edusubject", "courseeduid edusubjectid"),
)

MAJOR = Dimension(
    "quiz_major",
    "major",
    (JoinSpec("website", "siteid"), JoinSpec("business", "businessid")),
    map_columns(
        "major", "majorid businessid siteid majorname shortname status sequence"
    )
    | map_columns("major", "major_creator=creator major_createtime=createtime")
    | map_columns("business", "businessname")
    | map_columns(
        "website",
        "sitename domain multicastserver templateserver multicastgateway multicastport",
    ),
)

PAPER = Dimension(
    "quiz_paper",
    "paper_view",
    (
        JoinSpec("center_paper", "paperviewid", "left"),
        JoinSpec("center", "centerid", "left"),
        JoinSpec("paper", "paperid"),
    ),
    map_columns(
        "paper_view",
        "paperviewid paperid paperviewname paperparam openstatus explainurl iscontest contesttime",
    )
    | map_columns(
        "paper_view", "conteststarttime contestendtime contesttimelimit dayiid status"
    )
    | map_columns(
        "paper_view",
        "paper_view_creator=creator paper_view_createtime=createtime paperviewcatid modifystatus",
    )
    | map_columns(
        "paper_view", "description paperuse paperdifficult testreport paperuseshow"
    )
    | map_columns("center_paper", "centerid sequence")
    | map_columns(
        "center", "centername centeryear centertype provideuser centerviewtype stage"
    )
    | map_columns(
        "paper",
        "papercatid courseid paperyear suitnum papername totalscore chapterid chapterlistid",
    ),
)

QUESTION = Dimension(
    "quiz_question",
    "question",
    (JoinSpec("question_type", "questypeid"),),
    map_columns(
        "question",
        "questionid parentid questypeid quesviewtype content answer analysis limitminute score",
    )
    | map_columns(
        "question",
        "splitscore status optnum lecture creator createtime modifystatus attanswer questag",
    )
    | map_columns("question", "vanalysisaddr difficulty quesskill vdeoaddr")
    | map_columns(
        "question_type", "viewtypename description papertypename remark splitscoretype"
    ),
)

DIMENSIONS = {
    dimension.name: dimension for dimension in (COURSE, MAJOR, PAPER, QUESTION, CHAPTER)
}


def strip_title_numbers(source: RecordSource) -> DataFrame:
    """Return the distinct chapter and knowledge point titles, with the numbering stripped in ``clean_title``."""
    chapters, points = (
        source.records(log, "dn", f"{log}id", f"{log}name").selectExpr(
            f"'{log}' AS log_name", "dn", f"{log}id AS entry_id", f"{log}name AS title"
        )
        for log in ("chapter", "point")
    )
    return (
        chapters.unionByName(points)
        .distinct()
        .withColumn("clean_title", strip_numbering("title"))
    )
