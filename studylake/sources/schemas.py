"""Schemas for all logs and topics. Keys that aren't declared here are never loaded."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.types import DecimalType

from studylake.functions import parsing
from studylake.functions.labels import platform_name, registration_source_name
from studylake.functions.masking import mask_name, mask_password, mask_phone


class Field(NamedTuple):
    """A column definition: its parser, its source keys and the decimal type it is rounded to, if any."""

    read: Callable[..., Column]
    keys: tuple[str, ...]
    rounded_to: DecimalType | None = None


Schema = dict[str, Field]


def _fields(
    parser: Callable[[str], Column], names: str, rounded_to: DecimalType | None = None
) -> Schema:
    return {name: Field(parser, (name,), rounded_to) for name in names.split()}


_int = partial(_fields, parsing.integer)
_optional_int = partial(_fields, parsing.optional_integer)
_text = partial(_fields, parsing.text)
_money = partial(_fields, parsing.money, rounded_to=parsing.MONEY_TYPE)
_score = partial(_fields, parsing.score, rounded_to=parsing.SCORE_TYPE)
_time = partial(_fields, parsing.utc_time)

_SITE = _fields(parsing.non_empty_text, "dn")
_DAY_AND_SITE = _fields(parsing.non_empty_text, "dt dn")

MEMBER_LOGS: dict[str, Schema] = {
    "member": (
        _int("uid ad_id")
        | _text("birthday email")
        | _fields(mask_name, "fullname")
        | _text("iconurl lastlogin mailaddr memberlevel")
        | _fields(mask_password, "password")
        | _text("paymoney")
        | _fields(mask_phone, "phone")
        | _text("qq register regupdatetime unitname userip zipcode")
        | _DAY_AND_SITE
    ),
    "regtype": (
        _int("uid")
        | _text("appkey appregurl bdp_uuid createtime")
        | {"domain": Field(parsing.text, ("domain", "webA"))}
        | _text("isranreg regsource")
        | {"regsourcename": Field(registration_source_name, ("regsource",))}
        | _int("websiteid")
        | _DAY_AND_SITE
    ),
    "payment": _int("uid") | _money("paymoney") | _int("siteid vip_id") | _DAY_AND_SITE,
    "base_ad": _int("adid") | _text("adname") | _SITE,
    "base_website": _int("siteid delete")
    | _text("sitename siteurl createtime creator")
    | _SITE,
    "vip_level": (
        _int("vip_id")
        | _text(
            "vip_level start_time end_time last_modify_time max_free min_free next_level operator"
        )
        | _SITE
    ),
}

_QUIZ_CATALOG_FIELDS: dict[str, Schema] = {
    "chapter": (
        _int("chapterid chapterlistid courseid chapternum outchapterid")
        | _text("chaptername sequence showstatus status")
    ),
    "chapter_list": _int("chapterlistid courseid chapterallnum")
    | _text("chapterlistname sequence status"),
    "point": (
        _int("pointid courseid excisenum pointlistid chapterid")
        | _score("score")
        | _text(
            "pointname pointyear chapter status modifystatus sequence pointdescribe pointlevel typelist"
        )
        | _text("thought remid pointnamelist typelistids pointlist")
    ),
    "point_question": _int("pointid questionid questtype"),
    "site_course": (
        _int("sitecourseid siteid courseid boardid")
        | _text(
            "sitecoursename coursechapter sequence status helppaperstatus servertype showstatus"
        )
    ),
    "course": (
        _int("courseid majorid chapterlistid pointlistid")
        | _text("coursename coursechapter sequence isadvc status")
    ),
    "course_edusubject": _int("courseeduid edusubjectid courseid majorid"),
    "website": (
        _int("siteid")
        | _text(
            "sitename domain sequence multicastserver templateserver status multicastgateway multicastport"
        )
    ),
    "major": _int("majorid businessid siteid")
    | _text("majorname shortname status sequence columm_sitetype"),
    "business": _int("businessid siteid") | _text("businessname sequence status"),
    "paper_view": (
        _int("paperviewid paperid dayiid paperviewcatid")
        | _text(
            "paperviewname paperparam openstatus explainurl iscontest contesttime conteststarttime"
        )
        | _text(
            "contestendtime contesttimelimit status modifystatus description papertype downurl paperuse"
        )
        | _text("paperdifficult testreport paperuseshow")
    ),
    "center_paper": _int("paperviewid centerid") | _text("openstatus sequence"),
    "paper": (
        _int("paperid papercatid courseid chapterid chapterlistid")
        | _score("totalscore")
        | _text("paperyear chapter suitnum papername status")
    ),
    "center": (
        _int("centerid")
        | _text(
            "centername centeryear centertype openstatus centerparam description sequence provideuser"
        )
        | _text("centerviewtype stage")
    ),
    "question": (
        _int("questionid parentid questypeid quesviewtype optnum")
        | _fields(parsing.score_or_zero, "score splitscore", parsing.SCORE_TYPE)
        | _text(
            "content answer analysis limitminute status lecture modifystatus attanswer questag"
        )
        | _text("vanalysisaddr difficulty quesskill vdeoaddr")
    ),
    "question_type": (
        _int("questypeid quesviewtype")
        | _text(
            "viewtypename description status papertypename sequence remark splitscoretype"
        )
    ),
}

QUIZ_LOGS: dict[str, Schema] = {
    "answer": (
        _int("userid paperviewid chapterid sitecourseid questionid majorid")
        | _text("useranswer istrue lasttime opertype")
        | _int("paperid spendtime")
        | _score("score")
        | _int("question_answer")
        | _DAY_AND_SITE
    ),
    **{
        log: fields | _text("creator createtime") | _DAY_AND_SITE
        for log, fields in _QUIZ_CATALOG_FIELDS.items()
    },
}

SALES_LOGS: dict[str, Schema] = {
    "cart": (
        _optional_int("courseid")
        | _text("orderid coursename")
        | _money("discount sellmoney")
        | _time("createtime")
        | _DAY_AND_SITE
    ),
    "course_pay": _text("orderid")
    | _money("discount paymoney")
    | _time("createtime")
    | _DAY_AND_SITE,
    "sale_course": (
        _optional_int("courseid pointlistid majorid chapterid edusubjectid teacherid")
        | _money("money")
        | _text(
            "coursename status chaptername edusubjectname teachername coursemanager"
        )
        | _DAY_AND_SITE
    ),
}

LOGS = MEMBER_LOGS | QUIZ_LOGS | SALES_LOGS
# Logs that grow with the platform's traffic. All others are part of the catalog.
ACTIVITY_LOGS = ("member", "regtype", "payment", "answer", "cart", "course_pay")
UNDATED_LOGS = tuple(log for log, schema in LOGS.items() if "dt" not in schema)

REGISTRATION: Schema = (
    _text("uid app_code")
    | {"app_name": Field(platform_name, ("app_code",))}
    | _time("event_time")
)
PRACTICE_ANSWER: Schema = (
    _optional_int("userid courseid pointid")
    | _text("questionid")
    | {"is_right": Field(parsing.flag, ("istrue",))}
    | _text("createtime")
)
PAGE_VIEW: Schema = _text("uid app_id device_id ip last_page_id page_id next_page_id")
VIDEO_PLAY: Schema = (
    _int("uid cwareid videoid chapterid edutypeid subjectid speed ps pe")
    | _optional_int("ts te")
    | _text("sourceType")
)
