"""XML documents stored as text, parsed in parallel with ``from_xml``.

Each document is one row; parsing happens on the executors with an explicit
schema (no inference pass). Of an organiser file, which holds several days, only the
wanted day's part is cut out of the text and parsed; the rest never becomes rows or
structs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}

_TEACHERS = "EmergencyTeacher ARRAY<STRUCT<FirstName: STRING, LastName: STRING, Email: STRING, Code: STRING>>"
_DATES = ("Date ARRAY<STRUCT<DateString: STRING, PeriodReplacements: STRUCT<PeriodReplacement: ARRAY<STRUCT<"
          "PeriodCode: STRING, ClassCode: STRING, ReferenceTeacherCode: STRING, ReplacementTeacherCode: STRING>>>>>")

APPLICATION_SCHEMA = (
    "_seq STRING, FutureId STRING, Student STRUCT<Given1: STRING, Surname: STRING, Birthdate: STRING>,"
    " CustomFields STRUCT<Node: ARRAY<STRUCT<FieldName: STRING, FieldData: STRING>>>, _corrupt STRING")


def parse(content: Column, schema: str) -> Column:
    return F.from_xml(content, schema, XML_OPTIONS)


def text(c: Column) -> Column:
    """Element text, '' when the element is missing."""
    return F.coalesce(c, F.lit(""))


def organiser_files(import_files: DataFrame) -> DataFrame:
    return import_files.filter(F.col("file_kind") == "organiser")


def unreadable(files: DataFrame) -> DataFrame:
    """The files that are not well-formed XML."""
    return files.filter(F.col("content").isNull() | parse(F.col("content"), "_corrupt STRING")["_corrupt"].isNotNull())


def application_documents(import_files: DataFrame) -> DataFrame:
    return (import_files.filter(F.col("file_kind") == "application")
            .select("file_id", "file_name", "received_ts", parse(F.col("content"), APPLICATION_SCHEMA).alias("doc")))


def day_branches(content: Column, day: Column) -> Column:
    """The parsed Date elements of ``day`` in an organiser document.

    The text is cut at the ends of its Date elements and the other days' pieces are
    dropped. Elements that carry attributes can't be cut that way; such documents are
    parsed whole.
    """
    date = F.date_format(day, "d/MM/yyyy")
    mark = F.concat(F.lit("<DateString>"), date, F.lit("</DateString>"))
    pieces = F.filter(F.split(content, "</Date>"), lambda piece: F.contains(piece, mark))
    cut = F.transform(pieces, lambda piece: F.concat(F.lit("<Date>"), F.substring_index(piece, "<Date>", -1), F.lit("</Date>")))
    branch = parse(F.concat(F.lit("<Dates>"), F.array_join(cut, ""), F.lit("</Dates>")), _DATES)["Date"]
    whole = F.filter(parse(content, f"Dates STRUCT<{_DATES.replace('Date ', 'Date: ', 1)}>")["Dates"]["Date"],
                     lambda element: element["DateString"] == date)
    return F.when(F.contains(content, F.lit("<Date ")), whole).when(F.size(pieces) > 0, branch)


def replacements(files: DataFrame, day: Column) -> DataFrame:
    """One row per PeriodReplacement that each organiser file lists for ``day``."""
    dates = files.select("file_id", day.alias("relief_date"), F.explode(day_branches(F.col("content"), day)).alias("d"))
    reps = dates.select("file_id", "relief_date", F.explode("d.PeriodReplacements.PeriodReplacement").alias("r"))
    return reps.select("file_id", "relief_date",
                       text(F.col("r.PeriodCode")).alias("period_code"),
                       text(F.col("r.ClassCode")).alias("class_code"),
                       text(F.col("r.ReferenceTeacherCode")).alias("reference_teacher_code"),
                       text(F.col("r.ReplacementTeacherCode")).alias("replacement_teacher_code"))


def emergency_teachers(files: DataFrame) -> DataFrame:
    """The teachers listed by each organiser file, from that part of its text alone."""
    end = "</EmergencyTeachers>"
    part = F.substring_index(F.substring_index("content", end, 1), "<EmergencyTeachers>", -1)
    listed = files.filter(F.contains("content", F.lit(end)))
    t = listed.select("file_id", F.explode(
        parse(F.concat(F.lit("<EmergencyTeachers>"), part, F.lit(end)), _TEACHERS)["EmergencyTeacher"]).alias("e"))
    return t.select("file_id", text(F.col("e.FirstName")).alias("first_name"),
                    text(F.col("e.LastName")).alias("last_name"), text(F.col("e.Email")).alias("email"),
                    text(F.col("e.Code")).alias("code"))
