"""Households and contacts: email policies, labels, name and id lists,
constituency flags, household expansion, address fallback, the parent
observer feed, segmented mailing lists and connected households.

People, contacts and student years are joined on their ids. Lists per
contact (names, child ids) are gathered per contact only, so a list holds one
family's children; they are sorted for a stable rendering.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from campusflow.functions import contact as ct
from campusflow.operators.graph import connected_components
from campusflow.plans import params
from campusflow.sources.tables import Tables


def not_deceased(col: str = "deceased_flag") -> F.Column:
    return ~F.coalesce(F.col(col), F.lit(False))


def email_selection(people: DataFrame) -> DataFrame:
    return people.select("person_id", ct.household_email(F.col("default_email_code"), F.col("email"),
                                                         F.col("occup_email")).alias("mail_email"))


def mailing_labels(people: DataFrame) -> DataFrame:
    return people.select("person_id", ct.full_name(F.col("title"), F.col("preferred"), F.col("surname")).alias("full_name"),
                         ct.address_label(F.col("address")).alias("address_label"))


def students_in_year(student_years: DataFrame, year: int) -> DataFrame:
    return student_years.filter(F.col("file_year") == year).select("student_id").distinct()


def name_lists(contacts: DataFrame, people: DataFrame, student_years: DataFrame, year: int) -> DataFrame:
    """Per parent, the distinct names of their students in ``year``, as 'A, B and C'."""
    pairs = (contacts.filter(F.col("parent_flag")).select("contact_id", "student_id").distinct()
             .join(students_in_year(student_years, year), "student_id", "left_semi"))
    names = people.select(F.col("person_id").alias("student_id"),
                          F.trim(F.coalesce("preferred", "given1")).alias("name"))
    named = pairs.join(names, "student_id").filter(F.col("name").isNotNull())
    lists = named.groupBy("contact_id").agg(F.array_sort(F.collect_set("name")).alias("_names"))
    return lists.select("contact_id", ct.natural_list(F.col("_names")).alias("child_names"),
                        F.size("_names").cast("int").alias("n_children"))


def children_lists(contacts: DataFrame, student_years: DataFrame, year: int) -> DataFrame:
    """Per contact, the sorted ids of linked students in ``year``; NULL when none."""
    current = students_in_year(student_years, year).withColumn("_cur", F.lit(True))
    links = contacts.select("contact_id", "student_id").join(current, "student_id", "left")
    agg = links.groupBy("contact_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("_cur"), F.col("student_id")))).alias("_ids"))
    return agg.select("contact_id", F.when(F.size("_ids") > 0, F.array_join(F.col("_ids").cast("array<string>"), ","))
                      .alias("student_ids"))


def constituency_flags(people: DataFrame, contacts: DataFrame, student_years: DataFrame, year: int) -> DataFrame:
    """0/1 flags per person for constituency codes and for linked students."""
    def has(code: str) -> F.Column:
        return F.coalesce(F.array_contains("constituencies", code), F.lit(False)).cast("int")

    current = (student_years.filter((F.col("file_year") == year) & (F.col("status") != "LEF"))
               .select("student_id").distinct())
    with_current = (contacts.join(current, "student_id", "left_semi")
                    .select(F.col("contact_id").alias("person_id")).distinct().withColumn("_cs", F.lit(1)))
    future = people.filter(F.col("future_status").isin("ENR", "REG")).select(F.col("person_id").alias("student_id"))
    with_future = (contacts.join(future, "student_id", "left_semi")
                   .select(F.col("contact_id").alias("person_id")).distinct().withColumn("_fs", F.lit(1)))
    return (people.join(with_current, "person_id", "left").join(with_future, "person_id", "left")
            .select("person_id", has("@PC").alias("is_current_parent"), has("PC").alias("is_past_parent"),
                    has("OS").alias("is_old_scholar"), has("@PF").alias("is_future_parent"),
                    F.coalesce("_cs", F.lit(0)).cast("int").alias("has_current_student"),
                    F.coalesce("_fs", F.lit(0)).cast("int").alias("has_future_student")))


def household_expansion(students: DataFrame, contacts: DataFrame, people: DataFrame) -> DataFrame:
    """Eligible contacts of the students plus the contacts' living spouses.

    Eligible: lives with or is a parent of the student, and not deceased.
    'contact' wins over 'spouse' for a person who is both.
    """
    alive = people.select("person_id", "spouse_id", "deceased_flag")
    eligible = (contacts.join(students, "student_id", "left_semi")
                .filter(F.col("lives_with_flag") | F.col("parent_flag"))
                .select("student_id", F.col("contact_id").alias("person_id")).distinct()
                .join(alive, "person_id", "left").filter(not_deceased()))
    living = alive.filter(not_deceased()).select(F.col("person_id").alias("spouse_id"))
    spouses = (eligible.filter(F.col("spouse_id").isNotNull()).join(living, "spouse_id", "left_semi")
               .select("student_id", F.col("spouse_id").alias("person_id"), F.lit("spouse").alias("role")))
    both = eligible.select("student_id", "person_id", F.lit("contact").alias("role")).unionByName(spouses)
    return both.groupBy("student_id", "person_id").agg(F.min("role").alias("role"))


def address_countries(people: DataFrame) -> DataFrame:
    """Country of the person's own valid address, or of the spouse's if their own
    is missing or not valid; keeps domestic ('AU'), blank or unknown.

    A valid address without a country stays unknown, whatever the spouse's says.
    """
    valid = F.col("address").isNotNull() & F.coalesce(F.col("address.valid_flag"), F.lit(False))
    country = F.when(valid, F.col("address.country_code"))
    spouse = people.select(F.col("person_id").alias("spouse_id"), country.alias("_spouse"))
    r = (people.select("person_id", "spouse_id", valid.alias("_valid"), country.alias("_own"))
         .join(spouse, "spouse_id", "left")
         .select("person_id", F.when(F.col("_valid"), F.col("_own")).otherwise(F.col("_spouse")).alias("country")))
    c = F.upper(F.trim("country"))
    return r.filter(F.col("country").isNull() | (c == "") | (c == "AU"))


def parent_observers(student_years: DataFrame, contacts: DataFrame, people: DataFrame, as_of: dt.date) -> DataFrame:
    """Observer accounts for parents (and spouses) of this year's students in year 7 and above."""
    y = as_of.year
    sy = (student_years.filter((F.col("file_year") == y) & (F.col("year_level") >= 7))
          .groupBy("student_id").agg(F.max(F.col("status") == "LEF").alias("_left"),
                                     F.min("leaving_date").alias("_leaving")))
    person = people.select("person_id", "spouse_id", "deceased_flag", "default_email_code", "email", "occup_email")
    links = (contacts.filter(F.col("parent_flag") & F.col("normal_mail_flag") & F.col("portal_approval"))
             .select("student_id", F.col("contact_id").alias("person_id")).distinct()
             .join(sy.select("student_id"), "student_id", "left_semi")
             .join(person, "person_id").filter(not_deceased()))
    spouses = (links.filter(F.col("spouse_id").isNotNull())
               .select("student_id", F.col("spouse_id").alias("person_id")))
    spouses = spouses.join(person, "person_id").filter(not_deceased())
    cols = ["student_id", "person_id", "default_email_code", "email", "occup_email"]
    obs = links.select(*cols).unionByName(spouses.select(*cols))
    mail = ct.observer_email(F.col("default_email_code"), F.col("email"), F.col("occup_email"))
    obs = (obs.select("student_id", F.col("person_id").alias("observer_id"), mail.alias("observer_email"))
           .filter(F.col("observer_email").isNotNull() & (F.trim("observer_email") != "")).distinct())
    deleted = F.coalesce(F.col("_left"), F.lit(False)) | F.coalesce(F.col("_leaving") <= F.lit(as_of), F.lit(False))
    return (obs.join(sy, "student_id")
            .select("student_id", "observer_id", "observer_email",
                    F.when(deleted, "deleted").otherwise("active").alias("status")))


def mailing_segments(people: DataFrame, contacts: DataFrame, student_years: DataFrame, year: int) -> DataFrame:
    """Householder and spouse with a usable address, emails, children and the
    first matching segment: CPOS, CP, FPOS, FPENR, FPREG, OS."""
    def has(code: str) -> F.Column:
        return F.coalesce(F.array_contains("constituencies", code), F.lit(False))

    future = people.filter(F.col("future_status").isin("ENR", "REG")).select(
        F.col("person_id").alias("student_id"), "future_status")
    fut = (contacts.select("contact_id", "student_id").join(future, "student_id")
           .groupBy(F.col("contact_id").alias("person_id"))
           .agg(F.max(F.col("future_status") == "ENR").alias("enr"), F.max(F.col("future_status") == "REG").alias("reg")))
    current = students_in_year(student_years, year)
    kids = (contacts.select(F.col("contact_id").alias("person_id"), "student_id")
            .join(current, "student_id", "left_semi").distinct())
    flags = people.join(fut, "person_id", "left").select(
        "person_id", "spouse_flag",
        (has("@PC") | has("PC")).alias("cp"),
        (has("OS") & F.coalesce(F.col("alumni_last_year_level") >= 9, F.lit(False))).alias("os"),
        has("@PF").alias("fp"),
        F.coalesce("enr", F.lit(False)).alias("enr"), F.coalesce("reg", F.lit(False)).alias("reg"),
        ct.household_email(F.col("default_email_code"), F.col("email"), F.col("occup_email")).alias("mail"))
    holders = people.filter(~F.col("spouse_flag") & not_deceased() & F.col("address").isNotNull()
                            & (F.trim(F.col("address")["address1"]) != ""))
    h = holders.select(F.col("person_id").alias("householder_id"), F.col("spouse_id").alias("_sid"),
                       F.col("address")["address_id"].alias("address_id"))
    hf = flags.select(*[F.col(c).alias(f"h_{c}") for c in flags.columns])
    sf = flags.filter(F.col("spouse_flag")).select(*[F.col(c).alias(f"s_{c}") for c in flags.columns])
    j = (h.join(hf, F.col("householder_id") == F.col("h_person_id"))
         .join(sf, F.col("_sid") == F.col("s_person_id"), "left"))

    def either(flag: str) -> F.Column:
        return F.coalesce(F.col(f"h_{flag}"), F.lit(False)) | F.coalesce(F.col(f"s_{flag}"), F.lit(False))

    both_cp_os = (F.col("h_cp") & F.col("h_os")) | F.coalesce(F.col("s_cp") & F.col("s_os"), F.lit(False))
    both_fp_os = (F.col("h_fp") & F.col("h_os")) | F.coalesce(F.col("s_fp") & F.col("s_os"), F.lit(False))
    segment = (F.when(both_cp_os, "CPOS").when(either("cp"), "CP").when(both_fp_os, "FPOS")
               .when(either("enr"), "FPENR").when(either("reg"), "FPREG").when(either("os"), "OS"))
    seg = j.select("householder_id", F.col("s_person_id").alias("spouse_id"),
                   F.col("h_mail").alias("householder_email"), F.col("s_mail").alias("spouse_email"),
                   "address_id", segment.alias("segment")).filter(F.col("segment").isNotNull())
    members = (seg.select("householder_id", F.col("householder_id").alias("person_id"))
               .unionByName(seg.filter(F.col("spouse_id").isNotNull())
                            .select("householder_id", F.col("spouse_id").alias("person_id"))))
    children = (members.join(kids, "person_id").groupBy("householder_id")
                .agg(F.array_join(F.array_sort(F.collect_set("student_id")).cast("array<string>"), ",").alias("children")))
    return seg.join(children, "householder_id", "left")


def household_components(contacts: DataFrame, people: DataFrame) -> DataFrame:
    """Households as connected components over student-contact and spouse links."""
    edges = (contacts.select(F.col("student_id").alias("src"), F.col("contact_id").alias("dst"))
             .unionByName(people.filter(F.col("spouse_id").isNotNull())
                          .select(F.col("person_id").alias("src"), F.col("spouse_id").alias("dst"))))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("person_id"),
                                                F.col("component").alias("household_id"), "size")


def call_priorities(contacts: DataFrame) -> DataFrame:
    """Priorities without spaces or tabs as whole numbers; blank phones as NULL."""
    return contacts.select("student_id", "contact_id",
                           ct.strip_blanks(F.col("call_priority")).try_cast("int").alias("priority"),
                           F.nullif(F.trim("phone"), F.lit("")).alias("phone_clean"))


def interview_call_sheet(slots: DataFrame, people: DataFrame, contacts: DataFrame) -> DataFrame:
    """Every slot with its booking, contact, spouse, relationships and the
    priority-1 phone of the contact, else of the spouse."""
    person = people.select("person_id", "spouse_id", "deceased_flag")
    pair = (contacts.groupBy("student_id", "contact_id")
            .agg(F.min("relationship").alias("rel"),
                 F.min(F.when(ct.strip_blanks(F.col("call_priority")) == "1", F.col("phone"))).alias("phone1")))
    s = slots.select("slot_id", "cycle_code", "time_start", "staff_id", "student_id", F.col("contact_id").alias("_cid"))
    c = person.select(F.col("person_id").alias("_cid"), F.col("spouse_id").alias("_sp"),
                      F.col("deceased_flag").alias("_cdead"))
    sp = person.select(F.col("person_id").alias("_sp"), F.col("deceased_flag").alias("_sdead"))
    j = (s.join(c, "_cid", "left")
         .withColumn("contact_id", F.when(F.col("student_id").isNotNull() & ~F.coalesce("_cdead", F.lit(False)), F.col("_cid")))
         .join(sp, "_sp", "left")
         .withColumn("spouse_id", F.when(F.col("contact_id").isNotNull() & ~F.coalesce("_sdead", F.lit(False)), F.col("_sp"))))
    cp = pair.select("student_id", F.col("contact_id"), F.col("rel").alias("c_rel"), F.col("phone1").alias("c_phone"))
    spp = pair.select("student_id", F.col("contact_id").alias("spouse_id"), F.col("rel").alias("s_rel"),
                      F.col("phone1").alias("s_phone"))
    j = j.join(cp, ["student_id", "contact_id"], "left").join(spp, ["student_id", "spouse_id"], "left")
    return j.select("slot_id", "cycle_code", "time_start", "staff_id", "student_id", "contact_id",
                    F.when(F.col("contact_id").isNotNull(), F.coalesce("c_rel", F.lit("No relationship"))).alias("contact_relationship"),
                    "spouse_id",
                    F.when(F.col("spouse_id").isNotNull(), F.coalesce("s_rel", F.lit("No relationship"))).alias("spouse_relationship"),
                    F.when(F.col("contact_id").isNotNull(), F.coalesce("c_phone", "s_phone")).alias("phone"))


SLOT_COUNT = 34
SLOT_MINUTES = 8
FIRST_SLOT_SECONDS = 15 * 3600 + 30 * 60


def interview_grid(slots: DataFrame, cycle: str, day: dt.date) -> DataFrame:
    """Staff-by-slot grid of booked students for one cycle and date, with the
    last booked finish time. The 34 slot columns are fixed, so the pivot
    needs no pass to find its values."""
    booked = slots.filter((F.col("cycle_code") == cycle) & (F.col("session_date") == F.lit(day))
                          & F.col("student_id").isNotNull())
    secs = (F.unix_timestamp(F.date_trunc("minute", "time_start"))
            - F.unix_timestamp(F.lit(day).cast("timestamp")) - F.lit(FIRST_SLOT_SECONDS))
    k = F.when((secs % (SLOT_MINUTES * 60) == 0) & (secs >= 0), (secs / (SLOT_MINUTES * 60) + 1).cast("int"))
    slotted = booked.withColumn("k", k)
    grid = (slotted.filter(F.col("k").between(1, SLOT_COUNT)).groupBy("staff_id")
            .pivot("k", list(range(1, SLOT_COUNT + 1))).agg(F.max("student_id")))
    finish = booked.groupBy("staff_id").agg(
        F.timestamp_add("MINUTE", F.lit(SLOT_MINUTES), F.max("time_start")).alias("last_finish"))
    out = finish.join(grid, "staff_id", "left")
    cols = [F.col(str(i)).cast("bigint").alias(f"slot_{i}") if str(i) in grid.columns
            else F.lit(None).cast("bigint").alias(f"slot_{i}") for i in range(1, SLOT_COUNT + 1)]
    return out.select("staff_id", *cols, "last_finish").orderBy("staff_id")


# ---------------------------------------------------------------- bindings


def email_selection_job(spark: SparkSession, root: str) -> DataFrame:
    return email_selection(Tables(spark, root).people)


def mailing_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return mailing_labels(Tables(spark, root).people)


def natural_name_lists_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return name_lists(t.contacts, t.people, t.student_years, params.latest_year(t.student_years))


def children_id_lists_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return children_lists(t.contacts, t.student_years, params.latest_year(t.student_years))


def constituency_flags_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return constituency_flags(t.people, t.contacts, t.student_years, params.latest_year(t.student_years))


def household_expansion_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return household_expansion(t.contacts.select("student_id").distinct(), t.contacts, t.people)


def address_country_resolution_job(spark: SparkSession, root: str) -> DataFrame:
    return address_countries(Tables(spark, root).people)


def parent_observer_feed_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return parent_observers(t.student_years, t.contacts, t.people, params.latest_roll_day(t.period_log))


def household_mailing_segments_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return mailing_segments(t.people, t.contacts, t.student_years, params.latest_year(t.student_years))


def household_components_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return household_components(t.contacts, t.people)


def call_priority_clean_job(spark: SparkSession, root: str) -> DataFrame:
    return call_priorities(Tables(spark, root).contacts)


def interview_call_sheet_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return interview_call_sheet(t.interview_slots, t.people, t.contacts)


def latest_session(slots: DataFrame) -> tuple[str, dt.date]:
    """(cycle_code, session_date) of the latest date with a booking."""
    r = (slots.filter(F.col("student_id").isNotNull())
         .orderBy(F.desc("session_date"), F.desc("cycle_code")).select("cycle_code", "session_date").first())
    return r[0], r[1]


def interview_finish_grid_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    cycle, day = latest_session(t.interview_slots)
    return interview_grid(t.interview_slots, cycle, day)


# ---------------------------------------------------------------- DuckDB checks

_YEAR = params.LATEST_YEAR_SQL

EMAIL_SELECTION_SQL = """
SELECT person_id, CASE
  WHEN default_email_code = 'B' AND occup_email IS NOT NULL AND email IS NOT NULL AND occup_email <> '' AND email <> ''
    THEN occup_email || ';' || email
  WHEN default_email_code = 'B' THEN occup_email || email
  WHEN default_email_code = 'O' THEN occup_email
  ELSE email END AS mail_email
FROM people
"""

MAILING_LABELS_SQL = """
SELECT person_id, title || ' ' || preferred || ' ' || surname AS full_name,
       address.address1 || ', ' || address.suburb || ' ' || address.state || ' ' || address.post_code AS address_label
FROM people
"""

NATURAL_NAME_LISTS_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT c.contact_id, c.student_id FROM contacts c
  WHERE c.parent_flag AND c.student_id IN (SELECT student_id FROM student_years WHERE file_year = {_YEAR})
),
named AS (
  SELECT p.contact_id, trim(coalesce(s.preferred, s.given1)) AS name
  FROM pairs p JOIN people s ON s.person_id = p.student_id
),
l AS (SELECT contact_id, list_sort(list(DISTINCT name)) AS names FROM named WHERE name IS NOT NULL GROUP BY 1)
SELECT contact_id,
       CASE WHEN len(names) = 1 THEN names[1]
            ELSE array_to_string(names[1:len(names) - 1], ', ') || ' and ' || names[len(names)] END AS child_names,
       CAST(len(names) AS INT) AS n_children
FROM l
"""

CHILDREN_ID_LISTS_SQL = f"""
WITH cur AS (SELECT DISTINCT student_id FROM student_years WHERE file_year = {_YEAR}),
l AS (
  SELECT c.contact_id, list_sort(list(DISTINCT c.student_id) FILTER (WHERE cur.student_id IS NOT NULL)) AS ids
  FROM contacts c LEFT JOIN cur ON cur.student_id = c.student_id GROUP BY 1
)
SELECT contact_id, CASE WHEN len(ids) > 0 THEN array_to_string(ids, ',') END AS student_ids FROM l
"""

CONSTITUENCY_FLAGS_SQL = f"""
SELECT p.person_id,
  CAST(coalesce(list_contains(p.constituencies, '@PC'), false) AS INT) AS is_current_parent,
  CAST(coalesce(list_contains(p.constituencies, 'PC'), false) AS INT) AS is_past_parent,
  CAST(coalesce(list_contains(p.constituencies, 'OS'), false) AS INT) AS is_old_scholar,
  CAST(coalesce(list_contains(p.constituencies, '@PF'), false) AS INT) AS is_future_parent,
  CAST(EXISTS (SELECT 1 FROM contacts c JOIN student_years y ON y.student_id = c.student_id
               WHERE c.contact_id = p.person_id AND y.file_year = {_YEAR} AND y.status <> 'LEF') AS INT)
    AS has_current_student,
  CAST(EXISTS (SELECT 1 FROM contacts c JOIN people f ON f.person_id = c.student_id
               WHERE c.contact_id = p.person_id AND f.future_status IN ('ENR', 'REG')) AS INT) AS has_future_student
FROM people p
"""

HOUSEHOLD_EXPANSION_SQL = """
WITH el AS (
  SELECT DISTINCT c.student_id, c.contact_id AS person_id, p.spouse_id FROM contacts c
  LEFT JOIN people p ON p.person_id = c.contact_id
  WHERE (c.lives_with_flag OR c.parent_flag) AND NOT coalesce(p.deceased_flag, false)
),
sp AS (
  SELECT el.student_id, el.spouse_id AS person_id FROM el JOIN people s ON s.person_id = el.spouse_id
  WHERE NOT coalesce(s.deceased_flag, false)
),
u AS (SELECT student_id, person_id, 'contact' AS role FROM el UNION ALL SELECT student_id, person_id, 'spouse' FROM sp)
SELECT student_id, person_id, min(role) AS role FROM u GROUP BY ALL
"""

ADDRESS_COUNTRY_RESOLUTION_SQL = """
WITH r AS (
  SELECT p.person_id, CASE
    WHEN p.address IS NOT NULL AND coalesce(p.address.valid_flag, false) THEN p.address.country_code
    WHEN s.address IS NOT NULL AND coalesce(s.address.valid_flag, false) THEN s.address.country_code END AS country
  FROM people p LEFT JOIN people s ON s.person_id = p.spouse_id
)
SELECT * FROM r WHERE country IS NULL OR trim(country) = '' OR upper(trim(country)) = 'AU'
"""

_AS_OF_DAY = params.LATEST_ROLL_DAY_SQL

PARENT_OBSERVER_FEED_SQL = f"""
WITH sy AS (
  SELECT student_id, bool_or(status = 'LEF') AS left_flag, min(leaving_date) AS leaving FROM student_years
  WHERE file_year = year({_AS_OF_DAY}) AND year_level >= 7 GROUP BY 1
),
links AS (
  SELECT DISTINCT c.student_id, p.person_id, p.spouse_id FROM contacts c JOIN people p ON p.person_id = c.contact_id
  WHERE c.parent_flag AND c.normal_mail_flag AND c.portal_approval AND NOT coalesce(p.deceased_flag, false)
    AND c.student_id IN (SELECT student_id FROM sy)
),
obs AS (
  SELECT student_id, person_id FROM links
  UNION SELECT l.student_id, s.person_id FROM links l JOIN people s ON s.person_id = l.spouse_id
  WHERE NOT coalesce(s.deceased_flag, false)
),
mail AS (
  SELECT DISTINCT o.student_id, o.person_id AS observer_id,
         CASE WHEN p.default_email_code = 'O' THEN p.occup_email ELSE p.email END AS observer_email
  FROM obs o JOIN people p USING (person_id)
)
SELECT m.*, CASE WHEN coalesce(sy.left_flag, false) OR coalesce(sy.leaving <= {_AS_OF_DAY}, false)
                 THEN 'deleted' ELSE 'active' END AS status
FROM mail m JOIN sy USING (student_id)
WHERE observer_email IS NOT NULL AND trim(observer_email) <> ''
"""

CALL_PRIORITY_CLEAN_SQL = """
SELECT student_id, contact_id, TRY_CAST(regexp_replace(call_priority, '[ \t]', '', 'g') AS INT) AS priority,
       nullif(trim(phone), '') AS phone_clean
FROM contacts
"""
