"""Contact-detail expressions: emails, names, labels and lists."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def household_email(code: Column, home: Column, work: Column) -> Column:
    """Mailing email under the household policy.

    'B' with both non-empty: work;home. 'B' otherwise: work and home joined,
    NULL when either is NULL. 'O': work. Anything else: home.
    """
    both = work.isNotNull() & home.isNotNull() & (work != "") & (home != "")
    return (F.when((code == "B") & both, F.concat(work, F.lit(";"), home))
            .when(code == "B", F.concat(work, home))
            .when(code == "O", work)
            .otherwise(home))


def observer_email(code: Column, home: Column, work: Column) -> Column:
    """'O' selects the work email, anything else the home email."""
    return F.when(F.coalesce(code == "O", F.lit(False)), work).otherwise(home)


def notification_email(code: Column, home: Column, work: Column) -> Column:
    """The work email if it is preferred or the home email is blank, else the home email.

    A missing (NULL) home email is not replaced.
    """
    return F.when(F.coalesce((code == "O") | (F.trim(home) == ""), F.lit(False)), work).otherwise(home)


def full_name(title: Column, preferred: Column, surname: Column) -> Column:
    """'title preferred surname'; NULL when any part is NULL."""
    return F.concat(title, F.lit(" "), preferred, F.lit(" "), surname)


def address_label(address: Column) -> Column:
    """'address1, suburb state post_code'; NULL when any part is NULL."""
    return F.concat(address["address1"], F.lit(", "), address["suburb"], F.lit(" "),
                    address["state"], F.lit(" "), address["post_code"])


def natural_list(names: Column) -> Column:
    """['A'] -> 'A', ['A', 'B'] -> 'A and B', ['A', 'B', 'C'] -> 'A, B and C'."""
    n = F.size(names)
    head = F.array_join(F.slice(names, 1, n - 1), ", ")
    return (F.when(n == 0, F.lit(None).cast("string"))
            .when(n == 1, F.element_at(names, 1))
            .otherwise(F.concat(head, F.lit(" and "), F.element_at(names, -1))))


def strip_blanks(c: Column) -> Column:
    """Removes every space and tab."""
    return F.regexp_replace(c, "[ \t]", "")
