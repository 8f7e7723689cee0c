"""Tests for customer identity resolution. All personal data is synthetic."""

from datetime import date
from functools import cache
from random import Random
from tallyhouse.matching import queries
from tallyhouse.matching.identity import cluster_identities
from tests.support import assert_rows, table

PERSON_SCHEMA = (
    "customer_id bigint, customer_number string, first_name string, last_name string, "
    "birthdate date, country string, gender string"
)
DEFAULT_BIRTHDATE = date(1980, 3, 4)


def make_person(
    customer_id,
    full_name,
    birthdate=DEFAULT_BIRTHDATE,
    number=None,
    country="Peru",
    gender="Female",
):
    first_name, _, last_name = full_name.rpartition(" ")
    return customer_id, number, first_name, last_name, birthdate, country, gender


def test_clustering_is_transitive_and_ignores_blank_keys(large_scale):
    people = [
        make_person(9, "Ann Weiß"),
        make_person(8, "ANN WEISS", number="k1 "),
        make_person(7, "Ann Lee", None, "K1"),
        make_person(7, "Ann Lee", date(1990, 1, 1), "K1"),
        make_person(3, "ann lee", date(1990, 1, 1)),
        make_person(4, "Ann Lee", None, ""),
        make_person(5, " Lee", number=" "),
        make_person(6, " Lee"),
    ]
    expected = [(n, 3, 4) for n in (3, 7, 8, 9)] + [(n, n, 1) for n in (4, 5, 6)]
    assert_rows(cluster_identities(table(large_scale, PERSON_SCHEMA, people)), expected)


@cache
def edits(one, other):
    if not one or not other:
        return len(one + other)
    substitution_cost = edits(one[1:], other[1:]) + (one[0] != other[0])
    return min(substitution_cost, edits(one[1:], other) + 1, edits(one, other[1:]) + 1)


def score(a, b):
    """Return the match score of two (number, first, last, birthdate, country, gender) records."""

    def score_field(one, other, match_score, mismatch_score):
        return (
            0
            if None in (one, other)
            else match_score if one == other else mismatch_score
        )

    number_score = score_field(a[0], b[0], 35, 0)
    name_score = -45
    full_names = [
        None if None in record[1:3] else " ".join(record[1:3]) for record in (a, b)
    ]
    if None not in full_names and edits(*full_names) <= (
        2 if max(map(len, full_names)) >= 6 else 1
    ):
        name_score = score_field(*full_names, 45, 35)
    elif score_field(a[1], b[1], 1, 0) or score_field(a[2], b[2], 1, 0):
        name_score = 15
    elif number_score and None in full_names:
        name_score = 0
    dob_score = score_field(a[3], b[3], 40, -20)
    if dob_score < 0 and (
        edits(str(a[3]), str(b[3])) == 1 or f"{a[3]:%Y%d%m}" == f"{b[3]:%Y%m%d}"
    ):
        dob_score = 20
    return min(
        100,
        name_score
        + dob_score
        + number_score
        + score_field(a[4], b[4], 10, -10)
        + score_field(a[5], b[5], 5, -15),
    )
