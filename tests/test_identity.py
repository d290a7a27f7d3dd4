"""Tests for record linkage across sources. All names are fictional."""

import itertools
import random
from datetime import datetime

from dialtally.identity import linkage
from dialtally.identity.name_suggestions import suggest_names
from dialtally.sources.tables import SCHEMAS
from tests.building import make_df
from tests.comparing import assert_same_rows, edit_distance, run_query

# Each case is (payroll name, paid hours, dialer name, logged-in hours, expected link rule).
NAME_MATCH_CASES = [
    ("Lark, Ada", 40, "Ada Lark", 41, "full_name"),
    ("Lamb, Ada", 41, "Ada Lamb", 40, "full_name"),
    ("LARK JR, ADA", 12, "Ada Lark", 11, "full_name"),
    ("O'Wren,Emile", 30, "Émile OWren", 30, "full_name"),
    ("Cy Heron", 30, "Cy Heron", 30, "full_name"),
    ("Crane Flo", None, "Flo Crane", 30, "full_name"),
    ("Finch, Bob", 20, "Robert Finch", 20, "nickname"),
    ("Swift, Deirdra", 25, "Deirdre Swift", 25, "one_typo"),
    ("Tern, Gabby", 25, "Gabriela Tern", 25, "short_form"),
    ("Kite, Jo", 38, "Jo Kite", 37, "full_name"),
    (None, None, "Jo Kite", 5, None),
    ("Kite, Joe", 37, None, None, None),
    ("Rook, Max", 40, None, None, None),
    (None, None, "Mona Rook", 40, None),
    (None, None, "Milo Rook", 40, None),
]


def test_links_people_by_name_and_breaks_ties_by_hours(spark):
    timecard_lines, accounts, states = [], [], []
    for n, (payroll_name, paid_hours, dialer_name, logged_in_hours, _) in enumerate(
        NAME_MATCH_CASES
    ):
        if payroll_name:
            timecard_lines.append(
                (1, 2 * n, f"ID: {n}", payroll_name, None, None, None, None)
            )
            timecard_lines.append(
                (1, 2 * n + 1, None, "0", "0", "0", paid_hours and str(paid_hours), "0")
            )
        if dialer_name:
            accounts.append((f"{n}@x.test", None, *dialer_name.split()))
            durations = (None, f"{logged_in_hours}:00:00", None, None, None, None)
            states.append(
                (*accounts[-1], "2024/03/04", *durations, datetime(2024, 3, 5))
            )
    dial_schema = (
        "email string, agent_group string, first_name string, last_name string"
    )
    linked_df = linkage.link_people(
        linkage.get_payroll_employees(
            make_df(spark, SCHEMAS["timecard_lines"], timecard_lines),
            make_df(spark, SCHEMAS["nicknames"], [("Bob", "Robert")]),
        ),
        linkage.get_dialer_accounts(
            make_df(spark, dial_schema, accounts[1:]),
            make_df(spark, SCHEMAS["agent_states"], states),
        ),
    )
    expected = [
        (str(n), f"{n}@x.test", case[-1])
        for n, case in enumerate(NAME_MATCH_CASES[:10])
    ]
    # Joe Kite is one edit from the unmatched Jo Kite, but their hours differ too much (37 vs. 5).
    expected += [("11", None, None), (None, "10@x.test", None), ("12", None, None)]
    expected += [(None, "13@x.test", None), (None, "14@x.test", None)]
    assert_same_rows(linked_df.select("employee_no", "email", "link_rule"), expected)


def test_linkage_lists_each_person_once_and_linked_hours_correlate(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    people_pdf = linkage.payroll_person_linkage(spark, data_dir).toPandas()
    employee_numbers = run_query(
        "SELECT DISTINCT employee_no FROM lines", data_dir, lines="block_lines"
    )
    emails = run_query(
        "SELECT email FROM dial_counts UNION SELECT email FROM agent_states", data_dir
    )
    assert sorted(people_pdf.employee_no.dropna()) == sorted(
        n for (n,) in employee_numbers if n is not None
    )
    assert sorted(people_pdf.email.dropna()) == sorted(
        e for (e,) in emails if e is not None
    )
    linked_pdf = people_pdf[people_pdf.link_status == "linked"]
    assert len(linked_pdf) > 0.9 * len(employee_numbers)
    assert linked_pdf.paid_hours.rank().corr(linked_pdf.logged_in_hours.rank()) > 0.8


def test_suggestions_in_large_block_match_brute_force(spark):
    rng = random.Random(8)
    suffixes = (
        "".join(t) for size in range(7) for t in itertools.product("aí", repeat=size)
    )
    names = [
        f"{prefix}{suffix} {rng.choice('GgH')}"
        for suffix in suffixes
        for prefix in ("Mar", "Ma")
    ]
    status_by_name = {
        name: rng.choice(["payroll_only", "dialer_only", "matched"]) for name in names
    }
    expected = []
    for payroll_name in (
        name for name in status_by_name if status_by_name[name] == "payroll_only"
    ):
        payroll_lower = payroll_name.lower()
        candidates = sorted(
            (distance, name)
            for name in status_by_name
            if status_by_name[name] == "dialer_only"
            and name.lower()[-1] == payroll_lower[-1]
            if (distance := edit_distance(payroll_lower, name.lower())) <= 1
            or name.lower()[:3] == payroll_lower[:3]
        )
        expected += [
            (payroll_name, rank, name, d)
            for rank, (d, name) in enumerate(candidates[:3], 1)
        ]
    matches_df = make_df(
        spark, "agent_name string, match_status string", list(status_by_name.items())
    )
    assert_same_rows(suggest_names(matches_df), expected)
