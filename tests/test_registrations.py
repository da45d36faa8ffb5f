"""Registration screening against a sequential reading of the rules, decisions and accounts."""

from __future__ import annotations

import random

from helpers import as_dicts, table, ts

from farebox.operators import registrations


def _sequential(rows, taken, check_emp):
    accepted_emails, accepted_emps, out = set(), set(), {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        if r["username"] in taken:
            out[r["seq"]] = "username_taken"
        elif r["email"] in accepted_emails:
            out[r["seq"]] = "email_registered"
        elif check_emp and r["employee_id"] is not None and r["employee_id"] in accepted_emps:
            out[r["seq"]] = "employee_id_registered"
        else:
            out[r["seq"]] = None
            accepted_emails.add(r["email"])
            if r["employee_id"] is not None:
                accepted_emps.add(r["employee_id"])
    return out


def _requests(n, seed):
    rnd = random.Random(seed)
    # Made-up sign-ups for the test; small key spaces force repeats.
    return [{"seq": i, "requested_at": ts("2025-01-01 00:00:00"), "username": f"u{rnd.randint(0, 30)}",
             "full_name": "Test Person", "email": f"e{rnd.randint(0, 25)}@example.org", "phone": "5550000000",
             "designation": rnd.choice(["driver", "Driver", "admin", ""]),
             "employee_id": rnd.choice([None, f"E{rnd.randint(0, 12)}"])} for i in range(1, n + 1)]


def test_screening_matches_sequential_rules(spark):
    rows = _requests(120, 1)
    rows.append(dict(rows[5]))                       # a redelivered request
    df = table(spark, "registration_requests", rows)
    for taken, check in [((), False), (("u1", "u2"), False), (("u3",), True), ((), True)]:
        got = {r["seq"]: r["reject_reason"] for r in as_dicts(registrations.screen_registrations(df, taken, check))}
        assert got == _sequential(rows[:-1], set(taken), check), (taken, check)
    users = spark.createDataFrame([("u4",), ("u5",), ("u5",)], "username string")
    for check in (False, True):
        got = {r["seq"]: r["reject_reason"]
               for r in as_dicts(registrations.screen_registrations(df, users, check, hot_rows=3))}
        assert got == _sequential(rows[:-1], {"u4", "u5"}, check)


def test_decisions_and_accounts(spark):
    regs = table(spark, "registration_requests", [
        {"seq": 1, "requested_at": ts("2025-01-01 10:00:00"), "username": "a", "full_name": "x", "email": "a@x",
         "phone": "1", "designation": "supervisor", "employee_id": "E1"},
        {"seq": 2, "requested_at": ts("2025-01-01 11:00:00"), "username": "a", "full_name": "x", "email": "b@x",
         "phone": "1", "designation": "driver", "employee_id": "E2"},
        {"seq": 3, "requested_at": ts("2025-01-01 12:00:00"), "username": "c", "full_name": "x", "email": "c@x",
         "phone": "1", "designation": "admin", "employee_id": None},
    ])
    screened = registrations.screen_registrations(regs)
    ids = {r["seq"]: r["registration_id"] for r in screened.collect()}
    dec = table(spark, "registration_decisions", [
        {"seq": 1, "requested_at": ts("2025-01-02 00:00:00"), "registration_id": ids[1], "decision": "reject", "note": "n1"},
        {"seq": 2, "requested_at": ts("2025-01-03 00:00:00"), "registration_id": ids[1], "decision": "approve", "note": ""},
        {"seq": 3, "requested_at": ts("2025-01-03 00:00:00"), "registration_id": ids[2], "decision": "approve", "note": None},
        {"seq": 4, "requested_at": ts("2025-01-03 00:00:00"), "registration_id": "REGnothing", "decision": "approve", "note": None},
    ])
    decided = {r["seq"]: r for r in as_dicts(registrations.apply_registration_decisions(screened, dec))}
    assert decided[1]["approval_status"] == "approved" and decided[1]["role"] == "viewer"
    assert decided[1]["note"] is None and decided[1]["decision_count"] == 2
    assert decided[3]["approval_status"] == "pending" and decided[3]["role"] is None
    accounts = as_dicts(registrations.staff_accounts(registrations.apply_registration_decisions(screened, dec)))
    assert [(a["username"], a["registration_id"]) for a in accounts] == [("a", ids[1])]
    assert [r["registration_id"] for r in registrations.unknown_decisions(screened, dec).collect()] == ["REGnothing"]
