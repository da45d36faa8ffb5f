"""Staff registrations: screening of sign-ups, admin decisions, staff accounts and the queue.

Screening judges requests in ``seq`` order: a request is rejected when its username is already
taken by an existing account, or when an earlier *accepted* request has the same email (and,
optionally, the same employee id). With the email rule alone the first request of each email that
is not rejected for its username is the accepted one: a ``min(seq)`` per email joined back. With
both keys acceptance depends on earlier acceptances across two keys, which is resolved exactly in
rounds: a request that is the earliest undecided one in both its email group and its employee-id
group is accepted, later undecided requests sharing a key with it are rejected, and the rest go
to the next round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.config import STAFF_DESIGNATIONS
from farebox.functions.columns import request_id
from farebox.functions.joins import DEFAULT_HOT_ROWS, skew_safe_join
from farebox.functions.numbering import number_rows
from farebox.session import reliable_checkpoint

def _taken_flag(requests: DataFrame, existing_usernames, hot_rows: int) -> DataFrame:
    if isinstance(existing_usernames, DataFrame):
        taken = existing_usernames.select("username").distinct().withColumn("_taken", F.lit(True))
        r = skew_safe_join(requests, taken, ["username"], "left", hot_rows=hot_rows)
        return r.withColumn("_taken", F.coalesce("_taken", F.lit(False)))
    names = list(existing_usernames or ())
    flag = F.col("username").isin(*names) if names else F.lit(False)
    return requests.withColumn("_taken", F.coalesce(flag, F.lit(False)))


def _email_only(r: DataFrame, hot_rows: int) -> DataFrame:
    firsts = r.where(~F.col("_taken")).groupBy("email").agg(F.min("seq").alias("_first"))
    judged = skew_safe_join(r, firsts, ["email"], "left", hot_rows=hot_rows)
    return judged.withColumn(
        "reject_reason",
        F.when(F.col("_taken"), F.lit("username_taken"))
        .when(F.col("seq") != F.col("_first"), F.lit("email_registered")))


def _email_and_employee(r: DataFrame, hot_rows: int) -> DataFrame:
    undecided = reliable_checkpoint(r.where(~F.col("_taken")).select("seq", "email", "employee_id"))
    decided = r.sparkSession.createDataFrame([], "seq long, reject_reason string, _accepted boolean")
    # Every round settles at least the earliest request, so this ends.
    while not undecided.isEmpty():
        by_email = undecided.groupBy("email").agg(F.min("seq").alias("_e"))
        by_emp = (undecided.where(F.col("employee_id").isNotNull())
                  .groupBy("employee_id").agg(F.min("seq").alias("_p")))
        marked = skew_safe_join(skew_safe_join(undecided, by_email, ["email"], "left", hot_rows=hot_rows),
                                by_emp, ["employee_id"], "left", hot_rows=hot_rows)
        winners = reliable_checkpoint(marked.where(
            (F.col("seq") == F.col("_e")) & (F.col("employee_id").isNull() | (F.col("seq") == F.col("_p"))))
            .select("seq", "email", "employee_id"))
        lose_email = undecided.join(winners.select("email", F.col("seq").alias("_w")), "email") \
            .where(F.col("seq") > F.col("_w")).select("seq", F.lit(0).alias("_why"))
        lose_emp = undecided.where(F.col("employee_id").isNotNull()) \
            .join(winners.where(F.col("employee_id").isNotNull()).select("employee_id", F.col("seq").alias("_w")), "employee_id") \
            .where(F.col("seq") > F.col("_w")).select("seq", F.lit(1).alias("_why"))
        losers = reliable_checkpoint(lose_email.unionByName(lose_emp).groupBy("seq").agg(F.min("_why").alias("_why")))
        decided = decided.unionByName(winners.select("seq", F.lit(None).cast("string").alias("reject_reason"),
                                                     F.lit(True).alias("_accepted")))
        decided = decided.unionByName(losers.select(
            "seq", F.when(F.col("_why") == 0, F.lit("email_registered"))
            .otherwise(F.lit("employee_id_registered")).alias("reject_reason"), F.lit(False).alias("_accepted")))
        decided = reliable_checkpoint(decided)
        undecided = reliable_checkpoint(undecided.join(decided.select("seq"), "seq", "left_anti"))
    judged = r.join(decided.select("seq", F.col("reject_reason").alias("_why")), "seq", "left")
    return judged.withColumn("reject_reason",
                             F.when(F.col("_taken"), F.lit("username_taken")).otherwise(F.col("_why")))


def screen_registrations(requests: DataFrame, existing_usernames=(), check_employee_id: bool = False,
                         hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Every sign-up once, accepted or rejected with a reason; accepted ones become pending
    registrations with an id. No password is kept. An email (or employee id) with ``hot_rows``
    or more requests is spread over several tasks."""
    r = _taken_flag(requests.dropDuplicates(["seq"]), existing_usernames, hot_rows)
    judged = _email_and_employee(r, hot_rows) if check_employee_id else _email_only(r, hot_rows)
    ok = F.col("reject_reason").isNull()
    return judged.select(
        "seq", ok.alias("accepted"), "reject_reason",
        F.when(ok, request_id("REG")).alias("registration_id"),
        "username", "full_name", "email", "phone", "designation", "employee_id",
        F.when(ok, F.lit("pending")).alias("approval_status"),
        F.when(ok, F.col("requested_at")).alias("created_at"))


def role_for(designation) -> F.Column:
    """The staff role for a designation: the designation when it is a known role, else
    ``viewer``."""
    d = F.col(designation) if isinstance(designation, str) else designation
    return F.when(d.isin(*STAFF_DESIGNATIONS), d).otherwise(F.lit("viewer"))


def apply_registration_decisions(registrations: DataFrame, decisions: DataFrame) -> DataFrame:
    """Accepted registrations after the latest decision for each: approved or rejected with the
    decision time and note; approved ones get a role."""
    regs = registrations.where(F.col("accepted"))
    last = decisions.groupBy("registration_id").agg(
        F.max_by(F.struct("decision", "requested_at", "note"), "seq").alias("_d"),
        F.count(F.lit(1)).alias("_n"))
    joined = regs.join(last, "registration_id", "left")
    decision = F.col("_d.decision")
    status = (F.when(decision == "approve", F.lit("approved"))
              .when(decision == "reject", F.lit("rejected"))
              .otherwise(F.col("approval_status")))
    note = F.col("_d.note")
    out = joined.select(
        "registration_id", "seq", "username", "email", "designation", "employee_id",
        status.alias("approval_status"),
        F.col("_d.requested_at").alias("decided_at"),
        F.when(F.coalesce(note, F.lit("")) != "", note).alias("note"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("decision_count"),
        "full_name", "phone", "created_at")
    return out.withColumn("role", F.when(F.col("approval_status") == "approved", role_for("designation")))


def unknown_decisions(registrations: DataFrame, decisions: DataFrame) -> DataFrame:
    """Decisions whose registration id matches no accepted registration."""
    ids = registrations.where(F.col("accepted")).select("registration_id")
    return decisions.join(ids, "registration_id", "left_anti")


def staff_accounts(decided: DataFrame) -> DataFrame:
    """One active account per approved username; the earliest registration wins."""
    approved = decided.where(F.col("approval_status") == "approved")
    first = approved.groupBy("username").agg(
        F.min_by(F.struct("role", "employee_id", "registration_id"), "seq").alias("a"))
    return first.select("username", "a.role", "a.employee_id", "a.registration_id",
                        F.lit(True).alias("is_active"))


def registration_queue(decided: DataFrame, status: str | None = None) -> DataFrame:
    """The admin list: optional status filter, newest first; the total is counted after the
    filter, pending registrations before it."""
    wanted = F.lit(True) if status is None else F.col("approval_status").eqNullSafe(F.lit(status))
    rows = decided.select("seq", "registration_id", "username", "email", "approval_status", "created_at",
                          wanted.alias("_wanted"))
    # Rows of the wanted status come first, so one numbering serves them and the count of all pending ones.
    numbered = number_rows(rows, [F.col("_wanted").desc(), F.col("created_at").desc(), F.col("seq").desc()], "position")
    total = numbered.agg(F.count_if("_wanted")).scalar()
    pending_all = numbered.agg(F.count_if(F.col("approval_status") == "pending")).scalar()
    return numbered.where("_wanted").select("position", "registration_id", "username", "email", "approval_status",
                           "created_at", total.cast("long").alias("queue_total"),
                           pending_all.cast("long").alias("all_pending"))
