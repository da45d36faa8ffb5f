-- Accepted registrations after their latest decision.
WITH rr AS (SELECT DISTINCT ON (seq) * FROM registration_requests ORDER BY seq),
fe AS (SELECT email, min(seq) AS first_seq FROM rr GROUP BY email),
sc AS (SELECT rr.*, CASE WHEN rr.seq <> fe.first_seq THEN 'email_registered' END AS reject_reason FROM rr JOIN fe USING (email)),
scr AS (SELECT seq, reject_reason IS NULL AS accepted, reject_reason,
               CASE WHEN reject_reason IS NULL THEN 'REG' || strftime(requested_at, '%Y%m%d%H%M%S') || CAST(seq AS VARCHAR) END AS registration_id,
               username, full_name, email, phone, designation, employee_id,
               CASE WHEN reject_reason IS NULL THEN 'pending' END AS approval_status,
               CASE WHEN reject_reason IS NULL THEN requested_at END AS created_at FROM sc),
ld0 AS (SELECT registration_id, arg_max({'d': decision, 't': requested_at, 'n': note}, seq) AS l, count(*) AS n
        FROM registration_decisions GROUP BY registration_id),
ld AS (SELECT registration_id, l.d AS decision, l.t AS decided_at, l.n AS note, n FROM ld0),
dec AS (SELECT scr.registration_id, scr.seq, scr.username, scr.email, scr.designation, scr.employee_id,
               CASE WHEN ld.decision = 'approve' THEN 'approved' WHEN ld.decision = 'reject' THEN 'rejected' ELSE scr.approval_status END AS approval_status,
               ld.decided_at, CASE WHEN coalesce(ld.note, '') <> '' THEN ld.note END AS note,
               CAST(coalesce(ld.n, 0) AS BIGINT) AS decision_count, scr.created_at
        FROM scr LEFT JOIN ld ON ld.registration_id = scr.registration_id WHERE scr.accepted),
decr AS (SELECT dec.*, CASE WHEN approval_status = 'approved' THEN
                (CASE WHEN designation IN ('driver', 'conductor', 'admin', 'planner', 'viewer') THEN designation ELSE 'viewer' END) END AS role FROM dec)
SELECT registration_id, seq, username, email, designation, employee_id, approval_status, decided_at, note, role, decision_count FROM decr
