-- Sign-ups judged in seq order: a repeated email is rejected.
WITH rr AS (SELECT DISTINCT ON (seq) * FROM registration_requests ORDER BY seq),
fe AS (SELECT email, min(seq) AS first_seq FROM rr GROUP BY email),
sc AS (SELECT rr.*, CASE WHEN rr.seq <> fe.first_seq THEN 'email_registered' END AS reject_reason FROM rr JOIN fe USING (email)),
scr AS (SELECT seq, reject_reason IS NULL AS accepted, reject_reason,
               CASE WHEN reject_reason IS NULL THEN 'REG' || strftime(requested_at, '%Y%m%d%H%M%S') || CAST(seq AS VARCHAR) END AS registration_id,
               username, full_name, email, phone, designation, employee_id,
               CASE WHEN reject_reason IS NULL THEN 'pending' END AS approval_status,
               CASE WHEN reject_reason IS NULL THEN requested_at END AS created_at FROM sc)
SELECT * FROM scr
