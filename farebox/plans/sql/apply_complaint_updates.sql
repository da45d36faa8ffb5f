-- The complaint store after admin updates.
WITH cr AS (SELECT DISTINCT ON (seq) * FROM complaint_requests ORDER BY seq),
cn AS (SELECT DISTINCT ON (bus_number, person_type) bus_number, person_type, name FROM crew),
e AS (SELECT cr.*, cn.name AS crew_name, cr.category IN ('rude_behaviour', 'ticket_issue', 'unsafe_driving', 'corruption', 'other') AS ok
      FROM cr LEFT JOIN cn ON cn.bus_number = cr.bus_number AND cn.person_type = cr.person_type),
inc AS (SELECT DISTINCT ON (seq) * FROM incidents ORDER BY seq),
store AS (SELECT 'complaint' AS source, seq, 'CMP' || strftime(requested_at, '%Y%m%d%H%M%S') || CAST(seq AS VARCHAR) AS complaint_id,
                 requested_at, bus_number, person_type, person_id, coalesce(crew_name, 'Unknown') AS person_name, category, description,
                 coalesce(timestamp, requested_at) AS timestamp, 'pending' AS status, CAST(NULL AS VARCHAR) AS admin_notes
          FROM e WHERE ok
          UNION ALL
          SELECT 'incident', seq, 'INC' || strftime(requested_at, '%Y%m%d%H%M%S'), requested_at, bus_number, 'system', employee_id,
                 'System Report', incident_type, description, requested_at, 'pending', 'Incident reported by ' || employee_id
          FROM inc),
tg AS (SELECT DISTINCT ON (complaint_id) complaint_id, source, seq FROM store ORDER BY complaint_id, seq),
pu AS (SELECT complaint_id, arg_max(status, seq) AS u_status,
              arg_max(notes, CASE WHEN coalesce(notes, '') <> '' THEN seq END) AS u_notes, count(*) AS n
       FROM complaint_updates GROUP BY complaint_id),
ap AS (SELECT tg.source, tg.seq, pu.u_status, pu.u_notes, pu.n FROM tg JOIN pu ON pu.complaint_id = tg.complaint_id),
us AS (SELECT store.* EXCLUDE (status, admin_notes),
              CASE WHEN ap.n IS NOT NULL THEN ap.u_status ELSE store.status END AS status,
              coalesce(ap.u_notes, store.admin_notes) AS admin_notes, CAST(coalesce(ap.n, 0) AS BIGINT) AS updates_applied
       FROM store LEFT JOIN ap ON ap.source = store.source AND ap.seq = store.seq)
SELECT source, seq, complaint_id, status, admin_notes, updates_applied FROM us
