-- Category check and crew name per complaint request.
WITH cr AS (SELECT DISTINCT ON (seq) * FROM complaint_requests ORDER BY seq),
cn AS (SELECT DISTINCT ON (bus_number, person_type) bus_number, person_type, name FROM crew),
e AS (SELECT cr.*, cn.name AS crew_name, cr.category IN ('rude_behaviour', 'ticket_issue', 'unsafe_driving', 'corruption', 'other') AS ok
      FROM cr LEFT JOIN cn ON cn.bus_number = cr.bus_number AND cn.person_type = cr.person_type)
SELECT seq, ok AS accepted, CASE WHEN NOT ok THEN 'invalid_category' END AS reject_reason,
       CASE WHEN ok THEN 'CMP' || strftime(requested_at, '%Y%m%d%H%M%S') || CAST(seq AS VARCHAR) END AS complaint_id,
       bus_number, person_type, person_id, CASE WHEN ok THEN coalesce(crew_name, 'Unknown') END AS person_name, category,
       CASE WHEN ok THEN coalesce(timestamp, requested_at) END AS timestamp, CASE WHEN ok THEN 'pending' END AS status
FROM e
