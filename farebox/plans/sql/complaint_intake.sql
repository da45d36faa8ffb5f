-- The complaint store: accepted complaints and driver incidents.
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
          FROM inc)
SELECT * FROM store
