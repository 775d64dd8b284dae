-- Which attributed requests each saved filter set keeps.
SELECT f.filter_id, r.event_id
FROM ({enrich_facts}) AS r, report_filters AS f
WHERE (f.date_from IS NULL OR r.date >= f.date_from)
  AND (f.date_to IS NULL OR r.date <= f.date_to)
  AND (f.practices IS NULL OR len(f.practices) = 0 OR list_contains(f.practices, r.practice))
  AND (f.levels IS NULL OR len(f.levels) = 0 OR list_contains(f.levels, r.level))
  AND (f.models IS NULL OR len(f.models) = 0 OR list_contains(f.models, r.model))
