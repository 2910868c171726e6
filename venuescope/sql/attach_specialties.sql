SELECT entity, coalesce(specialties, []) AS specialties, coalesce(specialties, [])[1:3] AS shown
FROM gazetteer
