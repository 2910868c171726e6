WITH {flatten}
SELECT DISTINCT n.text_id, k.entity
FROM normed n JOIN keys k ON contains(n.norm, k.key) AND k.key <> ''
