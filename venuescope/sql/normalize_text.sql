WITH {flatten}
SELECT text_id, norm FROM normed
