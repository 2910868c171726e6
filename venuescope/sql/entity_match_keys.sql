WITH {flatten}
SELECT entity, norm_name, key FROM keys
