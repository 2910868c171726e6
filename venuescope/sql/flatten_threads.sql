WITH {flatten}
SELECT text_id, thread_id, is_comment, title, text, created_at, url FROM texts
