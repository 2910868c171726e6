WITH {flatten}
SELECT * FROM threads
