-- The five programs with their department codes.
SELECT *
FROM (
    VALUES ('artificial intelligence', 'AI'), ('computer science', 'CS'), ('information systems', 'IS'),
        ('information technology', 'IT'), ('operation research & decision support', 'DS')
) AS programs (name, code)
