-- Takers with pseudonyms.
SELECT * REPLACE ('user_' || md5(email)[:10] || '@example.com' AS email) FROM fct_assessment_takers
