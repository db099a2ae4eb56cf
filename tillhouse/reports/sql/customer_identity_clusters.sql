-- The least account that each account can reach through shared emails and phone numbers.
WITH RECURSIVE contacts AS (
    SELECT user_id, 'email' AS kind,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           AS contact
    FROM silver_users
    WHERE contains(email, '@')
    UNION
    SELECT user_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM silver_users
    WHERE length(digits) >= 7
), links AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other
    FROM contacts AS a JOIN contacts AS b USING (kind, contact)
), reach (user_id, reached) AS (
    SELECT user_id, user_id FROM silver_users
    UNION
    SELECT user_id, other FROM reach JOIN links ON one = reached
)
SELECT user_id, min(reached) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY user_id
