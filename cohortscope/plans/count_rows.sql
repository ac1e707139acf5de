-- Membership rows.
SELECT count(*) AS cnt FROM membership
