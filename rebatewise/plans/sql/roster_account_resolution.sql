-- Roster names matched to accounts ignoring case.
WITH roster(roster_first, roster_last) AS (VALUES ('Tamsel','Quorrin'), ('Brivan','Osterly'), ('Keldra','Maunsey'),
  ('Odrin','Palvecki'), ('Saphine','Trelloway'), ('Jorvik','Emberline'), ('Lunetta','Gravosch'), ('Piers','Wandelmo'),
  ('Caddy','Rhoston'), ('Marro','Fenwhistle'), ('Ysolde','Brackwin'), ('Tobin','Hallowmere'), ('Quill','Nobody'))
SELECT r.roster_first, r.roster_last, u.user_id, CAST(u.user_id AS VARCHAR) AS reviewer_key,
       u.first_name || ' ' || u.last_name AS display_name
FROM user_accounts u JOIN roster r
  ON lower(u.first_name) = lower(r.roster_first) AND lower(u.last_name) = lower(r.roster_last)
