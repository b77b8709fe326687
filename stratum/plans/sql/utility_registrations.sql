-- Registrations per electric utility named on the facts (names joined by '||'), and the states each is in.
SELECT electric_utility, count(*) AS total_ev_registrations, count(DISTINCT state) AS states
FROM (
  SELECT DISTINCT f.rid, l.state, trim(u.name, ' ') AS electric_utility
  FROM (SELECT row_number() OVER () AS rid, * FROM fact) f
  JOIN (SELECT DISTINCT location_key, state FROM dim_location) l ON f.location_key = l.location_key,
  unnest(string_split(f.electric_utility, '||')) AS u(name)
  WHERE trim(u.name, ' ') <> ''
)
GROUP BY electric_utility
