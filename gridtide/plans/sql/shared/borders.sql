-- Every pair of adjoining zones, in both directions.
WITH listed AS (SELECT region AS here, unnest(neighbours) AS there FROM market_zones)
SELECT here, there FROM listed WHERE here <> there
UNION
SELECT there, here FROM listed WHERE here <> there
