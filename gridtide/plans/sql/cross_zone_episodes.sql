-- uses: price_events, borders
WITH RECURSIVE nodes AS (
    SELECT *, row_number() OVER (ORDER BY began, region) AS node FROM price_events
), links AS (
    SELECT a.node, b.node AS other
    FROM borders JOIN nodes a ON a.region = here JOIN nodes b ON b.region = there
    WHERE a.began < b.ended AND b.began < a.ended
), reached(node, origin) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT other, origin FROM reached JOIN links USING (node) WHERE origin < other
), members AS (
    SELECT nodes.*, min(origin) AS episode FROM nodes JOIN reached USING (node) GROUP BY ALL
)
SELECT region, began AS event_start_utc, arg_min(region, node) OVER whole AS episode_region,
       min(began) OVER whole AS episode_start_utc, max(ended) OVER whole AS episode_end_utc,
       count(*) OVER whole AS episode_events, count(DISTINCT region) OVER whole AS episode_regions
FROM members
WINDOW whole AS (PARTITION BY episode)
