-- Cases created, transferred and still waiting, per queue and day with movement.
-- uses: queue_listings
WITH usable AS (
    SELECT trim(queue, $space) AS queue, created_at::DATE AS came, transferred_at::DATE AS went
    FROM queue_listings
    WHERE created_at <= transferred_at
        OR (created_at IS NOT NULL AND transferred_at IS NULL AND sheet <> 'Resolved Cases')
), days AS (
    SELECT DISTINCT queue, unnest([came, went]) AS calendar_day FROM usable
)
SELECT d.queue, calendar_day,
    count(*) FILTER (came = calendar_day) AS created_count,
    count(*) FILTER (went = calendar_day) AS transferred_count,
    count(*) FILTER (came <= calendar_day AND coalesce(went > calendar_day, true)) AS backlog
FROM days d JOIN usable u ON u.queue IS NOT DISTINCT FROM d.queue
WHERE calendar_day IS NOT NULL
GROUP BY 1, 2
