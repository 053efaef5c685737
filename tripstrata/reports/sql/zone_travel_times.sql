WITH RECURSIVE links AS (
    SELECT pulocationid AS from_zone, dolocationid AS to_zone,
           list_sort(list(floor(seconds)::BIGINT))[(count(*) + 1) // 2] AS direct_seconds
    FROM kept
    WHERE pulocationid != dolocationid AND seconds >= 1
    GROUP BY ALL
    HAVING count(*) >= 3
),
chains (from_zone, to_zone, travel_seconds) USING KEY (from_zone, to_zone) AS (
    FROM links
    UNION ALL
    SELECT chain.from_zone, links.to_zone, min(chain.travel_seconds + direct_seconds)
    FROM chains chain
    JOIN links ON links.from_zone = chain.to_zone AND links.to_zone != chain.from_zone
    LEFT JOIN recurring.chains known ON known.from_zone = chain.from_zone AND known.to_zone = links.to_zone
    WHERE known.travel_seconds IS NULL OR chain.travel_seconds + direct_seconds < known.travel_seconds
    GROUP BY chain.from_zone, links.to_zone
)
SELECT from_zone, to_zone, travel_seconds, direct_seconds
FROM chains LEFT JOIN links USING (from_zone, to_zone)
