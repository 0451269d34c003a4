SELECT system_id, len(feeds)::INT AS fresh_feeds,
    concat_ws(',',
        if('station_information' IN feeds, NULL, 'station_information'),
        if('station_status' IN feeds, NULL, 'station_status'),
        if('weather' IN feeds, NULL, 'weather')
    ) AS waiting_for,
    if(len(feeds) = 3, latest, NULL) AS ready_at
FROM (
    SELECT system_id, list(feed) AS feeds, max(earliest) AS latest
    FROM (SELECT system_id, feed, min(loaded_at) AS earliest FROM fresh_rows GROUP BY ALL)
    GROUP BY ALL
)
