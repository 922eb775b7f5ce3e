WITH pairs AS (
    SELECT app, channel, count(*) AS n_clicks, count(*) FILTER (is_attributed = 1) AS n_attributed,
           count(DISTINCT ip) AS n_ips, n_attributed / n_clicks AS rate
    FROM labelled_log
    WHERE app IS NOT NULL AND channel IS NOT NULL
    GROUP BY app, channel
), compared AS (
    SELECT *, (SELECT sum(other.n_attributed) / sum(other.n_clicks) FROM pairs AS other
               WHERE other.app = pairs.app AND other.channel <> pairs.channel)
              AS other_channels_rate
    FROM pairs
)
SELECT *, rate / nullif(other_channels_rate, 0) AS relative_rate FROM compared
