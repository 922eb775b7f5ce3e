SELECT split, floor(avg(n))::BIGINT AS typical_count FROM {{quarter_groups}} GROUP BY split
