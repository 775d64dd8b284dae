-- Weekday-by-hour matrix of attributed request counts, all 24 hours, empty cells 0.
SELECT
    day_of_week,
    ['Sun', 'Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat'][day_of_week + 1] AS day_name,
    CAST(coalesce(sum(event_count) FILTER (WHERE hour = 0), 0) AS BIGINT) AS h00,
    CAST(coalesce(sum(event_count) FILTER (WHERE hour = 1), 0) AS BIGINT) AS h01,
    CAST(coalesce(sum(event_count) FILTER (WHERE hour = 2), 0) AS BIGINT) AS h02,
    CAST(coalesce(sum(event_count) FILTER (WHERE hour = 3), 0) AS BIGINT) AS h03,
    CAST(coalesce(sum(event_count) FILTER (WHERE hour = 4), 0) AS BIGINT) AS h04,
    CAST(coalesce(sum(event_count) FILTER (WHERE hour = 5), 0) AS BIGINT) AS h05,
    CAST(coalesce(sum(event_count) FILTER (WHERE hour = 6), 0) AS BIGINT) AS h06,
    CAST(coalesce(sum(event_count) FILTER (WHERE hour = 7), 0) AS BIGINT) AS h07,
    CAST(coalesce(sum(event_count) FILTER (WHERE hour = 8), 0) AS BIGINT) AS h08,
    CAST(coalesce(sum(event_count) FILTER (WHERE hour = 9), 0) AS BIGINT) AS h09,
    CAST(coalesce(sum(event_count) FILTER (WHERE hour = 10), 0) AS BIGINT) AS h10,
    CAST(coalesce(sum(event_count) FILTER (WHERE hour = 11), 0) AS BIGINT) AS h11,
    CAST(coalesce(sum(event_count) FILTER (WHERE hour = 12), 0) AS BIGINT) AS h12,
    CAST(coalesce(sum(event_count) FILTER (WHERE hour = 13), 0) AS BIGINT) AS h13,
    CAST(coalesce(sum(event_count) FILTER (WHERE hour = 14), 0) AS BIGINT) AS h14,
    CAST(coalesce(sum(event_count) FILTER (WHERE hour = 15), 0) AS BIGINT) AS h15,
    CAST(coalesce(sum(event_count) FILTER (WHERE hour = 16), 0) AS BIGINT) AS h16,
    CAST(coalesce(sum(event_count) FILTER (WHERE hour = 17), 0) AS BIGINT) AS h17,
    CAST(coalesce(sum(event_count) FILTER (WHERE hour = 18), 0) AS BIGINT) AS h18,
    CAST(coalesce(sum(event_count) FILTER (WHERE hour = 19), 0) AS BIGINT) AS h19,
    CAST(coalesce(sum(event_count) FILTER (WHERE hour = 20), 0) AS BIGINT) AS h20,
    CAST(coalesce(sum(event_count) FILTER (WHERE hour = 21), 0) AS BIGINT) AS h21,
    CAST(coalesce(sum(event_count) FILTER (WHERE hour = 22), 0) AS BIGINT) AS h22,
    CAST(coalesce(sum(event_count) FILTER (WHERE hour = 23), 0) AS BIGINT) AS h23
FROM ({hourly_activity})
GROUP BY day_of_week
